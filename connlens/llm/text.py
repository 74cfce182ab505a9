"""Column expressions on texts that several operators share.

White space is the ASCII set everywhere: space, tab, line feed, vertical tab,
form feed and carriage return.  A word is a run of other characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """All words of a text in order."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def without_spaces(text: Column) -> Column:
    """The text after deleting every white-space character."""
    return F.translate(text, SPACES, "")


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) drawn from a hash of the columns; equal inputs draw alike."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(1 << 53))
