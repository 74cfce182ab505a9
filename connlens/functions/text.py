"""Text forms used for searching and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType


def text_form(col: Column, data_type: DataType) -> Column:
    """How a value reads in a table: integers in decimal, booleans 'true'/'false'."""
    if isinstance(data_type, StringType):
        return col
    if isinstance(data_type, BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def search_words(text: str | None) -> list[str]:
    """Lower-cased words of a search text, split on white space."""
    return [w.lower() for w in (text or "").split()]
