"""Line deduplication by a segment-partition edit join.

A line repeats an earlier one if at most ``MAX_EDITS`` insertions, deletions or
substitutions of characters lead from one to the other.  Cut one of two such lines
into ``MAX_EDITS + 1`` segments: at least one of them is untouched, so it occurs in
the other line, at one of a few places that follow from both lengths.  The join
therefore indexes the segments of every distinct line by line length, segment
number and content, and probes with the substrings at those places.  Pairs that
meet are verified by a banded bit-parallel edit distance.

Lines travel as hashes.  Only lines that meet another are fetched as text.  Before two
of them are compared, their letter counts are: an edit changes at most two counts by
one, so most variants of a common line that are further apart never become a pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm.text import SPACES
from connlens.session import reliable_checkpoint
from connlens.sources.tables import read_table

MAX_EDITS = 2
# Shorter lines are only compared for equality: two edits would make different words alike.
MIN_CHARS = 20
# Short lines often repeat for good reasons; more often than this, they are menus, buttons and the like.
MANY_SHORT = 100
# Up to so many hashes (8 bytes each) are sent to every task instead of being joined by a shuffle.
MAX_SENT_HASHES = 2_000_000
# Characters whose counts are compared, two bits each.
COUNTED = "abcdefghijklmnopqrstuvwxyz ,.-01"


def _segment(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment; the last ``length % parts`` segments are one longer."""
    short, longer = F.floor(length / parts).cast("int"), length % parts
    start = short * number + F.greatest(F.lit(0), longer - (parts - number)) + 1
    return start, short + (longer >= parts - number).cast("int")


def segment_keys(line: Column, length: Column, max_edits: int = MAX_EDITS) -> Column:
    """Hashes of the substrings where a segment of an equally long or shorter line can stand untouched.

    Each covers the other line's length, the segment's number and its content.  The first ``max_edits + 1`` are
    the line's own segments, by which it is found.  Of the segments that match, some one has at most ``i`` edits
    before it and ``max_edits - i`` after it, which bounds how far segment ``i`` can have moved.
    """
    own, others = [], []
    for shorter in range(max_edits + 1):
        for i in range(max_edits + 1):
            start, size = _segment(length - shorter, i, max_edits + 1)
            after = max_edits - i
            for moved in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                key = F.xxhash64(length - shorter, F.lit(i), line.substr(start + moved, size))
                (others if shorter or moved else own).append(key)
    return F.array(*own, *others)


def letter_counts(line: Column) -> Column:
    """The counts of ``COUNTED`` characters modulo 4 as 64 bits; a count that changes by one changes one bit."""
    bits = []
    for place, letter in enumerate(COUNTED):
        count = F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit("")))
        gray = count.bitwiseXOR(F.shiftright(count, 1)).bitwiseAND(F.lit(3))
        bits.append(F.shiftleft(gray.cast("long"), 2 * place))
    return reduce(Column.bitwiseOR, bits)


def _common(a: Column, b: Column, at_end: bool) -> Column:
    """Length of the common start (or end) of two texts, found by halving steps."""
    shorter = F.least(F.length(a), F.length(b))
    part = lambda x, n, s: x.substr(F.length(x) - n - s + 1, s) if at_end else x.substr(n + 1, s)
    return F.aggregate(
        F.array(*[F.lit(1 << k) for k in range(19, -1, -1)]),
        F.lit(0),
        lambda n, s: F.when((n + s <= shorter) & (part(a, n, s) == part(b, n, s)), n + s).otherwise(n),
    )


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def banded_distance(a: Column, b: Column, max_edits: int = MAX_EDITS) -> Column:
    """Edit distance of two character arrays whose lengths differ by ``max_edits`` at most; NULL above it.

    Bit ``d`` of state ``e`` says that the characters of ``a`` read so far can be turned into as many plus
    ``d - max_edits`` of ``b`` with at most ``e`` edits.  A character of ``a`` moves all bits of a state at once.
    """
    band = range(2 * max_edits + 1)
    width = (1 << len(band)) - 1
    start = F.array(*[F.lit((((1 << (e + 1)) - 1) << max_edits) & width) for e in range(max_edits + 1)])

    def moved(states: Column, match: Column) -> Column:
        new = [F.get(states, F.lit(0)).bitwiseAND(match)]
        for e in range(1, max_edits + 1):
            fewer = F.get(states, F.lit(e - 1))
            reached = F.get(states, F.lit(e)).bitwiseAND(match).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
            new.append(reached.bitwiseOR(F.shiftleft(new[-1], 1)).bitwiseAND(F.lit(width)))
        return F.array(*new)

    def step(states: Column, at: Column) -> Column:
        equal = [F.when(F.get(b, at["j"] + (d - max_edits)) == at["c"], 1 << d).otherwise(0) for d in band]
        # States only grow with e, so the text is too far away once the last one is empty.
        lost = F.get(states, F.lit(max_edits)) == 0
        return F.when(lost, states).otherwise(_once(sum(equal[1:], equal[0]), lambda match: moved(states, match)))

    characters = F.transform(a, lambda c, j: F.struct(c.alias("c"), j.alias("j")))
    goal = F.get(F.array(*[F.lit(1 << d) for d in band]), F.size(b) - F.size(a) + max_edits)
    enough = lambda states: F.get(
        F.filter(
            F.array(*[F.lit(e) for e in range(max_edits + 1)]),
            lambda e: F.get(states, e).bitwiseAND(goal) != 0,
        ),
        F.lit(0),
    )
    return _once(F.aggregate(characters, start, step), enough)


def edit_distances(pairs: DataFrame, a: str, b: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """Add ``edits``, the distance of two text columns, or NULL above ``max_edits``.

    What both texts start and end with is left out first; it doesn't change their distance.
    """
    ends = pairs.withColumn("_start", _common(F.col(a), F.col(b), False))
    rest = lambda c: F.col(c).substr(F.col("_start") + 1, F.length(c))
    ends = ends.withColumns({"_a": rest(a), "_b": rest(b)}).withColumn("_end", _common(F.col("_a"), F.col("_b"), True))
    # An empty text has no characters, but splitting it gives one empty string.
    characters = lambda c: F.array_remove(F.split(F.col(c).substr(F.lit(1), F.length(c) - F.col("_end")), ""), "")
    split = ends.withColumns({"_x": characters("_a"), "_y": characters("_b")})
    close = F.abs(F.size("_x") - F.size("_y")) <= max_edits
    return split.withColumn("edits", F.when(close, banded_distance(F.col("_x"), F.col("_y"), max_edits))).drop(
        "_start", "_a", "_b", "_end", "_x", "_y"
    )


def document_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``place, line_hash, line`` for every line that isn't empty, without white space around it.

    ``place`` orders lines by document id (NULL last), text hash and number.  Rows that agree in id and text
    are one document.
    """
    lines = docs.select(
        F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.posexplode(F.split(text, "\n")).alias("_n", "_line")
    ).withColumn("line", F.trim("_line", F.lit(SPACES)))
    place = F.struct(
        F.col("_id").isNull().alias("no_id"), F.col("_id").alias("doc_id"), F.col("_hash").alias("text_hash"), F.col("_n").alias("line")
    )
    return lines.where("line <> ''").select(
        place.alias("place"), F.xxhash64("line").alias("line_hash"), "line"
    )


def _sent(hashes: DataFrame) -> DataFrame:
    """The hashes, to be broadcast if they are few enough."""
    return F.broadcast(hashes) if hashes.count() <= MAX_SENT_HASHES else hashes


def keyed_lines(lines: DataFrame, max_edits: int = MAX_EDITS, *more: Column, min_chars: int = 1) -> DataFrame:
    """``line_hash, keys`` of every distinct line, and more aggregates of its occurrences.

    Lines under ``min_chars`` characters have no keys.
    """
    # The length is a column of its own, since every key needs it several times.
    keys = F.when(F.col("_n") >= min_chars, segment_keys(F.col("line"), F.col("_n"), max_edits))
    keyed = lines.withColumn("_n", F.length("line")).withColumn("keys", keys)
    return reliable_checkpoint(keyed.groupBy("line_hash").agg(F.first("keys").alias("keys"), *more))


def meeting_lines(keyed: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``line_hash, key, own``: the keys at which different lines meet, one of them by a segment of its own."""
    keys = keyed.select("line_hash", F.posexplode("keys").alias("_at", "key")).select(
        "line_hash", "key", (F.col("_at") <= max_edits).alias("own")
    )
    shared = keys.groupBy("key").agg(F.min("line_hash").alias("_low"), F.max("line_hash").alias("_high"), F.max("own").alias("_own"))
    shared = reliable_checkpoint(shared.where("_own and _low < _high").select("key"))
    return reliable_checkpoint(keys.join(_sent(shared), "key", "left_semi").select("line_hash", "key", "own"))


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS, keyed: DataFrame | None = None) -> DataFrame:
    """``a, b, edits``: hashes of different lines that are at most ``max_edits`` apart.

    ``keyed`` is the result of ``keyed_lines``, if it is at hand.
    """
    met = meeting_lines(keyed_lines(lines, max_edits) if keyed is None else keyed, max_edits)
    wanted = _sent(reliable_checkpoint(met.select("line_hash").distinct()))
    texts = lines.join(wanted, "line_hash", "left_semi").groupBy("line_hash").agg(F.first("line").alias("line"))
    texts = reliable_checkpoint(texts.withColumn("letters", letter_counts(F.col("line"))))
    counted = met.join(texts.select("line_hash", "letters"), "line_hash")
    found = counted.where("own").select("key", F.col("line_hash").alias("a"), F.col("letters").alias("_a"))
    probes = counted.select("key", F.col("line_hash").alias("b"), F.col("letters").alias("_b"))
    alike = F.bit_count(F.col("_a").bitwiseXOR(F.col("_b"))) <= 2 * max_edits
    pairs = found.join(probes, (found["key"] == probes["key"]) & (F.col("a") != F.col("b")) & alike)
    pairs = reliable_checkpoint(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    both = pairs.join(texts.select(F.col("line_hash").alias("a"), F.col("line").alias("line_a")), "a").join(
        texts.select(F.col("line_hash").alias("b"), F.col("line").alias("line_b")), "b"
    )
    # Saved first: a filter on the distance would otherwise be pushed below it and compute everything twice.
    measured = reliable_checkpoint(edit_distances(both, "line_a", "line_b", max_edits).select("a", "b", "edits"))
    return measured.where("edits is not null")


def repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", max_edits: int = MAX_EDITS) -> DataFrame:
    """Lines that equal an earlier line or are within ``max_edits`` of one.

    Returns ``doc_id, text_hash, repeats``, one row per document with such lines; ``repeats`` lists the line
    number (from 0), the number of edits, the document and number of the earliest line it repeats, and how
    often the line occurs.  Lines under ``MIN_CHARS`` characters only repeat equal ones.
    """
    lines = document_lines(docs, text, doc_id)
    keyed = keyed_lines(lines, max_edits, F.min("place").alias("first"), F.count("*").alias("often"), min_chars=MIN_CHARS)
    first = keyed.select("line_hash", "first", "often")
    near = near_lines(lines, max_edits, keyed)
    ways = near.select(F.col("a").alias("line_hash"), F.col("b").alias("other"), "edits").unionByName(
        near.select(F.col("b").alias("line_hash"), F.col("a").alias("other"), "edits")
    )
    earliest = (
        ways.join(first.select(F.col("line_hash").alias("other"), F.col("first").alias("place")), "other")
        .groupBy("line_hash")
        .agg(F.min(F.struct("place", "edits")).alias("near"))
    )
    # A line that occurs once and is near no other repeats nothing.
    known = first.join(earliest, "line_hash", "left").where("often > 1 or near is not null").withColumn(
        "of", F.when(F.col("near.place") < F.col("first"), F.col("near")).otherwise(F.struct(F.col("first").alias("place"), F.lit(0).alias("edits")))
    )
    found = lines.drop("line").join(known.select("line_hash", "of", "often"), "line_hash").where("of.place < place")
    repeat = F.struct(
        F.col("place.line").alias("line"), F.col("of.edits").alias("edits"),
        F.col("of.place.doc_id").alias("of_doc_id"), F.col("of.place.line").alias("of_line"), "often",
    )
    return found.groupBy("place.doc_id", "place.text_hash").agg(F.array_sort(F.collect_set(repeat)).alias("repeats"))


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", max_edits: int = MAX_EDITS) -> DataFrame:
    """The documents without lines that repeat an earlier line; columns as in ``docs``.

    The earliest of equal or near lines stays, by document id (NULL last) and line number.  Lines under
    ``MIN_CHARS`` characters only go if they occur more than ``MANY_SHORT`` times.  Every row stays, with an empty text if nothing of it is new; a NULL text
    stays NULL.  Rows that agree in id and text lose the same lines.  An empty table gives no rows.
    """
    columns = docs.columns
    lost = repeated_lines(docs, text, doc_id, max_edits).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("repeats.line").alias("_lost"), F.col("repeats.often").alias("_often")
    )
    own = docs.select(F.struct(*columns).alias("_doc"), F.col(doc_id).alias("_of"), F.xxhash64(text).alias("_text"))
    joined = own.join(lost, own["_of"].eqNullSafe(lost["_id"]) & (own["_text"] == lost["_hash"]), "left")
    value = F.col("_doc").getField(text)
    # ``often`` of a line among the lost ones; 0 for the others.
    times = lambda i: F.coalesce(F.get("_often", F.array_position("_lost", i).cast("int") - 1), F.lit(0))
    long_enough = lambda x: F.length(F.trim(x, F.lit(SPACES))) >= MIN_CHARS
    stays = lambda x, i: (times(i) == 0) | (~long_enough(x) & (times(i) <= MANY_SHORT))
    kept = F.array_join(F.filter(F.split(value, "\n"), stays), "\n")
    cleaned = F.when(F.col("_lost").isNull(), value).otherwise(kept)
    return joined.select(*[(cleaned if c == text else F.col("_doc").getField(c)).alias(c) for c in columns])


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document in ``documents`` that repeat an earlier line, and which."""
    docs = read_table(spark, data_dir, "documents")
    found = repeated_lines(docs).toDF("_id", "_hash", "_repeats")
    own = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return own.join(found, own["doc_id"].eqNullSafe(found["_id"]) & (own["_text"] == found["_hash"]), "left").select(
        "doc_id", "n_lines", F.when(F.col("_repeats").isNull(), 0).otherwise(F.size("_repeats")).alias("n_repeated"), F.col("_repeats").alias("repeats")
    )
