"""Conversations rebuilt from quoted replies.

In mail and forum text a reply repeats what it answers, each line marked with one
``>`` per quote level.  Marks are parsed, quoted text is normalised and hashed, and a
join with the hashes of what messages wrote themselves finds the original.  Many
conversations can contain the same message, so the whole text of a quote level is
hashed together with the level below it, which the original quoted in turn; the whole
text alone and single lines count only where nothing more specific is found.  A
message replies to the original of its lowest quote level; if several messages wrote the
same, to the latest before it.  Following replies up to their first message gives the
conversation; texts are returned without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.llm.text import WORD, whole_text
from connlens.session import reliable_checkpoint

QUOTE_MARKS = r"^((?:[ \t]*>)+)"
# The line that introduces a quote, such as "On Monday Ann wrote:".
INTRODUCTION = r"(?i)\b(wrote|writes|schrieb|escribió|a écrit)\s*:\s*$"


def quote_lines(text: str | Column) -> Column:
    """The lines of a text as ``(level, body)``, quote marks removed from the body."""
    level = lambda x: F.regexp_count(F.regexp_extract(x, QUOTE_MARKS, 1), F.lit(">"))
    return F.transform(
        F.split(whole_text(text), "\r?\n"),
        lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, QUOTE_MARKS + "[ \t]?", "").alias("body")),
    )


def own_text(lines: str | Column) -> Column:
    """What the message itself says: no quotes and no lines that introduce them."""
    lines = F.col(lines) if isinstance(lines, str) else lines
    introduces = lambda x, i: x["body"].rlike(INTRODUCTION) & (F.coalesce(F.get(lines, i + 1)["level"], F.lit(0)) > 0)
    kept = F.filter(lines, lambda x, i: (x["level"] == 0) & ~introduces(x, i))
    return F.trim(F.array_join(F.transform(kept, lambda x: x["body"]), "\n"), F.lit("\r\n \t"))


def _plain_lines(lines: str) -> Column:
    """The lines with a word as ``(level, plain)``, without those that introduce a quote.

    Case, punctuation and white space don't count.
    """
    letters = lambda x: F.regexp_replace(F.lower(x["body"]), r"[^\p{L}\p{N}]+", "")
    introduces = lambda x, i: x["body"].rlike(INTRODUCTION) & (F.coalesce(F.get(lines, i + 1)["level"], F.lit(0)) > x["level"])
    return F.transform(
        F.filter(lines, lambda x, i: x["body"].rlike(WORD) & ~introduces(x, i)),
        lambda x: F.struct(x["level"].alias("level"), F.coalesce(F.nullif(letters(x), F.lit("")), x["body"]).alias("plain")),
    )


def _passages(parsed: DataFrame, quoted: bool) -> DataFrame:
    """Hashes of what a message quotes (or wrote itself), the most specific with the lowest ``rank``.

    Rank 0 is a level's whole text with the whole level below, 1 the same with only that level's first line,
    2 the whole text and 3 a single line.  Whole texts are joined without line ends, so wrapping doesn't matter.
    """
    plain = parsed.select("message_id", "sent", _plain_lines("lines").alias("lines"))
    levels = F.array_distinct(F.filter("lines.level", lambda n: (n > 0) if quoted else (n == 0)))
    at = lambda n: F.transform(F.filter("lines", lambda x: x["level"] == n), lambda x: x["plain"])
    texts = plain.select("message_id", "sent", "lines", F.explode(levels).alias("level")).select(
        "message_id", "sent", "level", at(F.col("level")).alias("own"), at(F.col("level") + 1).alias("below")
    )
    whole, below = F.array_join("own", ""), F.array_join("below", "")
    passage = lambda rank, text, *more: F.struct(
        F.lit(rank).alias("rank"), F.xxhash64(F.lit(rank), text, *more).alias("passage"), F.length(text).alias("size")
    )
    specific = F.array(passage(0, whole, below), passage(1, whole, F.get("below", F.lit(0))), passage(2, whole))
    single = F.transform("own", lambda x: passage(3, x))
    return texts.select("message_id", "sent", "level", F.explode(F.concat(specific, single)).alias("_p")).select(
        "message_id", "sent", "level", "_p.*"
    )


def _between_repeats(asked: DataFrame, written: DataFrame) -> DataFrame:
    """``passage, sent, original``: the latest original before each of these times.

    A common passage can fill many tasks, so its times are sorted in blocks; what a block has last is carried on to
    the next ones.
    """
    asked = asked.select("passage", "sent").distinct()
    repeated = written.join(asked.select("passage").distinct(), "passage", "left_semi")
    times = repeated.unionByName(asked, allowMissingColumns=True).groupBy("passage", "sent").agg(F.max("message_id").alias("message_id"))
    own = F.when(F.col("message_id").isNotNull(), F.struct("sent", "message_id"))
    blocks = reliable_checkpoint(
        times.repartitionByRange("passage", "sent").select("passage", "sent", own.alias("own"), F.spark_partition_id().alias("block"))
    )
    earlier = lambda *keys: Window.partitionBy("passage", *keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.groupBy("passage", "block").agg(F.max("own").alias("_last")).select(
        "passage", "block", F.max("_last").over(earlier().orderBy("block")).alias("_carried")
    )
    inside = blocks.withColumn("_inside", F.last("own", ignorenulls=True).over(earlier("block").orderBy("sent")))
    return inside.join(carried, ["passage", "block"]).select("passage", "sent", F.coalesce("_inside", "_carried").alias("original"))


def reply_links(parsed: DataFrame) -> DataFrame:
    """``message_id, parent_id, parent_sent``: what each message replies to.

    Of several messages that wrote a passage, the latest before the reply is its original, so conversations that
    open alike stay apart and replies always follow their originals.  Of a level's passages the most specific that
    has an original decides, then the longest.
    """
    written = reliable_checkpoint(
        _passages(parsed, quoted=False).where("message_id is not null and sent is not null").select("passage", "sent", "message_id")
    )
    message = F.struct("sent", "message_id")
    ends = written.groupBy("passage").agg(F.min("sent").alias("_first"), F.max(message).alias("original"))
    quoted = reliable_checkpoint(_passages(parsed, quoted=True).join(ends, "passage").where("_first < sent").drop("_first"))
    found, between = quoted.where("original.sent < sent"), quoted.where("original.sent >= sent").drop("original")
    if not between.isEmpty():
        found = found.unionByName(between.join(_between_repeats(between, written), ["passage", "sent"]))
    best = F.max(
        F.struct(-F.col("level"), -F.col("rank"), "size", F.col("original.sent").alias("parent_sent"), F.col("original.message_id").alias("parent_id"))
    )
    return found.groupBy("message_id").agg(best.alias("best")).select("message_id", "best.parent_id", "best.parent_sent")


def conversation_roots(parsed: DataFrame, links: DataFrame) -> DataFrame:
    """``message_id, parent_id, conversation_id, depth``.

    Each round doubles the steps followed, and only messages that haven't reached a first message take part in
    the next.  An id that was sent several times counts from its first time, so links can't form a circle.
    """
    ids = parsed.where("message_id is not null").groupBy("message_id").agg(F.min("sent").alias("_first"))
    parent = F.when(F.col("parent_sent") < F.col("_first"), F.col("parent_id"))
    nodes = ids.join(links, "message_id", "left").select("message_id", parent.alias("parent_id")).select(
        "message_id",
        "parent_id",
        F.coalesce("parent_id", "message_id").alias("up"),
        F.col("parent_id").isNotNull().cast("int").alias("depth"),
        F.col("parent_id").isNull().alias("arrived"),
    )
    arrived = None
    while True:
        nodes = reliable_checkpoint(nodes)
        resting, moving = nodes.where("arrived"), nodes.where("not arrived")
        known = nodes if arrived is None else arrived.union(nodes)
        arrived = resting if arrived is None else arrived.union(resting)
        if moving.isEmpty():
            return arrived.drop("arrived").withColumnRenamed("up", "conversation_id")
        above = known.select(
            F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("arrived").alias("_arrived")
        )
        nodes = moving.drop("arrived").join(above, "up").select(
            "message_id", "parent_id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_arrived").alias("arrived")
        )


def rebuild_conversations(
    messages: DataFrame, message_id: str = "message_id", sent: str = "sent", author: str = "author", text: str = "text"
) -> DataFrame:
    """One row per message with its place in a conversation and its text without quotes.

    Returns ``conversation_id`` (the id of the first message), ``depth`` (replies from there), ``sent,
    message_id, parent_id, author, text``; ordered by depth and time, a conversation reads in reply order.
    A message whose quotes have no original starts a conversation, also if its text is NULL or empty.  A
    message without an id is in no conversation, one without a time has no parent.  Rows that share an id
    are one message in a conversation, and each keeps its text.  An empty table gives no rows.
    """
    parsed = reliable_checkpoint(
        messages.select(
            F.col(message_id).alias("message_id"), F.col(sent).alias("sent"), F.col(author).alias("author"), quote_lines(text).alias("lines")
        )
    )
    placed = conversation_roots(parsed, reply_links(parsed))
    return parsed.join(placed, "message_id", "left").select(
        "conversation_id", "depth", "sent", "message_id", "parent_id", "author", own_text("lines").alias("text")
    )
