"""Quality rules: text statistics and cross-document line frequency.

Base rules look at one text at a time: too few words, or too many words inside
repeated eight-word windows.  The main rule looks across documents: a normalised
line that many different documents of one host carry (menus, notices, licence
lines) is boilerplate.  Boilerplate lines are removed, and a document that they
make up almost entirely is rejected.

Copies of one document would make all of its lines look like boilerplate, so a group of
copies and near copies counts as one document.  Each document has sketches, the smallest
hashes of its eight-word windows.  Documents of a host that share enough of them are
copies, and each of n copies counts 1/n.  A shared notice alone does not make copies of
the documents around it, unless it is most of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm.text import WORD, whole_text, words
from connlens.session import reliable_checkpoint
from connlens.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line is boilerplate when more than so many different documents of a host carry it.
MAX_DOCUMENTS = 20
# A document is rejected when less than this share of its letters remains.
MIN_REMAINING = 0.3

# A document's sketches, and the share of them that copies have in common.
SKETCHES = 16
COPIED = 0.3

SYMBOLS = r"[#*$%&|<>]"


def _windows(hashes: Column, size: int = WINDOW) -> Column:
    """A hash of every run of ``size`` words."""
    run = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])
    return F.when(F.size(hashes) < size, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - size), run)
    )


def _repeated_words(windows: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows that occur at least twice in the text.

    Sorting the windows with their places puts equal ones side by side; the places of repeated
    windows, in order, then each add the words up to the next one, at most ``size``.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = lambda s: F.sort_array(
        F.transform(
            F.filter(
                s,
                lambda w, k: (w["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True)
                | ((k > 0) & (w["h"] == F.get(s, k - 1)["h"])).eqNullSafe(True),
            ),
            lambda w: w["i"],
        )
    )
    covered = lambda p: F.aggregate(
        p,
        F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    with_value = lambda value, f: F.get(F.transform(F.array(value), f), 0)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        with_value(placed, lambda s: covered(places(s)))
    )


def text_statistics(docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Per document the base statistics, its sketches and its normalised lines (hash and number of letters).

    Lines are compared by their letters alone, in lower case.
    """
    letters_only = F.regexp_replace(F.lower("_text"), r"[^\n\p{L}]+", "")
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), whole_text(text).alias("_text"))
        .select(
            "*",
            words(F.col("_text")).alias("_words"),
            F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD)).alias("_lines"),
            letters_only.alias("_letters"),
        )
        .select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
        .select("*", _windows(F.col("_hashes")).alias("_windows"))
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "host",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
            F.slice(F.sort_array("_windows"), 1, SKETCHES).alias("sketches"),
            F.transform(
                F.split("_letters", "\n"), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("letters"))
            ).alias("lines"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
    )


def copy_counts(statistics: DataFrame) -> DataFrame:
    """``row_id, copies``: how many documents of its host are copies of a document, for those with more than one."""
    of_host = lambda sketch: F.xxhash64(F.col("host").isNull(), F.col("host"), sketch)
    # Texts without a window are copies if all their lines are equal.
    sketches = F.when(F.size("sketches") > 0, F.array_distinct("sketches")).otherwise(F.array(F.xxhash64("lines.line")))
    sketches = statistics.select("row_id", "host", sketches.alias("sketches")).select(
        "row_id",
        F.ceil(F.size("sketches") * COPIED).cast("int").alias("_least"),
        F.explode(F.transform("sketches", of_host)).alias("sketch"),
    )
    shared = sketches.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    # Sorted, the place after the least number of common sketches tells how many documents have that many in common.
    counts = sketches.join(shared, "sketch").groupBy("row_id", "_least").agg(F.sort_array(F.collect_list("n"), asc=False).alias("_n"))
    return counts.select("row_id", F.get("_n", F.col("_least") - 1).alias("copies")).where("copies > 1")


def boilerplate_lines(statistics: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host, line``: normalised lines carried by more than ``max_documents`` different documents of a host."""
    weighed = statistics.join(copy_counts(statistics), "row_id", "left")
    lines = F.array_distinct(F.filter("lines", lambda x: x["letters"] > 0)["line"])
    carried = weighed.select("host", (1 / F.coalesce("copies", F.lit(1))).alias("_weight"), F.explode(lines).alias("line"))
    # The small addition keeps rounding from deciding.
    return carried.groupBy("host", "line").agg(F.sum("_weight").alias("_documents")).where(
        F.col("_documents") > max_documents + 1e-6
    ).select("host", "line")


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    letters, boilerplate_letters, boilerplate`` (the numbers, from 0, of the lines to remove).  NULL
    and empty texts have no words and fail the base rule.  A NULL host is a host of its own.  Repeated
    rows get equal verdicts.  An empty table gives no rows; other columns of ``docs`` are ignored.
    """
    measured = reliable_checkpoint(text_statistics(docs, text, host, doc_id))
    common = boilerplate_lines(measured).select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    placed = measured.select("row_id", "host", F.posexplode("lines").alias("place", "_part")).select(
        "row_id", "host", "place", F.col("_part.line").alias("line"), F.col("_part.letters").alias("letters")
    )
    removed = (
        placed.join(common, placed["host"].eqNullSafe(common["_host"]) & (placed["line"] == common["_line"]), "left_semi")
        .groupBy("row_id")
        .agg(F.sum("letters").alias("boilerplate_letters"), F.sort_array(F.collect_list("place")).alias("boilerplate"))
    )
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["letters"])
    judged = measured.withColumn("letters", total).drop("lines", "sketches").join(removed, "row_id", "left").withColumns(
        {
            "boilerplate_letters": F.coalesce("boilerplate_letters", F.lit(0).cast("long")),
            "boilerplate": F.coalesce("boilerplate", F.array().cast("array<int>")),
        }
    )
    enough = F.col("letters") - F.col("boilerplate_letters") >= F.col("letters") * F.lit(MIN_REMAINING)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & enough).alias("kept"), "letters", "boilerplate_letters", "boilerplate", "host",
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The documents that pass the rules, without their boilerplate lines; columns as in ``docs``.

    Verdicts are joined by document id and a hash of the text, so rows that share an id but not a text
    are judged apart, and repeated rows stay repeated.
    """
    columns = docs.columns
    keyed = docs.select(
        F.struct(*columns).alias("_doc"), F.col(doc_id).alias("_id"), F.xxhash64(F.col(text), F.col(host)).alias("_text_hash")
    )
    hashed = docs.select(
        F.struct(F.col(doc_id), F.xxhash64(F.col(text), F.col(host))).alias("_key"), F.col(text), F.col(host)
    )
    verdicts = (
        judge_documents(hashed, text, host, "_key")
        .where("kept")
        .groupBy("doc_id")
        .agg(F.first("boilerplate").alias("_remove"))
        .select(F.col("doc_id.*"), "_remove")
        .toDF("_kept_id", "_kept_hash", "_remove")
    )
    joined = keyed.join(
        verdicts, keyed["_id"].eqNullSafe(verdicts["_kept_id"]) & (keyed["_text_hash"] == verdicts["_kept_hash"])
    )
    cleaned = F.when(F.size("_remove") == 0, F.col(f"_doc.{text}")).otherwise(
        F.array_join(
            F.filter(F.split(F.col(f"_doc.{text}"), "\n"), lambda x, i: ~F.array_contains(F.col("_remove"), i)), "\n"
        )
    )
    return joined.select(*[cleaned.alias(c) if c == text else F.col("_doc").getField(c).alias(c) for c in columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document in ``documents``; its source counts as its host."""
    return judge_documents(read_table(spark, data_dir, "documents"))
