"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and the ratio of target
to size is its repetition rate.  A document is emitted ``floor(rate)`` times plus
once more with the probability of the fraction, decided by a hash of the seed and
the document, so a rerun (or a retried task) takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.llm.text import unit_hash, whole_text, word_count
from connlens.session import reliable_checkpoint
from connlens.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEAT = 2.0
SEED = 20240301


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeat: float = MAX_REPEAT,
) -> DataFrame:
    """Target words and repetition rate of every source.

    ``sizes`` has ``source, source_size`` with one row per source.  Sources in code-point order, NULL
    last, take the ``weights`` in turn and divide ``share`` times all words by them.  No target goes
    above ``max_repeat`` times its source's size; what a source cannot take goes to the others by
    weight.  Sources fill up in the order of size to weight, so running sums over that order find the
    common level at which the rest is shared.  The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    fill = Window.orderBy("_fills_at", "_rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_rank", F.row_number().over(by_name) - 1).withColumn(
        "_weight", F.get(cycle, F.col("_rank") % len(weights))
    )
    ranked = ranked.withColumn("_room", F.col("source_size") * F.lit(float(max_repeat))).withColumn(
        "_fills_at", F.col("_room") / F.col("_weight")
    )
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if exactly the sources before this one were full; the first source that it does not fill sets it.
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_room").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(rest)
    levelled = ranked.withColumn("_level", level)
    common = F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_fills_at", "_rank", "_level"))).over(everything)
    target = F.coalesce(F.least(F.col("_room"), common["_level"] * F.col("_weight")), F.col("_room"))
    return levelled.withColumn("target", target).select(
        "source", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")
    )


def with_copies(docs: DataFrame, targets: DataFrame, draw: str, source: str = "source") -> DataFrame:
    """Add ``source_size, target, copies``: how often the mix takes each document.

    ``draw`` names a column with a number in [0, 1) fixed per document.
    """
    t = targets.select(F.col("source").alias("_source"), F.col("source_size"), F.col("target"), F.col("rate").alias("_rate"))
    whole = F.floor("_rate")
    copies = (whole + (F.col(draw) < F.col("_rate") - whole).cast("int")).cast("int")
    return docs.join(t, docs[source].eqNullSafe(t["_source"]), "left").withColumn("copies", copies).drop("_source", "_rate")


def document_draw(doc_id: str, text: str, seed: int = SEED):
    return unit_hash(F.lit(seed), F.col(doc_id), F.col(text))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: every column of ``docs``, each document as often as the mix takes it.

    NULL and empty texts have no words: they change no target and are repeated like the rest of their
    source; a source without words is dropped.  NULL is a source of its own.  Rows that agree in id and
    text draw alike.
    """
    columns = docs.columns
    sized = docs.groupBy(source).agg(F.sum(word_count(whole_text(text))).alias("source_size"))
    targets = source_targets(reliable_checkpoint(sized.withColumnRenamed(source, "source")))
    inner = docs.select(
        F.struct(*columns).alias("_doc"), F.col(source).alias("_of"), document_draw(doc_id, text).alias("_draw")
    )
    taken = with_copies(inner, targets, "_draw", "_of").where("copies > 0")
    return taken.select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = reliable_checkpoint(
        docs.select(
            "doc_id", "source", word_count(whole_text("text")).alias("size"), document_draw("doc_id", "text").alias("_draw")
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return with_copies(sized, targets, "_draw").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
