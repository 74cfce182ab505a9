"""Exact deduplication by content-defined chunk recipes.

Two texts are equal when they are identical after deleting all white space.
Long documents are never moved to compare them.  Each text is cut, where it
stands, into chunks whose ends depend on the content; only a 64-bit name and a
SHA-256 digest of each chunk travel.  A name that stands for two different
digests is told apart by the digest's rank, so an identifier always means one
chunk content.  Documents with the same ordered list of identifiers are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm.text import whole_text, without_spaces
from connlens.session import reliable_checkpoint
from connlens.sources.tables import read_table

# A chunk ends at the first sentence end after MIN_CHUNK characters, or at MAX_CHUNK characters.
MIN_CHUNK = 1024
MAX_CHUNK = 16384


def chunk_pattern(min_chunk: int = MIN_CHUNK, max_chunk: int = MAX_CHUNK) -> str:
    return rf"(?s).{{{min_chunk},{max_chunk - 1}}}?[.!?。]|.{{1,{max_chunk}}}"


def chunked_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``row_id, doc_id, n_chars, text_sha256, chunks`` where ``chunks`` lists
    ``(name, digest)`` in order.  An empty or NULL text has one empty chunk."""
    bare = F.when(F.col("_bare") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("_bare", F.lit(chunk_pattern()), F.lit(0))
    )
    return (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.length(whole_text(text)).cast("long").alias("n_chars"),
            without_spaces(whole_text(text)).alias("_bare"),
        )
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "n_chars",
            F.sha2("_bare", 256).alias("text_sha256"),
            F.transform(
                bare, lambda c: F.struct(F.xxhash64(c).alias("name"), F.unhex(F.sha2(c, 256)).alias("digest"))
            ).alias("chunks"),
        )
    )


def chunk_recipes(chunked: DataFrame) -> DataFrame:
    """``row_id, recipe``: the ordered verified chunk identifiers of every document."""
    places = chunked.select("row_id", F.posexplode("chunks").alias("place", "chunk")).select(
        "row_id", "place", "chunk.name", "chunk.digest"
    )
    contents = places.groupBy("name", "digest").agg(F.lit(1).alias("_one"))
    clashing = (
        contents.groupBy("name")
        .agg(F.min("digest").alias("_low"), F.max("digest").alias("_high"), F.collect_list("digest").alias("_digests"))
        .where("_low <> _high")
        .select("name", F.sort_array("_digests").alias("_digests"))
    )
    identified = places.join(clashing, "name", "left").select(
        "row_id",
        F.struct(
            "place", "name", F.coalesce(F.array_position("_digests", F.col("digest")), F.lit(1)).alias("rank")
        ).alias("chunk"),
    )
    return identified.groupBy("row_id").agg(
        F.transform(F.sort_array(F.collect_list("chunk")), lambda c: F.struct(c["name"], c["rank"])).alias("recipe")
    )


def group_equal_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Find the documents whose texts are equal apart from white space.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal
    texts the row with the most characters stays, then the one with the smallest id (a NULL id comes
    last); of rows that tie in both, one stays.  NULL texts are empty texts, and all empty texts are
    equal.  An empty table gives no rows; other columns of ``docs`` are ignored.
    """
    chunked = reliable_checkpoint(chunked_documents(docs, text, doc_id))
    rows = reliable_checkpoint(chunked.drop("chunks").join(chunk_recipes(chunked), "row_id"))
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_id"))
    groups = rows.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(order).alias("_first")).select(
        "recipe", "group_size", F.col("_first.doc_id").alias("keep_id"), F.col("_first.row_id").alias("_keep_row")
    )
    # Saved first, so that the join below stands alone and adaptive execution can split a recipe with many rows.
    return rows.join(reliable_checkpoint(groups), "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("_keep_row")).alias("kept"), "text_sha256"
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, with the row of each group that stays."""
    return group_equal_texts(read_table(spark, data_dir, "documents"))
