"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one
before kept.  NULL and empty texts fail the quality rules, so later stages only see
texts with words; repeated rows are judged alike and end as one document; an empty table
gives no sequences.  ``run`` saves every stage's result as a table in the shared folder,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm.line_dedup import remove_repeated_lines
from connlens.llm.near_dedup import keep_one_per_class
from connlens.llm.packing import pack_documents
from connlens.llm.quality_rules import keep_good_documents
from connlens.llm.source_mix import mix_documents
from connlens.session import fresh_work_dir
from connlens.sources.tables import read_table


def _with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars``, if there is such a column, after texts have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _with_lengths(keep_good_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line but for a few edits."""
    return _with_lengths(remove_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_class(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until their sources reach the target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    work = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
