"""The persistent reputation cache: ``(ip, country, rating)`` rows in Parquet.

The cache only grows.  New addresses are appended; an existing entry is
never rewritten, so several writers can only add duplicate rows, which
``dedupe_cache`` resolves when the cache is read for enrichment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.operators.reputation import new_entries
from connlens.schemas import REPUTATION_COLUMNS, REPUTATION_SCHEMA
from connlens.session import checkpoint_root
from connlens.sources.storage import has_data_files


def read_reputation(spark: SparkSession, path: str) -> DataFrame:
    """The cache as it is, repeated and conflicting rows included.

    A missing cache is an empty table with the same three columns.
    """
    if not has_data_files(spark, path):
        return spark.createDataFrame([], REPUTATION_SCHEMA)
    return spark.read.parquet(path).select(*REPUTATION_COLUMNS)


def append_reputation(new_rows: DataFrame, path: str) -> None:
    """Append rows to the cache; existing files are never touched."""
    new_rows.select(*REPUTATION_COLUMNS).write.mode("append").parquet(path)


def refresh_reputation(spark: SparkSession, cache_path: str, responses: DataFrame) -> DataFrame:
    """Add every address that has a usable answer and no cache row; return the added rows.

    Each new address takes its earliest usable answer (then the smallest
    body).  The additions are checkpointed to reliable storage before they
    are appended, so the write never reads the folder it writes to.  A rerun
    against the updated cache adds and returns nothing; addresses with only
    unusable answers stay pending.
    """
    checkpoint_root(spark)
    cache = read_reputation(spark, cache_path)
    fresh = new_entries(cache, responses).checkpoint(eager=True)
    append_reputation(fresh, cache_path)
    return fresh
