"""The inputs every job starts from, read lazily from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.operators.connections import connection_records
from connlens.operators.reputation import enrich_connections, merge_reputation
from connlens.session import use_utc
from connlens.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder, read in a session that shows timestamps in UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, name)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor records of ``conn_log`` in the connections layout, with ``ts``."""
    use_utc(spark)
    return connection_records(read_table(spark, data_dir, "conn_log"))


def reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reputation table: the cache, plus stored answers for uncached addresses."""
    return merge_reputation(table(spark, data_dir, "reputation_cache"), table(spark, data_dir, "reputation_responses"))


def enriched(spark: SparkSession, data_dir: str, keep_source_rating: bool = False) -> DataFrame:
    """Connections with both ends enriched (and ``ts`` kept)."""
    return enrich_connections(records(spark, data_dir), reputation(spark, data_dir), keep_source_rating)
