"""Stream sources, sinks and the per-batch table layout."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


BATCH_COLUMN = "batch_id"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` (files matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_log_file_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of raw log files as they arrive in ``folder``, for ``stream_ingest_log_files``.

    Only the names go through the stream; the files' content is not read here.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


ATTEMPT_COLUMN = "attempt"


def _attempt_name() -> str:
    # Sortable by time, unique across writers.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's table as a new attempt under ``batch_id=<id>``.

    A replayed batch writes another attempt beside the first one instead of
    replacing it; readers take the newest complete attempt of each batch, and
    replays compute the same rows, so every batch counts once.
    """
    df.write.mode("errorifexists").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={_attempt_name()}")


def _complete_attempts(spark: SparkSession, pattern: str) -> dict[int, str]:
    """Newest complete attempt folder per ``<key>=<n>`` folder matching ``pattern``."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{pattern}/{ATTEMPT_COLUMN}=*/_SUCCESS")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(glob) or []
    chosen: dict[int, str] = {}
    for status in found:
        attempt = status.getPath().getParent()
        key = int(attempt.getParent().getName().split("=", 1)[1])
        path = attempt.toString()
        if key not in chosen or path > chosen[key]:
            chosen[key] = path
    return chosen


def read_batches(spark: SparkSession, folder: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """The newest complete attempt of every batch of a folder (optionally only
    batches ``<= upto``), with its ``batch_id``."""
    chosen = _complete_attempts(spark, f"{folder}/{BATCH_COLUMN}=*")
    paths = [p for b, p in sorted(chosen.items()) if upto is None or b <= upto]
    if not paths:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("int"))
    df = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    return df.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("int")).drop(ATTEMPT_COLUMN)


def read_batch(spark: SparkSession, folder: str, schema: StructType, batch_id: int) -> DataFrame:
    """One batch's table (its newest complete attempt), or an empty one."""
    chosen = _complete_attempts(spark, f"{folder}/{BATCH_COLUMN}={batch_id}") if batch_id >= 0 else {}
    if batch_id not in chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(chosen[batch_id])


def foreach_batch_query(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


BASE_FOLDER = "_base"


def _latest_base(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """The newest complete compaction of a folder: the batch it reaches and its path."""
    chosen = _complete_attempts(spark, f"{folder}/{BASE_FOLDER}/upto=*")
    if not chosen:
        return None
    upto = max(chosen)
    return upto, chosen[upto]


def _folded(
    spark: SparkSession, folder: str, schema: StructType, keys: list[str], sums: list[str], upto: int | None
) -> DataFrame:
    """Partials of batches after the newest compaction (and up to ``upto``),
    unioned with that compaction, summed per key."""
    base = _latest_base(spark, folder)
    batches = read_batches(spark, folder, schema, upto)
    if base is not None:
        batches = batches.where(F.col(BATCH_COLUMN) > base[0])
    rows = batches.drop(BATCH_COLUMN)
    if base is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(base[1]))
    aggs = [F.sum(c).cast("bigint").alias(c) for c in sums]
    return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)


def read_partial_sums(
    spark: SparkSession, folder: str, schema: StructType, keys: list[str], sums: list[str]
) -> DataFrame:
    """The per-batch partial aggregates of a folder added up per key.

    Batches already folded into the newest compaction are read from it, the
    rest from their own folders, so the read cost stays bounded by the number
    of keys plus the batches since the last compaction.
    """
    return _folded(spark, folder, schema, keys, sums, None)


def compact_partials(
    spark: SparkSession, folder: str, schema: StructType, keys: list[str], sums: list[str], upto: int
) -> None:
    """Fold the partial aggregates of batches up to ``upto`` into one table.

    The new compaction is written beside the old ones and becomes visible
    only when complete (Spark's ``_SUCCESS`` marker), so readers never see a
    half-written table; a stopped compaction is simply redone.  Nothing is
    deleted: older compactions and partials stay and are no longer read.
    """
    current = _latest_base(spark, folder)
    if current is not None and current[0] >= upto:
        return
    summed = _folded(spark, folder, schema, keys, sums, upto)
    summed.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(
        f"{folder}/{BASE_FOLDER}/upto={upto}/{ATTEMPT_COLUMN}={_attempt_name()}"
    )
