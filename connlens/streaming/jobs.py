"""Streaming jobs over connection records and log lines."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from connlens.functions import handshake as H
from connlens.functions import time as T
from connlens.operators.connections import connection_records
from connlens.operators.handshake import half_open_peaks, verdict_columns
from connlens.operators.reputation import candidate_ends, known_address_rows, enrich_connections
from connlens.schemas import CONNECTION_COLUMNS
from connlens.session import reliable_checkpoint
from connlens.sources.zeek import HEADER_PREFIX, LOG_EXTENSION, parse_log_lines, read_log_files
from connlens.streaming.common import (
    compact_partials,
    foreach_batch_query,
    read_batch,
    read_batches,
    read_partial_sums,
    run_to_end,
    write_batch,
)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    output: str


def _file_sink(stream: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    writer = stream.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).option(
        "path", paths.output
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


# --- enrichment and the lookup work list -----------------------------------


def stream_enrich(records: DataFrame, reputation: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Enrich a stream of sensor records against the reputation known at start.

    A stream-static left join per end; the file sink commits every batch
    exactly once.  Read the result with ``spark.read.parquet(paths.output)``.
    """
    conn = connection_records(records).select(*CONNECTION_COLUMNS)
    return _file_sink(enrich_connections(conn, reputation), paths, trigger_once)


def known_addresses(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Addresses with a cache row or a usable answer."""
    return known_address_rows(cache, responses).distinct()


def stream_pending(records: DataFrame, known: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Emit every external address that needs a lookup, once over the whole stream.

    ``known`` addresses (see ``known_addresses``) are removed by a
    stream-static anti join; ``dropDuplicates`` keeps the addresses already
    emitted in the checkpointed state, so none is emitted twice, also across
    restarts.
    """
    conn = connection_records(records)
    ends = candidate_ends(conn).join(known, "ip", "left_anti").dropDuplicates(["ip"])
    return _file_sink(ends, paths, trigger_once)


# --- counts kept as per-batch partial aggregates ----------------------------

_TIMELINE_PARTIAL = StructType(
    [
        StructField("dst", StringType()),
        StructField("dst_port", LongType()),
        StructField("minute", LongType()),
        StructField("syn_count", LongType()),
        StructField("ack_count", LongType()),
    ]
)
_SCAN_PARTIAL = StructType(
    [
        StructField("day", LongType()),
        StructField("dst", StringType()),
        StructField("dst_port", LongType()),
        StructField("syn_count", LongType()),
        StructField("ack_count", LongType()),
    ]
)
_TOTALS_PARTIAL = StructType(
    [
        StructField("connections", LongType()),
        StructField("sent_bytes", LongType()),
        StructField("received_bytes", LongType()),
    ]
)


def _counts():
    state = F.col("conn_state")
    return [
        F.count_if(H.is_syn(state)).cast("bigint").alias("syn_count"),
        F.count_if(H.is_ack(state)).cast("bigint").alias("ack_count"),
    ]


def _partial_query(stream: DataFrame, partial, paths: StreamPaths, trigger_once: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), paths.output, batch_id)

    return foreach_batch_query(stream, handle, paths.checkpoint, trigger_once)


def stream_handshake_timeline(records: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Per-minute failed and established counts per destination and port."""

    def partial(batch: DataFrame) -> DataFrame:
        sec = T.epoch_second(F.col("ts"))
        rows = batch.where(F.col("conn_state").isNotNull())
        return rows.groupBy(
            F.col("id_resp_h").alias("dst"),
            F.col("id_resp_p").cast("bigint").alias("dst_port"),
            T.bucket_second(sec, "minute").alias("minute"),
        ).agg(*_counts())

    return _partial_query(records, partial, paths, trigger_once)


_TIMELINE_KEYS = ["dst", "dst_port", "minute"]
_SCAN_KEYS = ["day", "dst", "dst_port"]
_COUNTS = ["syn_count", "ack_count"]
_TOTALS = ["connections", "sent_bytes", "received_bytes"]


def compact_handshake_timeline(spark: SparkSession, output: str, upto: int) -> None:
    """Fold the timeline's partial counts up to batch ``upto`` into one table."""
    compact_partials(spark, output, _TIMELINE_PARTIAL, _TIMELINE_KEYS, _COUNTS, upto)


def compact_syn_flood_scan(spark: SparkSession, output: str, upto: int) -> None:
    compact_partials(spark, output, _SCAN_PARTIAL, _SCAN_KEYS, _COUNTS, upto)


def compact_traffic_totals(spark: SparkSession, output: str, upto: int) -> None:
    compact_partials(spark, output, _TOTALS_PARTIAL, [], _TOTALS, upto)


def read_handshake_timeline(spark: SparkSession, output: str) -> DataFrame:
    """The timeline so far: the partial counts added up."""
    agg = read_partial_sums(spark, output, _TIMELINE_PARTIAL, _TIMELINE_KEYS, _COUNTS)
    agg = agg.where((F.col("syn_count") > 0) | (F.col("ack_count") > 0))
    return agg.select(
        "dst",
        F.col("dst_port").cast("int").alias("dst_port"),
        T.to_timestamp(F.col("minute")).alias("time_group"),
        "syn_count",
        "ack_count",
    )


def stream_syn_flood_scan(records: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Per (day, destination, port) counts for the flood verdicts."""

    def partial(batch: DataFrame) -> DataFrame:
        day = T.epoch_day(T.epoch_second(F.col("ts"))).cast("bigint").alias("day")
        return batch.groupBy(day, F.col("id_resp_h").alias("dst"), F.col("id_resp_p").cast("bigint").alias("dst_port")).agg(
            *_counts()
        )

    return _partial_query(records, partial, paths, trigger_once)


def read_syn_flood_scan(spark: SparkSession, output: str) -> DataFrame:
    """Flood verdicts of every (date, dst, dst_port) seen so far."""
    agg = read_partial_sums(spark, output, _SCAN_PARTIAL, _SCAN_KEYS, _COUNTS)
    return agg.select(
        T.date_label_of_day(F.col("day").cast("int")).alias("date"),
        "dst",
        F.col("dst_port").cast("int").alias("dst_port"),
        *verdict_columns("syn_count", "ack_count"),
    )


def stream_traffic_totals(records: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Running connection count and IP bytes in each direction."""

    def partial(batch: DataFrame) -> DataFrame:
        return batch.agg(
            F.count("*").cast("bigint").alias("connections"),
            F.coalesce(F.sum("orig_ip_bytes"), F.lit(0)).cast("bigint").alias("sent_bytes"),
            F.coalesce(F.sum("resp_ip_bytes"), F.lit(0)).cast("bigint").alias("received_bytes"),
        )

    return _partial_query(records, partial, paths, trigger_once)


def read_traffic_totals(spark: SparkSession, output: str) -> DataFrame:
    parts = read_partial_sums(spark, output, _TOTALS_PARTIAL, [], _TOTALS)
    return parts.agg(
        F.coalesce(F.sum("connections"), F.lit(0)).cast("bigint").alias("connections"),
        F.coalesce(F.sum("sent_bytes"), F.lit(0)).cast("bigint").alias("sent_bytes"),
        F.coalesce(F.sum("received_bytes"), F.lit(0)).cast("bigint").alias("received_bytes"),
    )


# --- half-open connections ---------------------------------------------------

_HALF_OPEN_PARTIAL = StructType(
    [
        StructField("dst", StringType()),
        StructField("dst_port", LongType()),
        StructField("client", StringType()),
        StructField("second", LongType()),
        StructField("started", LongType()),
    ]
)
_HALF_OPEN_KEYS = ["dst", "dst_port", "client", "second"]


def stream_half_open(records: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Half-open TCP connections that began per service, client and second, each ``uid`` once.

    The connections seen so far are kept in the checkpointed state, so copies don't count
    again in later batches or after a restart.
    """
    half_open = records.where((F.col("proto") == "tcp") & (F.col("conn_state") == "S0")).dropDuplicates(["uid"])

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            F.col("id_resp_h").alias("dst"),
            F.col("id_resp_p").cast("bigint").alias("dst_port"),
            F.col("id_orig_h").alias("client"),
            T.epoch_second(F.col("ts")).alias("second"),
        ).agg(F.count("*").alias("started"))

    return _partial_query(half_open, partial, paths, trigger_once)


def compact_half_open(spark: SparkSession, output: str, upto: int) -> None:
    """Fold the half-open connections up to batch ``upto`` into one table."""
    compact_partials(spark, output, _HALF_OPEN_PARTIAL, _HALF_OPEN_KEYS, ["started"], upto)


def read_half_open_peaks(spark: SparkSession, output: str) -> DataFrame:
    """The most half-open connections, and clients holding them, that each service had at once so far."""
    return half_open_peaks(read_partial_sums(spark, output, _HALF_OPEN_PARTIAL, _HALF_OPEN_KEYS, ["started"]))


# --- log ingestion ----------------------------------------------------------

_LINE_SCHEMA = StructType(
    [StructField("file", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)
_REJECT_SCHEMA = StructType(
    [StructField("file", StringType()), StructField("line_no", LongType()), StructField("reason", StringType())]
)


@dataclass
class IngestStreamPaths:
    checkpoint: str
    output: str
    rejects: str
    headers: str
    waiting: str


def _known_headers(pending: DataFrame) -> DataFrame:
    """``(file, line_no, line)``: the first ``#fields`` line of each file of ``pending`` that certainly is its first.

    A file's later header may arrive before its first one, so a header counts once every line before it,
    from number 1 on, has arrived.
    """
    first = pending.where(F.col("line").startswith(HEADER_PREFIX)).groupBy("file").agg(F.min(F.struct("line_no", "line")).alias("_h"))
    first = first.select("file", F.col("_h.line_no").alias("line_no"), F.col("_h.line").alias("line"))
    before = pending.select("file", F.col("line_no").alias("_no")).join(first, "file").where(F.col("_no") <= F.col("line_no"))
    arrived = before.groupBy("file", "line_no", "line").agg(F.count_distinct("_no").alias("_n"))
    return arrived.where(F.col("_n") == F.col("line_no")).drop("_n")


def _load_lines(pending: DataFrame, headers: DataFrame, reputation: DataFrame, paths: IngestStreamPaths, batch_id: int) -> None:
    """Parse the lines of files with a known header, and write the others to wait."""
    is_log = F.col("file").endswith(LOG_EXTENSION)
    known = headers.select("file").distinct()
    ready = pending.join(known, "file", "left_semi").where(~F.col("line").startswith(HEADER_PREFIX))
    # The header of a file whose lines are all comments is parsed too: it may lack a field.
    own = headers.join(pending.select("file").distinct(), "file", "left_semi")
    parsed = parse_log_lines(ready.unionByName(pending.where(~is_log)).unionByName(own))
    conn = connection_records(parsed.records).select(*CONNECTION_COLUMNS)
    write_batch(enrich_connections(conn, reputation), paths.output, batch_id)
    write_batch(parsed.rejects, paths.rejects, batch_id)
    write_batch(pending.where(is_log).join(known, "file", "left_anti"), paths.waiting, batch_id)


def _ingest_batch(lines: DataFrame, reputation: DataFrame, paths: IngestStreamPaths, batch_id: int) -> None:
    """Load one batch of lines, and those of earlier batches whose header it completes."""
    spark = lines.sparkSession
    pending = lines.unionByName(read_batch(spark, paths.waiting, _LINE_SCHEMA, batch_id - 1))
    earlier = read_batches(spark, paths.headers, _LINE_SCHEMA, upto=batch_id - 1).drop("batch_id")
    write_batch(_known_headers(pending.join(earlier, "file", "left_anti")), paths.headers, batch_id)
    headers = read_batches(spark, paths.headers, _LINE_SCHEMA, upto=batch_id).drop("batch_id")
    _load_lines(pending, headers, reputation, paths, batch_id)


def stream_ingest_logs(lines: DataFrame, reputation: DataFrame, paths: IngestStreamPaths, trigger_once=True):
    """Load log lines as they arrive, in any order, into the connections table.

    Lines of a file wait until its first ``#fields`` line and all lines before that have arrived; the header
    then joins the header table, and the file's lines are parsed with it, those of later batches at once.
    Every table is written under the batch id, so a replayed batch replaces its own output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(batch.select("file", "line_no", "line"), reputation, paths, batch_id)

    return foreach_batch_query(lines, handle, paths.checkpoint, trigger_once)


def stream_ingest_log_files(files: DataFrame, reputation: DataFrame, paths: IngestStreamPaths, trigger_once=True):
    """Load raw log files as they arrive (see ``read_log_file_stream``) into the connections table.

    Each batch reads its files by line, in as many tasks as their size asks for, so a log may be
    larger than the memory of a task.
    """
    spark = files.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The names of one batch's files, which the file stream itself lists on the driver.
        arrived = [re.sub(r"([\\*?\[\]{}])", r"\\\1", row.path) for row in batch.collect()]
        lines = reliable_checkpoint(read_log_files(spark, arrived)) if arrived else spark.createDataFrame([], _LINE_SCHEMA)
        _ingest_batch(lines, reputation, paths, batch_id)

    return foreach_batch_query(files, handle, paths.checkpoint, trigger_once)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    from connlens.schemas import CONNECTION_SCHEMA

    return read_batches(spark, output, CONNECTION_SCHEMA).select(*CONNECTION_COLUMNS)


def read_ingest_rejects(spark: SparkSession, paths: IngestStreamPaths, last_batch: int) -> DataFrame:
    """Rejections so far; files still waiting for a header count as lacking fields."""
    rejects = read_batches(spark, paths.rejects, _REJECT_SCHEMA).drop("batch_id").distinct()
    waiting = read_batch(spark, paths.waiting, _LINE_SCHEMA, last_batch)
    headless = waiting.select("file").distinct().select(
        "file", F.lit(None).cast("bigint").alias("line_no"), F.lit("missing_field").alias("reason")
    )
    return rejects.unionByName(headless)
