"""Streaming jobs over a folder of Parquet tables, run to the end of the data.

Each job streams one table of the folder (``availableNow``), keeps its
checkpoint and output under a fresh folder of the session's checkpoint root,
and returns the result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.plans import handshake as handshake_jobs
from connlens.plans import ingest as ingest_jobs
from connlens.plans import reputation as reputation_jobs
from connlens.plans.inputs import reputation, table
from connlens.schemas import CONNECTION_COLUMNS
from connlens.session import checkpoint_root, fresh_work_dir, use_utc
from connlens.streaming import jobs
from connlens.streaming.common import read_stream, run_to_end


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder, one file or a folder of part files, read as a file stream."""
    schema = table(spark, data_dir, name).schema
    # A stream's path must be a folder or a pattern; the braces make the plain name a pattern.
    path = f"{data_dir.rstrip('/')}/{{{name}}}.parquet"
    return read_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def _paths(spark: SparkSession, purpose: str) -> jobs.StreamPaths:
    base = fresh_work_dir(spark, purpose)
    return jobs.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def frozen(df: DataFrame) -> DataFrame:
    """A static side as it is when the stream starts, saved to reliable storage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stream_enrich_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich conn_log as a stream against the reputation at start; the sink read back."""
    use_utc(spark)
    paths = _paths(spark, "stream-enrich")
    rep = frozen(reputation(spark, data_dir))
    run_to_end(jobs.stream_enrich(table_stream(spark, data_dir, "conn_log"), rep, paths))
    return spark.read.parquet(paths.output).select(*CONNECTION_COLUMNS)


def stream_pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lookup work list, each address once; the sink read back."""
    paths = _paths(spark, "stream-pending")
    known = frozen(
        jobs.known_addresses(
            table(spark, data_dir, "reputation_cache"), table(spark, data_dir, "reputation_responses")
        )
    )
    run_to_end(jobs.stream_pending(table_stream(spark, data_dir, "conn_log"), known, paths))
    return spark.read.parquet(paths.output)


def stream_handshake_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-minute handshake counts of a conn_log stream; the sums so far."""
    paths = _paths(spark, "stream-timeline")
    run_to_end(jobs.stream_handshake_timeline(table_stream(spark, data_dir, "conn_log"), paths))
    return jobs.read_handshake_timeline(spark, paths.output)


def stream_syn_flood_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the flood verdicts of a conn_log stream; the verdicts so far."""
    paths = _paths(spark, "stream-scan")
    run_to_end(jobs.stream_syn_flood_scan(table_stream(spark, data_dir, "conn_log"), paths))
    return jobs.read_syn_flood_scan(spark, paths.output)


def stream_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep running connection and byte totals of a conn_log stream."""
    paths = _paths(spark, "stream-totals")
    run_to_end(jobs.stream_traffic_totals(table_stream(spark, data_dir, "conn_log"), paths))
    return jobs.read_traffic_totals(spark, paths.output)


def stream_half_open_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the half-open connections of a conn_log stream; each service's peaks so far."""
    use_utc(spark)
    paths = _paths(spark, "stream-half-open")
    run_to_end(jobs.stream_half_open(table_stream(spark, data_dir, "conn_log"), paths))
    return jobs.read_half_open_peaks(spark, paths.output)


def ingest_paths(spark: SparkSession) -> jobs.IngestStreamPaths:
    """Fresh checkpoint, output, rejection, header and waiting folders for stream ingestion."""
    base = fresh_work_dir(spark, "stream-ingest")
    return jobs.IngestStreamPaths(
        checkpoint=f"{base}/checkpoint",
        output=f"{base}/connections",
        rejects=f"{base}/rejects",
        headers=f"{base}/headers",
        waiting=f"{base}/waiting",
    )


def stream_ingest_zeek_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log_lines into the connections table; the rows loaded."""
    use_utc(spark)
    paths = ingest_paths(spark)
    rep = frozen(reputation(spark, data_dir))
    run_to_end(jobs.stream_ingest_logs(table_stream(spark, data_dir, "log_lines"), rep, paths))
    return jobs.read_ingested(spark, paths.output)


# Once every file has arrived, each stream holds exactly its batch twin's
# rows, so the DuckDB statements are those of the batch jobs.
STREAM_INGEST_ZEEK_LOGS_SQL = ingest_jobs.INGEST_ZEEK_LOGS_SQL
STREAM_ENRICH_CONNECTIONS_SQL = reputation_jobs.ENRICH_CONNECTIONS_SQL
STREAM_HANDSHAKE_TIMELINE_SQL = handshake_jobs.HANDSHAKE_TIMELINE_ALL_SQL
STREAM_SYN_FLOOD_SCAN_SQL = handshake_jobs.SYN_FLOOD_SCAN_SQL
STREAM_PENDING_LOOKUPS_SQL = reputation_jobs.PENDING_LOOKUPS_SQL
STREAM_TRAFFIC_TOTALS_SQL = """
SELECT count(*) AS connections, CAST(coalesce(sum(orig_ip_bytes), 0) AS BIGINT) AS sent_bytes,
       CAST(coalesce(sum(resp_ip_bytes), 0) AS BIGINT) AS received_bytes
FROM conn_log"""
STREAM_HALF_OPEN_PEAKS_SQL = """
WITH half_open AS (
  SELECT id_resp_h AS dst, id_resp_p AS dst_port, id_orig_h AS client, CAST(floor(ts) AS BIGINT) AS began
  FROM conn_log WHERE proto = 'tcp' AND conn_state = 'S0' QUALIFY row_number() OVER (PARTITION BY uid) = 1),
seconds AS (
  SELECT dst, dst_port, s, count(*) AS connections, count(DISTINCT client) AS clients
  FROM (SELECT *, unnest(range(began, began + 60)) AS s FROM half_open) GROUP BY ALL)
SELECT dst, dst_port, max(connections) AS peak_connections, make_timestamp(arg_min(s, [-connections, s]) * 1000000) AS peak_at,
       max(clients) AS peak_clients
FROM seconds GROUP BY dst, dst_port"""
