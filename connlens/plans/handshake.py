"""SYN-flood jobs over ``conn_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.operators import handshake as ops
from connlens.plans.inputs import records
from connlens.plans.sql_fragments import ACK, DATE_LABEL, MINUTE_TS, SEC, SYN

# The selection the handshake view opens on: the busiest server's HTTPS port
# on the day of its largest flood.
WATCHED_DATE = "03.03.24"
WATCHED_DSTS = ("10.20.0.5",)
WATCHED_PORTS = (443,)


def classify_handshake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connection marked failed or not under the exact and the substring rule."""
    return ops.classify_handshake(records(spark, data_dir)).select("uid", "conn_state", "syn_exact", "syn_substring")


def filter_connections(
    spark: SparkSession,
    data_dir: str,
    date: str = WATCHED_DATE,
    dsts: tuple[str, ...] = WATCHED_DSTS,
    ports: tuple[int, ...] = (443, 80),
) -> DataFrame:
    """Connections of the watched date to the listed destinations and ports."""
    kept = ops.filter_connections(records(spark, data_dir), date, dsts, ports)
    return kept.select("uid", "date", "time", "src", "dst", "dst_port", "protocol", "conn_state")


def with_time_bucket(spark: SparkSession, data_dir: str, grain: str = "minute") -> DataFrame:
    """Every connection's start second floored to a grain, date kept."""
    return ops.with_time_bucket(records(spark, data_dir), grain).select("uid", "ts", "time_group")


def handshake_timeline(
    spark: SparkSession,
    data_dir: str,
    date: str = WATCHED_DATE,
    dsts: tuple[str, ...] = WATCHED_DSTS,
    ports: tuple[int, ...] = WATCHED_PORTS,
    grain: str = "minute",
) -> DataFrame:
    """Failed and established connections per minute of the watched selection."""
    return ops.handshake_timeline(records(spark, data_dir), date, dsts, ports, grain)


def tcp_handshake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and established TCP connections over the whole log."""
    return ops.tcp_handshake_counts(records(spark, data_dir))


def syn_flood_verdict(
    spark: SparkSession,
    data_dir: str,
    date: str = WATCHED_DATE,
    dsts: tuple[str, ...] = WATCHED_DSTS,
    ports: tuple[int, ...] = WATCHED_PORTS,
) -> DataFrame:
    # The totals do not depend on the grain; seconds keep the most buckets
    # apart but any grain gives the same sums.
    """Whether the watched selection looks like a SYN flood, with its totals and ratio."""
    timeline = ops.handshake_timeline(records(spark, data_dir), date, dsts, ports, "hour")
    return ops.syn_flood_verdict(timeline)


def list_tcp_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with TCP connections, in calendar order."""
    return ops.list_tcp_dates(records(spark, data_dir))


def list_tcp_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination addresses with TCP connections."""
    return ops.list_tcp_destinations(records(spark, data_dir))


def list_tcp_ports(
    spark: SparkSession, data_dir: str, dsts: tuple[str, ...] = ("10.20.0.5", "10.20.0.1")
) -> DataFrame:
    """Destination ports of TCP connections to the given destinations."""
    return ops.list_tcp_ports(records(spark, data_dir), dsts)


def syn_flood_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flood verdict of every (date, destination, port)."""
    return ops.syn_flood_scan(records(spark, data_dir))


def handshake_timeline_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and established counts per destination, port and minute."""
    return ops.handshake_timeline_all(records(spark, data_dir), "minute")


# DuckDB statements stating the same results over the raw tables.
CLASSIFY_HANDSHAKE_SQL = f"""
SELECT uid, conn_state, coalesce(conn_state IN ('S0', 'REJ'), false) AS syn_exact, {SYN} AS syn_substring
FROM conn_log"""

FILTER_CONNECTIONS_SQL = f"""
SELECT uid, {DATE_LABEL} AS date, strftime(make_timestamp({SEC} * 1000000), '%H:%M:%S') AS time,
       id_orig_h AS src, id_resp_h AS dst, id_resp_p AS dst_port, proto AS protocol, conn_state
FROM conn_log
WHERE {DATE_LABEL} = '{WATCHED_DATE}' AND id_resp_h IN ('10.20.0.5') AND id_resp_p IN (443, 80)"""

WITH_TIME_BUCKET_SQL = f"SELECT uid, ts, {MINUTE_TS} AS time_group FROM conn_log"

HANDSHAKE_TIMELINE_SQL = f"""
SELECT {MINUTE_TS} AS time_group,
       count(*) FILTER (WHERE {SYN}) AS syn_count, count(*) FILTER (WHERE {ACK}) AS ack_count
FROM conn_log
WHERE {DATE_LABEL} = '{WATCHED_DATE}' AND id_resp_h = '10.20.0.5' AND id_resp_p = 443
  AND conn_state IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE {SYN}) + count(*) FILTER (WHERE {ACK}) > 0
ORDER BY 1"""

TCP_HANDSHAKE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE {SYN}) AS syn_count, count(*) FILTER (WHERE {ACK}) AS ack_count
FROM conn_log WHERE proto = 'tcp'"""

_VERDICT = """
       total_syn, total_ack,
       CASE WHEN total_ack > 0 THEN total_syn / total_ack END AS ratio,
       coalesce(total_ack > 0 AND total_syn / total_ack > 0.15, false) AS is_suspicious,
       total_syn > 0 AND total_ack = 0 AS no_established"""

SYN_FLOOD_VERDICT_SQL = f"""
SELECT {_VERDICT}
FROM (SELECT count(*) FILTER (WHERE {SYN}) AS total_syn, count(*) FILTER (WHERE {ACK}) AS total_ack
      FROM conn_log
      WHERE {DATE_LABEL} = '{WATCHED_DATE}' AND id_resp_h = '10.20.0.5' AND id_resp_p = 443) AS t"""

LIST_TCP_DATES_SQL = f"""
SELECT date FROM (SELECT {DATE_LABEL} AS date, min(floor({SEC} / 86400)) AS day
                  FROM conn_log WHERE proto = 'tcp' GROUP BY 1) AS t
ORDER BY day"""

LIST_TCP_DESTINATIONS_SQL = "SELECT DISTINCT id_resp_h AS dst FROM conn_log WHERE proto = 'tcp' ORDER BY dst"

LIST_TCP_PORTS_SQL = """
SELECT DISTINCT id_resp_p AS dst_port FROM conn_log
WHERE proto = 'tcp' AND id_resp_h IN ('10.20.0.5', '10.20.0.1') ORDER BY dst_port"""

SYN_FLOOD_SCAN_SQL = f"""
SELECT date, dst, dst_port, {_VERDICT}
FROM (SELECT {DATE_LABEL} AS date, id_resp_h AS dst, id_resp_p AS dst_port,
             count(*) FILTER (WHERE {SYN}) AS total_syn, count(*) FILTER (WHERE {ACK}) AS total_ack
      FROM conn_log GROUP BY 1, 2, 3) AS t"""

HANDSHAKE_TIMELINE_ALL_SQL = f"""
SELECT id_resp_h AS dst, id_resp_p AS dst_port, {MINUTE_TS} AS time_group,
       count(*) FILTER (WHERE {SYN}) AS syn_count, count(*) FILTER (WHERE {ACK}) AS ack_count
FROM conn_log WHERE conn_state IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE {SYN}) + count(*) FILTER (WHERE {ACK}) > 0"""


def flood_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SYN flood of the log as one event per destination and port."""
    return ops.flood_windows(records(spark, data_dir))


FLOOD_WINDOWS_SQL = f"""
WITH minutes AS (
  SELECT id_resp_h AS dst, id_resp_p AS dst_port, CAST(floor({SEC} / 60) AS BIGINT) AS minute,
         count(*) FILTER (WHERE {SYN}) AS syn_count, count(*) FILTER (WHERE {ACK}) AS ack_count
  FROM conn_log WHERE conn_state IS NOT NULL GROUP BY 1, 2, 3),
flagged AS (
  SELECT *, CASE WHEN minute - lag(minute) OVER (PARTITION BY dst, dst_port ORDER BY minute) <= 1
                 THEN 0 ELSE 1 END AS new_run
  FROM minutes WHERE syn_count >= 3 AND (ack_count = 0 OR syn_count > 0.15 * ack_count)),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY dst, dst_port ORDER BY minute
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged)
SELECT dst, dst_port, make_timestamp(min(minute) * 60 * 1000000) AS start_time,
       make_timestamp(max(minute) * 60 * 1000000) AS end_time, count(*) AS minutes,
       CAST(sum(syn_count) AS BIGINT) AS total_syn, CAST(sum(ack_count) AS BIGINT) AS total_ack
FROM runs GROUP BY dst, dst_port, run"""


def flood_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and never-established sources of every flood event."""
    return ops.flood_sources(records(spark, data_dir))


FLOOD_SOURCES_SQL = f"""
WITH events AS ({FLOOD_WINDOWS_SQL}),
rows AS (
  SELECT id_orig_h AS src, id_resp_h AS dst, id_resp_p AS dst_port,
         make_timestamp(CAST(floor({SEC} / 60) AS BIGINT) * 60 * 1000000) AS minute_ts
  FROM conn_log),
established AS (
  SELECT id_orig_h AS src, count(*) FILTER (WHERE {ACK}) AS n FROM conn_log GROUP BY 1),
hits AS (
  SELECT e.dst, e.dst_port, e.start_time, e.end_time, r.src, coalesce(s.n, 0) AS n
  FROM events e
  JOIN rows r ON r.dst = e.dst AND r.dst_port = e.dst_port AND r.minute_ts BETWEEN e.start_time AND e.end_time
  LEFT JOIN established s ON s.src IS NOT DISTINCT FROM r.src)
SELECT dst, dst_port, start_time, end_time, count(*) AS connections,
       count(DISTINCT src) AS unique_sources,
       count(DISTINCT CASE WHEN n = 0 THEN src END) AS never_established_sources,
       count(DISTINCT CASE WHEN n = 0 THEN src END) / count(DISTINCT src) AS never_established_share
FROM hits GROUP BY 1, 2, 3, 4"""
