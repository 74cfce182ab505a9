"""Traffic summary jobs over ``conn_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.operators import traffic as ops
from connlens.plans.inputs import records

# The address the activity view opens on: the site's busiest server.
WATCHED_IP = "10.20.0.5"


def with_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connection with its start second and time-of-day labels."""
    return ops.with_time_of_day(records(spark, data_dir)).select(
        "uid", "datetime", "time_sec", "time_min", "time_hour"
    )


def ip_activity(
    spark: SparkSession, data_dir: str, ip: str = WATCHED_IP, role: str = "dst", grain: str = "min"
) -> DataFrame:
    """Connections and distinct peers of one address per time-of-day label."""
    return ops.ip_activity(records(spark, data_dir), ip, role, grain)


def ip_activity_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of every source per minute-of-day label."""
    return ops.ip_activity_all(records(spark, data_dir), "src", "min")


def list_ips(spark: SparkSession, data_dir: str, role: str = "src") -> DataFrame:
    """Distinct addresses of a role, as choices for the activity view."""
    return ops.list_ips(records(spark, data_dir), role)


def distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source and destination addresses, exactly."""
    return ops.distinct_endpoints(records(spark, data_dir))


def approx_distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source and destination addresses from HLL sketches."""
    return ops.approx_distinct_endpoints(records(spark, data_dir))


def approx_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten busiest destinations, from a frequent-items sketch."""
    return ops.approx_top(records(spark, data_dir), "dst", 10)


def approx_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten busiest sources, from a frequent-items sketch."""
    return ops.approx_top(records(spark, data_dir), "src", 10)


def approx_endpoint_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination endpoint: connections and approximate distinct sources."""
    return ops.approx_endpoint_sources(records(spark, data_dir))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP-level bytes sent by originators and by responders."""
    return ops.traffic_totals(records(spark, data_dir))


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per protocol."""
    return ops.protocol_distribution(records(spark, data_dir))


def src_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per source address, busiest first."""
    return ops.src_distribution(records(spark, data_dir))


def dst_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per destination address, busiest first."""
    return ops.dst_distribution(records(spark, data_dir))


def src_port_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per source port, busiest first."""
    return ops.src_port_distribution(records(spark, data_dir))


def dst_port_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per destination port, busiest first."""
    return ops.dst_port_distribution(records(spark, data_dir))


def top_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest destination and its busiest port."""
    return ops.top_endpoint(records(spark, data_dir))


def top_endpoint_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest endpoint with the number of distinct sources reaching it."""
    return ops.top_endpoint_sources(records(spark, data_dir))


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every connection in time order."""
    return ops.traffic_series(records(spark, data_dir))


# DuckDB statements stating the same results over the raw tables.
_SEC = "CAST(floor(ts) AS BIGINT)"
_TS = f"make_timestamp({_SEC} * 1000000)"

WITH_TIME_OF_DAY_SQL = f"""
SELECT uid, {_TS} AS datetime, strftime({_TS}, '%H:%M:%S') AS time_sec,
       strftime({_TS}, '%H:%M') AS time_min, strftime({_TS}, '%H:00') AS time_hour
FROM conn_log"""

IP_ACTIVITY_SQL = f"""
SELECT strftime({_TS}, '%H:%M') AS time, count(*) AS total_connections,
       count(DISTINCT id_orig_h) + max(CASE WHEN id_orig_h IS NULL THEN 1 ELSE 0 END) AS unique_connections
FROM conn_log WHERE id_resp_h = '{WATCHED_IP}'
GROUP BY 1 ORDER BY 1"""

IP_ACTIVITY_ALL_SQL = f"""
SELECT id_orig_h AS src, strftime({_TS}, '%H:%M') AS time, count(*) AS total_connections,
       count(DISTINCT id_resp_h) + max(CASE WHEN id_resp_h IS NULL THEN 1 ELSE 0 END) AS unique_connections
FROM conn_log GROUP BY 1, 2"""

LIST_IPS_SQL = "SELECT DISTINCT id_orig_h AS ip FROM conn_log ORDER BY ip"

DISTINCT_ENDPOINTS_SQL = """
SELECT count(DISTINCT id_orig_h) + max(CASE WHEN id_orig_h IS NULL THEN 1 ELSE 0 END) AS unique_src,
       count(DISTINCT id_resp_h) + max(CASE WHEN id_resp_h IS NULL THEN 1 ELSE 0 END) AS unique_dst
FROM conn_log"""

TRAFFIC_TOTALS_SQL = """
SELECT CAST(coalesce(sum(orig_ip_bytes), 0) AS BIGINT) AS sent_bytes,
       CAST(coalesce(sum(resp_ip_bytes), 0) AS BIGINT) AS received_bytes
FROM conn_log"""

PROTOCOL_DISTRIBUTION_SQL = "SELECT proto AS protocol, count(*) AS count FROM conn_log GROUP BY 1"

SRC_DISTRIBUTION_SQL = """
SELECT id_orig_h AS src, count(*) AS count FROM conn_log GROUP BY 1 ORDER BY count DESC, src ASC NULLS LAST"""

DST_DISTRIBUTION_SQL = """
SELECT id_resp_h AS dst, count(*) AS count FROM conn_log GROUP BY 1 ORDER BY count DESC, dst ASC NULLS LAST"""

SRC_PORT_DISTRIBUTION_SQL = """
SELECT id_orig_p AS src_port, count(*) AS count FROM conn_log GROUP BY 1
ORDER BY count DESC, src_port ASC NULLS LAST"""

DST_PORT_DISTRIBUTION_SQL = """
SELECT id_resp_p AS dst_port, count(*) AS count FROM conn_log GROUP BY 1
ORDER BY count DESC, dst_port ASC NULLS LAST"""

_TOP_ENDPOINT_CTES = """
busiest AS (
  SELECT id_resp_h AS dst, count(*) AS n FROM conn_log GROUP BY 1
  ORDER BY n DESC, dst ASC NULLS LAST LIMIT 1),
endpoint AS (
  SELECT c.id_resp_h AS dst, c.id_resp_p AS dst_port, count(*) AS n
  FROM conn_log c JOIN busiest b ON c.id_resp_h IS NOT DISTINCT FROM b.dst
  GROUP BY 1, 2 ORDER BY n DESC, dst_port ASC NULLS LAST LIMIT 1)"""

TOP_ENDPOINT_SQL = f"""
WITH {_TOP_ENDPOINT_CTES}
SELECT dst, dst_port, dst || ':' || CAST(dst_port AS VARCHAR) AS endpoint FROM endpoint"""

TOP_ENDPOINT_SOURCES_SQL = f"""
WITH {_TOP_ENDPOINT_CTES}
SELECT e.dst, e.dst_port, e.dst || ':' || CAST(e.dst_port AS VARCHAR) AS endpoint,
       (SELECT count(DISTINCT id_orig_h) + max(CASE WHEN id_orig_h IS NULL THEN 1 ELSE 0 END)
        FROM conn_log c
        WHERE c.id_resp_h IS NOT DISTINCT FROM e.dst AND c.id_resp_p IS NOT DISTINCT FROM e.dst_port) AS unique_src
FROM endpoint e"""

TRAFFIC_SERIES_SQL = f"""
SELECT uid, {_TS} AS datetime, orig_ip_bytes AS sent_bytes, resp_ip_bytes AS received_bytes
FROM conn_log ORDER BY datetime, uid"""


def port_scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: distinct ports and hosts reached, connections and failures."""
    return ops.port_scan_sources(records(spark, data_dir))


PORT_SCAN_SOURCES_SQL = """
SELECT id_orig_h AS src,
       count(DISTINCT id_resp_p) + max(CASE WHEN id_resp_p IS NULL THEN 1 ELSE 0 END) AS distinct_ports,
       count(DISTINCT id_resp_h) + max(CASE WHEN id_resp_h IS NULL THEN 1 ELSE 0 END) AS distinct_hosts,
       count(*) AS connections,
       count(*) FILTER (WHERE contains(conn_state, 'S0') OR contains(conn_state, 'REJ')) AS failed
FROM conn_log GROUP BY 1 ORDER BY distinct_ports DESC, failed DESC, src ASC NULLS LAST"""
