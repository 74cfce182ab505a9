"""Incident jobs: beacons, outages, suspicious contacts and surges in ``conn_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.operators import incidents as ops
from connlens.operators.reputation import parse_reputation
from connlens.operators.spread import attack_spread as spread
from connlens.plans import sql_fragments as F_
from connlens.plans.inputs import records, reputation, table


def beacon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local hosts that call an external endpoint at regular intervals."""
    return ops.beacon_candidates(records(spark, data_dir))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which regular clients of a service could not connect."""
    return ops.service_outages(records(spark, data_dir))


def suspicious_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections between local hosts and external addresses of bad reputation."""
    return ops.suspicious_contacts(records(spark, data_dir), reputation(spark, data_dir))


def traffic_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic of every destination beside its usual level at that hour."""
    return ops.traffic_surges(records(spark, data_dir))


def late_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections with badly rated addresses that began before any warning was known."""
    return ops.late_warnings(records(spark, data_dir), parse_reputation(table(spark, data_dir, "reputation_responses")))


def attack_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: local hosts that an attack could have reached, when, through whom and over how many hops."""
    return spread(records(spark, data_dir), reputation(spark, data_dir))


BEACON_CANDIDATES_SQL = f"""
WITH starts AS (
  SELECT DISTINCT id_orig_h AS src, id_resp_h AS dst, id_resp_p AS dst_port, {F_.SEC} AS s
  FROM conn_log WHERE local_orig AND local_resp IS DISTINCT FROM true),
gaps AS (
  SELECT src, dst, dst_port, s, s - lag(s) OVER (PARTITION BY src, dst, dst_port ORDER BY s) AS gap FROM starts),
medians AS (
  SELECT src, dst, dst_port, count(*) AS starts, median(gap) AS m, min(s) AS first_s, max(s) AS last_s
  FROM gaps GROUP BY 1, 2, 3 HAVING count(*) >= 3)
SELECT m.src, m.dst, m.dst_port, m.starts, m.m AS median_interval, median(abs(g.gap - m.m)) AS deviation,
       median(abs(g.gap - m.m)) / m.m AS irregularity,
       make_timestamp(m.first_s * 1000000) AS first_seen, make_timestamp(m.last_s * 1000000) AS last_seen
FROM medians m JOIN gaps g
  ON g.src IS NOT DISTINCT FROM m.src AND g.dst IS NOT DISTINCT FROM m.dst AND g.dst_port IS NOT DISTINCT FROM m.dst_port
GROUP BY m.src, m.dst, m.dst_port, m.starts, m.m, m.first_s, m.last_s"""

SERVICE_OUTAGES_SQL = f"""
WITH attempts AS (
  SELECT id_resp_h AS dst, id_resp_p AS dst_port, id_orig_h AS src, {F_.MINUTE_TS} AS time_group,
         {F_.SYN} AS failed
  FROM conn_log WHERE conn_state IS NOT NULL),
regular AS (SELECT DISTINCT dst, dst_port, src FROM attempts WHERE NOT failed),
tagged AS (
  SELECT a.dst, a.dst_port, a.time_group, a.src, a.failed,
         EXISTS (SELECT 1 FROM regular r WHERE r.dst IS NOT DISTINCT FROM a.dst
                 AND r.dst_port IS NOT DISTINCT FROM a.dst_port AND r.src IS NOT DISTINCT FROM a.src) AS regular
  FROM attempts a),
clients AS (
  SELECT dst, dst_port, time_group, src, regular, count(*) FILTER (WHERE failed) AS failed, bool_and(failed) AS out
  FROM tagged GROUP BY ALL)
SELECT dst, dst_port, time_group, count(*) FILTER (WHERE regular) AS regular_clients,
       count(*) FILTER (WHERE regular AND out) AS locked_out,
       CAST(coalesce(sum(failed) FILTER (WHERE regular), 0) AS BIGINT) AS regular_failed,
       CAST(coalesce(sum(failed) FILTER (WHERE NOT regular), 0) AS BIGINT) AS other_failed
FROM clients GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE regular AND out) > 0"""

SUSPICIOUS_CONTACTS_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE},
sides AS (
  SELECT e.*, is_local_src IS NOT DISTINCT FROM true AS outward FROM enriched e
  WHERE (is_local_src IS NOT DISTINCT FROM true) <> (is_local_dst IS NOT DISTINCT FROM true))
SELECT CASE WHEN outward THEN src ELSE dst END AS local_ip, CASE WHEN outward THEN dst ELSE src END AS remote_ip,
       CASE WHEN outward THEN rating_dst ELSE rating_src END AS rating,
       CASE WHEN outward THEN country_dst ELSE country_src END AS country,
       count(*) AS connections, count(*) FILTER (WHERE NOT outward) AS inbound,
       count(*) FILTER (WHERE {F_.ACK}) AS established,
       CAST(coalesce(sum(CASE WHEN outward THEN orig_ip_bytes ELSE resp_ip_bytes END), 0) AS BIGINT) AS bytes_out,
       CAST(coalesce(sum(CASE WHEN outward THEN resp_ip_bytes ELSE orig_ip_bytes END), 0) AS BIGINT) AS bytes_in,
       make_timestamp(min({F_.SEC}) * 1000000) AS first_seen, make_timestamp(max({F_.SEC}) * 1000000) AS last_seen
FROM sides WHERE CASE WHEN outward THEN rating_dst ELSE rating_src END <> 'harmless'
GROUP BY 1, 2, 3, 4"""

TRAFFIC_SURGES_SQL = f"""
WITH hourly AS (
  SELECT id_resp_h AS dst, CAST(floor({F_.SEC} / 86400) AS BIGINT) AS day,
         CAST(floor({F_.SEC} / 3600) AS BIGINT) % 24 AS hour,
         count(*) AS n, CAST(coalesce(sum(orig_ip_bytes), 0) AS BIGINT) AS b
  FROM conn_log GROUP BY 1, 2, 3),
days AS (SELECT DISTINCT day FROM hourly)
SELECT h.dst, make_timestamp((h.day * 24 + h.hour) * 3600 * 1000000) AS time_group,
       h.n AS connections, h.b AS received_bytes,
       median(CASE WHEN d.day IS NOT NULL THEN coalesce(o.n, 0) END) AS usual_connections,
       median(CASE WHEN d.day IS NOT NULL THEN coalesce(o.b, 0) END) AS usual_bytes
FROM hourly h LEFT JOIN days d ON d.day <> h.day
  LEFT JOIN hourly o ON o.dst IS NOT DISTINCT FROM h.dst AND o.hour = h.hour AND o.day = d.day
GROUP BY 1, 2, 3, 4"""

LATE_WARNINGS_SQL = f"""
WITH {F_.REPUTATION_CTES},
contacts AS (
  SELECT row_number() OVER () AS id, ts, CASE WHEN local_orig IS TRUE THEN id_resp_h ELSE id_orig_h END AS remote_ip,
         CASE WHEN local_orig IS TRUE THEN id_orig_h ELSE id_resp_h END AS host
  FROM conn_log WHERE (local_orig IS TRUE) <> (local_resp IS TRUE)),
known AS (
  SELECT c.id, c.ts, c.remote_ip, c.host, a.rating
  FROM contacts c LEFT JOIN answers a ON a.ip = c.remote_ip AND epoch_us(a.fetched_at) / 1e6 <= c.ts
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY a.fetched_at DESC NULLS LAST, a.body) = 1),
warnings AS (SELECT ip, min(fetched_at) AS first_warning FROM answers WHERE rating <> 'harmless' GROUP BY ip)
SELECT k.remote_ip, make_timestamp(min({F_.SEC}) * 1000000) AS first_contact, w.first_warning,
       count(*) AS contacts, count(*) FILTER (WHERE coalesce(rating, 'harmless') = 'harmless') AS unwarned,
       count(DISTINCT host) FILTER (WHERE coalesce(rating, 'harmless') = 'harmless') AS unwarned_hosts
FROM known k JOIN warnings w ON w.ip = k.remote_ip GROUP BY k.remote_ip, w.first_warning"""
