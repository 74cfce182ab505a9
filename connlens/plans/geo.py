"""Geography jobs: anchors, gazetteer, country counts, tiers and map points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connlens.operators import geo as ops
from connlens.plans import sql_fragments as F_
from connlens.plans.inputs import records, reputation, table


def country_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One anchor city per country: the first capital or city of over half a million people."""
    return ops.country_anchors(table(spark, data_dir, "cities"))


def country_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, name and anchor point of every coded country whose name has an anchor."""
    return ops.country_gazetteer(table(spark, data_dir, "country_codes"), table(spark, data_dir, "cities"))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per source country, without local, unfound and missing countries."""
    return ops.source_country_counts(records(spark, data_dir), reputation(spark, data_dir))


def country_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source countries in small, medium and big tiers against the mean count."""
    return ops.country_tiers(ops.source_country_counts(records(spark, data_dir), reputation(spark, data_dir)))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source country: count, tier and anchor coordinates (NULL when unmatched)."""
    return ops.map_points(country_tiers(spark, data_dir), country_gazetteer(spark, data_dir))


def tier_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest count of each tier present, with its legend label."""
    return ops.tier_ranges(country_tiers(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest source countries, ranked."""
    return ops.top_countries(ops.source_country_counts(records(spark, data_dir), reputation(spark, data_dir)), 3)


# DuckDB statements stating the same results over the raw tables.
COUNTRY_ANCHORS_SQL = f"""
WITH {F_.GAZETTEER_CTES}
SELECT country_name, name, lat, long FROM anchors"""

COUNTRY_GAZETTEER_SQL = f"""
WITH {F_.GAZETTEER_CTES}
SELECT country_name, lat, long, name, code FROM gazetteer"""

COUNTRY_COUNTS_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}, {F_.COUNTRY_CTES}
SELECT country_src, ip_count FROM country_counts"""

COUNTRY_TIERS_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}, {F_.COUNTRY_CTES}
SELECT country_src, ip_count, tier FROM country_tiers"""

MAP_POINTS_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}, {F_.COUNTRY_CTES}, {F_.GAZETTEER_CTES}
SELECT g.lat, g.long, g.name, t.country_src, t.ip_count, t.tier, g.country_name
FROM country_tiers t LEFT JOIN gazetteer g ON g.code = t.country_src"""

TIER_RANGES_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}, {F_.COUNTRY_CTES}
SELECT tier, min(ip_count) AS min_ip, max(ip_count) AS max_ip,
       CASE tier WHEN 'small' THEN 'Small' WHEN 'medium' THEN 'Medium' ELSE 'Big' END
         || ' (' || CAST(min(ip_count) AS VARCHAR) || '-' || CAST(max(ip_count) AS VARCHAR) || ')' AS label
FROM country_tiers GROUP BY tier"""

TOP_COUNTRIES_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}, {F_.COUNTRY_CTES}
SELECT CAST(row_number() OVER (ORDER BY ip_count DESC, country_src ASC) AS INTEGER) AS rank, country_src, ip_count
FROM country_counts ORDER BY ip_count DESC, country_src ASC LIMIT 3"""


def source_country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections, failures and bytes per (source country, destination port)."""
    return ops.source_country_flows(records(spark, data_dir), reputation(spark, data_dir))


SOURCE_COUNTRY_FLOWS_SQL = f"""
WITH {F_.REPUTATION_CTES}, {F_.ENRICHED_CTE}
SELECT country_src, dst_port, count(*) AS connections,
       count(*) FILTER (WHERE contains(conn_state, 'S0') OR contains(conn_state, 'REJ')) AS failed,
       CAST(coalesce(sum(orig_ip_bytes), 0) AS BIGINT) AS sent_bytes,
       CAST(coalesce(sum(resp_ip_bytes), 0) AS BIGINT) AS received_bytes
FROM enriched
WHERE country_src IS NOT NULL AND country_src NOT IN ('local', 'unfound')
GROUP BY 1, 2 ORDER BY connections DESC, country_src ASC, dst_port ASC NULLS LAST"""
