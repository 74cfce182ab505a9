"""Geography: anchor points per country, the gazetteer, source-country counts,
size tiers, map points and legend ranges.

Countries are ISO codes from the reputation data; ``local`` and ``unfound``
are not countries.  ``ip_count`` counts connections, despite its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.operators.reputation import LOCAL, UNFOUND

# A city anchors its country when it is a capital or has more people than this.
ANCHOR_MIN_POPULATION = 500000
# Tier bounds relative to the mean count: up to the mean is small, up to
# 1.6 times the mean (8/5) medium, above that big.
MEDIUM_FACTOR_NUM, MEDIUM_FACTOR_DEN = 8, 5


def country_anchors(cities: DataFrame, min_pop: int = ANCHOR_MIN_POPULATION) -> DataFrame:
    """Per country, the first city (smallest ``city_id``) that is a capital or
    has more than ``min_pop`` people.  Countries with none are absent.

    A ``min`` over a struct led by ``city_id`` picks the city in one
    aggregation, combined map-side.
    """
    qualifying = cities.where((F.col("capital") == 1) | (F.col("pop") > F.lit(min_pop)))
    first = qualifying.groupBy("country_name").agg(
        F.min(F.struct("city_id", "name", "lat", "long")).alias("_city")
    )
    return first.select(
        "country_name",
        F.col("_city.name").alias("name"),
        F.col("_city.lat").alias("lat"),
        F.col("_city.long").alias("long"),
    )


def country_gazetteer(country_codes: DataFrame, cities: DataFrame) -> DataFrame:
    """Code, name and anchor point of every coded country whose name matches an anchor.

    Names compare as exact text, so differently spelled names drop out.
    """
    codes = country_codes.where(F.col("iso2c").isNotNull()).select("country_name", "iso2c").distinct()
    anchors = country_anchors(cities)
    joined = codes.join(anchors, "country_name", "inner")
    return joined.select("country_name", "lat", "long", "name", F.col("iso2c").alias("code"))


def country_counts(enriched: DataFrame) -> DataFrame:
    """Connections per source country, leaving out local, unfound and NULL."""
    countries = enriched.where(
        F.col("country_src").isNotNull() & ~F.col("country_src").isin(LOCAL, UNFOUND)
    )
    return countries.groupBy("country_src").agg(F.count("*").alias("ip_count"))


def _with_country(totals: DataFrame, reputation: DataFrame) -> DataFrame:
    """Add ``country_src`` to totals per external source; sources without a country go."""
    countries = reputation.where(~F.col("country").isin(LOCAL, UNFOUND)).select(
        F.col("ip").alias("src"), F.col("country").alias("country_src")
    )
    return totals.join(countries, "src")


def _external(conn: DataFrame) -> DataFrame:
    return conn.where(~F.coalesce(F.col("is_local_src"), F.lit(False)))


def source_country_counts(conn: DataFrame, reputation: DataFrame) -> DataFrame:
    """``country_counts`` of connections that aren't enriched yet.

    Connections are counted per source first, so the join with the reputation
    data moves one row per source, however busy it is.
    """
    per_source = _external(conn).groupBy("src").agg(F.count("*").alias("_n"))
    return _with_country(per_source, reputation).groupBy("country_src").agg(F.sum("_n").alias("ip_count"))


def _attach_totals(counts: DataFrame) -> DataFrame:
    totals = counts.agg(F.count("*").alias("_n"), F.sum("ip_count").alias("_t")).withColumn("_k", F.lit(1))
    # The totals are one row, so the broadcast is bounded.
    return counts.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k").drop("_k")


def country_tiers(counts: DataFrame) -> DataFrame:
    """Add ``tier``: small up to the mean count, medium up to 1.6 times it, else big.

    With N countries and T connections the comparisons are done in integers
    (``ip_count * N <= T`` and ``5 * ip_count * N <= 8 * T``), so there is no
    rounding.  A lone country is small.
    """
    t = _attach_totals(counts)
    scaled = F.col("ip_count") * F.col("_n")
    tier = (
        F.when(scaled <= F.col("_t"), F.lit("small"))
        .when(scaled * MEDIUM_FACTOR_DEN <= F.col("_t") * MEDIUM_FACTOR_NUM, F.lit("medium"))
        .otherwise(F.lit("big"))
    )
    return t.select("country_src", "ip_count", tier.alias("tier"))


def map_points(tiers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Tiered countries with anchor coordinates; countries without a match stay
    with NULL coordinates, and a code with several gazetteer rows gives one row each."""
    g = gazetteer.select(
        F.col("code").alias("_code"), "lat", "long", "name", F.col("country_name").alias("country_name")
    )
    joined = tiers.join(g, tiers["country_src"] == g["_code"], "left")
    return joined.select("lat", "long", "name", "country_src", "ip_count", "tier", "country_name")


def tier_ranges(tiers: DataFrame) -> DataFrame:
    """Lowest and highest count per tier present, with a legend label such as 'Big (6-6)'."""
    agg = tiers.groupBy("tier").agg(F.min("ip_count").alias("min_ip"), F.max("ip_count").alias("max_ip"))
    label = F.format_string("%s (%d-%d)", F.initcap("tier"), F.col("min_ip"), F.col("max_ip"))
    return agg.select("tier", "min_ip", "max_ip", label.alias("label"))


def top_countries(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest countries, ties to the smaller code, ranked 1 to k."""
    top = counts.orderBy(F.desc("ip_count"), F.asc("country_src")).limit(k)
    # The window sees at most k rows.
    w = Window.orderBy(F.desc("ip_count"), F.asc("country_src"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country_src", "ip_count")


def source_country_flows(conn: DataFrame, reputation: DataFrame) -> DataFrame:
    """Per (source country, destination port): connections, failed connections
    and IP bytes each way, busiest first; shows where the traffic (and the
    attacks) on each service come from.  Local, unfound and NULL countries
    are left out, as in ``country_counts``.  Totals per source and port are
    built before countries are looked up.
    """
    from connlens.functions import handshake as H

    per_source = _external(conn).groupBy("src", "dst_port").agg(
        F.count("*").alias("connections"),
        F.count_if(H.is_syn(F.col("conn_state"))).alias("failed"),
        F.coalesce(F.sum("orig_ip_bytes"), F.lit(0)).cast("bigint").alias("sent_bytes"),
        F.coalesce(F.sum("resp_ip_bytes"), F.lit(0)).cast("bigint").alias("received_bytes"),
    )
    sums = [F.sum(c).alias(c) for c in ("connections", "failed", "sent_bytes", "received_bytes")]
    agg = _with_country(per_source, reputation).groupBy("country_src", "dst_port").agg(*sums)
    return agg.orderBy(F.desc("connections"), F.asc("country_src"), F.asc_nulls_last("dst_port"))
