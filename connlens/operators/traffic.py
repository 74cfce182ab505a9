"""Traffic summaries: totals, distributions, busiest endpoint, activity and series.

Distributions count rows per value with NULL as a value of its own and sort
busiest first, ties by the value ascending with NULL last.  They are exact
two-phase aggregations, so a hot address is combined map-side before the
shuffle.  The ``approx_*`` variants use mergeable sketches for logs too large
to count exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.functions import time as T

# Size (log2 of the bucket count) of the HLL sketches: 2^16 buckets (about
# 0.4% relative error) for whole-log counts and 2^14 (about 0.8%) per
# endpoint.  Small groups stay in the sketch's sparse mode, where counts are
# exact up to rare hash collisions, so a group costs memory only as it grows.
GLOBAL_LG_K = 16
PER_GROUP_LG_K = 14
# Items tracked by the frequent-items sketch of the top-k reports.
TOP_K_TRACKED = 10000


def with_time_of_day(conn: DataFrame) -> DataFrame:
    """Add ``datetime`` (the whole start second) and the labels ``time_sec``
    ('HH:mm:ss'), ``time_min`` ('HH:mm') and ``time_hour`` ('HH:00'), UTC."""
    sec = T.epoch_second(F.col("ts"))
    return (
        conn.withColumn("datetime", T.to_timestamp(sec))
        .withColumn("time_sec", T.time_label(sec, "sec"))
        .withColumn("time_min", T.time_label(sec, "min"))
        .withColumn("time_hour", T.time_label(sec, "hour"))
    )


def _peer_role(role: str) -> tuple[str, str]:
    if role == "src":
        return "src", "dst"
    if role == "dst":
        return "dst", "src"
    raise ValueError(f"unknown role {role!r}; use 'src' or 'dst'")


def ip_activity(conn: DataFrame, ip: str, role: str = "src", grain: str = "sec") -> DataFrame:
    """Connections and distinct peers of one address per time-of-day label.

    Labels carry no date, so the same time on different days merges.  A NULL
    peer counts as one peer.  Sorted by label.
    """
    own, peer = _peer_role(role)
    label_grain = T.label_grain(grain)
    offset = T.day_offset(T.epoch_second(F.col("ts")), label_grain).alias("_offset")
    agg = (
        conn.where(F.col(own) == F.lit(ip))
        .groupBy(offset)
        .agg(F.count("*").alias("total_connections"), F.count_distinct(F.struct(peer)).alias("unique_connections"))
    )
    return agg.orderBy("_offset").select(
        T.time_label(F.col("_offset"), label_grain).alias("time"), "total_connections", "unique_connections"
    )


def ip_activity_all(conn: DataFrame, role: str = "src", grain: str = "min") -> DataFrame:
    """``ip_activity`` for every address of a role at once, keyed by address and label."""
    own, peer = _peer_role(role)
    label_grain = T.label_grain(grain)
    offset = T.day_offset(T.epoch_second(F.col("ts")), label_grain).alias("_offset")
    # Distinct peers are counted by first grouping on (address, label, peer):
    # each group is combined map-side, so a flood on one address never lands
    # whole in one task before the counts shrink it.
    agg = conn.groupBy(F.col(own), offset).agg(
        F.count("*").alias("total_connections"), F.count_distinct(F.struct(peer)).alias("unique_connections")
    )
    return agg.select(
        F.col(own),
        T.time_label(F.col("_offset"), label_grain).alias("time"),
        "total_connections",
        "unique_connections",
    )


def list_ips(conn: DataFrame, role: str = "src") -> DataFrame:
    """Distinct addresses seen in a role, sorted as text."""
    own, _ = _peer_role(role)
    return conn.select(F.col(own).alias("ip")).distinct().orderBy(F.asc_nulls_last("ip"))


def distinct_endpoints(conn: DataFrame) -> DataFrame:
    """One row: distinct sources and destinations, NULL counting as a value."""
    return conn.agg(
        F.count_distinct(F.struct("src")).alias("unique_src"),
        F.count_distinct(F.struct("dst")).alias("unique_dst"),
    )


def _approx_distinct_with_null(col: str, lg_k: int):
    # The sketch skips NULL; add one when a NULL is present.
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))
    return estimate + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))


def approx_distinct_endpoints(conn: DataFrame) -> DataFrame:
    """``distinct_endpoints`` from mergeable HLL sketches (about 0.4% error)."""
    return conn.agg(
        _approx_distinct_with_null("src", GLOBAL_LG_K).cast("bigint").alias("unique_src"),
        _approx_distinct_with_null("dst", GLOBAL_LG_K).cast("bigint").alias("unique_dst"),
    )


def approx_endpoint_sources(conn: DataFrame) -> DataFrame:
    """Per (dst, dst_port): exact connections and approximate distinct sources.

    One sketch per endpoint bounds the memory of a flood from millions of
    spoofed sources to a few kilobytes.
    """
    return conn.groupBy("dst", "dst_port").agg(
        F.count("*").alias("connections"),
        _approx_distinct_with_null("src", PER_GROUP_LG_K).cast("bigint").alias("unique_src"),
    )


def approx_top(conn: DataFrame, column: str, k: int = 10) -> DataFrame:
    """About the ``k`` busiest values of a column with their counts, ranked.

    Uses the frequent-items sketch of ``approx_top_k``, which merges partial
    sketches instead of shuffling every distinct value.
    """
    sketch = F.expr(f"approx_top_k(`{column}`, {int(k)}, {TOP_K_TRACKED})").alias("_top")
    items = conn.agg(sketch).select(F.posexplode("_top").alias("_pos", "_item"))
    ranked = items.select(F.col("_item.item").alias(column), F.col("_item.count").cast("bigint").alias("count"))
    # At most k rows; rank them deterministically, ties by value.
    return ranked.select(
        F.row_number().over(_rank_window(column)).cast("int").alias("rank"), column, "count"
    )


def _rank_window(column: str):
    from pyspark.sql import Window

    return Window.orderBy(F.desc("count"), F.asc_nulls_last(column))


def traffic_totals(conn: DataFrame) -> DataFrame:
    """One row: IP-level bytes sent by originators and by responders.

    NULL byte counts are skipped; a sum over no values is 0.  ``sent`` is the
    originator's side.
    """
    return conn.agg(
        F.coalesce(F.sum("orig_ip_bytes"), F.lit(0)).cast("bigint").alias("sent_bytes"),
        F.coalesce(F.sum("resp_ip_bytes"), F.lit(0)).cast("bigint").alias("received_bytes"),
    )


def distribution(conn: DataFrame, column: str) -> DataFrame:
    """Rows per value of a column, busiest first, ties by value, NULL last."""
    return conn.groupBy(column).count().orderBy(F.desc("count"), F.asc_nulls_last(column))


def protocol_distribution(conn: DataFrame) -> DataFrame:
    """Rows per protocol as written; order is not meaningful."""
    return conn.groupBy("protocol").count()


def src_distribution(conn: DataFrame) -> DataFrame:
    return distribution(conn, "src")


def dst_distribution(conn: DataFrame) -> DataFrame:
    return distribution(conn, "dst")


def src_port_distribution(conn: DataFrame) -> DataFrame:
    return distribution(conn, "src_port")


def dst_port_distribution(conn: DataFrame) -> DataFrame:
    return distribution(conn, "dst_port")


def top_endpoint(conn: DataFrame) -> DataFrame:
    """The busiest destination and, on it, its busiest port, as 'dst:port'.

    Ties go to the smallest address, then the smallest port.  This need not be
    the busiest (address, port) pair.  Both choices come from one count per pair.
    """
    pairs = conn.groupBy("dst", "dst_port").agg(F.count("*").alias("_n"))
    busiest_port = F.min(F.struct(-F.col("_n"), F.col("dst_port").isNull(), "dst_port"))
    totals = pairs.groupBy("dst").agg(F.sum("_n").alias("_total"), busiest_port.alias("_port"))
    top = totals.orderBy(F.desc("_total"), F.asc_nulls_last("dst")).limit(1).select("dst", "_port.dst_port")
    return top.select(
        "dst", "dst_port", F.concat_ws(":", F.col("dst"), F.col("dst_port").cast("string")).alias("endpoint")
    )


def top_endpoint_sources(conn: DataFrame) -> DataFrame:
    """``top_endpoint`` plus the number of distinct sources that reached it."""
    # One row, so the broadcast is bounded.
    top = F.broadcast(top_endpoint(conn))
    ends = conn.select("src", F.col("dst").alias("_d"), F.col("dst_port").alias("_p"))
    hit = ends.join(top, F.col("_d").eqNullSafe(F.col("dst")) & F.col("_p").eqNullSafe(F.col("dst_port")))
    return hit.groupBy("dst", "dst_port", "endpoint").agg(F.count_distinct(F.struct("src")).alias("unique_src"))


def traffic_series(conn: DataFrame) -> DataFrame:
    """Bytes of every connection in time order (then by uid); not aggregated."""
    sec = T.epoch_second(F.col("ts"))
    return conn.select(
        "uid",
        T.to_timestamp(sec).alias("datetime"),
        F.col("orig_ip_bytes").alias("sent_bytes"),
        F.col("resp_ip_bytes").alias("received_bytes"),
    ).orderBy("datetime", "uid")


def port_scan_sources(conn: DataFrame) -> DataFrame:
    """Scan profile of every source: distinct destination ports and hosts,
    connections and failed connections, widest port spread first.

    Failed connections follow the substring rule (S0 or REJ in the state).
    Each distinct count is combined map-side on (source, port) and
    (source, host) pairs, so a scanner holding much of the log is spread
    over many tasks before its counts shrink.
    """
    from connlens.functions import handshake as H

    agg = conn.groupBy("src").agg(
        F.count_distinct(F.struct("dst_port")).alias("distinct_ports"),
        F.count_distinct(F.struct("dst")).alias("distinct_hosts"),
        F.count("*").alias("connections"),
        F.count_if(H.is_syn(F.col("conn_state"))).alias("failed"),
    )
    return agg.orderBy(F.desc("distinct_ports"), F.desc("failed"), F.asc_nulls_last("src"))
