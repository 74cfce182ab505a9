"""SYN-flood analysis: handshake classes, selections, timelines and verdicts.

A SYN flood shows as many connection attempts that are never established
(state ``S0`` or ``REJ``) against few established ones.  Every count here uses
the substring rule of ``connlens.functions.handshake`` unless it says
otherwise, and counts rows, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.functions import handshake as H
from connlens.functions import time as T

# A selection is suspicious when failed / established exceeds this ratio.
MAX_SYN_ACK_RATIO = 0.15


def classify_handshake(conn: DataFrame) -> DataFrame:
    """Add ``syn_exact`` and ``syn_substring`` (see ``connlens.functions.handshake``)."""
    return conn.withColumn("syn_exact", H.syn_exact(F.col("conn_state"))).withColumn(
        "syn_substring", H.syn_substring(F.col("conn_state"))
    )


def filter_connections(
    conn: DataFrame, date: str, dsts: Iterable[str] = (), ports: Iterable[int] = ()
) -> DataFrame:
    """Keep one 'dd.MM.yy' date and, if given, only listed destinations and ports.

    An empty list means no filter on that column.  Protocol is not filtered.
    The predicates are plain comparisons, so they reach a Parquet scan of a
    table partitioned by ``date``.
    """
    dsts, ports = list(dsts), [int(p) for p in ports]
    cond = F.lit(True)
    start = T.day_start_of_label(date)
    if start is not None and "ts" in conn.columns:
        # The same day as a range of start times: it reaches the Parquet scan,
        # which skips row groups outside the day, and is tested before the
        # label comparison.
        cond = (F.col("ts") >= F.lit(float(start))) & (F.col("ts") < F.lit(float(start + T.SECONDS_PER_DAY)))
    if dsts:
        cond = cond & F.col("dst").isin(dsts)
    if ports:
        cond = cond & F.col("dst_port").isin(ports)
    cond = cond & (F.col("date") == F.lit(date))
    return conn.where(cond)


def with_time_bucket(conn: DataFrame, grain: str = "minute") -> DataFrame:
    """Add ``time_group``: the start second floored to the hour, minute or second.

    The full date is kept.  Grains: 'hour', 'minute'/'min', 'second'/'sec'.
    """
    T.grain_seconds(grain)
    sec = T.epoch_second(F.col("ts"))
    return conn.withColumn("time_group", T.to_timestamp(T.bucket_second(sec, grain)))


def _syn_ack_counts() -> list:
    state = F.col("conn_state")
    return [
        F.count_if(H.is_syn(state)).alias("syn_count"),
        F.count_if(H.is_ack(state)).alias("ack_count"),
    ]


def handshake_timeline(
    conn: DataFrame,
    date: str,
    dsts: Iterable[str] = (),
    ports: Iterable[int] = (),
    grain: str = "minute",
) -> DataFrame:
    """Failed and established connections per time bucket of one selection.

    Buckets holding neither class (only NULL states) are absent; the result
    is sorted by time.  One aggregation with two conditional counts replaces
    two counts and a full outer join.
    """
    step_grain = grain
    T.grain_seconds(step_grain)
    selected = filter_connections(conn, date, dsts, ports).where(F.col("conn_state").isNotNull())
    bucket = T.bucket_second(T.epoch_second(F.col("ts")), step_grain).alias("_bucket")
    counts = selected.groupBy(bucket).agg(*_syn_ack_counts())
    counts = counts.where((F.col("syn_count") > 0) | (F.col("ack_count") > 0))
    return counts.select(
        T.to_timestamp(F.col("_bucket")).alias("time_group"), "syn_count", "ack_count"
    ).orderBy("time_group")


def verdict_columns(syn: str, ack: str) -> list:
    """The verdict columns from total failed (``syn``) and established (``ack``) counts."""
    syn_c, ack_c = F.col(syn), F.col(ack)
    ratio = F.try_divide(syn_c.cast("double"), F.when(ack_c > 0, ack_c.cast("double")))
    return [
        syn_c.alias("total_syn"),
        ack_c.alias("total_ack"),
        ratio.alias("ratio"),
        F.coalesce((ack_c > 0) & (ratio > F.lit(MAX_SYN_ACK_RATIO)), F.lit(False)).alias("is_suspicious"),
        ((syn_c > 0) & (ack_c == 0)).alias("no_established"),
    ]


def syn_flood_verdict(timeline: DataFrame) -> DataFrame:
    """Totals of a handshake timeline and whether they look like a SYN flood.

    ``is_suspicious`` is true only when there are established connections and
    failed / established is strictly above 0.15.  A selection with failures
    and no established connection at all is not called suspicious, but
    ``no_established`` marks it.  An empty timeline gives one row of zeros.
    """
    totals = timeline.agg(
        F.coalesce(F.sum("syn_count"), F.lit(0)).cast("bigint").alias("_syn"),
        F.coalesce(F.sum("ack_count"), F.lit(0)).cast("bigint").alias("_ack"),
    )
    return totals.select(*verdict_columns("_syn", "_ack"))


def syn_flood_scan(conn: DataFrame) -> DataFrame:
    """The verdict for every (date, dst, dst_port) at once, any protocol.

    Groups are keyed by the UTC day number and formatted after the
    aggregation, so the per-row work is integer arithmetic.  Groups with only
    NULL states appear with zeros.
    """
    day = T.epoch_day(T.epoch_second(F.col("ts"))).alias("_day")
    agg = conn.groupBy(day, "dst", "dst_port").agg(*_syn_ack_counts())
    return agg.select(
        T.date_label_of_day(F.col("_day")).alias("date"),
        "dst",
        "dst_port",
        *verdict_columns("syn_count", "ack_count"),
    )


def handshake_timeline_all(conn: DataFrame, grain: str = "minute") -> DataFrame:
    """Failed and established counts per (dst, dst_port, time bucket) over the whole log."""
    bucket = T.bucket_second(T.epoch_second(F.col("ts")), grain).alias("_bucket")
    agg = (
        conn.where(F.col("conn_state").isNotNull())
        .groupBy("dst", "dst_port", bucket)
        .agg(*_syn_ack_counts())
        .where((F.col("syn_count") > 0) | (F.col("ack_count") > 0))
    )
    return agg.select("dst", "dst_port", T.to_timestamp(F.col("_bucket")).alias("time_group"), "syn_count", "ack_count")


def tcp_handshake_counts(conn: DataFrame) -> DataFrame:
    """One row: TCP connections not established and established, whole log."""
    return conn.where(F.col("protocol") == F.lit("tcp")).agg(*_syn_ack_counts())


def list_tcp_dates(conn: DataFrame) -> DataFrame:
    """Dates with TCP connections, sorted by calendar day (not by the string)."""
    day = T.epoch_day(T.epoch_second(F.col("ts"))).alias("_day")
    days = conn.where(F.col("protocol") == F.lit("tcp")).select(day).distinct()
    return days.orderBy("_day").select(T.date_label_of_day(F.col("_day")).alias("date"))


def list_tcp_destinations(conn: DataFrame) -> DataFrame:
    """Destination addresses with TCP connections, sorted as text."""
    return conn.where(F.col("protocol") == F.lit("tcp")).select("dst").distinct().orderBy("dst")


def list_tcp_ports(conn: DataFrame, dsts: Iterable[str]) -> DataFrame:
    """Destination ports of TCP connections to the given destinations, ascending."""
    dsts = list(dsts)
    return (
        conn.where((F.col("protocol") == F.lit("tcp")) & F.col("dst").isin(dsts))
        .select("dst_port")
        .distinct()
        .orderBy("dst_port")
    )


def flood_windows(
    conn: DataFrame, min_syn: int = 3, max_ratio: float = MAX_SYN_ACK_RATIO, max_gap_minutes: int = 1
) -> DataFrame:
    """Each SYN flood as one event: runs of consecutive flood minutes per destination and port.

    A minute is a flood minute when it holds at least ``min_syn`` failed
    connections and either no established one or more than ``max_ratio``
    failed per established.  Flood minutes at most ``max_gap_minutes`` apart
    form one run.  The window runs over per-minute counts, so its groups are
    bounded by the length of the log in minutes, not by the number of rows.
    """
    minutes = handshake_timeline_all(conn, "minute").select(
        "dst", "dst_port", (F.col("time_group").cast("long") / 60).cast("long").alias("_minute"),
        "syn_count", "ack_count",
    )
    ratio_hit = F.col("syn_count").cast("double") > F.lit(float(max_ratio)) * F.col("ack_count")
    flagged = minutes.where((F.col("syn_count") >= min_syn) & ((F.col("ack_count") == 0) | ratio_hit))
    order = Window.partitionBy("dst", "dst_port").orderBy("_minute")
    gap = F.col("_minute") - F.lag("_minute").over(order)
    starts = flagged.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_minutes), 1).otherwise(0))
    runs = starts.withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    events = runs.groupBy("dst", "dst_port", "_run").agg(
        F.min("_minute").alias("_first"),
        F.max("_minute").alias("_last"),
        F.count("*").alias("minutes"),
        F.sum("syn_count").cast("bigint").alias("total_syn"),
        F.sum("ack_count").cast("bigint").alias("total_ack"),
    )
    return events.select(
        "dst",
        "dst_port",
        T.to_timestamp(F.col("_first") * 60).alias("start_time"),
        T.to_timestamp(F.col("_last") * 60).alias("end_time"),
        "minutes",
        "total_syn",
        "total_ack",
    )


def flood_sources(conn: DataFrame, min_syn: int = 3, max_ratio: float = MAX_SYN_ACK_RATIO) -> DataFrame:
    """Sources of each flood event: how many distinct sources hit the
    endpoint during the event and how many of them never completed a
    handshake anywhere in the log (a sign of spoofed addresses rather than
    a botnet of real hosts).

    The events (few rows) are spread over their minutes and joined to the
    connections on (dst, dst_port, minute), an equi-join instead of a range
    join.  Each source's established count is one aggregation over the log.
    """
    events = flood_windows(conn, min_syn, max_ratio)
    event_minutes = events.select(
        "dst",
        "dst_port",
        "start_time",
        "end_time",
        F.explode(
            F.sequence(
                (F.col("start_time").cast("long") / 60).cast("long"), (F.col("end_time").cast("long") / 60).cast("long")
            )
        ).alias("_minute"),
    )
    minute = (T.epoch_second(F.col("ts")) / 60).cast("long")
    rows = conn.select("src", "dst", "dst_port", F.floor(minute).cast("long").alias("_minute"))
    hits = rows.join(event_minutes, ["dst", "dst_port", "_minute"], "inner")
    established = conn.groupBy("src").agg(F.count_if(H.is_ack(F.col("conn_state"))).alias("_established"))
    tagged = hits.join(established, hits["src"].eqNullSafe(established["src"]), "left").select(
        hits["dst"], hits["dst_port"], "start_time", "end_time", hits["src"], "_established"
    )
    never = F.when(F.coalesce(F.col("_established"), F.lit(0)) == 0, F.struct(F.col("src")))
    agg = tagged.groupBy("dst", "dst_port", "start_time", "end_time").agg(
        F.count("*").alias("connections"),
        F.count_distinct(F.struct("src")).alias("unique_sources"),
        F.count_distinct(never).alias("never_established_sources"),
    )
    return agg.withColumn(
        "never_established_share",
        F.try_divide(F.col("never_established_sources").cast("double"), F.col("unique_sources").cast("double")),
    )


def half_open_peaks(starts: DataFrame, timeout: int = 60) -> DataFrame:
    """The most half-open connections, and clients holding them, that each service had at once.

    ``starts`` says how many connections (``started``) each ``client`` opened to a service
    (``dst``, ``dst_port``) in a ``second`` and left half open; each stays so for ``timeout``
    seconds.  ``peak_at`` is the first second with the most connections; the most clients may
    have come at another time.

    Time is cut into hours, and a connection counts in every hour that it touches.  So a busy
    service is spread over many tasks, none of which sees more than the seconds of an hour.
    """
    hour = T.grain_seconds("hour")
    service = ["dst", "dst_port", "_hour"]
    first, last = (F.floor(s / hour).cast("bigint") for s in (F.col("second"), F.col("second") + (timeout - 1)))
    open_in = starts.select("*", F.explode(F.sequence(first, last)).alias("_hour")).withColumns(
        {
            "_from": F.greatest(F.col("second"), F.col("_hour") * hour),
            "_until": F.least(F.col("second") + timeout, (F.col("_hour") + 1) * hour),
        }
    )
    # A client that opens another connection before its last one times out is still one client.
    again = F.lead("_from").over(Window.partitionBy(*service, "client").orderBy("second"))
    open_in = open_in.withColumn("_client_until", F.least("_until", again))

    def change(at: str, connections: Column, clients: int) -> Column:
        return F.struct(F.col(at).alias("_at"), connections.alias("_connections"), F.lit(clients).alias("_clients"))

    started, none = F.col("started"), F.lit(0).cast("bigint")
    changes = open_in.select(
        *service, F.inline(F.array(change("_from", started, 1), change("_until", -started, 0), change("_client_until", none, -1)))
    )
    by_second = changes.groupBy(*service, "_at").agg(F.sum("_connections").alias("_connections"), F.sum("_clients").alias("_clients"))
    upto = Window.partitionBy(*service).orderBy("_at")
    level = by_second.select(
        "dst", "dst_port", "_at", F.sum("_connections").over(upto).alias("_connections"), F.sum("_clients").over(upto).alias("_clients")
    )
    peak = F.max(F.struct("_connections", (-F.col("_at")).alias("_before"))).alias("_peak")
    return level.groupBy("dst", "dst_port").agg(peak, F.max("_clients").alias("peak_clients")).select(
        "dst",
        F.col("dst_port").cast("int").alias("dst_port"),
        F.col("_peak._connections").alias("peak_connections"),
        T.to_timestamp(-F.col("_peak._before")).alias("peak_at"),
        "peak_clients",
    )
