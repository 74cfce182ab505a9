"""Signs of an attack or an infection, from the connections alone or with their reputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.functions import handshake as H
from connlens.functions import time as T
from connlens.operators.reputation import HARMLESS

SECONDS_PER_HOUR = 3600


def beacon_candidates(conn: DataFrame, min_starts: int = 3) -> DataFrame:
    """Local hosts that call an external endpoint at regular intervals.

    Per (src, dst, dst_port): the median of the seconds between neighbouring
    starts, the median absolute deviation from it, and their ratio
    ``irregularity`` (0 for a steady beat).  Starts are distinct whole
    seconds, so repeated rows change nothing and a busy endpoint shrinks to at
    most one row per second before its starts are put in order.  The medians
    are taken over counted interval lengths.
    """
    ends = ["src", "dst", "dst_port"]
    outward = conn.where(F.col("is_local_src") & ~F.coalesce("is_local_dst", F.lit(False)))
    starts = outward.select(*ends, T.epoch_second(F.col("ts")).alias("_start")).where("_start IS NOT NULL").distinct()
    before = F.lag("_start").over(Window.partitionBy(*ends).orderBy("_start"))
    lengths = (
        starts.withColumn("_before", before)
        .where("_before IS NOT NULL")
        .groupBy(*ends, (F.col("_start") - F.col("_before")).alias("_length"))
        .agg(F.count("*").alias("_n"), F.min("_before").alias("_first"), F.max("_start").alias("_last"))
    )
    median = F.expr("percentile(_length, 0.5, _n)").over(Window.partitionBy(*ends))
    return (
        lengths.withColumn("median_interval", median)
        .groupBy(*ends, "median_interval")
        .agg(
            (F.sum("_n") + 1).alias("starts"),
            F.expr("percentile(abs(_length - median_interval), 0.5, _n)").alias("deviation"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
        .where(F.col("starts") >= min_starts)
        .select(
            *ends,
            "starts",
            "median_interval",
            "deviation",
            (F.col("deviation") / F.col("median_interval")).alias("irregularity"),
            T.to_timestamp(F.col("_first")).alias("first_seen"),
            T.to_timestamp(F.col("_last")).alias("last_seen"),
        )
    )


def service_outages(conn: DataFrame) -> DataFrame:
    """Minutes in which regular clients of a service could not connect to it.

    A regular client has an established connection to the service (dst,
    dst_port) at any time in the log.  It is locked out in a minute in which
    all its attempts failed.  Rows are counted per client and minute first, so
    finding regular clients reads at most one row per minute and client.
    """
    state = F.col("conn_state")
    service = ["dst", "dst_port"]
    per_client = (
        conn.groupBy(*service, "src", T.bucket_second(T.epoch_second(F.col("ts")), "minute").alias("_minute"))
        .agg(F.count_if(H.is_syn(state)).alias("_failed"), F.count_if(H.is_ack(state)).alias("_established"))
        .where("_failed + _established > 0")
    )
    regular = F.max("_established").over(Window.partitionBy(*service, "src")) > 0
    locked_out = F.col("_regular") & (F.col("_established") == 0)
    minutes = (
        per_client.withColumn("_regular", regular)
        .groupBy(*service, "_minute")
        .agg(
            F.count_if("_regular").alias("regular_clients"),
            F.count_if(locked_out).alias("locked_out"),
            F.sum(F.when(F.col("_regular"), F.col("_failed")).otherwise(0)).alias("regular_failed"),
            F.sum(F.when(F.col("_regular"), 0).otherwise(F.col("_failed"))).alias("other_failed"),
        )
    )
    return minutes.where("locked_out > 0").select(
        *service,
        T.to_timestamp(F.col("_minute")).alias("time_group"),
        "regular_clients",
        "locked_out",
        "regular_failed",
        "other_failed",
    )


def suspicious_contacts(conn: DataFrame, reputation: DataFrame) -> DataFrame:
    """Local hosts with connections to or from external addresses of bad reputation.

    Exactly one end of a connection must be known to be local.  Connections are
    summed per pair of hosts before the reputation is looked up, so a busy pair
    takes part in the join as one row.
    """
    local_src = F.coalesce("is_local_src", F.lit(False))
    local_dst = F.coalesce("is_local_dst", F.lit(False))
    second = T.epoch_second(F.col("ts"))

    def by_side(if_src_local: str, if_dst_local: str) -> Column:
        return F.when(local_src, F.col(if_src_local)).otherwise(F.col(if_dst_local))

    pairs = (
        conn.where(local_src != local_dst)
        .groupBy(by_side("src", "dst").alias("local_ip"), by_side("dst", "src").alias("remote_ip"))
        .agg(
            F.count("*").alias("connections"),
            F.count_if(local_dst).alias("inbound"),
            F.count_if(H.is_ack(F.col("conn_state"))).alias("established"),
            F.coalesce(F.sum(by_side("orig_ip_bytes", "resp_ip_bytes")), F.lit(0)).alias("bytes_out"),
            F.coalesce(F.sum(by_side("resp_ip_bytes", "orig_ip_bytes")), F.lit(0)).alias("bytes_in"),
            T.to_timestamp(F.min(second)).alias("first_seen"),
            T.to_timestamp(F.max(second)).alias("last_seen"),
        )
    )
    bad = reputation.where(F.col("rating") != HARMLESS).select(F.col("ip").alias("remote_ip"), "rating", "country")
    return pairs.join(bad, "remote_ip").select(
        "local_ip", "remote_ip", "rating", "country", "connections", "inbound", "established",
        "bytes_out", "bytes_in", "first_seen", "last_seen",
    )


def _median_of_other_days(values: Column, own: Column, days: Column) -> Column:
    """Median of one value per day without the day that has ``own``.

    ``values`` holds the sorted values of the days that have one; the other days count as 0.
    """
    zeros = days - F.size(values)

    def value(i: Column) -> Column:
        return F.when(i < zeros, F.lit(0)).otherwise(F.get(values, (i - zeros).cast("int")))

    def without_own(i: Column) -> Column:
        return F.when(value(i) < own, value(i)).otherwise(value(i + 1))

    low, high = F.floor((days - 2) / 2), F.floor((days - 1) / 2)
    return F.when(days > 1, (without_own(low) + without_own(high)) / 2)


def traffic_surges(conn: DataFrame) -> DataFrame:
    """Hourly connections and bytes of every destination beside their usual level.

    The usual level is the median over the log's other dates at the same hour
    of day; a date without traffic counts as 0.  One destination and hour of
    day has at most one value per date, so its values fit in one row.
    """
    second = T.epoch_second(F.col("ts"))
    hourly = conn.groupBy("dst", T.bucket_second(second, "hour").alias("_hour")).agg(
        F.count("*").alias("connections"), F.coalesce(F.sum("orig_ip_bytes"), F.lit(0)).alias("received_bytes")
    )
    days = hourly.agg(F.count_distinct(T.epoch_day(F.col("_hour"))).alias("_days")).withColumn("_one", F.lit(1))
    hour_of_day = F.floor(T.second_of_day(F.col("_hour")) / SECONDS_PER_HOUR)
    at_hour = hourly.groupBy("dst", hour_of_day.alias("_hour_of_day")).agg(
        F.collect_list(F.struct("_hour", "connections", "received_bytes")).alias("_rows"),
        F.sort_array(F.collect_list("connections")).alias("_connections"),
        F.sort_array(F.collect_list("received_bytes")).alias("_bytes"),
    )
    rows = at_hour.withColumn("_one", F.lit(1)).join(F.broadcast(days), "_one").select(
        "dst", "_connections", "_bytes", "_days", F.inline("_rows")
    )
    return rows.select(
        "dst",
        T.to_timestamp(F.col("_hour")).alias("time_group"),
        "connections",
        "received_bytes",
        _median_of_other_days(F.col("_connections"), F.col("connections"), F.col("_days")).alias("usual_connections"),
        _median_of_other_days(F.col("_bytes"), F.col("received_bytes"), F.col("_days")).alias("usual_bytes"),
    )


def _warning_periods(answers: DataFrame) -> DataFrame:
    """``(remote_ip, first_warning, periods)`` of every address with a warning answer.

    ``periods`` holds the times from when to when the latest answer warned, in seconds;
    answers that change nothing are left out before the periods are gathered.
    """
    warns = F.col("rating") != HARMLESS
    by_time = answers.groupBy(F.col("ip").alias("remote_ip"), "fetched_at").agg(
        F.min_by(warns, "body").alias("_warns"), F.max(warns).alias("_any")
    )
    address = Window.partitionBy("remote_ip")
    order = address.orderBy("fetched_at")
    first = F.min(F.when(F.col("_any"), F.col("fetched_at"))).over(address)
    known = by_time.withColumns({"first_warning": first, "_before": F.lag("_warns", 1, False).over(order)})
    turns = known.where("_warns <> _before OR fetched_at = first_warning").withColumn("_from", F.unix_micros("fetched_at") / F.lit(1e6))
    turns = turns.withColumn("_until", F.lead("_from").over(order))
    period = F.when(F.col("_warns"), F.struct("_from", "_until"))
    return turns.groupBy("remote_ip", "first_warning").agg(F.collect_list(period).alias("periods"))


def late_warnings(conn: DataFrame, answers: DataFrame) -> DataFrame:
    """Connections with badly rated addresses that began before any warning was known.

    Exactly one end of a connection must be known to be local; the other is the remote
    address.  What was known of it when the connection began is its latest answer until then
    (of answers of the same time, that with the smallest body).  A connection was unwarned
    without such an answer or if it was harmless.  ``answers`` are parsed reputation answers
    (see ``parse_reputation``).  Each connection is compared with its address's few warning
    periods in place, so a busy address needs no sorting.
    """
    local_src = F.coalesce("is_local_src", F.lit(False))
    local_dst = F.coalesce("is_local_dst", F.lit(False))
    contacts = conn.where(local_src != local_dst).select(
        F.when(local_src, F.col("dst")).otherwise(F.col("src")).alias("remote_ip"),
        F.when(local_src, F.col("src")).otherwise(F.col("dst")).alias("_host"),
        "ts",
    )
    warned = F.exists("periods", lambda p: (F.col("ts") >= p["_from"]) & (p["_until"].isNull() | (F.col("ts") < p["_until"])))
    known = contacts.join(_warning_periods(answers), "remote_ip").withColumn("_unwarned", ~warned)
    return known.groupBy("remote_ip", "first_warning").agg(
        T.to_timestamp(F.min(T.epoch_second(F.col("ts")))).alias("first_contact"),
        F.count("*").alias("contacts"),
        F.count_if("_unwarned").alias("unwarned"),
        F.count_distinct(F.when(F.col("_unwarned"), F.col("_host"))).alias("unwarned_hosts"),
    ).select("remote_ip", "first_contact", "first_warning", "contacts", "unwarned", "unwarned_hosts")
