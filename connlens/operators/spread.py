"""How far an attack could have come: exposure passed on from host to host over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.functions import handshake as H
from connlens.functions import time as T
from connlens.session import reliable_checkpoint

MALICIOUS = "malicious"


def _first_exposures(direct: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, at)``: the earliest time at which each host was exposed.

    Each step follows the links of the hosts that the step before exposed, or exposed
    earlier than known, so there are as many steps as the longest chain has links.
    """
    step = 0
    exposed = reliable_checkpoint(direct.select("host", "at", F.lit(step).alias("step")))
    while not exposed.where(F.col("step") == step).isEmpty():
        news = exposed.where(F.col("step") == step).select(F.col("host").alias("other"), F.col("at").alias("_since"))
        step += 1
        reached = links.join(news, "other").where("at > _since").groupBy("host").agg(F.min("at").alias("at"))
        candidates = exposed.unionByName(reached.withColumn("step", F.lit(step)))
        first = candidates.groupBy("host").agg(F.min(F.struct("at", "step")).alias("_first"))
        exposed = reliable_checkpoint(first.select("host", "_first.at", "_first.step"))
    return exposed.select("host", "at")


def attack_spread(conn: DataFrame, reputation: DataFrame) -> DataFrame:
    """Local hosts that an attack could have reached, each with its earliest exposure.

    Established connections carry data both ways.  A local host is exposed by one with an
    external address rated malicious (one hop), or with a local host that was exposed at a
    strictly earlier time (one hop more than that host).  Of exposures at the same time, the
    one with the fewest hops counts, then the one by the smallest address.

    First the times are settled, then hops are counted along the contacts that gave each
    host its time; these are few.
    """

    def end(host: str, other: str):
        flag = {"src": "is_local_src", "dst": "is_local_dst"}
        local = F.coalesce(F.col(flag[other]), F.lit(False))
        return F.struct(F.col(host).alias("host"), F.col(flag[host]).alias("_local"), F.col(other).alias("other"), local.alias("_inside"))

    contacts = conn.where(H.is_ack(F.col("conn_state")))
    ends = contacts.select(F.col("ts").alias("at"), F.inline(F.array(end("src", "dst"), end("dst", "src")))).where("_local")
    malicious = reputation.where(F.col("rating") == MALICIOUS).select(F.col("ip").alias("other"))
    outside = ends.where("NOT _inside").groupBy("host", "other").agg(F.min("at").alias("at")).join(malicious, "other", "left_semi")
    direct = reliable_checkpoint(
        outside.groupBy("host").agg(F.min(F.struct("at", "other")).alias("_first")).select("host", "_first.at", F.col("_first.other").alias("exposed_by"))
    )
    links = reliable_checkpoint(ends.where("_inside AND host <> other").select("host", "other", "at").distinct())
    exposed = _first_exposures(direct, links)

    earlier = exposed.select(F.col("host").alias("other"), F.col("at").alias("_since"))
    passed_on = reliable_checkpoint(links.join(exposed, ["host", "at"]).join(earlier, "other").where("_since < at").select("host", "other"))
    hops = 1
    found = reliable_checkpoint(direct.join(exposed, ["host", "at"]).select("host", "at", "exposed_by", F.lit(hops).alias("hops")))
    while not found.where(F.col("hops") == hops).isEmpty():
        last = found.where(F.col("hops") == hops).select(F.col("host").alias("other"))
        hops += 1
        reached = passed_on.join(last, "other").join(found.select("host"), "host", "left_anti")
        reached = reached.groupBy("host").agg(F.min("other").alias("exposed_by")).join(exposed, "host")
        found = reliable_checkpoint(found.unionByName(reached.withColumn("hops", F.lit(hops))))
    return found.select("host", T.to_timestamp(T.epoch_second(F.col("at"))).alias("exposed_at"), "exposed_by", "hops")
