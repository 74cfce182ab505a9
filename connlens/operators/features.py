"""Model features of a connection.

Every connection gets the handshake totals of its directed (src, dst) pair
over the whole log and two flags about its source's reputation:

``syn_count``       rows of the pair whose state is exactly S0 or REJ
``ack_count``       the pair's other rows, NULL state included
``syn_ack_ratio``   syn / ack, or syn when ack is 0
``request_freq``    the pair's rows (a count, not a rate)
``suspicious_ip``   1 when the source's reputation is not harmless (NULL if unknown)
``unfound_country`` 1 when the row's source country is unfound (NULL if NULL)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.functions import handshake as H
from connlens.operators.reputation import enrich_connections, risk_flags
from connlens.schemas import FEATURE_COLUMNS


def pair_summary(conn: DataFrame) -> DataFrame:
    """One row per directed (src, dst) pair with its handshake totals."""
    syn = H.syn_exact(F.col("conn_state"))
    agg = conn.groupBy("src", "dst").agg(
        F.count_if(syn).alias("syn_count"),
        F.count_if(~syn).alias("ack_count"),
        F.count("*").alias("request_freq"),
    )
    ratio = F.when(F.col("ack_count") == 0, F.col("syn_count").cast("double")).otherwise(
        F.try_divide(F.col("syn_count").cast("double"), F.col("ack_count").cast("double"))
    )
    return agg.select("src", "dst", "syn_count", "ack_count", ratio.alias("syn_ack_ratio"), "request_freq")


def pair_features(conn: DataFrame) -> DataFrame:
    """Every connection with its pair's totals.

    The totals are aggregated first (map-side combined, so a pair that holds
    a third of the log shrinks to one row per partition) and joined back on
    the pair.  A window over the pair would instead send all of a hot pair's
    rows to one task.  Adaptive execution splits hot partitions of the join.
    """
    pairs = pair_summary(conn).select(
        F.col("src").alias("_p_src"),
        F.col("dst").alias("_p_dst"),
        "syn_count",
        "ack_count",
        "syn_ack_ratio",
        "request_freq",
    )
    joined = conn.join(
        pairs, conn["src"].eqNullSafe(pairs["_p_src"]) & conn["dst"].eqNullSafe(pairs["_p_dst"]), "inner"
    )
    return joined.drop("_p_src", "_p_dst")


def connection_features(conn: DataFrame, reputation: DataFrame) -> DataFrame:
    """Connections with the six model features, unscaled and with NULLs kept.

    ``conn`` is in the connections layout before enrichment; ``reputation``
    has one row per address.
    """
    enriched = enrich_connections(conn, reputation, keep_source_rating=True)
    flagged = risk_flags(enriched).drop("source_rating")
    return pair_features(flagged)


def feature_columns() -> list[str]:
    return list(FEATURE_COLUMNS)
