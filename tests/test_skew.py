"""A hot key holding a third of the rows: results stay exact when the joins
are forced to shuffle and adaptive execution splits the hot partition."""

import pytest
from pyspark.sql import functions as F

from connlens.operators import features, traffic
from connlens.operators.connections import connection_records
from connlens.operators.reputation import enrich_connections

SCHEMA = (
    "ts double, uid string, id_orig_h string, id_orig_p int, id_resp_h string, id_resp_p int, proto string, "
    "conn_state string, local_orig boolean, local_resp boolean, history string, orig_ip_bytes bigint, "
    "resp_ip_bytes bigint"
)


def _skewed(spark, n=30000):
    # Made-up rows: every third row is the same (source, destination) pair.
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    return ids.select(
        (F.lit(1709251200.0) + F.col("id")).alias("ts"),
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("uid"),
        F.when(hot, F.lit("198.18.0.1")).otherwise(F.concat(F.lit("198.19.0."), (F.col("id") % 997).cast("string"))).alias("id_orig_h"),
        (F.col("id") % 60000).cast("int").alias("id_orig_p"),
        F.when(hot, F.lit("10.20.0.5")).otherwise(F.concat(F.lit("10.20.1."), (F.col("id") % 13).cast("string"))).alias("id_resp_h"),
        F.lit(443).alias("id_resp_p"),
        F.lit("tcp").alias("proto"),
        F.when(hot, F.lit("S0")).otherwise(F.lit("SF")).alias("conn_state"),
        F.lit(False).alias("local_orig"),
        F.lit(True).alias("local_resp"),
        F.lit("S").alias("history"),
        F.lit(60).cast("bigint").alias("orig_ip_bytes"),
        F.lit(0).cast("bigint").alias("resp_ip_bytes"),
    )


@pytest.fixture()
def forced_shuffle(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pair_features_exact_under_forced_skew_split(spark, forced_shuffle):
    conn = connection_records(_skewed(spark))
    out = features.pair_features(conn)
    got = _rows(out.select("uid", "syn_count", "ack_count", "request_freq"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Window" not in plan
    hot = [r for r in got if int(r[0][1:]) % 3 == 0]
    assert len(hot) == 10000 and all(r[1:] == (10000, 0, 10000) for r in hot)
    assert len(got) == 30000


def test_enrichment_and_counts_exact_under_forced_skew_split(spark, forced_shuffle):
    conn = connection_records(_skewed(spark))
    rep = spark.createDataFrame([("198.18.0.1", "US", "malicious")], "ip string, country string, rating string")
    enriched = enrich_connections(conn, rep)
    counts = {r.country_src: r["count"] for r in enriched.groupBy("country_src").count().collect()}
    assert counts == {"US": 10000, None: 20000}
    top = traffic.dst_distribution(conn).first()
    assert tuple(top) == ("10.20.0.5", 10000)
