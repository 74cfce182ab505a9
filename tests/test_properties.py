"""Properties over generated connection tables (generated rows are made up)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from connlens.operators import features, handshake, traffic
from connlens.operators.connections import connection_records
from connlens.operators.reputation import enrich_connections, merge_reputation

ADDRS = ["10.20.0.5", "10.20.0.6", "198.18.0.1", "198.18.0.2", "203.0.113.9", None]
STATES = ["SF", "S0", "REJ", "RSTOS0", "RSTO", "OTH", "S1", None]
SCHEMA = (
    "ts double, uid string, id_orig_h string, id_orig_p int, id_resp_h string, id_resp_p int, proto string, "
    "conn_state string, local_orig boolean, local_resp boolean, history string, orig_ip_bytes bigint, "
    "resp_ip_bytes bigint"
)

record = st.tuples(
    st.floats(1709251200, 1709251200 + 3 * 86400, allow_nan=False),
    st.sampled_from(["C1", "C2", "C3", "C4"]),
    st.sampled_from(ADDRS),
    st.integers(0, 65535),
    st.sampled_from(ADDRS),
    st.sampled_from([22, 80, 443]),
    st.sampled_from(["tcp", "udp", "icmp"]),
    st.sampled_from(STATES),
    st.sampled_from([True, False, None]),
    st.sampled_from([True, False, None]),
    st.sampled_from(["S", "ShADadFf", None]),
    st.one_of(st.none(), st.integers(0, 10**6)),
    st.one_of(st.none(), st.integers(0, 10**6)),
)
cache_row = st.tuples(st.sampled_from(ADDRS[:-1]), st.sampled_from(["US", "NA", "unfound", None]),
                      st.sampled_from(["harmless", "malicious", None]))
PROPS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _body(counts):
    return json.dumps({"data": {"attributes": {"last_analysis_stats": counts}}})


@PROPS
@given(st.lists(record, min_size=1, max_size=40), st.lists(cache_row, max_size=8))
def test_row_counts_and_sums(spark, rows, cache_rows):
    conn = connection_records(spark.createDataFrame(rows, SCHEMA))
    cache = spark.createDataFrame(cache_rows, "ip string, country string, rating string")
    responses = spark.createDataFrame(
        [(a, 200, _body({"harmless": 1, "malicious": 1}), None) for a in ADDRS[:-1]],
        "ip string, status int, body string, fetched_at timestamp",
    ).withColumn("fetched_at", F.current_timestamp())
    rep = merge_reputation(cache, responses)
    n = len(rows)
    assert enrich_connections(conn, rep).count() == n
    pf = features.pair_features(conn)
    assert pf.count() == n
    assert pf.where(F.col("syn_count") + F.col("ack_count") != F.col("request_freq")).count() == 0
    for col in ("protocol", "src", "dst", "src_port", "dst_port"):
        assert traffic.distribution(conn, col).agg(F.sum("count")).first()[0] == n
    # Merging the merged table with the same answers changes nothing.
    again = merge_reputation(rep, responses)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rep.collect()), key=repr)
    assert rep.groupBy("ip").count().where("count > 1").count() == 0


@PROPS
@given(st.lists(record, min_size=1, max_size=40))
def test_verdicts_ignore_grain_and_partitioning(spark, rows):
    conn = connection_records(spark.createDataFrame(rows, SCHEMA))
    date = conn.select("date").first()[0]
    totals = {
        tuple(handshake.syn_flood_verdict(handshake.handshake_timeline(conn, date, grain=g)).first())
        for g in ("hour", "minute", "second")
    }
    assert len(totals) == 1
    one = sorted(map(tuple, handshake.syn_flood_scan(conn.repartition(1)).collect()), key=repr)
    many = sorted(map(tuple, handshake.syn_flood_scan(conn.repartition(5)).collect()), key=repr)
    assert one == many
