"""Golden results on a hand-made 14-connection log."""

import pytest
from fixtures import CITIES, COUNTRY_CODES, log_lines_df, reputation_df
from pyspark.sql import functions as F

from connlens.operators import features, geo, handshake, traffic
from connlens.operators.connections import connection_records
from connlens.operators.reputation import enrich_connections, pending_lookups
from connlens.sources.zeek import parse_log_lines


@pytest.fixture(scope="module")
def conn(spark):
    parsed = parse_log_lines(log_lines_df(spark))
    assert parsed.rejects.count() == 0
    return connection_records(parsed.records).cache()


@pytest.fixture(scope="module")
def enriched(spark, conn):
    return enrich_connections(conn, reputation_df(spark)).cache()


def by_uid(df, *cols):
    return {r["uid"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_dates_and_times_truncate(conn):
    got = by_uid(conn, "date", "time")
    assert got["C04"] == ("15.01.24", "12:00:59")
    assert got["C10"] == ("16.01.24", "12:00:00")


def test_pending_lookups(spark, conn):
    responses = spark.createDataFrame([], "ip string, status int, body string, fetched_at timestamp")
    assert pending_lookups(conn, reputation_df(spark), responses).count() == 0
    empty = reputation_df(spark, [])
    got = {r.ip for r in pending_lookups(conn, empty, responses).collect()}
    assert got == {f"198.51.100.{i}" for i in range(1, 6)} | {"203.0.113.1"}


def test_counts_and_totals(conn):
    assert tuple(traffic.distinct_endpoints(conn).first()) == (6, 3)
    assert tuple(handshake.tcp_handshake_counts(conn).first()) == (6, 5)
    assert tuple(traffic.traffic_totals(conn).first()) == (3434, 9844)
    assert {tuple(r) for r in traffic.protocol_distribution(conn).collect()} == {("tcp", 11), ("udp", 2), ("icmp", 1)}


def test_distributions(conn):
    src = [tuple(r) for r in traffic.src_distribution(conn).collect()]
    assert src[:2] == [("198.51.100.1", 6), ("198.51.100.2", 4)]
    assert sorted(c for _, c in src[2:]) == [1, 1, 1, 1]
    dst = [tuple(r) for r in traffic.dst_distribution(conn).collect()]
    assert dst == [("10.0.0.1", 9), ("10.0.0.2", 4), ("203.0.113.1", 1)]
    ports = [tuple(r) for r in traffic.dst_port_distribution(conn).collect()]
    assert ports == [(80, 6), (443, 3), (22, 2), (53, 2), (0, 1)]
    sports = [tuple(r) for r in traffic.src_port_distribution(conn).collect()]
    assert sports[0] == (40001, 2) and len(sports) == 13


def test_country_tiers_and_ranges(spark, enriched):
    counts = geo.country_counts(enriched)
    tiers = {r.country_src: (r.ip_count, r.tier) for r in geo.country_tiers(counts).collect()}
    assert tiers == {"US": (6, "big"), "DE": (4, "medium"), "FR": (1, "small"), "JP": (1, "small")}
    labels = {r.label for r in geo.tier_ranges(geo.country_tiers(counts)).collect()}
    assert labels == {"Big (6-6)", "Medium (4-4)", "Small (1-1)"}
    top = [(r.rank, r.country_src) for r in geo.top_countries(counts).collect()]
    assert top == [(1, "US"), (2, "DE"), (3, "FR")]


def test_map_points_keep_unmatched(spark, enriched):
    codes = spark.createDataFrame(COUNTRY_CODES, "country_name string, iso2c string")
    cities = spark.createDataFrame(
        CITIES, "city_id bigint, name string, country_name string, pop bigint, lat double, long double, capital int"
    )
    gaz = geo.country_gazetteer(codes, cities)
    anchors = {r.country_name: r.name for r in geo.country_anchors(cities).collect()}
    assert anchors["France"] == "Marseille" and anchors["Germany"] == "Berlin"
    points = {r.country_src: (r.name, r.tier) for r in geo.map_points(geo.country_tiers(geo.country_counts(enriched)), gaz).collect()}
    assert points["US"] == (None, "big")
    assert points["DE"] == ("Berlin", "medium")
    assert points["FR"] == ("Marseille", "small")


def test_countries_are_counted_before_the_join(spark):
    rows = [("1.1.1.1", False), ("1.1.1.1", None), ("2.2.2.2", False), ("2.2.2.2", True), ("3.3.3.3", False), ("4.4.4.4", False), (None, False)]
    conn = spark.createDataFrame(rows, "src string, is_local_src boolean")
    known = [("1.1.1.1", "DE"), ("2.2.2.2", "DE"), ("3.3.3.3", "unfound"), ("4.4.4.4", None)]
    found = geo.source_country_counts(conn, spark.createDataFrame(known, "ip string, country string"))
    assert [tuple(r) for r in found.collect()] == [("DE", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("Aggregate")


def test_top_endpoint(conn):
    assert tuple(traffic.top_endpoint_sources(conn).first()) == ("10.0.0.1", 80, "10.0.0.1:80", 2)


def test_ip_activity_merges_days(conn):
    rows = [tuple(r) for r in traffic.ip_activity(conn, "198.51.100.2", "src", "hour").collect()]
    assert rows == [("12:00", 4, 1)]


def test_handshake_timeline(conn):
    rows = [
        (r.time_group.strftime("%H:%M"), r.syn_count, r.ack_count)
        for r in handshake.handshake_timeline(conn, "15.01.24", grain="minute").collect()
    ]
    assert rows == [("12:00", 4, 0), ("12:01", 2, 1), ("12:02", 1, 1), ("13:00", 0, 4)]


@pytest.mark.parametrize(
    "dst,port,expected",
    [
        ("10.0.0.1", 80, (4, 1, 4.0, True, False)),
        ("10.0.0.1", 443, (0, 2, 0.0, False, False)),
        ("10.0.0.2", 22, (2, 0, None, False, True)),
    ],
)
def test_flood_verdicts(conn, dst, port, expected):
    timeline = handshake.handshake_timeline(conn, "15.01.24", [dst], [port], "second")
    assert tuple(handshake.syn_flood_verdict(timeline).first()) == expected


def test_verdict_grain_free_and_empty(conn):
    for grain in ("hour", "minute", "second"):
        t = handshake.handshake_timeline(conn, "15.01.24", ["10.0.0.1"], [80], grain)
        assert tuple(handshake.syn_flood_verdict(t).first())[:2] == (4, 1)
    empty = handshake.handshake_timeline(conn, "01.01.99")
    assert tuple(handshake.syn_flood_verdict(empty).first()) == (0, 0, None, False, False)


def test_ratio_at_the_limit_is_not_suspicious(spark):
    t = spark.createDataFrame([(None, 3, 20)], "time_group timestamp, syn_count bigint, ack_count bigint")
    assert handshake.syn_flood_verdict(t).first().is_suspicious is False


def test_model_features(spark, conn):
    feats = features.connection_features(conn, reputation_df(spark))
    got = by_uid(feats, "syn_count", "ack_count", "syn_ack_ratio", "request_freq", "suspicious_ip", "unfound_country")
    for uid in ("C01", "C02", "C03", "C04"):
        assert got[uid] == (3, 1, 3.0, 4, 1, 0)
    assert got["C05"] == (2, 0, 2.0, 2, 1, 0)
    assert got["C07"][:2] == (1, 3) and got["C07"][2] == pytest.approx(1 / 3)
    assert got["C11"] == (0, 1, 0.0, 1, 1, 0)
    assert got["C12"] == (0, 1, 0.0, 1, 0, 1)
    assert got["C13"] == (0, 1, 0.0, 1, 0, 0)
    assert got["C14"] == (0, 1, 0.0, 1, None, 0)
    row = feats.agg(F.sum(F.col("syn_count") + F.col("ack_count") - F.col("request_freq"))).first()[0]
    assert row == 0


def test_answer_bodies_are_valid_json(spark):
    # Made-up answers, most of them deliberately corrupted.
    from connlens.operators.reputation import parse_reputation

    body = lambda counts: '{"data":{"attributes":{"country":"DE","last_analysis_stats":{%s}}}}' % counts
    bodies = {
        "ok": body('"harmless":2,"malicious":2'), "big": body('"harmless":1,"malicious":12345678901234567890'),
        "text": body('"harmless":"1"'), "fraction": body('"harmless":1.5'), "mixed": body('"harmless":"9","malicious":1'),
        "after": body('"harmless":1') + " x", "two": body('"harmless":1') + "," + body('"harmless":1'),
        "single": body('"harmless":1').replace('"', "'"), "cut": body('"harmless":1')[:-3], "empty": "", "null": None,
    }
    rows = [(ip, 200, b) for ip, b in bodies.items()]
    answers = spark.createDataFrame(rows, "ip string, status int, body string").selectExpr("*", "timestamp'2024-03-20' fetched_at")
    found = {r.ip: r.rating for r in parse_reputation(answers).collect()}
    assert found == {"ok": "harmless", "big": "malicious", "mixed": "malicious"}
