"""Incident operators on small logs, made up for the tests, with answers worked out by hand."""

import datetime as dt

from fixtures import reputation_df

from connlens.operators import handshake, incidents, traffic

DAY = 1705276800  # 2024-01-15 00:00:00 UTC
LOG = (
    "ts double, src string, dst string, dst_port int, is_local_src boolean, is_local_dst boolean, "
    "conn_state string, orig_ip_bytes bigint, resp_ip_bytes bigint"
)


def log(spark, rows):
    """Connections from (second, src, dst, port, state[, sent, received[, local src, local dst]])."""
    full = []
    for second, src, dst, port, state, *rest in rows:
        sent, received, from_local, to_local = (*rest, *(10, 20, False, True)[len(rest):])
        full.append((float(DAY + second), src, dst, port, from_local, to_local, state, sent, received))
    return spark.createDataFrame(full, LOG)


def at(second):
    return dt.datetime(2024, 1, 15) + dt.timedelta(seconds=second)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_beacons_have_even_intervals(spark):
    steady = [(s + 0.25, "10.0.0.9", "203.0.113.1", 443, "SF", 1, 1, True, None) for s in (0, 60, 120, 180, 180)]
    ragged = [(s, "10.0.0.8", "203.0.113.1", 443, "SF", 1, 1, True, False) for s in (0, 10, 40)]
    twice = [(s, "10.0.0.7", "203.0.113.1", 443, "SF", 1, 1, True, False) for s in (0, 0, 50)]
    inside = [(s, "10.0.0.6", "10.0.0.1", 443, "SF", 1, 1, True, True) for s in (0, 10, 20)]
    assert rows_of(incidents.beacon_candidates(log(spark, steady + ragged + twice + inside))) == [
        ("10.0.0.8", "203.0.113.1", 443, 3, 20.0, 10.0, 0.5, at(0), at(40)),
        ("10.0.0.9", "203.0.113.1", 443, 4, 60.0, 0.0, 0.0, at(0), at(180)),
    ]


def test_only_regular_clients_count_as_locked_out(spark):
    found = incidents.service_outages(log(spark, [
        (5, "client", "web", 443, "S0"), (6, "client", "web", 443, "REJ"),
        (7, "stranger", "web", 443, "S0"), (8, "other", "web", 443, "SF"),
        (9, "other", "web", 443, "S0"), (65, "client", "web", 443, None),
        (3600, "client", "web", 443, "SF"), (3601, "stranger", "web", 443, "S0"),
    ]))
    assert rows_of(found) == [("web", 443, at(0), 2, 1, 3, 1)]


def test_contacts_in_both_directions(spark):
    conn = log(spark, [
        (0, "10.0.0.1", "198.51.100.1", 80, "SF", 5, 7, True, None),
        (9, "198.51.100.1", "10.0.0.1", 22, "S0", 11, None, False, True),
        (1, "10.0.0.1", "198.51.100.2", 80, "SF", 5, 7, True, False),
        (2, "10.0.0.1", "198.51.100.1", 80, "SF", 5, 7, True, True),
        (3, "10.0.0.1", "192.0.2.77", 80, "SF", 5, 7, True, False),
    ])
    found = incidents.suspicious_contacts(conn, reputation_df(spark))
    assert rows_of(found) == [("10.0.0.1", "198.51.100.1", "malicious", "US", 2, 1, 1, 5, 18, at(0), at(9))]


def test_usual_traffic_leaves_out_the_own_day(spark):
    day = 86400
    busy = [(0, "a", "web", 80, "SF")] * 9 + [(day, "a", "web", 80, "SF")] * 2 + [(2 * day, "a", "web", 80, "SF")] * 4
    found = incidents.traffic_surges(log(spark, [*busy, (3 * day + 3600, "a", "dns", 53, "SF", None)]))
    assert rows_of(found) == sorted([
        ("dns", at(3 * day + 3600), 1, 0, 0.0, 0.0),
        ("web", at(0), 9, 90, 2.0, 20.0),
        ("web", at(day), 2, 20, 4.0, 40.0),
        ("web", at(2 * day), 4, 40, 2.0, 20.0),
    ], key=str)
    alone = incidents.traffic_surges(log(spark, [(0, "a", "web", 80, "SF")]))
    assert rows_of(alone) == [("web", at(0), 1, 10, None, None)]


def test_flood_is_one_event_over_consecutive_minutes(spark):
    flood = [(60 * m + s, f"bot{s}", "web", 443, "S0") for m in (0, 1, 3) for s in range(3)]
    conn = log(spark, [*flood, (2, "client", "web", 443, "SF"), (200, "bot0", "dns", 53, "SF")]).selectExpr("*", "'tcp' AS protocol")
    assert rows_of(handshake.flood_windows(conn, max_ratio=2)) == [
        ("web", 443, at(0), at(60), 2, 6, 1), ("web", 443, at(180), at(180), 1, 3, 0),
    ]
    # bot0 and the client have completed a handshake somewhere.
    assert rows_of(handshake.flood_sources(conn, max_ratio=2)) == [
        ("web", 443, at(0), at(60), 7, 4, 2, 0.5), ("web", 443, at(180), at(180), 3, 3, 2, 2 / 3),
    ]


def test_scanner_comes_first(spark):
    conn = log(spark, [(p, "scan", "web", p, "REJ") for p in (1, 2, 3)] + [(9, "user", "web", 443, "SF")] * 5)
    assert [tuple(r) for r in traffic.port_scan_sources(conn).collect()] == [("scan", 3, 1, 3, 3), ("user", 1, 1, 5, 0)]


def test_half_open_connections_across_hours(spark):
    # One client holds several connections over the hour; others join just before the first ends and after it has.
    starts = [("web", 443, "a", DAY + 3590, 2), ("web", 443, "a", DAY + 3595, 1), ("web", 443, "b", DAY + 3649, 1),
              ("web", 443, "c", DAY + 3650, 1), ("web", 443, "d", DAY + 3655, 1), ("dns", 53, "a", DAY - 1, 1)]
    table = spark.createDataFrame(starts, "dst string, dst_port int, client string, second bigint, started bigint")
    assert rows_of(handshake.half_open_peaks(table)) == [("dns", 53, 1, at(-1), 1), ("web", 443, 4, at(3649), 3)]


def test_warning_counts_from_its_own_moment(spark):
    # Made-up answers: a warning, a tie that the smaller body wins, then an all-clear.
    answers = [("x", "malicious", at(10), "b"), ("x", "harmless", at(20), "a"), ("x", "suspicious", at(20), "b"),
               ("x", "malicious", at(30), "a"), ("y", "harmless", at(0), "a"), ("z", "harmless", at(5), "a"), ("z", "malicious", at(5), "b")]
    answers = spark.createDataFrame(answers, "ip string, rating string, fetched_at timestamp, body string")
    conn = log(spark, [(s, "x", f"10.0.0.{s % 2}", 80, "S0") for s in (9.5, 10, 19.999, 20, 29, 30, 40)] + [(9, "y", "h", 80, "SF"), (9, "z", "h", 80, "SF")])
    assert rows_of(incidents.late_warnings(conn, answers)) == [("x", at(9), at(10), 7, 3, 3), ("z", at(9), at(5), 1, 1, 1)]
