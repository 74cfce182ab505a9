"""Networks, block lists and the spread of attacks, against plain Python over the same tables."""

import ipaddress
import json
import random

import pytest
from connlens.operators.handshake import syn_flood_scan
from connlens.operators.reputation import parse_reputation
from connlens.operators.spread import attack_spread
from connlens.plans import incidents as incident_jobs
from connlens.plans.inputs import records, reputation, table
from test_incidents import LOG, at, log


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def failed(state):
    return state is not None and ("S0" in state or "REJ" in state)


def expected_traffic(spark, folder):
    latest = {}
    for r in sorted(parse_reputation(table(spark, folder, "reputation_responses")).collect(), key=lambda r: r.body):
        attributes = json.loads(r.body)["data"]["attributes"]
        try:
            network = ipaddress.ip_network(attributes.get("network") or "", strict=False)
        except ValueError:
            continue
        if network not in latest or r.fetched_at > latest[network][0]:
            latest[network] = (r.fetched_at, attributes.get("as_owner"))
    rated = {r.ip for r in reputation(spark, folder).collect()}
    found, place = {}, {}
    for r in records(spark, folder).collect():
        for ip, local, sent in ((r.src, r.is_local_src, r.orig_ip_bytes), (r.dst, r.is_local_dst, r.resp_ip_bytes)):
            if local is not False:
                continue
            if ip not in place:
                address = ipaddress.ip_address(ip)
                place[ip] = max((n for n in latest if n.version == address.version and address in n), key=lambda n: n.prefixlen, default=None)
            sums = found.setdefault(place[ip], [set(), 0, 0, 0])
            sums[0].add(ip)
            sums[1:] = [sums[1] + 1, sums[2] + failed(r.conn_state), sums[3] + (sent or 0)]
    return {
        (str(n) if n else None, latest[n][1] if n else None, len(ips), len(ips - rated), *sums) for n, (ips, *sums) in found.items()
    }


def expected_ranges(conn):
    flooded = {(r.date, r.dst, r.dst_port) for r in syn_flood_scan(conn).collect() if r.is_suspicious or r.no_established}
    protected, attackers, failures = set(), set(), {}
    for r in conn.collect():
        src, dst = (ipaddress.ip_address(a) for a in (r.src, r.dst))
        established = r.conn_state is not None and not failed(r.conn_state)
        protected |= {a for a, local in ((src, r.is_local_src), (dst, r.is_local_dst)) if local or established}
        if failed(r.conn_state):
            failures[src] = failures.get(src, 0) + 1
            if r.is_local_src is False and r.is_local_dst and (r.date, r.dst, r.dst_port) in flooded:
                attackers.add(src)
    taken = {ipaddress.ip_network((int(a) if a.version == 4 else a.packed, n), strict=False)
             for a in protected for n in range(24 if a.version == 4 else 48, a.max_prefixlen + 1)}
    found = {}
    for a in attackers - protected:
        lengths = range(24 if a.version == 4 else 48, a.max_prefixlen + 1)
        wide = (ipaddress.ip_network((int(a) if a.version == 4 else a.packed, n), strict=False) for n in lengths)
        sums = found.setdefault(str(next(n for n in wide if n not in taken)), [0, 0])
        sums[:] = [sums[0] + 1, sums[1] + failures[a]]
    return {(n, *sums) for n, sums in found.items()}


def expected_spread(conn, malicious):
    """Contacts in order of time; those of the same time see only what was exposed before."""
    by_time, exposed = {}, {}
    for r in conn.collect():
        if r.conn_state is not None and not failed(r.conn_state):
            by_time.setdefault(r.ts, []).append(r)
    for ts in sorted(by_time):
        new = {}
        for r in by_time[ts]:
            for host, local, other, inside in ((r.src, r.is_local_src, r.dst, r.is_local_dst), (r.dst, r.is_local_dst, r.src, r.is_local_src)):
                if not local or host in exposed:
                    continue
                if not inside and other in malicious:
                    new.setdefault(host, set()).add((1, other))
                elif inside and other in exposed:
                    new.setdefault(host, set()).add((1 + exposed[other][1], other))
        exposed |= {host: (ts, *min(ways)) for host, ways in new.items()}
    return {(host, at(int(ts) - 1705276800), by, hops) for host, (ts, hops, by) in exposed.items()}


def test_spread_in_a_log(spark, folder):
    malicious = {r.ip for r in reputation(spark, folder).collect() if r.rating == "malicious"}
    found = [tuple(r) for r in incident_jobs.attack_spread(spark, folder).collect()]
    assert len(found) == len(set(found)) > 0 and set(found) == expected_spread(records(spark, folder), malicious)


def test_spread_with_ties_and_detours(spark):
    draw = random.Random(5)
    rows = [(float(draw.randrange(60)), f"10.0.0.{draw.randrange(40)}", f"10.0.0.{draw.randrange(40)}", 22, True, True, "SF", 1, 1) for _ in range(120)]
    rows += [(float(draw.randrange(9)), f"10.0.0.{i}", f"203.0.113.{draw.randrange(3)}", 22, True, None, "SF", 1, 1) for i in range(4)]
    conn = spark.createDataFrame(rows, LOG)
    bad = spark.createDataFrame([("203.0.113.1", "US", "malicious"), ("203.0.113.2", "US", "malicious")], "ip string, country string, rating string")
    found = {tuple(r) for r in attack_spread(conn, bad).collect()}
    assert max(r[3] for r in found) > 2 and found == expected_spread(conn, {"203.0.113.1", "203.0.113.2"})
