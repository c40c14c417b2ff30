"""Route network operators against brute-force Python over small route tables."""

from collections import defaultdict, deque

import pytest

from tarmac.operators import network, reports as R
from tarmac.sources.tables import read_table


@pytest.fixture(scope="module")
def routes(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.001", "flights")
    df = R.delay_report(flights, "route").cache()
    yield df
    df.unpersist()


def test_two_leg_matches_brute_force(routes):
    rows = routes.collect()
    by_airline = defaultdict(list)
    for r in rows:
        by_airline[r.airline].append((r.origin, r.destination, r.delay))
    want = {}
    for airline, legs in by_airline.items():
        out = defaultdict(list)
        for a, b, d in legs:
            out[a].append((b, d))
        for a, b, d1 in legs:
            for b2, d2 in out.get(b, []):
                c = b2
                if len({a, b, c}) < 3:
                    continue
                key = (airline, a, c)
                cand = (d1 + d2, b)
                if key not in want or cand < want[key]:
                    want[key] = cand
    got = {(r.airline, r.origin, r.destination): (r.total_delay, r.via)
           for r in network.two_leg_best_connection(routes).collect()}
    assert got == want


def test_two_leg_ties_go_to_the_smallest_via(spark):
    df = spark.createDataFrame([("X", "A", "C", 1), ("X", "C", "D", 1), ("X", "A", "B", 1), ("X", "B", "D", 1),
                                ("Y", "A", "B", 5), ("X", "A", "A", 0)],
                               "airline string, origin string, destination string, delay int")
    got = [tuple(r) for r in network.two_leg_best_connection(df).collect()]
    assert got == [("X", "A", "D", "B", 2)]


def test_two_leg_sums_of_extreme_delays_are_exact(spark):
    low, high = -(1 << 31), (1 << 31) - 1
    df = spark.createDataFrame([("X", "A", "B", low), ("X", "B", "C", low), ("Y", "A", "B", high), ("Y", "B", "C", high)],
                               "airline string, origin string, destination string, delay int")
    got = sorted(tuple(r) for r in network.two_leg_best_connection(df).collect())
    assert got == [("X", "A", "C", "B", 2 * low), ("Y", "A", "C", "B", 2 * high)]


def test_two_leg_gives_the_same_without_broadcast_codes(routes, monkeypatch):
    want = sorted(tuple(r) for r in network.two_leg_best_connection(routes).collect())
    monkeypatch.setattr(network, "_BROADCAST_CODES", 0)
    assert sorted(tuple(r) for r in network.two_leg_best_connection(routes).collect()) == want


def test_min_legs_matches_breadth_first_search(spark, routes, tmp_dir):
    rows = routes.select("origin", "destination").collect()
    adj = defaultdict(set)
    nodes = set()
    for r in rows:
        nodes.update([r.origin, r.destination])
        if r.origin != r.destination:
            adj[r.origin].add(r.destination)
    want = {}
    for s in nodes:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, k in dist.items():
            if v != s:
                want[(s, v)] = k
    got = {(r.origin, r.destination): r.legs for r in network.airport_min_legs(routes, tmp_dir).collect()}
    assert got == want


def test_components_match_union_find(spark, routes, tmp_dir):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in routes.select("origin", "destination").collect():
        a, b = find(r.origin), find(r.destination)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {x: min(members) for members in groups.values() for x in members}
    got = {r.airport: r.component for r in network.route_network_components(routes, tmp_dir).collect()}
    assert got == want


def test_components_follow_long_chains(spark, tmp_dir):
    chain = [(f"Z{i:03d}", f"Z{i + 1:03d}") for i in range(40)] + [("B1", "B0")]
    df = spark.createDataFrame([("X", a, b, 0) for a, b in chain],
                               "airline string, origin string, destination string, delay int")
    got = {r.airport: r.component for r in network.route_network_components(df, tmp_dir).collect()}
    assert set(got.values()) == {"B0", "Z000"} and got["Z040"] == "Z000" and got["B1"] == "B0"
