"""Sketch error bounds against exact answers, and brute-force checks of the algorithms."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from freightlake.jobs import reports
from freightlake.jobs.batch import silver_plan
from freightlake.functions import measures
from freightlake.operators.graph import shortest_hops
from freightlake.operators.percentiles import nearest_rank
from freightlake.plans import shipments
from freightlake.sources.raw import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_customers_within_five_percent(spark, source):
    approx = reports.approx_distinct_customers_per_lane(spark, source)
    exact = (silver_plan(RawTables(spark, source)).groupBy("origin_port", "dest_port")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("exact")))
    rows = approx.join(exact, ["origin_port", "dest_port"], "full").collect()
    assert rows
    for r in rows:
        assert r.shipments == r.n
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact
        assert (r.approx_customers == 0) == (r.exact == 0)


def test_approx_port_daily_shipments_within_five_percent(spark, source):
    approx = reports.approx_port_daily_shipments(spark, source)
    events = RawTables(spark, source).events
    exact = (events.groupBy("event_location_port", F.col("event_ts").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("shipment_id").alias("exact")))
    cond = [approx["event_location_port"].eqNullSafe(exact["event_location_port"]),
            approx["day"] == exact["day"]]
    rows = approx.join(exact, cond, "full").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r.events == r.n
        assert abs(r.approx_shipments - r.exact) <= 0.05 * r.exact


def test_approx_transit_percentiles_rank_error(spark, source):
    approx = {(r.origin_port, r.dest_port): r
              for r in reports.approx_transit_percentiles_by_lane(spark, source).collect()}
    values = defaultdict(list)
    silver = silver_plan(RawTables(spark, source))
    for r in silver.select("origin_port", "dest_port",
                           measures.transit_hours().alias("h")).collect():
        if r.h is not None:
            values[(r.origin_port, r.dest_port)].append(r.h)
    assert set(approx) == set(values)
    for lane, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[lane].arrived == n
        for q, got in [(0.5, approx[lane].transit_p50_hours), (0.9, approx[lane].transit_p90_hours)]:
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{lane}: {got} is not a value of the lane"
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_nearest_rank_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randrange(6)}", rng.choice([None, rng.randrange(20)])) for _ in range(800)]
    rows += [("single", 5), ("dupes", 1), ("dupes", 1), ("dupes", 1), ("dupes", 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p10": 0.1}).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g].n == n
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p10", 0.1)]:
            assert got[g][name] == vals[math.ceil(q * n) - 1]


def _bfs_all_pairs(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
    out = {}
    for start in list(adj):
        dist = {start: 0}
        todo = deque([start])
        while todo:
            node = todo.popleft()
            for nxt in adj[node]:
                if nxt not in dist:
                    dist[nxt] = dist[node] + 1
                    todo.append(nxt)
        for node, d in dist.items():
            if node != start:
                out[(start, node)] = d
    return out


def test_shortest_hops_matches_breadth_first_search(spark):
    rng = random.Random(11)
    nodes = [f"N{i:02d}" for i in range(25)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    edges += [("N00", "N00"), ("N01", "N02"), ("N01", "N02")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.from_port, r.to_port): r.hops for r in shortest_hops(df).collect()}
    assert got == _bfs_all_pairs(edges)


def test_replicate_rows_small_and_chunked(spark):
    from freightlake.operators.replicate import replicate_rows
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", 25)], "k string, n long")
    got = sorted(r.k for r in replicate_rows(df, "n", chunk=4).collect())
    assert got == ["b"] + ["c"] * 3 + ["d"] * 25


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_status_transitions_follow_sorted_versions(spark, reuse):
    rng = random.Random(5)
    rows = list({(f"k{rng.randrange(40)}", rng.randrange(50), rng.choice("ABCD")) for _ in range(400)})
    df = spark.createDataFrame(rows, "shipment_id string, updated_at int, status string")
    versions = defaultdict(list)
    for key, t, status in rows:
        versions[key].append((t, status))
    expected = Counter((a[1], b[1]) for items in map(sorted, versions.values()) for a, b in zip(items, items[1:]))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {(r.from_status, r.to_status): r.transitions for r in shipments.status_transitions(df).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == dict(expected)


@pytest.mark.parametrize("values", [[3.0], [1.0, 4.0], [5.0, 1.0, 1.0, 9.0, 2.0], [2.0, 2.0, 7.0, 7.0, None]])
def test_exact_median_matches_numpy(spark, values):
    import numpy as np
    from freightlake.operators.percentiles import exact_median
    df = spark.createDataFrame([(v,) for v in values], "x double")
    expected = float(np.median([v for v in values if v is not None]))
    assert exact_median(df, "x").first()[0] == expected
