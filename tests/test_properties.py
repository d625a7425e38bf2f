"""Randomised comparisons with plain-Python models, and time-zone independence."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freightlake.jobs import reports
from freightlake.operators.latest import latest_per_key
from freightlake.operators.merge import upsert
from tests.oracle import canonical

KEYS = st.sampled_from(["a", "b", "c"])
VERSIONS = st.one_of(st.none(), st.integers(0, 3))
VALUES = st.one_of(st.none(), st.sampled_from(["x", "y", "Y", " x"]))
ROWS = st.lists(st.tuples(KEYS, VERSIONS, VALUES), min_size=0, max_size=25)


def _newest(rows):
    """Greatest (version, value) per key with NULL lowest, by brute force."""
    def rank(row):
        _, version, value = row
        return ((version is not None, version or 0), (value is not None, value or ""))
    best = {}
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    return sorted(best.values(), key=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, version int, value string")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["version"]).collect()),
                 key=lambda r: r[0])
    assert got == _newest(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(KEYS, VALUES, max_size=3), source=st.dictionaries(KEYS, VALUES, max_size=3))
def test_upsert_matches_dictionary_update(spark, target, source):
    t = spark.createDataFrame(list(target.items()), "k string, value string")
    s = spark.createDataFrame(list(source.items()), "k string, value string")
    expected = dict(target)
    expected.update(source)
    got = {r.k: r.value for r in upsert(t, s, ["k"]).collect()}
    assert got == expected


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    jobs = [reports.overdue_shipments, reports.port_throughput_daily,
            reports.event_latency_report, reports.arrival_delay_by_lane]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "Pacific/Auckland", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([canonical(job(spark, source).collect()) for job in jobs])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
