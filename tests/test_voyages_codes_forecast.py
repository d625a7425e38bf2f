"""Voyages over micro-batches, repaired codes against brute force, and the volume forecast."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from freightlake.jobs.model import port_volume_forecast
from freightlake.operators.near_codes import nearest_codes
from freightlake.plans.forecast import forecast_departures, weekly_departures
from freightlake.plans.voyages import on_timeline, voyages
from freightlake.sources.lake import Lake
from freightlake.streaming.sources import event_stream
from freightlake.streaming.voyages import stream_finished_voyages
from tests.builders import events, ports, ts
from tests.oracle import duckdb_rows

MONDAY = dt.date(2025, 12, 1)


def test_voyages_end_once_over_micro_batches_and_restarts(spark, tmp_path):
    days = [[("S1", "2025-01-01", "Booked", "P1", None), ("S2", "2025-01-01", "Exception", "P1", None)],
            [("S1", "2025-01-15", "Loaded", "P1", None), ("S2", "2025-01-16", "Loaded", "P1", None)],  # exactly 14 days, and 15
            [("S1", "2025-01-12", "Loaded", "P1", None)],  # late
            [("S3", "1970-01-01", "Loaded", "P1", None), ("S3", "2025-03-01", "Loaded", None, None)]]
    feed = str(tmp_path / "feed")
    for number, rows in enumerate(days):
        events(spark, rows).coalesce(1).write.parquet(f"{feed}/{number}")
        found = stream_finished_voyages(event_stream(spark, f"{feed}/*", table=None), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    expected = {("S1", ts("2025-01-01"), ts("2025-01-15"), 3, 0), ("S2", ts("2025-01-01"), ts("2025-01-01"), 1, 1),
                ("S2", ts("2025-01-16"), ts("2025-01-16"), 1, 0)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    at_once = voyages(on_timeline(events(spark, [row for rows in days for row in rows])))
    assert set(map(tuple, at_once.collect())) == expected | {("S3", ts("2025-03-01"), ts("2025-03-01"), 1, 0)}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_codes_equal_brute_force(spark):
    pick = random.Random(4)
    codes = sorted({"".join(pick.choices("aAb1 ", k=pick.randrange(6))) for _ in range(300)})
    known = {code: pick.randrange(3) for code in codes[::3]}
    unknown = [code for code in codes if code not in known]
    found = nearest_codes(spark.createDataFrame([(code,) for code in unknown], "code string"),
                          spark.createDataFrame(list(known.items()), "code string, uses bigint"), "code")
    expected = []
    for code in unknown:
        near = sorted((edits, -uses, other) for other, uses in known.items()
                      if (edits := distance(code.strip(" ").upper(), other.strip(" ").upper())) <= 1)
        expected.append((code, near[0][2], near[0][0], sum(n[0] == near[0][0] for n in near)) if near else (code, None, None, 0))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_keeps_up_with_the_mean(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    rows = port_volume_forecast(spark, source).collect()
    n_ports = duckdb_rows(source, "SELECT count(DISTINCT port_code) FROM raw_ports")[1][0][0]
    assert len({(r.port_code, r.week) for r in rows}) == len(rows) == 4 * n_ports
    silver = spark.table(f"`{Lake.for_source(spark, source).database}`.port_weekly_departures").collect()
    came, past = Counter(), Counter()
    for row in silver:
        came[row.port_code, row.week] = row.n
        past[row.port_code] += row.n * (dt.date(2025, 1, 6) <= row.week < MONDAY)
    error = lambda guess: sum((guess(r) - came[r.port_code, r.week]) ** 2 for r in rows) ** 0.5
    ours, plain = error(lambda r: r.forecast_shipments), error(lambda r: past[r.port_code] / 47)
    assert ours <= 1.05 * plain
    stored = Lake.for_source(spark, source).read_table("port_volume_forecast_errors").where(f"period_start = '{MONDAY}'").first()
    assert stored.forecast_rmse == pytest.approx(ours / len(rows) ** 0.5) and stored.mean_rmse == pytest.approx(plain / len(rows) ** 0.5)


def test_forecast_ignores_the_future_and_knows_new_ports(spark, sf_small):
    weekly = weekly_departures(spark.read.parquet(f"{sf_small}/raw_shipments.parquet"))
    known = spark.read.parquet(f"{sf_small}/raw_ports.parquet").select("port_code").union(ports(spark, [("NEW", None)]).select("port_code"))
    whole, _ = forecast_departures(weekly, known, MONDAY)
    before, errors = forecast_departures(weekly.where(f"week < '{MONDAY}'"), known, MONDAY)
    as_rows = lambda df: {(r.port_code, r.week): pytest.approx(r.forecast_shipments) for r in df.collect()}
    assert as_rows(whole) == {key: value.expected for key, value in as_rows(before).items()}
    assert all(r.forecast_shipments >= 0 for r in before.where("port_code = 'NEW'").collect())
    assert errors.where(f"period_start = '{MONDAY}'").count() == 0
    assert forecast_departures(weekly.limit(0), known.limit(0), MONDAY)[0].count() == 0
