"""Ordered joins against brute force, estimates against exact values, silence alerts over many micro-batches."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from freightlake.jobs import scans
from freightlake.jobs.streams import STREAM_SILENCE_ALERTS_SQL
from freightlake.operators.ordered import as_of_join, count_covering
from freightlake.streaming.silence import stream_silence_alerts
from freightlake.streaming.sources import event_stream
from tests.builders import events, ts
from tests.feed import land_in_chunks
from tests.oracle import assert_matches_sql, duckdb_rows

START = dt.datetime(2025, 3, 1)


def times(pick: random.Random, n: int) -> list[dt.datetime]:
    return [START + dt.timedelta(hours=pick.randrange(24 * 9)) for _ in range(n)]


def test_as_of_join_equals_brute_force(spark):
    pick = random.Random(1)
    versions = [(pick.choice(["hot", "a", None]), time, number) for number, time in enumerate(times(pick, 60))]
    left = [(pick.choice(["hot", "hot", "a", "b", None]), time, number) for number, time in enumerate(times(pick, 300))] + [("a", None, -1)]
    found = as_of_join(spark.createDataFrame(left, "id string, t timestamp_ntz, row int"),
                       spark.createDataFrame(versions, "id string, since timestamp_ntz, number int"), "id", "t", "since", {"number": "found"})
    expected = []
    for key, time, row in left:
        earlier = [(since, number) for other, since, number in versions if key is not None and other == key and time and since <= time]
        expected.append((key, time, row, max(earlier)[1] if earlier else None))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == sorted(expected, key=lambda r: r[2])


def test_count_covering_equals_brute_force(spark):
    pick = random.Random(2)
    spans = [(pick.choice(["hot", "hot", "a"]), *sorted(pair)) for pair in zip(times(pick, 200), times(pick, 200))]
    points = [(pick.choice(["hot", "a", "b"]), time) for time in times(pick, 200)]
    found = count_covering(spark.createDataFrame(points, "port string, t timestamp_ntz"),
                           spark.createDataFrame(spans, "port string, a timestamp_ntz, b timestamp_ntz"), "port", "t", "a", "b", "n")
    expected = [(port, t, sum(other == port and a <= t <= b for other, a, b in spans)) for port, t in points]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_estimates_are_close(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    _, rows = duckdb_rows(source, """SELECT event_location_port, CAST(date_trunc('month', event_ts) AS DATE), shipment_id,
                                            epoch_us(received_at) - epoch_us(event_ts) FROM raw_events""")
    groups = defaultdict(list)
    for port, month, shipment, delay in rows:
        groups[port, month].append((shipment, delay))
    found = {(row.event_location_port, row.month): row for row in scans.port_period_estimates(spark, source).collect()}
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        row, n = found[key], len(members)
        exact = len({shipment for shipment, _ in members})
        assert row.events == n and abs(row.approx_shipments - exact) <= 0.05 * exact
        delays = sorted(delay / 3.6e9 for _, delay in members)
        near = [rank for rank, delay in enumerate(delays, 1) if math.isclose(delay, row.approx_delay_p50_hours, abs_tol=1e-9)]
        assert near and min(abs(rank - math.ceil(n / 2)) for rank in near) <= max(1, 0.05 * n)


def test_silence_alerts_over_micro_batches_and_a_restart(spark, sf_small, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    landed = land_in_chunks(spark.read.parquet(f"{sf_small}/raw_events.parquet"), str(tmp_path / "staging"), 8, "received_at")
    for half in (landed[:4], landed[4:]):
        for chunk in half:
            os.rename(chunk, feed / os.path.basename(chunk))
        stream = event_stream(spark, f"{feed}/*", table=None, max_files_per_trigger=1)
        alerts = stream_silence_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    assert_matches_sql(alerts, sf_small, STREAM_SILENCE_ALERTS_SQL)


def test_silences_end_and_begin_again(spark, tmp_path):
    rows = [("S1", "2025-01-01", "Booked", "P001", None), ("S1", "2025-01-22", "Loaded", "P001", None),  # exactly 21 days: in time
            ("S1", "2025-03-01", "Arrived", "P002", None), ("S1", "2025-01-22", "Loaded", "P001", None, "2025-03-10"),  # sent again
            ("S2", "2025-01-05", "delivered", "P001", None), ("S3", "2025-04-01", "Booked", "P001", None)]
    feed = str(tmp_path / "feed")
    for number, row in enumerate(sorted(rows, key=lambda row: row[5] if len(row) > 5 else row[1])):
        events(spark, [row]).coalesce(1).write.parquet(f"{feed}/{number:02d}")
        alerts = stream_silence_alerts(event_stream(spark, f"{feed}/*", table=None), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, alerts.collect())) == [("S1", ts("2025-01-22"), ts("2025-02-12")), ("S1", ts("2025-03-01"), ts("2025-03-22"))]


def test_silences_to_the_microsecond_and_by_a_clock_of_repeats(spark, tmp_path):
    rows = [("late", "2025-01-01", "Booked", "P001", None), ("late", "2025-01-22", "Loaded", "P001", None),
            ("due", "2025-01-10", "Booked", "P001", None), ("in time", "2025-01-11", "Booked", "P001", None),
            ("done", "2025-01-01", "Delivered", "P001", None), ("done", "2025-01-25", "Arrived", "P001", None),
            ("due", "2025-01-10", "Booked", "P001", None, "2025-02-01")]  # sent again: moves the clock alone
    a_microsecond_late = F.expr("received_at + if(event_type = 'Loaded', interval 1 microsecond, interval 0 microsecond)")
    events(spark, rows).withColumn("received_at", a_microsecond_late).write.parquet(str(tmp_path / "feed"))
    stream = event_stream(spark, str(tmp_path / "feed"), table=None)
    alerts = stream_silence_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, alerts.collect())) == [("due", ts("2025-01-10"), ts("2025-01-31")), ("late", ts("2025-01-01"), ts("2025-01-22"))]


def test_a_hundred_thousand_silences_take_little_time(spark, tmp_path):
    booked = events(spark, [("S", "2025-01-01", "Booked", "P001", None)]).drop("shipment_id")
    clock = events(spark, [("clock", "2025-03-01", "Booked", "P001", None)])
    shipments = spark.range(100_000).select(F.col("id").cast("string").alias("shipment_id"))
    shipments.crossJoin(booked).unionByName(clock).write.parquet(str(tmp_path / "feed"))
    began = time.monotonic()
    alerts = stream_silence_alerts(event_stream(spark, str(tmp_path / "feed"), table=None), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    assert alerts.count() == 100_000
    assert time.monotonic() - began < 60
