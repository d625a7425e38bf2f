"""CSV exchange files, stage loads, versioned tables and the delay model."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from freightlake.jobs import batch, model
from freightlake.plans.model import fit_delay_model
from freightlake.schemas import EVENT_FIELDS, LANE_KPI_FIELDS, struct_type
from freightlake.sources.csv import read_csv, write_csv
from freightlake.sources.lake import Lake
from freightlake.sources.stages import typed_select
from freightlake.sources.versioned import VersionedTable
from tests.builders import ts


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up event rows exercising every value CSV tends to mangle.
    t = dt.datetime(2025, 3, 9, 2, 30, 15, 123456)
    rows = [
        ("S1", t, "Arrived", "P001", None, t),
        ("S2", t, "Arrived", "P001", "", t),
        ("S3", t, "arrived", None, "  padded  ", t),
        ("S4", t, "Exception", "P002", 'comma, "quote" and \\ backslash', t),
        ("S5", t, "Loaded", "P003", "line one\nline two\r\nline three", t),
        ("S6", dt.datetime(1970, 1, 1), "Booked", "P004", "Ünïcödé 貨物 شحنة", t),
        ("S7", t, "Booked", "P004", "x" * 7000, t),
        ("S8", t, "Booked", "P004", "\\N", t),
    ]
    df = spark.createDataFrame(rows, struct_type(EVENT_FIELDS))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "events")
    write_csv(df, path)
    back = read_csv(spark, path, EVENT_FIELDS)
    got = sorted(tuple(r) for r in back.collect())
    # The NULL marker itself is the one value that cannot round-trip; it is documented.
    expected = sorted(tuple(r) for r in df.collect() if r.event_notes != "\\N")
    assert [g for g in got if g[0] != "S8"] == expected
    assert [g[4] for g in got if g[0] == "S8"] == [None]


def test_csv_round_trip_job(spark, data_root):
    result = {r.table_name: r for r in batch.csv_round_trip(spark, os.path.join(data_root, "odd")).collect()}
    assert set(result) == {"raw_ports", "raw_customers", "raw_shipments", "raw_events"}
    for r in result.values():
        assert r.rows_read == r.rows_written and r.identical


def test_typed_select_rejects_missing_field(spark):
    df = spark.createDataFrame([("P001", "EMEA")], "origin_port string, origin_region string")
    with pytest.raises(ValueError):
        typed_select(df, LANE_KPI_FIELDS)


def test_versioned_table_commits(spark):
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="vt-"), "t"))
    assert table.latest_commit() is None
    table.commit(spark.range(3), 0, batch_id=None)
    table.write_version(spark.range(10))  # written but never committed
    assert table.latest_commit()["version"] == 0
    assert table.read().count() == 3
    table.commit(spark.range(5), 1, batch_id=7)
    latest = table.latest_commit()
    assert (latest["version"], latest["batch_id"]) == (1, 7)
    assert table.read().count() == 5


def test_export_and_serving_match_gold(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    served = batch.serve_lane_kpis(spark, source)
    gold = Lake.for_source(spark, source).read_table("gold_lane_kpis")
    assert served.exceptAll(gold).count() == 0 and gold.exceptAll(served).count() == 0
    assert [f.dataType.simpleString() for f in served.schema.fields] == [t for _, t in LANE_KPI_FIELDS]


def test_delay_model_beats_or_equals_median(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    predictions = model.eta_delay_model(spark, source)
    metrics = Lake.for_source(spark, source).read_table("eta_delay_model_metrics").first()
    assert metrics.holdout_mae <= metrics.holdout_median_mae + 1e-9
    rows = predictions.collect()
    assert rows and all(math.isfinite(r.predicted_delay_hours) for r in rows)
    assert len({r.shipment_id for r in rows}) == len(rows)
    enriched = Lake.for_source(spark, source).read_table("enriched_shipments")
    expected = enriched.filter(F.col("actual_arrival_ts").isNull() &
                               ~F.col("status").eqNullSafe("Cancelled")).count()
    assert len(rows) == expected


def test_delay_model_takes_any_number_of_ports(spark):
    """Made-up shipments between 600 ports, late by the number of their origin."""
    start = ts("2025-01-01")
    rows = [(f"S{i:05d}", f"P{i // 10:03d}", f"P{i * 7 % 600:03d}", start, start + dt.timedelta(days=9),
             start + dt.timedelta(days=9, hours=i // 100), "Delivered") for i in range(6000)]
    enriched = spark.createDataFrame(rows, "shipment_id string, origin_port string, dest_port string, planned_departure_ts timestamp_ntz, "
                                           "planned_arrival_ts timestamp_ntz, actual_arrival_ts timestamp_ntz, status string")
    other = {name: F.lit("x") for name in ("origin_region", "dest_region", "service_level", "container_type", "segment", "industry")}
    model = fit_delay_model(enriched.withColumns(other | {"weight_kg": F.lit(1.0), "distance_km": F.lit(5)}), max_iter=5)
    assert model.pipeline is not None and model.holdout_mae < 0.5 * model.holdout_median_mae
