"""Hand-written edge cases for cleaning, the three KPI tables and the upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlake.functions.convert import lenient_timestamp, strict_date
from freightlake.operators.merge import upsert
from freightlake.plans import enrich, gold, silver
from freightlake.plans.checks import duplicate_key_count, invalid_weight_count
from tests import builders as b


@pytest.fixture(scope="module")
def tables(spark):
    ports = b.ports(spark, [("P001", "EMEA"), ("P002", "APAC"), ("P002", "APAC"), ("P003", "AMER")])
    customers = b.customers(spark, [("C1", "Customer 1", "SMB", "Retail"),
                                    ("C2", "Customer 2", "Enterprise", "Energy")])
    s = b.shipment
    ships = b.shipments(spark, [
        s("S1", "C1", "P001", "P002", "Standard", 100, 100.10, "2025-01-01", "2025-01-01",
          "2025-01-11", None, "In Transit", "2025-01-02"),
        s("S1", "C1", "P001", "P002", "Standard", 100, 100.10, "2025-01-01", "2025-01-01",
          "2025-01-11", "2025-01-11", "Delivered", "2025-01-04"),
        s("S2", "C1", "P001", "P002", "Standard", 200, 200.20, "2025-01-31 23:00", "2025-02-01 01:00",
          "2025-02-10", "2025-02-11 01:30", "Delayed", "2025-02-02"),
        s("S3", "C1", "P001", "P002", "Standard", 300, 50.00, "2025-02-01", None,
          "2025-02-10", None, "Cancelled", "2025-02-01"),
        s("S4", "C2", "P003", "P003", "Express", 400, 400.00, "2025-03-01", None,
          "2025-03-10", "2025-03-09", "Delivered", "2025-03-05"),
        s("S5", "C9", "P002", "P001", "Express", 500, 500.00, "2025-03-01", None,
          "2025-03-10", None, "Planned", "2025-03-01"),
        s("S5", "C9", "P002", "P001", "Express", -500, 555.00, "2025-03-01", None,
          "2025-03-10", None, "Planned", "2025-03-03"),
        s("S6", "C1", "P001", "P002", "Standard", 0, 10.00, "2025-03-01", None,
          "2025-03-10", None, "Planned", "2025-03-01"),
        s("S7", "C1", "P001", "P002", "Standard", None, 10.00, "2025-03-01", None,
          "2025-03-10", None, "Planned", "2025-03-01"),
        s("S8", "C1", "P999", "P002", "Standard", 10, 10.00, "2025-03-01", None,
          "2025-03-10", None, "Planned", "2025-03-01"),
        s("S9", "C1", "P001", None, "Standard", 10, 10.00, "2025-03-01", None,
          "2025-03-10", None, "Planned", "2025-03-01"),
    ])
    events = b.events(spark, [
        ("S1", "2025-01-05", "Arrived", "P002", None),
        ("S1", "2025-01-02", "Departed", "P001", "Note 1"),
        ("S2", "2025-02-03", "Loaded", "P001", None),
        ("S2", "2025-02-03", "Exception", "P003", "Note 2"),
        ("S8", "2025-03-01", "Booked", "P001", None),
    ])
    return ports, customers, ships, events


def test_silver_keeps_newest_valid_versions(tables):
    ports, _, ships, _ = tables
    out = silver.clean_shipments(ships, ports)
    rows = {r.shipment_id: r for r in out.collect()}
    assert sorted(rows) == ["S1", "S2", "S3", "S4", "S5"]
    assert rows["S1"].status == "Delivered"
    assert rows["S5"].weight_kg == 500.0
    assert out.columns == ships.columns


def test_quality_counts_on_input_and_silver(tables):
    ports, _, ships, _ = tables
    clean = silver.clean_shipments(ships, ports)
    assert invalid_weight_count(ships).first()[0] == 2
    assert duplicate_key_count(ships).first()[0] == 2
    assert invalid_weight_count(clean).first()[0] == 0
    assert duplicate_key_count(clean).first()[0] == 0


def _enriched(tables):
    ports, customers, ships, _ = tables
    return enrich.enrich_shipments(silver.clean_shipments(ships, ports), ports, customers)


def test_lane_kpis(tables):
    got = {(r.origin_port, r.dest_port, r.service_level): r
           for r in gold.lane_kpis(_enriched(tables)).collect()}
    assert set(got) == {("P001", "P002", "Standard"), ("P002", "P001", "Express"),
                        ("P003", "P003", "Express")}
    lane = got[("P001", "P002", "Standard")]
    assert (lane.origin_region, lane.dest_region, lane.shipments) == ("EMEA", "APAC", 3)
    assert lane.avg_transit_hours == pytest.approx(240.25)
    assert lane.on_time_rate == 0.5
    assert lane.total_spend_usd == pytest.approx(350.3)
    express = got[("P002", "P001", "Express")]
    assert express.avg_transit_hours is None and express.on_time_rate is None
    assert express.total_spend_usd == 500.0
    same_port = got[("P003", "P003", "Express")]
    assert same_port.avg_transit_hours is None and same_port.on_time_rate == 1.0


def test_customer_monthly_kpis(tables):
    ports, customers, ships, _ = tables
    kpis = gold.customer_monthly_kpis(silver.clean_shipments(ships, ports), customers)
    got = {(r.customer_id, r.month): r for r in kpis.collect()}
    jan = got[("C1", dt.date(2025, 1, 1))]
    assert (jan.shipments, jan.total_spend_usd, jan.avg_shipment_cost_usd) == (2, 300.3, 150.15)
    assert (jan.on_time_rate, jan.delivered_rate) == (0.5, 0.5)
    feb = got[("C1", dt.date(2025, 2, 1))]
    assert (feb.shipments, feb.on_time_rate, feb.delivered_rate) == (1, None, 0.0)
    unknown = got[("C9", dt.date(2025, 3, 1))]
    assert (unknown.customer_name, unknown.segment, unknown.industry) == (None, None, None)
    assert unknown.total_spend_usd == 500.0
    assert len(got) == 4


def test_latest_event_status(tables):
    _, _, _, events = tables
    got = {r.shipment_id: r for r in gold.latest_event_status(events).collect()}
    assert got["S1"].latest_event_type == "Arrived" and got["S1"].latest_event_notes is None
    assert got["S2"].latest_event_type == "Loaded" and got["S2"].latest_event_location_port == "P001"
    assert got["S8"].latest_event_type == "Booked"
    assert len(got) == 3


def test_upsert_rules(spark, tables):
    s = b.shipment
    target = b.shipments(spark, [
        s("S1", "C1", "P001", "P002", "Standard", 100, 100.10, "2025-01-01", "2025-01-01",
          "2025-01-11", "2025-01-11", "Delivered", "2025-01-04"),
        s("S2", "C1", "P001", "P002", "Standard", 200, 200.20, "2025-01-31 23:00", None,
          "2025-02-10", None, "Delayed", "2025-02-02"),
    ])
    source = b.shipments(spark, [
        s("S1", "C1", "P001", "P002", "Standard", 100, 100.10, "2025-01-01", "2025-01-01",
          "2025-01-11", None, "In Transit", "2025-01-02"),
        s("S3", "C1", "P001", "P002", "Standard", 300, 50.00, "2025-02-01", None,
          "2025-02-10", None, "Planned", "2025-02-01"),
    ])
    once = upsert(target, source, ["shipment_id"])
    got = {r.shipment_id: (r.status, r.updated_at) for r in once.collect()}
    assert got == {"S1": ("In Transit", dt.datetime(2025, 1, 2)),
                   "S2": ("Delayed", dt.datetime(2025, 2, 2)),
                   "S3": ("Planned", dt.datetime(2025, 2, 1))}
    twice = upsert(once, source, ["shipment_id"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    empty = upsert(once, source.limit(0), ["shipment_id"])
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, once.collect()))
    with pytest.raises(ValueError):
        upsert(target, source.unionByName(source), ["shipment_id"])
    with pytest.raises(ValueError):
        upsert(target, source.withColumn("shipment_id", F.lit(None).cast("string")), ["shipment_id"])


def test_serving_conversions(spark):
    df = spark.createDataFrame([("2025-02-01",), ("2025-02-01T03:00:00",), (None,)], "v string")
    dates = [r[0] for r in df.select(strict_date("v")).collect()]
    assert dates == [dt.date(2025, 2, 1), dt.date(2025, 2, 1), None]
    lenient = spark.createDataFrame([("2025-02-01",), ("2025-02-01T03:00:00",), ("not a date",),
                                     (None,)], "v string")
    times = [r[0] for r in lenient.select(lenient_timestamp("v")).collect()]
    assert times == [dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1, 3), None, None]
    bad = spark.createDataFrame([("not a date",)], "v string")
    with pytest.raises(Exception):
        bad.select(strict_date("v")).collect()
