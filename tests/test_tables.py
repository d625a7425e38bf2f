"""Written tables: results outlive later runs, replaced input is noticed, bad input is held back."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from freightlake.jobs import batch, incremental
from freightlake.plans import enrich, incremental as plans
from freightlake.sources.lake import Lake
from tests.oracle import assert_matches_sql

TABLES = ["raw_ports", "raw_customers", "raw_shipments", "raw_events", "shipment_changes"]


@pytest.fixture
def own_source(sf_small):
    """A copy of the small tables that a test may change."""
    folder = tempfile.mkdtemp(prefix="source-")
    for name in TABLES:
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), folder)
    return folder


def _replace(spark, folder, name, change):
    """Put changed rows in the place of a raw table, as a new file."""
    work = tempfile.mkdtemp(prefix="replace-")
    change(spark.read.parquet(f"{folder}/{name}.parquet")).coalesce(1).write.parquet(f"{work}/t")
    part = next(f for f in os.listdir(f"{work}/t") if f.startswith("part-"))
    os.replace(f"{work}/t/{part}", f"{folder}/{name}.parquet")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_results_outlive_later_runs(spark, own_source):
    refreshed = batch.full_refresh(spark, own_source)
    batch.silver_shipments(spark, own_source)
    counts = {r.table_name: r.rows for r in refreshed.collect()}
    assert len(counts) == 8 and all(counts.values())


def test_jobs_run_side_by_side(spark, own_source):
    jobs = [batch.full_refresh, batch.serve_lane_kpis, batch.reconcile_serving_load, incremental.silver_upsert,
            incremental.incremental_upsert]
    with ThreadPoolExecutor(len(jobs)) as pool:
        results = list(pool.map(lambda job: job(spark, own_source), jobs))
    assert all(result.count() > 0 for result in results)
    assert all(r.matched for r in results[2].collect())


def test_loads_follow_replaced_tables(spark, own_source):
    for job, sql in ((incremental.incremental_upsert, plans.INCREMENTAL_UPSERT_SQL),
                     (incremental.watermark_incremental_load, plans.WATERMARK_INCREMENTAL_LOAD_SQL)):
        job(spark, own_source)
        _replace(spark, own_source, "raw_shipments", lambda df: df.where("crc32(shipment_id) % 3 = 0"))
        assert_matches_sql(job(spark, own_source), own_source, sql)
        _replace(spark, own_source, "shipment_changes", lambda df: df.where("crc32(shipment_id) % 5 > 0"))
        again = job(spark, own_source)
        assert_matches_sql(again, own_source, sql)
        assert _rows(Lake.for_source(spark, own_source).read_table("silver_shipments")) == _rows(again)


def test_undeclared_columns_are_copied_and_reported(spark, own_source):
    _replace(spark, own_source, "raw_ports", lambda df: df.withColumn("zone", F.lit("Z")))
    batch.bronze_ingest(spark, own_source)
    assert "zone" in Lake.for_source(spark, own_source).read_table("bronze_ports").columns
    from freightlake.jobs import reports
    found = {(r.table_name, r.column_name): r.issue for r in reports.schema_drift_check(spark, own_source).collect()}
    assert found == {("raw_ports", "zone"): "extra", ("raw_events", "received_at"): "extra"}
    assert all(r.identical for r in batch.csv_round_trip(spark, own_source).collect())


def test_archive_holds_only_days_of_the_input(spark, own_source):
    batch.archive_events_by_day(spark, own_source)
    _replace(spark, own_source, "raw_events", lambda df: df.where("month(event_ts) = 3"))
    days = [r.day for r in batch.archive_events_by_day(spark, own_source).collect()]
    assert days and {day.month for day in days} == {3}


def test_damaged_serving_table_is_blocked(spark, own_source):
    raw, lake = batch._open(spark, own_source)
    table, staged = batch.export_gold(raw, lake, "lane")
    good = batch.reconcile({"lane": table, "customer": table, "event": table}, {s: table for s in batch.SERVING})
    assert all(r.matched for r in good.collect())
    damaged = lake.new_folder("damaged")
    table.limit(table.count() - 1).write.parquet(damaged)
    with pytest.raises(ValueError, match="blocked"):
        batch.publish_reconciled(lake, {s: table for s in batch.SERVING}, {"lane": damaged, "customer": staged, "event": staged})


def test_rows_without_required_values_are_quarantined(spark, own_source):
    _replace(spark, own_source, "raw_ports", lambda df: df.withColumn(
        "region", F.when(F.col("port_code") == "P001", None).otherwise(F.coalesce("region", F.lit("EMEA"))))
        .withColumn("country", F.coalesce("country", F.lit("")))
        .withColumn("port_name", F.when(F.col("port_code") == "P001", None).otherwise(F.col("port_name"))))
    found = {(r.table_name, r.missing_fields): r.rows for r in batch.conform_raw_tables(spark, own_source).collect()}
    ports = {fields: rows for (name, fields), rows in found.items() if name == "raw_ports"}
    assert set(ports) == {"", "port_name,region"}
    _replace(spark, own_source, "raw_ports", lambda df: df.drop("region"))
    with pytest.raises(ValueError, match="region"):
        batch.conform_raw_tables(spark, own_source)


def test_catalog_refresh_ends_with_the_upserted_silver(spark, own_source):
    found = {r.table_name: r for r in incremental.catalog_refresh(spark, own_source).collect()}
    silver = Lake.for_source(spark, own_source).read_table("silver_shipments")
    assert_matches_sql(silver, own_source, plans.INCREMENTAL_UPSERT_SQL)
    assert len(found) == 8 and found["silver_shipments"].rows == silver.count()
    spends = {round(found[name].spend_usd, 2) for name in ("silver_shipments", "gold_lane_kpis", "gold_customer_monthly_kpis")}
    assert len(spends) == 1
    assert found["gold_latest_shipment_event_status"].spend_usd is None


def test_lane_delta_turns_old_kpis_into_new_ones(spark, own_source):
    keys = ["origin_port", "dest_port", "service_level"]
    before = {tuple(r[k] for k in keys): r for r in batch.lane_kpis(spark, own_source).collect()}
    after = {tuple(r[k] for k in keys): r for r in incremental.incremental_gold_refresh(spark, own_source).collect()}
    delta = {tuple(r[k] for k in keys): r for r in incremental.export_changed_lane_kpis(spark, own_source).collect()}
    assert {k for k, r in delta.items() if r.change == "added"} == set(after) - set(before)
    assert {k for k, r in delta.items() if r.change == "removed"} == set(before) - set(after)
    assert {k for k, r in delta.items() if r.change == "changed"} == {k for k in set(before) & set(after) if before[k] != after[k]}
    assert all(delta[k].total_spend_usd == after[k].total_spend_usd for k in delta if k in after)


def test_hot_customer_is_split(spark):
    """Made-up shipments of which one customer has nearly all."""
    shipments = spark.range(200_000).select(
        F.when(F.col("id") % 50 > 0, "C1").otherwise(F.concat(F.lit("C"), F.col("id"))).alias("customer_id"),
        F.lit("P1").alias("origin_port"), F.lit("P2").alias("dest_port"), F.lit("Delivered").alias("status"),
        F.rand(1).alias("total_cost_usd"), *[F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias(c) for c in (
            "actual_departure_ts", "actual_arrival_ts", "planned_arrival_ts", "planned_departure_ts")])
    customers = spark.range(200_000).select(F.concat(F.lit("C"), F.col("id")).alias("customer_id"), F.lit("name").alias("customer_name"),
                                            F.lit("SMB").alias("segment"), F.lit("Retail").alias("industry"))
    ports = spark.createDataFrame([("P1", "EMEA"), ("P2", "APAC")], "port_code string, region string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        enriched = enrich.enrich_shipments(shipments.repartition(8), ports, customers)
        assert enriched.where("segment = 'SMB'").count() == 200_000
        enriched.collect()
        assert "skew=true" in enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
