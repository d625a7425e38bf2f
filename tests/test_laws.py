"""Laws the queries promise: totals carry through, counts agree, layout does not matter."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freightlake.jobs import batch, reports
from freightlake.jobs.batch import silver_plan
from freightlake.functions import measures
from freightlake.sources.raw import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def _totals(df, count_col="shipments"):
    row = df.agg(F.sum(count_col), measures.money_sum("total_spend_usd")).first()
    return row[0], round(row[1], 2)


def test_silver_laws(spark, source):
    raw = RawTables(spark, source)
    silver = silver_plan(raw)
    assert silver.count() == silver.select("shipment_id").distinct().count()
    assert silver.exceptAll(raw.shipments.select(*silver.columns)).count() == 0
    again = silver_plan(raw)
    assert silver.exceptAll(again).count() == 0 and again.exceptAll(silver).count() == 0


def test_kpis_keep_silver_totals(spark, source):
    silver = silver_plan(RawTables(spark, source))
    expected = silver.agg(F.count(F.lit(1)), measures.money_sum("total_cost_usd")).first()
    expected = (expected[0], round(expected[1], 2))
    assert _totals(reports.gold.lane_kpis(batch.enriched_plan(RawTables(spark, source)))) == expected
    assert _totals(batch.customer_monthly_kpis(spark, source)) == expected
    rollup = reports.lane_kpi_rollup(spark, source).filter("grouping_level = 0").first()
    assert (rollup.shipments, round(rollup.total_spend_usd, 2)) == expected
    assert reports.status_vs_latest_event(spark, source).agg(F.sum("shipments")).first()[0] == expected[0]


def test_quarantine_accounts_for_every_raw_row(spark, source):
    raw = RawTables(spark, source)
    quarantined = batch.rejected_shipments(spark, source)
    assert raw.shipments.count() == silver_plan(raw).count() + quarantined.count()
    cols = raw.shipments.columns
    rebuilt = silver_plan(raw).unionByName(quarantined.select(*cols))
    assert rebuilt.exceptAll(raw.shipments).count() == 0
    assert raw.shipments.exceptAll(rebuilt).count() == 0


def test_list_and_count_reports_agree(spark, source):
    assert reports.invalid_weight_rows(spark, source).count() == \
        reports.invalid_weight_count(spark, source).first()[0]
    assert reports.duplicate_shipment_ids(spark, source).count() == \
        reports.duplicate_key_count(spark, source).first()[0]


def test_results_do_not_depend_on_partitioning(spark, source):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outputs = []
        for partitions in ["1", "7"]:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            outputs.append([sorted(tuple(r) for r in job(spark, source).collect()) for job in
                            (reports.top_spend_lanes, reports.transit_percentiles_by_lane,
                             reports.status_transitions, reports.lane_rolling_volume)])
        assert outputs[0] == outputs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
