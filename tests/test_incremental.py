"""Incremental loads: set-based and batch-by-batch application agree; restarts and replays."""

from __future__ import annotations

import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from freightlake.jobs import incremental
from freightlake.plans import enrich, gold, maintained
from freightlake.plans import incremental as plans
from freightlake.sources.lake import LAKE_DIR_CONF, Lake
from freightlake.sources.raw import RawTables
from tests.oracle import assert_matches_sql, canonical


@pytest.fixture
def fresh_lake(spark):
    """A lake folder of its own for one test, so runs never resume each other's state."""
    previous = spark.conf.get(LAKE_DIR_CONF, None)
    spark.conf.set(LAKE_DIR_CONF, tempfile.mkdtemp(prefix="lake-"))
    yield
    if previous is not None:
        spark.conf.set(LAKE_DIR_CONF, previous)


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_by_batch_equals_one_step(spark, source, fresh_lake):
    one_step = _rows(incremental.incremental_upsert(spark, source))
    spark.conf.set(LAKE_DIR_CONF, tempfile.mkdtemp(prefix="lake-"))
    stepwise = incremental.incremental_upsert(spark, source, batches_per_commit=1)
    assert _rows(stepwise) == one_step
    assert_matches_sql(stepwise, source, plans.INCREMENTAL_UPSERT_SQL)


def test_restart_resumes_after_last_commit(spark, source, fresh_lake):
    partial = incremental.incremental_upsert(spark, source, batches_per_commit=2,
                                             stop_after_commits=3)
    assert partial.count() > 0
    resumed = incremental.incremental_upsert(spark, source, batches_per_commit=2)
    assert_matches_sql(resumed, source, plans.INCREMENTAL_UPSERT_SQL)
    again = incremental.incremental_upsert(spark, source)
    assert _rows(again) == _rows(resumed)


def test_replaying_a_committed_batch_changes_nothing(spark, source, fresh_lake):
    raw = RawTables(spark, source)
    final = incremental.incremental_upsert(spark, source)
    last = incremental.batch_ids(raw.changes)[-1]
    replayed = plans.apply_batches(final, raw.changes, [last], raw.ports)
    assert _rows(replayed) == _rows(final)


def test_watermark_load_stepwise_and_restart(spark, source, fresh_lake):
    partial = incremental.watermark_incremental_load(spark, source, batches_per_commit=1,
                                                     stop_after_commits=5)
    assert partial.count() > 0
    resumed = incremental.watermark_incremental_load(spark, source, batches_per_commit=1)
    assert_matches_sql(resumed, source, plans.WATERMARK_INCREMENTAL_LOAD_SQL)


def test_running_watermarks():
    import datetime as dt
    d = dt.datetime
    marks = plans.running_watermarks(d(2025, 1, 10), {1: d(2025, 1, 5), 2: d(2025, 1, 20),
                                                      3: None, 4: d(2025, 1, 15)}, [1, 2, 3, 4])
    assert marks == [(1, d(2025, 1, 10), d(2025, 1, 10)), (2, d(2025, 1, 10), d(2025, 1, 20)),
                     (3, d(2025, 1, 20), d(2025, 1, 20)), (4, d(2025, 1, 20), d(2025, 1, 20))]


def test_silver_upsert_matches_sql(spark, source, fresh_lake):
    assert_matches_sql(incremental.silver_upsert(spark, source), source, plans.SILVER_UPSERT_SQL)


JOBS = [(incremental.incremental_upsert, plans.INCREMENTAL_UPSERT_SQL), (incremental.watermark_incremental_load, plans.WATERMARK_INCREMENTAL_LOAD_SQL),
        (incremental.maintain_gold_kpis, maintained.MAINTAINED_CUSTOMER_KPIS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_rows_of_applied_batches_in_later_files(spark, source, fresh_lake, tmp_path, job, sql):
    """The change feed arrives in three files; the second and third hold rows of batches applied before."""
    for name in ("raw_shipments", "raw_ports", "raw_customers"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    changes = spark.read.parquet(os.path.join(source, "shipment_changes.parquet")).withColumn("part", F.expr("pmod(hash(shipment_id), 3)"))
    for part in range(3):
        time.sleep(1.1)  # file times tell what came later
        late = changes.where(F.col("part") == part).where("batch_id > 10" if part == 2 else "true").drop("part")
        late.coalesce(1).write.mode("append").parquet(str(tmp_path / "shipment_changes.parquet"))
        result = job(spark, str(tmp_path))
        assert_matches_sql(result, str(tmp_path), sql)


def test_kpis_kept_by_deltas_equal_a_recomputation_at_every_stop(spark, source, fresh_lake):
    for _ in range(3):
        found = incremental.maintain_gold_kpis(spark, source, batches_per_commit=5, stop_after_commits=1).drop("updated_batch_id")
        silver = Lake.for_source(spark, source).read_table("silver_shipments")
        raw = RawTables(spark, source)
        assert canonical(found.collect()) == canonical(gold.customer_monthly_kpis(silver, raw.customers).collect())
        lanes = Lake.for_source(spark, source).read_table("gold_lane_kpis").drop("updated_batch_id")
        assert canonical(lanes.collect()) == canonical(gold.lane_kpis(enrich.enrich_shipments(silver, raw.ports)).collect())
    assert_matches_sql(incremental.maintain_gold_kpis(spark, source), source, maintained.MAINTAINED_CUSTOMER_KPIS_SQL)


def test_expired_versions_lose_their_files_and_a_rerun_changes_nothing(spark, source, fresh_lake):
    first = _rows(incremental.expire_silver_versions(spark, source))
    folder = Lake.for_source(spark, source).path("silver_versions/data")
    kept = sorted(os.listdir(folder))
    assert len(first) == len(kept) == 3
    assert _rows(incremental.expire_silver_versions(spark, source)) == first and sorted(os.listdir(folder)) == kept


def test_load_log_keeps_earlier_entries(spark, source, fresh_lake):
    found = incremental.monitor_stage_loads(spark, source)
    assert_matches_sql(found, source, incremental.MONITOR_STAGE_LOADS_SQL)
    incremental.monitor_stage_loads(spark, source)
    assert Lake.for_source(spark, source).read_table("serving_load_log").count() == 12


def test_readers_always_find_a_table_that_is_replaced(spark, fresh_lake):
    lake = Lake.for_source(spark, "somewhere")
    lake.write_table(spark.range(5), "numbers")
    misses, done = [], threading.Event()

    def read() -> None:
        while not done.is_set():
            try:
                if lake.read_table("numbers").count() != 5:
                    misses.append("rows")
            except Exception as error:
                misses.append(str(error))

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(20):
        lake.write_table(spark.range(5), "numbers")
    done.set()
    reader.join()
    assert misses == []
