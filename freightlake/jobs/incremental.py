"""Incremental jobs: single-batch upsert, restartable batch load, watermark load, gold refresh.

State lives in versioned lake tables (see :mod:`freightlake.sources.versioned`): a load starts from
silver built from the raw shipments, and every later version records the last applied batch_id (and, for
the watermark load, the watermark). A rerun resumes after the last committed batch. Commits also record
which files they were made from: when raw tables or change files already read were replaced, the load starts
again from new silver, and when rows of an applied batch arrive in a later file, from the version before it. Each load publishes its result as the table ``silver_shipments``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.jobs.batch import SERVING, STAGES, enriched_plan, gold_plan, quality_report, refresh_tables, silver_plan
from freightlake.operators.merge import upsert
from freightlake.plans import enrich, gold, incremental, loads, maintained
from freightlake.plans.silver import SHIP_COLS_SQL, SILVER_SHIPMENTS_SQL, TIE_ORDER_SQL
from freightlake.sources.concurrent import run_concurrently
from freightlake.sources.lake import Lake
from freightlake.sources.raw import CatalogTables, RawTables, file_state
from freightlake.sources.stages import export_stage, read_stage
from freightlake.sources.versioned import VersionedTable


def _open(spark: SparkSession, source_dir: str) -> tuple[RawTables, Lake]:
    return RawTables(spark, source_dir), Lake.for_source(spark, source_dir)


def batch_ids(changes: DataFrame) -> list[int]:
    """Distinct batch ids in ascending order (one small value per load batch)."""
    return sorted(r[0] for r in changes.select("batch_id").distinct().collect()
                  if r[0] is not None)


class _Load:
    """An incremental load of silver: where it stands, and how it commits its steps.

    A load goes on from its newest version that is still right: no file that the version was made from was
    replaced, and no file that came later holds rows of a batch that the version has already applied.
    `beside` derives further tables from the first version; they are committed with it.
    """

    def __init__(self, raw: RawTables, lake: Lake, name: str,
                 beside: Callable[[DataFrame], dict[str, DataFrame]] = lambda silver: {}):
        self.raw, self.lake, self.table = raw, lake, VersionedTable(lake.spark, lake.path(name))
        self.source = file_state(lake.spark, raw.source_dir, ["raw_shipments", "raw_ports"])[0]
        self.changes = file_state(lake.spark, raw.source_dir, ["shipment_changes"])
        log = self.table.commits().orderBy(F.desc("version"), F.desc("committed_at")).collect()
        self.next_version = log[0]["version"] + 1 if log else 0
        self.made: list[str] = []
        self.log = [commit for commit in log if commit["source"] == self.source]
        self.last = next((commit for commit in self.log if self._holds(commit) and self.table.has_data(commit)), None)
        if self.last is None:
            folder = self._write(silver_plan(raw))
            silver = lake.spark.read.parquet(folder)
            mark = silver.agg(F.max("updated_at")).first()[0]
            self._record(folder, beside(silver), watermark=mark)

    def _holds(self, commit: Row) -> bool:
        until = commit["changes_until"]
        if until is None or (commit["changes"], until) == self.changes:
            return True
        if file_state(self.lake.spark, self.raw.source_dir, ["shipment_changes"], until)[0] != commit["changes"]:
            return False
        later = self.raw.changes.where(F.col("_metadata.file_modification_time") > F.lit(until))
        lowest = later.agg(F.min("batch_id")).first()[0]
        return lowest is None or lowest > commit["batch_id"]

    def _write(self, df: DataFrame) -> str:
        self.made.append(self.table.write_version(df))
        return self.made[-1]

    def _record(self, folder: str, beside: dict[str, DataFrame], **state) -> None:
        for name, table in beside.items():
            table.write.parquet(f"{folder}-{name}")
        self.last = self.table.record_commit(folder, self.next_version, source=self.source, **state)
        self.log.insert(0, self.last)
        self.next_version += 1

    def pending(self, changes: DataFrame) -> list[int]:
        """Batches after the last committed one, in order."""
        last = self.last["batch_id"]
        return [b for b in batch_ids(changes) if last is None or b > last]

    def current(self) -> DataFrame:
        return self.table.read(self.last)

    def beside(self, name: str) -> DataFrame:
        """A table that was committed with the current version."""
        return self.lake.spark.read.parquet(f"{self.last['folder']}-{name}")

    def commit(self, df: DataFrame, batch_id: int, watermark=None, beside: dict[str, DataFrame] | None = None) -> None:
        self._record(self._write(df), beside or {}, batch_id=batch_id, watermark=watermark, changes=self.changes)

    def expire(self, keep: int) -> list[Row]:
        """The newest `keep` versions that led to the current one; the data of all others that this run wrote is deleted."""
        kept: list[Row] = []
        for commit in self.log[self.log.index(self.last):]:
            # an older commit of the same or a later batch was replaced when late rows arrived
            if len(kept) < keep and (not kept or (kept[-1]["batch_id"] is not None and (commit["batch_id"] or -1) < kept[-1]["batch_id"])):
                if self.table.has_data(commit):
                    kept.append(commit)
        for folder in set(self.made) - {commit["folder"] for commit in kept}:
            self.table.remove_data(folder)
        return kept

    def publish(self) -> DataFrame:
        """Make the last committed version the silver table."""
        self.lake.publish("silver_shipments", self.last["folder"])
        return self.current()


def silver_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the first change batch, cleaned by the silver rules, into silver.

    Matched shipments are replaced whole, even by an older version; new ones are
    inserted; nothing is deleted. The source must have unique, non-NULL keys.
    """
    raw, lake = _open(spark, source_dir)
    target = silver_plan(raw)
    first = raw.changes.agg(F.min("batch_id")).first()[0]
    if first is not None:
        target = upsert(target, incremental.clean_batch(raw.changes, first, raw.ports), ["shipment_id"])
    return lake.write_table(target, "silver_shipments")


def incremental_upsert(spark: SparkSession, source_dir: str, batches_per_commit: int | None = None,
                       stop_after_commits: int | None = None) -> DataFrame:
    """Apply every change batch in batch order to silver, restartably.

    Pending batches (after the last committed one) are applied ``batches_per_commit`` at a
    time (all at once by default) and each step is committed with its last batch_id.
    ``stop_after_commits`` ends the run early, as a crash would.
    """
    raw, lake = _open(spark, source_dir)
    load = _Load(raw, lake, "silver_incremental")
    for group in incremental.chunks(load.pending(raw.changes), batches_per_commit)[:stop_after_commits]:
        load.commit(incremental.apply_batches(load.current(), raw.changes, group, raw.ports), group[-1])
    return load.publish()


def watermark_incremental_load(spark: SparkSession, source_dir: str,
                               batches_per_commit: int | None = None,
                               stop_after_commits: int | None = None) -> DataFrame:
    """Apply only change rows newer than the running watermark, batch by batch.

    The watermark starts at silver's greatest updated_at and is stored with every commit;
    a restart resumes after the last committed batch with its stored watermark.
    """
    raw, lake = _open(spark, source_dir)
    load = _Load(raw, lake, "silver_watermark")
    for group in incremental.chunks(load.pending(raw.changes), batches_per_commit)[:stop_after_commits]:
        maxima = {r["batch_id"]: r["max_valid_updated_at"] for r in
                  incremental.valid_batch_maxima(raw.changes, group, raw.ports).collect()}
        marks = incremental.running_watermarks(load.last["watermark"], maxima, group)
        load.commit(incremental.apply_batches_above_watermark(load.current(), raw.changes, marks, raw.ports),
                    group[-1], marks[-1][2])
    return load.publish()


def incremental_gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the incremental load, then fully recompute the three gold tables from it."""
    raw, lake = _open(spark, source_dir)
    current = incremental_upsert(spark, source_dir)
    enriched = enrich.enrich_shipments(current, raw.ports)
    plans = {STAGES["lane"]: gold.lane_kpis(enriched),
             STAGES["customer"]: gold.customer_monthly_kpis(current, raw.customers),
             STAGES["event"]: gold.latest_event_status(raw.events)}
    written = run_concurrently({name: (lambda name=name, plan=plan: lake.write_table(plan, name))
                                for name, plan in plans.items()})
    return written[STAGES["lane"]]


def maintain_gold_kpis(spark: SparkSession, source_dir: str, batches_per_commit: int | None = None,
                       stop_after_commits: int | None = None) -> DataFrame:
    """Run the incremental load and keep both KPI tables current from what the changed shipments add and take away.

    The totals behind the KPIs are committed with silver. Returns the customer KPIs, each with the last batch
    that touched it.
    """
    raw, lake = _open(spark, source_dir)
    load = _Load(raw, lake, "silver_with_totals", maintained.first_totals)
    for group in incremental.chunks(load.pending(raw.changes), batches_per_commit)[:stop_after_commits]:
        silver = load.current()
        moves = maintained.shipment_moves(silver, raw.changes, group, raw.ports).checkpoint()
        totals = {name: maintained.updated_totals(load.beside(name), moves, name) for name in maintained.GROUPS}
        load.commit(incremental.apply_batches(silver, raw.changes, group, raw.ports), group[-1], beside=totals)
    load.publish()
    lake.write_table(maintained.lane_kpis(load.beside("lanes"), raw.ports), "gold_lane_kpis")
    return lake.write_table(maintained.customer_monthly_kpis(load.beside("customers"), raw.customers), "gold_customer_monthly_kpis")


def expire_silver_versions(spark: SparkSession, source_dir: str, keep: int = 3) -> DataFrame:
    """Run the incremental load with one version of silver per batch, and keep the newest `keep` readable.

    Batches whose versions would expire at once are applied in one step. Versions that earlier runs wrote are no
    longer listed once newer ones replace them, but their files are left to whoever owns the storage.
    """
    raw, lake = _open(spark, source_dir)
    load = _Load(raw, lake, "silver_versions")
    pending = load.pending(raw.changes)
    expiring = max(len(pending) - keep + 1, 0)
    for group in [pending[:expiring]] * (expiring > 0) + [[batch] for batch in pending[expiring:]]:
        load.commit(incremental.apply_batches(load.current(), raw.changes, group, raw.ports), group[-1])
    load.publish()
    versions = [load.table.read(commit).agg(F.count(F.lit(1)).alias("shipments"), measures.money_sum("total_cost_usd").alias("total_spend_usd"))
                .select(F.lit(commit["batch_id"]).cast("bigint").alias("batch_id"), "*", F.lit(commit == load.last).alias("is_current"))
                for commit in load.expire(keep)]
    return reduce(DataFrame.unionByName, versions)


def monitor_stage_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the serving tables after the full refresh and again after the incremental load, and log both loads.

    The log table serving_load_log keeps the entries of earlier runs.
    """
    raw, lake = _open(spark, source_dir)
    current = incremental_upsert(spark, source_dir)
    refreshed = {stage: gold_plan(raw, stage) for stage in STAGES}
    updated = refreshed | {"lane": gold.lane_kpis(enrich.enrich_shipments(current, raw.ports)),
                           "customer": gold.customer_monthly_kpis(current, raw.customers)}
    before: dict[str, DataFrame] = {}
    entries = []
    for number, tables in enumerate((refreshed, updated), 1):
        for stage, table in tables.items():
            staged = export_stage(table, lake.new_folder(f"stages/{stage}"))
            name, loader = SERVING[stage]
            served = lake.write_table(loader(spark, staged), name)
            entries.append(loads.load_entry(number, stage, read_stage(spark, staged), served, before.get(stage)))
            before[stage] = served
    folder = lake.new_folder("serving_load_entries")
    reduce(DataFrame.unionByName, entries).write.parquet(folder)
    entries = spark.read.parquet(folder)
    log = lake.path("serving_load_log")
    entries.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log)
    lake.publish("serving_load_log", log)
    return entries


def export_changed_lane_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lane KPI rows that the incremental load added, changed or removed, exported as a delta."""
    raw, lake = _open(spark, source_dir)
    after = gold.lane_kpis(enrich.enrich_shipments(incremental_upsert(spark, source_dir), raw.ports))
    delta = gold.changed_lane_kpis(gold.lane_kpis(enriched_plan(raw)), after)
    return read_stage(spark, export_stage(delta, lake.new_folder("stages/changed_lane_kpis")))


def catalog_refresh(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Nightly run over named catalog tables: full refresh, change feed into silver, gold from that silver.

    Input tables are read by name; those missing from ``namespace`` (default: the lake's own database) are
    first registered from the source folder. Returns rows and spend of every table written.
    """
    lake = Lake.for_source(spark, source_dir)
    lake.database = namespace or lake.database
    lake.create_database()
    raw = CatalogTables(spark, lake.database, source_dir)
    raw.register(["raw_shipments", "raw_customers", "raw_ports", "raw_events", "shipment_changes"])
    tables = refresh_tables(raw, lake)
    current = tables["silver_shipments"]
    if batches := batch_ids(raw.changes):
        current = lake.write_table(incremental.apply_batches(current, raw.changes, batches, raw.ports), "silver_shipments")
    tables |= {"silver_shipments": current,
               "gold_lane_kpis": lake.write_table(gold.lane_kpis(enrich.enrich_shipments(current, raw.ports)), "gold_lane_kpis"),
               "gold_customer_monthly_kpis": lake.write_table(gold.customer_monthly_kpis(current, raw.customers),
                                                              "gold_customer_monthly_kpis")}
    lake.write_table(quality_report(tables["bronze_shipments"], current), "quality_checks")

    def totals(name: str, table: DataFrame) -> DataFrame:
        spend = next((measures.money_sum(c) for c in ("total_cost_usd", "total_spend_usd") if c in table.columns),
                     F.lit(None).cast("double"))
        return table.agg(F.count(F.lit(1)).alias("rows"), spend.alias("spend_usd")).select(
            F.lit(name).alias("table_name"), "rows", "spend_usd")

    return reduce(DataFrame.unionByName, [totals(name, table) for name, table in tables.items()])


EXPIRE_SILVER_VERSIONS_SQL = f"""
WITH silver AS ({SILVER_SHIPMENTS_SQL}),
rows AS (SELECT {SHIP_COLS_SQL}, CAST(-1 AS BIGINT) AS batch_id FROM silver UNION ALL SELECT {SHIP_COLS_SQL}, batch_id FROM ({incremental.VALID_CHANGES_SQL}) v),
versions AS (SELECT DISTINCT batch_id AS version FROM shipment_changes WHERE batch_id IS NOT NULL UNION ALL SELECT -1 ORDER BY version DESC LIMIT 3),
picked AS (SELECT *, row_number() OVER (PARTITION BY version, shipment_id ORDER BY batch_id DESC, updated_at DESC, {TIE_ORDER_SQL}) AS n
           FROM rows JOIN versions ON batch_id <= version)
SELECT CASE WHEN version >= 0 THEN version END AS batch_id, CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd, version = (SELECT max(version) FROM versions) AS is_current
FROM picked WHERE n = 1 GROUP BY version"""

MONITOR_STAGE_LOADS_SQL = "\nUNION ALL\n".join(loads.load_entry_sql(table, keys, before, after) for table, keys, before, after in [
    ("lane", loads.KEYS["lane"], gold.LANE_KPIS_SQL, gold.lane_kpis_sql(enrich.enriched_sql(incremental.INCREMENTAL_UPSERT_SQL))),
    ("customer", loads.KEYS["customer"], gold.CUSTOMER_MONTHLY_KPIS_SQL,
     gold.customer_monthly_kpis_sql(enrich.enriched_sql(incremental.INCREMENTAL_UPSERT_SQL))),
    ("event", loads.KEYS["event"], gold.LATEST_EVENT_STATUS_SQL, gold.LATEST_EVENT_STATUS_SQL)])

INCREMENTAL_GOLD_REFRESH_SQL = gold.lane_kpis_sql(enrich.enriched_sql(incremental.INCREMENTAL_UPSERT_SQL))
