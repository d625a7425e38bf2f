"""Batch refresh jobs: bronze, silver, gold, quality checks, exports and serving loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.functions.convert import lenient_timestamp, strict_date
from freightlake.plans import enrich, events as event_plans, gold, history, silver
from freightlake.schemas import (CUSTOMER_KPI_FIELDS, DECLARED_TABLES, EVENT_STATUS_FIELDS, LANE_KPI_FIELDS,
                                 OPTIONAL_COLUMNS)
from freightlake.sources.concurrent import run_concurrently
from freightlake.sources.csv import read_csv, write_csv
from freightlake.sources.lake import Lake
from freightlake.sources.raw import RawTables, conform
from freightlake.sources.stages import export_stage, read_stage, typed_select

BRONZE_TABLES = {
    "raw_shipments": "bronze_shipments",
    "raw_customers": "bronze_customers",
    "raw_ports": "bronze_ports",
    "raw_events": "bronze_events",
}
STAGES = {"lane": "gold_lane_kpis", "customer": "gold_customer_monthly_kpis",
          "event": "gold_latest_shipment_event_status"}


def _open(spark: SparkSession, source_dir: str) -> tuple[RawTables, Lake]:
    return RawTables(spark, source_dir), Lake.for_source(spark, source_dir)


def side_by_side(name_col: str, name: str, *one_row: DataFrame) -> DataFrame:
    """Join one-row aggregates into one row keyed by ``name``, as an equi-join on the key."""
    keyed = [df.withColumn(name_col, F.lit(name)) for df in one_row]
    return reduce(lambda left, right: left.join(right, name_col), keyed)


def _row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
                count_col: str = "rows") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# --- silver --------------------------------------------------------------------------

def silver_plan(raw: RawTables) -> DataFrame:
    """Silver shipments computed from the raw tables (not written)."""
    return silver.clean_shipments(raw.shipments, raw.ports)


def enriched_plan(raw: RawTables, customers: DataFrame | None = None) -> DataFrame:
    """Silver shipments with regions and measures, and customer attributes if given (not written)."""
    return enrich.enrich_shipments(silver_plan(raw), raw.ports, customers)


def silver_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw shipment versions into one valid, newest row per shipment; write silver."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(silver_plan(raw), "silver_shipments")


def enriched_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver shipments with regions, customer attributes and derived measures."""
    raw, _ = _open(spark, source_dir)
    return enriched_plan(raw, raw.customers)


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customer table, one row per customer code."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(silver.customer_dimension(raw.customers), "silver_customers")


def port_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver port table, one row per port code."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(silver.port_dimension(raw.ports), "silver_ports")


def rejected_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table: every raw row silver does not keep, with the reason."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(silver.rejected_shipments(raw.shipments, raw.ports),
                            "quarantine_shipments")


def event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver events: each distinct event once, with its first receipt time."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(event_plans.dedup_events(raw.events), "silver_events")


def archive_events_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events written partitioned by event date; returns rows per day of the written table."""
    raw, lake = _open(spark, source_dir)
    archived = lake.write_table(event_plans.archive_layout(raw.events), "archive_events",
                                partition_by=["day"])
    return archived.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


# --- gold ----------------------------------------------------------------------------

def lane_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lane KPIs from silver, written as gold_lane_kpis."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(gold.lane_kpis(enriched_plan(raw)), "gold_lane_kpis")


def customer_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer monthly KPIs from silver, written as gold_customer_monthly_kpis."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(gold.customer_monthly_kpis(silver_plan(raw), raw.customers),
                            "gold_customer_monthly_kpis")


def latest_event_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest tracking event per shipment, written as gold_latest_shipment_event_status."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(gold.latest_event_status(raw.events),
                            "gold_latest_shipment_event_status")


# --- bronze, files, refresh -------------------------------------------------------------

def write_bronze(raw: RawTables, lake: Lake) -> dict[str, DataFrame]:
    """Copy each raw table unchanged into its bronze table, replacing earlier contents."""
    return run_concurrently({
        bronze: (lambda name=name, bronze=bronze: lake.write_table(raw.table(name), bronze))
        for name, bronze in BRONZE_TABLES.items()})


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the four raw tables into bronze; one row per bronze table with its row count."""
    raw, lake = _open(spark, source_dir)
    return _row_counts(write_bronze(raw, lake))


def multiset_comparison(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: rows of each side and whether they are equal as multisets.

    One pass: rows of both sides are tagged +1 and -1 and summed per distinct row (NULLs
    group together), so equal multisets leave no non-zero sum. One shuffle instead of the
    four that two ``exceptAll`` calls would take.
    """
    cols = expected.columns
    tagged = (expected.select(*cols, F.lit(1).alias("__w"), F.lit(1).alias("__e"), F.lit(0).alias("__a"))
              .unionByName(actual.select(*cols, F.lit(-1).alias("__w"), F.lit(0).alias("__e"),
                                         F.lit(1).alias("__a"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("__w").alias("__net"), F.sum("__e").alias("__ne"),
                                        F.sum("__a").alias("__na"))
    return per_row.agg(F.coalesce(F.sum("__ne"), F.lit(0)).cast("bigint").alias("rows_written"),
                       F.coalesce(F.sum("__na"), F.lit(0)).cast("bigint").alias("rows_read"),
                       (F.count_if(F.col("__net") != 0) == 0).alias("identical"))


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each raw table as CSV and read it back against its declared schema."""
    raw, lake = _open(spark, source_dir)
    names = ["raw_ports", "raw_customers", "raw_shipments", "raw_events"]

    def round_trip(name: str) -> DataFrame:
        original = raw.table(name)
        path = lake.new_folder(f"csv/{name}")
        write_csv(original, path)
        back = read_csv(spark, path, original.dtypes)
        return (multiset_comparison(original, back)
                .select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "identical"))

    checked = run_concurrently({name: (lambda name=name: round_trip(name)) for name in names})
    return reduce(DataFrame.unionByName, [checked[name] for name in names])


def quality_report(bronze_shipments: DataFrame, silver_shipments_df: DataFrame) -> DataFrame:
    """Invalid-weight and duplicate-key counts on bronze and silver shipments.

    Both checks come from one grouped pass per table: rows and weight violations are
    counted per shipment id (map-side combined), then summed.
    """
    parts = []
    for table_name, df in [("bronze_shipments", bronze_shipments),
                           ("silver_shipments", silver_shipments_df)]:
        per_key = df.groupBy("shipment_id").agg(
            F.count(F.lit(1)).alias("__rows"),
            F.count_if(F.col("weight_kg") <= 0).alias("__invalid"))
        totals = per_key.agg(
            F.coalesce(F.sum("__invalid"), F.lit(0)).cast("bigint").alias("invalid_weight"),
            F.count_if(F.col("__rows") > 1).cast("bigint").alias("duplicate_shipment_id"))
        parts.append(totals.unpivot([], ["invalid_weight", "duplicate_shipment_id"],
                                    "check_name", "violations")
                           .select(F.lit(table_name).alias("table_name"), "check_name", "violations"))
    return reduce(DataFrame.unionByName, parts)


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the two checks on bronze shipments (a copy of raw) and on silver."""
    raw, _ = _open(spark, source_dir)
    return quality_report(raw.shipments, silver_plan(raw))


def gold_tables(lake: Lake, shipments: DataFrame, ports: DataFrame, customers: DataFrame,
                events: DataFrame) -> dict[str, DataFrame]:
    """Silver and the three gold tables, written in that order; returns the written tables.

    Silver is written once and read back, so the two shipment KPIs start from stored
    columns instead of recomputing the cleaning.
    """
    silver_df = lake.write_table(silver.clean_shipments(shipments, ports), "silver_shipments")
    enriched = enrich.enrich_shipments(silver_df, ports)
    plans = {
        "gold_lane_kpis": gold.lane_kpis(enriched),
        "gold_customer_monthly_kpis": gold.customer_monthly_kpis(silver_df, customers),
        "gold_latest_shipment_event_status": gold.latest_event_status(events),
    }
    written = {"silver_shipments": silver_df}
    written.update(run_concurrently({
        name: (lambda name=name, plan=plan: lake.write_table(plan, name)) for name, plan in plans.items()}))
    return written


def refresh_tables(raw: RawTables, lake: Lake) -> dict[str, DataFrame]:
    """Raw to bronze, then silver and gold from bronze; returns all written tables."""
    bronze = write_bronze(raw, lake)
    written = dict(bronze)
    written.update(gold_tables(lake, bronze["bronze_shipments"], bronze["bronze_ports"],
                               bronze["bronze_customers"], bronze["bronze_events"]))
    return written


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch refresh: bronze, silver, gold, then the quality checks, written as a table."""
    raw, lake = _open(spark, source_dir)
    written = refresh_tables(raw, lake)
    lake.write_table(quality_report(written["bronze_shipments"], written["silver_shipments"]),
                     "quality_checks")
    return _row_counts(written)


def conform_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bind the raw tables to their declared schemas and quarantine rows that lack a required value.

    Returns the rows per table and set of missing fields. All tables are written before the first one is
    published, so input that does not conform replaces nothing.
    """
    raw, lake = _open(spark, source_dir)

    def bind(name: str) -> DataFrame:
        bound = conform(raw.table(name), DECLARED_TABLES[name], OPTIONAL_COLUMNS[name], name)
        folder = lake.new_folder(f"checked/{name}")
        bound.write.parquet(folder)
        return spark.read.schema(bound.schema).parquet(folder)

    bound = run_concurrently({name: (lambda name=name: bind(name)) for name in DECLARED_TABLES})
    for name, rows in bound.items():
        lake.write_table(rows.where("missing_fields = ''").drop("missing_fields"), name.replace("raw_", "conformed_"))
        lake.write_table(rows.where("missing_fields <> ''"), name.replace("raw_", "quarantined_"))
    counts = [rows.groupBy("missing_fields").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "missing_fields", "rows") for name, rows in bound.items()]
    return reduce(DataFrame.unionByName, counts)


def shipment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All valid versions of every shipment with their periods, written as silver_shipment_history."""
    raw, lake = _open(spark, source_dir)
    return lake.write_table(history.shipment_history(raw.shipments, raw.changes, raw.ports), "silver_shipment_history")


# --- export and serving ------------------------------------------------------------------

def gold_plan(raw: RawTables, stage: str) -> DataFrame:
    """The gold table behind one stage, computed from the raw tables it needs (not written)."""
    if stage == "event":
        return gold.latest_event_status(raw.events)
    if stage == "customer":
        return gold.customer_monthly_kpis(silver_plan(raw), raw.customers)
    return gold.lane_kpis(enriched_plan(raw))


def export_gold(raw: RawTables, lake: Lake, stage: str) -> tuple[DataFrame, str]:
    """Write the gold table of one stage and export it; returns the table and its stage folder."""
    table = lake.write_table(gold_plan(raw, stage), STAGES[stage])
    return table, export_stage(table, lake.new_folder(f"stages/{stage}"))


def export_gold_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the three gold tables as Parquet stages; one row per stage with its rows."""
    raw, lake = _open(spark, source_dir)
    staged = run_concurrently({stage: (lambda stage=stage: export_gold(raw, lake, stage)[1]) for stage in STAGES})
    return _row_counts({stage: read_stage(spark, folder) for stage, folder in staged.items()}, name_col="stage_name")


def load_lane_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Typed load of staged lane KPIs: five strings, one count, three doubles."""
    return typed_select(read_stage(spark, path), LANE_KPI_FIELDS)


def load_customer_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Typed load of staged customer KPIs with a strictly converted month."""
    return typed_select(read_stage(spark, path), CUSTOMER_KPI_FIELDS,
                        {"month": strict_date("month", "month")})


def load_event_status(spark: SparkSession, path: str) -> DataFrame:
    """Typed load of staged latest events with a leniently converted event time."""
    return typed_select(read_stage(spark, path), EVENT_STATUS_FIELDS,
                        {"latest_event_ts": lenient_timestamp("latest_event_ts")})


SERVING = {
    "lane": ("serving_lane_kpis", load_lane_kpis),
    "customer": ("serving_customer_monthly_kpis", load_customer_kpis),
    "event": ("serving_latest_shipment_event_status", load_event_status),
}


def _serve(spark: SparkSession, source_dir: str, stage: str) -> DataFrame:
    raw, lake = _open(spark, source_dir)
    table, loader = SERVING[stage]
    return lake.write_table(loader(spark, export_gold(raw, lake, stage)[1]), table)


def serve_lane_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the lane KPIs, then create or replace their typed serving table."""
    return _serve(spark, source_dir, "lane")


def serve_customer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the customer KPIs, then create or replace their typed serving table."""
    return _serve(spark, source_dir, "customer")


def serve_event_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the latest events, then create or replace their typed serving table."""
    return _serve(spark, source_dir, "event")


def reconcile(gold_tables: dict[str, DataFrame], serving_tables: dict[str, DataFrame]) -> DataFrame:
    """Per serving table: row counts and spend of gold and serving, and whether they match."""
    parts = []
    for stage in ["lane", "customer", "event"]:
        g, s = gold_tables[stage], serving_tables[stage]
        if "total_spend_usd" in g.columns:
            spend = measures.money_sum("total_spend_usd")
        else:
            spend = F.lit(None).cast("double")
        gs = g.agg(F.count(F.lit(1)).alias("gold_rows"), spend.alias("gold_spend_usd"))
        ss = s.agg(F.count(F.lit(1)).alias("serving_rows"), spend.alias("serving_spend_usd"))
        parts.append(side_by_side("table_name", stage, gs, ss).select(
            "table_name", "gold_rows", "serving_rows", "gold_spend_usd", "serving_spend_usd"))
    out = reduce(DataFrame.unionByName, parts)
    spend_ok = (F.col("gold_spend_usd").isNull() & F.col("serving_spend_usd").isNull()) | \
               (F.abs(F.col("gold_spend_usd") - F.col("serving_spend_usd")) < 0.01)
    return out.withColumn("matched", (F.col("gold_rows") == F.col("serving_rows")) &
                          F.coalesce(spend_ok, F.lit(False)))


def publish_reconciled(lake: Lake, gold_tables: dict[str, DataFrame], folders: dict[str, str]) -> DataFrame:
    """Compare written serving tables with gold; publish them only if every one matches."""
    serving = {stage: lake.spark.read.parquet(folder) for stage, folder in folders.items()}
    result = lake.write_table(reconcile(gold_tables, serving), "serving_reconciliation")
    failed = result.filter(~F.col("matched")).collect()
    if failed:
        raise ValueError(f"serving load blocked, tables do not reconcile: {[r.asDict() for r in failed]}")
    for stage, folder in folders.items():
        lake.publish(SERVING[stage][0], folder)
    return result


def reconcile_serving_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export gold, write the three serving tables, and publish them if they reconcile with gold."""
    raw, lake = _open(spark, source_dir)

    def load(stage: str) -> tuple[DataFrame, str]:
        table, staged = export_gold(raw, lake, stage)
        name, loader = SERVING[stage]
        return table, export_stage(loader(spark, staged), lake.new_folder(name))

    loaded = run_concurrently({stage: (lambda stage=stage: load(stage)) for stage in SERVING})
    return publish_reconciled(lake, {stage: table for stage, (table, _) in loaded.items()},
                              {stage: folder for stage, (_, folder) in loaded.items()})


# --- the same results in SQL ---------------------------------------------------------------------

def _counts_sql(parts: list[tuple[str, str]], name_col: str = "table_name") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_col}, CAST(count(*) AS BIGINT) AS rows FROM ({query}) t"
        for name, query in parts)


BRONZE_INGEST_SQL = _counts_sql([(bronze, f"SELECT * FROM {raw}") for raw, bronze in BRONZE_TABLES.items()])

CSV_ROUND_TRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, "
    f"CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM {name}"
    for name in ["raw_ports", "raw_customers", "raw_shipments", "raw_events"])

FULL_REFRESH_SQL = _counts_sql(
    [(bronze, f"SELECT * FROM {raw}") for raw, bronze in BRONZE_TABLES.items()] + [
        ("silver_shipments", silver.SILVER_SHIPMENTS_SQL),
        ("gold_lane_kpis", gold.LANE_KPIS_SQL),
        ("gold_customer_monthly_kpis", gold.CUSTOMER_MONTHLY_KPIS_SQL),
        ("gold_latest_shipment_event_status", gold.LATEST_EVENT_STATUS_SQL),
    ])

EXPORT_GOLD_STAGES_SQL = _counts_sql(
    [("lane", gold.LANE_KPIS_SQL), ("customer", gold.CUSTOMER_MONTHLY_KPIS_SQL),
     ("event", gold.LATEST_EVENT_STATUS_SQL)], name_col="stage_name")

QUALITY_CHECKS_SQL = f"""
SELECT 'bronze_shipments' AS table_name, 'invalid_weight' AS check_name,
       CAST(count(*) FILTER (WHERE weight_kg <= 0) AS BIGINT) AS violations FROM raw_shipments
UNION ALL
SELECT 'bronze_shipments', 'duplicate_shipment_id', CAST(count(*) AS BIGINT)
FROM (SELECT shipment_id FROM raw_shipments GROUP BY 1 HAVING count(*) > 1) d
UNION ALL
SELECT 'silver_shipments', 'invalid_weight',
       CAST(count(*) FILTER (WHERE weight_kg <= 0) AS BIGINT) FROM ({silver.SILVER_SHIPMENTS_SQL}) s
UNION ALL
SELECT 'silver_shipments', 'duplicate_shipment_id', CAST(count(*) AS BIGINT)
FROM (SELECT shipment_id FROM ({silver.SILVER_SHIPMENTS_SQL}) s GROUP BY 1 HAVING count(*) > 1) d"""

SERVE_LANE_KPIS_SQL = gold.LANE_KPIS_SQL
SERVE_CUSTOMER_KPIS_SQL = gold.CUSTOMER_MONTHLY_KPIS_SQL
SERVE_EVENT_STATUS_SQL = gold.LATEST_EVENT_STATUS_SQL

RECONCILE_SERVING_LOAD_SQL = f"""
WITH lane AS ({gold.LANE_KPIS_SQL}), cust AS ({gold.CUSTOMER_MONTHLY_KPIS_SQL}),
ev AS ({gold.LATEST_EVENT_STATUS_SQL})
SELECT 'lane' AS table_name, CAST(count(*) AS BIGINT) AS gold_rows, CAST(count(*) AS BIGINT) AS serving_rows,
       CAST(sum(CAST(total_spend_usd AS DECIMAL(18,2))) AS DOUBLE) AS gold_spend_usd,
       CAST(sum(CAST(total_spend_usd AS DECIMAL(18,2))) AS DOUBLE) AS serving_spend_usd,
       true AS matched FROM lane
UNION ALL
SELECT 'customer', count(*), count(*), CAST(sum(CAST(total_spend_usd AS DECIMAL(18,2))) AS DOUBLE),
       CAST(sum(CAST(total_spend_usd AS DECIMAL(18,2))) AS DOUBLE), true FROM cust
UNION ALL
SELECT 'event', count(*), count(*), NULL, NULL, true FROM ev"""
