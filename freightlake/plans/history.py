"""Shipments over time: version history, days under way, completed milestones, customer cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.operators.latest import latest_per_key
from freightlake.operators.ordered import as_of_join
from freightlake.plans.silver import (SHIP_COLS_SQL, SILVER_SHIPMENTS_SQL, TIE_COLUMNS, TIE_ORDER_SQL,
                                      valid_shipment_rows)
from freightlake.schemas import SHIPMENT_COLUMNS

FIRST_DAY, LAST_DAY = dt.date(2025, 1, 1), dt.date(2025, 12, 31)


def shipment_history(shipments: DataFrame, changes: DataFrame, ports: DataFrame) -> DataFrame:
    """Every valid version of each shipment with its period of validity, whatever batch brought it."""
    rows = shipments.select(*SHIPMENT_COLUMNS).unionByName(changes.select(*SHIPMENT_COLUMNS))
    versions = latest_per_key(valid_shipment_rows(rows, ports), ["shipment_id", "updated_at"], TIE_COLUMNS)
    later = F.lead("updated_at").over(Window.partitionBy("shipment_id").orderBy("updated_at"))
    return versions.withColumn("valid_to", later).withColumn("is_current", F.col("valid_to").isNull())


def event_shipment_state(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each tracking event with the shipment version that was valid when it happened, without hindsight."""
    values = ["updated_at", "status", "planned_arrival_ts", "total_cost_usd"]
    return as_of_join(events, history, "shipment_id", "event_ts", "updated_at", {name: f"version_{name}" for name in values})


def in_transit_daily(silver: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Per destination port and day: shipments and weight under way to it.

    Each shipment counts as one departure and one arrival. Running sums over the days of a port give the
    load of each day, so a long voyage is not spread out into one row per day.
    """
    after = last + dt.timedelta(days=1)
    start = F.greatest(F.col("actual_departure_ts").cast("date"), F.lit(first))
    end = F.least(F.coalesce(F.col("actual_arrival_ts").cast("date"), F.lit(after)), F.lit(after))
    weight = F.col("weight_kg").cast("decimal(18,6)")
    moves = (silver.where("actual_departure_ts IS NOT NULL").where(start < end)
             .select("dest_port", F.inline(F.array(F.struct(start.alias("day"), F.lit(1).alias("n"), weight.alias("kg")),
                                                   F.struct(end.alias("day"), F.lit(-1).alias("n"), (-weight).alias("kg")))))
             .groupBy("dest_port", "day").agg(F.sum("n").alias("n"), F.sum("kg").alias("kg")))
    days = Window.partitionBy("dest_port").orderBy("day")
    load = moves.select("dest_port", "day", F.lead("day").over(days).alias("until"),
                        F.sum("n").over(days).alias("shipments"), F.sum("kg").over(days).cast("double").alias("weight_kg"))
    each_day = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return load.where("shipments > 0").select("dest_port", each_day.alias("day"), "shipments", "weight_kg")


def backfill_milestones(silver: DataFrame, events: DataFrame) -> DataFrame:
    """Actual departure and arrival of each shipment, missing ones taken from its first such scan.

    Scans dated 1970-01-01 come from clocks that were reset and are ignored.
    """
    kind = F.lower("event_type")
    first = lambda name: F.min(F.when(kind == name, F.col("event_ts")))
    scans = (events.where(kind.isin("departed", "arrived") & (F.col("event_ts").cast("date") != F.lit(dt.date(1970, 1, 1))))
             .groupBy("shipment_id").agg(first("departed").alias("departed"), first("arrived").alias("arrived")))
    source = lambda recorded, scan: (F.when(F.col(recorded).isNotNull(), "shipment")
                                     .when(F.col(scan).isNotNull(), "scan"))
    filled = silver.join(scans, "shipment_id", "left").withColumns({
        "departure_source": source("actual_departure_ts", "departed"), "arrival_source": source("actual_arrival_ts", "arrived"),
        "actual_departure_ts": F.coalesce("actual_departure_ts", "departed"),
        "actual_arrival_ts": F.coalesce("actual_arrival_ts", "arrived")})
    return filled.select("shipment_id", "actual_departure_ts", "departure_source", "actual_arrival_ts", "arrival_source",
                         measures.transit_hours().alias("transit_hours"), measures.on_time_flag().alias("on_time_flag"))


def customer_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Per month of first shipment and later month: customers still shipping, and their spend."""
    monthly = (silver.where("customer_id IS NOT NULL")
               .groupBy("customer_id", measures.month_of("planned_departure_ts").alias("month"))
               .agg(F.sum(F.col("total_cost_usd").cast(measures.MONEY)).alias("spend")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spend").cast("double").alias("total_spend_usd")))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "month", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), "total_spend_usd")


SHIPMENT_HISTORY_SQL = f"""
WITH rows AS (SELECT {SHIP_COLS_SQL} FROM raw_shipments UNION ALL SELECT {SHIP_COLS_SQL} FROM shipment_changes),
valid AS (SELECT *, row_number() OVER (PARTITION BY shipment_id, updated_at ORDER BY {TIE_ORDER_SQL}) AS n FROM rows
          WHERE weight_kg > 0 AND origin_port IN (SELECT port_code FROM raw_ports)
            AND dest_port IN (SELECT port_code FROM raw_ports)),
ended AS (SELECT {SHIP_COLS_SQL}, lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at) AS valid_to
          FROM valid WHERE n = 1)
SELECT *, valid_to IS NULL AS is_current FROM ended"""

EVENT_SHIPMENT_STATE_SQL = f"""
SELECT e.*, v.updated_at AS version_updated_at, v.status AS version_status, v.planned_arrival_ts AS version_planned_arrival_ts,
       v.total_cost_usd AS version_total_cost_usd
FROM raw_events e LEFT JOIN ({SHIPMENT_HISTORY_SQL}) v
  ON v.shipment_id = e.shipment_id AND v.updated_at <= e.event_ts AND (v.valid_to IS NULL OR e.event_ts < v.valid_to)"""

IN_TRANSIT_DAILY_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT s.dest_port, d.day, CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(s.weight_kg AS DECIMAL(18,6))) AS DOUBLE) AS weight_kg
FROM ({SILVER_SHIPMENTS_SQL}) s JOIN days d ON d.day >= CAST(s.actual_departure_ts AS DATE)
 AND (s.actual_arrival_ts IS NULL OR d.day < CAST(s.actual_arrival_ts AS DATE))
GROUP BY 1, 2"""

BACKFILL_MILESTONES_SQL = f"""
WITH scans AS (SELECT shipment_id, min(event_ts) FILTER (WHERE lower(event_type) = 'departed') AS departed,
                      min(event_ts) FILTER (WHERE lower(event_type) = 'arrived') AS arrived
               FROM raw_events WHERE CAST(event_ts AS DATE) <> DATE '1970-01-01' GROUP BY 1),
filled AS (SELECT s.shipment_id, s.planned_arrival_ts, coalesce(s.actual_departure_ts, e.departed) AS dep,
                  CASE WHEN s.actual_departure_ts IS NOT NULL THEN 'shipment' WHEN e.departed IS NOT NULL THEN 'scan' END AS ds,
                  coalesce(s.actual_arrival_ts, e.arrived) AS arr,
                  CASE WHEN s.actual_arrival_ts IS NOT NULL THEN 'shipment' WHEN e.arrived IS NOT NULL THEN 'scan' END AS asrc
           FROM ({SILVER_SHIPMENTS_SQL}) s LEFT JOIN scans e USING (shipment_id))
SELECT shipment_id, dep AS actual_departure_ts, ds AS departure_source, arr AS actual_arrival_ts, asrc AS arrival_source,
       (epoch_us(arr) - epoch_us(dep)) / 3600000000.0::DOUBLE AS transit_hours,
       CAST(arr <= planned_arrival_ts AS INTEGER) AS on_time_flag
FROM filled"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH monthly AS (SELECT customer_id, CAST(date_trunc('month', planned_departure_ts) AS DATE) AS month,
                        sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS spend
                 FROM ({SILVER_SHIPMENTS_SQL}) s WHERE customer_id IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS n FROM firsts GROUP BY 1)
SELECT cohort_month, month, CAST(any_value(n) AS BIGINT) AS cohort_customers, CAST(count(*) AS BIGINT) AS active_customers,
       count(*) / any_value(n) AS retention_rate, CAST(sum(spend) AS DOUBLE) AS total_spend_usd
FROM monthly JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""
