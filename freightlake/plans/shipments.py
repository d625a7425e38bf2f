"""Shipment reports over raw versions and silver rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions import measures, rating
from freightlake.operators.preview import preview
from freightlake.operators.references import reference_flag, require_reference
from freightlake.plans.enrich import enriched_sql
from freightlake.plans.gold import LATEST_EVENT_STATUS_SQL
from freightlake.plans.silver import (SHIP_COLS_SQL, SILVER_SHIPMENTS_SQL, TIE_ORDER_SQL,
                                      newest_versions)
from freightlake.schemas import SHIPMENT_COLUMNS

OVERDUE_AS_OF = dt.datetime(2025, 12, 1)


def on_time_by_container_service(enriched: DataFrame) -> DataFrame:
    """Per container type and service level: shipments, arrivals, punctuality, delivery, transit."""
    return (enriched.withColumn("__transit_us", measures.transit_micros())
                    .groupBy("container_type", "service_level")
                    .agg(F.count(F.lit(1)).alias("shipments"),
                         F.count("on_time_flag").alias("arrived"),
                         measures.rate("on_time_flag").alias("on_time_rate"),
                         measures.rate("delivered_flag").alias("delivered_rate"),
                         measures.mean_hours("__transit_us").alias("avg_transit_hours")))


def port_throughput_daily(silver: DataFrame) -> DataFrame:
    """Per port and day: actual departures from it and actual arrivals at it."""
    departures = (silver.filter(F.col("actual_departure_ts").isNotNull())
                        .select(F.col("origin_port").alias("port_code"),
                                F.col("actual_departure_ts").cast("date").alias("day"),
                                F.lit(1).alias("__dep"), F.lit(0).alias("__arr")))
    arrivals = (silver.filter(F.col("actual_arrival_ts").isNotNull())
                      .select(F.col("dest_port").alias("port_code"),
                              F.col("actual_arrival_ts").cast("date").alias("day"),
                              F.lit(0).alias("__dep"), F.lit(1).alias("__arr")))
    return (departures.unionByName(arrivals)
                      .groupBy("port_code", "day")
                      .agg(F.sum("__dep").cast("bigint").alias("departures"),
                           F.sum("__arr").cast("bigint").alias("arrivals")))


def status_distribution_monthly(silver: DataFrame) -> DataFrame:
    """Silver shipments per month of planned departure and status, with the month's share."""
    counts = (silver.groupBy(measures.month_of("planned_departure_ts").alias("month"), "status")
                    .agg(F.count(F.lit(1)).alias("shipments")))
    month_total = F.sum("shipments").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("shipments") / month_total)


def overdue_shipments(silver: DataFrame, as_of: dt.datetime = OVERDUE_AS_OF) -> DataFrame:
    """Open shipments past their planned arrival with no arrival recorded, as of ``as_of``."""
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return (silver.filter(~F.col("status").eqNullSafe("Cancelled") &
                          (F.col("planned_arrival_ts") < cutoff) &
                          F.col("actual_arrival_ts").isNull())
                  .select("shipment_id", "customer_id", "origin_port", "dest_port", "status",
                          "planned_arrival_ts",
                          measures.hours_between(F.col("planned_arrival_ts"), cutoff)
                          .alias("hours_overdue")))


def shipment_version_history(shipments: DataFrame) -> DataFrame:
    """Per shipment with several raw rows: rows, distinct versions, first/last version, statuses."""
    return (shipments.groupBy("shipment_id")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.countDistinct("updated_at").alias("versions"),
                          F.min("updated_at").alias("first_updated_at"),
                          F.max("updated_at").alias("last_updated_at"),
                          F.countDistinct("status").alias("statuses"))
                     .filter(F.col("rows") >= 2))


def status_transitions(shipments: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive distinct (updated_at, status) versions.

    Versions are ordered by updated_at, then status by code point; a shipment with a single version
    contributes nothing. A shipment has only a few versions, so a window per shipment is small.
    """
    versions = shipments.select("shipment_id", "updated_at", "status").distinct()
    in_order = Window.partitionBy("shipment_id").orderBy("updated_at", "status")
    return (versions.where("shipment_id IS NOT NULL")
                    .select(F.lag("status").over(in_order).alias("from_status"), F.col("status").alias("to_status"),
                            F.row_number().over(in_order).alias("__number"))
                    .where("__number > 1").groupBy("from_status", "to_status")
                    .agg(F.count(F.lit(1)).alias("transitions")))


def unknown_port_report(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Raw rows with an origin or destination that is not a known port, per role and code."""
    flagged = reference_flag(shipments, "origin_port", ports, "port_code", "__origin_ok")
    flagged = reference_flag(flagged, "dest_port", ports, "port_code", "__dest_ok")
    origin = flagged.filter(~F.col("__origin_ok")).select(
        F.lit("origin").alias("role"), F.col("origin_port").alias("port_code"), "shipment_id")
    dest = flagged.filter(~F.col("__dest_ok")).select(
        F.lit("dest").alias("role"), F.col("dest_port").alias("port_code"), "shipment_id")
    return (origin.unionByName(dest).groupBy("role", "port_code")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.countDistinct("shipment_id").alias("shipments")))


def latest_shipment_versions(shipments: DataFrame) -> DataFrame:
    """Newest raw row per shipment, without any validation."""
    return newest_versions(shipments.select(*SHIPMENT_COLUMNS))


def known_port_shipments(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Raw rows whose origin and destination are both known ports; repeats kept."""
    origin_ok = require_reference(shipments.select(*SHIPMENT_COLUMNS), "origin_port", ports, "port_code")
    return require_reference(origin_ok, "dest_port", ports, "port_code")


def freight_rating_check(silver: DataFrame) -> DataFrame:
    """Silver shipments whose recorded base or total disagrees with the rate card, in cents."""
    rated = silver.withColumns({
        "__exp_base": rating.expected_base_cents(),
        "__exp_total": rating.expected_total_cents(),
        "__base": rating.cents("base_cost_usd"),
        "__total": rating.cents("total_cost_usd"),
    })
    base_bad = ~F.col("__base").eqNullSafe(F.col("__exp_base"))
    total_bad = ~F.col("__total").eqNullSafe(F.col("__exp_total"))
    issue = (F.when(base_bad & total_bad, "both").when(base_bad, "base")
              .when(total_bad, "total"))
    return (rated.withColumn("issue", issue).filter(F.col("issue").isNotNull())
                 .select("shipment_id",
                         (F.col("__exp_base") / 100).cast("double").alias("expected_base_cost_usd"),
                         "base_cost_usd",
                         (F.col("__exp_total") / 100).cast("double").alias("expected_total_cost_usd"),
                         "total_cost_usd", "issue"))


def preview_rows(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` silver shipments by shipment code (a top-n, not a full sort)."""
    return preview(silver, n, ["shipment_id"])


def shipments_without_events(silver: DataFrame, events: DataFrame) -> DataFrame:
    """Silver shipments with no tracking event at all.

    The event side is cut to its distinct shipment ids first (a map-side combined
    aggregate), so a shipment with a huge number of scans cannot skew the anti join.
    """
    seen = events.select(F.col("shipment_id").alias("__sid")).distinct()
    return (silver.join(seen, silver["shipment_id"] == seen["__sid"], "left_anti")
                  .select("shipment_id", "status", "planned_departure_ts"))


def status_vs_latest_event(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver shipments counted by status and by the type of their newest event."""
    types = latest.select(F.col("shipment_id").alias("__sid"), "latest_event_type")
    joined = silver.join(types, silver["shipment_id"] == types["__sid"], "left")
    return (joined.groupBy("status", "latest_event_type")
                  .agg(F.count(F.lit(1)).alias("shipments")))


_ENRICHED = enriched_sql()
_SILVER = SILVER_SHIPMENTS_SQL

ON_TIME_BY_CONTAINER_SERVICE_SQL = f"""
SELECT container_type, service_level, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(on_time_flag) AS BIGINT) AS arrived,
       avg(on_time_flag) AS on_time_rate, avg(delivered_flag) AS delivered_rate,
       CAST(sum(transit_us) AS DOUBLE) / count(transit_us) / 3600000000.0::DOUBLE AS avg_transit_hours
FROM ({_ENRICHED}) e GROUP BY 1, 2"""

PORT_THROUGHPUT_DAILY_SQL = f"""
WITH s AS ({_SILVER}), moves AS (
  SELECT origin_port AS port_code, CAST(actual_departure_ts AS DATE) AS day, 1 AS dep, 0 AS arr
  FROM s WHERE actual_departure_ts IS NOT NULL
  UNION ALL
  SELECT dest_port, CAST(actual_arrival_ts AS DATE), 0, 1
  FROM s WHERE actual_arrival_ts IS NOT NULL
)
SELECT port_code, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM moves GROUP BY 1, 2"""

STATUS_DISTRIBUTION_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', planned_departure_ts) AS DATE) AS month, status,
       CAST(count(*) AS BIGINT) AS shipments,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', planned_departure_ts) AS DATE))
         AS share
FROM ({_SILVER}) s GROUP BY 1, 2"""

OVERDUE_SHIPMENTS_SQL = f"""
SELECT shipment_id, customer_id, origin_port, dest_port, status, planned_arrival_ts,
       (epoch_us(TIMESTAMP '2025-12-01 00:00:00') - epoch_us(planned_arrival_ts))
         / 3600000000.0::DOUBLE AS hours_overdue
FROM ({_SILVER}) s
WHERE status IS DISTINCT FROM 'Cancelled' AND planned_arrival_ts < TIMESTAMP '2025-12-01 00:00:00'
  AND actual_arrival_ts IS NULL"""

SHIPMENT_VERSION_HISTORY_SQL = """
SELECT shipment_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS versions,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       CAST(count(DISTINCT status) AS BIGINT) AS statuses
FROM raw_shipments GROUP BY 1 HAVING count(*) >= 2"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT shipment_id, updated_at, status FROM raw_shipments),
p AS (
  SELECT lag(status) OVER (PARTITION BY shipment_id ORDER BY updated_at, status) AS from_status,
         status AS to_status,
         row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at, status) AS rn
  FROM v
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions
FROM p WHERE rn > 1 GROUP BY 1, 2"""

UNKNOWN_PORT_REPORT_SQL = """
WITH codes AS (SELECT DISTINCT port_code FROM raw_ports WHERE port_code IS NOT NULL),
u AS (
  SELECT 'origin' AS role, origin_port AS port_code, shipment_id FROM raw_shipments
  WHERE origin_port IS NULL OR origin_port NOT IN (SELECT port_code FROM codes)
  UNION ALL
  SELECT 'dest', dest_port, shipment_id FROM raw_shipments
  WHERE dest_port IS NULL OR dest_port NOT IN (SELECT port_code FROM codes)
)
SELECT role, port_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments
FROM u GROUP BY 1, 2"""

LATEST_SHIPMENT_VERSIONS_SQL = f"""
SELECT {SHIP_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id
                               ORDER BY updated_at DESC, {TIE_ORDER_SQL}) AS rn
  FROM raw_shipments
) r WHERE rn = 1"""

KNOWN_PORT_SHIPMENTS_SQL = f"""
SELECT {SHIP_COLS_SQL} FROM raw_shipments
WHERE origin_port IN (SELECT port_code FROM raw_ports)
  AND dest_port IN (SELECT port_code FROM raw_ports)"""

FREIGHT_RATING_CHECK_SQL = f"""
WITH r AS (
  SELECT shipment_id, base_cost_usd, total_cost_usd,
         round(CAST(distance_km AS DECIMAL(18,0))
               * CASE WHEN container_type = '20GP' THEN 0.55 ELSE 0.75 END
               * CASE WHEN service_level = 'Express' THEN 1.2 ELSE 1.0 END * 100) AS exp_base,
         round(CAST(base_cost_usd AS DECIMAL(20,4)) * 100) + round(CAST(fuel_surcharge_usd AS DECIMAL(20,4)) * 100)
           AS exp_total,
         round(CAST(base_cost_usd AS DECIMAL(20,4)) * 100) AS base_c,
         round(CAST(total_cost_usd AS DECIMAL(20,4)) * 100) AS total_c
  FROM ({_SILVER}) s
)
SELECT shipment_id, CAST(exp_base / 100 AS DOUBLE) AS expected_base_cost_usd, base_cost_usd,
       CAST(exp_total / 100 AS DOUBLE) AS expected_total_cost_usd, total_cost_usd,
       CASE WHEN base_c <> exp_base AND total_c <> exp_total THEN 'both'
            WHEN base_c <> exp_base THEN 'base' ELSE 'total' END AS issue
FROM r WHERE base_c <> exp_base OR total_c <> exp_total"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({_SILVER}) s ORDER BY shipment_id LIMIT 5"""

SHIPMENTS_WITHOUT_EVENTS_SQL = f"""
SELECT shipment_id, status, planned_departure_ts FROM ({_SILVER}) s
WHERE NOT EXISTS (SELECT 1 FROM raw_events e WHERE e.shipment_id = s.shipment_id)"""

STATUS_VS_LATEST_EVENT_SQL = f"""
SELECT s.status, l.latest_event_type, CAST(count(*) AS BIGINT) AS shipments
FROM ({_SILVER}) s LEFT JOIN ({LATEST_EVENT_STATUS_SQL}) l ON l.shipment_id = s.shipment_id
GROUP BY 1, 2"""
