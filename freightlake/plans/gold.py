"""Gold layer: lane KPIs, customer monthly KPIs and the latest event per shipment.

All three are full recomputations as one grouped aggregate each, with partial (map-side)
aggregation before the shuffle, so hot lanes, customers and shipments never gather
their rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.operators.latest import latest_per_key
from freightlake.operators.references import lookup
from freightlake.plans.enrich import enriched_sql

LANE_KEYS = ["origin_port", "origin_region", "dest_port", "dest_region", "service_level"]
CUSTOMER_MONTH_KEYS = ["customer_id", "customer_name", "segment", "industry", "month"]


def lane_kpis(enriched: DataFrame) -> DataFrame:
    """Per directed lane and service level: shipments, mean transit, on-time rate, spend."""
    return (enriched.withColumn("__transit_us", measures.transit_micros())
                    .groupBy(*LANE_KEYS)
                    .agg(F.count(F.lit(1)).alias("shipments"),
                         measures.mean_hours("__transit_us").alias("avg_transit_hours"),
                         measures.rate("on_time_flag").alias("on_time_rate"),
                         measures.money_sum("shipment_cost_usd").alias("total_spend_usd")))


def changed_lane_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lanes whose KPIs were added, changed or removed between two states of the lane table.

    Spend is compared to the cent and means to 1e-6. Removed lanes keep their regions and have no KPIs.
    """
    keys, kpis = ["origin_port", "dest_port", "service_level"], ["shipments", "avg_transit_hours", "on_time_rate", "total_spend_usd"]
    row = F.struct("origin_region", "dest_region", *kpis)
    sides = before.select(*keys, row.alias("old"), F.lit(None).cast(before.select(row).schema[0].dataType).alias("new")).union(
        after.select(*keys, F.lit(None).cast(after.select(row).schema[0].dataType), row))
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def rounded(side: str):
        return F.struct(F.col(f"{side}.shipments"), F.round(f"{side}.total_spend_usd", 2))

    def moved(column: str) -> Column:
        old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
        return ~old.isNull().eqNullSafe(new.isNull()) | F.coalesce(F.abs(old - new) > 1e-6, F.lit(False))

    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
               .when(~rounded("old").eqNullSafe(rounded("new")) | moved("avg_transit_hours") | moved("on_time_rate"), "changed"))
    region = lambda name: F.when(F.col("new").isNull(), F.col(f"old.{name}")).otherwise(F.col(f"new.{name}")).alias(name)
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "origin_port", region("origin_region"), "dest_port", region("dest_region"), "service_level", "change",
        *[F.col(f"new.{kpi}").alias(kpi) for kpi in kpis])


def customer_month_totals(silver: DataFrame) -> DataFrame:
    """Additive totals per (customer_id, month of planned departure), straight from silver.

    Customer attributes are a function of customer_id, so every customer report can
    aggregate first and attach attributes afterwards: the join then sees one row per
    customer and month, and a key account that books a large share of all shipments is
    reduced map-side before any shuffle instead of skewing a row-level join.
    """
    return (silver.groupBy("customer_id", measures.month_of("planned_departure_ts").alias("month"))
                  .agg(F.count(F.lit(1)).alias("shipments"),
                       F.sum(F.col("total_cost_usd").cast(measures.MONEY)).alias("spend"),
                       F.count("total_cost_usd").alias("priced"),
                       F.sum(measures.on_time_flag()).alias("on_time"),
                       F.count(measures.on_time_flag()).alias("arrived"),
                       F.sum(measures.delivered_flag()).alias("delivered")))


def customer_monthly_kpis(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer and month of planned departure: shipments, spend and rates.

    Unknown customers keep their rows with NULL attributes; a NULL customer_id is a group.
    """
    totals = lookup(customer_month_totals(silver), "customer_id", customers, "customer_id",
                    ["customer_name", "segment", "industry"])
    return totals.select(
        *CUSTOMER_MONTH_KEYS, "shipments",
        F.col("spend").cast("double").alias("total_spend_usd"),
        F.try_divide(F.col("spend").cast("double"), F.col("priced").cast("double"))
         .alias("avg_shipment_cost_usd"),
        F.try_divide(F.col("on_time").cast("double"), F.col("arrived").cast("double"))
         .alias("on_time_rate"),
        F.try_divide(F.col("delivered").cast("double"), F.col("shipments").cast("double"))
         .alias("delivered_rate"))


def latest_event_status(events: DataFrame) -> DataFrame:
    """Per shipment, the newest event by event_ts; every field from that same row.

    Ties go to the greatest event_type, then port, then notes (NULL lowest), so repeats
    and re-sent copies cannot change the result.
    """
    newest = latest_per_key(
        events.select("shipment_id", "event_ts", "event_type", "event_location_port", "event_notes"),
        ["shipment_id"], ["event_ts"], ["event_type", "event_location_port", "event_notes"])
    return newest.select(
        "shipment_id",
        F.col("event_ts").alias("latest_event_ts"),
        F.col("event_type").alias("latest_event_type"),
        F.col("event_location_port").alias("latest_event_location_port"),
        F.col("event_notes").alias("latest_event_notes"))


def lane_kpis_sql(enriched: str | None = None) -> str:
    """SQL for lane KPIs over the enrichment query ``enriched``."""
    source = enriched or enriched_sql()
    return f"""
SELECT origin_port, origin_region, dest_port, dest_region, service_level,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(transit_us) AS DOUBLE) / count(transit_us) / 3600000000.0::DOUBLE
         AS avg_transit_hours,
       avg(on_time_flag) AS on_time_rate,
       CAST(sum(CAST(shipment_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd
FROM ({source}) e
GROUP BY origin_port, origin_region, dest_port, dest_region, service_level"""


def customer_monthly_kpis_sql(enriched: str | None = None) -> str:
    """SQL for customer monthly KPIs over the enrichment query ``enriched``."""
    source = enriched or enriched_sql()
    return f"""
SELECT customer_id, customer_name, segment, industry,
       CAST(date_trunc('month', shipment_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(shipment_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd,
       CAST(sum(CAST(shipment_cost_usd AS DECIMAL(18,2))) AS DOUBLE) / count(shipment_cost_usd)
         AS avg_shipment_cost_usd,
       avg(on_time_flag) AS on_time_rate,
       avg(delivered_flag) AS delivered_rate
FROM ({source}) e
GROUP BY customer_id, customer_name, segment, industry, CAST(date_trunc('month', shipment_date) AS DATE)"""


LANE_KPIS_SQL = lane_kpis_sql()
CUSTOMER_MONTHLY_KPIS_SQL = customer_monthly_kpis_sql()

LATEST_EVENT_STATUS_SQL = """
SELECT shipment_id, event_ts AS latest_event_ts, event_type AS latest_event_type,
       event_location_port AS latest_event_location_port, event_notes AS latest_event_notes
FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id
                               ORDER BY event_ts DESC, event_type DESC NULLS LAST,
                                        event_location_port DESC NULLS LAST,
                                        event_notes DESC NULLS LAST) AS rn
  FROM raw_events
) ranked WHERE rn = 1"""
