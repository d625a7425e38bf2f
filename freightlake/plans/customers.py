"""Customer reports: segments, lifetime, top spenders, month-over-month, unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.plans.enrich import enriched_sql
from freightlake.operators.references import lookup
from freightlake.plans.gold import CUSTOMER_MONTHLY_KPIS_SQL, customer_month_totals
from freightlake.plans.silver import SILVER_SHIPMENTS_SQL


def _attributes(df: DataFrame, customers: DataFrame, columns) -> DataFrame:
    return lookup(df, "customer_id", customers, "customer_id", columns)


def customer_segment_monthly(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment, industry and month: active customers, shipments, spend and rates.

    Built from per-customer monthly totals, so each customer counts once per month and
    the distinct-customer count is a plain count.
    """
    totals = _attributes(customer_month_totals(silver), customers, ["segment", "industry"])
    return (totals.groupBy("segment", "industry", "month")
                  .agg(F.count("customer_id").alias("customers"),
                       F.sum("shipments").alias("shipments"),
                       F.sum("spend").cast("double").alias("total_spend_usd"),
                       F.try_divide(F.sum("on_time").cast("double"), F.sum("arrived").cast("double"))
                        .alias("on_time_rate"),
                       F.try_divide(F.sum("delivered").cast("double"), F.sum("shipments").cast("double"))
                        .alias("delivered_rate")))


def customer_lifetime_summary(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: first, last and number of active months, shipments, spend, on-time rate."""
    lifetime = (customer_month_totals(silver).groupBy("customer_id")
                .agg(F.min("month").alias("first_month"),
                     F.max("month").alias("last_month"),
                     F.count(F.lit(1)).alias("active_months"),
                     F.sum("shipments").alias("shipments"),
                     F.sum("spend").cast("double").alias("total_spend_usd"),
                     F.try_divide(F.sum("on_time").cast("double"), F.sum("arrived").cast("double"))
                      .alias("on_time_rate")))
    named = _attributes(lifetime, customers, ["customer_name"])
    return named.select("customer_id", "customer_name", "first_month", "last_month",
                        "active_months", "shipments", "total_spend_usd", "on_time_rate")


def top_customers_by_spend(silver: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the greatest total spend, ranked; ties by customer_id.

    Totals are aggregated first and ranked with a per-partition top-n; attributes are
    looked up for the ``n`` winners only.
    """
    totals = (silver.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("shipments"),
                         measures.money_sum("total_cost_usd").alias("total_spend_usd")))
    order = [F.col("total_spend_usd").desc_nulls_last(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(n)
    ranked = top.withColumn("spend_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    named = _attributes(ranked, customers, ["customer_name", "segment", "industry"])
    return named.select("spend_rank", "customer_id", "customer_name", "segment", "industry",
                        "shipments", "total_spend_usd")


def customer_spend_month_over_month(silver: DataFrame) -> DataFrame:
    """Per customer and month: spend, the previous calendar month's spend, and the change.

    The previous month is looked up by date, not by the previous row with data, as an
    equi-join on (customer_id, month) of the monthly totals against themselves shifted by
    one month; both sides have one row per key.
    """
    spend = (customer_month_totals(silver).filter(F.col("customer_id").isNotNull())
             .select("customer_id", "month", F.col("spend").cast("double").alias("total_spend_usd")))
    prev = spend.select(F.col("customer_id").alias("__cid"),
                        F.add_months("month", 1).alias("__next_month"),
                        F.col("total_spend_usd").alias("prev_month_spend_usd"))
    joined = spend.join(prev, (spend["customer_id"] == prev["__cid"]) &
                        (spend["month"] == prev["__next_month"]), "left")
    return joined.select("customer_id", "month", "total_spend_usd", "prev_month_spend_usd",
                         (F.col("total_spend_usd") - F.col("prev_month_spend_usd"))
                         .alias("spend_change_usd"))


def unknown_customer_shipments(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver shipments under customer codes missing from the customer table, per code.

    Shipments are totalled per code first; the anti join then compares one row per code
    with the distinct known codes.
    """
    totals = (silver.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("shipments"),
                         measures.money_sum("total_cost_usd").alias("total_spend_usd"),
                         F.min("planned_departure_ts").alias("first_departure_ts")))
    known = customers.select(F.col("customer_id").alias("__cid")).distinct()
    return totals.join(known, totals["customer_id"] == known["__cid"], "left_anti")


_ENRICHED = enriched_sql()

CUSTOMER_SEGMENT_MONTHLY_SQL = f"""
SELECT segment, industry, CAST(date_trunc('month', shipment_date) AS DATE) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd,
       avg(on_time_flag) AS on_time_rate, avg(delivered_flag) AS delivered_rate
FROM ({_ENRICHED}) e GROUP BY 1, 2, 3"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT customer_id, max(customer_name) AS customer_name,
       min(CAST(date_trunc('month', shipment_date) AS DATE)) AS first_month,
       max(CAST(date_trunc('month', shipment_date) AS DATE)) AS last_month,
       CAST(count(DISTINCT date_trunc('month', shipment_date)) AS BIGINT) AS active_months,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd,
       avg(on_time_flag) AS on_time_rate
FROM ({_ENRICHED}) e GROUP BY 1"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH t AS (
  SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment,
         max(industry) AS industry, CAST(count(*) AS BIGINT) AS shipments,
         CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd
  FROM ({_ENRICHED}) e WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_spend_usd DESC, customer_id) AS INTEGER) AS spend_rank,
       customer_id, customer_name, segment, industry, shipments, total_spend_usd
FROM t ORDER BY total_spend_usd DESC, customer_id LIMIT 20"""

CUSTOMER_SPEND_MONTH_OVER_MONTH_SQL = f"""
WITH k AS (
  SELECT customer_id, month, sum(total_spend_usd) AS total_spend_usd
  FROM ({CUSTOMER_MONTHLY_KPIS_SQL}) c WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.customer_id, a.month, a.total_spend_usd, b.total_spend_usd AS prev_month_spend_usd,
       a.total_spend_usd - b.total_spend_usd AS spend_change_usd
FROM k a LEFT JOIN k b
  ON a.customer_id = b.customer_id AND CAST(b.month + INTERVAL 1 MONTH AS DATE) = a.month"""

UNKNOWN_CUSTOMER_SHIPMENTS_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd,
       min(planned_departure_ts) AS first_departure_ts
FROM ({SILVER_SHIPMENTS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id)
GROUP BY 1"""
