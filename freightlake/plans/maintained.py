"""KPIs kept current by what changed shipments add and take away.

Every KPI of a group follows from sums over its shipments. Sums can be added and subtracted, so a change
batch needs only the shipments that it replaces or brings: the old row leaves its group, the new one joins
its own. All sums are exact (whole numbers and cents), so the result equals a full recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.operators.latest import latest_per_key
from freightlake.operators.references import lookup
from freightlake.plans.gold import CUSTOMER_MONTH_KEYS, LANE_KEYS, customer_monthly_kpis_sql
from freightlake.plans.enrich import enriched_sql
from freightlake.plans.incremental import VALID_CHANGES_SQL, INCREMENTAL_UPSERT_SQL
from freightlake.plans.silver import SHIP_COLS_SQL, SILVER_SHIPMENTS_SQL, TIE_COLUMNS, TIE_ORDER_SQL, valid_shipment_rows
from freightlake.schemas import SHIPMENT_COLUMNS

GROUPS = {"lanes": ["origin_port", "dest_port", "service_level"], "customers": ["customer_id", "month"]}
KEYS = ["origin_port", "dest_port", "service_level", "customer_id", "month"]
SUMS = ["shipments", "spend", "priced", "on_time", "arrived", "delivered", "transit_us", "timed"]


def shares(shipments: DataFrame, *columns: str) -> DataFrame:
    """What each shipment adds to the sums of its groups, next to the given columns."""
    zero = lambda value: F.coalesce(value, F.lit(0))
    given = lambda value: value.isNotNull().cast("bigint")
    spend, on_time, transit = F.col("total_cost_usd").cast(measures.MONEY), measures.on_time_flag(), measures.transit_micros()
    sums = [F.lit(1).cast("bigint"), zero(spend), given(spend), zero(on_time).cast("bigint"), given(on_time),
            measures.delivered_flag().cast("bigint"), zero(transit), given(transit)]
    return shipments.withColumn("month", measures.month_of("planned_departure_ts")).select(
        *columns, *KEYS, *[value.alias(name) for name, value in zip(SUMS, sums)])


def summed(rows: DataFrame, name: str) -> DataFrame:
    """Sums per group of one KPI table, and the last batch that touched the group."""
    return rows.groupBy(*GROUPS[name]).agg(*[F.sum(column).cast("decimal(28,2)" if column == "spend" else "bigint").alias(column) for column in SUMS],
                                           F.max("batch_id").alias("updated_batch_id"))


def first_totals(silver: DataFrame) -> dict[str, DataFrame]:
    """The totals of both KPI tables before any change batch."""
    rows = shares(silver).withColumn("batch_id", F.lit(None).cast("bigint"))
    return {name: summed(rows, name) for name in GROUPS}


def shipment_moves(silver: DataFrame, changes: DataFrame, batch_ids: Sequence[int], ports: DataFrame) -> DataFrame:
    """What each of the batches adds to and takes from the sums: two rows per replaced shipment, one per new one.

    A shipment that several batches change leaves its group in one and joins another in the next. Of silver,
    only the changed shipments are used.
    """
    rows = valid_shipment_rows(changes.where(F.col("batch_id").isin(list(batch_ids))), ports).select(*SHIPMENT_COLUMNS, "batch_id")
    picked = shares(latest_per_key(rows, ["shipment_id", "batch_id"], ["updated_at"], TIE_COLUMNS), "shipment_id", "batch_id")
    before = shares(silver.join(picked.select("shipment_id").distinct(), "shipment_id", "left_semi"), "shipment_id")
    steps = picked.unionByName(before, allowMissingColumns=True).select("shipment_id", "batch_id", F.struct(*KEYS, *SUMS).alias("new"))
    by_batch = Window.partitionBy("shipment_id").orderBy("batch_id")  # the silver row has no batch and comes first
    old = F.lag("new").over(by_batch)
    left = F.struct(*[F.col("old")[name].alias(name) for name in KEYS], *[(-F.col("old")[name]).alias(name) for name in SUMS])
    moved = steps.withColumn("old", old).where("batch_id IS NOT NULL")
    return moved.select("batch_id", "new.*").unionByName(moved.where("old IS NOT NULL").select("batch_id", left.alias("left")).select("batch_id", "left.*"))


def updated_totals(totals: DataFrame, moves: DataFrame, name: str) -> DataFrame:
    """The totals after the moves; groups left without shipments vanish, untouched ones keep their values."""
    before = totals.withColumnRenamed("updated_batch_id", "batch_id")
    return summed(before.unionByName(moves.select(*before.columns)), name).where("shipments > 0")


def _mean(total: str, count: str):
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))


def _spend():
    return F.when(F.col("priced") > 0, F.col("spend")).cast("double")


def lane_kpis(totals: DataFrame, ports: DataFrame) -> DataFrame:
    """The lane KPIs that follow from the totals."""
    named = lookup(lookup(totals, "origin_port", ports, "port_code", {"region": "origin_region"}), "dest_port", ports, "port_code", {"region": "dest_region"})
    return named.select(*LANE_KEYS, "shipments", (_mean("transit_us", "timed") / measures.MICROS_PER_HOUR).alias("avg_transit_hours"),
                        _mean("on_time", "arrived").alias("on_time_rate"), _spend().alias("total_spend_usd"), "updated_batch_id")


def customer_monthly_kpis(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer monthly KPIs that follow from the totals."""
    named = lookup(totals, "customer_id", customers, "customer_id", ["customer_name", "segment", "industry"])
    return named.select(*CUSTOMER_MONTH_KEYS, "shipments", _spend().alias("total_spend_usd"), _mean("spend", "priced").alias("avg_shipment_cost_usd"),
                        _mean("on_time", "arrived").alias("on_time_rate"), _mean("delivered", "shipments").alias("delivered_rate"), "updated_batch_id")


MAINTAINED_CUSTOMER_KPIS_SQL = f"""
WITH versions AS (
  SELECT {SHIP_COLS_SQL}, NULL AS batch_id FROM ({SILVER_SHIPMENTS_SQL}) s
  UNION ALL
  SELECT {SHIP_COLS_SQL}, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id, batch_id ORDER BY updated_at DESC, {TIE_ORDER_SQL}) AS n FROM ({VALID_CHANGES_SQL}) v) r
  WHERE n = 1),
steps AS (SELECT shipment_id, batch_id, customer_id, CAST(date_trunc('month', planned_departure_ts) AS DATE) AS month,
                 lead(batch_id) OVER (PARTITION BY shipment_id ORDER BY batch_id NULLS FIRST) AS next_batch_id FROM versions),
touched AS (SELECT customer_id, month, max(greatest(coalesce(batch_id, next_batch_id), coalesce(next_batch_id, batch_id))) AS updated_batch_id
            FROM steps GROUP BY 1, 2)
SELECT k.*, t.updated_batch_id
FROM ({customer_monthly_kpis_sql(enriched_sql(INCREMENTAL_UPSERT_SQL))}) k
JOIN touched t ON t.customer_id IS NOT DISTINCT FROM k.customer_id AND t.month = k.month"""
