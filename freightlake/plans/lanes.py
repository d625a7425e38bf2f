"""Lane reports: rankings, roll-ups, unit costs, delays, percentiles, rolling volume, hops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.operators.graph import shortest_hops
from freightlake.operators.percentiles import nearest_rank
from freightlake.operators.references import lookup
from freightlake.plans.enrich import enriched_sql
from freightlake.plans.gold import LANE_KPIS_SQL
from freightlake.plans.silver import SILVER_SHIPMENTS_SQL

# Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def top_spend_lanes(lane_kpis: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lanes with the greatest spend, ranked; ties by origin, destination, service.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one small merge.
    """
    order = [F.col("total_spend_usd").desc_nulls_last(), F.col("origin_port").asc_nulls_first(),
             F.col("dest_port").asc_nulls_first(), F.col("service_level").asc_nulls_first()]
    top = lane_kpis.orderBy(*order).limit(n)
    ranked = top.withColumn("spend_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("spend_rank", *lane_kpis.columns)


def region_pair_kpis(enriched: DataFrame) -> DataFrame:
    """Lane KPIs rolled up to origin region, destination region and service level."""
    return (enriched.withColumn("__transit_us", measures.transit_micros())
                    .groupBy("origin_region", "dest_region", "service_level")
                    .agg(F.count(F.lit(1)).alias("shipments"),
                         measures.mean_hours("__transit_us").alias("avg_transit_hours"),
                         measures.rate("on_time_flag").alias("on_time_rate"),
                         measures.rate("delivered_flag").alias("delivered_rate"),
                         measures.money_sum("total_cost_usd").alias("total_spend_usd")))


def lane_kpi_rollup(enriched: DataFrame) -> DataFrame:
    """Shipments, spend and on-time rate per region pair, per origin region and in total.

    grouping_level is 2, 1 or 0 and tells a rolled-up NULL from a NULL region.
    """
    rolled = (enriched.rollup("origin_region", "dest_region")
                      .agg(F.grouping_id().alias("__gid"),
                           F.count(F.lit(1)).alias("shipments"),
                           measures.money_sum("total_cost_usd").alias("total_spend_usd"),
                           measures.rate("on_time_flag").alias("on_time_rate")))
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("grouping_level"), "origin_region", "dest_region",
                         "shipments", "total_spend_usd", "on_time_rate")


def lane_unit_costs(silver: DataFrame) -> DataFrame:
    """Per lane and container type: weight, spend, spend per tonne, mean cost per km."""
    return (silver.groupBy("origin_port", "dest_port", "container_type")
                  .agg(F.count(F.lit(1)).alias("shipments"),
                       measures.exact_sum("weight_kg").alias("total_weight_kg"),
                       measures.money_sum("total_cost_usd").alias("total_spend_usd"),
                       F.avg(F.col("total_cost_usd") / F.col("distance_km")).alias("avg_cost_per_km_usd"))
                  .withColumn("spend_per_tonne_usd",
                              F.try_divide(F.col("total_spend_usd"), F.col("total_weight_kg") / 1000))
                  .select("origin_port", "dest_port", "container_type", "shipments",
                          "total_weight_kg", "total_spend_usd", "spend_per_tonne_usd",
                          "avg_cost_per_km_usd"))


def arrival_delay_by_lane(silver: DataFrame) -> DataFrame:
    """Per lane, over arrived shipments: count, mean and worst delay in hours, late count."""
    delay = measures.micros_between("planned_arrival_ts", "actual_arrival_ts")
    return (silver.filter(F.col("actual_arrival_ts").isNotNull())
                  .withColumn("__delay_us", delay)
                  .groupBy("origin_port", "dest_port")
                  .agg(F.count(F.lit(1)).alias("arrived"),
                       measures.mean_hours("__delay_us").alias("avg_delay_hours"),
                       measures.hours_from_micros(F.max("__delay_us")).alias("max_delay_hours"),
                       F.count_if(F.col("__delay_us") > 0).cast("bigint").alias("late_shipments")))


def transit_percentiles_by_lane(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of transit hours per lane."""
    arrived = silver.withColumn("__transit_us", measures.transit_micros())
    ranks = nearest_rank(arrived, ["origin_port", "dest_port"], "__transit_us",
                         {"__p50": 0.5, "__p90": 0.9}, count_name="arrived")
    return ranks.select("origin_port", "dest_port", "arrived",
                        measures.hours_from_micros("__p50").alias("transit_p50_hours"),
                        measures.hours_from_micros("__p90").alias("transit_p90_hours"))


def approx_transit_percentiles_by_lane(silver: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketched median and 90th percentile of transit hours per lane (mergeable GK sketch)."""
    arrived = (silver.withColumn("__transit_us", measures.transit_micros())
                     .filter(F.col("__transit_us").isNotNull()))
    agg = (arrived.groupBy("origin_port", "dest_port")
                  .agg(F.count(F.lit(1)).alias("arrived"),
                       F.percentile_approx("__transit_us", [0.5, 0.9], accuracy).alias("__q")))
    return agg.select("origin_port", "dest_port", "arrived",
                      measures.hours_from_micros(F.col("__q")[0]).alias("transit_p50_hours"),
                      measures.hours_from_micros(F.col("__q")[1]).alias("transit_p90_hours"))


def approx_distinct_customers_per_lane(silver: DataFrame) -> DataFrame:
    """Per lane: shipments and an estimate of its distinct customers (mergeable HLL sketch)."""
    return (silver.groupBy("origin_port", "dest_port")
                  .agg(F.count(F.lit(1)).alias("shipments"),
                       measures.approx_distinct("customer_id").alias("approx_customers")))


def lane_rolling_volume(silver: DataFrame, days: int = 28) -> DataFrame:
    """Per lane and departure day with shipments: count and spend over the trailing ``days``.

    Rows are first reduced to one per lane and day, so the window runs over days, not
    shipments, and a busy lane costs at most one row per calendar day.
    """
    daily = (silver.groupBy("origin_port", "dest_port",
                            measures.shipment_date().alias("day"))
                   .agg(F.count(F.lit(1)).alias("__n"),
                        F.sum(F.col("total_cost_usd").cast(measures.MONEY)).alias("__spend")))
    trailing = (Window.partitionBy("origin_port", "dest_port")
                      .orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0))
    return daily.select("origin_port", "dest_port", "day",
                        F.sum("__n").over(trailing).alias("shipments_28d"),
                        F.sum("__spend").over(trailing).cast("double").alias("spend_28d"))


def lane_network_hops(silver: DataFrame) -> DataFrame:
    """Least lane hops between every ordered pair of ports connected by silver lanes."""
    edges = silver.select(F.col("origin_port").alias("src"), F.col("dest_port").alias("dst"))
    return shortest_hops(edges, "src", "dst")


_ENRICHED = enriched_sql()

TOP_SPEND_LANES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend_usd DESC, origin_port, dest_port, service_level)
            AS INTEGER) AS spend_rank, *
FROM ({LANE_KPIS_SQL}) k
ORDER BY total_spend_usd DESC, origin_port, dest_port, service_level
LIMIT 10"""

REGION_PAIR_KPIS_SQL = f"""
SELECT origin_region, dest_region, service_level, CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(transit_us) AS DOUBLE) / count(transit_us) / 3600000000.0::DOUBLE AS avg_transit_hours,
       avg(on_time_flag) AS on_time_rate, avg(delivered_flag) AS delivered_rate,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd
FROM ({_ENRICHED}) e GROUP BY 1, 2, 3"""

LANE_KPI_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping_id(origin_region, dest_region) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END
            AS INTEGER) AS grouping_level,
       origin_region, dest_region, CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd,
       avg(on_time_flag) AS on_time_rate
FROM ({_ENRICHED}) e GROUP BY ROLLUP (origin_region, dest_region)"""

LANE_UNIT_COSTS_SQL = f"""
SELECT origin_port, dest_port, container_type, CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(CAST(weight_kg AS DECIMAL(18,2))) AS DOUBLE) AS total_weight_kg,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd,
       CAST(sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS DOUBLE)
         / (CAST(sum(CAST(weight_kg AS DECIMAL(18,2))) AS DOUBLE) / 1000) AS spend_per_tonne_usd,
       avg(total_cost_usd / distance_km) AS avg_cost_per_km_usd
FROM ({SILVER_SHIPMENTS_SQL}) s GROUP BY 1, 2, 3"""

ARRIVAL_DELAY_BY_LANE_SQL = f"""
SELECT origin_port, dest_port, CAST(count(*) AS BIGINT) AS arrived,
       CAST(sum(d) AS DOUBLE) / count(d) / 3600000000.0::DOUBLE AS avg_delay_hours,
       max(d) / 3600000000.0::DOUBLE AS max_delay_hours,
       CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS late_shipments
FROM (SELECT *, epoch_us(actual_arrival_ts) - epoch_us(planned_arrival_ts) AS d
      FROM ({SILVER_SHIPMENTS_SQL}) s WHERE actual_arrival_ts IS NOT NULL) x
GROUP BY 1, 2"""

TRANSIT_PERCENTILES_BY_LANE_SQL = f"""
WITH t AS (
  SELECT origin_port, dest_port, epoch_us(actual_arrival_ts) - epoch_us(actual_departure_ts) AS us
  FROM ({SILVER_SHIPMENTS_SQL}) s
  WHERE actual_arrival_ts IS NOT NULL AND actual_departure_ts IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY origin_port, dest_port ORDER BY us) AS rk,
         count(*) OVER (PARTITION BY origin_port, dest_port) AS n
  FROM t
)
SELECT origin_port, dest_port, CAST(max(n) AS BIGINT) AS arrived,
       max(us) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) / 3600000000.0::DOUBLE
         AS transit_p50_hours,
       max(us) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) / 3600000000.0::DOUBLE
         AS transit_p90_hours
FROM r GROUP BY 1, 2"""

LANE_ROLLING_VOLUME_SQL = f"""
WITH daily AS (
  SELECT origin_port, dest_port, CAST(planned_departure_ts AS DATE) AS day,
         count(*) AS n, sum(CAST(total_cost_usd AS DECIMAL(18,2))) AS spend
  FROM ({SILVER_SHIPMENTS_SQL}) s GROUP BY 1, 2, 3
)
SELECT a.origin_port, a.dest_port, a.day, CAST(sum(b.n) AS BIGINT) AS shipments_28d,
       CAST(sum(b.spend) AS DOUBLE) AS spend_28d
FROM daily a JOIN daily b
  ON a.origin_port = b.origin_port AND a.dest_port = b.dest_port
 AND b.day BETWEEN a.day - INTERVAL 27 DAY AND a.day
GROUP BY 1, 2, 3"""

LANE_NETWORK_HOPS_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT origin_port AS a, dest_port AS b FROM ({SILVER_SHIPMENTS_SQL}) s
  WHERE origin_port <> dest_port
), paths(from_port, to_port, hops) AS (
  SELECT a, b, 1 FROM edges
  UNION
  SELECT p.from_port, e.b, p.hops + 1
  FROM paths p JOIN edges e ON p.to_port = e.a
  WHERE p.hops < (SELECT count(DISTINCT a) + count(DISTINCT b) FROM edges)
    AND p.from_port <> e.b
)
SELECT from_port, to_port, CAST(min(hops) AS INTEGER) AS hops FROM paths GROUP BY 1, 2"""


def lane_monthly_kpis(silver: DataFrame, ports: DataFrame) -> DataFrame:
    """Per directed lane, service level and month of planned departure: shipments,
    mean transit hours, on-time rate and spend, to follow a lane's punctuality over time."""
    monthly = (silver.withColumn("__transit_us", measures.transit_micros())
                     .groupBy("origin_port", "dest_port", "service_level",
                              measures.month_of("planned_departure_ts").alias("month"))
                     .agg(F.count(F.lit(1)).alias("shipments"),
                          measures.mean_hours("__transit_us").alias("avg_transit_hours"),
                          measures.rate(measures.on_time_flag()).alias("on_time_rate"),
                          measures.money_sum("total_cost_usd").alias("total_spend_usd")))
    with_regions = lookup(monthly, "origin_port", ports, "port_code", {"region": "origin_region"})
    with_regions = lookup(with_regions, "dest_port", ports, "port_code", {"region": "dest_region"})
    return with_regions.select("origin_port", "origin_region", "dest_port", "dest_region",
                               "service_level", "month", "shipments", "avg_transit_hours",
                               "on_time_rate", "total_spend_usd")


LANE_MONTHLY_KPIS_SQL = f"""
WITH s AS ({SILVER_SHIPMENTS_SQL}), ports AS (SELECT DISTINCT port_code, region FROM raw_ports)
SELECT s.origin_port, op.region AS origin_region, s.dest_port, dp.region AS dest_region,
       s.service_level, CAST(date_trunc('month', s.planned_departure_ts) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(epoch_us(s.actual_arrival_ts) - epoch_us(s.actual_departure_ts)) AS DOUBLE)
         / count(epoch_us(s.actual_arrival_ts) - epoch_us(s.actual_departure_ts))
         / 3600000000.0::DOUBLE AS avg_transit_hours,
       avg(CAST(s.actual_arrival_ts <= s.planned_arrival_ts AS INTEGER)) AS on_time_rate,
       CAST(sum(CAST(s.total_cost_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_spend_usd
FROM s LEFT JOIN ports op ON op.port_code = s.origin_port
       LEFT JOIN ports dp ON dp.port_code = s.dest_port
GROUP BY 1, 2, 3, 4, 5, 6"""
