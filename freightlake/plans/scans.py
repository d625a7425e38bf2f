"""What tracking scans tell about shipments and ports: contradictions, exposure to exceptions, stored estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.operators.ordered import count_covering

STEPS = ["Booked", "Loaded", "Departed", "Arrived", "Delivered"]
#: Accuracy of the stored summaries: buckets of the distinct count (as a power of two) and items of the quantiles.
SHIPMENT_BUCKETS, DELAY_ITEMS = 14, 400


def with_true_clock(events: DataFrame) -> DataFrame:
    """Scans without those dated 1970-01-01, which come from clocks that were reset."""
    return events.where(F.col("event_ts").cast("date") != F.lit(dt.date(1970, 1, 1)))


def scan_order_violations(events: DataFrame) -> DataFrame:
    """Scans that repeat a step of their shipment's course, or come after a later step.

    Steps may be missing, and scans at the same time never contradict each other.
    """
    step = F.array_position(F.array(*[F.lit(name.lower()) for name in STEPS]), F.lower("event_type"))
    moments = (with_true_clock(events).withColumn("step", step).where("step > 0")
               .groupBy("shipment_id", "event_ts").agg(F.collect_set("step").alias("steps")))
    before = Window.partitionBy("shipment_id").orderBy("event_ts").rowsBetween(Window.unboundedPreceding, -1)
    seen = moments.withColumn("furthest", F.max(F.array_max("steps")).over(before))
    name = lambda place: F.element_at(F.array(*map(F.lit, STEPS)), F.col(place).cast("int"))
    return (seen.select("shipment_id", "event_ts", "furthest", F.explode("steps").alias("step")).where("step <= furthest")
            .select("shipment_id", "event_ts", name("step").alias("event_type"), name("furthest").alias("furthest_type")))


def port_stays(scans: DataFrame) -> DataFrame:
    """When each shipment lay at each port: from loading to departure, and from arrival to delivery.

    Stays that overlap or touch become one, so that a shipment counts once at any moment.
    """
    first = lambda name: F.min(F.when(F.lower("event_type") == name, F.col("event_ts"))).alias(name)
    seen = scans.groupBy("shipment_id", "event_location_port").agg(*map(first, ["loaded", "departed", "arrived", "delivered"]))

    def stay(start: Column, end: Column) -> Column:
        return F.when(start <= end, F.struct(start.alias("from_ts"), end.alias("to_ts")))

    out, home = stay(F.col("loaded"), F.col("departed")), stay(F.col("arrived"), F.col("delivered"))
    touching = (out.to_ts >= home.from_ts) & (home.to_ts >= out.from_ts)
    whole = stay(F.least("loaded", "arrived"), F.greatest("departed", "delivered"))
    return seen.select("shipment_id", "event_location_port",
                       F.inline(F.filter(F.when(touching, F.array(whole)).otherwise(F.array(out, home)), lambda s: s.isNotNull())))


def exception_exposure(events: DataFrame) -> DataFrame:
    """Per exception scan: how many shipments lay at its port at that moment."""
    scans = with_true_clock(events.where("event_location_port IS NOT NULL"))
    exceptions = scans.where(F.lower("event_type") == "exception").select("shipment_id", "event_location_port", "event_ts").distinct()
    return count_covering(exceptions, port_stays(scans), "event_location_port", "event_ts", "from_ts", "to_ts", "shipments_at_port")


def port_day_summaries(events: DataFrame) -> DataFrame:
    """Per port and day of the scan: rows, and sketches of its shipments and of its receipt delays.

    The sketches have a bounded size and can be merged, so any period is answered without the events.
    """
    delay = measures.micros_between("event_ts", "received_at")
    return events.groupBy("event_location_port", F.col("event_ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("shipment_id", SHIPMENT_BUCKETS).alias("shipments"),
        F.kll_sketch_agg_bigint(delay, DELAY_ITEMS).alias("delays"))


def period_estimates(summaries: DataFrame, period: Column) -> DataFrame:
    """Per port and period (an expression over `day`): exact rows, estimated shipments and median delay in hours."""
    merged = summaries.groupBy("event_location_port", period).agg(
        F.sum("events").alias("events"), F.hll_union_agg("shipments").alias("shipments"), F.kll_merge_agg_bigint("delays").alias("delays"))
    return merged.withColumns({
        "approx_shipments": F.hll_sketch_estimate("shipments"),
        "approx_delay_p50_hours": measures.hours_from_micros(F.kll_sketch_get_quantile_bigint("delays", F.lit(0.5)))}).drop("shipments", "delays")


SCAN_ORDER_VIOLATIONS_SQL = """
WITH steps AS (SELECT * FROM (VALUES (1, 'Booked'), (2, 'Loaded'), (3, 'Departed'), (4, 'Arrived'), (5, 'Delivered')) s(step, name)),
scans AS (SELECT DISTINCT shipment_id, event_ts, step FROM raw_events JOIN steps ON lower(name) = lower(event_type)
          WHERE CAST(event_ts AS DATE) <> DATE '1970-01-01'),
seen AS (SELECT *, max(step) OVER (PARTITION BY shipment_id ORDER BY event_ts
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS furthest FROM scans)
SELECT shipment_id, event_ts, s.name AS event_type, f.name AS furthest_type
FROM seen JOIN steps s ON s.step = seen.step JOIN steps f ON f.step = furthest WHERE seen.step <= furthest"""

EXCEPTION_EXPOSURE_SQL = """
WITH scans AS (SELECT *, lower(event_type) AS kind FROM raw_events
               WHERE event_location_port IS NOT NULL AND CAST(event_ts AS DATE) <> DATE '1970-01-01'),
stays AS (SELECT shipment_id, event_location_port, min(event_ts) FILTER (WHERE kind = a) AS from_ts, min(event_ts) FILTER (WHERE kind = b) AS to_ts
          FROM scans, (VALUES ('loaded', 'departed'), ('arrived', 'delivered')) ends(a, b) GROUP BY 1, 2, a, b),
exceptions AS (SELECT DISTINCT shipment_id, event_location_port, event_ts FROM scans WHERE kind = 'exception')
SELECT e.shipment_id, e.event_location_port, e.event_ts, CAST(count(DISTINCT s.shipment_id) AS BIGINT) AS shipments_at_port
FROM exceptions e LEFT JOIN stays s ON s.event_location_port = e.event_location_port AND e.event_ts BETWEEN s.from_ts AND s.to_ts
GROUP BY 1, 2, 3"""
