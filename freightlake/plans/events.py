"""Tracking-event plans: deduplication, daily and per-port reports, orphan events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.schemas import EVENT_IDENTITY

def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event identity (NULLs equal), with its earliest received_at."""
    return (events.groupBy(*EVENT_IDENTITY)
                  .agg(F.min("received_at").alias("received_at")))


def with_event_day(events: DataFrame) -> DataFrame:
    """Events with ``day``, the calendar date of event_ts, for day-partitioned storage."""
    return events.withColumn("day", F.col("event_ts").cast("date"))


def archive_layout(events: DataFrame) -> DataFrame:
    """Events with their day, range-partitioned on (day, shipment_id) for a partitioned write.

    Each task then holds a contiguous run of days and writes few files, and a very busy day
    is split over several tasks instead of landing in one.
    """
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_event_day(events).repartitionByRange(partitions, "day", "shipment_id")


def event_type_daily_counts(events: DataFrame) -> DataFrame:
    """Per event day and type as stored: event rows and distinct shipments."""
    return (events.groupBy(F.col("event_ts").cast("date").alias("day"), "event_type")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.countDistinct("shipment_id").alias("shipments")))


def event_latency_report(events: DataFrame) -> DataFrame:
    """Per receipt day and port: events, events over a day late, worst delay in hours."""
    latency_us = measures.micros_between("event_ts", "received_at")
    return (events.withColumn("__lat", latency_us)
                  .groupBy(F.col("received_at").cast("date").alias("day"), "event_location_port")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(F.col("__lat") > 24 * 3_600_000_000).cast("bigint").alias("late_events"),
                       measures.hours_from_micros(F.max("__lat")).alias("max_latency_hours")))


def port_exception_rates(events: DataFrame) -> DataFrame:
    """Per port: events, exception events (case-sensitive) and their share."""
    return (events.groupBy("event_location_port")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(F.col("event_type") == "Exception").cast("bigint")
                        .alias("exception_events"))
                  .withColumn("exception_rate",
                              F.col("exception_events") / F.col("events")))


def approx_port_daily_shipments(events: DataFrame) -> DataFrame:
    """Per port and event day: event rows and an estimate of the distinct shipments scanned."""
    return (events.groupBy("event_location_port", F.col("event_ts").cast("date").alias("day"))
                  .agg(F.count(F.lit(1)).alias("events"),
                       measures.approx_distinct("shipment_id").alias("approx_shipments")))


def orphan_events(events: DataFrame, shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Events of shipments absent from the shipment table, and whether a change batch knows them.

    Events are summarised per shipment before any join, so the anti join and the lookup
    compare one row per shipment with distinct key sets, however many scans a shipment has.
    """
    summary = (events.groupBy("shipment_id")
                     .agg(F.count(F.lit(1)).alias("events"),
                          F.min("event_ts").alias("first_event_ts"),
                          F.max("event_ts").alias("last_event_ts")))
    known = shipments.select(F.col("shipment_id").alias("__sid")).distinct()
    orphans = summary.join(known, summary["shipment_id"] == known["__sid"], "left_anti")
    in_changes = changes.select(F.col("shipment_id").alias("__cid")).distinct() \
                        .withColumn("__hit", F.lit(True))
    return (orphans.join(in_changes, orphans["shipment_id"] == in_changes["__cid"], "left")
                   .select("shipment_id", "events", "first_event_ts", "last_event_ts",
                           F.coalesce(F.col("__hit"), F.lit(False)).alias("in_changes")))


EVENT_DEDUP_SQL = """
SELECT shipment_id, event_ts, event_type, event_location_port, event_notes,
       min(received_at) AS received_at
FROM raw_events
GROUP BY shipment_id, event_ts, event_type, event_location_port, event_notes"""

ARCHIVE_EVENTS_BY_DAY_SQL = """
SELECT CAST(event_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows
FROM raw_events GROUP BY 1"""

EVENT_TYPE_DAILY_COUNTS_SQL = """
SELECT CAST(event_ts AS DATE) AS day, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments
FROM raw_events GROUP BY 1, 2"""

EVENT_LATENCY_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS day, event_location_port,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 86400000000)
            AS BIGINT) AS late_events,
       max(epoch_us(received_at) - epoch_us(event_ts)) / 3600000000.0::DOUBLE AS max_latency_hours
FROM raw_events GROUP BY 1, 2"""

PORT_EXCEPTION_RATES_SQL = """
SELECT event_location_port, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'Exception') AS BIGINT) AS exception_events,
       CAST(count(*) FILTER (WHERE event_type = 'Exception') AS DOUBLE) / count(*) AS exception_rate
FROM raw_events GROUP BY 1"""

ORPHAN_EVENTS_SQL = """
SELECT e.shipment_id, CAST(count(*) AS BIGINT) AS events,
       min(e.event_ts) AS first_event_ts, max(e.event_ts) AS last_event_ts,
       e.shipment_id IN (SELECT shipment_id FROM shipment_changes WHERE shipment_id IS NOT NULL)
         AS in_changes
FROM raw_events e
WHERE NOT EXISTS (SELECT 1 FROM raw_shipments s WHERE s.shipment_id = e.shipment_id)
GROUP BY e.shipment_id"""


def port_dwell_hours(events: DataFrame) -> DataFrame:
    """Per port: how long shipments wait between loading and departure there.

    For each shipment and port, dwell is its first Departed scan minus its first Loaded
    scan at that port (event types exactly as stored), in hours; pairs where the departure
    scan precedes the loading scan are left out as clock or feed errors. Both firsts are
    plain minimum aggregates, so no per-shipment ordering or window is needed.
    """
    firsts = (events.filter(F.col("event_location_port").isNotNull())
                    .groupBy("shipment_id", "event_location_port")
                    .agg(F.min(F.when(F.col("event_type") == "Loaded", F.col("event_ts"))).alias("__loaded"),
                         F.min(F.when(F.col("event_type") == "Departed", F.col("event_ts"))).alias("__departed")))
    dwell = (firsts.withColumn("__us", measures.micros_between("__loaded", "__departed"))
                   .filter(F.col("__us") >= 0))
    return (dwell.groupBy(F.col("event_location_port").alias("port_code"))
                 .agg(F.count(F.lit(1)).alias("shipments"),
                      measures.mean_hours("__us").alias("avg_dwell_hours"),
                      measures.hours_from_micros(F.max("__us")).alias("max_dwell_hours")))


PORT_DWELL_HOURS_SQL = """
WITH f AS (
  SELECT shipment_id, event_location_port,
         min(event_ts) FILTER (WHERE event_type = 'Loaded') AS loaded,
         min(event_ts) FILTER (WHERE event_type = 'Departed') AS departed
  FROM raw_events WHERE event_location_port IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT event_location_port, epoch_us(departed) - epoch_us(loaded) AS us FROM f
  WHERE epoch_us(departed) - epoch_us(loaded) >= 0
)
SELECT event_location_port AS port_code, CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(us) AS DOUBLE) / count(us) / 3600000000.0::DOUBLE AS avg_dwell_hours,
       max(us) / 3600000000.0::DOUBLE AS max_dwell_hours
FROM d GROUP BY 1"""
