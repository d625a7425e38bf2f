"""Voyages: runs of a shipment's scans without a long pause, the same in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.plans.scans import with_true_clock

PAUSE_DAYS = 14
VOYAGES = "shipment_id string, started_at timestamp_ntz, last_scan_at timestamp_ntz, scans bigint, exceptions bigint"


def on_timeline(events: DataFrame) -> DataFrame:
    """Scans with a true clock, and their time as `moment`, an instant that watermarks and sessions can use."""
    micros = measures.micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_ts"))
    return with_true_clock(events).withColumn("moment", F.timestamp_micros(micros))


def voyages(scans: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """One row per voyage: a scan over `pause_days` days after its shipment's last one begins the next voyage.

    `scans` comes from `on_timeline`. Repeated scans count each time.
    """
    # in hours, as a day in the session's time zone may have 23 or 25 of them
    session = F.session_window("moment", f"{24 * pause_days} hours")
    return scans.groupBy("shipment_id", session).agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("last_scan_at"), F.count(F.lit(1)).alias("scans"),
        F.count_if(F.lower("event_type") == "exception").alias("exceptions")).drop("session_window")


SHIPMENT_VOYAGES_SQL = f"""
WITH scans AS (SELECT *, lag(event_ts) OVER (PARTITION BY shipment_id ORDER BY event_ts) AS before FROM raw_events
               WHERE CAST(event_ts AS DATE) <> DATE '1970-01-01'),
numbered AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR event_ts > before + INTERVAL {PAUSE_DAYS} DAY)
                       OVER (PARTITION BY shipment_id ORDER BY event_ts) AS voyage FROM scans)
SELECT shipment_id, min(event_ts) AS started_at, max(event_ts) AS last_scan_at, CAST(count(*) AS BIGINT) AS scans,
       CAST(count(*) FILTER (WHERE lower(event_type) = 'exception') AS BIGINT) AS exceptions
FROM numbered GROUP BY shipment_id, voyage"""
