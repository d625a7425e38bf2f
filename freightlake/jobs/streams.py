"""Streaming jobs over the raw folder: the event file and the change file read as streams.

Each job keeps its checkpoint and tables in the lake of the source folder. A rerun resumes from the
checkpoint and reads only files that were added to the tables; replaced or removed files start the job afresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.jobs.batch import silver_plan
from freightlake.plans.silver import SILVER_SHIPMENTS_SQL, TIE_ORDER_SQL
from freightlake.plans.voyages import PAUSE_DAYS, SHIPMENT_VOYAGES_SQL
from freightlake.sources.lake import Lake
from freightlake.sources.raw import RawTables, file_state
from freightlake.streaming import jobs as streaming
from freightlake.streaming import silence, voyages
from freightlake.streaming.epochs import read_epochs
from freightlake.streaming.sources import change_stream, event_stream, land_by_receipt


RUNS = "folder string, fixed string, files string, files_until timestamp, started_at timestamp_ntz"


def _paths(spark: SparkSession, source_dir: str, name: str, feeds: tuple[str, ...] = ("raw_events",),
           fixed: tuple[str, ...] = ()) -> tuple[Lake, str, str]:
    """The lake, table folder and checkpoint of a stream: those of its last run if they still hold.

    They hold while every file of the `feeds` read by then is unchanged, and all files of the `fixed` tables are.
    """
    lake = Lake.for_source(spark, source_dir)
    log = lake.path(f"streams/{name}/runs")
    base = file_state(spark, source_dir, list(fixed))[0] if fixed else ""
    files, until = file_state(spark, source_dir, list(feeds))
    last = read_epochs(spark, log, RUNS).orderBy(F.desc("started_at")).first()
    resumes = last is not None and last["fixed"] == base and (
        last["files"] == files or file_state(spark, source_dir, list(feeds), last["files_until"])[0] == last["files"])
    folder = last["folder"] if resumes else lake.new_folder(f"streams/{name}")
    if not resumes or last["files"] != files:
        run = spark.createDataFrame([(folder, base, files, until, dt.datetime.now())], RUNS)
        run.coalesce(1).write.mode("append").parquet(log)
    return lake, f"{folder}/table", f"{folder}/checkpoint"


def stream_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop repeated and re-sent events from the event stream into silver_events."""
    lake, table, checkpoint = _paths(spark, source_dir, "silver_events")
    passed = streaming.stream_event_dedup(event_stream(spark, source_dir), table, checkpoint)
    if not passed.isEmpty():
        lake.publish("silver_events", table, partitioned=True)
    return passed


def stream_latest_event_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the latest event per shipment from the event stream."""
    lake, table, checkpoint = _paths(spark, source_dir, "latest_event_status")
    return streaming.stream_latest_event_status(event_stream(spark, source_dir), table, checkpoint)


def stream_port_hourly_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly event counts per port from the event stream, late rows included."""
    lake, table, checkpoint = _paths(spark, source_dir, "port_hourly_events")
    return streaming.stream_port_hourly_events(event_stream(spark, source_dir), table, checkpoint)


def stream_exception_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception summaries per shipment from the event stream, alerting on the first one."""
    lake, table, checkpoint = _paths(spark, source_dir, "exception_alerts")
    return streaming.stream_exception_alerts(event_stream(spark, source_dir), table,
                                             f"{table}-alerts",
                                             checkpoint)


def stream_late_event_drop(spark: SparkSession, source_dir: str, chunks: int = 12) -> DataFrame:
    """Hourly port counts from the event stream, dropping events behind the watermark.

    Events can only be late if the stream arrives in pieces, so the stored events are first laid out in
    ``chunks`` pieces in their order of receipt.
    """
    run = Lake.for_source(spark, source_dir).new_folder("streams/late_event_drop")
    files = land_by_receipt(RawTables(spark, source_dir).events, f"{run}/feed", chunks)
    stream = event_stream(spark, f"{run}/feed/*", table=None, max_files_per_trigger=files)
    return streaming.stream_late_event_drop(stream, f"{run}/table", f"{run}/checkpoint")


def stream_silver_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver kept current from the change feed, never letting an older version win."""
    lake, table, checkpoint = _paths(spark, source_dir, "silver_shipments", feeds=("shipment_changes",),
                                     fixed=("raw_shipments", "raw_ports"))
    raw = RawTables(spark, source_dir)
    return lake.write_table(streaming.stream_silver_upsert(
        change_stream(spark, source_dir), raw.ports, silver_plan(raw), table, checkpoint), "silver_shipments")


def stream_event_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with their shipment's customer and lane, held back until the shipment is known."""
    _, table, _ = _paths(spark, source_dir, "event_enrichment", feeds=("raw_events", "shipment_changes"),
                         fixed=("raw_shipments", "raw_ports"))
    raw = RawTables(spark, source_dir)
    return streaming.stream_event_enrichment(event_stream(spark, source_dir), change_stream(spark, source_dir),
                                             raw.ports, silver_plan(raw), table)


def stream_silence_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undelivered shipments that were not heard of for over 21 days, one row per silence."""
    _, table, checkpoint = _paths(spark, source_dir, "silence_alerts")
    return silence.stream_silence_alerts(event_stream(spark, source_dir), table, checkpoint)


def stream_finished_voyages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voyages that ended, as the event stream lets them end: 14 days without a scan, and 7 more for late ones."""
    _, table, checkpoint = _paths(spark, source_dir, "finished_voyages")
    return voyages.stream_finished_voyages(event_stream(spark, source_dir), table, checkpoint)


# --- in SQL: what each stream holds once it has consumed the whole input ---------

STREAM_PORT_HOURLY_EVENTS_SQL = """
SELECT event_location_port, date_trunc('hour', event_ts) AS window_start,
       CAST(count(*) AS BIGINT) AS events
FROM raw_events GROUP BY 1, 2"""

STREAM_EXCEPTION_ALERTS_SQL = """
WITH x AS (SELECT * FROM raw_events WHERE event_type = 'Exception'),
s AS (SELECT shipment_id, CAST(count(*) AS BIGINT) AS exceptions, min(event_ts) AS first_exception_ts,
             max(event_ts) AS last_exception_ts FROM x GROUP BY 1)
SELECT s.shipment_id, s.exceptions, s.first_exception_ts, s.last_exception_ts,
       (SELECT max(x.event_location_port) FROM x
        WHERE x.shipment_id = s.shipment_id AND x.event_ts = s.last_exception_ts) AS last_exception_port
FROM s"""

STREAM_EVENT_ENRICHMENT_SQL = f"""
WITH valid AS (SELECT * FROM shipment_changes WHERE weight_kg > 0 AND origin_port IN (SELECT port_code FROM raw_ports)
               AND dest_port IN (SELECT port_code FROM raw_ports)),
changed AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY batch_id, updated_at DESC, {TIE_ORDER_SQL}) AS n
            FROM valid),
silver AS ({SILVER_SHIPMENTS_SQL}),
known AS (SELECT shipment_id, customer_id, origin_port, dest_port, service_level FROM silver
          UNION ALL SELECT shipment_id, customer_id, origin_port, dest_port, service_level FROM changed
          WHERE n = 1 AND shipment_id NOT IN (SELECT shipment_id FROM silver))
SELECT e.*, k.customer_id, k.origin_port, k.dest_port, k.service_level FROM raw_events e JOIN known k USING (shipment_id)"""

STREAM_SILENCE_ALERTS_SQL = """
WITH heard AS (SELECT shipment_id, lower(event_type) = 'delivered' AS delivered, min(received_at) AS received_at
               FROM raw_events GROUP BY shipment_id, event_ts, event_type, event_location_port, event_notes),
gaps AS (SELECT shipment_id, received_at, lead(received_at) OVER later AS next_received_at,
                bool_or(delivered) OVER (PARTITION BY shipment_id ORDER BY received_at) AS delivered
         FROM heard WINDOW later AS (PARTITION BY shipment_id ORDER BY received_at))
SELECT shipment_id, received_at AS last_received_at, received_at + INTERVAL 21 DAY AS alert_at FROM gaps
WHERE NOT delivered AND coalesce(next_received_at, (SELECT max(received_at) FROM raw_events)) > received_at + INTERVAL 21 DAY"""

STREAM_FINISHED_VOYAGES_SQL = f"""
SELECT * FROM ({SHIPMENT_VOYAGES_SQL}) v
WHERE last_scan_at + INTERVAL {PAUSE_DAYS + voyages.LATENESS_DAYS} DAY <= (SELECT max(event_ts) FROM raw_events)"""
