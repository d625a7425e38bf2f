"""Streaming jobs. Each runs its query to the end of the available input (``availableNow``)
and returns the resulting table; rerun with the same checkpoint, it resumes where it
stopped and picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.plans.events import dedup_events
from freightlake.plans.silver import TIE_COLUMNS, valid_shipment_rows
from freightlake.operators.latest import latest_per_key
from freightlake.schemas import EVENT_FIELDS, EVENT_IDENTITY, SHIPMENT_COLUMNS, ddl
from freightlake.streaming.epochs import append_epoch, has_epoch, read_epochs

EVENT_STATUS_SCHEMA = ("shipment_id string, latest_event_ts timestamp_ntz, latest_event_type string, "
                       "latest_event_location_port string, latest_event_notes string")

#: Events as the deduplicating streams store them.
ARRIVAL_SCHEMA = ddl(EVENT_FIELDS + [("day", "date"), ("epoch", "bigint")])

#: Number of the entry that a table starts from, before those of the micro-batches.
START = -1
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def run_to_end(spark: SparkSession, query_builder, checkpoint: str, name: str) -> None:
    """Run a query to the end of its available input.

    State that grows with the number of shipments belongs in RocksDB, off the executor
    heap; the provider is switched from the default heap store unless the session chose
    one. A checkpoint keeps the provider it was started with.
    """
    chosen = spark.conf.get(STATE_STORE_CONF, HEAP_PROVIDER)
    if chosen == HEAP_PROVIDER:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    try:
        query = (query_builder.option("checkpointLocation", checkpoint)
                              .queryName(name).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE_CONF, chosen)


# --- event dedup ---------------------------------------------------------------------

def append_first_arrivals(batch: DataFrame, sink: str, epoch: int) -> None:
    """Write the events of a micro-batch that no earlier one held, each with its first receipt.

    The sink is partitioned by event day and micro-batch epoch; the seen-check reads only the
    days present in the batch and the epochs before it, so a replayed epoch overwrites its own
    partition and never sees itself.
    """
    spark = batch.sparkSession
    firsts = dedup_events(batch).withColumn("day", F.col("event_ts").cast("date")).persist()
    days = [r[0] for r in firsts.select("day").distinct().collect()]
    if days:
        seen = (read_epochs(spark, sink, ARRIVAL_SCHEMA)
                .filter(F.col("day").isin(days) & (F.col("epoch") < epoch))
                .select(*EVENT_IDENTITY))
        fresh = firsts.join(seen, [firsts[c].eqNullSafe(seen[c]) for c in EVENT_IDENTITY], "left_anti")
        # Contiguous days per task: few files per micro-batch, and a busy day is split.
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (fresh.withColumn("epoch", F.lit(epoch).cast("bigint"))
              .repartitionByRange(partitions, "day", "shipment_id")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("day", "epoch").parquet(sink))
    firsts.unpersist()


def stream_event_dedup(events: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Let only the first arrival of each event identity through to ``sink``."""
    def process(batch: DataFrame, epoch: int) -> None:
        append_first_arrivals(batch, sink, epoch)

    run_to_end(events.sparkSession, events.writeStream.foreachBatch(process), checkpoint, "event_dedup")
    return read_epochs(events.sparkSession, sink, ARRIVAL_SCHEMA).select(*[c for c, _ in EVENT_FIELDS])


# --- latest event status ---------------------------------------------------------------

def newest_values(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """The last value that the micro-batches wrote for each key."""
    return latest_per_key(read_epochs(spark, folder, f"{schema}, epoch bigint"), keys, ["epoch"]).drop("epoch")


def stream_latest_event_status(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep the newest event per shipment in the state store; record changes per micro-batch.

    The state holds one struct per shipment, compared with the same tie rule as the batch
    job, so late events that are newer win, older ones never do, and re-sent copies are
    no-ops. Each micro-batch appends only the shipments it changed, with their full current
    value, and the row of the newest micro-batch counts on reading.
    """
    newest = events.groupBy("shipment_id").agg(F.max(F.struct(
        "event_ts", "event_type", "event_location_port", "event_notes")).alias("m"))

    def process(batch: DataFrame, epoch: int) -> None:
        updates = batch.select("shipment_id",
                               F.col("m.event_ts").alias("latest_event_ts"),
                               F.col("m.event_type").alias("latest_event_type"),
                               F.col("m.event_location_port").alias("latest_event_location_port"),
                               F.col("m.event_notes").alias("latest_event_notes"))
        append_epoch(updates, table_path, epoch)

    run_to_end(events.sparkSession, newest.writeStream.outputMode("update").foreachBatch(process), checkpoint,
               "latest_event_status")
    return newest_values(events.sparkSession, table_path, EVENT_STATUS_SCHEMA, ["shipment_id"])


# --- hourly port counts ------------------------------------------------------------------

def stream_port_hourly_events(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Events per port and hour of event_ts, late rows included (no watermark).

    The state store keeps the running count of every (port, hour); each micro-batch appends
    the counts it changed, and the newest epoch wins per (port, hour) on read.
    """
    schema = "event_location_port string, window_start timestamp_ntz, events bigint"
    counts = (events.groupBy("event_location_port",
                             measures.truncate_to_hour("event_ts").alias("window_start"))
                    .agg(F.count(F.lit(1)).alias("events")))

    def process(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch, table_path, epoch)

    run_to_end(events.sparkSession, counts.writeStream.outputMode("update").foreachBatch(process), checkpoint,
               "port_hourly_events")
    return newest_values(events.sparkSession, table_path, schema, ["event_location_port", "window_start"])


# --- exception alerts ---------------------------------------------------------------------

ALERT_SCHEMA = ("shipment_id string, exceptions bigint, first_exception_ts timestamp_ntz, "
                "last_exception_ts timestamp_ntz, last_exception_port string")


def stream_exception_alerts(events: DataFrame, table_path: str, alerts_path: str,
                            checkpoint: str) -> DataFrame:
    """Per shipment: exception count, first and last exception time and last exception port.

    A shipment's first exception raises an alert row, written to ``alerts_path`` under the
    micro-batch epoch. The running summaries are kept by Spark's state, and the changed ones
    are appended to ``table_path``.
    """
    spark = events.sparkSession
    summary = (events.filter(F.col("event_type") == "Exception")
                     .groupBy("shipment_id")
                     .agg(F.count(F.lit(1)).alias("exceptions"),
                          F.min("event_ts").alias("first_exception_ts"),
                          F.max(F.struct("event_ts", "event_location_port")).alias("__last")))

    def process(batch: DataFrame, epoch: int) -> None:
        updates = batch.select("shipment_id", "exceptions", "first_exception_ts",
                               F.col("__last.event_ts").alias("last_exception_ts"),
                               F.col("__last.event_location_port").alias("last_exception_port"))
        earlier = (read_epochs(spark, alerts_path, "shipment_id string, alert_ts timestamp_ntz, epoch bigint")
                   .where(F.col("epoch") < epoch).select("shipment_id"))
        alerts = updates.join(earlier, updates["shipment_id"].eqNullSafe(earlier["shipment_id"]), "left_anti")
        append_epoch(alerts.select("shipment_id", F.col("first_exception_ts").alias("alert_ts")), alerts_path, epoch)
        append_epoch(updates, table_path, epoch)

    run_to_end(spark, summary.writeStream.outputMode("update").foreachBatch(process), checkpoint,
               "exception_alerts")
    return newest_values(spark, table_path, ALERT_SCHEMA, ["shipment_id"])


# --- late-event drop ------------------------------------------------------------------------

def event_instant(c: str = "event_ts"):
    """A zone-less time as the instant with the same wall clock in UTC, for watermarks.

    Watermarks need TIMESTAMP; mapping through UTC keeps the order of the zone-less values
    exactly, whatever the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(measures.micros_between(epoch, F.col(c)))


def stream_late_event_drop(events: DataFrame, sink: str, checkpoint: str,
                           lateness: str = "2 days", window: str = "1 hour") -> DataFrame:
    """Windowed event counts per port that discard events behind the event-time watermark.

    Windows are emitted once the watermark (greatest event time seen minus ``lateness``)
    passes their end; events for windows already behind it are dropped. Spark filters late
    rows with the previous batch's watermark, so a window can be emitted a second time with
    rows that came in between; the returned table sums the emissions per window.
    """
    spark = events.sparkSession
    counted = (events.withColumn("__t", event_instant())
                     .withWatermark("__t", lateness)
                     .groupBy("event_location_port", F.window("__t", window).alias("__w"))
                     .agg(F.count(F.lit(1)).alias("events")))
    epoch0 = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def wall(c):
        return epoch0 + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                           (F.unix_micros(c) / 1_000_000).cast("decimal(18,6)"))

    def process(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch.select("event_location_port", wall(F.col("__w.start")).alias("window_start"),
                                  wall(F.col("__w.end")).alias("window_end"), "events"), sink, epoch)

    run_to_end(spark, counted.writeStream.outputMode("append").foreachBatch(process), checkpoint,
               "late_event_drop")
    schema = ("event_location_port string, window_start timestamp_ntz, window_end timestamp_ntz, "
              "events bigint, epoch bigint")
    return (read_epochs(spark, sink, schema).groupBy("event_location_port", "window_start", "window_end")
            .agg(F.sum("events").alias("events")))


# --- silver from the change feed ----------------------------------------------------------------

def stream_silver_upsert(changes: DataFrame, ports: DataFrame, start: DataFrame, table_path: str,
                         checkpoint: str) -> DataFrame:
    """Keep silver current from the change feed with a recency test.

    ``start`` (silver from the raw shipments) is the first entry. Each micro-batch keeps valid
    change rows, reduces them to the newest per shipment and appends them; on reading, the
    silver order (updated_at, then the other columns, NULL lowest) picks each shipment's row,
    so an older or equal-and-lesser version never replaces a newer one. The result is
    independent of batch order and micro-batch split.
    """
    spark = changes.sparkSession
    start = start.select(*SHIPMENT_COLUMNS)

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows.select(*SHIPMENT_COLUMNS), ["shipment_id"], ["updated_at"], TIE_COLUMNS)

    def process(batch: DataFrame, epoch: int) -> None:
        append_epoch(newest(valid_shipment_rows(batch, ports)), table_path, epoch)

    if not has_epoch(spark, table_path, START):
        append_epoch(start, table_path, START)
    run_to_end(spark, changes.writeStream.foreachBatch(process), checkpoint, "silver_upsert")
    return newest(read_epochs(spark, table_path, start.schema))


# --- events with shipment attributes -----------------------------------------------------------------

ATTRIBUTES = ["customer_id", "origin_port", "dest_port", "service_level"]


def stream_event_enrichment(events: DataFrame, changes: DataFrame, ports: DataFrame, start: DataFrame, folder: str) -> DataFrame:
    """Attach customer and lane to each event; events of unknown shipments wait until a change brings them.

    The attributes of a shipment come from ``start`` (silver) or from the first change batch with a valid row
    for it, and never alter. They are appended once to a folder of files, which a second query joins with the
    events as two streams: the join's state keeps waiting events across micro-batches and restarts, and the
    file sink delivers each row once. Change batches must arrive whole and in order.
    """
    spark = events.sparkSession
    known = f"{folder}/attributes"
    schema = start.select("shipment_id", *ATTRIBUTES, F.lit(0).cast("bigint").alias("epoch")).schema

    def attributes_before(epoch: int) -> DataFrame:
        return read_epochs(spark, known, schema).where(F.col("epoch") < epoch).select(F.col("shipment_id").alias("__known"))

    def record(rows: DataFrame, epoch: int) -> None:
        append_epoch(rows.select("shipment_id", *ATTRIBUTES), known, epoch)

    def process(batch: DataFrame, epoch: int) -> None:
        valid = valid_shipment_rows(batch, ports).where("shipment_id IS NOT NULL")
        newest = latest_per_key(valid.select(*SHIPMENT_COLUMNS, "batch_id"), ["shipment_id", "batch_id"], ["updated_at"], TIE_COLUMNS)
        first = newest.groupBy("shipment_id").agg(F.min_by(F.struct(*ATTRIBUTES), "batch_id").alias("a")).select("shipment_id", "a.*")
        earlier = attributes_before(epoch)
        record(first.join(earlier, first["shipment_id"] == earlier["__known"], "left_anti"), epoch)

    if not has_epoch(spark, known, START):
        record(start.where("shipment_id IS NOT NULL"), START)
    run_to_end(spark, changes.writeStream.foreachBatch(process), f"{folder}/changes-checkpoint", "shipment_attributes")
    arriving = spark.readStream.schema(schema).parquet(known).drop("epoch")
    joined = events.join(arriving, "shipment_id").select(*events.columns, *ATTRIBUTES)
    run_to_end(spark, joined.writeStream.format("parquet").option("path", f"{folder}/table"), f"{folder}/checkpoint", "event_enrichment")
    return spark.read.schema(joined.schema).parquet(f"{folder}/table")
