"""Alerts on shipments that have gone silent, from the event stream.

The first receipts of events form sessions per shipment: a session ends when its shipment is silent for too long,
and that is an alert. Sessions run on the feed's own clock, the newest receipt time so far, so that replays and
slow feeds give the same alerts as live ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.streaming.epochs import append_epoch, read_epochs
from freightlake.streaming.jobs import ARRIVAL_SCHEMA, append_first_arrivals, run_to_end

ALERTS = "shipment_id string, last_received_at timestamp_ntz, alert_at timestamp_ntz"
CLOCK = "received_at timestamp_ntz, epoch bigint"

#: A session that a 'Delivered' event belongs to outlasts every feed, and takes in what follows.
DELIVERED = f"{24 * 365 * 10_000} hours"


def stream_silence_alerts(events: DataFrame, sink: str, checkpoint: str, days: int = 21) -> DataFrame:
    """Append one row to `sink` for each time a shipment is not heard of for over `days` days.

    Repeated and re-sent events do not count as signs of life. Nothing is expected of a shipment after its
    'Delivered' event. Events must arrive in order of receipt; a silence that ends is reported once, and so is one
    that lasts. The feed's last millisecond is not yet past.

    A first query lets each event's first arrival through to `<sink>-arrivals` and notes the feed's clock, which
    repeated events move too. A second one keeps the open sessions in its state.
    """
    spark = events.sparkSession
    arrivals, clock = f"{sink}-arrivals", f"{sink}-clock"

    def process(batch: DataFrame, epoch: int) -> None:
        append_first_arrivals(batch, arrivals, epoch)
        append_epoch(batch.agg(F.max("received_at").alias("received_at")), clock, epoch)

    run_to_end(spark, events.writeStream.foreachBatch(process), f"{checkpoint}/arrivals", "silence_arrivals")

    def follow(folder: str, schema) -> DataFrame:
        return spark.readStream.schema(read_epochs(spark, folder, schema).schema).parquet(folder)

    # an event exactly at a session's end still belongs to it, so the watermark stays a millisecond behind the clock
    pause = F.when(F.lower("event_type") == "delivered", DELIVERED).otherwise(f"{24 * days} hours")
    heard = follow(arrivals, ARRIVAL_SCHEMA).select("shipment_id", "received_at", pause.alias("pause"))
    # rows without a pause move the watermark and belong to no session
    ticks = follow(clock, CLOCK).select(F.lit(None).cast("string").alias("shipment_id"), "received_at", F.lit("0 hours").alias("pause"))
    received = measures.micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("received_at"))
    timeline = heard.union(ticks).withColumn("moment", F.timestamp_micros(received)).withWatermark("moment", "1 millisecond")
    silences = timeline.groupBy("shipment_id", F.session_window("moment", F.col("pause"))).agg(F.max("received_at").alias("last_received_at"))
    alerts = silences.select("shipment_id", "last_received_at", (F.col("last_received_at") + F.make_dt_interval(F.lit(days))).alias("alert_at"))
    run_to_end(spark, alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{checkpoint}/silences", "silence_alerts")
    return spark.read.schema(ALERTS).parquet(sink)
