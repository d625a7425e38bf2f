"""Streaming sources with declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.schemas import CHANGE_FIELDS, EVENT_FIELDS, struct_type


def file_stream(spark: SparkSession, folder: str, fields, table: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``, or only those of ``table`` in it, a single file or a folder of files."""
    reader = spark.readStream.schema(struct_type(fields))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a stream takes a single file only by a pattern
    return reader.parquet(f"{folder}/{{{table}}}" if table else folder)


def event_stream(spark: SparkSession, folder: str, table: str | None = "raw_events.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Tracking events as a stream, in file order (the feed writes in received_at order)."""
    return file_stream(spark, folder, EVENT_FIELDS, table, max_files_per_trigger)


def land_by_receipt(events: DataFrame, folder: str, chunks: int, rows_per_file: int = 2_000_000) -> int:
    """Write stored events as the feed delivered them: folders of files in order of receipt.

    The chunks are bounded by quantiles of received_at and written one after the other, so file times
    follow the feed and nothing is sorted. Events without a receipt time come first. Returns the number of
    files of each chunk, which a stream should read together.
    """
    start = dt.datetime(1970, 1, 1)
    micros = measures.micros_between(F.lit(str(start)).cast("timestamp_ntz"), F.col("received_at"))
    quantiles, rows = events.agg(F.percentile_approx(micros, [i / chunks for i in range(1, chunks)], 1000), F.count(F.lit(1))).first()
    files = max(-(-rows // (chunks * rows_per_file)), 1)
    bounds = [F.lit(str(start + dt.timedelta(microseconds=q))).cast("timestamp_ntz") for q in dict.fromkeys(quantiles or [])]
    received = F.col("received_at")
    for number, (low, high) in enumerate(zip([None, *bounds], [*bounds, None])):
        chunk = events.where(received > low) if low is not None else events
        if high is not None:
            chunk = chunk.where(received <= high if low is not None else received.isNull() | (received <= high))
        chunk.repartition(files).write.parquet(f"{folder}/chunk-{number:04d}")
    return files


def change_stream(spark: SparkSession, folder: str, table: str | None = "shipment_changes.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Shipment change rows as a stream."""
    return file_stream(spark, folder, CHANGE_FIELDS, table, max_files_per_trigger)
