"""Streaming jobs give the batch result whatever the micro-batch split, and survive restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from freightlake.jobs import streams
from freightlake.plans.events import EVENT_DEDUP_SQL
from freightlake.plans.gold import LATEST_EVENT_STATUS_SQL
from freightlake.plans.incremental import STREAM_SILVER_UPSERT_SQL
from freightlake.plans.silver import clean_shipments
from freightlake.sources.raw import RawTables
from freightlake.streaming import jobs as streaming
from freightlake.streaming.epochs import append_epoch, has_epoch
from freightlake.streaming.sources import change_stream, event_stream
from tests.feed import land_in_chunks
from tests.oracle import assert_matches_sql


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def event_feed(spark, source):
    """The raw events landed as five files in receipt order."""
    folder = tempfile.mkdtemp(prefix="event-feed-")
    land_in_chunks(RawTables(spark, source).events, folder, 5, "received_at")
    return folder


def _stream(spark, folder):
    return event_stream(spark, f"{folder}/*", table=None, max_files_per_trigger=1)


def test_latest_event_status_over_micro_batches(spark, source, event_feed):
    work = tempfile.mkdtemp(prefix="stream-latest-")
    out = streaming.stream_latest_event_status(_stream(spark, event_feed), f"{work}/t", f"{work}/c")
    assert_matches_sql(out, source, LATEST_EVENT_STATUS_SQL)


def test_event_dedup_over_micro_batches(spark, source, event_feed):
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    out = streaming.stream_event_dedup(_stream(spark, event_feed), f"{work}/t", f"{work}/c")
    assert_matches_sql(out, source, EVENT_DEDUP_SQL)


def test_port_hourly_and_alerts_over_micro_batches(spark, source, event_feed):
    work = tempfile.mkdtemp(prefix="stream-hourly-")
    hourly = streaming.stream_port_hourly_events(_stream(spark, event_feed), f"{work}/t", f"{work}/c")
    assert_matches_sql(hourly, source, streams.STREAM_PORT_HOURLY_EVENTS_SQL)
    alerts = streaming.stream_exception_alerts(_stream(spark, event_feed), f"{work}/a",
                                               f"{work}/alerts", f"{work}/c2")
    assert_matches_sql(alerts, source, streams.STREAM_EXCEPTION_ALERTS_SQL)
    first_alerts = spark.read.parquet(f"{work}/alerts")
    assert first_alerts.count() == alerts.count()
    assert first_alerts.select("shipment_id").distinct().count() == alerts.count()


def test_restart_from_checkpoint(spark, source, event_feed):
    """Half the feed, stop, then the rest: the same result as one run, nothing doubled."""
    work = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    chunks = sorted(os.listdir(event_feed))
    for name in chunks[:2]:
        shutil.copytree(os.path.join(event_feed, name), os.path.join(landing, name))
    streaming.stream_event_dedup(_stream(spark, landing), f"{work}/t", f"{work}/c")
    for name in chunks[2:]:
        shutil.copytree(os.path.join(event_feed, name), os.path.join(landing, name))
    out = streaming.stream_event_dedup(_stream(spark, landing), f"{work}/t", f"{work}/c")
    assert_matches_sql(out, source, EVENT_DEDUP_SQL)
    again = streaming.stream_event_dedup(_stream(spark, landing), f"{work}/t", f"{work}/c")
    assert again.count() == out.count()


def test_silver_from_change_feed_is_order_independent(spark, source):
    raw = RawTables(spark, source)
    work = tempfile.mkdtemp(prefix="stream-silver-")
    feed = os.path.join(work, "feed")
    # Newest batches first: the recency test must still keep the newest version.
    land_in_chunks(raw.changes, feed, 4, F.col("batch_id").desc())
    stream = change_stream(spark, f"{feed}/*", table=None, max_files_per_trigger=1)
    start = clean_shipments(raw.shipments, raw.ports)
    out = streaming.stream_silver_upsert(stream, raw.ports, start, f"{work}/t", f"{work}/c")
    assert_matches_sql(out, source, STREAM_SILVER_UPSERT_SQL)


def test_events_wait_for_their_shipment(spark, source, event_feed):
    """Events first, changes in two runs: the result is that of both streams whole, each event once."""
    raw = RawTables(spark, source)
    work = tempfile.mkdtemp(prefix="stream-enrich-")
    feed, landing = os.path.join(work, "feed"), os.path.join(work, "landing")
    chunks = [raw.changes.where(F.col("batch_id") <= 5), raw.changes.where(F.col("batch_id") > 5)]
    for number, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{feed}/chunk-{number}")
    start = clean_shipments(raw.shipments, raw.ports)
    counts = []
    for number in range(2):
        shutil.copytree(f"{feed}/chunk-{number}", f"{landing}/chunk-{number}")
        changes = change_stream(spark, f"{landing}/*", table=None, max_files_per_trigger=1)
        out = streaming.stream_event_enrichment(_stream(spark, event_feed), changes, raw.ports, start, f"{work}/job")
        counts.append(out.count())
    assert counts[0] < counts[1]
    assert_matches_sql(out, source, streams.STREAM_EVENT_ENRICHMENT_SQL)


def test_repeated_micro_batch_counts_once(spark):
    """A micro-batch written again after a restart replaces its rows; the newest value of a key counts."""
    folder, schema = os.path.join(tempfile.mkdtemp(prefix="epochs-"), "t"), "k string, v bigint"
    assert streaming.newest_values(spark, folder, schema, ["k"]).isEmpty()
    for epoch, rows in [(0, [("a", 1), ("b", 1)]), (1, [("a", 9)]), (1, [("a", 2), (None, 2)])]:
        append_epoch(spark.createDataFrame(rows, schema), folder, epoch)
    assert {tuple(r) for r in streaming.newest_values(spark, folder, schema, ["k"]).collect()} == {("a", 2), ("b", 1), (None, 2)}
    assert has_epoch(spark, folder, 1) and not has_epoch(spark, folder, 2)


def test_added_file_is_the_only_one_read(spark, source):
    """A table that gains a file resumes the job; one whose file is replaced starts it anew."""
    folder = tempfile.mkdtemp(prefix="landing-")
    events = RawTables(spark, source).events
    early = F.xxhash64("shipment_id") % 2 == 0
    events.where(early).coalesce(1).write.parquet(f"{folder}/raw_events.parquet")
    first = streams.stream_port_hourly_events(spark, folder)
    assert first.agg(F.sum("events")).first()[0] == events.where(early).count()
    time.sleep(0.05)
    events.where(~early).coalesce(1).write.mode("append").parquet(f"{folder}/raw_events.parquet")
    both = streams.stream_port_hourly_events(spark, folder)
    assert_matches_sql(both, source, streams.STREAM_PORT_HOURLY_EVENTS_SQL)
    assert both.inputFiles()[0].split("/table/")[0] == first.inputFiles()[0].split("/table/")[0]
    epochs = {path.split("epoch=")[1].split("/")[0] for path in both.inputFiles()}
    assert epochs == {"0", "1"}
    events.where(early).coalesce(1).write.mode("overwrite").parquet(f"{folder}/raw_events.parquet")
    anew = streams.stream_port_hourly_events(spark, folder)
    assert anew.agg(F.sum("events")).first()[0] == events.where(early).count()
