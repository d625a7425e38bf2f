"""The late-event stream over a feed in order of receipt matches a brute-force watermark replay."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from freightlake.jobs import streams
from freightlake.sources.raw import RawTables
from freightlake.streaming import jobs as streaming
from freightlake.streaming.sources import event_stream, land_by_receipt


def _replay(chunks, lateness):
    """Spark's rules for one-hour windows in append mode. Batch i evicts (emits) windows
    ending at or before its watermark W_i, the greatest event time of earlier batches minus
    ``lateness``; it drops as late the rows whose window ends at or before the watermark of
    the batch before, W_(i-1). A final batch without data evicts with the last watermark.
    Returns the emitted events per window, summed over repeated emissions."""
    epoch = dt.datetime(1970, 1, 1)
    watermark, late_mark = epoch, epoch
    seen_max = None
    state, emitted = Counter(), Counter()

    def evict(mark):
        for key in [k for k in state if k[1] + dt.timedelta(hours=1) <= mark]:
            emitted[key] += state.pop(key)

    for rows in chunks:
        for port, ts in rows:
            start = ts.replace(minute=0, second=0, microsecond=0)
            if start + dt.timedelta(hours=1) > late_mark:
                state[(port, start)] += 1
        evict(watermark)
        top = max(ts for _, ts in rows)
        seen_max = top if seen_max is None else max(seen_max, top)
        late_mark, watermark = watermark, max(watermark, seen_max - lateness)
    evict(watermark)
    return dict(emitted)


def test_matches_watermark_replay(spark, sf_medium):
    run = tempfile.mkdtemp(prefix="late-drop-run-")
    land_by_receipt(RawTables(spark, sf_medium).events.coalesce(1), f"{run}/feed", 8)
    chunks = [[(r.event_location_port, r.event_ts) for r in
               spark.read.parquet(f"{run}/feed/{name}").select("event_location_port", "event_ts").collect()]
              for name in sorted(os.listdir(f"{run}/feed"))]
    assert sum(map(len, chunks)) == RawTables(spark, sf_medium).events.count()
    stream = event_stream(spark, f"{run}/feed/*", table=None, max_files_per_trigger=1)
    out = streaming.stream_late_event_drop(stream, f"{run}/table", f"{run}/checkpoint")
    got = {(r.event_location_port, r.window_start): r.events for r in out.collect()}
    assert got == _replay(chunks, dt.timedelta(days=2))
    assert sum(got.values()) < sum(map(len, chunks))


def test_job_lays_out_the_stored_events(spark, sf_small):
    assert streams.stream_late_event_drop(spark, sf_small, chunks=3).count() > 0
