"""Finished voyages from the event stream, each reported once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightlake.plans.voyages import PAUSE_DAYS, VOYAGES, on_timeline, voyages
from freightlake.streaming.jobs import run_to_end

#: How far behind the newest scan an event may arrive and still count.
LATENESS_DAYS = 7


def stream_finished_voyages(events: DataFrame, sink: str, checkpoint: str, pause_days: int = PAUSE_DAYS,
                            lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Append each voyage to `sink` once no scan that still counts can prolong it.

    The state holds the open voyages alone. Scans over `lateness_days` days behind the newest one of earlier
    micro-batches are dropped if their voyage is closed.
    """
    finished = voyages(on_timeline(events).withWatermark("moment", f"{24 * lateness_days} hours"), pause_days)
    run_to_end(events.sparkSession, finished.writeStream.format("parquet").option("path", sink).outputMode("append"),
               checkpoint, "finished_voyages")
    return events.sparkSession.read.schema(VOYAGES).parquet(sink)
