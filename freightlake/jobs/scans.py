"""Jobs over tracking scans: contradictions, exposure to exceptions, versions as of each scan, stored estimates,
voyages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.plans import history, scans, voyages
from freightlake.sources.lake import Lake
from freightlake.sources.raw import RawTables


def scan_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scans that contradict their shipment's course, such as loading twice or departing after arrival."""
    return scans.scan_order_violations(RawTables(spark, source_dir).events)


def exception_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exception scan, the number of shipments lying at that port at that moment."""
    return scans.exception_exposure(RawTables(spark, source_dir).events)


def event_shipment_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tracking event with the shipment version valid when it happened."""
    raw = RawTables(spark, source_dir)
    return history.event_shipment_state(raw.events, history.shipment_history(raw.shipments, raw.changes, raw.ports))


def port_period_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipments and receipt delays per port, answered from the stored table port_day_summaries."""
    summaries = Lake.for_source(spark, source_dir).write_table(
        scans.port_day_summaries(RawTables(spark, source_dir).events), "port_day_summaries")
    return scans.period_estimates(summaries, F.trunc("day", "month").alias("month"))


def shipment_voyages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment's scans split into voyages at pauses of over 14 days."""
    return voyages.voyages(voyages.on_timeline(RawTables(spark, source_dir).events))
