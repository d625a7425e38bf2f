"""Report jobs: lane, customer, shipment, event and quality reports over the raw tables.

Reports that start from silver compute it from the raw tables in the same plan, so each
report is one optimised Spark job reading only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlake.jobs.batch import enriched_plan, silver_plan
from freightlake.plans import checks, customers, events, gold, history, lanes, port_codes, shipments
from freightlake.sources.lake import Lake
from freightlake.sources.raw import RawTables


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    Lake.for_source(spark, source_dir)
    return RawTables(spark, source_dir)


# --- lanes ---------------------------------------------------------------------------

def top_spend_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten lanes (origin, destination, service level) with the most spend, ranked, with their KPIs."""
    raw = _raw(spark, source_dir)
    return lanes.top_spend_lanes(gold.lane_kpis(enriched_plan(raw)))


def region_pair_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lane KPIs rolled up to origin region, destination region and service level."""
    return lanes.region_pair_kpis(enriched_plan(_raw(spark, source_dir)))


def lane_kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, spend and on-time rate per region pair, per origin region and in total."""
    return lanes.lane_kpi_rollup(enriched_plan(_raw(spark, source_dir)))


def lane_unit_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lane and container type: weight, spend, spend per tonne and mean cost per km."""
    return lanes.lane_unit_costs(silver_plan(_raw(spark, source_dir)))


def arrival_delay_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lane, over arrived shipments: count, mean and worst arrival delay, late count."""
    return lanes.arrival_delay_by_lane(silver_plan(_raw(spark, source_dir)))


def transit_percentiles_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of transit hours per lane."""
    return lanes.transit_percentiles_by_lane(silver_plan(_raw(spark, source_dir)))


def approx_transit_percentiles_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched median and 90th percentile of transit hours per lane (rank error under 1%)."""
    return lanes.approx_transit_percentiles_by_lane(silver_plan(_raw(spark, source_dir)))


def approx_distinct_customers_per_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lane: shipments and distinct customers (counted exactly)."""
    return lanes.approx_distinct_customers_per_lane(silver_plan(_raw(spark, source_dir)))


def lane_rolling_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lane and departure day: shipments and spend over the trailing 28 days."""
    return lanes.lane_rolling_volume(silver_plan(_raw(spark, source_dir)))


def lane_network_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least number of lane hops between every ordered pair of connected ports."""
    return lanes.lane_network_hops(silver_plan(_raw(spark, source_dir)))


# --- customers -----------------------------------------------------------------------

def customer_segment_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment, industry and month: active customers, shipments, spend and rates."""
    raw = _raw(spark, source_dir)
    return customers.customer_segment_monthly(silver_plan(raw), raw.customers)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first, last and number of active months, shipments, spend, on-time rate."""
    raw = _raw(spark, source_dir)
    return customers.customer_lifetime_summary(silver_plan(raw), raw.customers)


def top_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty customers with the most spend, ranked, with their attributes."""
    raw = _raw(spark, source_dir)
    return customers.top_customers_by_spend(silver_plan(raw), raw.customers)


def customer_spend_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and month: spend, the previous calendar month's spend and the change."""
    return customers.customer_spend_month_over_month(silver_plan(_raw(spark, source_dir)))


def unknown_customer_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver shipments under customer codes missing from the customer table, per code."""
    raw = _raw(spark, source_dir)
    return customers.unknown_customer_shipments(silver_plan(raw), raw.customers)


# --- shipments -----------------------------------------------------------------------

def on_time_by_container_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Punctuality, delivery and transit by container type and service level."""
    return shipments.on_time_by_container_service(enriched_plan(_raw(spark, source_dir)))


def port_throughput_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port and day: actual departures from it and actual arrivals at it."""
    return shipments.port_throughput_daily(silver_plan(_raw(spark, source_dir)))


def status_distribution_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver shipments per month of planned departure and status, with the month's share."""
    return shipments.status_distribution_monthly(silver_plan(_raw(spark, source_dir)))


def overdue_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open silver shipments past their planned arrival with no arrival, as of 2025-12-01."""
    return shipments.overdue_shipments(silver_plan(_raw(spark, source_dir)))


def shipment_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipment with several raw rows: rows, versions, first/last version time, statuses."""
    return shipments.shipment_version_history(_raw(spark, source_dir).shipments)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often status moves from one value to another between consecutive raw versions."""
    return shipments.status_transitions(_raw(spark, source_dir).shipments)


def unknown_port_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose origin or destination is not a known port, per role and code."""
    raw = _raw(spark, source_dir)
    return shipments.unknown_port_report(raw.shipments, raw.ports)


def suggest_port_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each unknown port code in shipments, the known code that was most likely meant."""
    raw = _raw(spark, source_dir)
    return port_codes.suggest_port_codes(raw.shipments, raw.ports)


def latest_shipment_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest raw row per shipment, without validation."""
    return shipments.latest_shipment_versions(_raw(spark, source_dir).shipments)


def known_port_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose origin and destination are both known ports, repeats kept."""
    raw = _raw(spark, source_dir)
    return shipments.known_port_shipments(raw.shipments, raw.ports)


def freight_rating_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver shipments whose recorded base or total disagrees with the rate card, in cents."""
    return shipments.freight_rating_check(silver_plan(_raw(spark, source_dir)))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five silver shipments by shipment code."""
    return shipments.preview_rows(silver_plan(_raw(spark, source_dir)))


def shipments_without_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver shipments with no tracking event at all."""
    raw = _raw(spark, source_dir)
    return shipments.shipments_without_events(silver_plan(raw), raw.events)


def status_vs_latest_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver shipments counted by status and by the type of their newest event."""
    raw = _raw(spark, source_dir)
    return shipments.status_vs_latest_event(silver_plan(raw), gold.latest_event_status(raw.events))


# --- events --------------------------------------------------------------------------

def event_type_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event day and type as stored: event rows and distinct shipments."""
    return events.event_type_daily_counts(_raw(spark, source_dir).events)


def event_latency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per receipt day and port: events, events over a day late and the worst delay."""
    return events.event_latency_report(_raw(spark, source_dir).events)


def port_exception_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port: events, exception events and the exception share."""
    return events.port_exception_rates(_raw(spark, source_dir).events)


def approx_port_daily_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port and event day: event rows and distinct shipments (counted exactly)."""
    return events.approx_port_daily_shipments(_raw(spark, source_dir).events)


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events of shipments absent from the shipment table, and whether a change batch knows them."""
    raw = _raw(spark, source_dir)
    return events.orphan_events(raw.events, raw.shipments, raw.changes)


# --- quality -------------------------------------------------------------------------

def _declared_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {name: raw.table(name) for name in ["raw_shipments", "raw_customers", "raw_ports",
                                               "raw_events"]}


def invalid_weight_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw shipment rows with weight_kg <= 0 (NULL weights not counted)."""
    return checks.invalid_weight_count(_raw(spark, source_dir).shipments)


def invalid_weight_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw shipment rows with weight_kg <= 0, repeats kept."""
    return checks.invalid_weight_rows(_raw(spark, source_dir).shipments)


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment ids occurring in more than one raw row."""
    return checks.duplicate_key_count(_raw(spark, source_dir).shipments)


def duplicate_shipment_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment id occurring in more than one raw row, with its row count."""
    return checks.duplicate_shipment_ids(_raw(spark, source_dir).shipments)


def required_field_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every declared-required column, per raw table."""
    return checks.required_field_violations(_declared_tables(_raw(spark, source_dir)))


def schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between each raw table's columns and types and its declared schema."""
    return checks.schema_drift(spark, _declared_tables(_raw(spark, source_dir)))


# --- further operational reports ---------------------------------------------------------

def lane_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lane KPIs per calendar month of planned departure."""
    raw = _raw(spark, source_dir)
    return lanes.lane_monthly_kpis(silver_plan(raw), raw.ports)


def port_dwell_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port: mean and worst hours from a shipment's first Loaded to first Departed scan there."""
    return events.port_dwell_hours(_raw(spark, source_dir).events)


def in_transit_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments and weight under way to each port on each day, to plan terminal capacity."""
    return history.in_transit_daily(silver_plan(_raw(spark, source_dir)))


def backfill_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment milestones completed from tracking scans, so that transit covers more shipments."""
    raw = _raw(spark, source_dir)
    return history.backfill_milestones(silver_plan(raw), raw.events)


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each starting month ship again later, and what they spend."""
    return history.customer_retention_cohorts(silver_plan(_raw(spark, source_dir)))
