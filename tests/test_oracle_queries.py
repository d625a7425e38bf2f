"""Every job with a SQL form agrees with DuckDB running that SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from freightlake.jobs import batch, reports, scans, streams
from freightlake.plans import (checks, customers, enrich, events, gold, history, lanes, shipments,
                               silver)
from freightlake.plans import port_codes, voyages
from freightlake.plans import scans as scan_plans
from tests.oracle import assert_matches_sql

CASES = [
    (batch.silver_shipments, silver.SILVER_SHIPMENTS_SQL),
    (batch.enriched_shipments, enrich.ENRICHED_SHIPMENTS_SQL),
    (batch.lane_kpis, gold.LANE_KPIS_SQL),
    (batch.customer_monthly_kpis, gold.CUSTOMER_MONTHLY_KPIS_SQL),
    (batch.latest_event_status, gold.LATEST_EVENT_STATUS_SQL),
    (batch.rejected_shipments, silver.REJECTED_SHIPMENTS_SQL),
    (batch.customer_dimension, silver.CUSTOMER_DIMENSION_SQL),
    (batch.port_dimension, silver.PORT_DIMENSION_SQL),
    (batch.event_dedup, events.EVENT_DEDUP_SQL),
    (batch.archive_events_by_day, events.ARCHIVE_EVENTS_BY_DAY_SQL),
    (reports.top_spend_lanes, lanes.TOP_SPEND_LANES_SQL),
    (reports.region_pair_kpis, lanes.REGION_PAIR_KPIS_SQL),
    (reports.lane_kpi_rollup, lanes.LANE_KPI_ROLLUP_SQL),
    (reports.lane_unit_costs, lanes.LANE_UNIT_COSTS_SQL),
    (reports.arrival_delay_by_lane, lanes.ARRIVAL_DELAY_BY_LANE_SQL),
    (reports.transit_percentiles_by_lane, lanes.TRANSIT_PERCENTILES_BY_LANE_SQL),
    (reports.lane_rolling_volume, lanes.LANE_ROLLING_VOLUME_SQL),
    (reports.lane_network_hops, lanes.LANE_NETWORK_HOPS_SQL),
    (reports.customer_segment_monthly, customers.CUSTOMER_SEGMENT_MONTHLY_SQL),
    (reports.customer_lifetime_summary, customers.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (reports.top_customers_by_spend, customers.TOP_CUSTOMERS_BY_SPEND_SQL),
    (reports.customer_spend_month_over_month, customers.CUSTOMER_SPEND_MONTH_OVER_MONTH_SQL),
    (reports.unknown_customer_shipments, customers.UNKNOWN_CUSTOMER_SHIPMENTS_SQL),
    (reports.on_time_by_container_service, shipments.ON_TIME_BY_CONTAINER_SERVICE_SQL),
    (reports.port_throughput_daily, shipments.PORT_THROUGHPUT_DAILY_SQL),
    (reports.status_distribution_monthly, shipments.STATUS_DISTRIBUTION_MONTHLY_SQL),
    (reports.overdue_shipments, shipments.OVERDUE_SHIPMENTS_SQL),
    (reports.shipment_version_history, shipments.SHIPMENT_VERSION_HISTORY_SQL),
    (reports.status_transitions, shipments.STATUS_TRANSITIONS_SQL),
    (reports.unknown_port_report, shipments.UNKNOWN_PORT_REPORT_SQL),
    (reports.suggest_port_codes, port_codes.SUGGEST_PORT_CODES_SQL),
    (scans.shipment_voyages, voyages.SHIPMENT_VOYAGES_SQL),
    (streams.stream_finished_voyages, streams.STREAM_FINISHED_VOYAGES_SQL),
    (reports.latest_shipment_versions, shipments.LATEST_SHIPMENT_VERSIONS_SQL),
    (reports.known_port_shipments, shipments.KNOWN_PORT_SHIPMENTS_SQL),
    (reports.freight_rating_check, shipments.FREIGHT_RATING_CHECK_SQL),
    (reports.preview_rows, shipments.PREVIEW_ROWS_SQL),
    (reports.shipments_without_events, shipments.SHIPMENTS_WITHOUT_EVENTS_SQL),
    (reports.status_vs_latest_event, shipments.STATUS_VS_LATEST_EVENT_SQL),
    (reports.event_type_daily_counts, events.EVENT_TYPE_DAILY_COUNTS_SQL),
    (reports.event_latency_report, events.EVENT_LATENCY_REPORT_SQL),
    (reports.port_exception_rates, events.PORT_EXCEPTION_RATES_SQL),
    (reports.orphan_events, events.ORPHAN_EVENTS_SQL),
    (reports.invalid_weight_count, checks.INVALID_WEIGHT_COUNT_SQL),
    (reports.invalid_weight_rows, checks.INVALID_WEIGHT_ROWS_SQL),
    (reports.duplicate_key_count, checks.DUPLICATE_KEY_COUNT_SQL),
    (reports.duplicate_shipment_ids, checks.DUPLICATE_SHIPMENT_IDS_SQL),
    (reports.required_field_violations, checks.REQUIRED_FIELD_VIOLATIONS_SQL),
    (reports.lane_monthly_kpis, lanes.LANE_MONTHLY_KPIS_SQL),
    (reports.port_dwell_hours, events.PORT_DWELL_HOURS_SQL),
    (reports.in_transit_daily, history.IN_TRANSIT_DAILY_SQL),
    (reports.backfill_milestones, history.BACKFILL_MILESTONES_SQL),
    (reports.customer_retention_cohorts, history.CUSTOMER_RETENTION_COHORTS_SQL),
    (batch.shipment_history, history.SHIPMENT_HISTORY_SQL),
    (scans.scan_order_violations, scan_plans.SCAN_ORDER_VIOLATIONS_SQL),
    (scans.exception_exposure, scan_plans.EXCEPTION_EXPOSURE_SQL),
    (scans.event_shipment_state, history.EVENT_SHIPMENT_STATE_SQL),
    (streams.stream_silence_alerts, streams.STREAM_SILENCE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    if not os.path.isdir(source):
        pytest.skip(f"{source} is absent")
    assert_matches_sql(job(spark, source), source, sql)
