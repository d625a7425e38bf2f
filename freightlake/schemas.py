"""Declared schemas of the raw inputs and the typed serving tables.

Every schema is written once, as an ordered list of (column, Spark SQL type) pairs, so that
the same declaration drives conforming, CSV reads, drift checks and typed serving loads.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Shipment versions: the 17 columns shared by raw_shipments, shipment_changes and silver.
SHIPMENT_FIELDS: list[tuple[str, str]] = [
    ("shipment_id", "string"),
    ("customer_id", "string"),
    ("origin_port", "string"),
    ("dest_port", "string"),
    ("service_level", "string"),
    ("container_type", "string"),
    ("weight_kg", "double"),
    ("distance_km", "int"),
    ("base_cost_usd", "double"),
    ("fuel_surcharge_usd", "double"),
    ("total_cost_usd", "double"),
    ("planned_departure_ts", "timestamp_ntz"),
    ("actual_departure_ts", "timestamp_ntz"),
    ("planned_arrival_ts", "timestamp_ntz"),
    ("actual_arrival_ts", "timestamp_ntz"),
    ("status", "string"),
    ("updated_at", "timestamp_ntz"),
]

CUSTOMER_FIELDS: list[tuple[str, str]] = [
    ("customer_id", "string"),
    ("customer_name", "string"),
    ("country", "string"),
    ("industry", "string"),
    ("segment", "string"),
    ("created_at", "timestamp_ntz"),
]

PORT_FIELDS: list[tuple[str, str]] = [
    ("port_code", "string"),
    ("port_name", "string"),
    ("country", "string"),
    ("region", "string"),
]

# The declared event schema has five columns; received_at is delivered by the feed on top.
EVENT_DECLARED_FIELDS: list[tuple[str, str]] = [
    ("shipment_id", "string"),
    ("event_ts", "timestamp_ntz"),
    ("event_type", "string"),
    ("event_location_port", "string"),
    ("event_notes", "string"),
]
EVENT_FIELDS: list[tuple[str, str]] = EVENT_DECLARED_FIELDS + [("received_at", "timestamp_ntz")]

CHANGE_FIELDS: list[tuple[str, str]] = SHIPMENT_FIELDS + [
    ("batch_id", "bigint"),
    ("ingested_at", "timestamp_ntz"),
]

SHIPMENT_COLUMNS = [name for name, _ in SHIPMENT_FIELDS]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_IDENTITY = [name for name, _ in EVENT_DECLARED_FIELDS]

# Columns that may be NULL by declaration; every other declared column is required.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "raw_shipments": {"actual_departure_ts", "actual_arrival_ts"},
    "raw_customers": set(),
    "raw_ports": set(),
    "raw_events": {"event_notes", "received_at"},
}

# Raw table name -> full stored schema (what the feed delivers).
RAW_TABLES: dict[str, list[tuple[str, str]]] = {
    "raw_shipments": SHIPMENT_FIELDS,
    "raw_customers": CUSTOMER_FIELDS,
    "raw_ports": PORT_FIELDS,
    "raw_events": EVENT_FIELDS,
    "shipment_changes": CHANGE_FIELDS,
}

# Raw table name -> declared schema (what the pipeline relies on).
DECLARED_TABLES: dict[str, list[tuple[str, str]]] = {
    "raw_shipments": SHIPMENT_FIELDS,
    "raw_customers": CUSTOMER_FIELDS,
    "raw_ports": PORT_FIELDS,
    "raw_events": EVENT_DECLARED_FIELDS,
}

# Serving schemas: column -> type of the typed serving tables.
LANE_KPI_FIELDS: list[tuple[str, str]] = [
    ("origin_port", "string"),
    ("origin_region", "string"),
    ("dest_port", "string"),
    ("dest_region", "string"),
    ("service_level", "string"),
    ("shipments", "bigint"),
    ("avg_transit_hours", "double"),
    ("on_time_rate", "double"),
    ("total_spend_usd", "double"),
]
CUSTOMER_KPI_FIELDS: list[tuple[str, str]] = [
    ("customer_id", "string"),
    ("customer_name", "string"),
    ("segment", "string"),
    ("industry", "string"),
    ("month", "date"),
    ("shipments", "bigint"),
    ("total_spend_usd", "double"),
    ("avg_shipment_cost_usd", "double"),
    ("on_time_rate", "double"),
    ("delivered_rate", "double"),
]
EVENT_STATUS_FIELDS: list[tuple[str, str]] = [
    ("shipment_id", "string"),
    ("latest_event_ts", "timestamp_ntz"),
    ("latest_event_type", "string"),
    ("latest_event_location_port", "string"),
    ("latest_event_notes", "string"),
]


def ddl(fields: list[tuple[str, str]]) -> str:
    """Spark DDL string, such as ``"a string, b int"``, for an ordered field list."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields)


def struct_type(fields: list[tuple[str, str]]) -> StructType:
    """StructType for an ordered field list."""
    return StructType.fromDDL(ddl(fields))
