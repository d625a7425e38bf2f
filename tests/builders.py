"""Small hand-built input tables for unit tests."""

from __future__ import annotations

import datetime as dt

from freightlake.schemas import (CUSTOMER_FIELDS, EVENT_FIELDS, PORT_FIELDS, SHIPMENT_FIELDS,
                                 struct_type)


def ts(text: str | None) -> dt.datetime | None:
    """A zone-less time from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM'."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt)


def ports(spark, rows):
    """rows: (port_code, region); name and country are filled in."""
    data = [(code, f"Port {code}", "Somewhere", region) for code, region in rows]
    return spark.createDataFrame(data, struct_type(PORT_FIELDS))


def customers(spark, rows):
    """rows: (customer_id, customer_name, segment, industry)."""
    data = [(cid, name, "Nowhere", industry, segment, ts("2024-01-01"))
            for cid, name, segment, industry in rows]
    return spark.createDataFrame(data, struct_type(CUSTOMER_FIELDS))


def shipment(shipment_id, customer_id, origin, dest, service, weight, total, planned_dep,
             actual_dep, planned_arr, actual_arr, status, updated, container="40GP",
             distance=1000, base=None, fuel=None):
    base = total if base is None else base
    fuel = 0.0 if fuel is None else fuel
    return (shipment_id, customer_id, origin, dest, service, container,
            None if weight is None else float(weight), distance, float(base), float(fuel),
            float(total), ts(planned_dep), ts(actual_dep), ts(planned_arr), ts(actual_arr),
            status, ts(updated))


def shipments(spark, rows):
    return spark.createDataFrame(rows, struct_type(SHIPMENT_FIELDS))


def events(spark, rows):
    """rows: (shipment_id, event_ts, event_type, port, notes[, received_at])."""
    data = []
    for r in rows:
        sid, when, kind, port, notes = r[:5]
        received = r[5] if len(r) > 5 else when
        data.append((sid, ts(when), kind, port, notes, ts(received)))
    return spark.createDataFrame(data, struct_type(EVENT_FIELDS))
