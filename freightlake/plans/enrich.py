"""Enrichment: port regions, customer attributes and the derived measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.operators.latest import distinct_by_key
from freightlake.operators.references import lookup
from freightlake.plans.silver import SILVER_SHIPMENTS_SQL

ENRICHED_COLUMNS_ADDED = ["origin_region", "dest_region", "customer_name", "segment", "industry",
                          "transit_hours", "on_time_flag", "delivered_flag",
                          "shipment_cost_usd", "shipment_date"]


def enrich_shipments(silver: DataFrame, ports: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """One row per silver row with port regions, derived measures and, if given, customer attributes.

    The port dimension is tiny and fixed, so its lookups broadcast. The customers are first cut to one row
    per id and stored: a join with a stored table, unlike one with an aggregate, lets adaptive execution
    split the rows of a hot customer over several tasks.
    """
    out = lookup(silver, "origin_port", ports, "port_code", {"region": "origin_region"})
    out = lookup(out, "dest_port", ports, "port_code", {"region": "dest_region"})
    if customers is not None:
        attributes = ["customer_name", "segment", "industry"]
        stored = distinct_by_key(customers.select("customer_id", *attributes), ["customer_id"]).checkpoint()
        out = out.join(stored, "customer_id", "left").select(*out.columns, *attributes)
    return out.withColumns({
        "transit_hours": measures.transit_hours(),
        "on_time_flag": measures.on_time_flag(),
        "delivered_flag": measures.delivered_flag(),
        "shipment_cost_usd": F.col("total_cost_usd"),
        "shipment_date": measures.shipment_date(),
    })


def enriched_sql(silver: str = SILVER_SHIPMENTS_SQL) -> str:
    """SQL for enrichment of the silver rows produced by the query ``silver``."""
    return f"""
WITH silver AS ({silver}),
ports AS (SELECT DISTINCT port_code, region FROM raw_ports),
customers AS (SELECT DISTINCT customer_id, customer_name, segment, industry FROM raw_customers)
SELECT s.*,
       op.region AS origin_region,
       dp.region AS dest_region,
       c.customer_name, c.segment, c.industry,
       (epoch_us(s.actual_arrival_ts) - epoch_us(s.actual_departure_ts)) / 3600000000.0::DOUBLE
         AS transit_hours,
       CAST(s.actual_arrival_ts <= s.planned_arrival_ts AS INTEGER) AS on_time_flag,
       CASE WHEN s.status = 'Delivered' THEN 1 ELSE 0 END AS delivered_flag,
       s.total_cost_usd AS shipment_cost_usd,
       CAST(s.planned_departure_ts AS DATE) AS shipment_date,
       epoch_us(s.actual_arrival_ts) - epoch_us(s.actual_departure_ts) AS transit_us
FROM silver s
LEFT JOIN ports op ON op.port_code = s.origin_port
LEFT JOIN ports dp ON dp.port_code = s.dest_port
LEFT JOIN customers c ON c.customer_id = s.customer_id"""


ENRICHED_SHIPMENTS_SQL = f"""
SELECT * EXCLUDE (transit_us) FROM ({enriched_sql()}) e"""
