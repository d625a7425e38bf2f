"""Repair proposals for port codes that no port has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.operators.near_codes import nearest_codes


def suggest_port_codes(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Per unknown port code: the shipment rows naming it, and the known code that was likely meant, if any."""
    named = shipments.select(F.explode(F.array("origin_port", "dest_port")).alias("port_code")).where("port_code IS NOT NULL")
    uses = named.groupBy("port_code").agg(F.count(F.lit(1)).alias("uses"))
    codes = ports.select("port_code").distinct()
    known = codes.join(uses, "port_code", "left").fillna(0, ["uses"])
    unknown = uses.join(codes, "port_code", "left_anti")
    return nearest_codes(unknown, known, "port_code")


SUGGEST_PORT_CODES_SQL = """
WITH uses AS (SELECT port_code, count(*) AS uses FROM (SELECT origin_port AS port_code FROM raw_shipments
              UNION ALL SELECT dest_port FROM raw_shipments) u WHERE port_code IS NOT NULL GROUP BY 1),
known AS (SELECT DISTINCT p.port_code, coalesce(uses, 0) AS uses FROM raw_ports p LEFT JOIN uses USING (port_code)),
unknown AS (SELECT * FROM uses WHERE port_code NOT IN (SELECT port_code FROM known)),
pairs AS (SELECT u.port_code, k.port_code AS suggested_code, k.uses,
                 levenshtein(upper(trim(u.port_code)), upper(trim(k.port_code))) AS edits FROM unknown u, known k),
ranked AS (SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY edits, uses DESC, suggested_code) AS place,
                  count(*) OVER (PARTITION BY port_code, edits) AS candidates FROM pairs WHERE edits <= 1)
SELECT u.port_code, u.uses, r.suggested_code, CAST(r.edits AS INT) AS edits, CAST(coalesce(r.candidates, 0) AS BIGINT) AS candidates
FROM unknown u LEFT JOIN ranked r ON r.port_code = u.port_code AND place = 1"""
