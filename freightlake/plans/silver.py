"""Silver layer: validated, newest shipment versions and clean dimensions.

Validation precedes deduplication: a shipment whose newest version is invalid keeps its
newest valid version. The weight filter is pushed into the Parquet scan by Catalyst; the
port checks are semi joins against the (small, broadcast) port codes; the newest version
is one struct aggregate per shipment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.operators.latest import distinct_by_key, latest_per_key
from freightlake.operators.references import reference_flag, require_reference
from freightlake.operators.replicate import replicate_rows
from freightlake.schemas import SHIPMENT_COLUMNS

# Tie rule: after updated_at, the remaining shipment columns in schema order.
TIE_COLUMNS = [c for c in SHIPMENT_COLUMNS if c not in ("shipment_id", "updated_at")]


def keep_positive(df: DataFrame, column: str = "weight_kg") -> DataFrame:
    """Rows with a strictly positive value; NULL, zero and negative values go."""
    return df.filter(F.col(column) > 0)


def valid_shipment_rows(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Shipment rows with a positive weight whose origin and destination are known ports."""
    positive = keep_positive(shipments)
    known_origin = require_reference(positive, "origin_port", ports, "port_code")
    return require_reference(known_origin, "dest_port", ports, "port_code")


def newest_versions(shipments: DataFrame) -> DataFrame:
    """Newest row per shipment_id by updated_at, ties broken by the other columns."""
    return latest_per_key(shipments, ["shipment_id"], ["updated_at"], TIE_COLUMNS)


def clean_shipments(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Silver shipments: positive weight, known ports, then the newest row per shipment."""
    return newest_versions(valid_shipment_rows(shipments, ports).select(*SHIPMENT_COLUMNS))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer_id, values unchanged."""
    return distinct_by_key(customers, ["customer_id"])


def port_dimension(ports: DataFrame) -> DataFrame:
    """One row per port_code, values unchanged."""
    return distinct_by_key(ports, ["port_code"])


def rejected_shipments(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Every raw row occurrence silver does not keep, with the first rule it fails.

    Reasons, in order: invalid_weight, unknown_origin_port, unknown_dest_port, superseded. The raw rows are
    read once and counted per distinct content. The row that silver keeps for a shipment is found among
    these counts and taken off; what is left is expanded to its number of occurrences.
    """
    flagged = reference_flag(shipments.select(*SHIPMENT_COLUMNS), "origin_port", ports,
                             "port_code", "__origin_ok")
    flagged = reference_flag(flagged, "dest_port", ports, "port_code", "__dest_ok")
    reason = (F.when(~F.coalesce(F.col("weight_kg") > 0, F.lit(False)), "invalid_weight")
               .when(~F.col("__origin_ok"), "unknown_origin_port")
               .when(~F.col("__dest_ok"), "unknown_dest_port"))
    counted = (flagged.groupBy(*SHIPMENT_COLUMNS, reason.alias("reject_reason"))
                      .agg(F.count(F.lit(1)).alias("__n")).checkpoint())
    kept = newest_versions(counted.where("reject_reason IS NULL").select(*SHIPMENT_COLUMNS)).select(
        F.col("shipment_id").alias("__sid"), F.struct(*SHIPMENT_COLUMNS).alias("__kept"))
    matched = counted.join(kept, counted["shipment_id"].eqNullSafe(kept["__sid"]), "left")
    is_kept = F.col("reject_reason").isNull() & F.struct(*SHIPMENT_COLUMNS).eqNullSafe(F.col("__kept"))
    surplus = matched.select(*SHIPMENT_COLUMNS, F.coalesce("reject_reason", F.lit("superseded")).alias("reject_reason"),
                             (F.col("__n") - F.when(is_kept, 1).otherwise(0)).alias("__n"))
    return replicate_rows(surplus, "__n")


TIE_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_COLUMNS)
SHIP_COLS_SQL = ", ".join(SHIPMENT_COLUMNS)


def silver_sql(source: str = "raw_shipments") -> str:
    """SQL for the silver rules applied to the shipment rows of ``source``."""
    return f"""
SELECT {SHIP_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id
                               ORDER BY updated_at DESC, {TIE_ORDER_SQL}) AS rn
  FROM {source}
  WHERE weight_kg > 0
    AND origin_port IN (SELECT port_code FROM raw_ports)
    AND dest_port IN (SELECT port_code FROM raw_ports)
) ranked WHERE rn = 1"""


SILVER_SHIPMENTS_SQL = silver_sql()

CUSTOMER_DIMENSION_SQL = """
SELECT DISTINCT customer_id, customer_name, country, industry, segment, created_at
FROM raw_customers"""

PORT_DIMENSION_SQL = """
SELECT DISTINCT port_code, port_name, country, region FROM raw_ports"""

REJECTED_SHIPMENTS_SQL = f"""
WITH flagged AS (
  SELECT s.*,
         coalesce(s.weight_kg > 0, false) AS weight_ok,
         s.origin_port IN (SELECT port_code FROM raw_ports WHERE port_code IS NOT NULL)
           AND s.origin_port IS NOT NULL AS origin_ok,
         s.dest_port IN (SELECT port_code FROM raw_ports WHERE port_code IS NOT NULL)
           AND s.dest_port IS NOT NULL AS dest_ok
  FROM raw_shipments s
), ranked AS (
  SELECT *, coalesce(weight_ok AND origin_ok AND dest_ok, false) AS valid,
         row_number() OVER (PARTITION BY shipment_id,
                                         coalesce(weight_ok AND origin_ok AND dest_ok, false)
                            ORDER BY updated_at DESC, {TIE_ORDER_SQL}) AS rn
  FROM flagged
)
SELECT {SHIP_COLS_SQL},
       CASE WHEN NOT weight_ok THEN 'invalid_weight'
            WHEN NOT coalesce(origin_ok, false) THEN 'unknown_origin_port'
            WHEN NOT coalesce(dest_ok, false) THEN 'unknown_dest_port'
            ELSE 'superseded' END AS reject_reason
FROM ranked
WHERE NOT valid OR rn > 1"""
