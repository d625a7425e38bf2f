"""Quality reports on the raw tables: weight rule, duplicate keys, required fields, drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import quality
from freightlake.schemas import DECLARED_TABLES, OPTIONAL_COLUMNS, SHIPMENT_COLUMNS
from freightlake.plans.silver import SHIP_COLS_SQL



def weight_rule_broken():
    """The weight rule fails: weight_kg <= 0. NULL is neither valid nor counted here."""
    return F.col("weight_kg") <= 0


def invalid_weight_count(shipments: DataFrame) -> DataFrame:
    """One row: raw rows with weight_kg <= 0 (NULL weights are not counted)."""
    return quality.count_violations(shipments, weight_rule_broken())


def invalid_weight_rows(shipments: DataFrame) -> DataFrame:
    """The raw rows with weight_kg <= 0, repeats kept."""
    return quality.violations(shipments.select(*SHIPMENT_COLUMNS), weight_rule_broken())


def duplicate_key_count(shipments: DataFrame) -> DataFrame:
    """One row: shipment ids occurring in more than one raw row."""
    return quality.count_duplicate_keys(shipments, ["shipment_id"])


def duplicate_shipment_ids(shipments: DataFrame) -> DataFrame:
    """Each shipment id occurring in more than one raw row, with its row count."""
    return quality.duplicate_keys(shipments, ["shipment_id"])


def required_field_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared-required column, per raw table (one scan per table)."""
    parts = []
    for name, fields in DECLARED_TABLES.items():
        required = [c for c, _ in fields if c not in OPTIONAL_COLUMNS[name]]
        parts.append(quality.null_counts(tables[name], required, name))
    return reduce(DataFrame.unionByName, parts)


def schema_drift(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every difference between a raw table's columns and types and its declared schema."""
    parts = []
    for name, declared in DECLARED_TABLES.items():
        actual = [(f.name, quality.type_name(f.dataType)) for f in tables[name].schema.fields]
        parts.append(quality.schema_differences(spark, name, actual, declared))
    return reduce(DataFrame.unionByName, parts)


INVALID_WEIGHT_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE weight_kg <= 0) AS BIGINT) AS violations FROM raw_shipments"""

INVALID_WEIGHT_ROWS_SQL = f"""
SELECT {SHIP_COLS_SQL} FROM raw_shipments WHERE weight_kg <= 0"""

DUPLICATE_KEY_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS duplicate_keys FROM (
  SELECT shipment_id FROM raw_shipments GROUP BY 1 HAVING count(*) > 1) d"""

DUPLICATE_SHIPMENT_IDS_SQL = """
SELECT shipment_id, CAST(count(*) AS BIGINT) AS rows FROM raw_shipments GROUP BY 1 HAVING count(*) > 1"""


def _required_sql() -> str:
    selects = []
    for name, fields in DECLARED_TABLES.items():
        for col, _ in fields:
            if col in OPTIONAL_COLUMNS[name]:
                continue
            selects.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                           f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows "
                           f"FROM {name}")
    return "\nUNION ALL\n".join(selects)


REQUIRED_FIELD_VIOLATIONS_SQL = _required_sql()
