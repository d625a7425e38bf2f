"""Data-quality counts. They report only; nothing here fails a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that break a rule (for which ``predicate`` is true)."""
    return df.filter(predicate)


def count_violations(df: DataFrame, predicate: Column, name: str = "violations") -> DataFrame:
    """One row, one column: the number of rows for which ``predicate`` is true."""
    return df.agg(F.count_if(predicate).cast("bigint").alias(name))


def key_frequencies(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Keys that occur in more than one row, with their row count (a HAVING filter)."""
    return key_frequencies(df, keys, name).filter(F.col(name) > 1)


def count_duplicate_keys(df: DataFrame, keys: Sequence[str],
                         name: str = "duplicate_keys") -> DataFrame:
    """One row: the number of keys occurring more than once (keys, not surplus rows)."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows), in a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return (counts.unpivot([], list(columns), "column_name", "null_rows")
                  .select(F.lit(table_name).alias("table_name"), "column_name", "null_rows"))


def schema_differences(spark: SparkSession, table_name: str, actual: Sequence[tuple[str, str]],
                       declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Differences between an actual and a declared (column, type) list.

    issue is ``missing`` (declared, absent), ``extra`` (present, undeclared) or ``type``.
    Works on schemas only, so it costs no scan.
    """
    actual_map = dict(actual)
    declared_map = dict(declared)
    rows = []
    for name, dtype in declared:
        if name not in actual_map:
            rows.append((table_name, name, dtype, None, "missing"))
        elif actual_map[name] != dtype:
            rows.append((table_name, name, dtype, actual_map[name], "type"))
    for name, dtype in actual:
        if name not in declared_map:
            rows.append((table_name, name, None, dtype, "extra"))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, "
              "actual_type string, issue string")


def type_name(dtype) -> str:
    """A Spark data type written the way declared schemas write it (string, int, ...)."""
    return dtype.simpleString()
