"""Reference checks and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.operators.latest import distinct_by_key


def require_reference(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals some ``ref.ref_column`` exactly.

    A left semi join: it never multiplies rows, NULL never matches, and the output keeps
    the input's columns in order. The reference side is planned as a broadcast when
    Spark's size estimate, or the adaptive runtime size, is below the broadcast threshold.
    """
    codes = ref.select(F.col(ref_column).alias("__ref_code"))
    return df.join(codes, df[column] == codes["__ref_code"], "left_semi")


def reference_flag(df: DataFrame, column: str, ref: DataFrame, ref_column: str,
                   flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` equals some ``ref.ref_column`` exactly."""
    codes = ref.select(F.col(ref_column).alias("__ref_code")).distinct() \
               .withColumn("__ref_hit", F.lit(True))
    joined = df.join(codes, df[column] == codes["__ref_code"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("__ref_hit"), F.lit(False))) \
                 .drop("__ref_code", "__ref_hit")


def lookup(df: DataFrame, key: str, dim: DataFrame, dim_key: str,
           columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Left-join attributes of a dimension, cut first to one row per key.

    ``columns`` lists dimension columns, or maps them to output names. Unmatched or NULL
    keys keep their row with NULL attributes.
    """
    mapping = dict(columns) if isinstance(columns, dict) else {c: c for c in columns}
    one_per_key = distinct_by_key(dim.select(dim_key, *mapping.keys()), [dim_key])
    renamed = one_per_key.select(F.col(dim_key).alias("__dim_key"),
                                 *[F.col(src).alias(dst) for src, dst in mapping.items()])
    joined = df.join(renamed, df[key] == renamed["__dim_key"], "left")
    return joined.select(*df.columns, *mapping.values())
