"""Stage folders: Parquet files exported for a downstream serving load, and typed loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def export_stage(df: DataFrame, folder: str) -> str:
    """Write ``df`` as Parquet files into the new stage folder ``folder`` and return it."""
    df.write.parquet(folder)
    return folder


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Scan every Parquet file of a stage with the schema stored in the files."""
    return spark.read.parquet(path)


def typed_select(df: DataFrame, fields: list[tuple[str, str]],
                 conversions: dict[str, Column] | None = None) -> DataFrame:
    """Pick fields by name, cast them to the serving types and drop everything else.

    A field missing from ``df`` is an error rather than a column of NULLs. ``conversions``
    replaces the plain cast for individual fields.
    """
    missing = [name for name, _ in fields if name not in df.columns]
    if missing:
        raise ValueError(f"staged data lacks required fields: {', '.join(missing)}")
    conversions = conversions or {}
    return df.select(*[
        conversions.get(name, F.col(name).cast(dtype)).alias(name) for name, dtype in fields
    ])
