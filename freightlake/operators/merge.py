"""Keyed upserts of DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise if any key is NULL or occurs twice. Runs one aggregation over ``df``."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
             .filter((F.col("__rows") > 1) | any_null)
             .limit(1).collect())
    if bad:
        raise ValueError(f"{what} has NULL or repeated keys {keys}: {bad[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           validate: bool = True) -> DataFrame:
    """Replace matched target rows whole with source rows, insert new keys, keep the rest.

    There is no recency test and no delete. Keys must be unique and non-NULL in the
    source; with ``validate`` that is checked first. When the source keys are small,
    Spark broadcasts them to the anti join and the target is not shuffled.
    """
    keys = list(keys)
    if validate:
        assert_unique_keys(source, keys)
    source_rows = source.select(*target.columns)
    source_keys = source_rows.select(*[F.col(k).alias(f"__src_{k}") for k in keys])
    cond = [target[k] == source_keys[f"__src_{k}"] for k in keys]
    kept = target.join(source_keys, cond, "left_anti")
    return kept.unionByName(source_rows)
