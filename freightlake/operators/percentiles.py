"""Exact nearest-rank percentiles per group.

The value at rank ceil(q x n) is found from a histogram: rows are first counted per
(group, value) with a map-side partial aggregate, and the running count is then taken
over the distinct values of each group only. Work per group is bounded by its number of
distinct values, not its rows, so a group holding a third of all rows stays cheap as
long as its values repeat (times measured in whole units always do).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 quantiles: dict[str, float], count_name: str = "n") -> DataFrame:
    """Per group: the row count and, for each named q, the value at rank ceil(q x n)."""
    group_cols = list(group_cols)
    hist = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__c")))
    by_value = Window.partitionBy(*group_cols).orderBy(value_col) \
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    ranked = (hist.withColumn("__cum", F.sum("__c").over(by_value))
                  .withColumn("__n", F.sum("__c").over(whole)))
    aggs = [F.first("__n").alias(count_name)]
    for name, q in quantiles.items():
        # ceil(q x n) in exact integer arithmetic: q is turned into a fraction first.
        num, den = _fraction(q)
        target = F.floor((F.col("__n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col(value_col))).alias(name))
    return ranked.groupBy(*group_cols).agg(*aggs)


def _fraction(q: float, den: int = 1_000_000) -> tuple[int, int]:
    num = round(q * den)
    g = math.gcd(num, den)
    return num // g, den // g


def exact_median(df: DataFrame, value_col: str) -> DataFrame:
    """One row, one column ``median``: the middle value, or the mean of the two middle values.

    Computed from a histogram of distinct values, so the ordering step handles one row per
    distinct value (bounded by the value domain), never all rows in one task.
    """
    hist = (df.filter(F.col(value_col).isNotNull())
              .groupBy(value_col).agg(F.count(F.lit(1)).alias("__c")))
    running = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("__cum", F.sum("__c").over(running))
                  .withColumn("__n", F.sum("__c").over(Window.partitionBy())))
    lower = F.floor((F.col("__n") + 1) / 2)
    upper = F.floor((F.col("__n") + 2) / 2)
    picked = ranked.agg(F.min(F.when(F.col("__cum") >= lower, F.col(value_col))).alias("__lo"),
                        F.min(F.when(F.col("__cum") >= upper, F.col(value_col))).alias("__hi"))
    return picked.select(((F.col("__lo") + F.col("__hi")) / 2).alias("median"))
