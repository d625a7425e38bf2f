"""Previews: a few rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order_by`` when the result must repeat.

    With an order, Spark plans a per-partition top-n and one small merge, never a full sort.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
