"""Newest row per key, with a total tie rule.

The newest row is chosen with a single ``max(struct(order..., rest...))`` aggregate: the
struct compares field by field with NULL lowest, so ties on the ordering columns fall to
the remaining columns in schema order and exact repeats collapse. Because it is an
aggregate, Spark combines map-side before the shuffle, so a hot key costs one partial
row per task instead of all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__newest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest on ``order_by``, then on ``tie_break``.

    ``tie_break`` defaults to all other columns in schema order. The output keeps the
    input's columns and their order.
    """
    keys = list(keys)
    order_by = list(order_by)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = order_by + [c for c in tie_break if c not in order_by]
    carried = [c for c in df.columns if c not in keys and c not in ranked]
    picked = (df.groupBy(*keys)
                .agg(F.max(F.struct(*[F.col(c) for c in ranked + carried])).alias(_PICK)))
    return picked.select(*[
        F.col(c) if c in keys else F.col(f"{_PICK}.{c}").alias(c) for c in df.columns
    ])


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; where rows with one key differ, the greatest row wins."""
    return latest_per_key(df, keys, order_by=[c for c in df.columns if c not in keys][:1])
