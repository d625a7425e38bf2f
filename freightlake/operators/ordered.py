"""Joins that depend on the order of rows in time.

The rows of a key are scanned day by day: a window runs over each (key, day), and what earlier days leave
behind is carried over from one summary row per day. So no task holds all rows of a busy key, and the
work grows with the rows, never with pairs of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scan(rows: DataFrame, order: list, within: Column, summary: Column, carry: Column) -> DataFrame:
    """Rows that have a `row`, with `found` in their key and day so far and `carried` over from earlier days."""
    rows = rows.withColumn("day", F.col("at").cast("date"))
    so_far = Window.partitionBy("key", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("key", "day").agg(summary.alias("summary")).select("key", "day", carry.over(earlier).alias("carried"))
    return rows.withColumn("found", within.over(so_far)).where("row IS NOT NULL").join(days, ["key", "day"], "left")


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, values: dict[str, str]) -> DataFrame:
    """Each left row with values of the newest right row of its key at or before its own time.

    `values` maps columns of the right table to names in the result. They are NULL where no right row is that
    early. Of right rows with the same key and time, the one greatest on the values counts. A NULL key or time
    matches nothing.
    """
    version = F.struct(F.col(right_time).alias("at"), *[F.col(column).alias(name) for column, name in values.items()])
    rows = left.select(F.col(key).alias("key"), F.col(left_time).alias("at"), F.struct("*").alias("row")).unionByName(
        right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
             .select(F.col(key).alias("key"), F.col(right_time).alias("at"), version.alias("version")), allowMissingColumns=True)
    found = _scan(rows, ["at", F.col("row").isNotNull(), "version"], F.last("version", ignorenulls=True), F.max("version"),
                  F.last("summary", ignorenulls=True))
    newest = F.coalesce("found", "carried")
    return found.select("row.*", *[newest[name].alias(name) for name in values.values()])


def count_covering(points: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str, name: str) -> DataFrame:
    """Each point with the number (`name`) of intervals of its key that hold its time, both ends included.

    An interval counts up at its start and down after its end, so points and intervals never meet in pairs.
    """
    ends = F.inline(F.array(F.struct(F.col(start).alias("at"), F.lit(0).alias("place"), F.lit(1).alias("step")),
                            F.struct(F.col(end).alias("at"), F.lit(2).alias("place"), F.lit(-1).alias("step"))))
    rows = points.select(F.col(key).alias("key"), F.col(time).alias("at"), F.lit(1).alias("place"), F.lit(0).alias("step"),
                         F.struct("*").alias("row")).unionByName(intervals.select(F.col(key).alias("key"), ends), allowMissingColumns=True)
    found = _scan(rows, ["at", "place"], F.sum("step"), F.sum("step"), F.sum("summary"))
    return found.select("row.*", (F.col("found") + F.coalesce("carried", F.lit(0))).alias(name))
