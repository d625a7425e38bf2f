"""Derived measures and exact aggregates.

Time differences are taken as exact microsecond counts of the interval between two
zone-less timestamps, so they never depend on the session time zone or daylight saving.
Sums of money are exact decimal sums of cents; means of hours divide an exact integer sum
of microseconds. Results are therefore identical however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return ((_col(end) - _col(start)).cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")


def hours_from_micros(micros: str | Column) -> Column:
    return _col(micros) / F.lit(MICROS_PER_HOUR)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``, negative when ``end`` is earlier."""
    return hours_from_micros(micros_between(start, end))


def transit_micros() -> Column:
    return micros_between("actual_departure_ts", "actual_arrival_ts")


def transit_hours() -> Column:
    """Actual arrival minus actual departure in hours; NULL if either is missing."""
    return hours_between("actual_departure_ts", "actual_arrival_ts")


def on_time_flag() -> Column:
    """1 if the actual arrival is at or before the planned one, 0 if later, NULL if not arrived."""
    return (F.col("actual_arrival_ts") <= F.col("planned_arrival_ts")).cast("int")


def delivered_flag() -> Column:
    """1 if the status is exactly 'Delivered', else 0."""
    return F.when(F.col("status") == F.lit("Delivered"), 1).otherwise(0)


def shipment_date() -> Column:
    """Calendar date of the planned departure."""
    return F.col("planned_departure_ts").cast("date")


def month_of(c: str | Column) -> Column:
    """First day of the calendar month of a date or zone-less timestamp."""
    return F.trunc(_col(c).cast("date"), "month")


def money_sum(c: str | Column) -> Column:
    """Exact sum of a dollar amount with two decimals, as a double."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def money_mean(c: str | Column) -> Column:
    """Mean of a dollar amount: exact sum divided by the number of non-NULL values."""
    return F.try_divide(money_sum(c), F.count(_col(c)).cast("double"))


def mean_hours(micros: str | Column) -> Column:
    """Mean, in hours, of a microsecond column; NULL when it has no values."""
    m = _col(micros)
    return F.try_divide(F.sum(m).cast("double"), F.count(m).cast("double")) / F.lit(MICROS_PER_HOUR)


def rate(flag: str | Column) -> Column:
    """Mean of a 0/1 flag over its non-NULL values: a share, NULL when there are none."""
    return F.avg(_col(flag))


def exact_sum(c: str | Column) -> Column:
    """Sum of a quantity such as kilograms with up to six decimals, free of rounding, as a double."""
    return F.sum(_col(c).cast("decimal(24,6)")).cast("double")


def truncate_to_hour(c: str | Column) -> Column:
    """A zone-less time cut down to its whole hour, without passing through any time zone.

    ``date_trunc`` returns a zoned timestamp and would shift wall-clock times that fall in
    the session zone's daylight-saving gap; subtracting the minutes and seconds does not.
    """
    col = _col(c)
    return col - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(col), F.extract(F.lit("SECOND"), col))


def parse_timestamp(c: str | Column) -> Column:
    """ISO text to a zone-less timestamp; NULL stays NULL."""
    return F.to_timestamp_ntz(_col(c))


def add_duration(ts: str | Column, days: int | Column = 0, hours: int | Column = 0,
                 minutes: int | Column = 0) -> Column:
    """A zone-less timestamp moved by whole days, hours and minutes (exact interval addition)."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    return _col(ts) + F.make_dt_interval(lit(days), lit(hours), lit(minutes), F.lit(0))


def approx_distinct(column: str, precision: int = 14) -> Column:
    """Estimated number of distinct non-NULL values, from a sketch that merges between tasks.

    With 2^14 buckets the error stays near one percent, and small groups are counted exactly.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)), F.lit(0)).cast("bigint")
