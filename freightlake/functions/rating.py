"""Freight rate card.

Base freight is distance x 0.55 dollars per km for a 20GP container and 0.75 for any
other, times 1.2 for the Express service. Amounts are rounded to cents, halves away from
zero; totals are base plus fuel surcharge. The arithmetic is done in whole cents as
decimals so that no binary rounding creeps in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rate card constants: dollars per km by container, and the Express multiplier.
RATE_20GP_PER_KM = "0.55"
RATE_OTHER_PER_KM = "0.75"
EXPRESS_FACTOR = "1.2"


def cents(c: str | Column) -> Column:
    """A dollar amount as whole cents (decimal), rounded half away from zero."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("decimal(20,4)") * F.lit(100), 0).cast("decimal(20,0)")


def expected_base_cents() -> Column:
    per_km = F.when(F.col("container_type") == "20GP", F.lit(RATE_20GP_PER_KM).cast("decimal(6,2)")) \
              .otherwise(F.lit(RATE_OTHER_PER_KM).cast("decimal(6,2)"))
    factor = F.when(F.col("service_level") == "Express", F.lit(EXPRESS_FACTOR).cast("decimal(4,1)")) \
              .otherwise(F.lit("1.0").cast("decimal(4,1)"))
    exact = F.col("distance_km").cast("decimal(12,0)") * per_km * factor * F.lit(100)
    return F.round(exact, 0).cast("decimal(20,0)")


def expected_total_cents() -> Column:
    return cents("base_cost_usd") + cents("fuel_surcharge_usd")


def rate_shipments(df: DataFrame, fuel_rate: float | Column) -> DataFrame:
    """Price shipments by the rate card: base, fuel surcharge at ``fuel_rate``, and total."""
    base = expected_base_cents()
    fuel_rate_col = fuel_rate if isinstance(fuel_rate, Column) else F.lit(str(fuel_rate))
    fuel = F.round(base * fuel_rate_col.cast("decimal(10,6)"), 0).cast("decimal(20,0)")
    return (df.withColumn("_base", base).withColumn("_fuel", fuel)
              .withColumns({
                  "base_cost_usd": (F.col("_base") / 100).cast("double"),
                  "fuel_surcharge_usd": (F.col("_fuel") / 100).cast("double"),
                  "total_cost_usd": ((F.col("_base") + F.col("_fuel")) / 100).cast("double"),
              })
              .drop("_base", "_fuel"))
