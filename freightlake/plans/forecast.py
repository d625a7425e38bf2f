"""Forecast of weekly departures per port from smoothed past volumes.

A port's level is the weighted mean of its past weeks, where a week's weight halves with a certain age. The
level is drawn towards the mean of all ports by as much as chance explains the spread between ports, so that
small ports do not follow their noise. Which half-life to use is decided by how well each would have forecast
earlier periods.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS_AHEAD, WEEKS_BACK = 4, 47
#: Weeks after which a past week counts half; the last one weighs all weeks alike.
HALF_LIVES = (4.0, 13.0, 26.0, math.inf)
#: Earlier periods on which the half-lives are tried.
TRIALS = 3


@dataclass(frozen=True)
class Period:
    """The weeks to forecast from a Monday on, and the past weeks that may inform the forecast."""

    start: dt.date
    first_week: dt.date

    @property
    def weeks_back(self) -> int:
        return (self.start - self.first_week).days // 7

    def weight(self, week: Column, half_life: float) -> Column:
        """Share of a past week in the level; the shares of all past weeks add up to 1, weeks without departures included."""
        whole = sum(0.5 ** (age / half_life) for age in range(1, self.weeks_back + 1))
        age = F.datediff(F.lit(self.start), week) / 7
        return F.when((week < F.lit(self.start)) & (week >= F.lit(self.first_week)), F.pow(F.lit(0.5), age / F.lit(half_life)) / whole)

    def noise(self, half_life: float) -> float:
        """Variance of a level that chance alone gives to a port with one departure a week."""
        weights = [0.5 ** (age / half_life) for age in range(1, self.weeks_back + 1)]
        return sum(w * w for w in weights) / sum(weights) ** 2


def periods(start: dt.date) -> list[Period]:
    """The period to forecast, then the earlier ones that test the half-lives."""
    first_week = start - dt.timedelta(weeks=WEEKS_BACK)
    return [Period(start - dt.timedelta(weeks=WEEKS_AHEAD * k), first_week) for k in range(TRIALS + 1)]


def weekly_departures(shipments: DataFrame) -> DataFrame:
    """Shipments per origin port and week of planned departure; `week` is its Monday."""
    week = F.trunc("planned_departure_ts", "week").alias("week")
    return shipments.groupBy(F.col("origin_port").alias("port_code"), week).agg(F.count(F.lit(1)).alias("n"))


def port_levels(weekly: DataFrame, ports: DataFrame, start: dt.date) -> DataFrame:
    """Per port and period: its level for each half-life, and its later departures and their squares."""
    later = lambda p: (F.col("week") >= F.lit(p.start)) & (F.col("week") < F.lit(p.start + dt.timedelta(weeks=WEEKS_AHEAD)))
    sums = [F.struct(F.lit(p.start).alias("start"), *[
        F.coalesce(F.sum(F.col("n") * p.weight(F.col("week"), life)), F.lit(0.0)).alias(f"level{k}") for k, life in enumerate(HALF_LIVES)],
        F.coalesce(F.sum(F.when(later(p), F.col("n"))), F.lit(0)).alias("came"),
        F.coalesce(F.sum(F.when(later(p), F.col("n") * F.col("n"))), F.lit(0)).alias("squares")) for p in periods(start)]
    known = ports.select("port_code").where("port_code IS NOT NULL").distinct()
    return (known.join(weekly, "port_code", "left").groupBy("port_code").agg(F.array(*sums).alias("periods"))
            .select("port_code", F.inline("periods")))


def drawn_to_mean(levels: DataFrame, start: dt.date) -> DataFrame:
    """Every level moved towards the mean of all ports, as `forecast0`, `forecast1` and so on."""
    stats = {row.start: row for row in levels.groupBy("start").agg(*[
        f(f"level{k}").alias(f"{name}{k}") for k in range(len(HALF_LIVES)) for name, f in (("mean", F.avg), ("spread", F.var_pop))]).collect()}

    def forecast(k: int, life: float) -> Column:
        out = F.lit(None).cast("double")
        for period in periods(start):
            if period.start in stats:
                mean, spread = stats[period.start][f"mean{k}"], stats[period.start][f"spread{k}"]
                by_chance = min(1.0, mean * period.noise(life) / spread) if spread else 1.0
                out = F.when(F.col("start") == F.lit(period.start), mean + (F.col(f"level{k}") - mean) * (1 - by_chance)).otherwise(out)
        return out

    return levels.withColumns({f"forecast{k}": forecast(k, life) for k, life in enumerate(HALF_LIVES)})


def forecast_departures(weekly: DataFrame, ports: DataFrame, start: dt.date) -> tuple[DataFrame, DataFrame]:
    """Expected weekly departures per known port for four weeks from the Monday `start` on, and the errors.

    `weekly` is the stored result of `weekly_departures`. Ports without earlier departures get a forecast
    between none and that of the average port. The errors, one row
    per period with departures in or after its last week, are the root mean squared ones of the forecast and of
    each port's plain mean. Departures from `start` on serve for its own error alone, never for the forecast.
    """
    drawn = drawn_to_mean(port_levels(weekly, ports, start), start)
    error = lambda column: F.sqrt(F.sum(WEEKS_AHEAD * F.col(column) ** 2 - 2 * F.col(column) * F.col("came") + F.col("squares"))
                                  / (WEEKS_AHEAD * F.count(F.lit(1))))
    names = [f"forecast{k}" for k in range(len(HALF_LIVES))]
    errors = {row.start: row for row in drawn.groupBy("start").agg(
        *[error(name).alias(name) for name in names], error(f"level{len(HALF_LIVES) - 1}").alias("mean")).collect()}
    trials = [errors[p.start] for p in periods(start)[1:] if p.start in errors]
    best = min(names, key=lambda name: sum(row[name] ** 2 for row in trials))
    last_week = weekly.agg(F.max("week")).first()[0]
    report = [(row.start, HALF_LIVES[names.index(best)], row[best], row["mean"]) for row in errors.values()
              if last_week and row.start + dt.timedelta(weeks=WEEKS_AHEAD - 1) <= last_week]
    weeks = F.explode(F.array(*[F.lit(start + dt.timedelta(weeks=k)) for k in range(WEEKS_AHEAD)])).alias("week")
    forecasts = drawn.where(F.col("start") == F.lit(start)).select("port_code", weeks, F.greatest(best, F.lit(0.0)).alias("forecast_shipments"))
    return forecasts, weekly.sparkSession.createDataFrame(
        report, "period_start date, half_life_weeks double, forecast_rmse double, mean_rmse double")
