"""Jobs that predict: arrival delays and port volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from freightlake.jobs.batch import enriched_plan, silver_plan
from freightlake.plans.forecast import forecast_departures, weekly_departures
from freightlake.plans.model import fit_delay_model, predict_open_shipments
from freightlake.sources.lake import Lake
from freightlake.sources.raw import RawTables


def eta_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the delay model, record its held-out error next to the median baseline and
    write delay predictions for open shipments."""
    raw, lake = RawTables(spark, source_dir), Lake.for_source(spark, source_dir)
    enriched = lake.write_table(enriched_plan(raw, raw.customers), "enriched_shipments")
    model = fit_delay_model(enriched)
    metrics = spark.createDataFrame(
        [("trees" if model.pipeline is not None else "median", model.holdout_mae,
          model.holdout_median_mae, model.validation_mae, model.validation_median_mae, model.median)],
        "model string, holdout_mae double, holdout_median_mae double, validation_mae double, "
        "validation_median_mae double, training_median double")
    lake.write_table(metrics, "eta_delay_model_metrics")
    return lake.write_table(predict_open_shipments(model, enriched), "eta_delay_predictions")


def port_volume_forecast(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Expected weekly departures per port for four weeks from the Monday `start` on.

    The errors of the forecast and of each port's mean, for this and for earlier periods, go to the table
    port_volume_forecast_errors.
    """
    raw, lake = RawTables(spark, source_dir), Lake.for_source(spark, source_dir)
    weekly = lake.write_table(weekly_departures(silver_plan(raw)), "port_weekly_departures")
    forecasts, errors = forecast_departures(weekly, raw.ports, start)
    lake.write_table(errors, "port_volume_forecast_errors")
    return lake.write_table(forecasts, "port_volume_forecast")
