"""Arrival-delay model: learn delay from booking attributes, predict it for open shipments.

Only attributes known at booking are features: ports, regions, service level, container,
weight, distance, planned times and customer attributes; never status, actual times or
updated_at. Ports enter as the mean delay that they showed in training, so their number does
not matter. Training runs on Spark ML (gradient-boosted trees with absolute loss, which
estimates a conditional median) over at most `max_rows` shipments, chosen by a hash of the id. Labelled shipments whose id ends in 0 are held out of
training altogether; a further slice of the training rows (ids ending in 1) chooses
between the trees and the plain training median, so the model never does worse than
that baseline on data it has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import measures
from freightlake.operators.percentiles import exact_median

PORTS = ["origin_port", "dest_port"]
CATEGORICAL = ["origin_region", "dest_region", "service_level",
               "container_type", "segment", "industry"]
NUMERIC = ["weight_kg", "distance_km", "planned_transit_hours", "departure_month",
           "departure_weekday", "departure_hour"]
LABEL = "delay_hours"


@dataclass
class DelayModel:
    """A fitted model: trees, or the constant median when the trees do not beat it."""
    median: float
    pipeline: PipelineModel | None
    port_delays: dict[str, DataFrame]
    holdout_mae: float | None
    holdout_median_mae: float | None
    validation_mae: float | None
    validation_median_mae: float | None

    def predict(self, features: DataFrame) -> DataFrame:
        if self.pipeline is None:
            return features.withColumn("prediction", F.lit(self.median))
        return self.pipeline.transform(with_port_delays(features, self.port_delays, self.median))


def with_port_delays(features: DataFrame, port_delays: dict[str, DataFrame], default: float) -> DataFrame:
    """The features with each port's mean delay in training; ports unknown there get the default."""
    for port, means in port_delays.items():
        features = features.join(means, port, "left").withColumn(f"{port}_delay", F.coalesce(f"{port}_delay", F.lit(default)))
    return features


def booking_features(enriched: DataFrame) -> DataFrame:
    """Feature columns known at booking time, NULL categories as their own value."""
    out = enriched
    for c in CATEGORICAL:
        out = out.withColumn(f"{c}_cat", F.coalesce(F.col(c), F.lit("(none)")))
    return out.withColumns({
        "planned_transit_hours": measures.hours_between("planned_departure_ts", "planned_arrival_ts"),
        "departure_month": F.month("planned_departure_ts").cast("double"),
        "departure_weekday": F.dayofweek("planned_departure_ts").cast("double"),
        "departure_hour": F.hour("planned_departure_ts").cast("double"),
        "weight_kg": F.col("weight_kg").cast("double"),
        "distance_km": F.col("distance_km").cast("double"),
    })


def labelled(enriched: DataFrame) -> DataFrame:
    """Arrived shipments with delay_hours = actual minus planned arrival."""
    return (booking_features(enriched.filter(F.col("actual_arrival_ts").isNotNull()))
            .withColumn(LABEL, measures.hours_between("planned_arrival_ts", "actual_arrival_ts")))


def _pipeline(max_iter: int, max_depth: int) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in CATEGORICAL] + [f"{c}_delay" for c in PORTS] + NUMERIC,
                                outputCol="features", handleInvalid="keep")
    trees = GBTRegressor(featuresCol="features", labelCol=LABEL, lossType="absolute",
                         maxIter=max_iter, maxDepth=max_depth, stepSize=0.3,
                         seed=7)
    return Pipeline(stages=indexers + [assembler, trees])


def _errors(scored: DataFrame, median: float) -> tuple[float | None, float | None]:
    """Mean absolute error of the predictions, and of always predicting the median."""
    error = lambda predicted: F.avg(F.abs(F.col(LABEL) - predicted))
    return tuple(scored.agg(error(F.col("prediction")), error(F.lit(median))).first())


def fit_delay_model(enriched: DataFrame, max_iter: int = 20, max_depth: int = 4, max_rows: int = 200_000) -> DelayModel:
    """Train on labelled rows except the held-out ones; pick trees or the median by validation."""
    rows = labelled(enriched)
    holdout = rows.filter(F.col("shipment_id").endswith("0"))
    training = rows.filter(~F.col("shipment_id").endswith("0"))
    median = exact_median(training, LABEL).first()[0]
    if median is None:
        return DelayModel(0.0, None, {}, None, None, None, None)
    median = float(median)

    share = min(max_rows / training.count(), 1.0)
    chosen = training.filter(F.pmod(F.xxhash64("shipment_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    validation = chosen.filter(F.col("shipment_id").endswith("1"))
    fitting = chosen.filter(~F.col("shipment_id").endswith("1"))
    port_delays = {port: fitting.groupBy(port).agg(F.avg(LABEL).alias(f"{port}_delay")).checkpoint() for port in PORTS}
    model = DelayModel(median, None, port_delays, None, None, None, None)
    features = with_port_delays(fitting, port_delays, median).checkpoint()  # every round of training reads them
    if features.isEmpty():
        return model

    model.pipeline = _pipeline(max_iter, max_depth).fit(features)
    model.validation_mae, model.validation_median_mae = _errors(model.predict(validation), median)
    if model.validation_mae is None or model.validation_mae >= model.validation_median_mae:
        model.pipeline = None
    model.holdout_mae, model.holdout_median_mae = _errors(model.predict(holdout), median)
    return model


def predict_open_shipments(model: DelayModel, enriched: DataFrame) -> DataFrame:
    """Predicted delay for every shipment not yet arrived and not cancelled."""
    open_rows = enriched.filter(F.col("actual_arrival_ts").isNull() &
                                ~F.col("status").eqNullSafe("Cancelled"))
    scored = model.predict(booking_features(open_rows))
    return scored.select("shipment_id",
                         F.coalesce(F.col("prediction").cast("double"), F.lit(model.median))
                         .alias("predicted_delay_hours"))
