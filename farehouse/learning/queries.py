"""Queries that train and apply models on a folder of source tables.

Models that score trips are saved to a scratch folder and reloaded before scoring. Trips that a
model reads twice are materialized, so that cleaning runs only once.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from farehouse.analytics.revenue import filter_card_trips
from farehouse.dataset import Dataset
from farehouse.learning import anomalies, demand, tips
from farehouse.learning.duration import TRAINING_COLUMNS, DurationModel
from farehouse.learning.tariff import fit_tariffs
from farehouse.operators.frames import empty_frame
from farehouse.storage.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_table,
)

# Trips on or after these dates are held out from training and used for prediction.
SCORING_START_DATE = date(2024, 3, 1)
FORECAST_START_DATE = date(2024, 3, 25)

_DURATION_SCORES_SCHEMA = "trip_sk string, actual_minutes bigint, baseline_minutes bigint, predicted_minutes double"
_TIP_SCORES_SCHEMA = "trip_sk string, generous boolean, probability double"


def _split(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_holdout = col("pickup_date") >= SCORING_START_DATE
    return trips.where(~is_holdout), trips.where(is_holdout)


def fare_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monthly file's effective base fare, price per mile and price per minute."""
    return fit_tariffs(Dataset(spark, data_dir).fact)


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, predicted and baseline (training median) durations for the holdout trips."""
    dataset = Dataset(spark, data_dir)
    training_trips, holdout_trips = _split(dataset.fact)
    training_trips = materialize(
        training_trips.select(*TRAINING_COLUMNS), "training-trips"
    )
    fitted_model = DurationModel.fit(training_trips, dataset.dim_zone)
    if fitted_model is None:
        return empty_frame(spark, StructType.fromDDL(_DURATION_SCORES_SCHEMA))
    model_table = create_scratch_table(spark, "duration_model")
    fitted_model.save(model_table)
    model = DurationModel.load(model_table)
    return model.predict(holdout_trips, dataset.dim_zone).select(
        "trip_sk",
        col("trip_duration_min").alias("actual_minutes"),
        lit(model.baseline_minutes).cast("bigint").alias("baseline_minutes"),
        "predicted_minutes",
    )


def generous_tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generous-tip label and predicted probability for each holdout card trip."""
    dataset = Dataset(spark, data_dir)
    training_trips, holdout_trips = _split(filter_card_trips(dataset.fact))
    fitted_model = tips.fit_tip_model(training_trips, dataset.dim_zone)
    if fitted_model is None:
        return empty_frame(spark, StructType.fromDDL(_TIP_SCORES_SCHEMA))
    model_path = f"{create_scratch_folder(spark, 'tip_model')}/pipeline"
    fitted_model.save(model_path)
    scored_trips = tips.with_tip_probability(
        holdout_trips, dataset.dim_zone, PipelineModel.load(model_path)
    )
    return scored_trips.select(
        "trip_sk", tips.is_generous().alias("generous"), "probability"
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's hourly pickups one week ahead and include the actual counts."""
    dataset = Dataset(spark, data_dir)
    return demand.forecast_week(dataset.fact, dataset.dim_zone, FORECAST_START_DATE)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly demand profile, such as commuter, business or nightlife."""
    return demand.cluster_zones(Dataset(spark, data_dir).fact)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for anomalies in distance, duration, fare or tip."""
    dataset = Dataset(spark, data_dir)
    trips = materialize(dataset.fact.select(*anomalies.SCORED_COLUMNS), "scored-trips")
    baselines_table = create_scratch_table(spark, "trip_norms")
    baselines_table.overwrite(anomalies.fit_baselines(trips, dataset.dim_zone))
    return anomalies.score_trips(trips, dataset.dim_zone, baselines_table.read())
