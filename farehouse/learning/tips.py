"""Predict which card trips receive a generous tip."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p

from farehouse.learning.features import with_trip_features
from farehouse.storage.scratch import materialize

# Minimum tip-to-fare ratio for a tip to be labeled generous.
GENEROUS_TIP_RATE = 0.2

_FEATURES = (
    "vendor_id",
    "pickup_hour",
    "pu_zone_id",
    "pickup_service_zone",
    "dropoff_borough",
    "fare_band",
)
_FARE_BANDS_PER_LOG_UNIT = 8
_NUM_HASHED_FEATURES = 2**13

# L2 penalty on the summed loss: it stabilizes rare zones and matters less as trip counts grow.
_REGULARIZATION_STRENGTH = 5.0


def is_generous() -> Column:
    return col("tip_amount") / col("fare_amount") >= GENEROUS_TIP_RATE


def _with_features(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    fare_band = floor(log1p("fare_amount") * _FARE_BANDS_PER_LOG_UNIT)
    return with_trip_features(trips, dim_zone).withColumn("fare_band", fare_band)


def fit_tip_model(trips: DataFrame, dim_zone: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the given card trips, or return None if there are none.

    All features are categorical, so trips with the same features and label are aggregated into
    weighted rows first. The fit is the same as on individual trips, but the solver iterates over
    distinct combinations, whose number does not scale with the trip count.
    """
    label = is_generous().cast("double").alias("label")
    group_counts = _with_features(trips, dim_zone).groupBy(*_FEATURES, label).count()
    training_df = materialize(group_counts, "tip-cells")
    total_trips = training_df.agg(F.sum("count")).first()[0]
    if total_trips is None:
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        categoricalCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / total_trips,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def with_tip_probability(
    trips: DataFrame, dim_zone: DataFrame, model: PipelineModel
) -> DataFrame:
    """Add the ``probability`` of a generous tip. Scoring does not use the tip or total amount."""
    scored = model.transform(_with_features(trips, dim_zone))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )
