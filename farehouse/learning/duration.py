"""Trip duration prediction from features available at pickup."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
)

from farehouse.learning.features import with_trip_features
from farehouse.models.silver import DURATION_BOUNDS
from farehouse.operators.frames import join_null_safe, union_all
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Table

# The model's terms and their grouping columns, ordered from coarse to fine.
TERMS = {
    "boroughs": ("pickup_borough", "dropoff_borough"),
    "traffic": ("is_weekend", "pickup_hour"),
    "origin": ("pu_zone_id", "dropoff_borough"),
    "destination": ("pickup_borough", "do_zone_id"),
    "route": ("pu_zone_id", "do_zone_id"),
}

# The trip columns required for training.
TRAINING_COLUMNS = (
    "pu_zone_id",
    "do_zone_id",
    "pickup_date",
    "pickup_hour",
    "trip_duration_min",
)

# Pseudo-count of zero-residual trips, used to shrink each effect towards zero.
_PRIOR_TRIPS = 1.0


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log duration, with an intercept and one effect per term.

    Each term is fitted to the residuals of the coarser terms and shrunk towards zero. A busy route
    thus gets its own estimate, while a rare or unseen one falls back to its zones and boroughs.
    """

    intercept: float
    effects: DataFrame
    baseline_minutes: int

    @classmethod
    def fit(cls, trips: DataFrame, dim_zone: DataFrame) -> "DurationModel | None":
        """Fit the model to the given trips, or return None if there are none.

        Terms are fitted to aggregates per route and hour, so their cost is independent of the
        number of trips.
        """
        log_minutes = log1p("trip_duration_min")
        # Durations take only a few hundred integer values, so the exact median's buffer is small.
        median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_min)")
        intercept, baseline = trips.agg(avg(log_minutes), median).first()
        if intercept is None:
            return None

        feature_columns = sorted(
            {column for columns in TERMS.values() for column in columns}
        )
        groups = with_trip_features(trips, dim_zone).groupBy(*feature_columns)
        groups = groups.agg(
            count("*").alias("trips"), F.sum(log_minutes - intercept).alias("left")
        )
        groups = materialize(groups, "duration-cells")
        effects = []
        for term, key_columns in TERMS.items():
            regularized_mean = (F.sum("left") / (F.sum("trips") + _PRIOR_TRIPS)).alias(
                "effect"
            )
            term_effects = materialize(
                groups.groupBy(*key_columns).agg(regularized_mean), term
            )
            effects.append(term_effects.withColumn("term", lit(term)))
            residual = col("left") - col("trips") * col("effect")
            groups_with_effect = join_null_safe(groups, term_effects, key_columns)
            groups = groups_with_effect.withColumn("left", residual).drop("effect")
        return cls(intercept, union_all(effects), int(baseline))

    def save(self, table: Table) -> None:
        properties = {
            "intercept": repr(self.intercept),
            "baseline": str(self.baseline_minutes),
        }
        table.overwrite(self.effects, properties)

    @classmethod
    def load(cls, table: Table) -> "DurationModel":
        effects = table.read()
        properties = table.properties
        return cls(float(properties["intercept"]), effects, int(properties["baseline"]))

    def predict(self, trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, using only each trip's zones and pickup time."""
        scored_trips = with_trip_features(trips, dim_zone)
        for term, key_columns in TERMS.items():
            term_effects = self.effects.where(col("term") == term)
            scored_trips = join_null_safe(
                scored_trips,
                term_effects.select(*key_columns, col("effect").alias(term)),
                key_columns,
                "left",
            )
        minutes = expm1(
            self.intercept + sum(coalesce(term, lit(0.0)) for term in TERMS)
        )
        low, high = (lit(float(bound)) for bound in DURATION_BOUNDS)
        prediction = least(greatest(minutes, low), high).alias("predicted_minutes")
        return scored_trips.select(*trips.columns, prediction)
