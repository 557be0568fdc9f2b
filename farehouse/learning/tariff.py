"""Estimate the effective meter tariff using ordinary least squares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, sqrt, var_pop, when

from farehouse.functions.numbers import is_finite
from farehouse.models.marts import trip_count
from farehouse.quality.rules import DISTANCE_BOUNDS

# Miles and minutes are treated as collinear if their 1 - r^2 does not exceed this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(fact: DataFrame) -> DataFrame:
    """Return the fitted base fare, per-mile rate, per-minute rate and RMSE for each source month.

    With two regressors the fit has a closed form in means and covariances, so all months are
    fitted in one aggregation. The estimates are null when there is no unique solution.
    """
    miles = col("trip_distance")
    minutes = col("trip_duration_min")
    fare = col("fare_amount")
    moments = (
        fact.where((miles > 0) & (miles <= DISTANCE_BOUNDS.high) & is_finite(fare))
        .groupBy("source_month")
        .agg(
            trip_count(),
            (_has_variance(miles) & _has_variance(minutes)).alias("both_vary"),
            avg(miles).alias("miles"),
            avg(minutes).alias("minutes"),
            avg(fare).alias("fare"),
            var_pop(miles).alias("miles_miles"),
            var_pop(minutes).alias("minutes_minutes"),
            var_pop(fare).alias("fare_fare"),
            covar_pop(miles, minutes).alias("miles_minutes"),
            covar_pop(miles, fare).alias("miles_fare"),
            covar_pop(minutes, fare).alias("minutes_fare"),
        )
    )
    return _solve_least_squares(moments)


def _has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _solve_least_squares(m: DataFrame) -> DataFrame:
    var_product = m.miles_miles * m.minutes_minutes
    determinant = var_product - m.miles_minutes**2
    divisor = when(
        m.both_vary & (determinant > _COLLINEARITY_TOLERANCE * var_product), determinant
    )
    per_mile = (
        m.miles_fare * m.minutes_minutes - m.minutes_fare * m.miles_minutes
    ) / divisor
    per_minute = (
        m.minutes_fare * m.miles_miles - m.miles_fare * m.miles_minutes
    ) / divisor
    residual_variance = (
        m.fare_fare - per_mile * m.miles_fare - per_minute * m.minutes_fare
    )
    return m.select(
        "source_month",
        "trip_count",
        (m.fare - per_mile * m.miles - per_minute * m.minutes).alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        # Floating-point error can make the residual variance of a perfect fit slightly negative.
        sqrt(F.abs(residual_variance)).alias("rmse"),
    )
