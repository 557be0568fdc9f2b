"""Anomaly scoring of trips against their peer groups, to detect meter faults and fraud."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    log1p,
    rint,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
)

from farehouse.functions.numbers import is_finite
from farehouse.learning.features import with_trip_features
from farehouse.operators.frames import explode_variants
from farehouse.operators.percentiles import compute_order_statistics, percentile
from farehouse.schemas import ROUTE

# The columns that define each signal's peer group. The fare's group includes service zones so that
# flat airport fares are compared with each other.
PEER_GROUP_COLUMNS = {
    "distance": ROUTE,
    "duration": ROUTE,
    "fare": (
        "distance_band",
        "duration_band",
        "pickup_service_zone",
        "dropoff_service_zone",
    ),
    "tip": ("payment_type",),
}

# The trip columns required for fitting and scoring.
SCORED_COLUMNS = (
    "trip_sk",
    "pickup_date",
    "vendor_id",
    *ROUTE,
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "tip_amount",
    "payment_type",
)

# Peer groups smaller than this fall back to the global baseline.
MIN_PEERS = 20

# Trips scoring at or above this threshold are flagged as suspect.
ANOMALY_THRESHOLD = 6.0

# The deviation assigned to a NaN or infinite signal value.
NON_FINITE_DEVIATION = 100.0

# A normal distribution's 95th percentile, in standard deviations.
_P95_IN_SIGMAS = 1.645

# Signals are log-scaled. Fitting quantizes them to 1% steps, and scoring floors sigma at 8%.
_STEPS_PER_UNIT = 100
_MIN_SIGMA = 0.08


def _with_signals(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    tip_ratio = col("tip_amount") / col("fare_amount")
    signals = {
        "distance": log1p("trip_distance"),
        "duration": log1p("trip_duration_min"),
        "fare": log1p("fare_amount"),
        "tip": signum(tip_ratio) * log1p(F.abs(tip_ratio)),
    }
    bands = {
        "distance_band": rint(col("distance") * 5),
        "duration_band": rint(col("duration") * 2),
    }
    return with_trip_features(fact, dim_zone).withColumns(signals).withColumns(bands)


def _peer_group_key(signal: str) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(
        *PEER_GROUP_COLUMNS[signal], *map(isnull, PEER_GROUP_COLUMNS[signal])
    )


def fit_baselines(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute each signal's 5th, 50th and 95th percentiles, per peer group and globally.

    Global rows have a null ``peers``. Unlike a mean, percentiles are robust to the outliers
    being detected.
    """
    variants = (
        {"signal": lit(signal), "peers": peer_key, "reading": col(signal)}
        for signal in PEER_GROUP_COLUMNS
        for peer_key in (_peer_group_key(signal), lit(None).cast("bigint"))
    )
    signal_values = (
        _with_signals(fact, dim_zone)
        .select(explode_variants(*variants))
        .where(is_finite("reading"))
        .withColumn("reading", rint(col("reading") * _STEPS_PER_UNIT) / _STEPS_PER_UNIT)
    )
    percentiles = {
        "low": percentile(5),
        "usual": percentile(50),
        "high": percentile(95),
    }
    baselines = compute_order_statistics(
        signal_values, ("signal", "peers"), "reading", percentiles
    )
    return baselines.where(isnull("peers") | (col("size") >= MIN_PEERS))


def score_trips(
    fact: DataFrame, dim_zone: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Compute each trip's robust z-score per signal, with their L2 norm as the anomaly score.

    ``main_signal`` is the signal with the largest absolute z-score. A null signal scores zero.
    """
    trips = _with_signals(fact, dim_zone)
    baseline = struct("low", "usual", "high").alias("norm")
    for signal in PEER_GROUP_COLUMNS:
        signal_baselines = baselines.where(col("signal") == signal)
        global_baseline = (
            signal_baselines.where(isnull("peers")).select(baseline).scalar()
        )
        trips = (
            trips.join(
                signal_baselines.select("peers", baseline),
                _peer_group_key(signal) == col("peers"),
                "left",
            )
            .withColumn("norm", coalesce("norm", global_baseline))
            .withColumn(
                f"{signal}_deviation", _robust_z_score(col(signal), col("norm"))
            )
            .drop("peers", "norm")
        )
    deviations = {signal: col(f"{signal}_deviation") for signal in PEER_GROUP_COLUMNS}
    score = sqrt(sum(deviation**2 for deviation in deviations.values()))
    magnitudes = (
        struct(F.abs(deviation).alias("size"), lit(signal).alias("signal"))
        for signal, deviation in deviations.items()
    )
    return trips.select(
        "trip_sk",
        "pickup_date",
        "vendor_id",
        score.alias("anomaly_score"),
        (score >= ANOMALY_THRESHOLD).alias("is_suspect"),
        greatest(*magnitudes)["signal"].alias("main_signal"),
        *deviations.values(),
    )


def _robust_z_score(value: Column, baseline: Column) -> Column:
    residual = value - baseline["usual"]
    spread = when(residual > 0, baseline["high"] - baseline["usual"]).otherwise(
        baseline["usual"] - baseline["low"]
    )
    z_score = residual / greatest(spread / _P95_IN_SIGMAS, lit(_MIN_SIGMA))
    return (
        when(value.isNull(), 0.0)
        .when(is_finite(z_score), z_score)
        .when(value < 0, -NON_FINITE_DEVIATION)
        .otherwise(NON_FINITE_DEVIATION)
    )
