"""Silver layer: valid trips between known zones, deduplicated to one row per trip.

The zone lookup is joined without a broadcast hint. Spark broadcasts it if it fits within the
session's auto-broadcast threshold, and otherwise uses a shuffle join that splits skewed partitions.
"""

import math
import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from farehouse.functions.clock import DAY, MINUTE
from farehouse.functions.numbers import is_above, is_at_least
from farehouse.models.staging import with_trip_times
from farehouse.operators.dedupe import deduplicate_by_key, deduplicate_range_partitioned
from farehouse.schemas import (
    BUSINESS_KEY,
    SILVER_TRIP,
    STAGED_MONTH,
    TRIP_COLUMNS,
    TRIP_DETAILS,
    enforce_schema,
)


class Bounds(NamedTuple):
    """An inclusive range."""

    low: float
    high: float


# Plausible trip durations in minutes.
DURATION_BOUNDS = Bounds(0, 300)

# Deduplication keeps the record that sorts highest by these columns.
DEDUPE_ORDER = ("source_month", *TRIP_DETAILS)

# The trip's foreign key column for each zone role.
ZONE_ROLES = {"pickup": "pu_location_id", "dropoff": "do_location_id"}

# Columns whose values repeat together, least variable last. When adjacent, they compress as one run.
_LOW_CARDINALITY_COLUMNS = (
    "fare_amount",
    "total_amount",
    "tip_amount",
    "passenger_count",
    "vendor_id",
    "extra",
    "payment_type",
    "tolls_amount",
    "mta_tax",
    "improvement_surcharge",
    "source_month",
)


def validity_rules(duration_bounds: Bounds = DURATION_BOUNDS) -> dict[str, Column]:
    """Return the conditions a trip must satisfy, keyed by rejection reason. Null fails a rule."""
    return {
        "bad_fare": is_above("fare_amount", 0),
        "bad_distance": is_at_least("trip_distance", 0),
        "bad_times": col("dropoff_ts") >= col("pickup_ts"),
        "too_long": _is_duration_within(duration_bounds),
    }


def _is_duration_within(bounds: Bounds) -> Column:
    """Check that a trip's duration is within bounds, assuming dropoff is not before pickup."""
    minutes = col("trip_duration_min")
    # Fast path: one subtraction decides nearly every trip, however its duration is calculated.
    fast_path_limit = MINUTE * math.floor(min(bounds.high, DAY / MINUTE))
    passes_fast_path = col("dropoff_ts") - col("pickup_ts") <= fast_path_limit
    within_max = passes_fast_path | (minutes <= bounds.high)
    return within_max & (minutes >= bounds.low) if bounds.low > 0 else within_max


def is_valid(duration_bounds: Bounds = DURATION_BOUNDS) -> Column:
    """Check that a trip satisfies all validity rules."""
    return reduce(operator.and_, validity_rules(duration_bounds).values())


def first_failed_rule() -> Column:
    """Return the name of the first validity rule that a trip fails, or null for a valid trip."""
    failures = (
        when(rule, None).otherwise(name) for name, rule in validity_rules().items()
    )
    return coalesce(*failures)


def filter_valid_trips(
    staged: DataFrame, duration_bounds: Bounds = DURATION_BOUNDS
) -> DataFrame:
    """Return the staged rows that satisfy the validity rules, unchanged."""
    return with_trip_times(staged).where(is_valid(duration_bounds)).to(staged.schema)


def filter_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips with both zone ids in the lookup. The semi joins never duplicate a trip."""
    zone_ids = zones.select("location_id")
    for join_key in ZONE_ROLES.values():
        trips = trips.join(zone_ids, col(join_key) == col("location_id"), "left_semi")
    return trips


def with_zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_known`` and ``dropoff_known``: whether the id is non-null and in the lookup."""
    zone_ids = zones.select("location_id").distinct()
    for role, join_key in ZONE_ROLES.items():
        trips = (
            trips.join(zone_ids, col(join_key) == col("location_id"), "left")
            .withColumn(f"{role}_known", isnotnull("location_id"))
            .drop("location_id")
        )
    return trips


def with_zone_rejection_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reason``: 'both_zones', 'pickup_zone' or 'dropoff_zone' if unknown, else null."""
    pickup_known = col("pickup_known")
    dropoff_known = col("dropoff_known")
    reason = (
        when(~pickup_known & ~dropoff_known, "both_zones")
        .when(~pickup_known, "pickup_zone")
        .when(~dropoff_known, "dropoff_zone")
    )
    return with_zone_flags(trips, zones).select(*trips.columns, reason.alias("reason"))


def with_rejection_reason(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reason``: why a staged row is rejected from silver, or null if it is valid."""
    flagged = with_zone_rejection_reason(with_trip_times(staged), zones)
    return flagged.select(
        *staged.columns, coalesce(first_failed_rule(), "reason").alias("reason")
    )


def deduplicate_trips(staged: DataFrame) -> DataFrame:
    """Return one silver row per trip, chosen deterministically from its latest source file."""
    deduped = deduplicate_by_key(
        enforce_schema(staged, STAGED_MONTH), BUSINESS_KEY, DEDUPE_ORDER
    )
    return enforce_schema(with_trip_times(deduped), SILVER_TRIP)


def clean_trips(
    staged: DataFrame, zones: DataFrame, duration_bounds: Bounds = DURATION_BOUNDS
) -> DataFrame:
    """Filter and deduplicate staged trips into silver. Both filters run before the only shuffle.

    Pickups outside their file's month, very long distances and unaccepted payment types are kept:
    the data quality checks report those.
    """
    return deduplicate_trips(
        filter_known_zones(filter_valid_trips(staged, duration_bounds), zones)
    )


def clean_trips_by_date(
    staged: DataFrame, zones: DataFrame, duration_bounds: Bounds = DURATION_BOUNDS
) -> DataFrame:
    """Return ``clean_trips`` rows clustered by pickup date, so writing needs no extra shuffle."""
    valid_trips = enforce_schema(
        filter_known_zones(filter_valid_trips(staged, duration_bounds), zones),
        STAGED_MONTH,
    )
    other_cols = (
        name for name in valid_trips.columns if name not in _LOW_CARDINALITY_COLUMNS
    )
    reordered = valid_trips.select(*other_cols, *_LOW_CARDINALITY_COLUMNS)
    time_cols = ("pickup_ts", "dropoff_ts")
    deduped = deduplicate_range_partitioned(
        reordered, BUSINESS_KEY, DEDUPE_ORDER, time_cols
    )
    return enforce_schema(with_trip_times(deduped), SILVER_TRIP)


def clean_single_month(
    staged: DataFrame, zones: DataFrame, duration_bounds: Bounds = DURATION_BOUNDS
) -> DataFrame:
    """Build silver trips for the single-month job, validating on its staged elapsed minutes."""
    valid_trips = filter_known_zones(staged.where(is_valid(duration_bounds)), zones)
    source_cols = [name for name in staged.columns if name in TRIP_COLUMNS]
    deduped = deduplicate_by_key(
        valid_trips.select(*source_cols), BUSINESS_KEY, order=()
    )
    return with_trip_times(deduped, elapsed=True).select(*staged.columns)
