"""Declarative data quality rules for trips."""

from farehouse.models.silver import DURATION_BOUNDS, Bounds
from farehouse.quality.checks import (
    AcceptedCodes,
    AcceptedValues,
    Check,
    InRange,
    NotNull,
    Relationship,
    Unique,
)

# Plausible trip distances in miles, valid payment codes, and columns that must not be null.
DISTANCE_BOUNDS = Bounds(0, 100)
PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)
REQUIRED_COLUMNS = ("pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id")

ACCEPTED_PAYMENT = AcceptedValues("payment_type", PAYMENT_TYPES)
PLAUSIBLE_DURATION = InRange("trip_duration_min", *DURATION_BOUNDS)
PLAUSIBLE_DISTANCE = InRange("trip_distance", *DISTANCE_BOUNDS)


def staging_checks(duration_bounds: Bounds = DURATION_BOUNDS) -> list[Check]:
    """Return the checks a staged month must pass before cleaning, in reporting order."""
    return [
        *map(NotNull, REQUIRED_COLUMNS),
        ACCEPTED_PAYMENT,
        InRange("trip_duration_min", *duration_bounds),
        PLAUSIBLE_DISTANCE,
    ]


WAREHOUSE_TESTS: dict[str, list[Check]] = {
    "stg_trips": [PLAUSIBLE_DISTANCE, PLAUSIBLE_DURATION],
    "silver_trips": [
        *map(
            NotNull, (*REQUIRED_COLUMNS, "pickup_date", "trip_distance", "fare_amount")
        ),
        Relationship("pu_location_id", "stg_zones", "location_id"),
        Relationship("do_location_id", "stg_zones", "location_id"),
        AcceptedCodes("payment_type", PAYMENT_TYPES),
    ],
    "dim_zone": [NotNull("zone_id"), Unique("zone_id")],
    "dim_date": [NotNull("date_day"), Unique("date_day")],
    "fact_trip": [
        NotNull("trip_sk"),
        Unique("trip_sk"),
        NotNull("pickup_date"),
        Relationship("pu_zone_id", "dim_zone", "zone_id"),
        Relationship("do_zone_id", "dim_zone", "zone_id"),
    ],
}
