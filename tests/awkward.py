"""Generate a small synthetic dataset with a high proportion of edge cases.

Values are sampled from short lists to force key collisions and ties. The lists hold inputs that
often break jobs: nulls, NaN, infinities, negative zero, IDs too large for a double, fractional
seconds, DST transitions, midnights, pre-epoch dates, and strings that need escaping.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from farehouse.dataset import ALL_MONTHS
from farehouse.schemas import TRIP_COLUMNS, TRIP_DETAILS
from tests.builders import Record, parse_timestamp, trip, write_tables

LARGE_ID = 2**53

BOROUGHS = [
    "Centre",
    "centre",
    " Centre ",
    "N/A",
    None,
    "",
    'Old "Town", \\ side',
    "Ø\nline",
]
ZONE_IDS = [1, 2, 3, 4, 5, -6, LARGE_ID, LARGE_ID + 1]

_PICKUPS = [
    "1969-12-31 23:59:30.5",
    "2023-01-01 00:00:00",
    "2023-12-31 23:50:00",
    "2024-01-15 10:00:59",
    "2024-01-31 23:59:59.999999",
    "2024-02-29 23:00:00",
    "2024-03-10 01:50:00",
    "2024-03-10 02:30:00.25",
    "2024-03-26 08:15:00",
    "2024-03-31 23:45:00",
    "2024-04-01 00:00:00",
]
_LATER_PICKUPS = ["2024-04-15 12:00:00", "2024-04-30 23:59:00", "2024-11-03 01:30:00"]
_DURATION_SECONDS = [
    0,
    0.4,
    1,
    59,
    60,
    600,
    600,
    900,
    3600,
    18000,
    18030,
    18060,
    -1,
    -120,
]
_TYPICAL_VALUES = {
    "vendor_id": [1, 1, 2, LARGE_ID, LARGE_ID + 1],
    "pu_location_id": [1, 1, 1, 2, *ZONE_IDS],
    "do_location_id": [1, 1, 2, 2, *ZONE_IDS],
    "passenger_count": [0, 1, 2, None],
    "trip_distance": [0.0, -0.0, 0.7, 2.5, 11.3, 100.0],
    "fare_amount": [0.01, 7.0, 7.0, 12.35, 0.1 + 0.2, 99.9],
    "extra": [0.0, 1.25],
    "tip_amount": [0.0, 1.4, 2.47, -1.0, None],
    "total_amount": [0.0, -0.0, 8.5, 13.85, None],
    "payment_type": [1, 1, 1, 2, 4, 0, 9],
}
_EDGE_CASE_VALUES = {
    "pu_location_id": [70, 71],
    "do_location_id": [70, 72],
    "trip_distance": [-1.0, 100.01, math.nan, math.inf],
    "fare_amount": [0.0, -3.0, math.nan, math.inf],
    "extra": [math.nan, 2e9, 0.004],
    "tip_amount": [math.nan, math.inf],
    "total_amount": [math.nan, -math.inf],
}

# Synthetic archive lines, deliberately malformed for the tests.
_VALID_ARCHIVE_LINE = (
    "1,2023-12-01 10:00:00,2023-12-01 10:12:00,1,2,1,2.5,10,0,0.5,2,0,1,13.5,1"
)
_ARCHIVE_LINES = [
    None,
    "",
    " \t\r",
    "VendorID,x",
    "," * 14,
    "," * 15,
    _VALID_ARCHIVE_LINE,
    f"{_VALID_ARCHIVE_LINE}\r",
]
_ARCHIVE_LINES += [
    f"{_VALID_ARCHIVE_LINE}\n",
    _VALID_ARCHIVE_LINE * 40,
    _VALID_ARCHIVE_LINE[:30],
    _VALID_ARCHIVE_LINE.replace("2.5", "2,5"),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    generated_trips: list[Record] = []
    months = {}
    for month in ALL_MONTHS:
        pickups = _PICKUPS + (_LATER_PICKUPS if month == ALL_MONTHS[-1] else [])
        months[month] = [
            _generate_trip(rng, pickups, generated_trips) for _ in range(250)
        ]

    def sample_arrival_time():
        day = parse_timestamp("2024-04-08") + timedelta(days=rng.choice([0, 7, 8, 14]))
        return day + timedelta(
            seconds=rng.choice([0, 0, -0.5, 1800, 3600.000001, 5000])
        )

    def sample_existing_trip() -> Record:
        return _mutate_trip(
            rng, rng.choice(generated_trips[:: rng.choice([1, 25, 200])])
        )

    feed = [
        sample_existing_trip()
        | {"message_id": rng.randrange(40), "received_at": sample_arrival_time()}
        for _ in range(300)
    ]
    corrections = [
        sample_existing_trip()
        | {
            "correction_id": correction_id,
            "ingested_at": sample_arrival_time(),
            "change_type": rng.choice(["upsert"] * 5 + ["void", "void", "VOID", None]),
            "note": rng.choice([None, "", "再計算", "x" * 21_000]),
        }
        for correction_id in range(200)
    ]
    zones = [
        {
            "locationid": zone_id,
            "borough": borough,
            "zone_name": borough,
            "service_zone": "Ring",
        }
        for zone_id, borough in zip([*ZONE_IDS, 9], [*BOROUGHS, "Unused"], strict=True)
    ]
    revisions = [
        rng.choice(zones[:2] + zones[4:5])
        | {
            "revision_id": revision_id,
            "locationid": rng.choice([1, 2, 5, 70, 72]),
            "effective_at": parse_timestamp(rng.choice(_PICKUPS[2:])),
        }
        for revision_id in range(30)
    ]
    return write_tables(
        data_dir,
        months,
        zones=zones,
        revisions=revisions,
        feed=feed + feed[::9],
        corrections=corrections + corrections[::9],
        lines=_ARCHIVE_LINES,
    )


def _generate_trip(
    rng: random.Random, pickups: list[str], generated_trips: list[Record]
) -> Record:
    random_value = rng.random() if generated_trips else 1.0
    if random_value < 0.25:
        row = _mutate_trip(rng, rng.choice(generated_trips))
    elif random_value < 0.30:
        row = dict(rng.choice(generated_trips))
        row |= {
            name: -row[name] for name in ("fare_amount", "total_amount") if row[name]
        }
    elif random_value < 0.45:
        row = dict(rng.choice(generated_trips[-20:]))
        for name in ("pickup_ts", "dropoff_ts"):
            row[name] = row[name] and row[name] + timedelta(
                seconds=rng.choice([-60, 9, 60, 61])
            )
    else:
        pickup = parse_timestamp(rng.choice(pickups)) + timedelta(
            minutes=rng.choice([0, 0, 10, 70])
        )
        row = trip(
            pickup,
            rng.choice(_DURATION_SECONDS) / 60,
            store_and_fwd_flag="N",
            airport_fee=1.5,
        )
        row |= {name: rng.choice(values) for name, values in _TYPICAL_VALUES.items()}
        row |= {
            name: rng.choice(_EDGE_CASE_VALUES[name])
            for name in _EDGE_CASE_VALUES
            if rng.random() < 0.03
        }
        row |= {name: None for name in TRIP_COLUMNS if rng.random() < 0.02}
    generated_trips.append(row)
    return row


def _mutate_trip(rng: random.Random, row: Record) -> Record:
    mutated_columns = (
        name for name in TRIP_DETAILS if name in _TYPICAL_VALUES and rng.random() < 0.2
    )
    return row | {name: rng.choice(_TYPICAL_VALUES[name]) for name in mutated_columns}
