"""Test each stream with out-of-order data, backdated files and a restart at every commit."""

import os
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farehouse.plans.compaction import count_partition_files
from farehouse.schemas import CORRECTIONS, FEED, MONTHLY_FILE
from farehouse.streaming import loads, matching, metrics, monitoring
from farehouse.streaming.runner import StreamSettings
from tests.builders import (
    DRIFTED_SCHEMA,
    Record,
    parse_timestamp,
    make_correction,
    fact,
    message,
    trip,
    write_file,
)
from tests.comparing import values
from tests.stopping import run_with_injected_crashes

MORNING = trip("2024-04-10 08:05:00")
NOON = trip("2024-04-10 12:00:00")
YEARS_AHEAD = trip("2031-01-01 00:00:00")
INVALID = trip("2024-04-10 09:00:00", fare_amount=0.0)

FIRST_MESSAGES = [
    message(7, "2024-04-10 09:00:00", MORNING | {"tip_amount": 1.0}),
    message(8, "2024-04-10 09:10:00", YEARS_AHEAD),
]
LATE_MESSAGES = [
    message(3, "2024-04-13 09:00:00", MORNING),
    message(7, "2024-04-10 08:30:00", MORNING | {"tip_amount": 1.0}),
    message(9, "2024-04-10 09:20:00", INVALID | {"payment_type": 0}),
    message(9, "2024-04-10 09:20:00", INVALID | {"payment_type": 0}),
    message(10, "2024-04-13 09:00:00", NOON),
]


def write_backdated_file(
    path: Path, rows: Sequence[Record], schema: StructType
) -> None:
    """Write a file with a 30-day-old modification time, simulating a moved or restored file."""
    os.utime(write_file(path, rows, schema), (time.time() - 30 * 86_400,) * 2)


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver_twice(landing):
    """Return a helper that streams one file normally, then a backdated one with injected crashes."""

    def deliver_files(
        start_stream: Callable[[], StreamingQuery],
        first_batch: Sequence[Record] = FIRST_MESSAGES,
        second_batch: Sequence[Record] = LATE_MESSAGES,
        schema=FEED,
        file_names: tuple[str, str] = ("first.parquet", "second.parquet"),
    ) -> None:
        write_file(landing / file_names[0], first_batch, schema)
        start_stream().awaitTermination()
        write_backdated_file(landing / file_names[1], second_batch, schema)
        run_with_injected_crashes(lambda: start_stream().awaitTermination())

    return deliver_files


@pytest.fixture
def starter(warehouse, landing, zones, settings):
    return lambda job: partial(job, warehouse, str(landing), zones, settings)


def test_late_arriving_month_does_not_overwrite_newer_data(
    warehouse, starter, deliver_twice
):
    newer_trips = [MORNING | {"tip_amount": 1.0}]
    older_trips = [MORNING, NOON, INVALID]
    file_names = ("trips_2024_05.parquet", "trips_2024_04.parquet")
    deliver_twice(
        starter(loads.load_monthly_files),
        newer_trips,
        older_trips,
        MONTHLY_FILE,
        file_names,
    )
    fact_rows = values(
        warehouse.read("fact_trip"), "pickup_hour", "tip_amount", "source_month"
    )
    assert fact_rows == [(8, 1.0, "2024-05"), (12, 2.0, "2024-04")]


def test_stream_fails_on_file_name_without_month(warehouse, starter, landing):
    write_file(landing / "trips.parquet", [MORNING], MONTHLY_FILE)
    with pytest.raises(StreamingQueryException, match="does not end in a month"):
        starter(loads.load_monthly_files)().awaitTermination()
    assert not warehouse.table("fact_trip").exists


def test_schema_drift_fails_stream_until_new_schema_is_declared(
    warehouse, starter, landing
):
    drifted_trip = MORNING | {"passenger_count": 1.5}
    write_file(landing / "trips_2024_04.parquet", [drifted_trip], DRIFTED_SCHEMA)
    start_stream = starter(loads.load_monthly_files)
    with pytest.raises(StreamingQueryException, match="passenger_count"):
        start_stream().awaitTermination()
    start_stream(schema=DRIFTED_SCHEMA).awaitTermination()
    assert values(warehouse.read("fact_trip"), "passenger_count") == [1.5]


def test_feed_keeps_latest_message_per_trip_with_earliest_received_at(
    warehouse, starter, deliver_twice
):
    deliver_twice(starter(loads.load_feed))
    assert values(warehouse.read("feed_trips"), "message_id", "received_at") == [
        (7, parse_timestamp("2024-04-10 08:30:00")),
        (8, parse_timestamp("2024-04-10 09:10:00")),
        (10, parse_timestamp("2024-04-13 09:00:00")),
    ]
    assert values(warehouse.read("rejected_messages"), "reason") == [
        "bad_fare",
        "bad_fare",
    ]


def test_live_metrics_count_each_trip_once(warehouse, starter, deliver_twice):
    deliver_twice(starter(metrics.track_daily_metrics))
    assert values(warehouse.read("live_daily_metrics")) == [
        (date(2024, 4, 10), "Centre", 2, 27.0),
        (date(2031, 1, 1), "Centre", 1, 13.5),
    ]


def test_trip_is_counted_in_four_sliding_windows_regardless_of_batching(
    warehouse, landing, zones, settings, deliver_twice
):
    same_hour_message = message(11, "2024-04-10 09:00:00", trip("2024-04-10 08:45:00"))
    write_file(landing / "late.parquet", LATE_MESSAGES[:4], FEED)
    single_file_settings = replace(settings, files_per_batch=1)
    start_stream = partial(
        metrics.track_zone_demand, warehouse, str(landing), zones, single_file_settings
    )
    deliver_twice(start_stream, second_batch=[same_hour_message])
    windows_df = warehouse.table("live_zone_demand").read(["2024-04-10"])
    counts = {
        f"{start:%H:%M}": n
        for start, n in values(windows_df, "window_start", "trip_count")
    }
    assert counts == dict.fromkeys(
        ["07:15", "07:30", "07:45", "08:15", "08:30", "08:45"], 1
    ) | {"08:00": 2}


def test_stream_compacts_small_output_files(warehouse, landing, zones, settings):
    for index, row in enumerate([MORNING, NOON, MORNING]):
        write_file(
            landing / f"{index}.parquet", [message(index, "2024-04-11", row)], FEED
        )
    compaction_settings = replace(settings, files_per_batch=1, loads_per_partition=1)
    metrics.track_daily_metrics(
        warehouse, str(landing), zones, compaction_settings
    ).awaitTermination()
    assert values(
        count_partition_files(warehouse.table("daily_metrics_trips")), "files"
    ) == [1]
    assert values(warehouse.read("live_daily_metrics"), "trip_count") == [2]


def test_quality_monitor_counts_each_delivery_once(warehouse, starter, deliver_twice):
    deliver_twice(starter(monitoring.monitor_quality))
    report_df = warehouse.read("feed_quality")
    assert values(
        report_df, "hour_start", "deliveries", "bad_payment", "late_rows"
    ) == [
        (parse_timestamp("2024-04-10 08:00:00"), 1, 0, 0),
        (parse_timestamp("2024-04-10 09:00:00"), 4, 2, 0),
        (parse_timestamp("2024-04-13 09:00:00"), 2, 0, 2),
    ]


def test_late_message_merges_adjacent_sessions(
    warehouse, landing, settings, deliver_twice
):
    def make_messages(*received_times: str) -> list[Record]:
        return [message(1, f"2024-04-10 {time}", MORNING) for time in received_times]

    start_stream = partial(
        monitoring.track_vendor_sessions, warehouse, str(landing), settings
    )
    deliver_twice(
        start_stream,
        make_messages("08:10", "09:10", "09:40:00.000001"),
        make_messages("08:40"),
    )
    assert values(warehouse.read("vendor_sessions")) == [
        (
            1,
            parse_timestamp("2024-04-10 08:10"),
            parse_timestamp("2024-04-10 09:10"),
            3,
        ),
        (
            1,
            parse_timestamp("2024-04-10 09:40:00.000001"),
            parse_timestamp("2024-04-10 09:40:00.000001"),
            1,
        ),
    ]


def test_stale_correction_does_not_overwrite_updates_or_restore_voided_trips(
    spark, warehouse, starter, deliver_twice
):
    warehouse.table("fact_trip").overwrite(fact(spark, [MORNING, NOON]))
    newer = [
        make_correction(1, "2024-05-02", "void", MORNING),
        make_correction(2, "2024-05-02", "upsert", NOON | {"tip_amount": 5.0}),
    ]
    older = [
        make_correction(3, "2024-05-01", "upsert", MORNING),
        make_correction(4, "2024-05-01", "void", NOON),
        make_correction(5, "2024-05-01", "upsert", YEARS_AHEAD),
        make_correction(6, "2024-05-01", "upsert", INVALID),
    ]
    deliver_twice(starter(loads.apply_corrections), newer, older + newer, CORRECTIONS)
    assert values(warehouse.read("fact_trip"), "pickup_hour", "tip_amount") == [
        (0, 2),
        (12, 5),
    ]
    assert values(warehouse.read("rejected_corrections"), "correction_id") == [6]


def test_matches_are_written_once_regardless_of_arrival_order(
    warehouse, landing, settings
):
    feed_dir = landing / "feed"
    corrections_dir = landing / "corrections"

    def run_stream() -> None:
        source_dirs = str(feed_dir), str(corrections_dir)
        matching.match_corrections(warehouse, *source_dirs, settings).awaitTermination()

    initial_messages = [message(1, "2024-04-10 09:00:00", MORNING)]
    write_file(feed_dir / "first.parquet", initial_messages, FEED)
    early_corrections = [make_correction(1, "2024-04-11", None, NOON)]
    write_file(corrections_dir / "first.parquet", early_corrections, CORRECTIONS)
    run_stream()

    later_corrections = [
        make_correction(2, "2024-04-17 09:00:00", "void", MORNING),
        make_correction(3, "2024-04-17 09:00:00.000001", "void", MORNING),
        make_correction(4, "2024-04-10 08:59:59", "void", MORNING),
    ]
    write_backdated_file(
        feed_dir / "second.parquet",
        [*initial_messages, message(2, "2024-04-11", NOON)],
        FEED,
    )
    write_backdated_file(
        corrections_dir / "second.parquet", later_corrections * 2, CORRECTIONS
    )
    run_with_injected_crashes(run_stream)
    matches_df = warehouse.read("correction_matches")
    assert values(
        matches_df, "message_id", "correction_id", "change_type", "delay_seconds"
    ) == [
        (1, 2, "void", 7 * 86_400),
        (2, 1, None, 0),
    ]
