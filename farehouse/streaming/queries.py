"""Queries that run the streaming jobs against a folder of source tables.

Each replays whole tables through a landing folder in two deliveries, stopping the stream after the
first and restarting it from its checkpoint, and returns the final contents of the target table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from farehouse.dataset import INITIAL_MONTHS, SECOND_LOAD_START, Dataset
from farehouse.functions.clock import timestamp_ntz_lit
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import Warehouse
from farehouse.sources.catalogue import month_table_name
from farehouse.storage.scratch import create_scratch_folder
from farehouse.streaming import loads, matching, metrics, monitoring
from farehouse.streaming.runner import StreamSettings, replay

FeedJob = Callable[[Warehouse, str, DataFrame, StreamSettings], StreamingQuery]


def _create_stream_workspace(
    spark: SparkSession,
) -> tuple[Warehouse, str, StreamSettings]:
    root = create_scratch_folder(spark, "stream")
    return (
        Warehouse(spark, root),
        f"{root}/landing",
        StreamSettings(f"{root}/checkpoint"),
    )


def _split_deliveries(
    landing: str, rows: DataFrame, arrival_column: str
) -> list[dict[str, DataFrame]]:
    in_first_load = col(arrival_column) < timestamp_ntz_lit(SECOND_LOAD_START)
    return [{landing: rows.where(in_first_load)}, {landing: rows.where(~in_first_load)}]


def _replay_feed(
    spark: SparkSession, data_dir: str, job: FeedJob, table: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse, landing, settings = _create_stream_workspace(spark)
    replay(
        _split_deliveries(landing, dataset.feed, "received_at"),
        partial(job, warehouse, landing, dataset.zones, settings),
    )
    return warehouse.read(table)


def stream_monthly_files_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly files into the fact table as they arrive, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse, landing, settings = _create_stream_workspace(spark)
    deliveries = (
        {
            f"{landing}/{month_table_name(month)}.parquet": dataset.delivered_month(
                month
            )
            for month in months
        }
        for months in (INITIAL_MONTHS[:1], INITIAL_MONTHS[1:])
    )
    replay(
        deliveries,
        partial(loads.load_monthly_files, warehouse, landing, dataset.zones, settings),
    )
    return warehouse.read("fact_trip")


def stream_feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each trip in the live feed."""
    return _replay_feed(spark, data_dir, loads.load_feed, "feed_trips")


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and revenue per pickup borough, aggregated from the live feed."""
    return _replay_feed(
        spark, data_dir, metrics.track_daily_metrics, "live_daily_metrics"
    )


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live feed pickups per zone in one-hour windows that slide every 15 minutes."""
    return _replay_feed(spark, data_dir, metrics.track_zone_demand, "live_zone_demand")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed checks and late messages in the live feed, per vendor and arrival hour."""
    return _replay_feed(spark, data_dir, monitoring.monitor_quality, "feed_quality")


def stream_vendor_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's sessions of continuous activity in the live feed."""
    warehouse, landing, settings = _create_stream_workspace(spark)
    replay(
        _split_deliveries(landing, Dataset(spark, data_dir).feed, "received_at"),
        partial(monitoring.track_vendor_sessions, warehouse, landing, settings),
    )
    return warehouse.read("vendor_sessions")


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after applying a stream of corrections (upserts and deletes)."""
    dataset = Dataset(spark, data_dir)
    warehouse, landing, settings = _create_stream_workspace(spark)
    FactStore.of(warehouse).load(dataset.silver_by_date, arranged=True)
    replay(
        _split_deliveries(landing, dataset.corrections, "ingested_at"),
        partial(loads.apply_corrections, warehouse, landing, dataset.zones, settings),
    )
    return warehouse.read("fact_trip")


def stream_feed_correction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live feed messages to the corrections that follow them within a week."""
    dataset = Dataset(spark, data_dir)
    warehouse, landing, settings = _create_stream_workspace(spark)
    feed_dir = f"{landing}/feed"
    corrections_dir = f"{landing}/corrections"
    delivery_pairs = zip(
        _split_deliveries(feed_dir, dataset.feed, "received_at"),
        _split_deliveries(corrections_dir, dataset.corrections, "ingested_at"),
        strict=True,
    )
    replay(
        (messages | corrections for messages, corrections in delivery_pairs),
        partial(
            matching.match_corrections, warehouse, feed_dir, corrections_dir, settings
        ),
    )
    return warehouse.read("correction_matches")
