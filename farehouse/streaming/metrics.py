"""Streaming metrics that count each feed trip exactly once, despite duplicate or late messages."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.clock import SECOND, truncate_time
from farehouse.models.marts import revenue_agg, sum_columns, trip_count
from farehouse.models.silver import filter_known_zones, filter_valid_trips
from farehouse.models.staging import stage_trips
from farehouse.models.star import with_borough, build_zone_dimension
from farehouse.operators.merge import increment_totals, filter_new_rows
from farehouse.plans.layout import Warehouse
from farehouse.schemas import BUSINESS_KEY, FEED
from farehouse.storage.scratch import held
from farehouse.storage.table import Table
from farehouse.streaming.runner import MicroBatch, StreamSettings, read_landing, start

DEMAND_WINDOW = timedelta(minutes=60)
DEMAND_SLIDE = timedelta(minutes=15)


def track_daily_metrics(
    warehouse: Warehouse, landing: str, zones: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Incrementally update trip counts and revenue per pickup date and borough."""
    key_columns = ("pickup_date", "pickup_borough")

    def aggregate(trips: DataFrame) -> DataFrame:
        pickup_date = to_date("pickup_ts").alias("pickup_date")
        zone_totals = trips.groupBy(pickup_date, "pu_location_id").agg(
            trip_count(), revenue_agg()
        )
        enriched = with_borough(
            zone_totals, build_zone_dimension(zones), "pu_location_id"
        )
        return enriched.groupBy(*key_columns).agg(*sum_columns("trip_count", "revenue"))

    target = warehouse.table("live_daily_metrics")
    dedup_table = warehouse.table("daily_metrics_trips")
    return _aggregate_trips_exactly_once(
        target, dedup_table, aggregate, key_columns, landing, zones, settings
    )


def track_zone_demand(
    warehouse: Warehouse, landing: str, zones: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Incrementally update pickup counts per zone over sliding one-hour windows."""

    def aggregate(trips: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval so the overlapping windows replicate counts, not trips.
        slide = truncate_time("pickup_ts", DEMAND_SLIDE).alias("slide")
        window = F.window(
            "slide", _format_interval(DEMAND_WINDOW), _format_interval(DEMAND_SLIDE)
        )
        return (
            trips.groupBy("pu_location_id", slide)
            .agg(trip_count())
            .groupBy("pu_location_id", window)
            .agg(*sum_columns("trip_count"))
            .select(
                "pu_location_id",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "trip_count",
            )
        )

    target = warehouse.table("live_zone_demand")
    dedup_table = warehouse.table("zone_demand_trips")
    key_columns = ("pu_location_id", "window_start", "window_end")
    return _aggregate_trips_exactly_once(
        target, dedup_table, aggregate, key_columns, landing, zones, settings
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration // SECOND} seconds"


def _aggregate_trips_exactly_once(
    target: Table,
    dedup_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    key_columns: Sequence[str],
    landing: str,
    zones: DataFrame,
    settings: StreamSettings,
) -> StreamingQuery:
    """Aggregate the valid trips not yet in ``dedup_table`` and add the totals to ``target``.

    ``target`` is committed first, along with the batch ID, and ``dedup_table`` last. A batch
    retried after a failure between the commits finds the same new trips and only records their keys.
    """

    def process_batch(batch: MicroBatch) -> None:
        valid_trips = (
            filter_known_zones(filter_valid_trips(batch.rows), zones)
            .select(*BUSINESS_KEY)
            .distinct()
        )
        with held(valid_trips) as trips, held(
            filter_new_rows(dedup_table, trips, BUSINESS_KEY)
        ) as new_trips:
            if batch.is_new_to(target):
                increment_totals(
                    target, aggregate(new_trips), key_columns, batch.receipt
                )
            dedup_table.append(new_trips)

    feed = stage_trips(read_landing(target.spark, landing, FEED, settings))
    return start(feed, process_batch, [target, dedup_table], settings)
