"""Health monitoring for the live feed. Counts all messages, including invalid and duplicate ones.

Both jobs are streaming aggregations whose state is a few rows per vendor and hour.
"""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lag
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.clock import HOUR, truncate_time, time_bucket
from farehouse.models.silver import ZONE_ROLES, with_zone_flags
from farehouse.models.staging import stage_trips, with_trip_times
from farehouse.operators.merge import replace_rows
from farehouse.plans.layout import Warehouse
from farehouse.quality import rules
from farehouse.schemas import FEED
from farehouse.storage.scratch import held
from farehouse.streaming.runner import MicroBatch, StreamSettings, read_landing, start

# A message is late if the delay between dropoff and arrival exceeds this threshold.
LATE_AFTER = HOUR

# A vendor's session ends after an inactivity gap longer than this.
SESSION_GAP = timedelta(minutes=30)


def count_hourly_failures(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the staged messages that fail each staging check, per arrival hour and vendor."""
    unknown_zone_conditions = (
        isnotnull(zone_column) & ~col(f"{role}_known")
        for role, zone_column in ZONE_ROLES.items()
    )
    failure_conditions = {
        "null_rows": reduce(operator.or_, map(isnull, rules.REQUIRED_COLUMNS)),
        "bad_payment": rules.ACCEPTED_PAYMENT.fails(),
        "bad_duration": rules.PLAUSIBLE_DURATION.fails(),
        "bad_distance": rules.PLAUSIBLE_DISTANCE.fails(),
        "unknown_zone": reduce(operator.or_, unknown_zone_conditions),
        "late_rows": col("received_at") > col("dropoff_ts") + LATE_AFTER,
    }
    return (
        with_zone_flags(with_trip_times(feed, elapsed=True), zones)
        .groupBy(truncate_time("received_at", HOUR).alias("hour_start"), "vendor_id")
        .agg(
            count("*").alias("deliveries"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def monitor_quality(
    warehouse: Warehouse, landing: str, zones: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Upsert ``count_hourly_failures``. Batches hold running totals, so retries are idempotent."""
    target = warehouse.table("feed_quality")

    def process_batch(batch: MicroBatch) -> None:
        with held(batch.rows) as totals:
            replace_rows(target, totals, totals, ("hour_start", "vendor_id"))

    feed = stage_trips(read_landing(warehouse.spark, landing, FEED, settings))
    return start(
        count_hourly_failures(feed, zones),
        process_batch,
        [target],
        settings,
        output_mode="update",
    )


def track_vendor_sessions(
    warehouse: Warehouse, landing: str, settings: StreamSettings
) -> StreamingQuery:
    """Sessionize each vendor's messages as they arrive. Gaps between sessions are vendor outages.

    ``session_window`` would shuffle all of a vendor's messages to one task. Instead they are
    pre-aggregated into time slots of length ``SESSION_GAP``, which cannot contain a session
    boundary, and the slots are merged. A late message therefore also merges the sessions it bridges.
    """
    target = warehouse.table("vendor_sessions")

    def process_batch(batch: MicroBatch) -> None:
        target.overwrite(_merge_slots_into_sessions(batch.rows))

    feed = stage_trips(read_landing(warehouse.spark, landing, FEED, settings))
    slots = feed.groupBy(
        "vendor_id", time_bucket("received_at", SESSION_GAP).alias("slot")
    ).agg(
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        count("*").alias("deliveries"),
    )
    return start(slots, process_batch, [target], settings, output_mode="complete")


def _merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    vendor_window = Window.partitionBy("vendor_id").orderBy("slot")
    return (
        slots.withColumn(
            "breaks", col("first") > lag("last").over(vendor_window) + SESSION_GAP
        )
        .withColumn("session", count_if("breaks").over(vendor_window))
        .groupBy("vendor_id", "session")
        .agg(
            F.min("first").alias("first_received_at"),
            F.max("last").alias("last_received_at"),
            F.sum("deliveries").alias("deliveries"),
        )
        .drop("session")
    )
