"""Streaming join of feed messages to their subsequent corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.clock import SECOND, WEEK, time_bucket, units_between
from farehouse.models.staging import stage_trips
from farehouse.operators.frames import join_null_safe, union_all
from farehouse.operators.merge import find_stored_matches
from farehouse.plans.layout import Warehouse
from farehouse.schemas import BUSINESS_KEY, CORRECTIONS, FEED
from farehouse.storage.scratch import held
from farehouse.streaming.runner import MicroBatch, StreamSettings, read_landing, start

_DELIVERY_COLUMNS = ("message_id", "received_at")
_CORRECTION_COLUMNS = ("correction_id", "ingested_at", "change_type")


def match_corrections(
    warehouse: Warehouse,
    feed_landing: str,
    corrections_landing: str,
    settings: StreamSettings,
    max_delay: timedelta = WEEK,
) -> StreamingQuery:
    """Match each delivery, exactly once, to its trip's corrections up to ``max_delay`` later.

    A stream-stream join would either drop late rows or keep unbounded executor state. Instead,
    both sides are appended to one ledger table, partitioned by pickup date. Each batch looks up
    only its own trips and emits the pairs with at least one new side. Pairs are committed first,
    with the batch's commit marker, and the ledger last, so a retry in between is idempotent.
    """
    matches = warehouse.table("correction_matches")
    ledger = warehouse.table("match_events")

    def process_batch(batch: MicroBatch) -> None:
        events = batch.rows.distinct()
        trips = batch.rows.dropDuplicates(list(BUSINESS_KEY))
        with (
            held(find_stored_matches(ledger, trips, BUSINESS_KEY)) as existing_df,
            held(
                join_null_safe(events, existing_df, events.columns, "left_anti")
            ) as new_df,
        ):
            if batch.is_new_to(matches):
                pairs = _pairs(new_df, new_df.unionByName(existing_df), max_delay)
                matches.append(
                    pairs.unionByName(_pairs(existing_df, new_df, max_delay)),
                    batch.receipt,
                )
            ledger.append(new_df)

    spark = warehouse.spark
    feed = stage_trips(read_landing(spark, feed_landing, FEED, settings))
    corrections = stage_trips(
        read_landing(spark, corrections_landing, CORRECTIONS, settings)
    )
    event_stream = union_all(
        [
            feed.select(*BUSINESS_KEY, *_DELIVERY_COLUMNS),
            corrections.select(*BUSINESS_KEY, *_CORRECTION_COLUMNS),
        ]
    )
    return start(event_stream, process_batch, [matches, ledger], settings)


def _pairs(
    left_events: DataFrame, right_events: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join the deliveries in ``left_events`` to the matching corrections in ``right_events``."""
    # Including the time bucket in the join key limits comparisons to events close in time.
    bucket = time_bucket("received_at", max_delay)
    deliveries = left_events.where(isnotnull("message_id")).select(
        *BUSINESS_KEY,
        *_DELIVERY_COLUMNS,
        explode(array(bucket, bucket + 1)).alias("period"),
    )
    corrections = right_events.where(isnotnull("correction_id")).select(
        *BUSINESS_KEY,
        *_CORRECTION_COLUMNS,
        time_bucket("ingested_at", max_delay).alias("period"),
    )
    in_window = col("ingested_at").between(
        col("received_at"), col("received_at") + max_delay
    )
    joined_df = join_null_safe(
        deliveries, corrections, (*BUSINESS_KEY, "period"), where=in_window
    )
    delay = units_between("received_at", "ingested_at", SECOND).alias("delay_seconds")
    return joined_df.select(*_DELIVERY_COLUMNS, "correction_id", "change_type", delay)
