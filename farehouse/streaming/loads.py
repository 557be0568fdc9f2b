"""Streaming trip upserts. Conflicts resolve by precedence, so arrival order does not matter."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    translate,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farehouse.functions.clock import MICROSECOND, time_bucket
from farehouse.models.corrections import validate_corrections
from farehouse.models.silver import with_rejection_reason
from farehouse.models.staging import stage_trips, with_trip_times
from farehouse.operators.dedupe import deduplicate_by_key
from farehouse.operators.merge import upsert_newer
from farehouse.plans.corrections import apply_validated_corrections
from farehouse.plans.fact_loads import backfill
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import Warehouse
from farehouse.schemas import (
    BUSINESS_KEY,
    CORRECTIONS,
    RAW_TRIP,
    FEED,
    SILVER_FEED_TRIP,
    TRIP_DETAILS,
    enforce_schema,
)
from farehouse.session import run_concurrently
from farehouse.storage.scratch import held
from farehouse.streaming.runner import MicroBatch, StreamSettings, read_landing, start

# Monthly file or folder names end with the month: trips_2024_01.parquet or x_2024-01.parquet.
_MONTH_IN_PATH = r"([0-9]{4}[-_](?:0[1-9]|1[0-2]))\.parquet(?:/[^/]*)?$"


def load_monthly_files(
    warehouse: Warehouse,
    landing: str,
    zones: DataFrame,
    settings: StreamSettings,
    schema: StructType = RAW_TRIP,
) -> StreamingQuery:
    """Clean each monthly file as it lands and upsert it into the fact table.

    The result matches a batch build over the same files. A file whose column types are
    incompatible with ``schema`` fails the stream before any of its batch is written; restart from
    the checkpoint with the new schema.
    """
    fact_store = FactStore.of(warehouse)
    raw_df = read_landing(warehouse.spark, landing, schema, settings)
    staged_df = stage_trips(raw_df.withColumn("source_month", _month_from_file_path()))

    def process_batch(batch: MicroBatch) -> None:
        backfill(fact_store, batch.rows, zones)

    return start(
        staged_df, process_batch, [fact_store.table, fact_store.ledger], settings
    )


def _month_from_file_path() -> Column:
    path = col("_metadata.file_path")
    month = translate(regexp_extract(path, _MONTH_IN_PATH, 1), "_", "-")
    path_error = raise_error(
        format_string("%s does not end in a month and .parquet", path)
    )
    return coalesce(nullif(month, lit("")), path_error)


def load_feed(
    warehouse: Warehouse, landing: str, zones: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the latest version of each feed trip into silver and quarantine invalid messages.

    The latest version has the trip's highest ``message_id``; ties go to the earliest received.
    """
    silver = warehouse.table("feed_trips")
    quarantine = warehouse.table("rejected_messages")
    arrival_priority = (-time_bucket("received_at", MICROSECOND)).alias("earliness")

    def upsert(trips: DataFrame) -> None:
        with held(trips) as materialized_df:
            upsert_newer(
                silver, materialized_df, BUSINESS_KEY, _feed_order(arrival_priority)
            )

    def process_batch(batch: MicroBatch) -> None:
        validated_df = with_rejection_reason(batch.rows, zones)
        accepted_df = validated_df.where(isnull("reason")).select(
            *batch.rows.columns, arrival_priority
        )
        latest_df = deduplicate_by_key(
            accepted_df, BUSINESS_KEY, _feed_order("earliness")
        )
        trips = enforce_schema(with_trip_times(latest_df), SILVER_FEED_TRIP)
        writes = [partial(upsert, trips)]
        if batch.is_new_to(quarantine):
            rejected_df = validated_df.where(isnotnull("reason"))
            writes.append(partial(quarantine.append, rejected_df, batch.receipt))
        run_concurrently(warehouse.spark, writes)

    feed = stage_trips(read_landing(warehouse.spark, landing, FEED, settings))
    return start(feed, process_batch, [silver, quarantine], settings)


def _feed_order(arrival_priority: Column | str) -> list[Column | str]:
    return ["message_id", arrival_priority, *TRIP_DETAILS]


def apply_corrections(
    warehouse: Warehouse, landing: str, zones: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Apply corrections to the fact table in any arrival order, quarantining invalid ones.

    An older correction never overwrites a newer one or restores a deleted trip.
    """
    fact_store = FactStore.of(warehouse)
    quarantine = warehouse.table("rejected_corrections")

    def process_batch(batch: MicroBatch) -> None:
        apply_validated_corrections(
            fact_store, quarantine, validate_corrections(batch.rows, zones)
        )

    corrections = read_landing(warehouse.spark, landing, CORRECTIONS, settings)
    return start(
        corrections,
        process_batch,
        [fact_store.table, fact_store.ledger, quarantine],
        settings,
    )
