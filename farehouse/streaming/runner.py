"""Read a landing folder as a stream and apply each micro-batch to the target tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farehouse.plans.compaction import compact_if_fragmented
from farehouse.plans.retention import free_space
from farehouse.storage.table import Properties, Table

# Table property that stores the ID of the last applied batch.
LAST_BATCH = "last_batch"

# By default Spark ignores files more than a week older than the newest one it has seen, which
# could skip moved or restored files.
_ANY_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and table maintenance settings for a streaming query.

    ``every`` is the trigger interval, such as '5 minutes'. If unset, the query processes all
    available data and stops. ``files_per_batch`` spreads a backlog over several batches. A
    partition is compacted once more than ``loads_per_partition`` batches have written small files
    to it. If ``grace`` is set, the stream deletes files it wrote and then replaced once that
    retention period has passed.
    """

    checkpoint: str
    every: str | None = None
    files_per_batch: int = 10_000
    loads_per_partition: int = 24
    grace: timedelta | None = None


class MicroBatch(NamedTuple):
    """A micro-batch. After a failure, Spark retries the last batch with the same ``name``."""

    rows: DataFrame
    name: str

    def is_new_to(self, table: Table) -> bool:
        return table.properties.get(LAST_BATCH) != self.name

    @property
    def receipt(self) -> Properties:
        """Batch ID property to commit with a non-idempotent write. Check ``is_new_to`` first."""
        return {LAST_BATCH: self.name}


def read_landing(
    spark: SparkSession, landing: str, schema: StructType, settings: StreamSettings
) -> DataFrame:
    """Stream Parquet files recursively from a landing folder, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFileAge=_ANY_FILE_AGE,
        maxFilesPerTrigger=settings.files_per_batch,
    )
    return reader.parquet(landing)


def start(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    tables: Iterable[Table],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start applying micro-batches to ``tables``, which other jobs may modify between batches."""
    tables = tuple(tables)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint; the query ID distinguishes checkpoints.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for table in tables:
            table.refresh()
        process_batch(
            MicroBatch(batch_df, f"{query_id or settings.checkpoint}/{batch_id}")
        )
        for table in tables:
            compact_if_fragmented(table, settings.loads_per_partition)
            if settings.grace is not None:
                free_space(table, settings.grace)

    trigger = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", settings.checkpoint).start()


def replay(
    deliveries: Iterable[Mapping[str, DataFrame]],
    start_stream: Callable[[], StreamingQuery],
) -> None:
    """Backfill a stream by replaying stored rows unmodified.

    Each delivery maps landing folders to their rows. After each is written, the stream starts from
    its checkpoint and runs until it has caught up.
    """
    for delivery in deliveries:
        for landing, df in delivery.items():
            df.write.mode("append").parquet(landing)
        start_stream().awaitTermination()
