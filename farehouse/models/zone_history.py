"""Zone history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from farehouse.operators.dedupe import deduplicate_by_key
from farehouse.operators.frames import union_all

_TRACKED_COLUMNS = ("borough", "zone", "service_zone")


def build_zone_history(dim_zone: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build one row per version of each zone, valid over ``[valid_from, valid_to)``.

    The lookup's row is the initial version, with a null (unbounded) ``valid_from``. Of revisions
    with the same effective time, the highest ``revision_id`` is kept. No-op revisions are dropped.
    """
    changes = revisions.withColumnsRenamed(
        {"locationid": "zone_id", "zone_name": "zone", "effective_at": "valid_from"}
    )
    deduped = deduplicate_by_key(changes, ("zone_id", "valid_from"), ("revision_id",))
    version_window = Window.partitionBy("zone_id").orderBy(
        asc_nulls_first("valid_from")
    )
    attributes = struct(*_TRACKED_COLUMNS)
    versions = (
        union_all([dim_zone, deduped])
        .withColumn(
            "is_repeat", attributes.eqNullSafe(lag(attributes).over(version_window))
        )
        .where(~col("is_repeat"))
    )
    return versions.select(
        "zone_id",
        row_number().over(version_window).alias("version_no"),
        *_TRACKED_COLUMNS,
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def join_zone_history_as_of(
    df: DataFrame, history: DataFrame, zone_col: str, time_col: str = "pickup_ts"
) -> DataFrame:
    """Join each row to the zone version valid at ``time_col``, with nulls if there is none."""
    join_condition = (
        (col(zone_col) == col("zone_id"))
        & (isnull("valid_from") | (col("valid_from") <= col(time_col)))
        & (isnull("valid_to") | (col(time_col) < col("valid_to")))
    )
    return df.join(history, join_condition, "left")
