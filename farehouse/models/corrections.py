"""Trip corrections: new versions ('upsert') and deletes ('void'), matched by business key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from farehouse.functions.dates import month_label
from farehouse.functions.keys import trip_key
from farehouse.models.silver import with_rejection_reason
from farehouse.models.staging import stage_trips, with_trip_times
from farehouse.models.star import FACT_BUSINESS_KEY, look_up_trips, build_trip_facts
from farehouse.operators.dedupe import deduplicate_by_key
from farehouse.operators.frames import union_all
from farehouse.operators.sequence import with_position_and_next
from farehouse.schemas import BUSINESS_KEY, TRIP_COLUMNS
from farehouse.storage.scratch import materialize

# For each trip, the correction that sorts highest by these columns is the current one.
CORRECTION_ORDER = ("ingested_at", "correction_id")

_AUDITED_COLUMNS = ("passenger_count", "trip_distance", "tip_amount", "payment_type")


def _is_void() -> Column:
    return col("change_type") == "void"


def validate_corrections(raw_corrections: DataFrame, zones: DataFrame) -> DataFrame:
    """Stage corrections and add ``reason``: the rejection reason, or null if accepted.

    Voids are always accepted. Upserts must pass silver validation. Other change types are rejected.
    """
    reason = (
        when(_is_void(), None)
        .when(col("change_type") == "upsert", col("reason"))
        .otherwise("bad_change_type")
    )
    return with_rejection_reason(stage_trips(raw_corrections), zones).withColumn(
        "reason", reason
    )


def filter_accepted_corrections(validated: DataFrame) -> DataFrame:
    """Return the corrections that passed validation."""
    return validated.where(isnull("reason")).drop("reason")


def get_latest_corrections(validated: DataFrame) -> DataFrame:
    """Return each trip's latest accepted correction as a fact row with sort keys and ``is_void``."""
    changes = filter_accepted_corrections(validated).select(
        *TRIP_COLUMNS, *CORRECTION_ORDER, _is_void().alias("is_void")
    )
    latest = with_trip_times(
        deduplicate_by_key(changes, BUSINESS_KEY, CORRECTION_ORDER)
    )
    latest_with_month = latest.withColumn("source_month", month_label("ingested_at"))
    return build_trip_facts(latest_with_month, *CORRECTION_ORDER, "is_void")


def build_version_history(fact: DataFrame, validated: DataFrame) -> DataFrame:
    """Return every version of every corrected trip, with its validity period.

    The trip's row in the uncorrected ``fact``, if it has one, is the first version.
    """
    accepted = filter_accepted_corrections(validated).withColumn("trip_sk", trip_key())
    corrections = accepted.select(
        "trip_sk",
        "change_type",
        *CORRECTION_ORDER,
        *(when(~_is_void(), col(name)).alias(name) for name in _AUDITED_COLUMNS),
        "note",
    ).distinct()
    corrected_keys = accepted.select(*BUSINESS_KEY).distinct().toDF(*FACT_BUSINESS_KEY)
    originals = look_up_trips(
        fact, materialize(corrected_keys, "corrected-trips")
    ).select("trip_sk", lit("original").alias("change_type"), *_AUDITED_COLUMNS)
    versions = union_all([originals, corrections])
    return with_position_and_next(versions, ("trip_sk",), CORRECTION_ORDER).select(
        "trip_sk",
        col("position").cast("int").alias("version_no"),
        "change_type",
        "correction_id",
        col("ingested_at").alias("valid_from"),
        col("next.ingested_at").alias("valid_to"),
        (isnull("next") & ~_is_void()).alias("is_current"),
        *_AUDITED_COLUMNS,
        "note",
    )
