"""Data profiling to detect incomplete source files and distribution drift."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    get,
    greatest,
    hour,
    isnull,
    lit,
    median,
    posexplode,
    try_divide,
    when,
)

from farehouse.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    WEEK,
    timestamp_ntz_lit,
    units_between,
)
from farehouse.functions.dates import month_label
from farehouse.functions.numbers import is_finite
from farehouse.models.marts import trip_count
from farehouse.operators.frames import explode_variants, union_all
from farehouse.schemas import TRIP_COLUMNS

DRIFT_FEATURES = (
    "vendor_id",
    "payment_type",
    "passenger_count",
    "pu_location_id",
    "pickup_hour",
)

# Freshness thresholds for the lag between the latest pickup and the end of the source month.
FRESH_WITHIN, STALE_BEYOND = HOUR, DAY

# An hourly count is anomalous beyond this many median absolute deviations (MADs) from the median.
ANOMALY_DEVIATIONS = 5

# No single type holds all values losslessly, so they are unpivoted into these columns or "whole".
_VALUE_FIELD_BY_TYPE = {"double": "real", "timestamp_ntz": "time"}


def _value_counts(staged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per source month, column and value, reading each column once."""
    dtypes = dict(staged_df.dtypes)
    columns_by_field = defaultdict(list)
    for name in columns:
        columns_by_field[_VALUE_FIELD_BY_TYPE.get(dtypes[name], "whole")].append(name)

    def count_values(field: str, names: list[str]) -> DataFrame:
        # Grouping by a date and a position is cheaper than grouping by two strings.
        values = posexplode(array(*names)).alias("position", field)
        column_name = get(lit(names), "position").alias("column_name")
        return (
            staged_df.select(col("source_month").cast("date"), values)
            .groupBy("source_month", "position", field)
            .agg(count("*").alias("rows"))
            .select(
                month_label("source_month").alias("source_month"),
                column_name,
                field,
                "rows",
            )
        )

    return union_all(
        count_values(field, names) for field, names in columns_by_field.items()
    )


def profile_columns(staged_df: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count and finite min/max per file and trip column."""
    is_null = isnull("whole") & isnull("real") & isnull("time")
    finite_value = coalesce(
        col("whole").cast("double"), when(is_finite("real"), col("real"))
    )
    return (
        _value_counts(staged_df, TRIP_COLUMNS)
        .groupBy("source_month", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.min("time").alias("min_ts"),
            F.max("time").alias("max_ts"),
        )
    )


def compute_distribution_drift(
    staged_df: DataFrame,
    months: Sequence[str],
    features: Sequence[str] = DRIFT_FEATURES,
) -> DataFrame:
    """Measure each feature's distribution drift between consecutive ``months``.

    ``drift`` is the total variation distance, from 0 to 1, and null if either file is empty.
    """
    month_pairs = list(pairwise(sorted(months)))
    if not month_pairs:
        raise ValueError("drift needs at least two months")
    counts_df = _value_counts(
        staged_df.withColumn("pickup_hour", hour("pickup_ts")), features
    )
    month = col("source_month")
    row_count = col("rows")
    zero = lit(0).cast("bigint")
    next_month = create_map(*(lit(label) for pair in month_pairs for label in pair))[
        month
    ]
    key_columns = ["source_month", "column_name"]
    value_fields = counts_df.drop(*key_columns, "rows").columns
    paired_df = (
        counts_df.select(
            "column_name",
            *value_fields,
            explode_variants(
                {"source_month": month, "now": row_count, "before": zero},
                {"source_month": next_month, "now": zero, "before": row_count},
            ),
        )
        .groupBy(*key_columns, *value_fields)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals_df = paired_df.groupBy(*key_columns).agg(
        F.sum("now").alias("all_now"), F.sum("before").alias("all_before")
    )
    share_diff = F.abs(
        try_divide("now", "all_now") - try_divide("before", "all_before")
    )
    drift_df = (
        paired_df.join(totals_df, key_columns)
        .groupBy(*key_columns)
        .agg(
            (F.sum(share_diff) / 2).alias("drift"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("lost_values"),
        )
    )
    report_rows = (
        {"source_month": lit(later_month), "column_name": lit(feature)}
        for _, later_month in month_pairs
        for feature in features
    )
    return (
        staged_df.sparkSession.range(1)
        .select(explode_variants(*report_rows))
        .join(drift_df, key_columns, "left")
        .fillna(0, ["new_values", "lost_values"])
        .withColumnRenamed("column_name", "feature")
    )


def compute_freshness(staged_df: DataFrame) -> DataFrame:
    """Compute the lag from each vendor's latest pickup to the end of the source month.

    Pickups dated after the source month are excluded from the lag.
    """
    start_date = col("source_month").cast("date")
    start = start_date.cast("timestamp_ntz")
    end = add_months(start_date, 1).cast("timestamp_ntz")
    pickup = col("pickup_ts")
    lag = col("lag_seconds")
    status = (
        when(lag <= FRESH_WITHIN // SECOND, "pass")
        .when(lag <= STALE_BEYOND // SECOND, "warn")
        .otherwise("error")
    )
    return (
        staged_df.withColumns({"is_before": pickup < start, "is_after": pickup >= end})
        .groupBy("source_month", "vendor_id")
        .agg(
            count_if("is_before").alias("rows_before"),
            count_if(~col("is_before") & ~col("is_after")).alias("rows_within"),
            count_if("is_after").alias("rows_after"),
            F.max(when(~col("is_after"), pickup)).alias("latest_pickup_ts"),
        )
        .withColumn("lag_seconds", units_between("latest_pickup_ts", end, SECOND))
        .withColumn("status", status)
    )


def detect_volume_anomalies(
    fact_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Flag each hour in ``[start_date, end_date)`` as having high, low or normal trip volume.

    The baseline is the median and MAD for the same hour of the week, so it is robust to a few
    outlier days. Hours with no trips are included because they may indicate missing data.
    """
    start = timestamp_ntz_lit(start_date)
    counts_df = (
        fact_df.where(
            (col("pickup_date") >= start_date) & (col("pickup_date") < end_date)
        )
        .groupBy(units_between(start, "pickup_ts", HOUR).alias("id"))
        .agg(trip_count())
    )
    hour_spine_df = fact_df.sparkSession.range((end_date - start_date) // HOUR)
    baseline_window = Window.partitionBy("hour_of_week")
    deviation = col("trip_count") - col("usual_count")
    threshold = ANOMALY_DEVIATIONS * greatest("usual_deviation", lit(1))
    return (
        hour_spine_df.join(counts_df, "id", "left")
        .fillna(0)
        .withColumn("hour_of_week", col("id") % (WEEK // HOUR))
        .withColumn(
            "usual_count", median("trip_count").over(baseline_window).cast("bigint")
        )
        .withColumn(
            "usual_deviation",
            median(F.abs(deviation)).over(baseline_window).cast("bigint"),
        )
        .select(
            (start + lit(HOUR) * col("id")).alias("hour_start"),
            "trip_count",
            "usual_count",
            "usual_deviation",
            when(deviation > threshold, "high")
            .when(-deviation > threshold, "low")
            .otherwise("normal")
            .alias("flag"),
        )
    )
