"""CSV exports of the marts and dimensions, for consumers without Spark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from farehouse.models.star import format_dates_for_export
from farehouse.operators.frames import union_all
from farehouse.plans.layout import Warehouse
from farehouse.session import run_concurrently
from farehouse.storage.outputs import CSV_DIALECT, write_sorted_csv

# Sort columns for each export.
EXPORT_ORDER = {
    "daily_metrics": ("pickup_date",),
    "top_od_pairs_monthly": ("pickup_month", "rank_in_month"),
    "tip_rate_borough_hour": ("pickup_borough", "pickup_hour"),
    "card_vs_cash_share": ("pickup_month", "payment_type"),
    "dim_zone": ("zone_id",),
    "dim_date_named": ("date_day",),
}


def export_marts(warehouse: Warehouse, export_dir: str) -> None:
    """Write each export to a subdirectory named after it, overwriting any previous export."""

    def export(name: str) -> None:
        is_date_dim = name == "dim_date_named"
        df = (
            format_dates_for_export(warehouse.read("dim_date"))
            if is_date_dim
            else warehouse.read(name)
        )
        write_sorted_csv(df, f"{export_dir}/{name}", EXPORT_ORDER[name])

    run_concurrently(warehouse.spark, [partial(export, name) for name in EXPORT_ORDER])


def build_export_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the header, row count, and first and last key of each written export."""

    def summarize_export(name: str) -> DataFrame:
        df = spark.read.options(header=True, **CSV_DIALECT).csv(f"{export_dir}/{name}")
        # Multi-line CSV is not splittable, so IDs increase in row order within each file.
        row_position = struct("_metadata.file_name", monotonically_increasing_id())
        return df.withColumn("_place", row_position).agg(
            lit(name).alias("export_name"),
            lit(",".join(df.columns)).alias("header_line"),
            count("*").alias("row_count"),
            min_by(df.columns[0], "_place").alias("first_field"),
            max_by(df.columns[0], "_place").alias("last_field"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(summarize_export, name) for name in EXPORT_ORDER]
        )
    )
