"""Run the batch jobs end to end on a directory of source tables.

Each job runs in a new scratch directory and returns results read back from it.
"""

import logging
from collections import Counter
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from farehouse.dataset import (
    ALL_MONTHS,
    ARCHIVED_MONTH,
    INITIAL_MONTHS,
    INCREMENTAL_MONTH,
    SECOND_LOAD_START,
    Dataset,
)
from farehouse.functions.dates import month_label
from farehouse.functions.keys import trip_key
from farehouse.models.marts import (
    MART_INPUTS,
    build_marts,
    daily_metrics,
    revenue_agg,
    trip_count,
)
from farehouse.models.star import build_date_dimension
from farehouse.models.zone_history import build_zone_history
from farehouse.operators.frames import union_all
from farehouse.plans import (
    audits,
    corrections,
    fact_loads,
    landing,
    month_overwrite,
    quarantine,
)
from farehouse.plans.build import BuildStopped, build_warehouse, build_model_inventory
from farehouse.plans.dictionary import publish_dictionary
from farehouse.plans.exports import export_marts, build_export_report
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import MODELS, STORED_TABLES, Warehouse
from farehouse.plans.monthly_batch import MonthlyOutputs, run_monthly_batch
from farehouse.plans.release import release_months
from farehouse.plans.retention import apply_retention, rows_on_disk
from farehouse.plans.update import update_warehouse, withdraw_month
from farehouse.quality.checks import QualityError, Severity
from farehouse.schemas import TRIP_COLUMNS
from farehouse.session import run_concurrently
from farehouse.storage.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    build_warehouse(warehouse, Dataset(spark, data_dir).catalogue)
    return warehouse


def _store_marts_and_dimensions(
    warehouse: Warehouse, fact: DataFrame, dim_zone: DataFrame
) -> None:
    dimensions = {"dim_zone": dim_zone, "dim_date": build_date_dimension(fact)}
    warehouse.overwrite(build_marts(fact, dim_zone) | dimensions)


def _run_month(data: Dataset, month: str, root: str, **options: bool) -> MonthlyOutputs:
    sources = data.month_path(month), data.catalogue.zones
    return run_monthly_batch(
        data.spark, month, *sources, root, severity=Severity.WARN, **options
    )


def monthly_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first month's batch with checks at WARN severity and return its daily metrics."""
    root = create_scratch_folder(spark, "monthly-batch")
    return _run_month(Dataset(spark, data_dir), INITIAL_MONTHS[0], root).daily_metrics


def monthly_batch_add_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a month to the batch output and return silver counts and published metrics by date."""
    data = Dataset(spark, data_dir)
    root = create_scratch_folder(spark, "monthly-batch")
    _run_month(data, INITIAL_MONTHS[0], root)
    outputs = _run_month(data, INCREMENTAL_MONTH, root, keep_other_months=True)
    monthly_counts = outputs.card_vs_cash_share.select(
        "pickup_month", "month_trip_count"
    ).distinct()
    return (
        outputs.silver_trips.groupBy("pickup_date")
        .agg(count("*").alias("silver_count"))
        .join(outputs.daily_metrics, "pickup_date", "left")
        .join(monthly_counts, month_label("pickup_date") == col("pickup_month"), "left")
        .drop("pickup_month")
    )


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all sources twice and return the row and null counts of each landed column."""
    catalogue = Dataset(spark, data_dir, ALL_MONTHS).catalogue
    raw_dir = create_scratch_folder(spark, "raw")
    landing.land_sources(spark, catalogue, raw_dir)
    return landing.build_landing_report(landing.land_sources(spark, catalogue, raw_dir))


def archive_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV month and return each line's status and, if staged, its trip."""
    lines = Dataset(spark, data_dir).archive_lines
    root = create_scratch_folder(spark, "archive")
    staged, rejected = landing.ingest_archive(lines, ARCHIVED_MONTH, root)
    results = union_all([staged.withColumn("status", lit("ok")), rejected])
    return results.select("line_id", "status", "bad_column", *TRIP_COLUMNS)


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the first three months and return the sizes of its ten models."""
    return build_model_inventory(_build_scratch_warehouse(spark, data_dir))


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run its declared tests and return each test's result."""
    return audits.run_tests(_build_scratch_warehouse(spark, data_dir), Severity.WARN)


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, rerun with a new month and return silver counts and metrics by date."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    build_warehouse(warehouse, Dataset(spark, data_dir, ALL_MONTHS).catalogue)
    silver_counts = warehouse.read("silver_trips").groupBy("pickup_date").count()
    return (
        warehouse.read("dim_date")
        .select(col("date_day").alias("pickup_date"))
        .join(silver_counts, "pickup_date", "left")
        .join(warehouse.read("daily_metrics"), "pickup_date", "left")
        .withColumnsRenamed({"pickup_date": "date_day", "count": "silver_count"})
    )


def warehouse_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build during the fact load, resume it and return fact totals by date and file."""
    warehouse = _create_scratch_warehouse(spark)
    catalogue = Dataset(spark, data_dir).catalogue
    try:
        build_warehouse(
            warehouse, catalogue, should_stop=lambda model: model == "fact_trip"
        )
    except BuildStopped as exc:
        log.info("restarting a build that %s", exc)
    build_warehouse(warehouse, catalogue)
    return (
        warehouse.table("fact_trip")
        .read(small_tasks=True)
        .groupBy("pickup_date", "source_month")
        .agg(
            trip_count(),
            count_distinct("trip_sk").alias("distinct_keys"),
            revenue_agg(),
        )
    )


def warehouse_gated_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict, then a lenient release and return test results and visible trip counts."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    catalogue = Dataset(spark, data_dir, ALL_MONTHS).catalogue
    lenient = dict.fromkeys(("accepted_values", "range"), Severity.WARN)
    reports = []
    for attempt, severities in enumerate(({}, lenient), 1):
        try:
            release_months(warehouse, catalogue, severities)
        except QualityError as exc:
            log.warning("release %d is blocked: %s", attempt, exc)
        fact, daily = map(warehouse.read, ("fact_trip", "daily_metrics"))
        visible_counts = {
            "visible_trips": fact.agg(count("*")).scalar(),
            "visible_daily_trips": daily.agg(zeroifnull(F.sum("trip_count"))).scalar(),
        }
        attempt_report = warehouse.read("release_reports").where(
            col("attempt") == attempt
        )
        reports.append(attempt_report.withColumns(visible_counts))
    return union_all(reports)


def warehouse_month_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, withdraw the second month's file and return the fact table."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    withdraw_month(warehouse, INITIAL_MONTHS[1])
    return warehouse.read("fact_trip")


def warehouse_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum after a rebuild and after an update; return row counts and space freed per table."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    files_removed = Counter()
    bytes_freed = Counter()
    for job, months in (
        (build_warehouse, INITIAL_MONTHS),
        (update_warehouse, ALL_MONTHS),
    ):
        job(warehouse, Dataset(spark, data_dir, months).catalogue)
        for name, result in apply_retention(warehouse, timedelta(0)).items():
            files_removed[name] += result.files_removed
            bytes_freed[name] += result.bytes_freed

    def get_table_stats(name: str) -> DataFrame:
        return rows_on_disk(warehouse.table(name)).select(
            lit(name).alias("model"),
            "row_count",
            "rows_on_disk",
            lit(files_removed[name]).cast("bigint").alias("files_removed"),
            lit(bytes_freed[name]).cast("bigint").alias("bytes_freed"),
        )

    return union_all(get_table_stats(name) for name in MODELS if name in STORED_TABLES)


def warehouse_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then publish and return the dictionary of source and model columns."""
    return publish_dictionary(_build_scratch_warehouse(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and its marts, and reconcile them by month."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    FactStore.of(warehouse).load(data.silver)
    _store_marts_and_dimensions(warehouse, warehouse.read("fact_trip"), data.dim_zone)
    return audits.run_reconciliation(warehouse)


def marts_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export the marts and dimensions, and return a summary of each CSV file."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    trips = materialize(data.fact.select(*MART_INPUTS), "mart-inputs")
    _store_marts_and_dimensions(warehouse, trips, data.dim_zone)
    export_dir = f"{warehouse.root}/exports"
    export_marts(warehouse, export_dir)
    return build_export_report(spark, export_dir)


def fact_trip_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three months, then a fourth by high-water mark, and return the fact table."""
    fact = FactStore.of(_create_scratch_warehouse(spark))
    for months in (INITIAL_MONTHS, ALL_MONTHS):
        fact_loads.load_by_high_water_mark(
            fact, Dataset(spark, data_dir, months).silver
        )
    return fact.table.read()


def incremental_skipped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new month's late-arriving and changed trips that a high-water-mark load skips."""
    existing = Dataset(spark, data_dir).fact
    incoming = Dataset(spark, data_dir, [INCREMENTAL_MONTH]).fact
    return fact_loads.find_skipped_by_high_water_mark(existing, incoming)


def fact_trip_merge_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three months, merge a fourth by ingestion watermark and return the fact table."""
    fact = FactStore.of(_create_scratch_warehouse(spark))
    for months in (INITIAL_MONTHS, ALL_MONTHS):
        fact_loads.merge_new_months(fact, Dataset(spark, data_dir, months).catalogue)
    return fact.table.read()


def fact_trip_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three months, backfill the preceding archived month and return the fact table."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    fact = FactStore.of(warehouse)
    fact.load(data.silver)
    archive = landing.ingest_archive(data.archive_lines, ARCHIVED_MONTH, warehouse.root)
    fact_loads.backfill(fact, archive.staged, data.zones)
    return fact.table.read()


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a month into a built warehouse and return the refreshed marts and date dimension."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    update_warehouse(warehouse, Dataset(spark, data_dir, ALL_MONTHS).catalogue)
    mart_names = [name for name, model in MODELS.items() if "fact_trip" in model.inputs]
    models = warehouse.models([*mart_names, "dim_date"])
    return union_all(
        df.select(lit(name).alias("model"), "*") for name, df in models.items()
    )


def month_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three months, overwrite the fourth's partitions twice and return the silver trips."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    month_overwrite.store_silver_with_reports(warehouse, data.silver)
    for _ in range(2):
        month_overwrite.overwrite_month(
            warehouse, INCREMENTAL_MONTH, data.month_path(INCREMENTAL_MONTH), data.zones
        )
    return warehouse.read("silver_trips")


def fact_trip_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, merge the corrections in two batches and return the updated table."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    FactStore.of(warehouse).load(data.silver_by_date, arranged=True)
    corrections.merge_corrections(
        warehouse, data.corrections, data.zones, before=SECOND_LOAD_START
    )
    corrections.merge_corrections(warehouse, data.corrections, data.zones)
    return warehouse.read("fact_trip")


def fact_trip_month_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections, then a month that must not revert them, and return the fact table."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    fact_loads.merge_new_months(FactStore.of(warehouse), data.catalogue)
    corrections.merge_corrections(warehouse, data.corrections, data.zones)
    catalogue = data.catalogue.with_month(
        INCREMENTAL_MONTH, data.month_path(INCREMENTAL_MONTH)
    )
    fact_loads.merge_new_months(FactStore.of(warehouse), catalogue)
    return warehouse.read("fact_trip")


def daily_metrics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections, restate affected dates and return the metrics before and after."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    FactStore.of(warehouse).load(data.silver_by_date, arranged=True)
    warehouse.table("daily_metrics").overwrite(
        daily_metrics(warehouse.read("fact_trip"))
    )
    corrections.merge_corrections(warehouse, data.corrections, data.zones)
    dates = corrections.get_affected_dates(data.corrections, data.zones)
    return corrections.restate_daily_metrics(warehouse, dates)


def quarantine_invalid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and quarantine tables and return the trips with unknown zones."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    quarantine.store_silver_and_quarantine(warehouse, data.staged, data.zones)
    return warehouse.read("invalid_zones")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine against the revised zone lookup and return each trip's status."""
    data = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    quarantined = quarantine.find_unknown_zone_trips(data.staged, data.zones)
    load_fact = partial(FactStore.of(warehouse).load, data.silver)
    run_concurrently(
        spark,
        [load_fact, partial(warehouse.table("invalid_zones").overwrite, quarantined)],
    )
    zone_history = build_zone_history(data.dim_zone, data.zone_revisions)
    return quarantine.replay_quarantine(warehouse, zone_history).select(
        trip_key().alias("trip_sk"),
        "status",
        "pickup_ts",
        "pu_location_id",
        "do_location_id",
        "total_amount",
    )
