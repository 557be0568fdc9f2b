"""Data quality reports, each computed from a directory of source tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from farehouse.dataset import ALL_MONTHS, INITIAL_MONTHS, INCREMENTAL_MONTH, Dataset
from farehouse.models.corrections import validate_corrections, get_latest_corrections
from farehouse.models.staging import stage_single_month, stage_trips
from farehouse.quality import accounting, outages, profiling, timeliness, violations
from farehouse.quality.checks import QualityError
from farehouse.quality.gate import run_gate
from farehouse.quality.reconciliation import reconcile_feed
from farehouse.quality.rules import staging_checks
from farehouse.sources.catalogue import next_month_start, first_day
from farehouse.storage.scratch import create_scratch_table

log = logging.getLogger(__name__)


def staging_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on the first month and return its stored report, even on failure."""
    staged_df = stage_single_month(
        Dataset(spark, data_dir).delivered_month(INITIAL_MONTHS[0])
    )
    report_table = create_scratch_table(spark, "staging_checks")
    try:
        run_gate(staged_df, staging_checks(), "stg_trips", report_table)
    except QualityError as exc:
        log.warning("the staging gate stops the run: %s", exc)
    return report_table.read()


def dq_distance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a distance outside 0 to 100 miles."""
    return violations.find_distance_violations(Dataset(spark, data_dir).staged)


def dq_duration_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a duration outside 0 to 300 minutes."""
    return violations.find_duration_violations(Dataset(spark, data_dir).staged)


def dq_payment_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid payment codes per source month and vendor."""
    return violations.find_payment_type_violations(Dataset(spark, data_dir).staged)


def dq_duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trip keys and whether their rows conflict."""
    return violations.find_duplicate_keys(Dataset(spark, data_dir).staged)


def dq_orphan_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone IDs used by staged trips but missing from the zone lookup."""
    dataset = Dataset(spark, data_dir)
    return violations.find_orphan_zone_ids(dataset.staged, dataset.zones)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null count, distinct count and min/max per monthly file and trip column."""
    return profiling.profile_columns(Dataset(spark, data_dir, ALL_MONTHS).staged)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vendor's data reaches the end of each source month."""
    return profiling.compute_freshness(Dataset(spark, data_dir, ALL_MONTHS).staged)


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the code, zone and hour distributions."""
    return profiling.compute_distribution_drift(
        Dataset(spark, data_dir, ALL_MONTHS).staged, ALL_MONTHS
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour of the loaded months, flagging anomalous trip volumes."""
    fact_df = Dataset(spark, data_dir).fact
    return profiling.detect_volume_anomalies(
        fact_df, first_day(INITIAL_MONTHS[0]), first_day(INCREMENTAL_MONTH)
    )


def vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vendor outages in the monthly files and estimate the number of missing trips."""
    staged_df = Dataset(spark, data_dir, ALL_MONTHS).staged
    return outages.detect_vendor_outages(
        staged_df, first_day(ALL_MONTHS[0]), next_month_start(ALL_MONTHS[-1])
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rows against those kept in silver and those dropped, by reason."""
    dataset = Dataset(spark, data_dir)
    return accounting.reconcile_staged_rows(dataset.staged, dataset.zones)


def duration_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows kept and minutes under the minute-boundary and elapsed-time duration rules."""
    return accounting.compare_duration_rules(Dataset(spark, data_dir).staged)


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vendors and months whose total amounts differ from the sum of their charges."""
    return accounting.audit_total_amounts(Dataset(spark, data_dir).fact)


def refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose reported revenue was reversed by a refund row dropped in cleaning."""
    dataset = Dataset(spark, data_dir)
    return accounting.find_refunded_trips(dataset.fact, dataset.staged)


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, matching and conflicting trips between the live feed and its monthly file."""
    dataset = Dataset(spark, data_dir, [INCREMENTAL_MONTH])
    return reconcile_feed(stage_trips(dataset.feed), dataset.staged)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each month's trips received as of each monthly file."""
    dataset = Dataset(spark, data_dir, ALL_MONTHS)
    return timeliness.summarize_late_arrivals(dataset.staged, dataset.zones)


def feed_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live feed latency percentiles per day and vendor."""
    return timeliness.compute_feed_latency(stage_trips(Dataset(spark, data_dir).feed))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge each month's originally reported revenue to net through corrections and refunds."""
    dataset = Dataset(spark, data_dir)
    corrections_df = get_latest_corrections(
        validate_corrections(dataset.corrections, dataset.zones)
    )
    return accounting.revenue_bridge(dataset.fact, corrections_df, dataset.staged)
