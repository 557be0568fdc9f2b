"""Incrementally refresh the marts after a merge, reading only the fact table's changed periods.

The marts are derived from three summary tables. Each summary commits its source fact table version
atomically with its rows, so a refresh is correct regardless of which jobs have since modified the
fact table or where a previous refresh was interrupted.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.functions.dates import month_label, month_start
from farehouse.models import marts
from farehouse.models.star import build_date_dimension
from farehouse.plans.layout import Warehouse
from farehouse.session import run_concurrently
from farehouse.storage.table import Properties, Table

# Table property that records the fact table version a summary was computed from.
FACT_VERSION = "from_fact_version"


class _Summary(NamedTuple):
    """A summary table whose rows each depend on a single ``period``: a pickup date or month."""

    compute: Callable[[DataFrame], DataFrame]
    period: str

    def period_of(self, day: str) -> str:
        return day if self.period == "pickup_date" else day.rpartition("-")[0]


def monthly_tip_sums(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the tip rate inputs by month so that only changed months are recomputed."""
    sums = marts.compute_tip_sums(
        fact, month_start("pickup_date").alias("pickup_month")
    )
    return sums.withColumn("pickup_month", month_label("pickup_month"))


SUMMARIES = {
    "daily_totals": _Summary(marts.daily_totals, "pickup_date"),
    "top_od_pairs_monthly": _Summary(marts.top_routes, "pickup_month"),
    "monthly_tip_sums": _Summary(monthly_tip_sums, "pickup_month"),
}


def fact_version_properties(fact: Table) -> Properties:
    """Return the properties a summary commits to record the current fact table version."""
    return {FACT_VERSION: str(fact.version)}


def refresh_marts(warehouse: Warehouse) -> None:
    """Refresh the marts and the date dimension to match a full rebuild from the fact table."""
    fact = warehouse.table("fact_trip")
    updates = (
        partial(_refresh_summary, warehouse.table(name), summary, fact)
        for name, summary in SUMMARIES.items()
    )
    run_concurrently(warehouse.spark, updates)
    daily_totals, tip_sums, dim_zone = map(
        warehouse.read, ("daily_totals", "monthly_tip_sums", "dim_zone")
    )
    warehouse.overwrite(
        {
            "daily_metrics": marts.daily_metrics_from_totals(daily_totals),
            "card_vs_cash_share": marts.payment_shares_from_totals(daily_totals),
            "tip_rate_borough_hour": marts.tip_rates_from_sums(tip_sums, dim_zone),
            "dim_date": build_date_dimension(daily_totals),
        }
    )


def _refresh_summary(table: Table, summary: _Summary, fact: Table) -> None:
    if FACT_VERSION not in table.properties:
        table.overwrite(summary.compute(fact.read()), fact_version_properties(fact))
        return
    stale_periods = set(
        map(summary.period_of, fact.changed_since(int(table.properties[FACT_VERSION])))
    )
    if stale_periods:
        trips = fact.read(
            day for day in fact.partitions if summary.period_of(day) in stale_periods
        )
        unchanged = table.read().where(
            ~col(summary.period).cast("string").isin(stale_periods)
        )
        table.overwrite(
            unchanged.unionByName(summary.compute(trips)), fact_version_properties(fact)
        )
