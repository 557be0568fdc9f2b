"""Load one month by overwriting only its partitions."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from farehouse.functions.dates import month_start
from farehouse.models.marts import daily_metrics, payment_shares
from farehouse.models.silver import clean_trips
from farehouse.models.staging import stage_months
from farehouse.plans.layout import Warehouse
from farehouse.session import run_concurrently
from farehouse.sources.catalogue import first_day
from farehouse.storage.table import Table

log = logging.getLogger(__name__)

# Reports derived from silver and partitioned by month.
_MONTHLY_REPORTS = {
    "daily_metrics": daily_metrics,
    "card_vs_cash_share": payment_shares,
}


class MonthLoadResult(NamedTuple):
    """Counts of a file's clean trips that were loaded, or skipped as outside the month."""

    loaded: int
    left_out: int


def store_silver_with_reports(warehouse: Warehouse, trips: DataFrame) -> None:
    """Overwrite silver trips, daily metrics and payment shares as a baseline for monthly loads."""
    silver_trips = warehouse.table("silver_trips").overwrite(trips).read()
    warehouse.overwrite(
        {
            name: build_report(silver_trips)
            for name, build_report in _MONTHLY_REPORTS.items()
        }
    )


def overwrite_month(
    warehouse: Warehouse, month: str, path: str, zones: DataFrame
) -> MonthLoadResult:
    """Overwrite a month's partitions in silver and its reports from that month's source file.

    No other monthly file is read and no other month's partitions are modified, so trips with
    pickup dates outside the month are skipped. The load is idempotent and works on a new warehouse.
    Raises ``ValueError`` if a fact table exists, since the marts are then derived from that table.
    """
    if warehouse.table("fact_trip").exists:
        raise ValueError(
            f"{warehouse.root} has a fact table: withdraw the month, then update"
        )
    trips = clean_trips(stage_months(warehouse.spark, {month: path}), zones)
    in_month = month_start("pickup_date") == first_day(month)

    silver = warehouse.table("silver_trips")
    silver.replace(_list_month_partitions(silver, month), trips.where(in_month))
    month_trips = silver.read(_list_month_partitions(silver, month))
    writes = [
        partial(warehouse.table(name).replace, [month], build_report(month_trips))
        for name, build_report in _MONTHLY_REPORTS.items()
    ]
    count_actions = [month_trips.count, trips.where(~in_month).count]
    loaded_count, skipped_count, *_ = run_concurrently(
        warehouse.spark, [*count_actions, *writes]
    )
    log.info(
        "%s: loaded %d trips, left out %d dated in other months",
        month,
        loaded_count,
        skipped_count,
    )
    return MonthLoadResult(loaded_count, skipped_count)


def _list_month_partitions(table: Table, month: str) -> list[str]:
    return [
        partition for partition in table.partitions if partition.startswith(f"{month}-")
    ]
