"""Run the warehouse's jobs.

The exit status is 0 on success, 1 if a data quality check fails, and 2 if the command or its input
is invalid.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.models.silver import DURATION_BOUNDS, Bounds
from farehouse.models.staging import stage_zones
from farehouse.models.star import build_zone_dimension
from farehouse.models.zone_history import build_zone_history
from farehouse.plans import (
    audits,
    compaction,
    corrections,
    fact_loads,
    landing,
    quarantine,
)
from farehouse.plans.build import build_warehouse
from farehouse.plans.dictionary import publish_dictionary
from farehouse.plans.exports import export_marts
from farehouse.plans.fact_store import FactStore
from farehouse.plans.layout import STORED_TABLES, Warehouse
from farehouse.plans.month_overwrite import overwrite_month
from farehouse.plans.monthly_batch import run_monthly_batch
from farehouse.plans.refresh import refresh_marts
from farehouse.plans.release import release_months
from farehouse.plans.update import update_warehouse, withdraw_month
from farehouse.quality.checks import QualityError, Severity
from farehouse.queries import QUERIES
from farehouse.session import build_session
from farehouse.sources.catalogue import Catalogue, check_month
from farehouse.sources.declared import read_with_schema
from farehouse.sources.trips import read_month
from farehouse.sources.zones import read_zone_lookup
from farehouse.streaming import loads, matching, metrics, monitoring
from farehouse.streaming.runner import StreamSettings

log = logging.getLogger(__name__)

FAILED_CHECK, UNUSABLE_INPUT = 1, 2

_MEGABYTE = 2**20
_MAX_DISPLAY_ROWS = 50

# Streaming jobs that read a single landing folder and require the zone lookup.
_ZONE_STREAMS = {
    "feed": loads.load_feed,
    "corrections": loads.apply_corrections,
    "daily-metrics": metrics.track_daily_metrics,
    "zone-demand": metrics.track_zone_demand,
    "feed-quality": monitoring.monitor_quality,
}


def _required_option(help_text: str, **kwargs: object) -> dict[str, object]:
    return {"required": True, "help": help_text, **kwargs}


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_OPTIONS = {
    "--warehouse": _required_option("root folder of the warehouse"),
    "--catalogue": _required_option(
        "JSON file that names the monthly files and the zone lookup"
    ),
    "--month": _required_option("the month, as yyyy-MM", type=check_month),
    "--trips": _required_option("the month's Parquet file"),
    "--zones": _required_option("the zone lookup, as CSV with a header or as Parquet"),
    "--lines": _required_option("Parquet table of numbered CSV lines"),
    "--corrections": _required_option("Parquet file or folder of corrections"),
    "--revisions": _required_option("Parquet table of dated edits to the zone list"),
    "--output": _required_option("folder to write under, in place of earlier output"),
    "--landing": _required_option("folder in which the stream's Parquet files arrive"),
    "--checkpoint": _required_option("folder in which the stream keeps its progress"),
    "--table": _required_option(
        "name of a stored table", choices=list(STORED_TABLES), metavar="TABLE"
    ),
    "--data": _required_option("folder with one <table>.parquet per delivered table"),
    "--severity": {
        "choices": [severity.value for severity in Severity],
        "default": Severity.ERROR.value,
        "help": "whether a failed check only warns or fails the command (default: %(default)s)",
    },
    "--min-minutes": {
        "type": float,
        "default": DURATION_BOUNDS.low,
        "help": "shortest trip kept",
    },
    "--max-minutes": {
        "type": float,
        "default": DURATION_BOUNDS.high,
        "help": "longest trip kept",
    },
    "--add": {
        "action": "store_true",
        "help": "keep the other months of an earlier output",
    },
    "--warn": {
        "nargs": "+",
        "default": [],
        "metavar": "TEST",
        "help": "tests that only warn: all of a kind, such as range, or MODEL.KIND.COLUMN",
    },
    "--grace-hours": {
        "type": _parse_hours,
        "help": "how long replaced data stays for its readers",
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild the fact table too"},
    "--before": {
        "type": datetime.fromisoformat,
        "help": "take only those ingested earlier",
    },
    "--target-mb": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES // _MEGABYTE,
        "help": "file size to aim for (default: %(default)s)",
    },
    "--every": {
        "help": "keep running, with a batch every interval, such as '5 minutes'"
    },
    "--schema-of": {
        "help": "a monthly file with the column types that files have from now on"
    },
    "--save": {
        "help": "write the rows to this new Parquet folder instead of showing the first"
    },
    "stream": {"choices": list(_ZONE_STREAMS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "a name that 'list' prints",
    },
    "statement": {"help": "Spark SQL that names tables without their layer"},
}

_STREAM_OPTIONS = (
    "--landing",
    "--checkpoint",
    "--warehouse",
    "--every",
    "--grace-hours",
)

Handler = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


@_register_command(
    "monthly",
    "--month",
    "--trips",
    "--zones",
    "--output",
    "--min-minutes",
    "--max-minutes",
    "--severity",
    "--add",
)
def _process_month(spark: SparkSession, args: Namespace) -> None:
    """Ingest, validate, clean and publish a single month."""
    duration_bounds = Bounds(args.min_minutes, args.max_minutes)
    severity = Severity(args.severity)
    paths = args.trips, args.zones, args.output
    run_monthly_batch(
        spark, args.month, *paths, duration_bounds, severity, keep_other_months=args.add
    )


@_register_command("land", "--catalogue", "--output")
def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy the sources unchanged into the raw layer, logging any schema drift."""
    landing.land_sources(spark, Catalogue.load(spark, args.catalogue), args.output)


@_register_command("build", "--catalogue", "--warehouse", "--full-refresh")
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the silver layer, star schema and marts, or resume an interrupted build."""
    catalogue = Catalogue.load(spark, args.catalogue)
    build_warehouse(Warehouse(spark, args.warehouse), catalogue, args.full_refresh)


@_register_command("test", "--warehouse", "--severity")
def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality tests on the built models and save the report."""
    _write_or_show(
        audits.run_tests(Warehouse(spark, args.warehouse), Severity(args.severity))
    )


@_register_command("reconcile", "--warehouse", "--severity")
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the marts against the fact table by month."""
    _write_or_show(
        audits.run_reconciliation(
            Warehouse(spark, args.warehouse), Severity(args.severity)
        )
    )


@_register_command("export", "--warehouse", "--output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the marts and dimensions as sorted CSV files."""
    export_marts(Warehouse(spark, args.warehouse), args.output)


@_register_command("update", "--catalogue", "--warehouse")
def _update(spark: SparkSession, args: Namespace) -> None:
    """Merge the catalogue's new months, including late-arriving trips, and refresh the marts."""
    catalogue = Catalogue.load(spark, args.catalogue)
    merged_months = update_warehouse(Warehouse(spark, args.warehouse), catalogue)
    log.info("merged %s", ", ".join(merged_months) or "nothing: there is no new month")


@_register_command("release", "--catalogue", "--warehouse", "--warn")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Run an update, publishing the result only after it passes the data quality tests."""
    warehouse = Warehouse(spark, args.warehouse)
    catalogue = Catalogue.load(spark, args.catalogue)
    _write_or_show(
        release_months(warehouse, catalogue, dict.fromkeys(args.warn, Severity.WARN))
    )


@_register_command("withdraw-month", "--month", "--warehouse")
def _roll_back_month(spark: SparkSession, args: Namespace) -> None:
    """Roll back a monthly file's trips, restoring the versions they replaced."""
    withdraw_month(Warehouse(spark, args.warehouse), args.month)


@_register_command("dictionary", "--warehouse")
def _write_data_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Write a data dictionary of all sources and models, with their tests, size and lineage."""
    _write_or_show(publish_dictionary(Warehouse(spark, args.warehouse)))


@_register_command("overwrite-month", "--month", "--trips", "--zones", "--warehouse")
def _overwrite_month(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one month of the silver layer and two reports in a warehouse with no fact table."""
    zones = stage_zones(read_zone_lookup(spark, args.zones))
    overwrite_month(Warehouse(spark, args.warehouse), args.month, args.trips, zones)


@_register_command("backfill-archive", "--month", "--lines", "--warehouse")
def _backfill_archive(spark: SparkSession, args: Namespace) -> None:
    """Backfill the fact table from a month of archived CSV, quarantining malformed lines."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_with_schema(spark, args.lines, schemas.ARCHIVE_LINES)
    archive = landing.ingest_archive(lines, args.month, warehouse.root)
    fact_loads.backfill(
        FactStore.of(warehouse), archive.staged, warehouse.read("stg_zones")
    )


@_register_command("merge-corrections", "--corrections", "--warehouse", "--before")
def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge the corrections ingested since the last load into the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_corrections = read_with_schema(spark, args.corrections, schemas.CORRECTIONS)
    corrections.merge_corrections(
        warehouse, raw_corrections, warehouse.read("stg_zones"), args.before
    )


@_register_command("quarantine", "--warehouse")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the trips that the last build dropped solely because of unknown zones."""
    warehouse = Warehouse(spark, args.warehouse)
    staged_trips = warehouse.read("stg_trips")
    zones = warehouse.read("stg_zones")
    warehouse.table("invalid_zones").overwrite(
        quarantine.find_unknown_zone_trips(staged_trips, zones)
    )


@_register_command("replay-quarantine", "--revisions", "--warehouse")
def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Replay quarantined trips into the fact table if their zones have since been added."""
    warehouse = Warehouse(spark, args.warehouse)
    revisions = read_with_schema(spark, args.revisions, schemas.ZONE_REVISIONS)
    history = build_zone_history(
        build_zone_dimension(warehouse.read("stg_zones")), revisions
    )
    quarantine.replay_quarantine(warehouse, history)


@_register_command("refresh", "--warehouse")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the marts for the dates that changed in the fact table."""
    refresh_marts(Warehouse(spark, args.warehouse))


@_register_command("compact", "--table", "--warehouse", "--target-mb")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a partitioned table's small files."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    log.info(
        "rewrote %d partitions",
        len(compaction.compact(table, args.target_mb * _MEGABYTE)),
    )


@_register_command("superseded", "--warehouse", "--grace-hours")
def _list_obsolete_paths(spark: SparkSession, args: Namespace) -> None:
    """List obsolete table folders and files without deleting them."""
    for table in map(Warehouse(spark, args.warehouse).table, STORED_TABLES):
        for location in table.superseded(args.grace_hours or timedelta(0)):
            print(location.path)


@_register_command("stream", "stream", *_STREAM_OPTIONS)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing folder."""
    warehouse = Warehouse(spark, args.warehouse)
    start_stream = _ZONE_STREAMS[args.stream]
    start_stream(
        warehouse,
        args.landing,
        warehouse.read("stg_zones"),
        _build_stream_settings(args),
    ).awaitTermination()


@_register_command("stream-months", *_STREAM_OPTIONS, "--schema-of")
def _stream_months(spark: SparkSession, args: Namespace) -> None:
    """Load each monthly file into the fact table as it arrives."""
    warehouse = Warehouse(spark, args.warehouse)
    schema = (
        read_month(spark, args.schema_of).schema if args.schema_of else schemas.RAW_TRIP
    )
    zones = warehouse.read("stg_zones")
    settings = _build_stream_settings(args)
    loads.load_monthly_files(
        warehouse, args.landing, zones, settings, schema
    ).awaitTermination()


@_register_command("stream-sessions", *_STREAM_OPTIONS)
def _stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Track each vendor's sessions of continuous activity in the live feed."""
    warehouse = Warehouse(spark, args.warehouse)
    monitoring.track_vendor_sessions(
        warehouse, args.landing, _build_stream_settings(args)
    ).awaitTermination()


@_register_command("stream-matches", *_STREAM_OPTIONS, "--corrections")
def _stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Join live feed messages to the corrections that follow them within a week."""
    warehouse = Warehouse(spark, args.warehouse)
    source_dirs = (args.landing, args.corrections)
    matching.match_corrections(
        warehouse, *source_dirs, _build_stream_settings(args)
    ).awaitTermination()


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.every, grace=args.grace_hours)


@_register_command("sql", "statement", "--warehouse", "--save")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the warehouse's tables and staging views."""
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.statement), args.save)


@_register_command("query", "query", "--data", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of source tables."""
    _write_or_show(QUERIES[args.query](spark, args.data), args.save)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Print the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        width = max(map(len, QUERIES))
        for name, query in QUERIES.items():
            print(f"{name:{width}}  {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(build_session(f"farehouse {args.command}", args.master), args)
    except QualityError as quality_error:
        log.error("%s", quality_error)
        return FAILED_CHECK
    except (AnalysisException, FileNotFoundError, ValueError) as input_error:
        log.error("%s", input_error)
        return UNUSABLE_INPUT
    return 0
