"""The raw layer: unmodified Parquet copies of the sources, and CSV archive ingestion."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from farehouse.operators.frames import cached, explode_variants, union_all
from farehouse.schemas import TRIP_COLUMNS
from farehouse.session import run_concurrently
from farehouse.sources.archive import parse_lines
from farehouse.sources.catalogue import Catalogue, check_month
from farehouse.sources.trips import read_month
from farehouse.sources.zones import read_zone_lookup
from farehouse.storage.files import Location
from farehouse.storage.outputs import write_parquet


def land_sources(
    spark: SparkSession, catalogue: Catalogue, raw_root: str
) -> dict[str, DataFrame]:
    """Copy each source to its own directory, overwriting any previous copy, and return the copies."""

    def land_source(name: str, path: str) -> DataFrame:
        read = read_zone_lookup if path == catalogue.zones else read_month
        return write_parquet(read(spark, path), f"{raw_root}/{name}")

    sources = catalogue.named_paths()
    for path in sources.values():
        if Location(spark, raw_root).contains(Location(spark, path)):
            raise ValueError(
                f"{path} lies in the raw layer, where landing could overwrite it"
            )
    raw_dfs = run_concurrently(
        spark, [partial(land_source, *source) for source in sources.items()]
    )
    return dict(zip(sources, raw_dfs, strict=True))


def build_landing_report(raw_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column, scanning each landed source once."""

    def profile_source(name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            {
                "source_name": lit(name),
                "column_name": lit(column),
                "row_count": col("rows"),
                "null_count": col("rows") - col("filled")[index],
            }
            for index, column in enumerate(df.columns)
        )
        non_null_counts = array(*(count(df[f"`{column}`"]) for column in df.columns))
        return df.agg(count("*").alias("rows"), non_null_counts.alias("filled")).select(
            explode_variants(*column_stats)
        )

    return union_all(profile_source(name, df) for name, df in raw_dfs.items())


class ArchiveIngestResult(NamedTuple):
    """The staged and quarantined rows of an ingested archive, read back from storage."""

    staged: DataFrame
    quarantine: DataFrame


def ingest_archive(lines: DataFrame, month: str, root: str) -> ArchiveIngestResult:
    """Stage a month's well-formed CSV lines, and quarantine malformed ones with their raw text.

    Each line is parsed once, without a shuffle.
    """
    source_month = lit(check_month(month)).alias("source_month")
    is_valid = col("status") == "ok"
    with cached(parse_lines(lines)) as parsed:
        staged = parsed.where(is_valid).select("line_id", *TRIP_COLUMNS, source_month)
        rejected = parsed.where(~is_valid).select(
            "line_id", "line_text", "status", "bad_column"
        )
        return ArchiveIngestResult(
            write_parquet(staged, f"{root}/staging/archive_trips/{month}"),
            write_parquet(rejected, f"{root}/quarantine/archive_lines/{month}"),
        )
