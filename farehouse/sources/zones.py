"""Reader for the zone lookup, supplied as CSV with a header or as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.schemas import ZONE_LOOKUP, ZONE_LOOKUP_CSV, SchemaError
from farehouse.storage.outputs import CSV_DIALECT

CSV_SUFFIXES = (".csv", ".csv.gz")


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(CSV_SUFFIXES)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw zone lookup, inferring the format from the file extension.

    CSV columns are read as strings; an unexpected header or field count fails the job. Parquet
    must contain the declared columns, or be a landed copy of the CSV.
    """
    if is_csv(path):
        reader = spark.read.schema(ZONE_LOOKUP_CSV).options(**CSV_DIALECT)
        strict_reader = reader.options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        return strict_reader.option("lineSep", _detect_line_separator(spark, path)).csv(
            path
        )
    zones = spark.read.parquet(path)
    actual_columns = {name.lower() for name in zones.columns}
    schemas = (ZONE_LOOKUP, ZONE_LOOKUP_CSV)
    if not any(
        {name.lower() for name in schema.names} <= actual_columns for schema in schemas
    ):
        raise SchemaError(f"{path} needs the columns {', '.join(ZONE_LOOKUP.names)}")
    return zones


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    # The CSV reader's own auto-detection also rewrites line breaks inside quoted fields.
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"
