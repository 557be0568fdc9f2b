"""Reader for fixed-schema Parquet tables: the feed, corrections, archived lines and zone edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.schemas import SchemaError


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema. Missing columns raise instead of reading as null."""
    df = spark.read.parquet(path)
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in schema.names if name.lower() not in actual_columns
    ]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df.to(schema)
