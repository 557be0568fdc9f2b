"""Parser for archived trips stored only as unquoted CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)
from pyspark.sql.types import StructField

from farehouse.schemas import BIGINT, DOUBLE, INT, STAGED_TRIP, TIME, TRIP_COLUMNS

_PADDING = " \t\r"

# Required format for each data type. Spark's casts alone would also accept values such as '1e3',
# 'NaN' and '2023-12-1', which indicate corruption in these files.
_INTEGER = "-?[0-9]+"
_PATTERNS_BY_TYPE = {
    BIGINT: _INTEGER,
    INT: _INTEGER,
    DOUBLE: rf"{_INTEGER}(\.[0-9]+)?",
    TIME: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``status``, ``bad_column`` and the staged trip columns.

    The status is the first match among 'blank', 'header', 'field_count', 'bad_value' and 'ok'.
    ``bad_column`` names the leftmost malformed field. Trip columns are populated only for 'ok'
    lines, with empty fields parsed as null. Malformed lines never fail the job.
    """
    expected_count = len(TRIP_COLUMNS)
    # Splitting into one extra field is enough to detect lines with too many fields.
    split_df = lines.withColumn("_fields", split("line_text", ",", expected_count + 1))
    trimmed_df = split_df.withColumns(
        {
            _text_column_name(name): btrim(get("_fields", position), lit(_PADDING))
            for position, name in enumerate(TRIP_COLUMNS)
        }
    )
    typed_df = trimmed_df.withColumns(
        {field.name: _parse_field(field) for field in STAGED_TRIP}
    )
    validated_df = typed_df.withColumn(
        "bad_column", coalesce(*map(_name_if_malformed, TRIP_COLUMNS))
    )

    field_count = array_size("_fields")
    first_field = col(_text_column_name(TRIP_COLUMNS[0]))
    status = (
        when(isnull("line_text") | ((field_count == 1) & (first_field == "")), "blank")
        .when(first_field.rlike(r"\A(?i)vendorid\z"), "header")
        .when(field_count != expected_count, "field_count")
        .when(isnotnull("bad_column"), "bad_value")
        .otherwise("ok")
    )
    return validated_df.withColumn("status", status).select(
        *lines.columns,
        "status",
        _null_unless_status("bad_value", "bad_column"),
        *(_null_unless_status("ok", name) for name in TRIP_COLUMNS),
    )


def _text_column_name(name: str) -> str:
    return f"_text_{name}"


def _parse_field(field: StructField) -> Column:
    text = col(_text_column_name(field.name))
    return when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[field.dataType]}\z"),
        text.try_cast(field.dataType),
    )


def _name_if_malformed(name: str) -> Column:
    return when((col(_text_column_name(name)) != "") & isnull(name), name)


def _null_unless_status(status: str, name: str) -> Column:
    return when(col("status") == status, col(name)).alias(name)
