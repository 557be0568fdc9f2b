"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    md5,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_digest(value: Column) -> Column:
    """Return the 16-byte MD5 digest of a text, for use as a join or grouping key."""
    return unhex(md5(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Otherwise, Spark re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    The stride doubles on each pass. Appending to an accumulator array would take quadratic time.
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, i: when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(
            transform(steps, lambda n: F.pow(2, n).cast("int")), values, scan_step
        )

    return let(values, scan)


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    """Return all columns except those named in ``excluded``."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.drop(*excluded).columns]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct is evaluated once per row, as the optimizer does not inline generators into
    downstream filters.
    """
    expanded = inline(array(struct_col))
    return df.select(*columns_except(df, df.select(expanded).columns), expanded)


def unpack_row_with_text(
    df: DataFrame, text_col: str, replacement: Column
) -> DataFrame:
    """Unpack the ``row`` struct, replacing ``text_col`` and updating ``n_chars`` if present."""
    overrides = {text_col: replacement, "n_chars": length(replacement).cast("long")}
    names = df.schema["row"].dataType.names
    return df.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in names)
    )
