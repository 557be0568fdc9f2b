"""Numeric predicates with explicit NaN handling.

Spark orders NaN above every number, but Parquet statistics exclude it. Predicate pushdown of a
plain ``x > 0`` can therefore skip a row group whose only match is a NaN. These predicates check
for NaN explicitly, so their result does not depend on the row group layout.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull


def is_above(column: str, bound: float) -> Column:
    """Return true if the value is above the bound or NaN. Nulls return false."""
    return isnotnull(column) & ((col(column) > bound) | isnan(column))


def is_at_least(column: str, bound: float) -> Column:
    """Return true if the value is at least the bound or NaN. Nulls return false."""
    return isnotnull(column) & ((col(column) >= bound) | isnan(column))


def is_out_of_range(column: str, low: float, high: float) -> Column:
    """Return true if the value is outside the inclusive range or NaN. Nulls return false."""
    return isnotnull(column) & (~col(column).between(low, high) | isnan(column))


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is NaN or infinite. Nulls return null."""
    return F.abs(value) < math.inf
