"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, ifnull, lit, md5

from farehouse.schemas import BUSINESS_KEY, DOUBLE, STAGED_TRIP


def concat_key_parts(*parts: Column) -> Column:
    """Concatenate key parts with '|'. Nulls become empty strings to preserve positions."""
    empty = lit("")
    return concat_ws("|", *(ifnull(part.cast("string"), empty) for part in parts))


def trip_key() -> Column:
    """Compute ``trip_sk``, the MD5 of a staged trip's business key, stable across sources."""
    return md5(concat_key_parts(*map(_normalize_key_column, BUSINESS_KEY)))


def _normalize_key_column(name: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so that equal amounts produce the same hash.
    return col(name) + 0.0 if STAGED_TRIP[name].dataType == DOUBLE else col(name)
