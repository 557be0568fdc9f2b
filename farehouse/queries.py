"""Registry of built-in queries by name. Each takes a session and a directory of source tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import queries as analytics
from farehouse.learning import queries as learning
from farehouse.models import queries as models
from farehouse.plans import queries as plans
from farehouse.quality import queries as quality
from farehouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (models, plans, quality, analytics, learning, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
