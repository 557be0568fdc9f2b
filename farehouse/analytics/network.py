"""Graph analytics with zones as nodes and routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farehouse.operators.graph import page_rank, shortest_paths
from farehouse.operators.percentiles import compute_order_statistics, percentile
from farehouse.storage.scratch import materialize

_EDGE_COLUMN_MAP = {"pu_zone_id": "src", "do_zone_id": "dst"}


def compute_zone_pagerank(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its trip-weighted PageRank."""
    routes = fact.withColumnsRenamed(_EDGE_COLUMN_MAP).groupBy("src", "dst")
    edges = materialize(routes.agg(count("*").alias("weight")), "routes")
    ranked = page_rank(dim_zone.select(col("zone_id").alias("node")), edges)
    for endpoint_col, count_col in (("src", "trips_out"), ("dst", "trips_in")):
        trip_counts = edges.groupBy(col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = ranked.join(trip_counts, "node", "left").fillna({count_col: 0})
    return ranked.select(col("node").alias("zone_id"), "trips_out", "trips_in", "score")


def find_fastest_paths(fact: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths between zones by travel time.

    Edges are routes with at least ``min_trips`` trips, weighted by median duration.
    """
    trips = fact.withColumnsRenamed(_EDGE_COLUMN_MAP)
    percentiles = {"length": percentile(50)}
    route_medians = compute_order_statistics(
        trips, ("src", "dst"), "trip_duration_min", percentiles
    )
    edges = materialize(route_medians.where(col("size") >= min_trips), "legs")
    direct_durations = edges.select("src", "dst", col("length").alias("direct_minutes"))
    return (
        shortest_paths(edges)
        .join(direct_durations, ["src", "dst"], "left")
        .withColumnsRenamed(
            {"src": "from_zone_id", "dst": "to_zone_id", "length": "travel_minutes"}
        )
    )
