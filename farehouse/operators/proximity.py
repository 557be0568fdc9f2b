"""Grid-based proximity clustering of 2D points, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, concat_ws, lit, when

from farehouse.operators.frames import explode_variants
from farehouse.operators.graph import connected_components

# Offsets to four of a grid cell's eight neighbours. The other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def with_cluster(points: DataFrame, tolerance: int) -> DataFrame:
    """Add a ``cluster`` label shared by all transitively linked points.

    Two points are linked if they have the same ``block`` string and their non-negative integer
    coordinates ``x`` and ``y`` each differ by at most ``tolerance``. On a grid with that cell size,
    all points in a cell are linked, so only links between neighbouring cells need to be found and
    the cost stays linear regardless of point density. ``points`` is scanned twice.
    """
    grid_points = points.withColumns(
        {
            "_column": call_function("div", col("x"), lit(tolerance)),
            "_row": call_function("div", col("y"), lit(tolerance)),
        }
    )
    components = connected_components(_find_linked_cells(grid_points, tolerance))
    return (
        grid_points.withColumn("node", _cell_id(col("_column"), col("_row")))
        .join(components, "node", "left")
        .select(*points.columns, coalesce("component", "node").alias("cluster"))
    )


def _cell_id(column: Column, row: Column) -> Column:
    return concat_ws(" ", "block", column, row)


def _find_linked_cells(grid_points: DataFrame, tolerance: int) -> DataFrame:
    """Return the pairs of neighbouring cells that have a link between them.

    Coordinates are taken relative to each point's own cell, in the direction from the near cell to
    the far cell. A far point is then within tolerance of a near point if and only if neither of its
    coordinates is greater. A sweep over x with a running minimum of y detects any such pair.
    """
    column, row = col("_column"), col("_row")
    step_x = col("step_x")
    step_y = col("step_y")
    is_far = col("is_far")
    variants = (
        {"step_x": lit(dx), "step_y": lit(dy), "is_far": lit(far)}
        for dx, dy in _NEIGHBOUR_OFFSETS
        for far in (0, 1)
    )
    pair_key = ["block", "_column", "_row", "step_x", "step_y"]
    along_y = col("y") % tolerance * step_y
    bounds = (
        grid_points.select(
            "block", "_column", "_row", "x", "y", explode_variants(*variants)
        )
        .withColumns(
            {"_column": column - is_far * step_x, "_row": row - is_far * step_y}
        )
        .groupBy(*pair_key, (col("x") % tolerance * step_x).alias("along_x"))
        .agg(
            F.max(when(is_far == 0, along_y)).alias("near"),
            F.min(when(is_far == 1, along_y)).alias("far"),
        )
    )
    return (
        bounds.withColumn(
            "far", F.min("far").over(Window.partitionBy(*pair_key).orderBy("along_x"))
        )
        .where(col("far") <= col("near"))
        .select(
            _cell_id(column, row).alias("src"),
            _cell_id(column + step_x, row + step_y).alias("dst"),
        )
    )
