"""Point-in-area counts computed from a pyramid of pre-aggregated grid cells.

Each cell stores its point count and the bounding box of its points. A cell entirely inside an area is counted
directly, and one entirely outside is pruned. Only cells on the boundary are expanded, so the cost per area scales
with its perimeter rather than with the number of points it contains.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.plans import fixpoint, grid
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import materialize
from hopline.plans.unions import union


def build_cell_pyramid(points: DataFrame, coarsest_level: int) -> DataFrame:
    """Return ``(_parent, _cell, n_points, box)`` for non-empty cells below a level. Leaves are distinct positions."""
    levels = range(coarsest_level, grid.FINEST_LEVEL + 1, 2)
    parent_child_sql = ", ".join(
        f"{grid.point_cell_sql(level)}, {grid.point_cell_sql(level + 2)}"
        for level in levels[:-1]
    )
    positions = points.groupBy("lon", "lat").agg(F.count("*").alias("n_points"))
    box = F.expr(
        "(min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north) AS box"
    )
    cells = positions.selectExpr(
        "*", f"stack({len(levels) - 1}, {parent_child_sql}) AS (_parent, _cell)"
    )
    cells = cells.groupBy("_parent", "_cell").agg(
        F.sum("n_points").alias("n_points"), box
    )
    point_box = "(lon AS west, lon AS east, lat AS south, lat AS north) AS box"
    leaves = positions.selectExpr(
        f"{grid.point_cell_sql(levels[-1])} AS _parent", "n_points", point_box
    )
    return union(cells, leaves, allow_missing=True)


def count_points(
    cover: grid.GridCover,
    points: DataFrame,
    key: str,
    contains: Callable[[Column], Column],
) -> DataFrame:
    """Return ``(key, n_points)`` for the areas of ``cover`` that contain any of the ``(lon, lat)`` points.

    ``contains(box)`` is true if an area contains the whole box, false if they are disjoint, and null if undetermined.
    It must not be null for a box that is a single point.
    """
    pyramid = materialize(build_cell_pyramid(points, min(cover.levels, default=0)))
    area_columns = cover.columns

    def expand_cells(state: DataFrame) -> DataFrame:
        children = state.select(*area_columns, F.col("_cell").alias("_parent")).join(
            hint_join_by_size(pyramid, state), "_parent"
        )
        candidates = children.withColumn("is_held", contains(F.col("box"))).where(
            "is_held IS NOT FALSE"
        )
        partial_counts = candidates.selectExpr(
            *area_columns,
            "IF(is_held, NULL, _cell) AS _cell",
            "IF(is_held, n_points, 0) AS n_points",
        )
        grouped = union(state.where("_cell IS NULL"), partial_counts).groupBy(
            *area_columns, "_cell"
        )
        return grouped.agg(F.sum("n_points").alias("n_points"))

    initial_state = cover.cells.withColumn("n_points", F.expr("0L"))
    return fixpoint.iterate_until_converged(
        initial_state, expand_cells, "_cell IS NOT NULL", [key]
    ).select(key, "n_points")
