"""Spatial equi-join between bounding boxes and points on a multi-resolution grid.

Level ``n`` divides the globe into square cells of ``360 / 2**n`` degrees. Each box is assigned the level
at which it spans at most five cells per axis, so a huge area produces no more rows than a tiny one.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.plans.balance import salted_join, repartition_if_narrow
from hopline.plans.scratch import materialize, measure
from hopline.plans.unions import union

STREET_LEVEL = 16  # about 600 m
FINEST_LEVEL = 22  # about 10 m


def _column_index_sql(lon: str, level: str | int = "_level") -> str:
    return f"floor(({lon} + 180) / 360 * shiftleft(1L, {level}))"


def _row_index_sql(lat: str, level: str | int = "_level") -> str:
    return f"floor(({lat} + 90) / 360 * shiftleft(1L, {level}))"


def _cell_id_sql(column: str, row: str, level: str | int = "_level") -> str:
    """Return SQL that encodes a level, column and row as one cell id. Columns wrap at the antimeridian."""
    return f"shiftleft(bigint({level}), 56) + shiftleft(pmod({column}, shiftleft(1L, {level})), 28) + {row}"


def point_cell_sql(level: str | int) -> str:
    """Return SQL for the id of the cell containing ``(lon, lat)`` at ``level``."""
    return _cell_id_sql(
        _column_index_sql("lon", level), _row_index_sql("lat", level), level
    )


def with_cells(points: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Return one row per point and level, with the point's cell id in ``_cell``."""
    levels_sql = ", ".join(str(level) for level in sorted(levels))
    return (
        points.selectExpr(
            "*", f"explode(CAST(array({levels_sql}) AS ARRAY<INT>)) AS _level"
        )
        .selectExpr("*", f"{point_cell_sql('_level')} AS _cell")
        .drop("_level")
    )


class GridCover:
    """The grid ``cells`` that cover a set of areas, along with the areas' other ``columns``.

    ``areas`` has a struct column ``box(west, east, south, north)``; an area with a null box has no cells. The
    ``columns`` (all by default) must be fixed-width, so that the cell count bounds the data size. The areas are
    materialized on construction and exposed, without their boxes, as the ``areas`` attribute.
    """

    def __init__(
        self,
        areas: DataFrame,
        finest_level: int = STREET_LEVEL,
        columns: Sequence[str] = (),
    ):
        extent = "greatest(box.east - box.west, box.north - box.south, 1e-9)"
        # Only even levels are used, which halves the number of copies of each point.
        level = f"int(greatest(0, least({finest_level}, 2 * floor(log(4, 360 / {extent})) + 2)))"
        cell_ranges = areas.selectExpr("*", f"{level} AS _level").selectExpr(
            "* EXCEPT (box)",
            f"{_column_index_sql('box.west')} AS _west",
            f"least({_column_index_sql('box.east')}, {_column_index_sql('box.west')} + shiftleft(1L, _level) - 1) AS _east",
            f"{_row_index_sql('greatest(box.south, -90)')} AS _south",
            f"{_row_index_sql('least(box.north, 90)')} AS _north",
        )
        cell_ranges, metrics = measure(
            cell_ranges,
            levels=F.collect_set(F.when(F.isnotnull("_west"), F.col("_level"))),
            n_areas=F.count("_west"),
            n_cells=F.expr(
                "coalesce(sum((_east - _west + 1) * (_north - _south + 1)), 0)"
            ),
        )
        self.levels, self.n_areas, self._n_cells = metrics.values()
        self.areas = cell_ranges.drop("_level", "_west", "_east", "_south", "_north")
        self.columns = list(columns or self.areas.columns)
        self.cells = (
            cell_ranges.selectExpr("*", "explode(sequence(_west, _east)) AS _x")
            .selectExpr("*", "explode(sequence(_south, _north)) AS _y")
            .selectExpr(*self.columns, f"{_cell_id_sql('_x', '_y')} AS _cell")
        )

    def join(self, points: DataFrame) -> DataFrame:
        """Join each area to the ``(lon, lat)`` points in its cells, once per pair. Column names must not overlap."""
        if self._n_cells <= settings.BROADCAST_CELLS.of(points.sparkSession):
            point_cells = with_cells(
                repartition_if_narrow(points, *points.columns), self.levels
            )
            return point_cells.join(F.broadcast(self.cells), "_cell").drop("_cell")
        return salted_join(
            self.cells, with_cells(materialize(points), self.levels), ["_cell"]
        ).drop("_cell")

    def count_pairs(self, points: DataFrame) -> int:
        """Return the row count that ``join`` would produce, using per-cell counts instead of running the join."""
        area_cells = self.cells.selectExpr("_cell", "true AS is_area")
        point_cells = with_cells(points, self.levels).selectExpr(
            "_cell", "false AS is_area"
        )
        pair_counts = (
            union(area_cells, point_cells)
            .groupBy("_cell")
            .agg(F.expr("count_if(is_area) * count_if(NOT is_area) AS n"))
        )
        return pair_counts.agg(F.sum("n")).first()[0] or 0


def join_boxes(
    areas: DataFrame, points: DataFrame, finest_level: int = STREET_LEVEL
) -> DataFrame:
    """Join each area to the points in its ``GridCover`` cells, as a coarse filter ahead of an exact test."""
    return GridCover(areas, finest_level).join(points)
