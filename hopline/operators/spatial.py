"""Distance joins, implemented as equi-joins on grid cells followed by an exact great-circle distance filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import geo
from hopline.operators.timetable import STOP_KEYS
from hopline.plans import grid, ordered
from hopline.plans.scratch import materialize

POSITION_COLUMNS = ["lon", "lat"]

# Grid levels used to bound the k-nearest-neighbour search radius, with cell sizes from 2.4 km down to 10 m.
_PYRAMID_LEVELS = range(14, grid.FINEST_LEVEL + 1, 2)


def join_within_radius(
    circles: DataFrame, points: DataFrame, finest_level: int = grid.STREET_LEVEL
) -> DataFrame:
    """Join each ``(centre_lon, centre_lat, radius_m)`` circle to the ``(lon, lat)`` points in it, adding ``distance_m``.

    Any other columns of ``circles`` should be ids or numbers.
    """
    bbox = geo.circle_bbox("centre_lon", "centre_lat", "radius_m")
    pairs = grid.join_boxes(
        circles.where("radius_m >= 0").withColumn("box", bbox), points, finest_level
    )
    with_distance = pairs.withColumn(
        "distance_m", geo.haversine_m("centre_lon", "centre_lat", "lon", "lat")
    )
    return with_distance.where("distance_m <= radius_m")


def find_k_nearest(
    query_points: DataFrame,
    sites: DataFrame,
    site_key: Sequence[str],
    k: int,
    max_m: float,
) -> DataFrame:
    """Find the ``k`` nearest sites within ``max_m`` of each distinct query position, breaking ties by lowest key.

    Returns ``(lon, lat, *site_key, distance_m, rank)``. The search radius is bounded by the smallest grid cell
    that contains the query point and at least ``k`` sites, so dense areas cost no more per query than sparse ones.
    """
    # Sites at the same position always tie on distance, so only the first k can appear in a result.
    sites = materialize(
        ordered.top_k_per_group(
            sites.select(*POSITION_COLUMNS, *site_key),
            POSITION_COLUMNS,
            site_key,
            k,
            "rank",
        ).drop("rank")
    )
    extents = (
        grid.with_cells(sites, _PYRAMID_LEVELS)
        .groupBy("_cell")
        .agg(
            F.expr(
                "(min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north, count(*) AS n) AS e"
            )
        )
        .where(f"e.n >= {k}")
    )
    farthest_corner_m = geo.distance_upper_bound_m(
        F.expr("greatest(lon - e.west, e.east - lon)"),
        F.expr("greatest(lat - e.south, e.north - lat)"),
    )
    circles = (
        grid.with_cells(
            query_points.select(POSITION_COLUMNS).distinct(), _PYRAMID_LEVELS
        )
        .join(extents, "_cell", "left")
        .groupBy(F.col("lon").alias("centre_lon"), F.col("lat").alias("centre_lat"))
        .agg(F.least(F.min(farthest_corner_m), F.lit(float(max_m))).alias("radius_m"))
    )
    candidates = join_within_radius(circles, sites, grid.FINEST_LEVEL).selectExpr(
        "centre_lon AS lon", "centre_lat AS lat", *site_key, "distance_m"
    )
    return ordered.top_k_per_group(
        candidates, POSITION_COLUMNS, ["distance_m", *site_key], k, "rank"
    )


def find_stops_near_places(
    places: DataFrame, stops: DataFrame, radius_m: float | None = None
) -> DataFrame:
    """Return the stops within ``radius_m`` of each place's centre. The radius defaults to the place's ``dist_m``."""
    radius = F.col("dist_m") if radius_m is None else F.lit(float(radius_m))
    circles = places.select(
        "place_id",
        F.expr("lon AS centre_lon"),
        F.expr("lat AS centre_lat"),
        radius.alias("radius_m"),
    )
    return join_within_radius(circles, stops).select(
        "place_id", *stops.columns, "distance_m"
    )


def find_nearest_stops(
    requests: DataFrame, stops: DataFrame, k: int = 5, max_m: float = 2000
) -> DataFrame:
    """Join each request to the ``k`` stops nearest to its origin, ranked by ``stop_rank``."""
    origins = materialize(
        requests.selectExpr("*", "origin_lon AS lon", "origin_lat AS lat")
    )
    nearest_stops = find_k_nearest(origins, stops, STOP_KEYS, k, max_m)
    return origins.join(nearest_stops, POSITION_COLUMNS).selectExpr(
        *requests.columns, "rank AS stop_rank", *STOP_KEYS, "distance_m"
    )
