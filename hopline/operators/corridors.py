"""Find the candidate stops for a request: those inside the corridor around its origin and destination."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.functions import travel
from hopline.functions.corridor import Corridor
from hopline.operators.spatial import POSITION_COLUMNS, join_within_radius
from hopline.operators.timetable import STOP_KEYS
from hopline.plans import grid, pyramid
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import materialize, written_rows

# Requests with this many corridor stops or more are reported as too large and are not routed.
MAX_CORRIDOR_STOPS = 200


def build_corridor_polygons(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, vertex_no, lon, lat)`` for each request whose origin and destination differ."""
    corridor = Corridor()
    vertices = requests.where(corridor.exists()).select(
        "request_id", F.posexplode(corridor.ring()).alias("vertex_no", "vertex")
    )
    return vertices.select("request_id", "vertex_no", "vertex.*")


def stops_in_corridor(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Return ``request_id``, ``place_id`` and the stop columns for each stop in each request's corridor."""
    return _join_contained_stops(_build_grid_cover(requests), stops)


def count_corridor_stops(
    requests: DataFrame, stops: DataFrame, limit: int = MAX_CORRIDOR_STOPS
) -> DataFrame:
    """Add ``n_stops``, ``too_many``, ``radius_m``, ``stops_density`` and ``stops_per_km2`` to each request.

    Stops are counted with a multi-resolution grid, so only those near a corridor's boundary need a containment
    test. That takes several passes, so if there are few enough candidate pairs, each is tested directly instead.
    """
    stops = (
        stops
        if math.isfinite(written_rows(stops))
        else materialize(stops.select(POSITION_COLUMNS))
    )
    cover = _build_grid_cover(requests)
    positions = stops.select(POSITION_COLUMNS)
    max_candidate_pairs = settings.CORRIDOR_TESTS.of(stops.sparkSession)
    if (
        cover.n_areas * written_rows(stops) <= max_candidate_pairs
        or cover.count_pairs(positions) <= max_candidate_pairs
    ):
        counts = _join_contained_stops(cover, positions).groupBy("request_id").count()
    else:
        counts = pyramid.count_points(
            cover, positions, "request_id", partial(Corridor().holds, "frame")
        )
    return (
        requests.join(
            counts.toDF("request_id", "n_stops").hint("merge"), "request_id", "left"
        )
        .fillna(0, ["n_stops"])
        .withColumns(
            {
                "too_many": F.col("n_stops") >= limit,
                "radius_m": travel.search_radius_m(),
            }
        )
        .withColumn("stops_density", travel.stops_density("n_stops", "radius_m"))
        .withColumn("stops_per_km2", F.try_divide("n_stops", Corridor().area_km2()))
    )


def count_and_list_stops(
    requests: DataFrame,
    stops: DataFrame,
    key_column: str,
    limit: int = MAX_CORRIDOR_STOPS,
) -> tuple[DataFrame, DataFrame]:
    """Return materialized ``count_corridor_stops`` output, and ``stops_in_corridor`` for requests below the limit.

    Listed stops keep only their coordinates and ``key_column``. Corridors at or above the limit are never listed.
    """
    request_counts = count_corridor_stops(requests, stops, limit)
    corridor = Corridor()
    should_list = corridor.exists() & ~F.col("too_many")
    geometry_columns = {
        "frame": F.when(should_list, corridor.frame()),
        "box": F.when(should_list, corridor.box()),
    }
    cover = grid.GridCover(
        request_counts.withColumns(geometry_columns),
        columns=["request_id", "place_id", "frame"],
    )
    return cover.areas.drop("frame"), _join_contained_stops(
        cover, stops.select(key_column, *POSITION_COLUMNS)
    )


def stops_in_circle(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Like ``stops_in_corridor``, but for the wider area within the search radius of the corridor's midpoint."""
    corridor = Corridor()
    circles = requests.select(
        "request_id",
        "place_id",
        corridor.centre_lon.alias("centre_lon"),
        corridor.centre_lat.alias("centre_lat"),
        travel.search_radius_m().alias("radius_m"),
    )
    return join_within_radius(circles, stops).select(
        "request_id", "place_id", *stops.columns
    )


def aggregate_corridor_hops(
    corridor_stops: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return the ride count and minimum ride time of each edge with both stops in a request's corridor."""
    edges = connections.groupBy("feed_id", "from_stop", "to_stop").agg(
        F.expr("count(*) AS n_rides"), F.expr("min(arrive_s - depart_s) AS min_ride_s")
    )
    from_stops = corridor_stops.selectExpr(
        "request_id", "feed_id", "stop_id AS from_stop"
    )
    to_stops = from_stops.withColumnRenamed("from_stop", "to_stop")
    outgoing_edges = from_stops.join(
        hint_join_by_size(edges, corridor_stops), ["feed_id", "from_stop"]
    )
    internal_edges = outgoing_edges.join(
        hint_join_by_size(to_stops, corridor_stops), to_stops.columns, "left_semi"
    )
    return internal_edges.select("request_id", *edges.columns)


def find_isolated_stops(corridor_stops: DataFrame, connections: DataFrame) -> DataFrame:
    """Return stops with no connection to or from another stop in the corridor, and count their outside neighbours."""
    edges = connections.select("feed_id", "from_stop", "to_stop").distinct()
    neighbours = edges.selectExpr(
        "feed_id",
        "stack(2, from_stop, to_stop, to_stop, from_stop) AS (stop_id, neighbour)",
    ).distinct()
    request_stops = corridor_stops.select("request_id", *STOP_KEYS)
    inside_flags = request_stops.selectExpr(
        "request_id", "feed_id", "stop_id AS neighbour", "true AS inside"
    )
    return (
        request_stops.join(neighbours, STOP_KEYS, "left")
        .join(inside_flags, ["request_id", "feed_id", "neighbour"], "left")
        .groupBy("request_id", *STOP_KEYS)
        .agg(
            F.count("neighbour").alias("n_outside"), F.count("inside").alias("n_inside")
        )
        .where("n_inside = 0")
        .drop("n_inside")
    )


def _build_grid_cover(requests: DataFrame) -> grid.GridCover:
    corridor = Corridor()
    geometry_columns = corridor.frame().alias("frame"), corridor.box().alias("box")
    return grid.GridCover(
        requests.where(corridor.exists()).select(
            "request_id", "place_id", *geometry_columns
        )
    )


def _join_contained_stops(cover: grid.GridCover, stops: DataFrame) -> DataFrame:
    return (
        cover.join(stops)
        .where(Corridor().contains("frame", *POSITION_COLUMNS))
        .drop("frame")
    )
