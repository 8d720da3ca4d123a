"""Isochrones and travel-time matrices, computed by destination-free searches over all stops of a place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.operators.routing.network import Network
from hopline.operators.routing.search import JourneySearch
from hopline.operators.spatial import POSITION_COLUMNS, find_stops_near_places
from hopline.operators.streets.links import NODE_KEYS
from hopline.operators.streets.walks import compute_walk_arrivals
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import submit_in_background, materialize
from hopline.plans.unions import union

# Default departure time for isochrones and travel-time matrices.
DEFAULT_START_TIME = "11:20:00"


def stop_travel_time_matrix(
    network: Network, places: DataFrame, start: str = DEFAULT_START_TIME
) -> DataFrame:
    """Return the shortest travel time, by transit or on foot, between each ordered pair of stop nodes in a place."""
    start_s = clock.seconds_of(start)
    stops = _get_snapped_stops(network, places)
    arrivals = _compute_arrivals(
        network, stops.select(NODE_KEYS).distinct(), stops, start_s
    )
    return arrivals.where("variant != node_id").selectExpr(
        "place_id",
        "variant AS from_node",
        "node_id AS to_node",
        f"least(by_transport_s, by_walk_s) - {start_s} AS travel_s",
        "access_s AS walk_s",
    )


def transit_isochrones(
    network: Network,
    places: DataFrame,
    start: str = DEFAULT_START_TIME,
    band_min: int = 5,
) -> DataFrame:
    """Return the travel time from each place's centre to every reachable street node, and its band in minutes."""
    start_s = clock.seconds_of(start)
    centres_future = submit_in_background(
        places.sparkSession,
        lambda: materialize(network.node_index.nearest(places).select(NODE_KEYS)),
    )
    stops = _get_snapped_stops(network, places)
    transit_arrivals = _compute_arrivals(
        network, centres_future.result(), stops, start_s
    ).where("by_transport_s IS NOT NULL")
    walk_seeds = centres_future.result().selectExpr(
        *NODE_KEYS, "0 AS traveller", "0 AS time_s"
    )
    transit_seeds = transit_arrivals.selectExpr(
        *NODE_KEYS, "1 AS traveller", f"by_transport_s - {start_s} AS time_s"
    )
    return (
        compute_walk_arrivals(
            union(walk_seeds, transit_seeds).withColumn("group", F.lit(0)),
            network.streets,
        )
        .groupBy(NODE_KEYS)
        .agg(
            F.expr("min(time_s) AS travel_s"),
            F.expr("min(time_s) FILTER (WHERE traveller = 0) AS walk_s"),
        )
        .withColumn(
            "band_min", F.expr(f"int(ceil(travel_s / {band_min * 60}) * {band_min})")
        )
    )


def _get_snapped_stops(network: Network, places: DataFrame) -> DataFrame:
    stops = materialize(find_stops_near_places(places, network.stop_positions))
    return materialize(
        hint_join_by_size(stops).join(
            network.node_index.nearest(stops), ["place_id", *POSITION_COLUMNS]
        )
    )


def _compute_arrivals(
    network: Network, origins: DataFrame, stops: DataFrame, start_s: int
) -> DataFrame:
    searches = (
        hint_join_by_size(origins)
        .join(network.nodes, NODE_KEYS)
        .selectExpr(
            "place_id AS scope_id",
            "node_id AS variant",
            "place_id",
            "node_id AS src",
            "NULL AS dst",
            f"{start_s} AS start_s",
            "lon",
            "lat",
        )
    )
    search = JourneySearch(
        network,
        searches,
        stops.withColumnRenamed("place_id", "scope_id"),
        unlimited=True,
    )
    return search.arrivals().withColumnRenamed("scope_id", "place_id")
