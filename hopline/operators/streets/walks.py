"""Walking and driving times between street nodes. The distance from a point to its snapped node is ignored."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock, travel
from hopline.operators.streets.graph import StreetGraph
from hopline.operators.streets.links import LINK_KEYS, NODE_KEYS
from hopline.plans import ordered
from hopline.plans.scratch import materialize

# A node counts as covered when a stop is within this walking distance.
SHORT_WALK_M = 300

# Walking speed as an integer ratio: 10 metres per 9 seconds.
_STRIDE_M, _STRIDE_S = Fraction(
    travel.WALK_KMH * 1000, clock.SECONDS_PER_HOUR
).as_integer_ratio()


def compute_walk_arrivals(
    starts: DataFrame, streets: StreetGraph, targets: DataFrame | None = None
) -> DataFrame:
    """Compute earliest walking arrivals for travellers who may each start from many nodes at different times.

    Starts and arrivals are ``(place_id, group, traveller, node_id, time_s)``; see ``StreetGraph.search`` for
    ``targets``. Uses multi-source searches rather than one search per start. Every 9 seconds of start time
    are encoded as 10 metres of initial distance, which is truncated the same way as the walk itself. The
    remainder (``time_s % 9``) selects one of 9 searches per traveller.
    """
    seeds = starts.selectExpr(
        *NODE_KEYS,
        "group",
        f"traveller * {_STRIDE_S} + time_s % {_STRIDE_S} AS search",
        f"time_s DIV {_STRIDE_S} * {_STRIDE_M} AS street_m",
    )
    return (
        streets.search(materialize(seeds), targets)
        .selectExpr("place_id", "group", "search", "inline(reached)")
        .groupBy(
            "place_id",
            "group",
            F.expr(f"search DIV {_STRIDE_S} AS traveller"),
            "node_id",
        )
        .agg(
            F.min(F.col("search") % _STRIDE_S + travel.walk_seconds("street_m")).alias(
                "time_s"
            )
        )
    )


def compute_walk_car_baselines(
    requests: DataFrame, streets: StreetGraph, roads: StreetGraph | None = None
) -> DataFrame:
    """Add direct walking and driving baselines to snapped requests, or null if the endpoints are not connected.

    Driving uses the walking route unless a separate ``roads`` graph is provided.
    """
    routed = requests.join(streets.between(requests), LINK_KEYS, "left").select(
        *requests.columns, "street_m"
    )
    if roads is None:
        return with_baseline_times(routed)
    with_road_distance = routed.join(
        roads.between(requests).withColumnRenamed("street_m", "road_m"),
        LINK_KEYS,
        "left",
    )
    return with_baseline_times(
        with_road_distance.select(*routed.columns, "road_m"), "road_m"
    ).drop("road_m")


def with_baseline_times(
    routed: DataFrame, road_distance_col: str = "street_m"
) -> DataFrame:
    """Add the time columns of ``compute_walk_car_baselines`` to rows that have ``street_m`` and a road distance."""
    car_s = travel.travel_seconds(road_distance_col, travel.CAR_KMH)
    return routed.withColumns(
        {
            "walk_s": travel.walk_seconds("street_m"),
            "car_s": car_s,
            "time_car": car_s + travel.CAR_OVERHEAD_S,
        }
    )


def stop_transfer_matrix(stop_nodes: DataFrame, streets: StreetGraph) -> DataFrame:
    """Compute the walking distance and time between all connected ``(place_id, node_id)`` pairs in each place.

    Each search reports the stop nodes it reaches, so no self-join is needed to generate the pairs.
    """
    targets = materialize(
        stop_nodes.selectExpr("place_id", "0L AS group", "node_id").distinct()
    )
    return (
        streets.search(
            targets.selectExpr("*", "node_id AS search", "0 AS street_m"), targets
        )
        .selectExpr(
            "place_id", "search AS from_node", "inline(reached) AS (to_node, street_m)"
        )
        .where("from_node != to_node")
        .withColumn("walk_s", travel.walk_seconds("street_m"))
    )


def compute_walk_to_nearest_stop(
    stop_nodes: DataFrame, streets: StreetGraph, coverage_m: float = SHORT_WALK_M
) -> DataFrame:
    """Return each street node's nearest stop node, walking distance and time, and whether it is within ``coverage_m``."""
    nearest = streets.nearest_source(
        materialize(stop_nodes.select(NODE_KEYS).distinct())
    )
    return streets.nodes.join(nearest, NODE_KEYS, "left").select(
        *NODE_KEYS,
        F.col("source").alias("stop_node"),
        "street_m",
        travel.walk_seconds("street_m").alias("walk_s"),
        F.coalesce(F.col("street_m") <= coverage_m, F.lit(False)).alias("covered"),
    )


def estimate_mean_distance(
    component: DataFrame, streets: StreetGraph, n_sources: int = 48, seed: int = 0
) -> DataFrame:
    """Estimate the mean distance between the nodes of one connected ``component`` per place.

    Distances are computed from a sample of sources to all nodes. Unusually central or remote sources bias that
    mean, and bias the source-to-source mean twice as much, so subtracting the latter from twice the former
    cancels the error. The result is exact for a component of at most ``n_sources`` nodes.
    """
    sample_order = [F.xxhash64(F.lit(seed), *NODE_KEYS), "node_id"]
    sources = materialize(
        ordered.top_k_per_group(
            component.select(NODE_KEYS),
            ["place_id"],
            sample_order,
            n_sources,
            "draw_no",
        )
    )
    return (
        streets.distances_from(sources)
        .where("source != node_id")
        .join(sources, NODE_KEYS, "left")
        .groupBy("place_id")
        .agg(
            F.expr("count(*) DIV max(draw_no) + 1 AS n_nodes"),
            F.expr(
                "2 * avg(street_m) - avg(street_m) FILTER (WHERE draw_no IS NOT NULL) AS mean_street_m"
            ),
        )
    )
