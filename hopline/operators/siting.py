"""Stop siting: proposes new stops that maximize walking coverage and measures the impact of stop closures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.streets.graph import StreetGraph
from hopline.operators.streets.links import NODE_KEYS
from hopline.operators.streets.walks import SHORT_WALK_M
from hopline.plans import ordered
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import materialize
from hopline.plans.unions import union


def propose_new_stops(
    requests: DataFrame,
    stop_nodes: DataFrame,
    streets: StreetGraph,
    n_picks: int = 3,
    max_walk_m: float = SHORT_WALK_M,
) -> DataFrame:
    """Propose new stops for all places at once using greedy maximum coverage. Each iteration picks the node
    that covers the most request endpoints not yet near a stop. ``requests`` must already be snapped.

    Endpoints are pre-aggregated per node, and only nodes within ``max_walk_m`` of an endpoint are candidates for it.
    """
    endpoint_counts = _count_endpoints_per_node(requests)
    covered_nodes = hint_join_by_size(
        streets.distance_to_any(materialize(stop_nodes), max_walk_m), streets.links
    )
    uncovered = materialize(endpoint_counts.join(covered_nodes, NODE_KEYS, "left_anti"))
    demand = hint_join_by_size(uncovered).withColumnRenamed("node_id", "source")
    coverage = materialize(
        streets.distances_from(uncovered, max_walk_m).join(
            demand, ["place_id", "source"]
        )
    )

    picks, remaining = [], coverage
    for pick_no in range(1, n_picks + 1):
        gains = remaining.groupBy(NODE_KEYS).agg(F.sum("count").alias("newly_covered"))
        # Every node covers itself, so the self-pairs count each uncovered endpoint exactly once.
        totals = (
            remaining.where("source = node_id")
            .groupBy("place_id")
            .agg(F.sum("count").alias("n_open"))
        )
        best_candidates = ordered.first(
            gains, ["place_id"], [F.desc("newly_covered"), "node_id"]
        ).join(totals, "place_id")
        picks.append(
            materialize(
                best_candidates.selectExpr(
                    "place_id",
                    f"{pick_no} AS pick_no",
                    "node_id",
                    "newly_covered",
                    "n_open - newly_covered AS still_uncovered",
                )
            )
        )
        covered_sources = coverage.join(
            hint_join_by_size(picks[-1]), NODE_KEYS, "left_semi"
        ).select("place_id", "source")
        remaining = remaining.join(
            hint_join_by_size(covered_sources, coverage),
            ["place_id", "source"],
            "left_anti",
        )
    return union(*picks)


def compute_closure_impact(
    requests: DataFrame,
    stop_nodes: DataFrame,
    streets: StreetGraph,
    max_walk_m: float = SHORT_WALK_M,
) -> DataFrame:
    """For each stop node, compute how closing only that node's stops affects the request endpoints nearest to it.

    ``requests`` must already be snapped. Of the ``n_points`` affected endpoints, ``n_stranded`` cannot reach another
    stop, the rest walk a total of ``extra_m`` farther, and ``n_uncovered`` no longer have a stop within ``max_walk_m``.
    """
    stops = materialize(
        stop_nodes.groupBy(NODE_KEYS).agg(F.count("*").alias("n_stops"))
    )
    nearest = materialize(streets.nearest_source(stops))
    second_nearest = streets.second_nearest(stops, nearest).withColumnRenamed(
        "street_m", "other_m"
    )
    loses_coverage_sql = (
        f"street_m <= {max_walk_m} AND (other_m IS NULL OR other_m > {max_walk_m})"
    )
    impact = (
        _count_endpoints_per_node(requests)
        .join(hint_join_by_size(nearest), NODE_KEYS)
        .join(hint_join_by_size(second_nearest, nearest), NODE_KEYS, "left")
        .groupBy("place_id", F.col("source").alias("node_id"))
        .agg(
            F.expr("sum(count) AS n_points"),
            F.expr("sum(count) FILTER (WHERE other_m IS NULL) AS n_stranded"),
            F.expr("sum(count * (other_m - street_m)) AS extra_m"),
            F.expr(f"sum(count) FILTER (WHERE {loses_coverage_sql}) AS n_uncovered"),
        )
    )
    return stops.join(hint_join_by_size(impact, stops), NODE_KEYS, "left").fillna(0)


def _count_endpoints_per_node(requests: DataFrame) -> DataFrame:
    return (
        requests.selectExpr("place_id", "explode(array(src, dst)) AS node_id")
        .groupBy(NODE_KEYS)
        .count()
    )
