"""Journey search as iterative joins that run until no label improves, for scopes too large for one task.

Each round scans every boardable vehicle to its last reachable stop (RAPTOR, by Delling, Pajor and Werneck, 2012), so
the number of rounds grows with a journey's transfers rather than its stops. Rounds compute only arrival times. Steps
are reconstructed afterwards from the tight edges: single-hop moves whose arrival time equals the label's time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions import travel
from hopline.functions.travel import TRANSPORT, WALK
from hopline.operators.routing.network import Network
from hopline.operators.streets.walks import compute_walk_arrivals
from hopline.operators.timetable import STOP_KEYS
from hopline.plans import fixpoint, ordered
from hopline.plans.scratch import materialize
from hopline.plans.unions import union

SEARCH_KEYS = ["scope_id", "variant"]
VERTEX_KEYS = ["node_id", "went_by"]
LABEL_KEYS = [*SEARCH_KEYS, *VERTEX_KEYS]
_SCOPE_NODE_KEYS = ["scope_id", "node_id"]
_SEGMENT_KEYS = ["line_no", "stretch"]
_RIDE_END = "start_s + arrive_s"
_WALK_END = "time_s + walk_s"

# Backtracks through ``parents`` from the final label to a label with no predecessor.
_TRACE_STEPS_SQL = """aggregate(
    map_keys(parents),
    ((node_id, went_by) AS at, slice(map_values(parents).step, 1, 0) AS steps),
    (way, unused) -> IF(way.at.node_id IS NULL, way,
                        (parents[way.at].via AS at, array_prepend(way.steps, parents[way.at].step) AS steps))
).steps"""


def hops_in_scope(
    searches: DataFrame, scopes: DataFrame, network: Network
) -> DataFrame:
    """Return the line legs (``node_id`` to ``to_node``) with both stops in scope, except those leaving the destination.

    Legs that can be ridden consecutively form a segment, numbered by ``stretch``. ``onward`` lists the arrival node
    and time of the leg and of all later legs in its segment.
    """
    scope_stops = scopes.join(network.stops.select("stop_no", *STOP_KEYS), "stop_no")
    boarding = scope_stops.where("boardable").join(
        searches.selectExpr("scope_id", "dst AS node_id"), _SCOPE_NODE_KEYS, "left_anti"
    )
    alighting = scope_stops.selectExpr(
        "scope_id", "node_id AS to_node", "feed_id", "stop_id AS to_stop"
    )
    line_window = Window.partitionBy("scope_id", "line_no").orderBy("leg_no")
    is_contiguous = (F.lag("to_node").over(line_window) == F.col("node_id")) & (
        F.lag("arrive_s").over(line_window) <= F.col("depart_s")
    )
    onward_window = Window.partitionBy("scope_id", *_SEGMENT_KEYS).orderBy(
        F.desc("leg_no")
    )
    return (
        network.line_legs.join(
            boarding.withColumnRenamed("stop_id", "from_stop"), ["feed_id", "from_stop"]
        )
        .join(alighting, ["scope_id", "feed_id", "to_stop"])
        .withColumn(
            "stretch",
            F.count_if(~F.coalesce(is_contiguous, F.lit(False))).over(line_window),
        )
        .withColumn(
            "onward",
            F.collect_list(F.struct("to_node", "arrive_s")).over(onward_window),
        )
        .select(
            *_SCOPE_NODE_KEYS,
            *_SEGMENT_KEYS,
            "leg_no",
            "starts",
            "depart_s",
            "to_node",
            "arrive_s",
            "onward",
        )
    )


def get_walks_in_scope(
    searches: DataFrame, scopes: DataFrame, network: Network, from_stops: bool
) -> DataFrame:
    """Return walks from each scope's origins, and optionally stops, to its stop nodes (``has_stop``) and destinations."""
    scope_places = searches.select("place_id", "scope_id").distinct()
    stop_nodes = (
        scope_places.join(scopes, "scope_id")
        .select("place_id", *_SCOPE_NODE_KEYS)
        .distinct()
    )

    def get_walk_nodes(endpoint_col: str, include_stops: bool = True) -> DataFrame:
        endpoints = searches.selectExpr(
            "place_id", "scope_id", f"{endpoint_col} AS node_id"
        ).dropna()
        return (
            (union(stop_nodes, endpoints) if include_stops else endpoints)
            .distinct()
            .withColumnRenamed("scope_id", "group")
        )

    seeds = get_walk_nodes("src", from_stops).selectExpr(
        "*", "node_id AS search", "0 AS street_m"
    )
    stop_flags = stop_nodes.selectExpr(
        "scope_id", "node_id AS to_node", "true AS has_stop"
    )
    return (
        network.streets.search(seeds, get_walk_nodes("dst"))
        .selectExpr(
            "group AS scope_id",
            "search AS node_id",
            "inline(reached) AS (to_node, street_m)",
        )
        .join(stop_flags, ["scope_id", "to_node"], "left")
        .select(
            *_SCOPE_NODE_KEYS,
            "to_node",
            travel.walk_seconds("street_m").alias("walk_s"),
            "has_stop",
        )
    )


def join_access_legs(searches: DataFrame, walks: DataFrame) -> DataFrame:
    """Join each search to the stop nodes reachable from its origin, with the walking time as ``access_s``."""
    access_legs = walks.where("has_stop").selectExpr(
        "scope_id", "node_id AS src", "to_node AS node_id", "walk_s AS access_s"
    )
    return searches.join(access_legs, ["scope_id", "src"])


def first_labels(searches: DataFrame, scopes: DataFrame, walks: DataFrame) -> DataFrame:
    """Build the initial labels from access walks and from stops with a fixed start time."""
    access_starts = join_access_legs(searches, walks).selectExpr(
        *SEARCH_KEYS, "node_id", "start_s + access_s AS time_s", "dst"
    )
    fixed_starts = searches.join(scopes.where("ready_s IS NOT NULL"), "scope_id").where(
        "node_id != src"
    )
    starts = union(
        access_starts,
        fixed_starts.selectExpr(*SEARCH_KEYS, "node_id", "ready_s AS time_s", "dst"),
    )
    return _labels(
        starts.where("time_s IS NOT NULL"), WALK, "node_id", "time_s", is_first=True
    )


def filter_expandable_labels(frontier: DataFrame) -> DataFrame:
    """Filter out labels at the destination, which are not expanded further."""
    return frontier.where("NOT node_id <=> dst")


def board_vehicles(frontier: DataFrame, hops: DataFrame) -> DataFrame:
    """Join each label to its outgoing hops, adding the ``start_s`` of the line's earliest boardable vehicle."""
    earliest_start = F.expr(
        "bigint(array_min(filter(starts, start -> start + depart_s >= time_s)))"
    )
    return (
        frontier.join(hops, _SCOPE_NODE_KEYS)
        .withColumn("start_s", earliest_start)
        .where("start_s IS NOT NULL")
        .drop("starts")
    )


def propagate_ride_labels(boardings: DataFrame) -> DataFrame:
    """Propagate labels to a segment's later stops. A downstream boarding counts only if it catches an earlier vehicle."""
    upstream_window = (
        Window.partitionBy(*SEARCH_KEYS, *_SEGMENT_KEYS)
        .orderBy("leg_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    improving = boardings.withColumn(
        "aboard_s", F.min("start_s").over(upstream_window)
    ).where("(aboard_s > start_s) IS NOT FALSE")
    return _labels(
        improving.select(*SEARCH_KEYS, "dst", "start_s", F.inline("onward")),
        TRANSPORT,
        "to_node",
        _RIDE_END,
    )


def join_transfer_legs(frontier: DataFrame, walks: DataFrame) -> DataFrame:
    """Join each ride label to the walks from its node to other stop nodes."""
    return frontier.where(F.col("went_by") == TRANSPORT).join(
        walks.where("has_stop AND node_id != to_node"), _SCOPE_NODE_KEYS
    )


def join_egress_legs(labels: DataFrame, walks: DataFrame) -> DataFrame:
    """Join each ride label to its walk to the destination and add ``arrival_s``. Walk-only journeys are excluded."""
    egress_walks = walks.withColumnRenamed("to_node", "dst")
    egress_legs = labels.where(F.col("went_by") == TRANSPORT).join(
        egress_walks, [*_SCOPE_NODE_KEYS, "dst"]
    )
    return egress_legs.withColumn("arrival_s", F.expr(_WALK_END))


def prune_by_best_arrival(labels: DataFrame, egress_legs: DataFrame) -> DataFrame:
    """Drop labels later than their search's earliest arrival in ``egress_legs``, if it has one."""
    bounds = egress_legs.groupBy(SEARCH_KEYS).agg(F.min("arrival_s").alias("bound_s"))
    return (
        labels.join(bounds, SEARCH_KEYS, "left")
        .where("(time_s <= bound_s) IS NOT FALSE")
        .drop("bound_s")
    )


def select_best_journey(egress_legs: DataFrame) -> DataFrame:
    """Select the earliest-arriving egress leg per search, breaking ties by shortest walk, then lowest node ID."""
    return ordered.first(egress_legs, SEARCH_KEYS, ["arrival_s", "walk_s", "node_id"])


def assign_predecessors(
    labels: DataFrame, hops: DataFrame, walks: DataFrame
) -> DataFrame:
    """Add the predecessor's ``via_mode`` and ``via_node`` to each settled label, or nulls for initial labels.

    Ties prefer a move with positive duration, then one that follows a ride (so travellers stay on board), then the
    lowest node ID. Zero-duration moves could form a cycle, so each label is attached through as few as possible.
    """

    def to_candidates(legs: DataFrame, mode: str, arrival_expr: str) -> DataFrame:
        via_cols = ("went_by AS via_mode", "node_id AS via_node", "time_s AS via_s")
        return legs.selectExpr(
            *SEARCH_KEYS,
            "to_node AS node_id",
            f"'{mode}' AS went_by",
            f"{arrival_expr} AS time_s",
            *via_cols,
        )

    expandable = filter_expandable_labels(labels)
    rides = board_vehicles(expandable, hops)
    transfers = join_transfer_legs(expandable, walks)
    candidates = union(
        to_candidates(rides, TRANSPORT, _RIDE_END),
        to_candidates(transfers, WALK, _WALK_END),
    )
    tight_edges = materialize(
        candidates.join(
            labels.where("NOT is_first"), [*LABEL_KEYS, "time_s"], "left_semi"
        )
    )

    def expand_zero_duration_edges(frontier: DataFrame, _: DataFrame) -> DataFrame:
        parents = frontier.selectExpr(
            *SEARCH_KEYS,
            "went_by AS via_mode",
            "node_id AS via_node",
            "depth + 1 AS depth",
        )
        return (
            tight_edges.where("via_s = time_s")
            .drop("via_s")
            .join(parents, [*SEARCH_KEYS, "via_mode", "via_node"])
        )

    initial_labels = labels.where("is_first").select(*LABEL_KEYS, "time_s")
    seeds = union(
        tight_edges.where("via_s < time_s").drop("via_s"),
        initial_labels,
        allow_missing=True,
    )
    return fixpoint.relax(
        seeds.withColumn("depth", F.lit(0)),
        SEARCH_KEYS,
        VERTEX_KEYS,
        ["depth"],
        expand_zero_duration_edges,
    )


def trace_steps(end_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """Reconstruct the ``steps`` to each end label. A search has only two labels per stop node, so they fit in one row."""
    parent_sql = "((via_node AS node_id, via_mode AS went_by) AS via, (node_id, time_s, went_by) AS step)"
    parent_map = F.expr(
        f"map_from_entries(collect_list(((node_id, went_by), {parent_sql}))) AS parents"
    )
    with_parents = end_labels.join(
        labels.groupBy(SEARCH_KEYS).agg(parent_map), SEARCH_KEYS
    )
    return with_parents.selectExpr(
        *SEARCH_KEYS, "arrival_s", f"{_TRACE_STEPS_SQL} AS steps"
    )


class JoinedSearch:
    """Join-based solver for ``searches``, with the same outputs as ``BatchedSearch``. Each output reruns the rounds.

    It materializes the walks between all pairs of stop nodes in a scope, so scopes must have a stop limit.
    """

    keeps_transfers = True

    def __init__(self, network: Network, searches: DataFrame, scopes: DataFrame):
        self._searches = searches
        self._scopes = materialize(
            scopes.join(searches.select("scope_id").distinct(), "scope_id")
        )
        self._hops = materialize(hops_in_scope(searches, self._scopes, network))
        self._walks = materialize(
            get_walks_in_scope(searches, self._scopes, network, self.keeps_transfers)
        )

    def arrivals(self) -> DataFrame:
        min_time_exprs = (
            f"min(time_s) FILTER (WHERE went_by = '{mode}') AS by_{mode}_s"
            for mode in (TRANSPORT, WALK)
        )
        node_arrivals = (
            self._settle()
            .groupBy(*SEARCH_KEYS, "node_id")
            .agg(*map(F.expr, min_time_exprs))
        )
        access_legs = join_access_legs(self._searches, self._walks).select(
            *SEARCH_KEYS, "node_id", "access_s"
        )
        return node_arrivals.join(access_legs, [*SEARCH_KEYS, "node_id"], "left")

    def journeys(self) -> DataFrame:
        destinations = self._searches.selectExpr("scope_id", "dst AS to_node")
        egress_walks = materialize(
            self._walks.join(destinations, destinations.columns, "left_semi")
        )
        labels = self._settle(egress_walks)
        end_labels = materialize(
            select_best_journey(join_egress_legs(labels, egress_walks))
        )
        pruned_labels = materialize(
            prune_by_best_arrival(
                labels.join(end_labels, SEARCH_KEYS, "left_semi"), end_labels
            )
        )
        return trace_steps(
            end_labels, assign_predecessors(pruned_labels, self._hops, self._walks)
        )

    def _settle(self, egress_walks: DataFrame | None = None) -> DataFrame:
        """Relax labels until convergence. With ``egress_walks``, only those no later than the best arrival are settled."""

        def expand(frontier: DataFrame, labels: DataFrame) -> DataFrame:
            expandable = filter_expandable_labels(frontier)
            candidates = union(
                propagate_ride_labels(board_vehicles(expandable, self._hops)),
                self._transfers(expandable),
            )
            return (
                candidates
                if egress_walks is None
                else prune_by_best_arrival(
                    candidates, join_egress_legs(labels, egress_walks)
                )
            )

        initial_labels = first_labels(self._searches, self._scopes, self._walks)
        return fixpoint.relax(
            initial_labels, SEARCH_KEYS, VERTEX_KEYS, ["time_s"], expand
        )

    def _transfers(self, frontier: DataFrame) -> DataFrame:
        return _labels(
            join_transfer_legs(frontier, self._walks), WALK, "to_node", _WALK_END
        )


class MultiSourceSearch(JoinedSearch):
    """Solver for scopes of any size. Each round's transfers use one multi-source street search instead of stop pairs.

    That search does not track a walk's source, so journeys have no ``steps`` and a walk may end at the node where the
    ride ended. This makes ``by_walk_s`` as early as ``by_transport_s`` at that node, but affects no other time.
    """

    keeps_transfers = False

    def __init__(self, network: Network, searches: DataFrame, scopes: DataFrame):
        travellers = searches.selectExpr(
            "*", "scope_id AS group", "monotonically_increasing_id() AS traveller"
        )
        self._streets = network.streets
        self._travellers = materialize(travellers)
        stops = (
            self._travellers.select("place_id", "scope_id", "group")
            .distinct()
            .join(scopes, "scope_id")
        )
        self._stop_nodes = materialize(
            stops.select("place_id", "group", "node_id").distinct()
        )
        super().__init__(network, searches, scopes)

    def journeys(self) -> DataFrame:
        destinations = (
            self._travellers.selectExpr("place_id", "group", "dst AS node_id")
            .dropna()
            .distinct()
        )
        dst_arrivals = self._walk_on(self._settle(), destinations).where(
            "node_id = dst"
        )
        return dst_arrivals.selectExpr(
            *SEARCH_KEYS, "time_s AS arrival_s", "NULL AS steps"
        )

    def _transfers(self, frontier: DataFrame) -> DataFrame:
        return _labels(
            self._walk_on(frontier, self._stop_nodes), WALK, "node_id", "time_s"
        )

    def _walk_on(self, labels: DataFrame, targets: DataFrame) -> DataFrame:
        ride_labels = (
            labels.where(F.col("went_by") == TRANSPORT)
            .drop("dst")
            .join(self._travellers, SEARCH_KEYS)
        )
        return compute_walk_arrivals(ride_labels, self._streets, targets).join(
            self._travellers, ["place_id", "group", "traveller"]
        )


def _labels(
    moves: DataFrame, mode: str, node_col: str, time_expr: str, is_first: bool = False
) -> DataFrame:
    return moves.selectExpr(
        *SEARCH_KEYS,
        f"{node_col} AS node_id",
        f"'{mode}' AS went_by",
        f"{time_expr} AS time_s",
        f"{is_first} AS is_first",
        "dst",
    )
