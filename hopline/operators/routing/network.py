"""Street and timetable data for journey searches, prepared once and reused across requests."""

from collections.abc import Callable
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions import geo, travel
from hopline.functions.corridor import Corridor
from hopline.operators import connections, timetable
from hopline.operators.snapping import NodeIndex, flag_first_stop_per_node
from hopline.operators.spatial import POSITION_COLUMNS
from hopline.operators.stops import get_served_stops, stored_stops, with_position
from hopline.operators.streets.graph import StreetGraph
from hopline.operators.timetable import STOP_KEYS, TRIP_KEYS
from hopline.plans import grid
from hopline.plans.balance import (
    repartition_by_keys,
    hint_join_by_size,
    record_max_group_size,
)
from hopline.plans.ordered import group_by_hash
from hopline.plans.scratch import (
    Result,
    by_wave,
    submit_in_background,
    materialize,
    measure,
    defer_action,
)
from hopline.plans.unions import union
from hopline.sources.tables import Tables

_PRUNING_THRESHOLD = 0.8

# Trips with more stop calls than this are split into several lines, to bound the row size.
_MAX_CALLS_PER_LINE = 64


def build_ride_patterns(rides: DataFrame) -> DataFrame:
    """Group rides with the same stop pair and duration into one row with an array of ``departures``.

    This leaves far fewer rows to join, and each array is bounded by the 360,000 possible clock times.
    """
    pattern_keys = ["feed_id", "from_stop", "to_stop", "ride_s"]
    with_duration = rides.withColumn("ride_s", F.expr("int(arrive_s - depart_s)"))
    return (
        group_by_hash(with_duration, pattern_keys)
        .agg(F.expr("collect_set(int(depart_s)) AS departures"))
        .drop("_hash")
    )


def build_ride_lines(rides: DataFrame) -> DataFrame:
    """Group trips with the same stops and running times into one row with their ``starts`` and ``legs``.

    Leg times are offsets from the start. Without a ``trip_id`` column, each ride pattern becomes a single-leg line.
    """
    if "trip_id" not in rides.columns:
        legs = "array((from_stop, to_stop, 0 AS depart_s, ride_s AS arrive_s)) AS legs"
        return build_ride_patterns(rides).selectExpr(
            "feed_id", legs, "departures AS starts"
        )
    sorted_rides = F.sort_array(
        F.collect_list(
            F.struct("call_no", "from_stop", "to_stop", "depart_s", "arrive_s")
        )
    )
    trip_chunks = group_by_hash(
        rides.withColumn("part", F.expr(f"call_no DIV {_MAX_CALLS_PER_LINE}")),
        [*TRIP_KEYS, "part"],
    )
    offsets_sql = ", ".join(
        f"int(ride.{name} - run[0].depart_s) AS {name}"
        for name in ("depart_s", "arrive_s")
    )
    legs = F.expr(
        f"transform(run, ride -> (ride.from_stop AS from_stop, ride.to_stop AS to_stop, {offsets_sql}))"
    )
    lines = group_by_hash(
        trip_chunks.agg(sorted_rides.alias("run")).withColumn("legs", legs),
        ["feed_id", "legs"],
    )
    return lines.agg(F.expr("collect_set(int(run[0].depart_s)) AS starts")).drop(
        "_hash"
    )


def prune_tables_for_requests(tables: Tables, requests: DataFrame) -> Tables:
    """Prune ``tables`` to the streets of the places in the valid ``requests``, and to the feeds with stops nearby.

    A feed is kept if it has a stop in or near the bounding box of a place's corridors and search circles.
    Pruning is skipped if nearly all places are requested, because the joins would cost more than they save.
    """
    corridor = Corridor()
    circle_bbox = geo.circle_bbox(
        corridor.centre_lon, corridor.centre_lat, travel.search_radius_m()
    )
    bboxes = requests.select("place_id", F.inline(F.array(corridor.box(), circle_bbox)))
    agg_by_side = {"west": F.min, "east": F.max, "south": F.min, "north": F.max}
    extent = F.struct(
        *(agg_fn(side).alias(side) for side, agg_fn in agg_by_side.items())
    )
    by_place = union(
        bboxes, tables.street_nodes.select("place_id"), allow_missing=True
    ).groupBy("place_id")
    is_requested = F.isnotnull("box.west")
    places, metrics = measure(
        by_place.agg(
            extent.alias("box"), F.count_if(F.isnull("west")).alias("n_nodes")
        ),
        asked=F.avg(is_requested.cast("int")),
        most_nodes=F.max("n_nodes"),
    )
    pruned = (
        tables
        if (metrics["asked"] or 0) > _PRUNING_THRESHOLD
        else _filter_tables_by_bbox(tables, places.where(is_requested))
    )
    return pruned.replacing(
        street_nodes=record_max_group_size(
            pruned.street_nodes, ["place_id"], metrics["most_nodes"] or 0
        )
    )


def _filter_tables_by_bbox(tables: Tables, places: DataFrame) -> Tables:
    stops = (
        with_position(tables.stops).where("usable").select("feed_id", *POSITION_COLUMNS)
    )
    feeds = materialize(grid.join_boxes(places, stops).select("feed_id").distinct())
    keys_by_table = {
        "street_nodes": places,
        "street_edges": places,
        "stops": feeds,
        "trips": feeds,
        "stop_times": feeds,
    }
    return tables.replacing(
        **{
            name: getattr(tables, name).join(keys, keys.columns[0], "left_semi")
            for name, keys in keys_by_table.items()
        }
    )


class Network:
    """Streets, stops and rides, prepared concurrently in the background. Each is awaited on first access.

    ``stops`` must have coordinates. If they have a ``first_s`` column, searches follow the literal rules: each
    stop is reached at that time regardless of the start time, and only one stop per node is boardable.
    Without ``rides``, requests can be located but not searched; see ``with_rides``. Streets can also be added
    later, so that the timetable is prepared while they are being built; see ``with_streets``.
    """

    def __init__(
        self,
        nodes: DataFrame | None,
        edges: DataFrame | None,
        stops: DataFrame,
        rides: Callable[[], DataFrame] | None,
    ):
        self._spark = stops.sparkSession
        self.is_literal = "first_s" in stops.columns
        stops = stops.select(
            *STOP_KEYS,
            *POSITION_COLUMNS,
            *(name for name in ("first_s", "n_calls") if name in stops.columns),
        )
        # The surrogate key is arbitrary but stable once materialized. It replaces two string columns in later joins.
        numbered_stops = repartition_by_keys(stops, *STOP_KEYS).withColumn(
            "stop_no", F.monotonically_increasing_id()
        )
        self._stops = self._start(lambda: materialize(numbered_stops))
        if rides:
            self._prepare_rides(rides, counted="n_calls" in stops.columns)
        if nodes is not None:
            self._prepare_streets(nodes, edges)

    @classmethod
    def scheduled(cls, tables: Tables) -> "Network":
        """Build the network from the actual timetable, where each ride follows one vehicle to its next stop."""
        return cls(
            tables.street_nodes,
            tables.street_edges,
            get_served_stops(tables.stops, tables.trips, tables.stop_times),
            lambda: connections.timetable_connections(tables.trips, tables.stop_times),
        )

    @classmethod
    def literal(cls, tables: Tables) -> "Network":
        """Build the network used by earlier studies, which relied only on stop documents and ignored the start time."""
        passages = timetable.build_document_passages(
            tables.stops, tables.trips, tables.stop_times
        )
        stops = get_served_stops(tables.stops, tables.trips, tables.stop_times)
        return cls._from_passages(
            tables.street_nodes, tables.street_edges, stops, passages
        )

    @classmethod
    def from_store(
        cls, nodes: DataFrame, edges: DataFrame, stop_store: DataFrame
    ) -> "Network":
        """Build the ``literal`` network from a stop store, for when the source feeds are no longer available."""
        return cls._from_passages(
            nodes,
            edges,
            stored_stops(stop_store),
            timetable.explode_passages(stop_store),
        )

    @classmethod
    def _from_passages(
        cls, nodes: DataFrame, edges: DataFrame, stops: DataFrame, passages: DataFrame
    ) -> "Network":
        targets = materialize(connections.get_hop_targets(passages))
        stops = stops.join(connections.first_passage(targets), STOP_KEYS, "left")
        return cls(nodes, edges, stops, lambda: connections.next_vehicle_hops(targets))

    def with_rides(
        self, rides: Callable[[], DataFrame], stops: DataFrame | None = None
    ) -> "Network":
        """Return a copy with a different timetable and, optionally, different ``stops`` that already have ``stop_no``."""
        clone = copy(self)
        if stops is not None:
            clone._stops = lambda: stops
        clone._prepare_rides(rides, counted=False)
        return clone

    def with_streets(self, nodes: DataFrame, edges: DataFrame) -> "Network":
        """Return a copy with the same timetable and a different street graph."""
        clone = copy(self)
        clone._prepare_streets(nodes, edges)
        return clone

    def in_waves(self, wave: Column, members: DataFrame) -> Callable[[int], "Network"]:
        """Return a factory for each wave's network, whose searches use only the ``(place_id, stop_no)`` in ``members``.

        Streets, stops and rides are written once, partitioned by ``wave``, so each wave reads only its own partition.
        """
        streets = self._start(lambda: self.streets.in_waves(wave))
        wave_stops = members.select(wave.alias("wave"), "stop_no").distinct()
        wave_stops = materialize(
            wave_stops.join(hint_join_by_size(self.stop_loads, self.stops), "stop_no")
        )
        loads = self._start(lambda: by_wave(wave_stops))
        boarding_stops = hint_join_by_size(wave_stops).selectExpr(
            "wave", "feed_id", "stop_id AS from_stop"
        )
        rides = self._start(
            lambda: by_wave(self.rides.join(boarding_stops, ["feed_id", "from_stop"]))
        )

        def get_wave_network(wave_no: int) -> Network:
            clone = copy(self)
            clone._streets = lambda: streets()(wave_no)
            clone._loads = lambda: loads()(wave_no)
            clone._rides = lambda: rides()(wave_no)
            return clone

        return get_wave_network

    @property
    def stops(self) -> DataFrame:
        """Stops as ``(feed_id, stop_id, lon, lat, stop_no)``."""
        return self._stops()

    @property
    def stop_positions(self) -> DataFrame:
        return self.stops.select("stop_no", *POSITION_COLUMNS)

    @property
    def rides(self) -> DataFrame:
        """Ride patterns of all feeds; see ``build_ride_patterns``."""
        return self._rides()

    @property
    def line_legs(self) -> DataFrame:
        """Legs of the lines from ``build_ride_lines``, keyed by ``line_no`` and ``leg_no``. Computed lazily."""
        legs = self._lines().selectExpr(
            "feed_id", "line_no", "starts", "posexplode(legs) AS (leg_no, leg)"
        )
        return legs.selectExpr("* EXCEPT (leg)", "leg.*")

    @property
    def stop_loads(self) -> DataFrame:
        """Departure counts as ``(stop_no, feed_id, stop_id, n_departures)``. The count is an upper bound."""
        return self._loads()

    @property
    def node_index(self) -> NodeIndex:
        return self._node_index()

    @property
    def streets(self) -> StreetGraph:
        return self._streets()

    def with_boarding_rules(self, scopes: DataFrame) -> DataFrame:
        """Add ``boardable`` to ``(scope_id, stop_no, node_id)``, and ``ready_s`` for stops with a fixed start time."""
        scopes = scopes.select("scope_id", "stop_no", "node_id")
        if not self.is_literal:
            return scopes.selectExpr(
                "*", "true AS boardable", "bigint(NULL) AS ready_s"
            )
        flagged = flag_first_stop_per_node(
            scopes.join(self.stops, "stop_no"), "scope_id"
        )
        return flagged.selectExpr(
            *scopes.columns,
            "is_first AS boardable",
            "IF(is_first, first_s, NULL) AS ready_s",
        )

    def _start(self, task: Callable[[], Result]) -> Callable[[], Result]:
        return submit_in_background(self._spark, task).result

    def _prepare_streets(self, nodes: DataFrame, edges: DataFrame) -> None:
        self.nodes = nodes
        self._node_index = self._start(lambda: NodeIndex(nodes, reused=True))
        self._streets = self._start(lambda: StreetGraph.for_walking(nodes, edges))

    def _prepare_rides(self, rides: Callable[[], DataFrame], counted: bool) -> None:
        """Prepare ride patterns, stop loads and lines. If ``counted``, use ``n_calls`` as an upper bound on departures."""

        def count_departures() -> DataFrame:
            if counted:
                return self.stops.selectExpr(
                    "stop_no", *STOP_KEYS, "n_calls AS n_departures"
                )
            loads = self.rides.groupBy("feed_id", "from_stop").agg(
                F.sum(F.size("departures"))
            )
            loads = self.stops.select("stop_no", *STOP_KEYS).join(
                loads.toDF(*STOP_KEYS, "n_departures"), STOP_KEYS, "left"
            )
            return materialize(loads.fillna(0))

        def build_numbered_lines() -> DataFrame:
            return materialize(
                build_ride_lines(rides()).withColumn(
                    "line_no", F.monotonically_increasing_id()
                )
            )

        self._rides = self._start(lambda: materialize(build_ride_patterns(rides())))
        self._loads = self._start(count_departures)
        self._lines = defer_action(build_numbered_lines)
