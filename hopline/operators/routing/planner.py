"""Journey planning for valid travel requests: corridor selection, snapping, search and comparison with driving."""

from collections.abc import Callable, Sequence
from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock, travel
from hopline.functions.travel import TRANSPORT, WALK
from hopline.operators import calendars, corridors, snapping
from hopline.operators.routing.network import Network
from hopline.operators.routing.search import JourneySearch
from hopline.operators.spatial import POSITION_COLUMNS
from hopline.operators.streets.walks import with_baseline_times
from hopline.operators.timetable import STOP_KEYS
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import by_wave, submit_in_background, materialize
from hopline.plans.unions import union

PROFILE_HOURS = (6, 9, 12, 15, 18, 21)

_STATUS_SQL = """CASE WHEN too_many THEN 'too_many_stops'
                  WHEN street_m IS NULL THEN 'unreachable'
                  WHEN arrival_s IS NULL THEN 'no_transit'
                  ELSE 'ok' END"""
_APPEND_FINAL_WALK_SQL = f"""IF(element_at(steps, -1).node_id = dst, steps,
                          array_append(steps, (dst AS node_id, arrival_s AS time_s, '{WALK}' AS went_by)))"""


def locate_requests(
    requests: DataFrame,
    network: Network,
    stop_limit: int = corridors.MAX_CORRIDOR_STOPS,
) -> tuple[DataFrame, DataFrame]:
    """Snap request endpoints and corridor stops to the nearest street nodes in the request's place.

    Returns the requests with their corridor stop count and ``src`` and ``dst`` nodes, and the corridor stops
    with their ``node_id``. Stops are counted first, so corridors over ``stop_limit`` are never enumerated.
    """
    requests_with_counts, corridor_stops = corridors.count_and_list_stops(
        requests, network.stops, "stop_no", stop_limit
    )
    points = materialize(
        union(
            corridor_stops,
            snapping.extract_endpoints(requests_with_counts),
            allow_missing=True,
        )
    )
    snapped = materialize(network.node_index.nearest(points))
    corridor_stops = points.where("stop_no IS NOT NULL").join(
        hint_join_by_size(snapped, points), ["place_id", *POSITION_COLUMNS]
    )
    return (
        materialize(snapping.attach_endpoint_nodes(requests_with_counts, snapped)),
        corridor_stops,
    )


class Planner:
    """Runs routing queries for a DataFrame of valid requests on one network. The requests are read several times."""

    def __init__(
        self,
        network: Network,
        requests: DataFrame,
        stop_limit: int = corridors.MAX_CORRIDOR_STOPS,
    ):
        self._network = network
        self._requests, self._corridors = locate_requests(requests, network, stop_limit)
        self._all_requests = self._requests

    def with_rides(self, rides: Callable[[], DataFrame]) -> "Planner":
        """Return a planner for the same requests with a different timetable, reusing corridors and snapping."""
        clone = copy(self)
        clone._network = self._network.with_rides(rides)
        return clone

    def in_waves(self, wave: Column) -> Callable[[int], "Planner"]:
        """Return a planner factory keyed by ``wave``, a function of ``place_id``. Each reads only its own partitions."""
        spark = self._requests.sparkSession
        requests_future, corridors_future = (
            submit_in_background(spark, partial(by_wave, df.withColumn("wave", wave)))
            for df in (self._requests, self._corridors)
        )
        get_wave_network = self._network.in_waves(wave, self._corridors)

        def get_wave_planner(wave_no: int) -> Planner:
            clone = copy(self)
            clone._requests, clone._corridors = requests_future.result()(
                wave_no
            ), corridors_future.result()(wave_no)
            clone._network = get_wave_network(wave_no)
            return clone

        return get_wave_planner

    def on_service_dates(
        self,
        rides: DataFrame,
        calendar: DataFrame,
        calendar_dates: DataFrame,
        trip_services: DataFrame,
    ) -> "Planner":
        """Return a planner that restricts each request to the ``rides`` running on its ``service_date``.

        Each day type of a feed is treated as a separate feed, so requests for all dates are still searched together.
        """
        dated_stops = self.corridor_stops().join(
            self._requests.select("request_id", "service_date"), "request_id"
        )
        dated_stops = materialize(dated_stops)
        day_types, day_type_rides = calendars.rides_by_day_type(
            dated_stops, rides, calendar, calendar_dates, trip_services
        )
        day_type_feed_id = F.concat_ws("/", "day_type", "feed_id")
        dated_stops = dated_stops.join(
            day_types, calendars.SERVICE_DAY_KEYS
        ).withColumn("feed_id", day_type_feed_id)
        stops = materialize(
            dated_stops.select(STOP_KEYS)
            .distinct()
            .withColumn("stop_no", F.monotonically_increasing_id())
        )

        clone = copy(self)
        clone._network = self._network.with_rides(
            lambda: day_type_rides.withColumn("feed_id", day_type_feed_id), stops
        )
        clone._corridors = dated_stops.join(stops, STOP_KEYS).drop(*STOP_KEYS)
        return clone

    def corridor_stops(self) -> DataFrame:
        """Return ``(request_id, feed_id, stop_id, node_id)`` for requests within the stop limit."""
        with_stop_keys = self._corridors.join(
            self._network.stops.select("stop_no", *STOP_KEYS), "stop_no"
        )
        return with_stop_keys.select("request_id", *STOP_KEYS, "node_id")

    def earliest_arrivals(self) -> DataFrame:
        """Return ``(request_id, node_id, went_by, time_s)`` for each corridor stop node and arrival mode."""
        requests = self._requests.where("NOT too_many").withColumn("variant", F.lit(0))
        arrivals = self._search(requests, self._corridors).arrivals()
        unpivot_sql = f"stack(2, '{TRANSPORT}', by_transport_s, '{WALK}', by_walk_s) AS (went_by, time_s)"
        return arrivals.selectExpr(
            "scope_id AS request_id", "node_id", unpivot_sql
        ).where("time_s IS NOT NULL")

    def plans(self) -> DataFrame:
        """Return each request with its ``status`` and baselines, plus its best journey and metrics if the status is ok."""
        return self._plan(self._requests.withColumn("variant", F.lit(0))).drop(
            "variant"
        )

    def departure_profile(self, hours: Sequence[int] = PROFILE_HOURS) -> DataFrame:
        """Plan each request for each departure hour in ``hours``, and flag whether transit beats walking and driving."""
        variants = self._requests.withColumn("variant", F.explode(F.lit(list(hours))))
        return self._plan(
            variants.withColumn("start_s", F.col("variant") * clock.SECONDS_PER_HOUR)
        ).selectExpr(
            "request_id",
            "variant AS start_hour",
            "status",
            "door_to_door_s",
            "door_to_door_s < walk_s AS beats_walking",
            "door_to_door_s < time_car AS beats_car",
        )

    def corridor_loss(self) -> DataFrame:
        """Compute each routed request's arrival delay relative to a search that also uses the stops in a wider circle."""
        network = self._network
        plans_future = submit_in_background(
            self._requests.sparkSession, lambda: materialize(self.plans())
        )
        requests = self._requests.where("NOT too_many").withColumn("variant", F.lit(0))
        circle_stops = corridors.stops_in_circle(requests, network.stop_positions)
        wide_stops = materialize(
            union(circle_stops, self._corridors.select(circle_stops.columns)).distinct()
        )
        snapped = wide_stops.join(
            network.node_index.nearest(wide_stops), ["place_id", *POSITION_COLUMNS]
        )
        journeys = self._search(requests, snapped, unlimited=True).journeys()
        return (
            plans_future.result()
            .where("status IN ('ok', 'no_transit')")
            .join(wide_stops.groupBy("request_id").count(), "request_id", "left")
            .join(
                journeys.selectExpr(
                    "scope_id AS request_id", "arrival_s AS wide_arrival_s"
                ),
                "request_id",
                "left",
            )
            .selectExpr(
                "request_id",
                "n_stops AS n_corridor",
                "coalesce(count, 0) AS n_wide",
                "arrival_s AS corridor_arrival_s",
                "wide_arrival_s",
                "arrival_s - wide_arrival_s AS loss_s",
            )
        )

    def _search(
        self, variants: DataFrame, stops: DataFrame, unlimited: bool = False
    ) -> JourneySearch:
        searches = variants.selectExpr(
            "request_id AS scope_id",
            "variant",
            "place_id",
            "src",
            "dst",
            "start_s",
            "origin_lon AS lon",
            "origin_lat AS lat",
            "too_many AS on_foot",
        )
        scopes = stops.withColumnRenamed("request_id", "scope_id")
        return JourneySearch(
            self._network, searches, scopes, unlimited, sized_by=self._all_requests
        )

    def _plan(self, variants: DataFrame) -> DataFrame:
        routes = (
            self._search(variants, self._corridors)
            .ways()
            .withColumnRenamed("scope_id", "request_id")
        )
        door_to_door_sql = (
            "bigint(NULL)" if self._network.is_literal else "arrival_s - start_s"
        )
        return (
            with_baseline_times(
                variants.join(routes.hint("merge"), ["request_id", "variant"], "left")
            )
            .withColumn("status", F.expr(_STATUS_SQL))
            .withColumn("arrival_s", F.expr("IF(status = 'ok', arrival_s, NULL)"))
            .withColumn(
                "steps", F.expr(f"IF(status = 'ok', {_APPEND_FINAL_WALK_SQL}, NULL)")
            )
            .withColumn("door_to_door_s", F.expr(door_to_door_sql))
            .withColumn("time_transport", travel.transport_seconds("steps"))
            .withColumn(
                "ratio_car_transport",
                travel.transit_car_ratio("time_transport", "time_car"),
            )
        )
