"""Test journey queries against a reference search that routes one request at a time."""

import math
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

import pytest

from hopline import settings
from hopline.operators.requests import valid_requests
from hopline.operators.routing.network import Network, prune_tables_for_requests
from hopline.operators.routing.planner import Planner
from hopline.operators.streets import matrices
from hopline.operators.timetable import stop_timetables
from hopline.queries import routing
from hopline.queries.common import restore_file_tree
from hopline.sources.tables import Tables
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.dataset import Dataset
from tests.support.made_up import make_timestamp
from tests.support.marks import parametrize_queries
from tests.support.routing import Scope, world_of
from tests.support.streets import great_circle_distance_m

START_S = 40_800


def expected_labels(data, literal: bool = False) -> list[tuple]:
    world = world_of(data, literal)
    return sorted(
        (request_id, *label, time_s)
        for request_id, request in world.requests.items()
        for label, time_s in world.labels(request_id, request["start_s"]).items()
    )


def build_place_scopes(data) -> list[tuple[dict, Scope]]:
    world = world_of(data)
    stops = group_by_key(data.rows("stops_near_places"), "place_id")
    return [
        (
            place,
            Scope(
                world,
                town,
                [
                    stop
                    for stop in stops[place["place_id"]]
                    if stop["distance_m"] <= place["dist_m"]
                ],
            ),
        )
        for place in data.rows("study_places")
        if (town := world.towns.get(place["place_id"]))
    ]


def expected_matrix(data) -> list[tuple]:
    rows = []
    for place, scope in build_place_scopes(data):
        for origin in scope.nodes:
            labels = scope.settle(scope.first_labels(origin, START_S))
            for node in {node for node, _ in labels} - {origin}:
                earliest = min(
                    labels.get((node, mode), math.inf) for mode in ("walk", "transport")
                )
                rows.append(
                    (
                        place["place_id"],
                        origin,
                        node,
                        earliest - START_S,
                        scope.town.walk_s(origin, node),
                    )
                )
    return sorted(rows)


def iter_corridor_legs(data):
    world = world_of(data)
    for request_id, request in world.requests.items():
        town = request["scope"].town
        for stop in [] if request["too_many"] else world.corridors[request_id]:
            node = town.snap(stop["lon"], stop["lat"])
            yield request_id, stop["feed_id"], stop["stop_id"], node, town.walk_s(
                request["src"], node
            ), town.walk_s(node, request["dst"])


@parametrize_queries("earliest_arrivals", "sample odd tiled joined")
def test_earliest_arrivals(result, data):
    assert collect_sorted_tuples(result) == expected_labels(data)


@parametrize_queries("earliest_arrivals_literal", "sample odd joined")
def test_earliest_arrivals_under_literal_rules(result, data):
    assert collect_sorted_tuples(result) == expected_labels(data, True)


@parametrize_queries("journey_itineraries", "sample odd joined")
def test_itineraries(result, data):
    world = world_of(data)
    itineraries = index_by_key(result, "request_id")
    arrivals = {
        request_id: plan["arrival_s"]
        for request_id in world.requests
        if (plan := world.plan(request_id))["status"] == "ok"
    }
    assert {
        request_id: row["arrival_s"] for request_id, row in itineraries.items()
    } == arrivals
    for request_id, row in itineraries.items():
        world.check_steps(request_id, row["steps"])


@parametrize_queries("departure_time_profile")
def test_departure_profile(result, data):
    world, expected = world_of(data), []
    for request_id in world.requests:
        for hour in range(6, 22, 3):
            plan = world.plan(request_id, hour * 3600)
            beats_baselines = [
                (
                    plan["door_to_door_s"] < plan[baseline]
                    if plan["status"] == "ok"
                    else None
                )
                for baseline in ("walk_s", "time_car")
            ]
            expected.append(
                (
                    request_id,
                    hour,
                    plan["status"],
                    plan["door_to_door_s"],
                    *beats_baselines,
                )
            )
    assert collect_sorted_tuples(result) == sorted(expected)


@parametrize_queries("corridor_loss", "sample odd joined")
def test_corridor_loss(result, data):
    world, expected = world_of(data), []
    for request_id, request in world.requests.items():
        plan = world.plan(request_id)
        if plan["status"] in ("ok", "no_transit"):
            midpoint = tuple(
                (request[f"origin_{axis}"] + request[f"dest_{axis}"]) / 2
                for axis in ("lon", "lat")
            )
            stops_in_radius = [
                s
                for s in data.rows("stored_stops")
                if great_circle_distance_m(midpoint, (s["lon"], s["lat"]))
                <= request["radius_m"]
            ]
            wide_stops = [
                duplicates[0]
                for duplicates in group_by_key(
                    stops_in_radius + world.corridors[request_id], "feed_id", "stop_id"
                ).values()
            ]
            scope = Scope(world, request["scope"].town, wide_stops)
            labels = scope.settle(
                scope.first_labels(request["src"], request["start_s"]), request["dst"]
            )
            wide_arrival_s = scope.arrival(labels, request["dst"])
            loss_s = (
                None
                if plan["arrival_s"] is None
                else plan["arrival_s"] - wide_arrival_s
            )
            expected.append(
                (
                    request_id,
                    request["n_stops"],
                    len(wide_stops),
                    plan["arrival_s"],
                    wide_arrival_s,
                    loss_s,
                )
            )
    assert collect_sorted_tuples(result) == sorted(expected)


@parametrize_queries("access_egress_legs")
def test_access_and_egress_legs(result, data):
    assert collect_sorted_tuples(result) == sorted(iter_corridor_legs(data))


@parametrize_queries("catchable_departures", "sample odd ranged")
def test_catchable_departures(result, data):
    world, expected = world_of(data), []
    corridor_stop_keys = {leg[:3] for leg in iter_corridor_legs(data)}
    for request_id, feed_id, stop_id, _, access_s, _ in iter_corridor_legs(data):
        ready_s = (
            math.inf
            if access_s is None
            else world.requests[request_id]["start_s"] + access_s
        )
        for to_stop, rides in group_by_key(
            world.rides_from[feed_id, stop_id], "to_stop"
        ).items():
            catchable = [
                (ride["depart_s"], ride["arrive_s"], ride["trip_id"])
                for ride in rides
                if ride["depart_s"] >= ready_s
            ]
            if catchable and (request_id, feed_id, to_stop) in corridor_stop_keys:
                expected.append(
                    (
                        request_id,
                        feed_id,
                        stop_id,
                        to_stop,
                        *min(catchable),
                        min(catchable)[0] - ready_s,
                    )
                )
    assert collect_sorted_tuples(result) == sorted(expected)


@parametrize_queries("stop_travel_time_matrix", "sample odd joined")
def test_travel_time_matrix(result, data):
    assert collect_sorted_tuples(result) == expected_matrix(data)


@parametrize_queries("transit_isochrones", "sample odd tiled joined")
def test_isochrones(result, data):
    expected = []
    for place, scope in build_place_scopes(data):
        town, centre = scope.town, scope.town.snap(place["lon"], place["lat"])
        labels = scope.settle(scope.first_labels(centre, START_S))
        walk_origins = [(centre, 0)] + [
            (node, time_s - START_S)
            for (node, mode), time_s in labels.items()
            if mode == "transport"
        ]
        for node in town.positions:
            travel_times = [
                elapsed_s + town.walk_s(origin, node)
                for origin, elapsed_s in walk_origins
                if node in town.distances(origin)
            ]
            if travel_times:
                expected.append(
                    (
                        place["place_id"],
                        node,
                        min(travel_times),
                        town.walk_s(centre, node),
                        math.ceil(min(travel_times) / 300) * 5,
                    )
                )
    assert collect_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize(
    "build_network", [Network.scheduled, Network.literal], ids=["scheduled", "literal"]
)
def test_plans_match_across_batch_sizes_and_join_based_search(
    spark, odd_data, set_limit, build_network
):
    tables = Tables(spark, odd_data.path)
    planner = Planner(
        build_network(tables),
        valid_requests(tables.travel_requests, tables.street_nodes),
    )
    expected = collect_rows(planner.plans())
    set_limit(settings.BATCH_SEARCHES, 3)
    set_limit(settings.BATCH_NODES, 12)
    assert_same_rows(planner.plans(), expected)


@parametrize_queries("plan_journeys_on_date")
def test_uses_only_trips_active_on_service_date(result, data):
    world = world_of(data)
    service_dates = set(collect_sorted_tuples(data.rows("service_dates")))
    services_by_trip = group_by_key(data.rows("trip_services"), "feed_id", "trip_id")
    feeds_with_calendar = {
        row["feed_id"]
        for name in ("calendar", "calendar_dates")
        for row in data.rows(name)
    }

    def is_trip_active(feed_id: str, trip_id: str, day) -> bool:
        trip_services = services_by_trip[feed_id, trip_id]
        return feed_id not in feeds_with_calendar or any(
            (feed_id, service["service_id"], day) in service_dates
            for service in trip_services
        )

    @cache
    def build_timetable(day) -> SimpleNamespace:
        rides = [
            ride
            | {
                name: ride[name] - day_offset * 86_400
                for name in ("depart_s", "arrive_s")
            }
            for ride in data.rows("timetable_connections")
            for day_offset in range(ride["depart_s"] // 86_400 + 1)
            if is_trip_active(
                ride["feed_id"], ride["trip_id"], day - timedelta(day_offset)
            )
        ]
        return SimpleNamespace(
            literal=False,
            first_passage={},
            rides_from=group_by_key(rides, "feed_id", "from_stop"),
        )

    expected = []
    for request_id, request in world.requests.items():
        day, status, arrival_s = (
            request["requested_at"].date(),
            world.plan(request_id)["status"],
            None,
        )
        if status in ("ok", "no_transit"):
            scope = Scope(
                build_timetable(day), request["scope"].town, world.corridors[request_id]
            )
            labels = scope.settle(
                scope.first_labels(request["src"], request["start_s"]), request["dst"]
            )
            arrival_s = scope.arrival(labels, request["dst"])
            status = "no_transit" if arrival_s is None else "ok"
        expected.append((request_id, day, status, arrival_s, request["stops_density"]))
    assert collect_sorted_tuples(
        result, "request_id", "service_date", "status", "arrival_s", "stops_density"
    ) == sorted(expected)


def test_prunes_network_to_request_streets_and_nearby_feeds(spark, odd_data):
    tables = Tables(spark, odd_data.path)
    request = valid_requests(tables.travel_requests, tables.street_nodes).where(
        "request_id = 100"
    )
    network = Network.scheduled(prune_tables_for_requests(tables, request))
    assert (
        set(collect_sorted_tuples(network.streets.links, "place_id"))
        == set(collect_sorted_tuples(network.node_index.places))
        == {(1,)}
    )
    for df in (network.rides, network.stops):
        assert set(collect_sorted_tuples(df, "feed_id")) == {
            ("town 1/bus",),
            ("région",),
        }


@pytest.mark.parametrize("batch_searches", [2, 8])
def test_matrix_searches_each_source_once(
    spark, odd_data, set_limit, monkeypatch, batch_searches
):
    set_limit(settings.BATCH_SEARCHES, batch_searches)
    original_search = matrices.search_matrices
    sources = []

    def spy_on_search(places, batches):
        sources.extend(
            collect_sorted_tuples(batches.selectExpr("place_id", "explode(sources)"))
        )
        return original_search(places, batches)

    monkeypatch.setattr(matrices, "search_matrices", spy_on_search)
    assert collect_sorted_tuples(
        routing.stop_travel_time_matrix(spark, odd_data.path)
    ) == expected_matrix(odd_data)
    assert sorted(sources) == sorted(
        set(
            collect_sorted_tuples(
                odd_data.rows("snap_place_stops"), "place_id", "node_id"
            )
        )
    )


def make_single_street_dataset(folder, extra_stops: int = 0) -> Dataset:
    """Write a dataset with five nodes in a line and a bus serving the middle three at 06:00 and 11:25."""
    latitudes = [43.5, 43.5009, 43.5099, 43.5189, 43.52]
    times_by_trip = {
        "T1": ["06:00:00", "06:03:00", "06:06:00"],
        "T2": ["11:25:00", "11:28:00", "11:31:00"],
    }
    extra_stop_ids = [f"X{i}" for i in range(extra_stops)]
    tables = {
        "street_nodes": [(1, node, 5.44, lat) for node, lat in enumerate(latitudes, 1)],
        "street_edges": [
            (1, node, node + 1, 0, length_m)
            for node, length_m in enumerate([105.0, 1001.0, 1001.0, 205.0], 1)
        ],
        "stops": [
            ("f", stop, None, "5.44", str(lat))
            for stop, lat in [
                *zip("ABC", latitudes[1:]),
                *((x, 43.51) for x in extra_stop_ids),
            ]
        ],
        "trips": [("f", trip, "R", "0", "3") for trip in times_by_trip],
        "stop_times": [
            ("f", trip, time, time, "ABC"[n], n)
            for trip, times in times_by_trip.items()
            for n, time in enumerate(times)
        ]
        + [("f", "T1", None, None, stop, None) for stop in extra_stop_ids],
        "study_places": [(1, "End of the street", 5.44, 43.52, 900.0)],
        "travel_requests": [
            (1, 1, 5.44, 43.5, 5.44, 43.52, "11:20:00", make_timestamp(0))
        ],
    }
    return Dataset.write(folder, tables)


def test_journey_matches_hand_computed_result(spark, tmp_path):
    data = make_single_street_dataset(tmp_path)
    assert collect_sorted_tuples(routing.plan_journeys(spark, data.path)) == [
        (1, "ok", 41_644, 844, 2080, 577, 0.9, 364, 1.31)
    ]
    assert collect_sorted_tuples(routing.plan_journeys_literal(spark, data.path)) == [
        (1, "ok", 22_144, 577, 0.9, 364, 1.31)
    ]
    (document,) = collect_rows(routing.journey_documents(spark, data.path))
    assert [tuple(step.values()) for step in document["steps"]] == [
        (2, "11:21:34", "walk"),
        (3, "11:28:00", "transport"),
        (4, "11:31:00", "transport"),
        (5, "11:34:04", "walk"),
    ]


def test_uses_after_midnight_trips_from_previous_service_date(spark, tmp_path):
    stop_times = [
        ("f", "T1", f"24:2{n}:00", None, stop, n) for n, stop in enumerate("ABC")
    ]
    data = make_single_street_dataset(tmp_path / "daily").replacing(
        tmp_path / "dated",
        stop_times=stop_times,
        calendar_dates=[("f", 1, "20250129", 1)],
        trip_services=[("f", "T1", 1)],
        travel_requests=[
            (n, 1, 5.44, 43.5, 5.44, 43.52, "00:10:00", make_timestamp(24 * n))
            for n in (-1, 0, 1)
        ],
    )
    plans = routing.plan_journeys_on_date(spark, data.path)
    assert collect_sorted_tuples(plans, "request_id", "arrival_s") == [
        (-1, 86_400 + 1504),
        (0, 1504),
        (1, None),
    ]


@pytest.mark.parametrize(("n_stops", "status"), [(199, "ok"), (200, "too_many_stops")])
def test_stop_limit_is_exclusive(spark, tmp_path, n_stops, status):
    data = make_single_street_dataset(tmp_path, extra_stops=n_stops - 3)
    assert collect_sorted_tuples(
        routing.plan_journeys(spark, data.path), "status", "time_car"
    ) == [(status, 577)]
