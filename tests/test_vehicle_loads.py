"""Test journey legs and vehicle loads against a brute-force search over each traveller's legs."""

import math
from collections import Counter
from itertools import count

from hopline import cli
from tests.support.compare import group_by_key, collect_sorted_tuples
from tests.support.dataset import Dataset
from tests.support.made_up import make_timestamp
from tests.support.marks import parametrize_queries
from tests.support.routing import world_of


class Traveller:
    """A request and all candidate legs in its corridor, stored as ``(from node, departure, to node, arrival)``."""

    def __init__(self, data: Dataset, trips: dict, key: int):
        self.request = world_of(data).requests[key]
        self.town = self.request["scope"].town
        self.legs = {}
        stops = world_of(data).corridors[key]
        node_by_stop = {
            (stop["feed_id"], stop["stop_id"]): self.town.snap(stop["lon"], stop["lat"])
            for stop in stops
        }
        for trip, rides in trips.items():
            boardings = []
            current_node = None
            current_time_s = None
            for ride in rides:
                from_node, to_node = (
                    node_by_stop.get((trip[0], ride[column]))
                    for column in ("from_stop", "to_stop")
                )
                if None in (from_node, to_node) or from_node == self.request["dst"]:
                    current_node = None
                    continue
                boardings = [
                    *(
                        boardings
                        if from_node == current_node
                        and current_time_s <= ride["depart_s"]
                        else []
                    ),
                    (ride, from_node),
                ]
                current_node = to_node
                current_time_s = ride["arrive_s"]
                for first_ride, origin in boardings:
                    self.legs[(*trip, first_ride["call_no"], ride["call_no"])] = (
                        origin,
                        first_ride["depart_s"],
                        current_node,
                        current_time_s,
                    )

    def after_walk(self, node: int, time_s: int, target: int) -> float:
        walk_s = self.town.walk_s(node, target)
        return math.inf if walk_s is None else time_s + walk_s

    def fewest_legs(self, arrival_s: int) -> int:
        arrival_by_node = {self.request["src"]: self.request["start_s"]}
        for n_legs in count(1):
            origins = {leg[0] for leg in self.legs.values()}
            ready_times = {
                origin: min(
                    self.after_walk(*label, origin) for label in arrival_by_node.items()
                )
                for origin in origins
            }
            leg_arrivals = (
                leg[2:] for leg in self.legs.values() if ready_times[leg[0]] <= leg[1]
            )
            arrival_by_node = dict(sorted(leg_arrivals, reverse=True))
            if (
                min(
                    self.after_walk(*label, self.request["dst"])
                    for label in arrival_by_node.items()
                )
                <= arrival_s
            ):
                return n_legs


@parametrize_queries("vehicle_loads", "sample odd salted")
def test_minimises_legs_and_counts_travellers_per_ride(result, data):
    world = world_of(data)
    journeys = group_by_key(sorted(result, key=lambda leg: leg["leg_no"]), "request_id")
    trips = group_by_key(
        sorted(data.rows("timetable_connections"), key=lambda ride: ride["call_no"]),
        "feed_id",
        "trip_id",
    )
    assert (
        journeys.keys()
        == {
            request_id
            for request_id in world.requests
            if world.plan(request_id)["status"] == "ok"
        }
        != set()
    )

    for request_id, legs in journeys.items():
        traveller, arrival_s = (
            Traveller(data, trips, request_id),
            world.plan(request_id)["arrival_s"],
        )
        n_legs, label = traveller.fewest_legs(arrival_s), (
            traveller.request["src"],
            traveller.request["start_s"],
        )
        assert collect_sorted_tuples(legs, "leg_no", "n_legs", "arrival_s") == [
            (n + 1, n_legs, arrival_s) for n in range(n_legs)
        ]
        for leg in legs:
            origin, depart_s, *arrival_label = traveller.legs[
                leg["feed_id"], leg["trip_id"], leg["first_call"], leg["last_call"]
            ]
            assert traveller.after_walk(*label, origin) <= depart_s
            label = arrival_label
        assert traveller.after_walk(*label, traveller.request["dst"]) == arrival_s

    def get_ride_keys(leg: dict) -> list[tuple]:
        trip = (leg["feed_id"], leg["trip_id"])
        call_range = range(leg["first_call"], leg["last_call"] + 1)
        return [
            (*trip, ride["call_no"])
            for ride in trips[trip]
            if ride["call_no"] in call_range
        ]

    loads = Counter(ride_key for leg in result for ride_key in get_ride_keys(leg))
    assert [leg["peak_load"] for leg in result] == [
        max(map(loads.get, get_ride_keys(leg))) for leg in result
    ]


def test_prefers_slow_bus_over_express_with_extra_transfer(spark, tmp_path):
    latitudes = dict(zip("ABCD", (43.0, 43.02, 43.04, 43.06)))
    times_by_trip = {
        "slow": {"A": "08:00:00", "B": "08:10:00", "C": "08:20:00"},
        "express": {"A": "08:01:00", "B": "08:05:00"},
        "onward": {"C": "08:25:00", "D": "08:30:00"},
    }
    requests = [(1, "AC"), (1, "AC"), (2, "AC"), (3, "BD")]
    tables = {
        "street_nodes": [
            (1, node, 5.0, lat) for node, lat in enumerate(latitudes.values())
        ],
        "street_edges": [(1, node, node + 1, 0, 2224.0) for node in range(3)],
        "stops": [("f", stop, None, "5", str(lat)) for stop, lat in latitudes.items()],
        "trips": [("f", trip, "R", "0", "3") for trip in times_by_trip],
        "stop_times": [
            ("f", trip, time, time, stop, ord(stop))
            for trip in times_by_trip
            for stop, time in times_by_trip[trip].items()
        ],
        "travel_requests": [
            (n, 1, 5.0, latitudes[a], 5.0, latitudes[b], "7:55:00", make_timestamp(0))
            for n, (a, b) in requests
        ],
    }
    cli.main(
        [
            "load-vehicles",
            f"--data={Dataset.write(tmp_path, tables).path}",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/legs").drop("feed_id")
    ) == [
        (1, 1, 1, 30_000, "slow", 1, 2, 3),
        (2, 1, 1, 30_000, "slow", 1, 2, 3),
        (3, 1, 2, 30_600, "slow", 2, 2, 3),
        (3, 2, 2, 30_600, "onward", 1, 1, 1),
    ]
    loads = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/loads"), "trip_id", "call_no", "load"
    )
    assert loads == [
        ("express", 1, 0),
        ("onward", 1, 1),
        ("slow", 1, 2),
        ("slow", 2, 3),
    ]
