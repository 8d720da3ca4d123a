"""Brute-force reference router that handles one request at a time, relaxing edges until convergence."""

import math
from collections import defaultdict
from fractions import Fraction
from functools import cache

from hopline.functions.clock import seconds_of
from tests.support.compare import group_by_key, index_by_key
from tests.support.dataset import Dataset
from tests.support.streets import Town, travel_time_s, walking_towns


class Scope:
    """A subset of stops snapped to a town's street graph, with the transit connections between them."""

    def __init__(self, world: "World", town: Town, stops: list[dict]):
        self.town = town
        node_by_stop = {
            (stop["feed_id"], stop["stop_id"]): town.snap(stop["lon"], stop["lat"])
            for stop in stops
        }
        self.nodes = set(node_by_stop.values())
        self.rides = defaultdict(list)
        self.fixed_starts = {}
        for stop_key, node in node_by_stop.items():
            if not world.literal or stop_key == min(
                key for key in node_by_stop if node_by_stop[key] == node
            ):
                self.fixed_starts[node] = world.first_passage.get(stop_key)
                for connection in world.rides_from[stop_key]:
                    if (
                        target_key := (stop_key[0], connection["to_stop"])
                    ) in node_by_stop:
                        self.rides[node].append(
                            (
                                connection["depart_s"],
                                connection["arrive_s"],
                                node_by_stop[target_key],
                            )
                        )

    def first_labels(self, src: int, start_s: int | None) -> dict:
        if start_s is None:
            return {
                (node, "walk"): time_s
                for node, time_s in self.fixed_starts.items()
                if time_s is not None and node != src
            }
        return {
            (node, "walk"): start_s + walk_s
            for node in self.nodes
            if (walk_s := self.town.walk_s(src, node)) is not None
        }

    def moves(self, label: tuple[int, str], time_s: int, dst: int | None):
        node, mode = label
        if node != dst:
            yield from (
                ((target, "transport"), arrive_s)
                for depart_s, arrive_s, target in self.rides[node]
                if depart_s >= time_s
            )
            for transfer_node in self.nodes - {node} if mode == "transport" else ():
                if (walk_s := self.town.walk_s(node, transfer_node)) is not None:
                    yield (transfer_node, "walk"), time_s + walk_s

    def settle(self, labels: dict, dst: int | None = None) -> dict:
        labels, frontier = dict(labels), set(labels)
        while frontier:
            frontier.remove(label := min(frontier, key=labels.get))
            for next_label, time_s in self.moves(label, labels[label], dst):
                if time_s < labels.get(next_label, math.inf):
                    labels[next_label] = time_s
                    frontier.add(next_label)
        return labels

    def arrival(self, labels: dict, dst: int) -> int | None:
        egress_legs = (
            (time_s, self.town.walk_s(node, dst))
            for (node, mode), time_s in labels.items()
            if mode == "transport"
        )
        return min(
            (time_s + walk_s for time_s, walk_s in egress_legs if walk_s is not None),
            default=None,
        )


class World:
    """Reference router for a dataset's valid requests, each with its snapped nodes, corridor size and ``scope``."""

    def __init__(self, data: Dataset, literal: bool):
        self.literal = literal
        self.towns = walking_towns(data)
        self.rides_from = group_by_key(
            data.rows("next_vehicle_hops" if literal else "timetable_connections"),
            "feed_id",
            "from_stop",
        )
        valid_passages = (
            row
            for row in data.rows("document_passages")
            if row["arrival_s"] is not None and row["arrival_s"] < 86400
        )
        self.first_passage = {
            stop_key: min(row["arrival_s"] for row in rows)
            for stop_key, rows in group_by_key(
                valid_passages, "feed_id", "stop_id"
            ).items()
        }

        self.corridors = group_by_key(data.rows("corridor_stops"), "request_id")
        lookups = [
            index_by_key(data.rows(name), "request_id")
            for name in ("valid_requests", "snap_requests", "corridor_stop_counts")
        ]
        self.requests = {
            key: lookups[0][key] | lookups[1][key] | lookups[2][key]
            for key in lookups[0]
        }
        for request_id, request in self.requests.items():
            request["scope"] = Scope(
                self,
                self.towns[request["place_id"]],
                [] if request["too_many"] else self.corridors[request_id],
            )
        self.labels = cache(self._labels)

    def plan(self, request_id: int, start_s: int | None = None) -> dict:
        request = self.requests[request_id]
        scope = request["scope"]
        start_s = request["start_s"] if start_s is None else start_s
        street_m = scope.town.distances(request["src"]).get(request["dst"])
        arrival_s = scope.arrival(self.labels(request_id, start_s), request["dst"])
        failure_conditions = {
            "too_many_stops": request["too_many"],
            "unreachable": street_m is None,
            "no_transit": arrival_s is None,
        }
        status = next(
            (reason for reason, failed in failure_conditions.items() if failed), "ok"
        )
        return {
            "status": status,
            "arrival_s": arrival_s if status == "ok" else None,
            "door_to_door_s": (
                arrival_s - start_s if status == "ok" and not self.literal else None
            ),
            "walk_s": travel_time_s(street_m),
            "time_car": None if street_m is None else travel_time_s(street_m, 30) + 300,
            "stops_density": request["stops_density"],
        }

    def check_steps(self, request_id: int, steps: list[dict]) -> None:
        """Assert that the steps are valid transitions, repeat no label and give the earliest arrival at the destination."""
        request = self.requests[request_id]
        scope, dst = request["scope"], request["dst"]
        path = [
            ((step["node"], step["wentBy"]), seconds_of(step["time"])) for step in steps
        ]
        assert len(dict(path)) == len(path)
        assert (
            path[0]
            in scope.first_labels(
                request["src"], None if self.literal else request["start_s"]
            ).items()
        )
        assert (path[-1][0][0], path[-1][1]) == (
            dst,
            self.plan(request_id)["arrival_s"],
        )
        transit_path = path[:-1] if path[-1][0][1] == "walk" else path
        assert scope.arrival(dict(transit_path[-1:]), dst) == path[-1][1]
        for prev_step, next_step in zip(transit_path, transit_path[1:]):
            assert next_step in scope.moves(*prev_step, dst)

    def check_plan(self, request_id: int, row: dict, document: dict | None) -> None:
        """Assert that a journey plan and its JSON document, if any, match the reference result and each other."""
        expected = self.plan(request_id)
        request = self.requests[request_id]
        assert {
            name: row.get(name, value) for name, value in expected.items()
        } == expected
        if row["status"] != "ok":
            assert (document, row["time_transport"], row["ratio_car_transport"]) == (
                None,
                None,
                None,
            )
            return
        self.check_steps(request_id, document["steps"])
        time_transport = row["arrival_s"] - seconds_of(document["steps"][1]["time"])
        car_s = row["time_car"] - 300
        ratio = (
            math.floor(Fraction(100 * time_transport, car_s) + Fraction(1, 2)) / 100
            if car_s
            else None
        )
        assert (row["time_transport"], row["ratio_car_transport"]) == (
            time_transport,
            ratio,
        )
        for metric in (
            "time_car",
            "time_transport",
            "ratio_car_transport",
            "stops_density",
        ):
            assert document[metric] == row[metric]
        assert document["depart"]["coordinates"] == [
            request["origin_lat"],
            request["origin_lon"],
        ]
        assert document["destination"]["coordinates"] == [
            request["dest_lat"],
            request["dest_lon"],
        ]

    def _labels(self, request_id: int, start_s: int) -> dict:
        request = self.requests[request_id]
        initial_labels = request["scope"].first_labels(
            request["src"], None if self.literal else start_s
        )
        return request["scope"].settle(initial_labels, request["dst"])


@cache
def world_of(data: Dataset, literal: bool = False) -> World:
    return World(data, literal)
