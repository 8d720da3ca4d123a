"""In-memory street graphs using adjacency dictionaries and single-source shortest-path search."""

import math
from collections import defaultdict, deque
from functools import cache

from tests.support.compare import group_by_key
from tests.support.dataset import Dataset


def great_circle_distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres, computed from the chord length."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def travel_time_s(distance_m: float | None, speed_kmh: int = 4) -> int | None:
    return (
        None
        if distance_m is None
        else math.floor(math.floor(distance_m) / ((1 / 3.6) * speed_kmh))
    )


class Town:
    def __init__(self, positions: dict[int, tuple[float, float]], links: list[dict]):
        self.positions = positions
        self.lengths: dict[int, dict[int, float]] = defaultdict(dict)
        for link in sorted(links, key=lambda link: -link["length_m"]):
            self.lengths[link["src"]][link["dst"]] = link["length_m"]
        self.distances = cache(self._distances)
        self.snap = cache(self._snap)

    def walk_s(self, src: int, dst: int) -> int | None:
        return travel_time_s(self.distances(src).get(dst))

    def components(self) -> list[set[int]]:
        """Return the connected components, largest first."""
        components: list[set[int]] = []
        for node in self.positions:
            if not any(node in component for component in components):
                components.append(set(self.distances(node)))
        return sorted(
            components, key=lambda component: (-len(component), min(component))
        )

    def chains(self, component: set[int]) -> list[dict]:
        endpoints = {node for node in component if len(self.lengths[node]) != 2} or {
            min(component)
        }
        chains, visited_edges = [], set()
        for path in (
            [endpoint, neighbour]
            for endpoint in endpoints
            for neighbour in self.lengths[endpoint]
        ):
            if tuple(path) not in visited_edges:
                while path[-1] not in endpoints:
                    path += [
                        node for node in self.lengths[path[-1]] if node != path[-2]
                    ]
                visited_edges.add((path[-1], path[-2]))
                node_a, node_b = sorted((path[0], path[-1]))
                chains.append(
                    {
                        "node_a": node_a,
                        "node_b": node_b,
                        "length_m": self.length(path),
                        "n_links": len(path) - 1,
                    }
                )
        return chains

    def length(self, path: list[int]) -> float:
        return sum((self.lengths[a][b] for a, b in zip(path, path[1:])), 0.0)

    def _snap(self, lon: float, lat: float) -> int:
        return min(
            self.positions,
            key=lambda node: (
                great_circle_distance_m((lon, lat), self.positions[node]),
                node,
            ),
        )

    def _distances(self, source: int) -> dict[int, float]:
        distances, queue = {source: 0.0}, deque([source])
        while queue:
            node = queue.popleft()
            for neighbour, length_m in self.lengths[node].items():
                if distances[node] + length_m < distances.get(neighbour, math.inf):
                    distances[neighbour] = distances[node] + length_m
                    queue.append(neighbour)
        return distances


def build_towns(data: Dataset, links: list[dict]) -> dict[int, Town]:
    links_by_place = group_by_key(links, "place_id")
    return {
        place_id: Town(
            {node["node_id"]: (node["lon"], node["lat"]) for node in nodes},
            links_by_place[place_id],
        )
        for place_id, nodes in group_by_key(
            data.rows("street_nodes"), "place_id"
        ).items()
    }


@cache
def walking_towns(data: Dataset) -> dict[int, Town]:
    return build_towns(data, data.rows("walking_graph"))


def get_stop_nodes_by_place(data: Dataset) -> dict[int, set[int]]:
    stops_by_place = group_by_key(data.rows("snap_place_stops"), "place_id")
    return defaultdict(
        set,
        {
            place_id: {stop["node_id"] for stop in stops}
            for place_id, stops in stops_by_place.items()
        },
    )


def build_prepared_chains(data: Dataset) -> list[dict]:
    return [
        {"place_id": place_id, **chain}
        for place_id, town in build_towns(data, data.rows("crop_street_graph")).items()
        for chain in town.chains(town.components()[0])
    ]


def build_prepared_street_tables(data: Dataset) -> dict[str, list]:
    """Return the prepared graphs as ``street_nodes`` and ``street_edges`` tables."""
    chains = build_prepared_chains(data)
    endpoints = {
        (chain["place_id"], chain[column])
        for chain in chains
        for column in ("node_a", "node_b")
    }
    return {
        "street_nodes": [
            node
            for node in data.rows("street_nodes")
            if (node["place_id"], node["node_id"]) in endpoints
        ],
        "street_edges": [
            (*edge_key, 0, min(chain["length_m"] for chain in parallel_chains))
            for edge_key, parallel_chains in group_by_key(
                chains, "place_id", "node_a", "node_b"
            ).items()
        ],
    }
