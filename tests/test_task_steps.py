"""The array steps that run inside tasks, against brute force on many small random inputs."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopline.operators.routing.batched import BatchLabelSolver
from hopline.operators.streets.tiles import search_batch
from hopline.plans.components import label_graph
from hopline.plans.discs import find_candidate_discs
from tests.support.compare import group_by_key, collect_sorted_tuples
from tests.support.routing import Scope
from tests.support.streets import Town, great_circle_distance_m

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

NODES = range(9)
nodes = st.sampled_from(NODES)
lengths = st.sampled_from([0.0, 0.625, 10.0, 10.0, 33.5, 900.0])
links = st.lists(
    st.fixed_dictionaries({"src": nodes, "dst": nodes, "length_m": lengths}),
    min_size=1,
    max_size=20,
)


def make_town(streets: list[dict], both_ways: bool) -> Town:
    mirrored = [
        link | {"src": link["dst"], "dst": link["src"]} for link in streets if both_ways
    ]
    return Town({node: (float(node), 0.0) for node in NODES}, streets + mirrored)


@property_test_settings
@given(links)
def test_components(streets):
    labelled = label_graph(
        pa.Table.from_pylist(
            [{"graph": 0, "a": link["src"], "b": link["dst"]} for link in streets]
        )
    )
    town = make_town(streets, True)
    linked = {link[end] for link in streets for end in ("src", "dst")}
    assert collect_sorted_tuples(labelled.to_pylist()) == [
        (0, node, min(town.distances(node))) for node in sorted(linked)
    ]


@property_test_settings
@given(
    links,
    st.dictionaries(nodes, st.sets(nodes, min_size=1), min_size=1),
    st.sampled_from([20.0, math.inf]),
)
def test_street_searches(streets, wanted, bound_m):
    seed = {"street_m": 0.0, "bound_m": bound_m, "n_targets": 0}
    batch = {
        "place_id": 1,
        "links": [link | {"is_exit": False} for link in streets],
        "seeds": [
            seed | dict.fromkeys(("group", "search", "node_id"), source)
            for source in wanted
        ],
        "targets": [
            {"group": source, "node_id": node}
            for source in wanted
            for node in wanted[source]
        ],
    }
    town = make_town(streets, False)
    rows = [
        row
        for part in search_batch(pa.scalar(batch), paths=True)
        for row in part.to_pylist()
    ]
    assert [row["search"] for row in rows] == sorted(wanted)
    for row in rows:
        exact = town.distances(row["search"])
        expected = [
            (node, m)
            for node, m in sorted(exact.items())
            if node in wanted[row["search"]] and m <= bound_m
        ]
        assert collect_sorted_tuples(row["reached"], "node_id", "street_m") == expected
        for node, street_m, path in collect_sorted_tuples(row["reached"]):
            assert (path[0], path[-1], town.length(path), len(set(path))) == (
                row["search"],
                node,
                street_m,
                len(path),
            )


def degrees_strategy(limit: int):
    """Quarters of a degree give many exact ties, and the extremes give poles and the date line."""
    return st.one_of(st.integers(-4, 4), st.integers(-4 * limit, 4 * limit)).map(
        lambda quarters: quarters / 4
    )


positions = st.lists(
    st.tuples(degrees_strategy(180), degrees_strategy(90)), min_size=1, max_size=40
)


@property_test_settings
@given(positions, positions)
def test_nearest_discs(points, centres):
    discs = pa.scalar(
        [
            {"id": n, "lon": lon, "lat": lat, "radius_m": 0.0}
            for n, (lon, lat) in enumerate(centres)
        ]
    )
    point, disc = map(
        np.concatenate, zip(*find_candidate_discs(*np.array(points).T, discs))
    )
    for number, here in enumerate(points):
        chosen = disc[point == number][0]
        assert (
            great_circle_distance_m(here, centres[chosen])
            <= min(great_circle_distance_m(here, centre) for centre in centres)
            * (1 + 1e-7)
            + 1e-6
        )
        assert chosen == centres.index(centres[chosen])


STOPS = range(6)
stops = st.sampled_from(STOPS)
rides = st.lists(
    st.tuples(stops, stops, st.integers(0, 60), st.sampled_from([0, 0, 1, 9])),
    min_size=1,
    max_size=30,
)
travellers = st.lists(
    st.tuples(nodes, nodes, st.integers(0, 20), st.sets(stops, min_size=3)),
    min_size=1,
    max_size=4,
)


@property_test_settings
@given(links, st.tuples(*[nodes] * len(STOPS)), rides, travellers)
def test_journey_searches(streets, node_of, timetable, requests):
    town = make_town(streets, True)
    searches = [
        {"scope_id": n, "variant": 0, "src": src, "dst": dst, "start_s": start_s}
        for n, (src, dst, start_s, _) in enumerate(requests)
    ]
    members = [
        (n, stop, node_of[stop], True, None)
        for n, request in enumerate(requests)
        for stop in request[3]
    ]
    numbers = [(name, pa.int64()) for name in ("scope_id", "stop_no", "node_id")]
    member_type = pa.list_(
        pa.struct([*numbers, ("boardable", pa.bool_()), ("ready_s", pa.int64())])
    )
    used = {member[1] for member in members}
    timetable = [ride for ride in timetable if {*ride[:2]} <= used] or [
        (min(used), max(used), 0, 0)
    ]
    patterns = [
        {"from_no": a, "to_no": b, "ride_s": ride_s, "departures": [at]}
        for a, b, at, ride_s in timetable
    ]
    known = {node_of[stop] for stop in used} | {
        node for request in requests for node in request[:2]
    }
    walks = [
        {
            "search": node,
            "reached": [
                {"node_id": n, "street_m": m}
                for n, m in town.distances(node).items()
                if n in known
            ],
        }
        for node in known
    ]
    packed = pa.table(
        {
            "searches": [searches],
            "members": pa.array([members], member_type),
            "rides": [patterns],
        }
    )
    batch = BatchLabelSolver(packed, pa.Table.from_pylist(walks))
    arrivals, journeys = (
        group_by_key(report.to_pylist(), "scope_id")
        for report in (batch.arrivals(), batch.journeys())
    )

    hops = [
        {"feed": "f", "stop": a, "to_stop": b, "depart_s": at, "arrive_s": at + s}
        for a, b, at, s in timetable
    ]
    world = SimpleNamespace(
        literal=False, first_passage={}, rides_from=group_by_key(hops, "feed", "stop")
    )
    for number, (src, dst, start_s, usable) in enumerate(requests):
        scope = Scope(
            world,
            town,
            [
                {"feed_id": "f", "stop_id": s, "lon": node_of[s], "lat": 0}
                for s in usable
            ],
        )
        first = scope.first_labels(src, start_s)
        labels = scope.settle(first, dst)
        found = {
            (row["node_id"], mode): row[f"by_{mode}_s"]
            for row in arrivals[number]
            for mode in ("walk", "transport")
        }
        assert {
            label: time_s for label, time_s in found.items() if time_s is not None
        } == labels
        assert next(
            (journey["arrival_s"] for journey in journeys[number]), None
        ) == scope.arrival(labels, dst)
        for journey in journeys[number]:
            chain = [
                ((step["node_id"], step["went_by"]), step["time_s"])
                for step in journey["steps"]
            ]
            assert chain[0] in first.items() and len(dict(chain)) == len(chain)
            assert all(
                after in scope.moves(*before, dst)
                for before, after in zip(chain, chain[1:])
            )
