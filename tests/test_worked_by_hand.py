"""Test a synthetic bus line against hand-computed results to catch logic errors shared by the Spark and SQL versions."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

from hopline import queries
from tests.support.compare import collect_sorted_tuples
from tests.support.dataset import Dataset
from tests.support.made_up import make_timestamp

LATITUDES = {"A": 43.5, "B": 43.509, "C": 43.518}
HOP_DISTANCE_M = 6_371_000 * math.radians(0.009)

STOP_TIMES = [
    *[("T1", "9:58:00", "A", 1)] * 2,
    ("T1", "10:02:00", "B", 2),
    ("T1", "10:05:00", "C", 3),
    ("T2", "24:10:00", "C", 10),
    ("T2", None, "B", 20),
    ("T2", "24:17:01", "A", 30),
    ("unknown", "10:00:00", "unknown", 1),
]
STEPS = [
    ("09:58:00", "walk"),
    ("10:02:00", "transport"),
    ("10:05:00", "transport"),
    ("10:06:00", "walk"),
]
JOURNEY = {
    "depart": {"coordinates": [LATITUDES["A"], 5.44]},
    "destination": {"coordinates": [LATITUDES["C"], 5.44]},
    **{
        "time_car": 420.0,
        "time_transport": 240,
        "ratio_car_transport": 2,
        "stops_density": 1,
    },
    "steps": [{"time": time, "wentBy": mode} for time, mode in STEPS],
}
INPUT_TABLES = {
    "stops": [
        ("f", stop, None, "5.44", str(lat))
        for stop, lat in (LATITUDES | {"lost": "north"}).items()
    ],
    "trips": [
        ("f", "T1", "R", "0", "3"),
        ("f", "T2", "R", "1", "3"),
        ("f", "idle", "R", "0", "3"),
    ],
    "stop_times": [
        ("f", trip, time, None, stop, sequence)
        for trip, time, stop, sequence in STOP_TIMES
    ],
    "street_nodes": [(1, 1, 5.44, 43.5)],
    "study_zones": [
        (1, "Town", 5.44, LATITUDES["B"], 1500.0),
        (2, "North", 5.44, LATITUDES["C"], 500.0),
    ],
    "travel_requests": [
        (
            7,
            1,
            5.44,
            LATITUDES["A"],
            5.44,
            LATITUDES["C"],
            "10:02:00",
            make_timestamp(1.5),
        )
    ]
    * 2,
    "journey_files": [
        ("good.json", json.dumps(JOURNEY), make_timestamp(0)),
        (
            "wrong.json",
            json.dumps(JOURNEY | {"time_transport": 250, "zone": "Town"}),
            make_timestamp(0),
        ),
    ],
}

EXPECTED = {
    "timetable_connections": [
        ("f", "T1", 1, "A", "B", 35_880, 36_120),
        ("f", "T1", 2, "B", "C", 36_120, 36_300),
        ("f", "T2", 1, "C", "A", 87_000, 87_421),
    ],
    "trip_passages": [
        ("f", "T1", 1, 1, "A", 35_880, "0", None, "B"),
        ("f", "T1", 2, 2, "B", 36_120, "0", "A", "C"),
        ("f", "T1", 3, 3, "C", 36_300, "0", "B", None),
        ("f", "T2", 1, 10, "C", 87_000, "1", None, "B"),
        ("f", "T2", 2, 20, "B", None, "1", "C", "A"),
        ("f", "T2", 3, 30, "A", 87_421, "1", "B", None),
    ],
    "stop_service_span": [
        ("f", "A", 2, 35_880, 87_421, 51_541, 51_541),
        ("f", "B", 1, 36_120, 36_120, None, None),
        ("f", "C", 2, 36_300, 87_000, 50_700, 50_700),
    ],
    "hourly_transit_graph": [
        ("f", "A", "B", 9, 1, 35_880, 240, 240),
        ("f", "B", "C", 10, 1, 36_120, 180, 180),
        ("f", "C", "A", 24, 1, 87_000, 421, 421),
    ],
    "bus_trip_filter": [
        (
            "f",
            "T1",
            2,
            HOP_DISTANCE_M,
            HOP_DISTANCE_M,
            7.2 * HOP_DISTANCE_M / 420,
            True,
        ),
        (
            "f",
            "T2",
            1,
            2 * HOP_DISTANCE_M,
            2 * HOP_DISTANCE_M,
            7.2 * HOP_DISTANCE_M / 421,
            True,
        ),
    ],
    "next_vehicle_hops": [("f", "B", "C", 36_120, 36_300)],
    "feed_quality_report": [("f", 8, 1, 1, 1, 1, 1, 1, 1)],
    "feed_row_counts": [(False, "f", 4, 3, 8), (True, "", 4, 3, 8)],
    "trip_order_conflicts": [("f", "T1", 3, 0, 1)],
    "interpolate_missing_times": [("f", "T2", 20, 87_210)],
    # C is 2,001.5 m from the origin, just outside the nearest-stop search radius.
    "next_passage_lookup": [
        (7, "f", "A", 87_421, "T2", 51_301),
        (7, "f", "B", 36_120, "T1", 0),
    ],
    "zone_stop_density": [
        (1, "Town", 3, 1, 2, 3 / 2.25 / math.pi),
        (2, "North", 1, 1, 1, 4 / math.pi),
    ],
    "audit_journeys": [("good.json", "ok", 0), ("wrong.json", "bad_metrics", 10)],
    "journey_mode_split": [("good.json", 2, 1, 420, 60)],
    "best_stored_journeys": [("wrong.json", 5.44, 43.5, 5.44, 43.518, 36_360, 2)],
    "tag_journey_zones": [
        ("good.json", "Town", 1, 1, True),
        ("wrong.json", "Town", 1, 1, False),
    ],
    "zone_flow_matrix": [(1, 2, 1, 240, 420)],
    "stream_journey_zones": [("Town", make_timestamp(0).date(), 2, 490, 840)],
    "stream_request_demand": [(1, make_timestamp(1), 1)],
}


def round_floats(rows: list[tuple]) -> list[list]:
    return [
        [round(value, 5) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


def test_single_bus_line_matches_hand_computed_results(spark, tmp_path):
    data = Dataset.write(tmp_path, INPUT_TABLES)
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda name: collect_sorted_tuples(
                queries.discover_queries()[name](spark, data.path)
            ),
            EXPECTED,
        )
    for (name, expected), rows in zip(EXPECTED.items(), results):
        assert round_floats(rows) == round_floats(expected), name
