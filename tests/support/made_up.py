"""Synthetic test data with far more invalid records and ties than real data.

All names, pages, archives and journeys are fictional, and many are deliberately corrupted.
"""

import io
import json
import math
import random
import warnings
import zipfile
from datetime import UTC, datetime, timedelta

# Centre (lon, lat) by place ID, covering the prime meridian, the antimeridian and a high latitude.
TOWN_COORDINATES = {1: (0.001, 43.5), 2: (179.997, -16.8), 3: (15.6, 78.2)}

INVALID_TIMES = [
    None,
    "",
    "8h15",
    "07:30",
    "11:61:00",
    "-1:00:00",
    "11:30:00\n",
    "\t11:30:00",
    "١١:30:00",
    "100:00:00",
]
INVALID_COORDINATES = [
    None,
    "",
    "NaN",
    "1e1",
    "5,44",
    ".5",
    "5.",
    "181",
    "Infinity",
    "5.4\n",
]
INVALID_DATES = [
    None,
    "",
    "20250230",
    "2025-01-01",
    "18991231",
    "2025013",
    "20250201\n",
]
EDGE_CASE_NAMES = [
    None,
    " Gare ",
    'Place "A", nord',
    "C:\\dépôt",
    "e\u0301cole",
    "🚏",
    "\uff21",
]

SMALL_FEED = {
    "stops.txt": "stop_id,stop_lon\nA,5.4\n",
    "trips.txt": "trip_id\nT\n",
    "stop_times.txt": "stop_id,trip_id,arrival_time\nA,T,06:00:00\n",
}


def format_time(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 1, 30, tzinfo=UTC) + timedelta(hours=hours)


def make_zip_archive(entries, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with (
        warnings.catch_warnings(action="ignore"),
        zipfile.ZipFile(buffer, "w", compression) as archive,
    ):
        for name, content in entries.items() if isinstance(entries, dict) else entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def tables(seed: int = 7) -> dict[str, list]:
    return _SyntheticDataBuilder(random.Random(seed)).tables


class _SyntheticDataBuilder:
    def __init__(self, rng: random.Random):
        self.dice = rng
        table_names = "street_nodes street_edges stops trips stop_times travel_requests study_places study_zones"
        self.tables: dict[str, list] = {name: [] for name in table_names.split()}
        for place_id in TOWN_COORDINATES:
            self._add_streets(place_id)
            self._add_feed(place_id, f"town {place_id}/bus")
            self._add_feed(place_id, "région")
            self._add_requests(place_id)
        self._add_places_and_zones()
        self._add_feed_files()
        self._add_crawl()
        self._add_journeys()
        self._add_calendars()
        for rows in self.tables.values():
            rng.shuffle(rows)

    def _chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def _at(self, place_id: int, east_m: float, north_m: float) -> tuple[float, float]:
        lon, lat = TOWN_COORDINATES[place_id]
        lon += east_m / 111_195 / math.cos(math.radians(lat))
        return round((lon + 180) % 360 - 180, 7), round(lat + north_m / 111_195, 7)

    def _somewhere(
        self, place_id: int, max_offset_m: float = 1100
    ) -> tuple[float, float]:
        return self._at(
            place_id,
            self.dice.uniform(-max_offset_m, max_offset_m),
            self.dice.uniform(-max_offset_m, max_offset_m),
        )

    def _add_streets(self, place_id: int) -> None:
        """Add a street grid with missing edges and intermediate nodes.

        Also adds a disconnected cycle, a disconnected edge, an isolated node and a node with duplicate coordinates.
        """
        rng, grid_size = self.dice, 7
        positions = {
            row * grid_size
            + column: self._at(
                place_id,
                *((axis - 3) * 330 + rng.uniform(-40, 40) for axis in (column, row)),
            )
            for row in range(grid_size)
            for column in range(grid_size)
        }
        grid_edges = [
            (node, node + 1) for node in positions if node % grid_size < grid_size - 1
        ]
        grid_edges += [
            (node, node + grid_size)
            for node in positions
            if node + grid_size in positions
        ]
        streets = []
        for a, b in (pair for pair in grid_edges if self._chance(0.78)):
            while self._chance(0.25):
                positions[via_node := len(positions)] = self._somewhere(place_id, 800)
                streets.append((a, via_node))
                a = via_node
            streets.append((a, b))
        positions.update(
            {node: self._somewhere(place_id, 700) for node in range(200, 207)}
        )
        positions[207] = positions[24]
        streets += [
            (200, 201),
            (201, 202),
            (202, 203),
            (203, 200),
            (204, 205),
            (24, 207),
            (10, 10),
            (11, 999),
        ]

        node_ids = dict(
            zip(
                [*positions, 999],
                rng.sample(range(2**60, 2**60 + 400), len(positions) + 1),
            )
        )
        self.tables["street_nodes"] += [
            (place_id, node_ids[node], *position)
            for node, position in positions.items()
        ]
        edges = {}
        for a, b in streets:
            length_m = rng.choice(
                [0.0, 150.0, 150.0, 300.0, 300.0, rng.randrange(800, 4000) / 8]
            )
            edges[node_ids[a], node_ids[b], 0] = length_m
            if self._chance(0.8):
                edges[node_ids[b], node_ids[a], rng.choice([0, 0, 2])] = (
                    length_m + rng.choice([0, 0, 7.5])
                )
            if self._chance(0.1):
                edges[node_ids[a], node_ids[b], 1] = length_m / 2
        self.tables["street_edges"] += [
            (place_id, *edge, length_m) for edge, length_m in edges.items()
        ]

    def _add_feed(self, place_id: int, feed_id: str) -> None:
        rng, stops = self.dice, self.tables["stops"]
        prefix = f"{place_id}-" if feed_id == "région" else ""
        stop_ids = [f"{prefix}S{index}" for index in range(22)]
        east_m = north_m = 0.0
        for stop_id in [*stop_ids, None, f"{prefix}unserved"]:
            if self._chance(0.35):
                east_m, north_m = (
                    offset_m + rng.choice([0, rng.uniform(-28, 28)])
                    for offset_m in (east_m, north_m)
                )
            else:
                east_m, north_m = rng.uniform(-1200, 1200), rng.uniform(-1200, 1200)
            lon, lat = (
                f"{degrees:.7f}" for degrees in self._at(place_id, east_m, north_m)
            )
            lon = (
                rng.choice(INVALID_COORDINATES)
                if self._chance(0.08)
                else rng.choice([lon, lon, f" {lon} "])
            )
            stops += [
                (feed_id, stop_id, rng.choice(EDGE_CASE_NAMES), lon, lat)
            ] * rng.choice([1, 1, 1, 2])
            if self._chance(0.15):
                stops.append(
                    (
                        feed_id,
                        stop_id,
                        rng.choice(EDGE_CASE_NAMES),
                        *rng.choice([(lon, lat), ("0", "-0.0"), ("+1.5", lat)]),
                    )
                )

        for route_no in range(4):
            route_stops = rng.choices(
                [*stop_ids, "unknown"], k=rng.choice([1, 7, 9, 12])
            )
            route_type = rng.choice(["3", "3", "0", "2", None])
            for trip_no in range(12):
                trip_id = f"{prefix}R{route_no}T{trip_no}"
                direction = trip_no % 2
                start_s = (
                    rng.choice([9.8, 11.3, 11.5, 11.7, 12, 15, 23.9]) * 3600
                    + rng.randrange(8) * 60
                )
                trip = (
                    feed_id,
                    trip_id,
                    f"{prefix}R{route_no}",
                    rng.choice([str(direction)] * 4 + [None]),
                    route_type,
                )
                self.tables["trips"] += [trip] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
                if self._chance(0.08):
                    self.tables["trips"].append(
                        (feed_id, trip_id, None, str(1 - direction), None)
                    )
                self._add_calls(
                    feed_id, trip_id, route_stops[:: 1 - 2 * direction], round(start_s)
                )
        self.tables["trips"] += [
            (feed_id, None, "R0", "0", "3"),
            (feed_id, f"{prefix}idle", "R0", "0", "3"),
        ]

    def _add_calls(
        self, feed_id: str, trip_id: str, stop_ids: list[str], time_s: int
    ) -> None:
        rng = self.dice
        for index, stop_id in enumerate(stop_ids):
            time_s += rng.choice([0, 60, 60, 60, 120, 120, 180, -60])
            time_str = rng.choice(
                [
                    format_time(time_s),
                    format_time(time_s),
                    format_time(time_s).removeprefix("0"),
                    f" {format_time(time_s)}",
                ]
            )
            row = [
                feed_id,
                trip_id,
                rng.choice(INVALID_TIMES) if self._chance(0.08) else time_str,
                time_str,
                stop_id,
                index * 5 + 3,
            ]
            if self._chance(0.05):
                row[rng.choice([1, 4, 5])] = None
            self.tables["stop_times"] += [tuple(row)] * rng.choice([1] * 12 + [2, 4])
            if self._chance(0.03):
                self.tables["stop_times"].append(
                    (
                        feed_id,
                        trip_id,
                        format_time(time_s + 30),
                        None,
                        stop_id,
                        index * 5 + 3,
                    )
                )

    def _add_requests(self, place_id: int) -> None:
        rng = self.dice
        requests = self.tables["travel_requests"]
        start_times = [
            "11:20:00",
            "11:20:00",
            "11:35:10",
            "9:45:00",
            "09:45:00",
            "23:50:00",
            "30:00:00",
        ]
        payloads = [
            [
                place_id,
                *self._somewhere(place_id),
                *self._somewhere(place_id),
                rng.choice(start_times),
            ]
            for _ in range(24)
        ]
        origin = self._somewhere(place_id)
        payloads += [
            [place_id, *origin, *origin, "11:20:00"],
            [place_id, *origin, *self._somewhere(place_id, 40_000), "11:20:00"],
            [place_id, *origin, *self._somewhere(place_id % 3 + 1), "11:20:00"],
            [*payloads[0][:5], "9:50:00"],
            [*payloads[0][:5], "09:50:00"],
            payloads[1],
            [place_id, None, *payloads[2][2:]],
            [place_id, math.nan, *payloads[2][2:5], None],
            [*payloads[2][:4], 91.0, "11:20:00"],
            [*payloads[3][:5], rng.choice(INVALID_TIMES)],
            [rng.choice([None, 4, 77]), *payloads[4][1:]],
        ]
        for index, payload in enumerate(payloads):
            requests += [
                (place_id * 100 + index, *payload, make_timestamp(rng.uniform(0, 72)))
            ] * rng.choice([1, 1, 1, 3])

    def _add_places_and_zones(self) -> None:
        places = self.tables["study_places"]
        zones = self.tables["study_zones"]
        for place_id, centre in TOWN_COORDINATES.items():
            places.append((place_id, None if place_id == 2 else "Twin", *centre, 900.0))
            zones.append((place_id * 10, f"Town {place_id}", *centre, 1000.0))
            zones.append(
                (
                    place_id * 10 + self.dice.choice([-3, 3]),
                    "Centre",
                    *self._somewhere(place_id, 400),
                    500.0,
                )
            )
        places += [
            (4, "No streets", *self._at(1, 600, 0), 1000.0),
            (5, "One node", 30.0, 10.0, 900.0),
        ]
        zones += [
            (50, "Empty", 30.0, 10.0, 800.0),
            (51, "Dot", *TOWN_COORDINATES[1], 0.0),
            (1, "Arctic", -100.0, 89.0, 1_500_000.0),
        ]
        self.tables["street_nodes"] += [
            (5, 1, 30.0, 10.0),
            (6, 1, 40.0, 10.0),
            (6, 2, 40.001, 10.0),
        ]
        self.tables["street_edges"] += [(6, 2, 1, 0, 110.0), (7, 1, 2, 0, 5.0)]

    def _feed_texts(self, feed_id: str, extension: str = ".txt") -> dict[str, str]:
        """Render a feed's stops, trips and stop_times files with randomized CSV formatting."""
        rng = self.dice
        columns_by_table = {
            "stops": ["stop_id", "stop_name", "stop_lon", "stop_lat"],
            "trips": ["trip_id", "route_id", "direction_id", "route_type"],
            "stop_times": [
                "trip_id",
                "arrival_time",
                "departure_time",
                "stop_id",
                "stop_sequence",
            ],
        }

        def format_field(value) -> str:
            text = "" if value is None else str(value).replace("\n", "")
            return (
                '"' + text.replace('"', '""') + '"'
                if "," in text or self._chance(0.2)
                else text
            )

        files = {}
        for table, columns in columns_by_table.items():
            column_order = rng.sample(range(len(columns)), len(columns))
            lines = [
                ",".join(
                    format_field(rng.choice(["{}", " {} "]).format(columns[index]))
                    for index in column_order
                )
            ]
            for row in (
                row
                for row in self.tables[table]
                if row[0] == feed_id and self._chance(0.9)
            ):
                fields = [format_field(row[index + 1]) for index in column_order]
                lines.append(
                    ",".join(
                        rng.choice([fields] * 20 + [fields[:-1], [*fields, 'a"b'], []])
                    )
                )
            files[table + extension] = rng.choice(
                ["", "\ufeff", "\ufeff\r\n\n"]
            ) + rng.choice(["\n", "\r\n"]).join(lines)
            files[table + extension] += rng.choice(["", "\n", "\r\n\r\n"])
        return files

    def _add_feed_files(self) -> None:
        files_by_folder = {
            "": self._feed_texts("town 1/bus"),
            "town 1/bus/": {
                **self._feed_texts("town 1/bus"),
                "stops.csv": "stop_id\nhidden\n",
                "agency.txt": "a\n1\n",
            },
            "town 1/bus/_night [v2] 100%/": self._feed_texts("town 2/bus", ".csv"),
            "town 2/bus/": {**self._feed_texts("town 2/bus"), "trips.txt": ""},
            ".été/a:b {c}/": {
                **self._feed_texts("town 3/bus"),
                "trips.txt": "trip_id,trip_id,Direction_id\nR1T1,x,0\n,\n",
            },
            "région/": {
                **self._feed_texts("région"),
                "stops.txt": "stop_id;stop_name\n1-S1;Gare\n",
            },
            "Zed/": {
                "stop_times.csv": "\ufeff",
                "Stops.TXT": "stop_id\n1\n",
                "trips.txt.bak": "",
                ".txt": " \r\n\r",
            },
            "🚌/": {"stops.txt": "\n\r\nstop_id\n \n1"},
            "\uff21/deep/er/": {"notes.txt.txt": "é", "n" * 300 + ".txt": "long"},
            "é" * 150 + "/": SMALL_FEED,
            "a+b\u00a0%20?#/": SMALL_FEED,
        }
        self.tables["feed_files"] = [
            (folder + name, text, make_timestamp(self.dice.uniform(0, 72)))
            for folder, files in files_by_folder.items()
            for name, text in files.items()
        ]

    def _add_crawl(self) -> None:
        catalog_url = "https://catalogue.example/"
        files_url = "https://files.example/"

        def render_dataset_page(*resources: tuple[str, str]) -> str:
            template = (
                '<div class="resource"><h4>{}</h4><a class="download-button" href="'
                + files_url
                + '{}">get</a></div>'
            )
            return f'<div class="ressources-list">{"".join(template.format(*resource) for resource in resources)}</div>'

        links = [
            "sets/a",
            "/sets/b",
            "../sets/a",
            "//catalogue.example/sets/",
            "/other/a",
            "/sets/gone",
            "/sets/blank",
        ]
        links.append(catalog_url + "lists/../sets/./long")
        pages = [
            (
                "list?page=1",
                "".join(
                    f'<h3 class="dataset__title"><a href="{link}">x</a></h3>'
                    for link in links
                ),
                0,
            ),
            ("sets/a", render_dataset_page(("Outdated", "one")), 0),
            (
                "sets/a",
                render_dataset_page(
                    (" Bus &amp; tram ", "one"),
                    ("2024/2025", "two"),
                    ("Same", "three"),
                    ("Same", "four"),
                ),
                1,
            ),
            (
                "sets/b",
                render_dataset_page(
                    ("../../up", "one"),
                    ("Cut", "cut"),
                    ("Empty", "empty"),
                    ("Lost", "lost"),
                    ("No", "no"),
                ),
                1,
            ),
            (
                "sets/",
                render_dataset_page(
                    ("", "four"), ("Spoilt", "spoilt"), ("Page", "page")
                ),
                1,
            ),
            ("other/a", render_dataset_page(("Same", "two")), 1),
            (
                "sets/long",
                render_dataset_page(("é" * 150, "small"), ("Deep", "deep")),
                1,
            ),
            ("sets/unlisted", render_dataset_page(("Bus", "one")), 1),
            ("sets/blank", render_dataset_page(("Bus", "one")), 1),
            ("sets/blank", None, 1),
        ]
        self.tables["catalog_pages"] = [
            (n, catalog_url + path, html, make_timestamp(hours))
            for n, (path, html, hours) in enumerate(pages)
        ]

        valid_zip = make_zip_archive(self._feed_texts("town 1/bus"))
        nested_files = {
            f"./gtfs//{name}": text
            for name, text in self._feed_texts("région", ".csv").items()
        }
        latin1_files = {**self._feed_texts("town 3/bus")}
        latin1_files["stops.txt"] = (
            latin1_files["stops.txt"].replace("\ufeff", "").encode("latin-1", "replace")
        )
        bad_crc_zip = make_zip_archive(
            {"a.txt": "fine", "b.txt": "payload"}, zipfile.ZIP_STORED
        ).replace(b"payload", b"PAYLOAD")
        colliding_entries = [
            ("notes.txt", "old"),
            ("../notes.txt", "new"),
            ("..", "nameless"),
            ("trips.txt", "trip_id\nR1T1\n"),
        ]
        long_path_files = {
            ("d" * 199 + "/") * 21 + name: text for name, text in SMALL_FEED.items()
        }
        downloads = [
            ("one", 200, make_zip_archive({"old.txt": "edition"}), 0),
            ("one", 200, valid_zip, 1),
            ("one", 503, None, 2),
            (
                "two",
                200,
                make_zip_archive(
                    {
                        "gtfs/": "",
                        **nested_files,
                        "inner.zip": valid_zip,
                        "nothing": "",
                    },
                    zipfile.ZIP_BZIP2,
                ),
                1,
            ),
            ("three", 200, make_zip_archive(latin1_files, zipfile.ZIP_LZMA), 1),
            ("four", 200, make_zip_archive(colliding_entries), 1),
            ("cut", 200, valid_zip, 0),
            ("cut", 200, valid_zip[:-30], 0),
            ("empty", 200, make_zip_archive({}), 1),
            ("lost", 404, valid_zip, 1),
            ("lost", None, None, 2),
            ("spoilt", 200, bad_crc_zip, 1),
            ("page", 200, b"<html>moved</html>", 1),
            ("small", 200, make_zip_archive(SMALL_FEED), 1),
            (
                "deep",
                200,
                make_zip_archive(
                    {
                        **long_path_files,
                        "stops.txt/also a folder": "",
                        "_relocated/a": "",
                    }
                    | SMALL_FEED
                ),
                1,
            ),
            ("stray", 200, valid_zip, 1),
            ("stray", 200, None, 2),
        ]
        self.tables["feed_downloads"] = [
            (n, files_url + path, status, content, make_timestamp(hours))
            for n, (path, status, content, hours) in enumerate(downloads)
        ]

    def _add_calendars(self) -> None:
        """Add service calendars for all but one feed. One of the covered feeds has only ``calendar_dates`` rows."""
        calendar_rows = [
            (1, 1, 1, 1, 1, 1, 0, 0, "20250101", " 20250331 "),
            (2, 0, 2, None, 0, 0, 1, 1, "20250125", "20250209"),
            (2, 0, 0, 1, 0, 0, 0, 0, "20240228", "20250129"),
            *(
                (3, *[1] * 7, start_date, "20250202")
                for start_date in (*INVALID_DATES, "20250301")
            ),
            (None, *[1] * 7, "20250101", "20250331"),
            (9, *[1] * 7, "20991230", "20991231"),
        ]
        exception_rows = [
            (1, "20250131", 2),
            (1, "20250131", 1),
            (3, "20250130", 1),
            (3, "20250701", 1),
            (2, "20250131", 1),
        ]
        exception_rows += [
            (1, "20250201", 3),
            (1, "20250130", None),
            (None, "20250130", 1),
        ]
        exception_rows += [(3, day, 1) for day in INVALID_DATES]
        self.tables["calendar"] = [
            (feed_id, *row)
            for feed_id in ("town 1/bus", "région")
            for row in calendar_rows + calendar_rows[:1]
        ]
        self.tables["calendar_dates"] = [
            (feed_id, *row)
            for feed_id in ("town 1/bus", "town 2/bus")
            for row in exception_rows * 2
        ]
        self.tables["trip_services"] = [
            (feed_id, trip_id, service_id)
            for feed_id, trip_id, *_ in self.tables["trips"]
            for service_id in self.dice.choice(
                [[1], [1], [1], [2], [3], [1, 2], [1, 3, 3], [None], [8], []]
            )
        ]

    def _journey(self) -> dict:
        rng = self.dice
        place_id = self.dice.choice(list(TOWN_COORDINATES))
        modes = [
            "walk",
            *rng.choice(
                [["transport"], ["transport", "transport", "walk", "transport"]]
            ),
            "walk",
        ]
        times = sorted(rng.choices(range(40_000, 43_000, 300), k=len(modes)))
        car_s = rng.choice([100, 150, 400])
        return {
            "depart": {"type": "Point", "coordinates": self._somewhere(place_id)[::-1]},
            "destination": {
                "type": "Point",
                "coordinates": self._somewhere(place_id)[::-1],
            },
            "time_car": car_s + 300,
            "time_transport": times[-1] - times[1],
            "ratio_car_transport": round((times[-1] - times[1]) / car_s, 2),
            "stops_density": rng.choice([4, 7.25, 12.5]),
            "steps": [
                {"node": 2**60 + n, "time": format_time(time), "wentBy": mode}
                for n, (time, mode) in enumerate(zip(times, modes))
            ],
            **rng.choice([{}, {}, {"zone": "Old"}, {"zone": "Centre"}, {"zone": ""}]),
        }

    def _add_journeys(self) -> None:
        def make_steps(*time_mode_pairs: tuple) -> list[dict]:
            return [
                {"node": 1, "time": time, "wentBy": mode}
                for time, mode in time_mode_pairs
            ]

        edge_cases = [
            {"depart": None},
            {"depart": [43.5, 0.001]},
            {"depart": {"coordinates": ["43.5", 0.001]}},
            {"depart": {"coordinates": [43.5]}},
            {"depart": {"coordinates": [43.5, 360.001]}},
            {"destination": {"type": 3, "coordinates": {"lat": 1}}},
            {"time_car": "450"},
            {"time_car": 450.0},
            {"time_car": 300},
            {"time_transport": 1},
            {"time_transport": True},
            {"ratio_car_transport": "NaN"},
            {"ratio_car_transport": -2.5e0},
            {"stops_density": [1]},
            {"zone": 12},
            {"zone": {"name": "Old"}},
            {"steps": None},
            {"steps": []},
            {"steps": "none"},
            {"steps": [None, 7]},
            {"steps": make_steps(("11:00:00", "transport"))},
            {"steps": make_steps(("11:00:00", "walk"))},
            {
                "steps": make_steps(
                    ("11:00:00", "walk"),
                    ("11:01:00", "walk"),
                    ("11:05:00", "transport"),
                )
            },
            {"steps": make_steps(("23:59:00", "walk"), ("00:01:00", "transport"))},
            {"steps": make_steps(("11:00:00", "Walk"), ("11:05:00", "transport"))},
            {"steps": make_steps(("11:00:00", "walk"), (None, "transport"))},
        ]
        journeys = [self._journey() for _ in range(60)]
        journeys += [
            {
                **self._journey(),
                "depart": original["depart"],
                "destination": original["destination"],
            }
            for original in journeys[:8]
        ]
        journeys += journeys[:3] + [
            {**self._journey(), **overrides} for overrides in edge_cases
        ]
        bodies = [
            json.dumps(
                journey, indent=self.dice.choice([None, 2]), sort_keys=self._chance(0.5)
            )
            for journey in journeys
        ]
        valid_body = bodies[0]
        bodies += [
            "",
            " ",
            "null",
            "7",
            "{}",
            f"\n {valid_body}\n",
            valid_body[:-9],
            f"[{valid_body}]",
            valid_body + valid_body,
            f"{valid_body},{valid_body}",
            valid_body + "x",
        ]
        bodies += [
            "{'time_car': 400}",
            '{"time_car":400},1] not json {}',
            '{"time_car":450.5,"time_transport":4e2}',
        ]
        paths = [f"part-{index:03d}.json" for index in range(len(bodies))]
        edge_case_paths = [
            "_first.json",
            ".dot.json",
            "a:b [1] 5%.json",
            "old/part-000.json",
            "part.JSON",
            "part.json.tmp",
        ]
        edge_case_paths += ["é" * 150 + ".json", "old/" + "é" * 150 + ".json"]
        self.tables["journey_files"] = [
            (path, body, make_timestamp(self.dice.uniform(0, 72)))
            for path, body in zip(
                paths + edge_case_paths, bodies + [valid_body] * len(edge_case_paths)
            )
        ]
