import math

import pytest
from pyspark.sql import functions as F

from hopline.functions import clock, geo, paths, travel
from hopline.functions.corridor import Corridor
from tests.support.made_up import INVALID_TIMES, INVALID_COORDINATES


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on scalars or argument tuples of a single data type."""

    def apply(column_func, values, data_type: str = "STRING") -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        columns = [f"c{index}" for index in range(len(rows[0]))]
        df = spark.createDataFrame(
            rows, ", ".join(f"{name} {data_type}" for name in columns)
        )
        return [row[0] for row in df.select(column_func(*columns)).collect()]

    return apply


def test_parsing_times_past_midnight(evaluate):
    times = ["9:58:00", " 09:58:00 ", "25:10:00"]
    assert (
        evaluate(clock.clock_to_seconds, times)
        == list(map(clock.seconds_of, times))
        == [35_880, 35_880, 90_600]
    )
    assert evaluate(clock.parse_clock, times) == [35_880, 35_880, None]


def test_invalid_times_return_null_or_raise(evaluate):
    assert set(evaluate(clock.clock_to_seconds, INVALID_TIMES)) == {None}
    with pytest.raises(ValueError, match="not a clock"):
        clock.seconds_of("11:20")


def test_add_seconds_to_time(evaluate):
    times = ["23:59:30", "99:59:59", "0:00:05", "noon"]
    assert evaluate(lambda text: clock.add_seconds_to_time(text, 60), times) == [
        "24:00:30",
        "100:00:59",
        "00:01:05",
        None,
    ]
    assert evaluate(
        lambda text: clock.add_seconds_to_time(text, 60, wrap=True), times
    ) == ["00:00:30", "04:00:59", "00:01:05", None]


def test_parse_degrees_accepts_only_plain_decimals(evaluate):
    assert evaluate(geo.parse_degrees, [" +5.44 ", "-0", "7"]) == [5.44, 0.0, 7.0]
    assert not any(
        evaluate(
            lambda text: geo.is_valid_coordinate(geo.parse_degrees(text), F.lit(1.0)),
            INVALID_COORDINATES,
        )
    )


def test_great_circle_distances(evaluate):
    degree_m = math.radians(geo.EARTH_RADIUS_M)
    pairs = [
        (5.0, 43.0, 5.0, 44.0),
        (179.5, 0.0, -179.5, 0.0),
        (10.0, 23.3, -170.0, -23.3),
        (1.0, 2.0, 1.0, 2.0),
    ]
    assert evaluate(geo.haversine_m, pairs, "DOUBLE") == pytest.approx(
        [degree_m, degree_m, 180 * degree_m, 0]
    )
    assert evaluate(geo.haversine_m, [(None, 0.0, 1.0, 1.0)], "DOUBLE") == [None]


def test_corridor_containment_uses_polygon_not_ellipse(evaluate):
    def contains(lon, lat):
        corridor = Corridor(*map(F.lit, (1.0, 10.0, 3.0, 10.0)))
        return corridor.contains(corridor.frame(), lon, lat)

    vertex = (4.0, 10.0)
    beyond_vertex = (4.000001, 10.0)
    inside_ellipse_only = (0.01, 10.0)
    origin = (1.0, 10.0)
    assert evaluate(
        contains, [vertex, beyond_vertex, inside_ellipse_only, origin], "DOUBLE"
    ) == [True, False, False, True]


def test_travel_seconds_truncates_twice_in_double_precision(evaluate):
    assert evaluate(
        lambda metres: travel.travel_seconds(metres, 30),
        [125.0, 125.9, 126.0, 8.0],
        "DOUBLE",
    ) == [14, 14, 15, 0]


def test_walking_takes_exactly_nine_seconds_per_ten_metres(spark):
    """Isochrones rely on this ratio to convert in-vehicle time to distance."""
    assert (
        spark.range(5_000_000)
        .where(travel.walk_seconds("id") != F.expr("9 * id DIV 10"))
        .isEmpty()
    )


def test_ratios_round_half_up_and_return_null_for_zero_divisors(evaluate):
    assert evaluate(
        travel.transit_car_ratio, [(201, 500), (364, 577), (5, 300)], "BIGINT"
    ) == [1.01, 1.31, None]
    assert evaluate(travel.stops_density, [(3, 3335), (0, 0)], "BIGINT") == [0.9, None]


def test_path_functions(evaluate):
    assert evaluate(paths.folder_of, ["a/é/c.txt", "c.txt"]) == ["a/é", ""]
    assert evaluate(paths.folders_above, ["a/b/c", "c"]) == [["a", "a/b"], []]
    assert evaluate(paths.confine, ["/../a/./b//..c"]) == ["a/b/..c"]
    assert evaluate(paths.with_csv_ending, ["a.txt.txt", "a.TXT", "a.txt\n"]) == [
        "a.txt.csv",
        "a.TXT",
        "a.txt\n",
    ]
    assert evaluate(paths.url_path, ["https://h/a%20b/é c;v?q=/x#y", "https://h"]) == [
        "/a%20b/é c;v",
        "",
    ]
