"""Test that trips and other large tables are never collected on the driver for broadcast, regardless of file size."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from hopline import queries, settings
from hopline.operators.stops import get_served_stops
from hopline.plans.balance import with_group_aggregates
from hopline.plans.scratch import scratch_scope
from hopline.sources.tables import SCHEMAS
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import checking_plans, get_physical_plan, scalable

QUERIES = [
    "approx_headway_quantiles",
    "corridor_isolated_stops",
    "corridor_stops",
    "daily_service_report",
    "feed_quality_report",
    "first_passage",
    "stream_route_requests",
    "transit_isochrones",
    "propose_new_stops",
    "snap_place_stops",
    "stop_closure_impact",
    "stop_timetable_pages",
    "stop_timetables",
    "stop_transfer_matrix",
    "stop_travel_time_matrix",
    "stops_per_area",
    "hops_in_scope",
    "learn_vehicle_type",
    "load_stop_store",
    "merged_stop_timetables",
    "next_passage_lookup",
    "next_vehicle_hops",
    "access_egress_legs",
    "accessibility_study",
]

LARGE_TABLE_QUERIES = [
    "snap_place_stops",
    "stop_timetables",
    "stop_timetable_pages",
    "load_stop_store",
    "hops_in_scope",
    "stop_transfer_matrix",
    "propose_new_stops",
    "stop_closure_impact",
    "access_egress_legs",
    "stream_route_requests",
    "transit_isochrones",
    "stop_travel_time_matrix",
    "accessibility_study",
    "next_vehicle_hops",
]

assert_no_trip_broadcast = partial(
    scalable, unwanted=r"BroadcastHashJoin \[[^\]]*trip_id"
)

# Broadcasts are still allowed for tables with one row per place and for sets of grid cells with a known row count.
_LOW_CARDINALITY_KEY_PATTERN = r"(?:place_id#\w+(?:, (?:0|tile#\w+))?|_cell#\w+)"
assert_no_large_broadcasts = partial(
    scalable, unwanted=rf"BroadcastHashJoin \[(?!{_LOW_CARDINALITY_KEY_PATTERN}\]).*"
)


@pytest.fixture(scope="module")
def planned(spark, odd_data) -> dict[str, Future]:
    def check_query_plan(name: str):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
        session.conf.set(settings.BROADCAST_KEY_BYTES.key, 1)
        with scratch_scope(session):
            return assert_no_trip_broadcast(
                queries.discover_queries()[name](session, odd_data.path)
            )

    with checking_plans(assert_no_trip_broadcast), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query_plan, name) for name in QUERIES}


@pytest.mark.parametrize("name", QUERIES)
def test_trips_are_not_broadcast(planned, name):
    assert planned[name].exception() is None


@pytest.fixture(scope="module")
def planned_as_large(spark, odd_data) -> dict[str, Future]:
    """Check query plans for tables above the broadcast row limit but below Spark's auto-broadcast size threshold."""

    def check_query_plan(name: str):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
        for limit in (settings.BROADCAST_KEY_BYTES, settings.BROADCAST_ROWS):
            session.conf.set(limit.key, 1)
        with scratch_scope(session):
            return assert_no_large_broadcasts(
                queries.discover_queries()[name](session, odd_data.path)
            )

    with checking_plans(assert_no_large_broadcasts), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_query_plan, name) for name in LARGE_TABLE_QUERIES
        }


@pytest.mark.parametrize("name", LARGE_TABLE_QUERIES)
def test_small_files_above_row_limit_are_not_broadcast(planned_as_large, name):
    planned_as_large[name].result()


def test_many_corridors_use_shuffle_join_with_stop_pyramid(spark, odd_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    for limit in (
        settings.BROADCAST_KEY_BYTES,
        settings.BROADCAST_ROWS,
        settings.CORRIDOR_TESTS,
    ):
        session.conf.set(limit.key, 1)
    with scratch_scope(session), checking_plans(assert_no_large_broadcasts):
        assert_no_large_broadcasts(
            queries.discover_queries()["stops_per_area"](session, odd_data.path)
        )


def test_group_aggregate_join_does_not_broadcast_narrow_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    df = session.range(10_000).selectExpr("id % 2 AS place_id", "id")
    with scratch_scope(session):
        result_df = with_group_aggregates(
            df, ["place_id"], df, n_rows=F.count("*"), last=F.max("id")
        )
        assert "BuildLeft" not in get_physical_plan(result_df)
        assert collect_sorted_tuples(result_df) == sorted(
            (n % 2, n, 5000, 9998 + n % 2) for n in range(10_000)
        )


@pytest.mark.parametrize("limit", [1, 1000])
def test_unknown_trips_are_broadcast_only_within_size_limit(spark, set_limit, limit):
    set_limit(settings.BROADCAST_KEY_BYTES, limit)
    stops_df = spark.createDataFrame(
        [(feed_id, "stop", None, "1", "1") for feed_id in "ab"], SCHEMAS["stops"]
    )
    trips_df = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("a", None)], "feed_id STRING, trip_id STRING"
    )
    stop_times = [
        ("a", "1", "stop"),
        ("a", "1", "stop"),
        ("a", "2", "stop"),
        ("a", None, "stop"),
        ("b", "1", "stop"),
    ]
    served_df = get_served_stops(
        stops_df,
        trips_df,
        spark.createDataFrame(stop_times, ["feed_id", "trip_id", "stop_id"]),
    )
    assert ("BroadcastHashJoin" in get_physical_plan(served_df)) == (limit > 1)
    assert collect_sorted_tuples(served_df, "feed_id", "n_calls") == [("a", 2)]


def test_crawl_urls_and_folders_are_not_broadcast(spark, odd_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    for limit in (settings.BROADCAST_ROWS, settings.LISTED_FILES):
        session.conf.set(limit.key, 1)
    # Allow broadcasting just the selected download IDs, which avoids shuffling the archives.
    check_plan = partial(
        scalable, unwanted=r"BroadcastHashJoin (?!\[download_id#\w+\], \S+ LeftSemi).*"
    )
    with scratch_scope(session), checking_plans(check_plan):
        check_plan(
            queries.discover_queries()["archives_to_stop_documents"](
                session, odd_data.path
            )
        )
