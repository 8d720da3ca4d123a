"""Tests for the data that large jobs shuffle, sort and send to the driver."""

import re

import pyarrow.parquet as pq
import pytest

from hopline import queries, settings
from hopline.jobs import exports
from hopline.operators import service, snapping
from hopline.plans.scratch import materialize, scratch_scope
from hopline.sources.tables import Tables
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.plans import checking_plans, get_physical_plan


def get_physical_plans(spark, query_name: str, data) -> str:
    """Return the concatenated physical plans of a query's result and every table it writes."""
    plans = []

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    with scratch_scope(spark), checking_plans(record_plan):
        record_plan(queries.discover_queries()[query_name](spark, data.path))
    return "\n".join(plans)


def test_individual_connections_are_not_shuffled_by_stop(spark, odd_data):
    with scratch_scope(spark):
        plan = get_physical_plan(
            queries.discover_queries()["bus_trip_filter"](spark, odd_data.path)
        )
    assert (
        re.search(r"hashpartitioning\(feed_id#\d+, from_stop", plan)
        and "arrival_time" not in plan
    )


def test_trips_with_identical_hops_preserve_their_travel_times(spark):
    # Stops are 0.001 degrees apart along the equator. Stop 300 has no coordinates, so its two hops are dropped.
    stops = [("feed", str(n), n / 1000, 0.0) for n in range(601) if n != 300]
    connections = [
        (
            "feed",
            trip_id,
            n + 1,
            str(n),
            str(n + 1),
            0,
            9999 if n in (299, 300) else hop_s,
        )
        for trip_id, hop_s in (("fast", 10), ("slow", 40))
        for n in range(600)
    ]
    columns = [
        "feed_id",
        "trip_id",
        "call_no",
        "from_stop",
        "to_stop",
        "depart_s",
        "arrive_s",
    ]
    stops_df = spark.createDataFrame(stops, ["feed_id", "stop_id", "lon", "lat"])
    spacing_by_trip = index_by_key(
        service.compute_trip_spacing(
            spark.createDataFrame(connections, columns), stops_df
        ),
        "trip_id",
    )
    for trip_id, hop_s in (("fast", 10), ("slow", 40)):
        actual = [
            spacing_by_trip[trip_id][metric]
            for metric in ("n_hops", "mean_hop_m", "max_hop_m", "speed_kmh")
        ]
        assert actual == pytest.approx(
            [598, 111.194927, 111.194927, 3.6 * 111.194927 / hop_s]
        )


def test_hourly_edges_share_one_shuffle_for_aggregation_and_file_layout(
    spark, odd_data
):
    shuffles = re.findall(
        r"Exchange .*", get_physical_plans(spark, "hourly_transit_graph", odd_data)
    )
    assert len([shuffle for shuffle in shuffles if "trip_id" not in shuffle]) == 1


@pytest.mark.parametrize(
    "name",
    [
        "read_feed_tables",
        "archives_to_stop_documents",
        "build_stop_documents",
        "read_documents",
    ],
)
def test_feed_files_are_listed_on_driver_only_for_text_scans(spark, odd_data, name):
    plans = get_physical_plans(spark, name, odd_data)
    assert "FileScan text" in plans and "FileScan binaryFile" not in plans


@pytest.mark.parametrize(
    "name", ["archives_to_stop_documents", "build_stop_documents", "read_documents"]
)
def test_many_small_files_are_not_listed_on_driver(spark, odd_data, set_limit, name):
    set_limit(settings.LISTED_FILES, 1)
    assert not re.findall(
        r"FileScan (?:text|binaryFile)|BroadcastHashJoin \[file",
        get_physical_plans(spark, name, odd_data),
    )


def test_travel_times_above_partition_limit_use_unpartitioned_files_sorted_by_place(
    spark, odd_data, tmp_path, set_limit
):
    tables = Tables(spark, odd_data.path)
    expected = collect_rows(exports.export_travel_times(tables, tmp_path / "few"))
    assert (
        len(list(tmp_path.glob("few/travel_times/place_id=*")))
        == len({row["place_id"] for row in expected})
        > 1
    )

    set_limit(settings.PLACE_FOLDERS, 1)
    assert_same_rows(exports.export_travel_times(tables, tmp_path / "many"), expected)
    place_ids_per_file = [
        pq.read_table(file)["place_id"].to_pylist()
        for file in tmp_path.glob("many/travel_times/*.parquet")
    ]
    assert sum(map(len, place_ids_per_file)) == len(expected) and all(
        ids == sorted(ids) for ids in place_ids_per_file
    )


def test_nearest_node_search_uses_shuffle_join_above_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    session.conf.set(settings.BROADCAST_ROWS.key, 1)
    nodes_df = session.range(20).selectExpr(
        "id % 2 AS place_id", "id AS node_id", "id / 100 AS lon", "0D AS lat"
    )
    with scratch_scope(session):
        snapped_df = snapping.find_nearest_nodes(
            materialize(nodes_df.drop("node_id")), nodes_df
        )
        assert "Broadcast" not in get_physical_plan(snapped_df)
        assert collect_sorted_tuples(snapped_df, "node_id", "lon") == [
            (n, n / 100) for n in range(20)
        ]
