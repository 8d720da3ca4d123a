"""Tests for the utilities that handle large and skewed datasets."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hopline import settings
from hopline.operators.snapping import extract_endpoints
from hopline.plans import ordered, scratch
from hopline.plans.balance import find_skewed_keys, salted_join
from hopline.plans.unions import union
from hopline.sources.tables import Tables
from tests.support.compare import collect_sorted_tuples


@pytest.mark.parametrize("window_rows", [10, 1000])
def test_scan_computes_window_functions(spark, set_limit, window_rows):
    set_limit(settings.WINDOW_ROWS, window_rows)
    groups = {
        "busy": [None if n % 7 == 0 or 20 < n < 70 else n for n in range(90)],
        "quiet": [None, 5],
        "lone": [3],
    }
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    actual = ordered.scan(
        spark.createDataFrame(rows * 2, "key STRING, n INT, value BIGINT"),
        ["key"],
        ["n"],
        repeats="drop",
        position=ordered.row_number(),
        total=ordered.running_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        last_known=ordered.lag("value", skip_nulls=True),
        next_known=ordered.lead("value", skip_nulls=True),
    )

    def first_non_null(values):
        return next((value for value in values if value is not None), None)

    expected = []
    for key, values in groups.items():
        totals = accumulate(
            values,
            lambda total, value: value if total is None else total + (value or 0),
        )
        for n, total in enumerate(totals):
            preceding = values[:n][::-1]
            following = values[n + 1 :]
            lag_lead_values = map(
                first_non_null, (preceding[:1], following[:1], preceding, following)
            )
            expected.append((key, n, values[n], n + 1, total, *lag_lead_values))
    assert collect_sorted_tuples(actual) == sorted(expected)


def test_as_of_join_matches_each_distinct_probe_with_same_timestamp(spark):
    probes = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "b"), (1, 5, "b"), (1, 10, "c")],
        "key INT, time_s INT, who STRING",
    )
    events = spark.createDataFrame([(1, 4), (1, 5), (1, 9), (2, 11)], "key INT, at INT")
    matched = ordered.as_of_join_forward(probes, events, ["key"], ["at"])
    assert collect_sorted_tuples(matched.select("who", "next.at")) == [
        ("a", 5),
        ("b", 5),
        ("c", None),
    ]


def test_salted_join_matches_unsalted_join(spark, set_limit):
    set_limit(settings.JOIN_KEY_ROWS, 4)
    left, right = (
        spark.range(30).selectExpr("greatest(id, 20) AS key", f"id AS {name}")
        for name in "ab"
    )
    assert collect_sorted_tuples(
        salted_join(left, right, ["key"])
    ) == collect_sorted_tuples(left.join(right, "key"))


def test_union_of_joined_tables_can_be_aggregated_and_rejoined(spark, odd_data):
    tables = Tables(spark.newSession(), odd_data.path)
    tables.spark.conf.set("spark.sql.unionOutputPartitioning", "true")
    points = union(
        extract_endpoints(tables.travel_requests), tables.street_nodes.drop("node_id")
    )
    points = points.join(tables.study_places, "place_id", "left_semi")
    counts = points.groupBy("place_id").count()
    assert (
        len(points.join(counts, "place_id").collect())
        == sum(count for _, count in collect_sorted_tuples(counts))
        > 0
    )


def files_of(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = files_of(
            scratch.submit_in_background(
                spark, lambda: scratch.materialize(spark.range(3))
            ).result()
        )
        assert scoped_files and all(
            file.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)
            for file in scoped_files
        )
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"


def test_sampling_detects_skewed_keys(spark, set_limit):
    set_limit(settings.WINDOW_ROWS, 20_000)
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 23) AS key")
    assert collect_sorted_tuples(
        find_skewed_keys(df, ["key"], settings.WINDOW_ROWS, exact=False)
    ) == [(-1,)]
