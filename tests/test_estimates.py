"""Validate approximate aggregates against exact values, and model predictions against held-out data."""

from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopline.operators import learning
from hopline.plans.scratch import materialize
from hopline.queries import common, journeys, timetables
from hopline.sources.tables import Tables
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    collect_rows,
    collect_sorted_tuples,
)


def assert_quantiles(
    estimates: dict[float, float], values: list[float], relative_error: float
) -> None:
    for q, estimate in estimates.items():
        assert estimate in values
        assert sum(value <= estimate for value in values) >= (q - relative_error) * len(
            values
        )
        assert sum(value < estimate for value in values) <= (q + relative_error) * len(
            values
        )


def test_approx_ratio_quantiles_are_within_tolerance(spark, data):
    zones = index_by_key(data.rows("tag_journey_zones"), "path")
    ratios = {}
    for journey in data.rows("stored_journeys"):
        if (ratio := journey["ratio_car_transport"]) is not None and ratio >= 0:
            ratios.setdefault(zones[journey["path"]]["zone"] or "", []).append(ratio)
    rows = index_by_key(journeys.approx_ratio_quantiles(spark, data.path), "zone")
    assert {zone: row["n_journeys"] for zone, row in rows.items()} == {
        zone: len(values) for zone, values in ratios.items()
    }
    for zone, row in rows.items():
        assert_quantiles(
            {0.1: row["p10"], 0.5: row["p50"], 0.9: row["p90"]}, ratios[zone], 0.01
        )


def test_approx_headway_quantiles_are_within_tolerance(spark, data):
    gaps = group_by_key(
        (row for row in data.rows("headways") if row["gap_s"]), "feed_id"
    )
    rows = index_by_key(
        timetables.approx_headway_quantiles(spark, data.path), "feed_id"
    )
    assert {feed_id: row["n_headways"] for feed_id, row in rows.items()} == {
        feed_id: len(values) for feed_id, values in gaps.items()
    }
    for feed_id, row in rows.items():
        assert_quantiles(
            {0.5: row["p50_s"], 0.9: row["p90_s"], 0.99: row["p99_s"]},
            [gap["gap_s"] for gap in gaps[feed_id]],
            0.005,
        )


@pytest.mark.parametrize("name", ["odd_data", "larger_data"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, name):
    data = request.getfixturevalue(name)
    rows = index_by_key(
        timetables.approx_corpus_distincts(spark, data.path), "is_total", "feed_id"
    )
    groups = {
        (False, feed_id): calls
        for feed_id, calls in group_by_key(data.rows("stop_times"), "feed_id").items()
    }
    groups[True, ""] = data.rows("stop_times")
    assert {key: row["n_rows"] for key, row in rows.items()} == {
        key: len(calls) for key, calls in groups.items()
    }
    keys = {
        "approx_stops": ["stop_id"],
        "approx_trips": ["trip_id"],
        "approx_passages": ["trip_id", "stop_sequence"],
    }
    for group_key, calls in groups.items():
        for metric, columns in keys.items():
            exact_count = sum(
                None not in key for key in group_by_key(calls, "feed_id", *columns)
            )
            assert rows[group_key][metric] == pytest.approx(exact_count, rel=0.03)


def test_route_classifier_is_accurate_without_label_leakage(spark, larger_data):
    routes = collect_rows(timetables.learn_vehicle_type(spark, larger_data.path))
    assert all(
        0 <= route["bus_score"] <= 1
        and route["predicted_bus"] == (route["bus_score"] >= 0.5)
        for route in routes
    )
    by_label = group_by_key(routes, "known_bus")
    assert (
        mean(
            mean(route["predicted_bus"] == label for route in by_label[label])
            for label in (True, False)
        )
        >= 0.8
    )

    feed_id = by_label[False][0]["feed_id"]
    flipped_label = F.when(
        F.col("feed_id") == feed_id, F.expr("IF(route_type = '3', '0', '3')")
    ).otherwise(F.col("route_type"))
    trips = (
        Tables(spark, larger_data.path)
        .trips.withColumn("route_type", flipped_label)
        .repartition(3)
    )
    rescored = group_by_key(
        learning.classify_routes(
            trips, timetables.bus_trip_filter(spark, larger_data.path)
        ),
        "feed_id",
    )
    assert collect_sorted_tuples(
        rescored[feed_id], "route_id", "bus_score"
    ) == collect_sorted_tuples(
        group_by_key(routes, "feed_id")[feed_id], "route_id", "bus_score"
    )


def test_route_classifier_scores_unlabelled_routes(spark, odd_data):
    trips = Tables(spark, odd_data.path).trips
    spacing = materialize(timetables.bus_trip_filter(spark, odd_data.path))
    spacing_by_trip = index_by_key(
        odd_data.rows("bus_trip_filter"), "feed_id", "trip_id"
    )
    expected = []
    for route_key, route_trips in group_by_key(
        odd_data.rows("trips"), "feed_id", "route_id"
    ).items():
        if route_key[1] is not None and any(
            (trip["feed_id"], trip["trip_id"]) in spacing_by_trip
            for trip in route_trips
        ):
            label = min(
                (
                    trip["route_type"]
                    for trip in route_trips
                    if trip["route_type"] is not None
                ),
                default=None,
            )
            expected.append((*route_key, label and label == "3"))
    assert collect_sorted_tuples(
        learning.classify_routes(trips, spacing), "feed_id", "route_id", "known_bus"
    ) == sorted(expected)
    unlabelled = learning.classify_routes(
        trips.withColumn("route_type", F.lit(None).cast("string")), spacing
    )
    assert collect_sorted_tuples(unlabelled, "bus_score") == [(0.5,)] * len(expected)


def test_transit_time_model_beats_median_baseline_on_holdout(spark, larger_data):
    valid_rows = sorted(
        larger_data.rows("sound_journeys"),
        key=lambda journey: (journey["written_at"], journey["path"]),
    )
    training = valid_rows[: -(len(valid_rows) // 5)]
    holdout = valid_rows[-(len(valid_rows) // 5) :]
    rows = collect_rows(journeys.learn_transit_time(spark, larger_data.path))
    assert collect_sorted_tuples(
        rows, "path", "time_transport"
    ) == collect_sorted_tuples(holdout, "path", "time_transport")
    baseline = median(journey["time_transport"] for journey in training)
    model_mae = mean(abs(row["time_transport"] - row["predicted_s"]) for row in rows)
    assert model_mae <= 0.8 * mean(
        abs(row["time_transport"] - baseline) for row in rows
    )


def test_transit_time_predictions_are_finite_on_edge_cases(spark, odd_data):
    rows = collect_rows(journeys.learn_transit_time(spark, odd_data.path))
    assert len(rows) == len(odd_data.rows("sound_journeys")) // 5
    assert all(0 <= row["predicted_s"] < np.inf for row in rows)


def test_stop_service_clusters_are_compact_and_deterministic(spark, larger_data):
    rows = collect_rows(timetables.cluster_stop_service(spark, larger_data.path))
    calls_by_stop = group_by_key(larger_data.rows("timed_calls"), "feed_id", "stop_id")
    assert collect_sorted_tuples(rows, "feed_id", "stop_id", "n_calls") == sorted(
        (*stop_key, len(calls))
        for stop_key, calls in calls_by_stop.items()
        if len(calls) >= 10
    )

    hours = [
        [
            call["arrival_s"] // 3600 % 24
            for call in calls_by_stop[row["feed_id"], row["stop_id"]]
        ]
        for row in rows
    ]
    profiles = np.array(
        [np.bincount(values, minlength=24) / len(values) for values in hours]
    )
    cluster_ids, labels = np.unique(
        [row["group_no"] for row in rows], return_inverse=True
    )
    sq_distances = np.array(
        [
            ((profiles - profiles[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(len(cluster_ids))
        ]
    )
    assigned_sq_distances = sq_distances[labels, np.arange(len(rows))]
    assert set(cluster_ids) <= set(range(6))
    assert [row["sq_distance"] for row in rows] == pytest.approx(assigned_sq_distances)
    assert (assigned_sq_distances <= sq_distances.min(axis=0)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(
        learning.cluster_stop_service(
            common.timed_calls(Tables(spark, larger_data.path)).repartition(5)
        ),
        rows,
    )
