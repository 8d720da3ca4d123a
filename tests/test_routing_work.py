"""Test routing cost by counting labels, iterations, cell tests and scans on synthetic networks."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from hopline import settings
from hopline.operators import corridors
from hopline.operators.requests import valid_requests
from hopline.operators.routing.batched import filter_rides_within_batch
from hopline.operators.routing.labels import BatchLabelSolver
from hopline.operators.routing.network import Network
from hopline.operators.routing.planner import Planner
from hopline.operators.streets.graph import StreetGraph
from hopline.plans import fixpoint, scratch
from hopline.queries.streets import walk_car_baselines
from hopline.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.dataset import Dataset
from tests.support.made_up import make_timestamp
from tests.support.plans import get_physical_plan


def make_planner(
    spark, data: Dataset, stop_limit: int = corridors.MAX_CORRIDOR_STOPS
) -> Planner:
    tables = Tables(spark, data.path)
    return Planner(
        Network.scheduled(tables),
        valid_requests(tables.travel_requests, tables.street_nodes),
        stop_limit,
    )


@pytest.fixture
def passes(monkeypatch) -> list[dict]:
    """Record the ``n_rows`` and ``n_pending`` metrics of each fixpoint iteration."""
    original_measure, metrics = fixpoint.measure, []

    def spy_on_measure(*args, **aggregates):
        result = original_measure(*args, **aggregates)
        metrics.append(result[1])
        return result

    monkeypatch.setattr(fixpoint, "measure", spy_on_measure)
    return metrics


@pytest.fixture(scope="module")
def long_line(spark, tmp_path_factory) -> Planner:
    """Return a planner for a 60-stop trip and a request from the first stop to the 41st, whose corridor covers all 60."""
    latitudes = [43 + stop / 200 for stop in range(60)]
    tables = {
        "street_nodes": [(1, stop, 5.0, lat) for stop, lat in enumerate(latitudes)],
        "street_edges": [(1, stop, stop + 1, 0, 556.0) for stop in range(59)],
        "stops": [
            ("f", str(stop), None, "5", str(lat)) for stop, lat in enumerate(latitudes)
        ],
        "trips": [("f", "T", "R", "0", "3")],
        "stop_times": [
            ("f", "T", f"08:{stop:02d}:00", None, str(stop), stop) for stop in range(60)
        ],
        "travel_requests": [
            (1, 1, 5.0, latitudes[0], 5.0, latitudes[40], "08:00:00", make_timestamp(0))
        ],
    }
    return make_planner(spark, Dataset.write(tmp_path_factory.mktemp("line"), tables))


def test_long_line_converges_in_few_iterations(long_line, set_limit, passes):
    arrivals, (plan,) = collect_rows(long_line.earliest_arrivals()), collect_rows(
        long_line.plans()
    )
    assert len(plan["steps"]) == 41 and not passes
    set_limit(settings.BATCH_ROWS, 1)
    assert_same_rows(long_line.earliest_arrivals(), arrivals)
    assert len(passes) == 4
    assert_same_rows(long_line.plans(), [plan])
    assert len(passes) == 4 + 6
    # The third iteration expands walks from every stop, but a journey search prunes those past its best arrival.
    assert passes[4 + 2]["n_pending"] < 0.6 * passes[2]["n_pending"]


def test_batch_prunes_labels_later_than_best_arrival(long_line):
    (part,) = long_line._search(
        long_line._requests.withColumn("variant", F.lit(0)), long_line._corridors
    )._parts
    solver = BatchLabelSolver(
        filter_rides_within_batch(part._batches.toArrow()), part._walks.toArrow()
    )
    solver.arrivals()
    n_without_pruning = solver.n_expanded
    assert solver.journeys()["arrival_s"].to_pylist() == [8 * 3600 + 40 * 60]
    assert solver.n_expanded < n_without_pruning


def test_wide_corridor_cell_tests_scale_with_perimeter(spark, set_limit, passes):
    endpoint_schema = (
        "origin_lon DOUBLE, origin_lat DOUBLE, dest_lon DOUBLE, dest_lat DOUBLE"
    )
    requests = spark.createDataFrame(
        [(1, 1, 3.1, 44.3, 6.9, 45.9)],
        f"request_id BIGINT, place_id BIGINT, {endpoint_schema}",
    )
    stop_counts, n_expanded = [], []
    for grid_size in (100, 400):
        grid_exprs = (
            f"id % {grid_size} * 10D / {grid_size} AS lon",
            f"id DIV {grid_size} * 10D / {grid_size} + 40 AS lat",
        )
        stops = spark.range(grid_size**2).selectExpr(*grid_exprs)
        count_stops = partial(corridors.count_corridor_stops, requests, stops)
        set_limit(settings.CORRIDOR_TESTS, grid_size**2)
        stop_counts += collect_sorted_tuples(count_stops(), "n_stops")[0]
        set_limit(settings.CORRIDOR_TESTS, 1)
        assert collect_sorted_tuples(count_stops(), "n_stops") == [(stop_counts[-1],)]
        n_expanded.append(sum(metrics["n_pending"] for metrics in passes))
        passes.clear()
    assert (
        stop_counts[1] > 15 * stop_counts[0]
        and n_expanded[1] < 5 * n_expanded[0]
        and n_expanded[1] < stop_counts[1] / 30
    )


@pytest.mark.parametrize("limit", [499, 500])
def test_pyramid_threshold_counts_only_stops_near_corridor(
    spark, set_limit, passes, limit
):
    # Fifty towns a degree apart, each with one corridor and ten stops along it.
    endpoint_exprs = (
        "double(id) AS origin_lon",
        "45D AS origin_lat",
        "id + 0.01D AS dest_lon",
        "45D AS dest_lat",
    )
    requests = spark.range(50).selectExpr(
        "id AS request_id", "id AS place_id", *endpoint_exprs
    )
    stops = spark.range(500).selectExpr(
        "id DIV 10 + id % 10 / 1000 AS lon", "45D AS lat"
    )
    set_limit(settings.CORRIDOR_TESTS, limit)
    assert (
        collect_sorted_tuples(
            corridors.count_corridor_stops(requests, stops), "n_stops"
        )
        == [(10,)] * 50
    )
    assert bool(passes) == (limit < 500)


def test_wave_reads_only_its_own_partitions(spark, odd_data, monkeypatch):
    planner = make_planner(spark, odd_data)
    expected = collect_rows(planner.plans())
    get_wave_planner = planner.in_waves(F.pmod("place_id", 2))
    even_rows = collect_rows(get_wave_planner(0).plans())
    wave_tables, physical_plans = set(), []
    original_write = scratch._write

    def spy_on_write(df, *args):
        physical_plans.append(get_physical_plan(df))
        table = original_write(df, *args)
        wave_tables.update(re.findall(r"table-\w+", get_physical_plan(table)))
        return table

    monkeypatch.setattr(scratch, "_write", spy_on_write)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    odd_df = get_wave_planner(1).plans()
    scans = [
        line
        for plan in (*physical_plans, get_physical_plan(odd_df))
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    shared_scans = [
        scan for scan in scans if re.search(r"table-\w+", scan)[0] not in wave_tables
    ]
    assert len(shared_scans) >= 5 and all(
        re.search(r"PartitionFilters: \[.*\(wave#\w+ = 1\)\]", scan)
        for scan in shared_scans
    )
    assert_same_rows(even_rows + collect_rows(odd_df), expected)


@pytest.mark.parametrize("tiled", [False, True])
def test_direct_walks_are_batched_even_for_oversized_corridors(
    spark, odd_data, set_limit, monkeypatch, tiled
):
    columns = ("request_id", "street_m", "walk_s", "time_car")
    expected = collect_sorted_tuples(walk_car_baselines(spark, odd_data.path), *columns)
    if tiled:
        set_limit(settings.GRAPH_SIZE, 70)
        set_limit(settings.TILE_SIZE, 70)
    original_between = StreetGraph.between
    unbatched_ids = set()

    def spy_on_between(streets, pairs):
        unbatched_ids.update(row["scope_id"] for row in collect_rows(pairs))
        return original_between(streets, pairs)

    monkeypatch.setattr(StreetGraph, "between", spy_on_between)
    plans = collect_rows(make_planner(spark, odd_data, stop_limit=4).plans())
    oversized_ids = {row["request_id"] for row in plans if row["too_many"]}
    assert collect_sorted_tuples(plans, *columns) == expected and 0 < len(
        oversized_ids
    ) < len(plans)
    assert unbatched_ids <= oversized_ids and bool(unbatched_ids) == tiled
