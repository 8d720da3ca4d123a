import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from fnmatch import fnmatch
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hopline import queries, settings, storage
from hopline.plans.scratch import scratch_scope
from hopline.session import build_session
from hopline.sources.outputs import OutputFolder
from tests.support import made_up
from tests.support.compare import collect_rows
from tests.support.dataset import Dataset
from tests.support.plans import checking_plans, scalable

# Query test cases: a dataset fixture and config overrides. The limits are low enough for small datasets
# to exercise the code paths for large tables.
CASES = {
    "sample": ("sample_data", {}),
    "odd": ("odd_data", {}),
    "ranged": ("odd_data", {settings.WINDOW_ROWS: 6, settings.COLLECTED_ROWS: 6}),
    "salted": ("odd_data", {settings.BROADCAST_CELLS: 1, settings.JOIN_KEY_ROWS: 2}),
    "patched": ("odd_data", {settings.TILE_SIZE: 10}),
    "tiled": ("odd_data", {settings.GRAPH_SIZE: 70, settings.TILE_SIZE: 70}),
    "stacked": ("odd_data", {settings.CORRIDOR_TESTS: 1}),
    "joined": ("odd_data", {settings.BATCH_ROWS: 1}),
}

# The sample case runs with whole-stage codegen and automatic broadcast joins, like production jobs.
PRODUCTION_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.autoBroadcastJoinThreshold": "10m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "hopline-tests",
        # Retry each failed task once to mimic a cluster.
        "local[*,2]",
        {
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            # A small page size and short execution history let concurrent queries fit in the default heap.
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            # Use the same query plans as for large tables. On tiny tables, broadcasts and codegen only add overhead.
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.codegen.wholeStage": "false",
            # A fractional-hour UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Dataset:
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_data() -> Dataset:
    """Return a dataset large enough to evaluate estimates and models."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("odd"), made_up.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def case(request) -> str:
    return request.param


@pytest.fixture
def data(request, case) -> Dataset:
    return request.getfixturevalue(CASES[case][0])


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the queries needed by the module's selected tests concurrently, since small queries mostly wait."""

    def run_query(name: str, case: str, dataset: Dataset) -> list[dict]:
        session = spark.newSession()
        limits = {limit.key: value for limit, value in CASES[case][1].items()}
        for key, value in (PRODUCTION_CONF if case == "sample" else limits).items():
            session.conf.set(key, value)
        with scratch_scope(session):
            return collect_rows(
                scalable(queries.discover_queries()[name](session, dataset.path))
            )

    query_tests = (
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    query_cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in query_tests
    )
    with checking_plans(), ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(run_query, *key, request.getfixturevalue(CASES[key[1]][0]))
            for key in query_cases
        }


@pytest.fixture
def result(results, name, case) -> list[dict]:
    """Return the rows of query ``name`` for one of the ``CASES``."""
    return results[name, case].result()


@pytest.fixture
def set_limit(spark):
    """Override size limits for one test so that small inputs exercise the code paths for large tables."""
    overridden_keys = []

    def override_limit(limit: settings.ConfigLimit, value: int) -> None:
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, value)

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_at(monkeypatch):
    """Inject and expect a job failure between the write and the commit of the output with a given path suffix."""

    @contextmanager
    def inject_failure(path_suffix: str):
        original_write = OutputFolder.write
        original_write_text = storage.write_text

        def failing_write(folder, name, *args, **kwargs):
            write_result = original_write(folder, name, *args, **kwargs)
            path = folder.path(name)
            if fnmatch(path, f"*{path_suffix}"):
                Path(path, "_SUCCESS").unlink()
                raise SimulatedJobFailure(f"stopped at {path}")
            return write_result

        def failing_write_text(spark, path, text):
            if fnmatch(path, f"*{path_suffix}"):
                raise SimulatedJobFailure(f"stopped at {path}")
            original_write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped at"
        ):
            patch.setattr(OutputFolder, "write", failing_write)
            patch.setattr(storage, "write_text", failing_write_text)
            yield

    return inject_failure
