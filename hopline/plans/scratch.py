"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage, protects it against executor loss, and gives the optimizer its actual size.
"""

import math
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from functools import cache
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopline import storage
from hopline.session import defaulting, is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ROW_COUNT_COLUMN = "_n_rows"
_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()

Result = TypeVar("Result")


@dataclass
class _ScratchScope:
    folder: storage.OwnedFolder
    background: list[Future] = field(default_factory=list)


_current_scope: ContextVar[_ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hopline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> storage.OwnedFolder:
    """Return a new folder under the current scope, or under the application's scratch folder if there is no scope."""
    scope = _current_scope.get()
    parent = (
        scope.folder.path
        if scope
        else f"{get_shared_folder(spark)}/hopline-{spark.sparkContext.applicationId}"
    )
    return storage.OwnedFolder(spark, parent, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Results must be written elsewhere before the block ends. Tables created outside any scope are kept,
    because lazily evaluated DataFrames may still read them.
    """
    scope = _ScratchScope(create_scratch_folder(spark, "scope"))
    token = _current_scope.set(scope)
    try:
        yield
    finally:
        _current_scope.reset(token)
        wait(scope.background)
        scope.folder.remove()


def submit_in_background(
    spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    """Run a Spark action on a background thread that inherits the caller's job group and scratch scope."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    if scope := _current_scope.get():
        scope.background.append(future)
    return future


def defer_action(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a memoized callable that runs ``action`` on first use, in the scratch scope that is active now."""
    context = copy_context()
    cached_action = cache(action)
    lock = Lock()

    def get_result() -> Result:
        with lock:
            return context.run(cached_action)

    return get_result


def materialize(
    rows: DataFrame, folder: storage.OwnedFolder | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back."""
    return _write(rows, folder, (), {})


def by_wave(rows: DataFrame) -> Callable[[int], DataFrame]:
    """Materialize ``rows`` partitioned by ``wave`` and return a function that reads a single partition."""
    table = _write(rows, None, ["wave"], {})
    return lambda wave: table.where(F.col("wave") == wave).drop("wave")


def written_rows(table: DataFrame) -> float:
    """Return the row count observed when this exact DataFrame was materialized, or infinity for any other DataFrame."""
    return (
        _observations[table].get[_ROW_COUNT_COLUMN]
        if table in _observations
        else math.inf
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return materialize(build(), folder)


def measure(
    rows: DataFrame, folder: storage.OwnedFolder | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect small aggregates as observed metrics in the same job."""
    table = _write(rows, folder, (), aggregates)
    metrics = _observations[table].get
    return table, {name: metrics[name] for name in aggregates}


def _write(
    rows: DataFrame,
    folder: storage.OwnedFolder | None,
    partition_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    spark = rows.sparkSession
    observation = Observation()
    path = (folder or create_scratch_folder(spark, "table")).path
    metric_exprs = (
        expr.alias(name)
        for name, expr in {_ROW_COUNT_COLUMN: F.count("*"), **aggregates}.items()
    )
    # A job materializes a chain of tables, so without cleanup each step's shuffle files accumulate on local disks.
    # Enable cleanup only for this write, since a caller's second action on a DataFrame may reuse its shuffle files.
    with defaulting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.observe(observation, *metric_exprs).write.parquet(
            path, partitionBy=list(partition_by)
        )
    table = spark.read.schema(rows.schema).parquet(storage.literal(path))
    _observations[table] = observation
    return table
