"""Build a Spark session with the library's recommended configuration. Existing sessions are also supported."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Configuration the library's query plans depend on. It is read at execution time, so it must stay set in the session.
REQUIRED_CONF = {
    # Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but may still execute the union as
    # a plain concatenation, which makes a downstream join fail with "Can't zip RDDs".
    "spark.sql.unionOutputPartitioning": "false",
    # Without this, a skewed join is not split if the next aggregate could reuse its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Timetables compress so well that even a few megabytes of Parquet or shuffle data justify several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A journey plan has a few hundred generated classes, and later batches reuse all of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def adopt(spark: SparkSession) -> None:
    """Apply ``REQUIRED_CONF`` to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def defaulting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a performance-only config option, unless the user has already set it."""
    with ExitStack() as stack:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "hopline",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**REQUIRED_CONF, **DEFAULT_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
