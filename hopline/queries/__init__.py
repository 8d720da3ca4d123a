"""Predefined queries. Each takes ``(spark, data)``, where ``data`` is a directory of input tables.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. To choose the
output path, call the job directly or use the CLI.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopline.queries import (
    geography,
    ingest,
    journeys,
    routing,
    streams,
    streets,
    timetables,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            timetables,
            geography,
            streets,
            routing,
            journeys,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
