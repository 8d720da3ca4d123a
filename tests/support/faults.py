"""Fault injection that simulates the task failures caused by executor loss."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make every task that reads them fail on its first attempt, after emitting them."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task is lost on purpose.")

    return df.mapInArrow(fail_first_attempt, df.schema)
