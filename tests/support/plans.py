"""Looking at physical plans for steps that cannot scale."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

# Joins without keys, row-at-a-time Python, and windows over a whole table.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def scalable(rows: DataFrame, unwanted: str = UNSCALABLE_PLAN_PATTERN) -> DataFrame:
    assert re.findall(unwanted, get_physical_plan(rows)) == []
    return rows


@contextmanager
def checking_plans(
    check: Callable[[DataFrame], DataFrame] = scalable,
) -> Iterator[None]:
    """Check the plan of every table that is written inside the block."""
    start_writer = DataFrameWriter.__init__
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, rows: start_writer(writer, check(rows)),
        )
        yield
