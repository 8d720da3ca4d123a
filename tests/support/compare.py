"""Helpers for comparing tables as multisets of rows, ignoring row order."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from operator import itemgetter

from pyspark.sql import DataFrame


def collect_rows(data: DataFrame | Iterable[dict]) -> list[dict]:
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def collect_sorted_tuples(
    data: DataFrame | Iterable[dict], *columns: str
) -> list[tuple]:
    """Return the rows as a sorted list of tuples, optionally projected to ``columns``."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in collect_rows(data)),
        key=_sort_key,
    )


def group_by_key(rows: DataFrame | Iterable[dict], *key_columns: str) -> dict:
    groups = defaultdict(list)
    for row in collect_rows(rows):
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def index_by_key(rows: DataFrame | Iterable[dict], *key_columns: str) -> dict:
    """Map each key to its row, asserting that the keys are unique."""
    groups = group_by_key(rows, *key_columns)
    assert all(len(group) == 1 for group in groups.values())
    return {key: group[0] for key, group in groups.items()}


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats to about eight digits."""
    actual, expected = (
        sorted(collect_rows(data), key=_sort_key) for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, dict):
        return (1, [_sort_key(item) for item in value.values()])
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and all(
            map(_is_close, got.values(), wanted.values())
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and (type(got) is type(wanted) or isinstance(got, datetime))
