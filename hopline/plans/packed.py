"""Helpers for packing bounded-size groups into array columns and reading them in tasks as NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.plans.balance import repartition_and_group
from hopline.plans.unions import union


def pack_rows(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Collect the non-key columns into one array of structs per key. The caller must bound the group size."""
    value_columns = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        F.collect_list(F.struct(*value_columns)).alias(output_col)
    )


def pack_tables(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Pack each table into its own array column, with one shuffle and no join. A key need not occur in every table."""
    struct_dfs = (
        df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))
        for name, df in tables.items()
    )
    grouped = repartition_and_group(union(*struct_dfs, allow_missing=True), *keys)
    return grouped.agg(*(F.collect_list(name).alias(name) for name in tables))


def attach_packed(
    parent_df: DataFrame, child_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Left-join the packed rows of ``child_df`` to ``parent_df``, with an empty array where there is no match."""
    return parent_df.join(
        pack_rows(child_df, keys, output_col), list(keys), "left"
    ).withColumn(output_col, F.coalesce(output_col, F.array()))


def unpack_fields(packed: pa.ListScalar, *names: str) -> list[np.ndarray]:
    """Extract the named fields of one packed array of structs as NumPy arrays."""
    return [packed.values.field(name).to_numpy(zero_copy_only=False) for name in names]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes)])


def to_list_array(sizes: np.ndarray, values) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def gather_runs(
    run_offsets: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the selected runs, returning each element's index into ``run_ids`` and into the flat values."""
    starts = run_offsets[run_ids]
    sizes = run_offsets[run_ids + 1] - starts
    source_idx = np.repeat(np.arange(len(run_ids)), sizes)
    return (
        source_idx,
        np.arange(len(source_idx)) + (starts - np.cumsum(sizes) + sizes)[source_idx],
    )


def trace_parent_paths(
    parent: np.ndarray, end_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow ``parent`` from each end node until it is negative. Return the path lengths and nodes, root first."""
    path_ids = [np.arange(len(end_nodes))]
    nodes = [end_nodes]
    while len(nodes[-1]):
        predecessors = parent[nodes[-1]]
        path_ids.append(path_ids[-1][predecessors >= 0])
        nodes.append(predecessors[predecessors >= 0])
    flat_path_ids = np.concatenate(path_ids[::-1])
    sizes = np.bincount(flat_path_ids, minlength=len(end_nodes))
    return sizes, np.concatenate(nodes[::-1])[np.argsort(flat_path_ids, kind="stable")]
