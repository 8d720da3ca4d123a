"""Join and row-numbering helpers that stay parallel under heavy key skew."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.documents import unique_column_name
from hopline.llm.expressions import constant_array
from hopline.plans.balance import get_partition_count
from hopline.plans.scratch import measure
from hopline.settings import ConfigLimit

# Maximum keys that ``skew_aware_left_join`` broadcasts. Any other key has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = ConfigLimit("spark.hopline.llm.maxBusyKeys", 10_000)

_SLICES_PER_TASK = 8


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, weight_col: str, spread_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one fixed-width row per BIGINT ``join_key``.

    The lookup table's ``weight_col`` gives each key's frequency in ``df``. Hot keys, those above a fixed fraction of
    the total weight, number fewer than ``MAX_HOT_KEYS`` and are resolved with a broadcast join. Their rows are then
    salted with the ``spread_by`` column to avoid skew in the shuffle join that resolves the remaining keys.
    """
    lookup_df, metrics = measure(
        lookup_df, total=F.sum(weight_col), least=F.min(weight_col)
    )
    value_cols = [column for column in lookup_df.columns if column != join_key]
    hot_key_threshold = (metrics["total"] or 0) / MAX_HOT_KEYS.of(df.sparkSession)
    if metrics["least"] is None or metrics["least"] > hot_key_threshold:
        return df.join(F.broadcast(lookup_df), join_key, "left").select(
            *df.columns, *value_cols
        )

    hot_keys_df = lookup_df.where(F.col(weight_col) > hot_key_threshold).select(
        join_key, F.struct(*value_cols).alias("_busy")
    )
    salted_key = F.when(F.col("_busy").isNull(), F.col(join_key)).otherwise(
        F.xxhash64(join_key, spread_by)
    )
    return (
        df.join(F.broadcast(hot_keys_df), join_key, "left")
        .withColumn("_probe", salted_key)
        .join(
            lookup_df.select(
                F.col(join_key).alias("_probe"), F.struct(*value_cols).alias("_other")
            ),
            "_probe",
            "left",
        )
        .withColumn("_found", F.coalesce("_busy", "_other"))
        .select(*df.columns, "_found.*")
    )


def count_rows_by_group(df: DataFrame, group_col: str) -> dict[int, int]:
    """Collect the row count per value of ``group_col``, which the caller must limit to a small integer range."""
    return dict(df.groupBy(group_col).count().collect())


def assign_row_numbers(
    df: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    row_hash: Column,
    output_col: str,
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each group, in an order determined by ``row_hash``.

    Groups are split into slices in proportion to ``group_sizes``. Each slice is numbered independently, then offset
    by the row count of the preceding slices. There are at most ``len(group_sizes)`` slices plus a few per task.
    """
    rows_per_slice = max(
        1,
        sum(group_sizes.values())
        / (_SLICES_PER_TASK * get_partition_count(df.sparkSession)),
    )
    n_slices = constant_array(
        math.ceil(group_sizes.get(group_id, 1) / rows_per_slice)
        for group_id in range(max(group_sizes, default=0) + 1)
    )
    order_col, slice_col, offset_col = (
        unique_column_name(df, column) for column in ("_order", "_slice", "_before")
    )
    slice_id = F.shiftleft(F.col(group_col).cast("long"), 32) + F.pmod(
        order_col, n_slices[F.col(group_col)]
    )
    sliced_df = df.withColumn(order_col, row_hash).withColumn(slice_col, slice_id)

    offset_window = Window.partitionBy(group_col).orderBy(slice_col)
    offsets_df = sliced_df.groupBy(group_col, slice_col).count()
    offsets_df = offsets_df.select(
        slice_col,
        (F.sum("count").over(offset_window) - F.col("count")).alias(offset_col),
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(slice_col).orderBy(order_col)
    )
    numbered_df = sliced_df.join(F.broadcast(offsets_df), slice_col, "left").withColumn(
        output_col, F.col(offset_col) + slice_row_number - 1
    )
    return numbered_df.drop(order_col, slice_col, offset_col)
