"""Partitioning and join helpers for compute-heavy stages and skewed keys."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from hopline import settings
from hopline.plans.scratch import materialize, measure, written_rows
from hopline.plans.unions import union
from hopline.session import is_local

# Expected number of sampled rows for a group whose size is exactly at the limit.
_SAMPLES_PER_GROUP = 400

# Per-row overhead in a join's hash table. Excludes string data, which is stored in both the key and the value.
_HASHED_ROW_BYTES = 100

_max_group_size_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], int]] = (
    WeakKeyDictionary()
)


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, whose cost AQE cannot infer from its data size."""
    key = "spark.sql.shuffle.partitions"
    # Spark's default of 200 suits a cluster that may still scale up, but is far too high for local mode.
    configured = spark.conf.get(key, None) if is_local(spark) else spark.conf.get(key)
    return max(spark.sparkContext.defaultParallelism, int(configured or 0))


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into a fixed number of partitions that AQE will not coalesce."""
    # Repartitioning on the keys directly would be optimized away after an aggregation on the same keys.
    return df.repartition(get_partition_count(df.sparkSession), F.xxhash64(*keys))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Like ``repartition_by_keys``, but return grouped data for a function that processes whole groups."""
    return df.repartition(get_partition_count(df.sparkSession), *keys).groupBy(*keys)


def repartition_if_narrow(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` only if it has fewer input files than the cluster's default parallelism."""
    if len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return repartition_by_keys(df, *keys)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which sorts neither side. ``df`` must have few rows per key.

    Spark chooses what to broadcast by file size, and 10 MB of Parquet can hold ten million trips.
    """
    return df.hint("shuffle_hash")


def hint_join_by_size(df: DataFrame, *size_refs: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, unless ``df`` is known to be small.

    Size is the written row count of ``size_refs``, or of ``df`` if none are given. File size is misleading: ids and
    repeated values take tens of times more space in the hash table that the driver builds for a broadcast.
    """
    is_small = max(map(written_rows, size_refs or [df])) <= settings.BROADCAST_ROWS.of(
        df.sparkSession
    )
    return df if is_small else df.hint("merge")


def find_unmatched_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null string ``keys`` of ``df`` missing from ``reference_df``, to join back to ``df``.

    The result is measured eagerly. If it is small, it gets a broadcast hint so that ``df`` needs no shuffle.
    """
    keys = list(keys)
    source_keys, reference_keys = (
        table.select(keys).dropna().distinct() for table in (df, reference_df)
    )
    # An anti join would be pushed below the aggregation and shuffle every row.
    joined = source_keys.join(
        hint_shuffle_hash(reference_keys.withColumn("_is_listed", F.lit(True))),
        keys,
        "left",
    )
    size_bytes = F.sum(_HASHED_ROW_BYTES + 2 * sum(F.octet_length(key) for key in keys))
    unmatched, metrics = measure(
        joined.where("_is_listed IS NULL").select(keys), n_bytes=size_bytes
    )
    is_small = (metrics["n_bytes"] or 0) <= settings.BROADCAST_KEY_BYTES.of(
        df.sparkSession
    )
    return F.broadcast(unmatched) if is_small else hint_shuffle_hash(unmatched)


def record_max_group_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Record for ``find_skewed_keys`` that this DataFrame instance has at most ``n_rows`` rows per key."""
    _max_group_size_cache.setdefault(df, {})[tuple(keys)] = n_rows
    return df


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: settings.ConfigLimit, exact: bool = True
) -> DataFrame | None:
    """Return the keys with more than ``limit`` rows, or None in the usual case that there are none.

    Pass ``exact=False`` if groups near the limit may be classified either way. Only a small sample is then counted,
    which nearly eliminates the shuffle and still finds every group that is well above the limit.
    """
    threshold = limit.of(df.sparkSession)
    if (
        _max_group_size_cache.get(df, {}).get(tuple(keys), written_rows(df))
        <= threshold
    ):
        return None
    if not exact and threshold > _SAMPLES_PER_GROUP:
        df = df.select(*keys).sample(_SAMPLES_PER_GROUP / threshold, seed=0)
        threshold = _SAMPLES_PER_GROUP
    skewed_keys = (
        df.groupBy(*keys).count().where(f"count > {threshold}").drop("count").dropna()
    )
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, using a window instead of a join if ``sized_by`` is known to be small."""
    if written_rows(sized_by) <= settings.WINDOW_ROWS.of(df.sparkSession):
        partitioned = df.repartition(get_partition_count(df.sparkSession), *keys)
        return partitioned.withColumns(
            {
                name: agg.over(Window.partitionBy(*keys))
                for name, agg in aggregates.items()
            }
        )
    # Unless the aggregates are materialized, Spark estimates one per input row and would broadcast the narrower side.
    aggregated = materialize(
        df.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return df.join(hint_join_by_size(aggregated), list(keys))


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, limiting each task to ``settings.JOIN_KEY_ROWS`` rows per key and side.

    AQE splits partitions with a large input, but here a modest input can produce a huge output.
    Each side of a hot key is therefore salted into buckets, and each bucket joins every bucket of the other side.
    """
    keys, limit = list(keys), settings.JOIN_KEY_ROWS.of(left.sparkSession)
    hot_keys = materialize(
        union(
            left.selectExpr(*keys, "true AS is_left"),
            right.selectExpr(*keys, "false AS is_left"),
        )
        .groupBy(keys)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {limit}) AS _left"),
            F.expr(f"ceil(count_if(NOT is_left) / {limit}) AS _right"),
        )
        .where("_left * _right > 1")
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_bucket_counts = df.join(hot_keys, keys, "left").fillna(
            1, [salt_col, other_salt_col]
        )
        salted = with_bucket_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
        )
        return salted.withColumn(
            other_salt_col, F.expr(f"explode(sequence(0L, {other_salt_col} - 1))")
        )

    # Size estimates ignore exploded rows, so force a sort-merge join to keep either side from being broadcast.
    left = add_salt(left, "_left", "_right")
    right = add_salt(right, "_right", "_left").hint("merge")
    return left.join(right, [*keys, "_left", "_right"]).drop("_left", "_right")
