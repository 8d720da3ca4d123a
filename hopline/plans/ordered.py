"""Window functions that stay parallel on skewed data.

Normal-sized groups use a regular window. A group larger than ``settings.WINDOW_ROWS`` is range-partitioned
by its sort order. Each range is scanned independently and then adjusted using a one-row summary of
each of the other ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from hopline import settings
from hopline.plans.balance import find_skewed_keys, get_partition_count
from hopline.plans.scratch import materialize
from hopline.plans.unions import union


@dataclass(frozen=True)
class _RunningTotal:
    """A running sum of ``column``, or a running row count if ``column`` is None."""

    column: str | None

    def within(self, window: WindowSpec) -> Column:
        if self.column is None:
            return F.row_number().over(window).cast("long")
        return F.sum(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self) -> Column:
        return F.count("*") if self.column is None else F.sum(self.column)

    def across(self, summary_col: str, window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local + carry, local, carry)


class _RunningDistinctCount(_RunningTotal):
    """A running count of distinct rows. Range-partitioned input has already been deduplicated."""

    def within(self, window: WindowSpec) -> Column:
        return F.dense_rank().over(window).cast("long")


@dataclass(frozen=True)
class _LagLead:
    """The value from the previous or next row, optionally skipping nulls."""

    column: str
    ahead: bool
    skip_nulls: bool

    def within(self, window: WindowSpec) -> Column:
        return self.across(self.column, window)

    def summary(self) -> Column:
        row_index = F.expr(
            f"IF({self.column} IS NULL, NULL, _row)" if self.skip_nulls else "_row"
        )
        return (
            F.min_by(self.column, row_index)
            if self.ahead
            else F.max_by(self.column, row_index)
        )

    def across(self, summary_col: str, window: WindowSpec) -> Column:
        function = "lead" if self.ahead else "lag"
        null_treatment = "IGNORE" if self.skip_nulls else "RESPECT"
        return F.expr(f"{function}({summary_col}) {null_treatment} NULLS").over(window)

    def combine(self, local: Column, carry: Column) -> Column:
        if self.skip_nulls:
            return F.coalesce(local, carry)
        return F.when(
            F.expr("_is_last" if self.ahead else "_row = 1"), carry
        ).otherwise(local)


@dataclass(frozen=True)
class _RunningMinMax:
    """The minimum or maximum over the preceding rows, excluding the current row."""

    column: str
    least: bool

    def within(self, window: WindowSpec) -> Column:
        return self.across(self.column, window)

    def summary(self) -> Column:
        return (F.min if self.least else F.max)(self.column)

    def across(self, summary_col: str, window: WindowSpec) -> Column:
        return (F.min if self.least else F.max)(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return (F.least if self.least else F.greatest)(local, carry)


ScanStep = _RunningTotal | _LagLead | _RunningMinMax


def row_number() -> ScanStep:
    """Number the rows in each group, starting at 1."""
    return _RunningTotal(None)


def dense_rank() -> ScanStep:
    """Like ``row_number``, but duplicate rows share a rank. Requires a scan with ``repeats`` other than "keep"."""
    return _RunningDistinctCount(None)


def running_sum(column: str) -> ScanStep:
    """Sum ``column`` up to and including the current row."""
    return _RunningTotal(column)


def lag(column: str, skip_nulls: bool = False) -> ScanStep:
    """Take ``column`` from the previous row or, with ``skip_nulls``, the last non-null value before the current row."""
    return _LagLead(column, False, skip_nulls)


def lead(column: str, skip_nulls: bool = False) -> ScanStep:
    """Take ``column`` from the next row or, with ``skip_nulls``, the first non-null value after the current row."""
    return _LagLead(column, True, skip_nulls)


def max_preceding(column: str) -> ScanStep:
    """Take the maximum of ``column`` over the preceding rows."""
    return _RunningMinMax(column, False)


def min_preceding(column: str) -> ScanStep:
    """Take the minimum of ``column`` over the preceding rows. For the following rows, scan in reverse order."""
    return _RunningMinMax(column, True)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    repeats: Literal["keep", "drop", "count"] = "keep",
    sized_by: DataFrame | None = None,
    n_tasks: int | None = None,
    **steps: ScanStep,
) -> DataFrame:
    """Add one column per step, computed over a window partitioned by non-null ``keys`` and sorted by ``order``.

    ``repeats`` controls how duplicate rows are handled. With "count", any run of duplicates may be collapsed into one
    row, with its count in ``n_copies``. Unless duplicates are kept, the remaining columns break ties in ``order``.

    Group sizes are estimated eagerly, from ``sized_by`` if given: any cheaper DataFrame whose groups are at least
    as large. With ``n_tasks``, non-skewed groups use that many partitions, which AQE will not coalesce.
    """
    keys = list(keys)

    def scan_unskewed(subset: DataFrame) -> DataFrame:
        return _scan_with_window(
            subset.repartition(n_tasks, *keys) if n_tasks else subset,
            keys,
            order,
            repeats,
            steps,
        )

    if repeats != "keep":
        used_columns = {*keys, *(column for column in order if isinstance(column, str))}
        order = [
            *order,
            *(column for column in df.columns if column not in used_columns),
        ]
    skewed_keys = find_skewed_keys(
        df if sized_by is None else sized_by, keys, settings.WINDOW_ROWS, exact=False
    )
    if skewed_keys is None:
        return scan_unskewed(df)
    unskewed_df, skewed_df = (
        df.join(skewed_keys, keys, how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )
    return union(
        scan_unskewed(unskewed_df),
        _scan_range_partitioned(skewed_df, keys, order, repeats, steps),
    )


def scan_in_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], **steps: ScanStep
) -> DataFrame:
    """Like ``scan``, for tables known to be skewed: skip skew detection and range-partition every group."""
    return _scan_range_partitioned(df, list(keys), order, "keep", steps)


def as_of_join_forward(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Match each distinct probe to the first event with the same key at or after its ``time_s``.

    Events are ordered by ``fields``, the first of which is the event time. The match is the struct ``next``, or
    null if there is none. Both sides are unioned and sorted together, which avoids a many-to-many join.
    """
    event_rows = events.select(
        *keys, F.col(fields[0]).alias("time_s"), F.struct(*fields).alias("_event")
    )
    timeline = union(probes, event_rows, allow_missing=True)
    merged = scan(
        timeline,
        keys,
        ["time_s", "_event"],
        repeats="drop",
        next=lead("_event", skip_nulls=True),
    )
    return merged.where("_event IS NULL").select(*probes.columns, "next")


def group_by_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by string ``keys`` and their ``_hash``, which speeds up the sort behind aggregates like collect_list."""
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)


def collect_sorted(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    skewed_keys: DataFrame | None,
    copies: str | None = None,
) -> DataFrame:
    """Return one row per group of non-null ``keys``, with the other columns collected into a sorted array of structs.

    Groups in ``skewed_keys`` (from ``find_skewed_keys``) are range-partitioned and sorted in parallel, so the final
    task only concatenates the ranges. If ``copies`` names the last column, a row count, duplicates are merged first.
    """
    keys = list(keys)
    fields = [column for column in df.columns if column not in keys]

    def collect_groups(subset: DataFrame, *group_keys: str) -> DataFrame:
        return (
            group_by_hash(subset, group_keys)
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col))
            .drop("_hash")
        )

    if skewed_keys is None:
        return collect_groups(df, *keys)
    unskewed_df, skewed_df = (
        df.join(skewed_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    if copies:
        skewed_df = skewed_df.groupBy(*keys, *fields[:-1]).agg(
            F.sum(copies).alias(copies)
        )
    partitioned = skewed_df.repartitionByRange(
        get_partition_count(df.sparkSession), *keys, *fields
    )
    ranges = collect_groups(
        partitioned.withColumn("_range", F.spark_partition_id()), *keys, "_range"
    )
    concatenated = F.flatten(
        F.sort_array(F.collect_list(F.struct("_range", output_col)))[output_col]
    )
    return union(
        collect_groups(unskewed_df, *keys),
        ranges.groupBy(keys).agg(concatenated.alias(output_col)),
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``rank_col``. Spark trims groups before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        f"{rank_col} <= {k}"
    )


def first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order, 1, "_rank").drop("_rank")


def _scan_with_window(
    df: DataFrame,
    keys: list[str],
    order: Sequence,
    repeats: str,
    steps: dict[str, ScanStep],
) -> DataFrame:
    # Ids often share long prefixes. Sorting by their hash first resolves most comparisons in one machine word.
    has_string_key = any(dtype == "string" for _, dtype in df.select(keys).dtypes)
    window = Window.partitionBy(["_hash", *keys] if has_string_key else keys).orderBy(
        *order
    )
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    if repeats == "drop":
        is_first_occurrence = F.rank().over(window) == F.row_number().over(window)
        hashed = (
            hashed.withColumn("_is_first", is_first_occurrence)
            .where("_is_first")
            .drop("_is_first")
        )
    elif repeats == "count":
        hashed = hashed.selectExpr("*", "1L AS n_copies")
    return hashed.withColumns(
        {name: step.within(window) for name, step in steps.items()}
    ).drop("_hash")


def _scan_range_partitioned(
    df: DataFrame,
    keys: list[str],
    order: Sequence,
    repeats: str,
    steps: dict[str, ScanStep],
) -> DataFrame:
    if repeats == "drop":
        df = df.distinct()
    elif repeats == "count":
        df = df.groupBy(df.columns).agg(F.expr("count(*) AS n_copies"))
    # Range boundaries are non-deterministic across evaluations, so materialize to pin them.
    # The hash allows a boundary to fall between rows that tie in the sort order.
    partitioned = df.repartitionByRange(
        get_partition_count(df.sparkSession), *keys, *order, F.xxhash64(*df.columns)
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))

    local_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    local_df = partitioned.withColumns(
        {
            "_row": F.row_number().over(local_window),
            "_is_last": F.lead("_range").over(local_window).isNull(),
            **{name: step.within(local_window) for name, step in steps.items()},
        }
    )
    carry_window = Window.partitionBy(*keys).orderBy("_range")
    carry_df = (
        local_df.groupBy(*keys, "_range")
        .agg(*(step.summary().alias(f"_{name}") for name, step in steps.items()))
        .withColumns(
            {
                f"_{name}": step.across(f"_{name}", carry_window)
                for name, step in steps.items()
            }
        )
    )
    return local_df.join(carry_df, [*keys, "_range"]).select(
        *df.columns,
        *(
            step.combine(F.col(name), F.col(f"_{name}")).alias(name)
            for name, step in steps.items()
        ),
    )
