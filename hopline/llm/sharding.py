"""Shards of nearly equal bytes whose rows have similar metadata: the leaves of a k-d tree.

All nodes of a level are split together, each at the exact byte-weighted median of its widest dimension. Medians
are found by narrowing histograms, so fitting sorts and shuffles no rows, and only one row per node is collected.
A string counts as its rank among the distinct values of its dimension. Only built-in functions are used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
)

from hopline.llm.documents import unique_column_name
from hopline.llm.expressions import constant_array, let
from hopline.llm.skew import (
    count_rows_by_group,
    skew_aware_left_join,
    assign_row_numbers,
)
from hopline.plans.ordered import row_number, scan
from hopline.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    measure,
    scratch_scope,
)

# A row's key in a dimension is its scaled value followed by a hash, so that a cut can fall among equal values.
_VALUE_BITS, _HASH_BITS = 30, 32
_KEY_UPPER_BOUND = 1 << (_VALUE_BITS + _HASH_BITS)

_HISTOGRAM_BUCKETS = 2048


@dataclass
class _Node:
    """A part of the rows that is to become ``n_shards`` shards, and the bytes of all parts left of it."""

    first_shard: int
    n_shards: int
    bytes_before: int
    n_bytes: int
    dimension: int = 0
    cut: int = _KEY_UPPER_BOUND
    left_child: int | None = None


@dataclass
class _MedianRange:
    """A range of keys that holds a node's median, with the node's bytes below and inside it."""

    low: int
    high: int
    below: int
    inside: int


class _PartitionTree:
    def __init__(self, n_shards: int, n_bytes: int):
        self.nodes = [_Node(0, n_shards, 0, n_bytes)]
        self.depth = 0

    def leaf_of(self, keys: Column) -> Column:
        """The number of the node that a row's array of keys ends up in."""
        dimensions = constant_array(node.dimension for node in self.nodes)
        cuts = constant_array(node.cut for node in self.nodes)
        lefts = constant_array(
            node.left_child or number for number, node in enumerate(self.nodes)
        )

        def descend(node: Column, _: Column) -> Column:
            return lefts[node] + (keys[dimensions[node]] > cuts[node]).cast("long")

        return F.aggregate(
            F.array_repeat(F.lit(0), self.depth), F.lit(0).cast("long"), descend
        )

    def shard_of(self, keys: Column) -> Column:
        return constant_array(node.first_shard for node in self.nodes)[
            let(keys, self.leaf_of)
        ].cast("int")

    def fit(self, points: DataFrame) -> None:
        """Split until every leaf is one shard. ``points`` has the columns ``keys`` and ``size``."""
        level = range(1)
        while parents := [
            number
            for number in level
            if self.nodes[number].n_shards > 1 and self.nodes[number].n_bytes
        ]:
            # As a generator's output, the node is computed once per row and not again in every filter on it.
            placed = points.withColumn(
                "node", F.explode(F.array(self.leaf_of(F.col("keys"))))
            )
            brackets = self._choose_dimensions(placed, set(parents))
            while unsettled := {
                number: found
                for number, found in brackets.items()
                if found.low < found.high
            }:
                brackets |= self._narrow(placed, unsettled)
            level = range(len(self.nodes), len(self.nodes) + 2 * len(parents))
            for number in parents:
                self._split(self.nodes[number], brackets[number])
            self.depth += 1

    def _left_bytes(self, node: _Node) -> int:
        """The bytes that belong left of a node's cut. They are counted from the root, so errors do not add up."""
        root = self.nodes[0]
        border = root.n_bytes * (node.first_shard + node.n_shards // 2) // root.n_shards
        return min(max(border - node.bytes_before, 0), node.n_bytes)

    def _choose_dimensions(
        self, placed: DataFrame, parents: set[int]
    ) -> dict[int, _MedianRange]:
        width = F.shiftright("high", _HASH_BITS) - F.shiftright("low", _HASH_BITS)
        widest = (
            placed.selectExpr("node", "posexplode(keys) AS (dimension, key)")
            .groupBy("node", "dimension")
            .agg(F.min("key").alias("low"), F.max("key").alias("high"))
            .groupBy("node")
            .agg(F.min(F.struct(-width, "dimension", "low", "high")))
        )
        brackets = {}
        for number, (_, dimension, low, high) in widest.collect():
            if number in parents:
                self.nodes[number].dimension = dimension
                brackets[number] = _MedianRange(
                    low, high, 0, self.nodes[number].n_bytes
                )
        return brackets

    def _narrow(
        self, placed: DataFrame, brackets: dict[int, _MedianRange]
    ) -> dict[int, _MedianRange]:
        """Replace each bracket by the bucket of its histogram in which the median lies."""

        def per_node(
            value: Callable[[_Node, _MedianRange], int], settled: int = 0
        ) -> Column:
            nodes = enumerate(self.nodes)
            values = (
                value(node, brackets[number]) if number in brackets else settled
                for number, node in nodes
            )
            return constant_array(values)[F.col("node")]

        low = per_node(lambda _, bracket: bracket.low)
        high = per_node(lambda _, bracket: bracket.high, settled=-1)
        key = F.col("keys")[per_node(lambda node, _: node.dimension)]
        chosen = (
            placed.select(
                "node", "size", key.alias("key"), low.alias("low"), high.alias("high")
            )
            .where("key BETWEEN low AND high")
            .groupBy(
                "node",
                F.expr(f"(key - low) DIV ((high - low) DIV {_HISTOGRAM_BUCKETS} + 1)"),
            )
            .agg(
                F.min("key").alias("least"),
                F.max("key").alias("greatest"),
                F.sum("size").alias("inside"),
            )
            .withColumn(
                "reached",
                F.sum("inside").over(Window.partitionBy("node").orderBy("least")),
            )
            .where(
                F.col("reached")
                >= per_node(
                    lambda node, bracket: self._left_bytes(node) - bracket.below
                )
            )
            .groupBy("node")
            .agg(F.min(F.struct("least", "greatest", "reached", "inside")))
        )
        return {
            number: _MedianRange(
                least, greatest, brackets[number].below + reached - inside, inside
            )
            for number, (least, greatest, reached, inside) in chosen.collect()
        }

    def _split(self, node: _Node, median: _MedianRange) -> None:
        goes_left = 2 * (self._left_bytes(node) - median.below) >= median.inside
        n_left = node.n_shards // 2
        left_bytes = median.below + (median.inside if goes_left else 0)
        node.cut, node.left_child = median.low if goes_left else median.low - 1, len(
            self.nodes
        )
        n_right = node.n_shards - n_left
        right_bytes = node.n_bytes - left_bytes
        self.nodes.append(
            _Node(node.first_shard, n_left, node.bytes_before, left_bytes)
        )
        self.nodes.append(
            _Node(
                node.first_shard + n_left,
                n_right,
                node.bytes_before + left_bytes,
                right_bytes,
            )
        )


def _to_sortable_number(value: Column, kind: DataType) -> Column:
    """A finite number in the order of the values, or null."""
    if isinstance(kind, DateType | TimestampNTZType):
        value = value.cast("timestamp")
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def _rank_encode_strings(points: DataFrame, name: str) -> DataFrame:
    """Replace the strings in the column ``name`` by their ranks in the order of their bytes. Nulls stay null."""
    value = F.col(name).cast("binary")
    key = F.xxhash64(value.isNull(), value)

    def ranks() -> DataFrame:
        distinct = materialize(
            points.groupBy(value.alias(name))
            .count()
            .withColumn("dimension", F.lit(name))
        )
        ranked = scan(distinct, ["dimension"], [name], rank=row_number())
        return ranked.select(
            key.alias("key"),
            F.when(value.isNotNull(), F.col("rank")).alias("rank"),
            "count",
        )

    found = skew_aware_left_join(
        points.withColumn("key", key),
        materialize_and_clean_up(points.sparkSession, ranks),
        "key",
        "count",
        "scatter",
    )
    return found.withColumn(name, F.col("rank")).select(points.columns)


def _with_numeric_dimensions(
    rows: DataFrame, values: Sequence[Column], scatter: Column
) -> DataFrame:
    """Each whole ``row`` as a struct, with the ``numbers`` that stand for its ``values``."""
    names = [f"value_{index}" for index in range(len(values))]
    points = rows.select(F.struct("*"), scatter, *values).toDF("row", "scatter", *names)
    for name in names:
        if isinstance(points.schema[name].dataType, StringType | BinaryType):
            points = _rank_encode_strings(points, name)
    numbers = (
        _to_sortable_number(F.col(name), points.schema[name].dataType) for name in names
    )
    return points.select("row", F.array(*numbers).alias("numbers"))


def _build_dimension_keys(
    numbers: Sequence[Column], ranges: Sequence[tuple], scatter: Column
) -> Column:
    """A row's key in each dimension. All dimensions are scaled to the same width, and nulls come first."""
    keys = []
    for number, (least, greatest) in zip(numbers, ranges):
        share = (
            (number - least) / (greatest - least) if least != greatest else number * 0
        )
        value = F.coalesce(F.floor(share * ((1 << _VALUE_BITS) - 2)) + 1, F.lit(0))
        keys.append(
            F.shiftleft(value, _HASH_BITS)
            + F.shiftrightunsigned(scatter, 64 - _HASH_BITS)
        )
    return F.array(*keys)


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str | Column],
    size: Column,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Give every row a ``shard``, and a ``slot`` in it that counts from 0 in a repeatable random order.

    Give either ``target_bytes`` or ``n_shards``. A node for an odd number of shards is cut at the whole shard next
    to its median. A shard misses the mean by at most the largest ``size``, even if one value of a dimension
    holds most rows: a hash of the ``identity`` columns breaks ties. Only rows that are equal in these and in all
    dimensions, such as repeated rows, cannot be parted; they count as one large row, but each has its own slot.

    Null and non-finite values sort first. A null or negative size is 0. Shards can be empty if rows are few.
    """
    if (target_bytes is None) == (n_shards is None) or (
        target_bytes or n_shards or 0
    ) < 1:
        raise ValueError("Give either a positive target_bytes or a positive n_shards.")
    values = [
        F.col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    scatter = F.xxhash64(*identity, *values)
    place = unique_column_name(rows, "_numbers")
    order = unique_column_name(rows, "_scatter")
    weight = unique_column_name(rows, "_size")
    rows = rows.withColumns({order: scatter, weight: size})
    rows = _with_numeric_dimensions(rows, values, scatter).select(
        "row.*", F.col("numbers").alias(place)
    )
    numbers = [F.col(place)[index] for index in range(len(values))]
    scatter = F.col(order)
    size = F.col(weight)

    with scratch_scope(rows.sparkSession):
        stored = [F.col("numbers")[index] for index in range(len(numbers))]
        points, seen = measure(
            rows.select(
                F.array(*numbers), scatter, F.greatest(size.cast("long"), F.lit(0))
            ).toDF("numbers", "scatter", "size"),
            n_bytes=F.coalesce(F.sum("size"), F.lit(0)),
            **{f"least_{index}": F.min(number) for index, number in enumerate(stored)},
            **{
                f"greatest_{index}": F.max(number)
                for index, number in enumerate(stored)
            },
        )
        ranges = [
            (seen[f"least_{index}"], seen[f"greatest_{index}"])
            for index in range(len(numbers))
        ]
        tree = _PartitionTree(
            n_shards or max(1, math.ceil(seen["n_bytes"] / target_bytes)),
            seen["n_bytes"],
        )
        tree.fit(
            points.select(
                _build_dimension_keys(stored, ranges, F.col("scatter")).alias("keys"),
                "size",
            )
        )

    sharded = rows.withColumn(
        "shard", tree.shard_of(_build_dimension_keys(numbers, ranges, scatter))
    ).drop(place, weight)
    return assign_row_numbers(
        sharded, "shard", count_rows_by_group(sharded, "shard"), scatter, "slot"
    ).drop(order)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one Parquet folder per shard, with the rows in the order of their slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
