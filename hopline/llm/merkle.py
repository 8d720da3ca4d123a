"""Merkle manifest for a corpus: a single root hash that commits to every row, with a short inclusion proof per row.

``H`` is the lowercase hex SHA-256 of its concatenated string inputs. A row's ``leaf`` is ``H`` of its fields. Each
source's leaves are sorted by id, and every group of ``ARITY`` consecutive nodes, including a final partial group, is
hashed into a parent until only the source's ``subroot`` remains. The subroots, sorted by source in byte order, are
combined into the ``root`` in the same way.

Null ids and the null source sort first. Ties on both are broken by leaf hash, and duplicate rows get separate leaves.
An empty table has no leaves and its root is None.

Nodes are keyed by ``(tree, level, index)``. Per-source trees are numbered from 0, and the subroot of tree ``t`` is
stored as leaf ``t`` of the tree ``TOP_TREE_ID``.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import storage
from hopline.plans import ordered
from hopline.plans.scratch import materialize, measure, scratch_scope
from hopline.plans.unions import union
from hopline.settings import ConfigLimit

ARITY = 3
TOP_TREE_ID = -1
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE_KEYS = ["tree", "level", "index"]

# Number of tree levels built per shuffle. A task holds ``ARITY ** n_levels`` nodes in memory at a time.
LEVELS_PER_TILE = ConfigLimit("spark.hopline.llm.levelsPerTile", 6)

# Maximum number of leaves per salted join key when joining a source's leaves to its tree metadata.
_LEAVES_PER_SLICE = 512

_LEAF_SCHEMA = "doc_id BIGINT, source STRING, leaf STRING, position BIGINT, tree BIGINT, index BIGINT, n_leaves BIGINT"
_NODE_SCHEMA = "tree BIGINT, level INT, index BIGINT, hash STRING"


@dataclass(frozen=True)
class Manifest:
    """A completed manifest, stored in ``folder`` as the ``leaves`` and ``nodes`` tables and ``manifest.json``."""

    spark: SparkSession
    folder: str
    root: str | None
    n_trees: int
    fields: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        return cls(
            spark,
            str(folder),
            **json.loads(storage.read_text(spark, f"{folder}/manifest.json")),
        )

    @property
    def leaves(self) -> DataFrame:
        """Each row's ``leaf`` hash, global ``position``, and ``index`` within a ``tree`` of ``n_leaves`` leaves."""
        return self._table("leaves", _LEAF_SCHEMA)

    @property
    def nodes(self) -> DataFrame:
        """``(tree, level, index, hash)`` for all nodes, including leaves."""
        leaves_df = self.leaves.where("n_leaves > 1").selectExpr(
            "tree", "0 AS level", "index", "leaf AS hash"
        )
        return union(leaves_df, self._table("nodes", _NODE_SCHEMA))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            storage.literal(f"{self.folder}/{name}")
        )


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash the fields with SHA-256, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = (F.col(field).cast("string") for field in fields)
    length_prefixed = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*length_prefixed), 256)


def write_manifest(
    docs_df: DataFrame, folder: str, fields: Sequence[str] = LEAF_FIELDS
) -> Manifest:
    """Write the manifest of ``docs_df`` to ``folder``, which must not exist. Texts are read once and never shuffled."""
    spark = docs_df.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; use a new folder.")
    with scratch_scope(spark):
        # Wrapping the source in a struct makes the join null-safe. The row id distinguishes duplicate rows.
        columns = [
            F.struct("source").alias("group"),
            F.col("doc_id").cast("long"),
            leaf_hash(fields).alias("leaf"),
        ]
        hashed_df = materialize(
            docs_df.select(*columns, F.monotonically_increasing_id().alias("row"))
        )
        trees_df, metrics = measure(
            _assign_tree_ids(hashed_df), n_trees=F.count("*"), widest=F.max("n_leaves")
        )
        _assign_leaf_positions(hashed_df, trees_df).write.parquet(f"{folder}/leaves")

        leaves_df = Manifest(
            spark, str(folder), None, metrics["n_trees"], fields
        ).leaves
        internal_df, subroots_df = _build_tree_nodes(
            leaves_df.selectExpr("tree", "index", "leaf AS hash", "n_leaves AS width"),
            metrics["widest"],
        )
        top_leaves_df = subroots_df.selectExpr(
            f"{TOP_TREE_ID}L AS tree",
            "tree AS index",
            "hash",
            f"{metrics['n_trees']}L AS width",
        )
        top_internal_df, root_df = _build_tree_nodes(top_leaves_df, metrics["n_trees"])
        union(
            internal_df,
            top_leaves_df.selectExpr("tree", "0 AS level", "index", "hash"),
            top_internal_df,
        ).write.parquet(f"{folder}/nodes")
        root = root_df.first()["hash"] if metrics["n_trees"] else None
    summary = {"root": root, "n_trees": metrics["n_trees"], "fields": list(fields)}
    storage.write_text(spark, f"{folder}/manifest.json", json.dumps(summary))
    return Manifest.open(spark, folder)


def _assign_tree_ids(hashed_df: DataFrame) -> DataFrame:
    """Return each source's ``tree`` id, ``n_leaves`` and the global position of its ``first`` leaf."""
    leaf_counts_df = materialize(
        hashed_df.groupBy("group").agg(F.count("*").alias("n_leaves"))
    )
    ranked_df = ordered.scan_in_ranges(
        leaf_counts_df,
        [],
        ["group"],
        rank=ordered.row_number(),
        end=ordered.running_sum("n_leaves"),
    )
    return ranked_df.selectExpr(
        "group", "rank - 1 AS tree", "n_leaves", "end - n_leaves AS first"
    )


def _assign_leaf_positions(hashed_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Build the leaves table. To avoid skew, large sources are ranked in ranges and joined on a salted key."""
    ranked_df = ordered.scan_in_ranges(
        hashed_df, ["group"], ["doc_id", "leaf"], rank=ordered.row_number()
    )
    salted_trees_df = trees_df.withColumn(
        "slice", F.expr(f"explode(sequence(0L, n_leaves DIV {_LEAVES_PER_SLICE}))")
    )
    return (
        ranked_df.withColumn("slice", F.expr(f"rank DIV {_LEAVES_PER_SLICE}"))
        .join(salted_trees_df.hint("shuffle_hash"), ["group", "slice"])
        .selectExpr(
            "doc_id",
            "group.source",
            "leaf",
            "first + rank - 1 AS position",
            "tree",
            "rank - 1 AS index",
            "n_leaves",
        )
    )


def _build_tree_nodes(
    leaves_df: DataFrame, max_width: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the internal nodes (excluding roots) and the roots of the trees. ``width`` is a level's node count."""
    n_levels = LEVELS_PER_TILE.of(leaves_df.sparkSession)
    node_dfs = [leaves_df.withColumn("level", F.lit(0))]
    level = 0
    while ARITY**level < (max_width or 0):
        node_dfs.append(
            materialize(
                _hash_parent_levels(
                    node_dfs[-1].where(f"level = {level} AND width > 1"),
                    level,
                    n_levels,
                )
            )
        )
        level += n_levels
    nodes_df = union(*node_dfs)
    return nodes_df.where("level > 0 AND width > 1").select(
        *NODE_KEYS, "hash"
    ), nodes_df.where("width = 1")


def _hash_parent_levels(nodes_df: DataFrame, level: int, n_levels: int) -> DataFrame:
    """Group one level's nodes into tiles and compute up to ``n_levels`` parent levels, stopping at each tree's root."""
    tile = F.expr(f"index DIV {ARITY**n_levels} AS tile")
    hashes = F.sort_array(F.collect_list(F.struct("index", "hash")))["hash"]
    tiles_df = nodes_df.groupBy("tree", "width", tile).agg(hashes.alias("up_0"))
    level_exprs = []
    for height in range(1, n_levels + 1):
        group_starts = f"sequence(1, size(up_{height - 1}), {ARITY})"
        parent_hash = (
            f"sha2(array_join(slice(up_{height - 1}, first, {ARITY}), ''), 256)"
        )
        tiles_df = tiles_df.withColumn(
            f"up_{height}", F.expr(f"transform({group_starts}, first -> {parent_hash})")
        )
        width = f"(width - 1) DIV {ARITY**height} + 1"
        first_index = f"tile * {ARITY ** (n_levels - height)}"
        level_exprs.append(
            f"{level + height}, {width}, {first_index}, IF(width > {ARITY ** (height - 1)}, up_{height}, NULL)"
        )
    return (
        tiles_df.selectExpr(
            "tree",
            f"stack({n_levels}, {', '.join(level_exprs)}) AS (level, width, first, hashes)",
        )
        .selectExpr("*", "posexplode(hashes) AS (place, hash)")
        .selectExpr("tree", "level", "first + place AS index", "hash", "width")
    )
