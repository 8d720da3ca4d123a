"""Generate proofs for any number of leaves of a ``merkle`` manifest, using one multiproof per partition of leaves.

Adjacent leaves share most of their paths to the root and appear as siblings in each other's proofs. A partition
therefore requests only the nodes that it cannot derive from its own leaves (the Octopus algorithm of Aumasson and
Endignoux, "Improving Stateless Hash-Based Signatures", 2018). It fetches them in one join, hashes each shared
internal node once, and expands the result into per-leaf proofs. Consecutive leaves need only a few nodes per level.

A ``proof`` has one step per level, from the leaf through its subroot to the root. Each step holds the concatenated
hashes of the siblings ``before`` and ``after`` the node.
"""

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopline.llm.documents import join_results
from hopline.llm.merkle import ARITY, NODE_KEYS, TOP_TREE_ID, Manifest, leaf_hash
from hopline.plans.balance import repartition_and_group
from hopline.plans.packed import to_list_array
from hopline.plans.scratch import materialize
from hopline.settings import ConfigLimit

# Number of consecutive leaves per partition. A task holds all their proofs in memory, at a few kilobytes each.
LEAVES_PER_MULTIPROOF = ConfigLimit("spark.hopline.llm.leavesPerMultiproof", 2_048)

_LEAF_POSITION_COLUMNS = ["position", "tree", "index", "n_leaves"]

Node = tuple[int, int, int]


class MultiproofPaths:
    """The union of the paths from a set of leaves to the root, in a manifest with ``n_trees`` sources."""

    def __init__(self, leaves: pa.Table, n_trees: int):
        trees, indices, leaf_counts = (
            leaves[name].to_pylist() for name in ("tree", "index", "n_leaves")
        )
        self._n_leaves = {TOP_TREE_ID: n_trees, **dict(zip(trees, leaf_counts))}
        self.leaves = [
            self._node(tree, 0, index) for tree, index in zip(trees, indices)
        ]
        self.subroots = [(TOP_TREE_ID, 0, tree) for tree in trees]
        # Maps each internal node on the paths to its children, in bottom-up order.
        self.runs: dict[Node, list[Node]] = {}
        self._climb({leaf for leaf in self.leaves if leaf[0] != TOP_TREE_ID})
        self._climb(set(self.subroots))

    def missing(self) -> list[Node]:
        """Return the minimal set of nodes needed to compute the root: siblings that are not on any path."""
        derivable = {*self.leaves, *self.runs}
        return [
            child
            for children in self.runs.values()
            for child in children
            if child not in derivable
        ]

    def derive(
        self, leaf_hashes: Iterable[str], fetched_hashes: dict[Node, str]
    ) -> dict[Node, str]:
        """Return the hashes of all path nodes and their siblings, given the leaf and ``missing`` node hashes."""
        hashes = fetched_hashes | dict(zip(self.leaves, leaf_hashes))
        for parent, children in self.runs.items():
            hashes[parent] = hashlib.sha256(
                "".join(hashes[child] for child in children).encode()
            ).hexdigest()
        return hashes

    def expand(self, hashes: dict[Node, str]) -> pa.ListArray:
        """Build the proof for each leaf. Steps shared by several proofs are computed only once."""
        before, after, steps_to_root = [], [], {}
        for parent, children in reversed(self.runs.items()):
            siblings = [hashes[child] for child in children]
            for position, child in enumerate(children):
                steps_to_root[child] = [len(before), *steps_to_root.get(parent, ())]
                before.append("".join(siblings[:position]))
                after.append("".join(siblings[position + 1 :]))
        sides = [pa.array(side, pa.string()) for side in (before, after)]
        steps = pa.StructArray.from_arrays(sides, ["before", "after"])
        paths = pa.array(
            [steps_to_root.get(leaf, []) for leaf in self.leaves], pa.list_(pa.int32())
        )
        return to_list_array(paths.value_lengths(), steps.take(paths.values))

    def _climb(self, nodes: set[Node]) -> None:
        """Record the children of every ancestor of the given same-level nodes, up to the root of each node's tree."""
        while nodes := {
            (tree, level + 1, idx // ARITY)
            for tree, level, idx in nodes
            if self._width(tree, level) > 1
        }:
            for tree, level, index in nodes:
                children = range(
                    index * ARITY,
                    min((index + 1) * ARITY, self._width(tree, level - 1)),
                )
                self.runs[self._node(tree, level, index)] = [
                    (tree, level - 1, child) for child in children
                ]

    def _width(self, tree: int, level: int) -> int:
        return (self._n_leaves[tree] - 1) // ARITY**level + 1

    def _node(self, tree: int, level: int, index: int) -> Node:
        return (
            (TOP_TREE_ID, 0, tree)
            if tree != TOP_TREE_ID and self._width(tree, level) == 1
            else (tree, level, index)
        )


def _with_partition(leaves: DataFrame) -> DataFrame:
    return leaves.withColumn(
        "partition",
        F.expr(f"position DIV {LEAVES_PER_MULTIPROOF.of(leaves.sparkSession)}"),
    )


def find_missing_nodes(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Return ``(partition, tree, level, index)`` for the nodes that each partition of ``leaves`` must fetch.

    ``leaves`` is a subset of ``manifest.leaves``.
    """
    n_trees = manifest.n_trees

    def list_missing_nodes(key: tuple, partition_leaves: pa.Table) -> pa.Table:
        rows = [
            dict(zip(schema.names, (key[0].as_py(), *node)))
            for node in MultiproofPaths(partition_leaves, n_trees).missing()
        ]
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema(
        {
            "partition": pa.int64(),
            "tree": pa.int64(),
            "level": pa.int32(),
            "index": pa.int64(),
        }
    )
    groups = _with_partition(leaves.select(_LEAF_POSITION_COLUMNS)).groupBy("partition")
    return groups.applyInArrow(
        list_missing_nodes, "partition BIGINT, tree BIGINT, level INT, index BIGINT"
    )


def generate_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` to distinct rows of ``manifest.leaves``, preserving any extra columns.

    The input is read twice. A single-leaf manifest yields an empty proof. The job fails if a required node is
    missing from the manifest.
    """
    n_trees = manifest.n_trees
    leaves = leaves.drop("subroot", "proof")

    def build_partition_proofs(partition_leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        paths = MultiproofPaths(partition_leaves, n_trees)
        fetched_hashes = dict(
            zip(
                zip(*(nodes[name].to_pylist() for name in NODE_KEYS)),
                nodes["hash"].to_pylist(),
            )
        )
        hashes = paths.derive(partition_leaves["leaf"].to_pylist(), fetched_hashes)
        subroots = [hashes[node] for node in paths.subroots]
        return pa.table(
            {
                "row": partition_leaves["row"],
                "subroot": subroots,
                "proof": paths.expand(hashes),
            }
        )

    # Every partition needs the top-level nodes, but skew is limited: leaves outnumber partitions by thousands to one.
    fetched_nodes = find_missing_nodes(manifest, leaves).join(manifest.nodes, NODE_KEYS)
    partitioned_leaves = _with_partition(
        leaves.select(*_LEAF_POSITION_COLUMNS, "leaf", F.struct("*").alias("row"))
    )
    proof_schema = StructType.fromDDL(
        "subroot STRING, proof ARRAY<STRUCT<before: STRING, after: STRING>>"
    )
    cogrouped = repartition_and_group(partitioned_leaves, "partition").cogroup(
        repartition_and_group(fetched_nodes, "partition")
    )
    return cogrouped.applyInArrow(
        build_partition_proofs,
        StructType([partitioned_leaves.schema["row"], *proof_schema]),
    ).select("row.*", *proof_schema.names)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof, or null for a null leaf. A verifier needs only this function."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def concat_sibling_hashes(proof: Column) -> Column:
    """Concatenate all hashes in a proof into one string, level by level and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
    )


def verify_corpus(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a corpus copy against its manifest, returning each leaf with its proof, ``folded_root`` and ``verified``.

    The root is recomputed from the copy's row, and the leaf is verified if it matches the manifest's ``root``. If
    several rows have the leaf's id, an unchanged row is preferred, then the one with the smallest hash. If none does,
    ``folded_root`` is null. Use ``find_unlisted_documents`` to list rows whose id is not in the manifest.
    """
    doc_hashes = docs.select(
        F.col("doc_id").cast("long"), leaf_hash(manifest.fields).alias("found")
    )
    doc_hashes = materialize(doc_hashes.distinct())
    min_hash_by_id = doc_hashes.groupBy(F.struct("doc_id").alias("id")).agg(
        F.min("found").alias("changed")
    )
    leaves_to_verify = (
        manifest.leaves.join(
            doc_hashes.selectExpr("found AS leaf", "found"), "leaf", "left"
        )
        .withColumn("id", F.struct("doc_id"))
        .join(min_hash_by_id, "id", "left")
        .select(
            *manifest.leaves.columns, F.coalesce("found", "changed").alias("found_leaf")
        )
    )
    return (
        generate_proofs(manifest, materialize(leaves_to_verify))
        .withColumn("root", F.lit(manifest.root).cast("string"))
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("found_leaf"), F.col("proof"))
        )
        .withColumn("verified", F.expr("folded_root <=> root"))
    )


def find_unlisted_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that were added or modified since the manifest was written."""
    return join_results(
        docs,
        manifest.leaves.select("leaf").distinct(),
        "left_anti",
        leaf_hash(manifest.fields),
    )
