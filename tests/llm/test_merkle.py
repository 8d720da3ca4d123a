import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopline.llm import merkle, multiproof, queries
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    collect_rows,
    collect_sorted_tuples,
)

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[column] for column in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_and_proof(nodes: list[str], index: int) -> tuple[str, list[str]]:
    """Return the Merkle root and the sibling hashes on the path from the leaf at ``index`` to the root."""
    siblings = []
    while len(nodes) > 1:
        groups = [nodes[start : start + 3] for start in range(0, len(nodes), 3)]
        siblings += [
            node
            for position, node in enumerate(groups[index // 3])
            if position != index % 3
        ]
        nodes, index = [digest(*group) for group in groups], index // 3
    return nodes[0], siblings


def brute_force_report(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=sort_key), lambda row: row["source"]
        )
    ]
    trees = [list(map(leaf_of, source_rows)) for source_rows in source_groups]
    subroots = [compute_root_and_proof(leaves, 0)[0] for leaves in trees]
    report = []
    for tree_index, (source_rows, leaves) in enumerate(zip(source_groups, trees)):
        root, subroot_proof = compute_root_and_proof(subroots, tree_index)
        for index, row in enumerate(source_rows):
            hashes = {
                "leaf": leaves[index],
                "subroot": subroots[tree_index],
                "root": root,
            }
            proof = {
                "proof_sha256": digest(
                    *compute_root_and_proof(leaves, index)[1], *subroot_proof
                ),
                "folded_root": root,
                "verified": True,
            }
            report.append({"doc_id": row["doc_id"], **hashes, **proof})
    return report


def make_corpus(sizes: dict[str | None, int]) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        {"doc_id": -n, "source": s, "lang": None, "n_chars": 2, "text": f"é{n}"}
        for n, s in enumerate(sources)
    ]


def test_edge_case_proofs_match_brute_force(odd_docs, odd_rows):
    assert_same_rows(
        queries.build_audit_report(odd_docs, odd_docs), brute_force_report(odd_rows)
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 1},
        {None: 28},
        {"🚏": 1, "\uffff": 2, "": 3, None: 4, "b": 9, "B": 10, "hot": 250, "c": 1},
    ],
    ids=len,
)
def test_report_is_independent_of_tile_and_partition_size(spark, set_limit, sizes):
    set_limit(merkle.LEVELS_PER_TILE, 2)
    set_limit(multiproof.LEAVES_PER_MULTIPROOF, 7)
    docs_df = spark.createDataFrame(make_corpus(sizes), SCHEMA).repartition(3)
    assert_same_rows(
        queries.build_audit_report(docs_df, docs_df),
        brute_force_report(make_corpus(sizes)),
    )


def test_detects_modified_deleted_and_inserted_rows_with_bounded_node_fetches(
    spark, set_limit, tmp_path
):
    set_limit(multiproof.LEAVES_PER_MULTIPROOF, 500)
    docs_df = spark.createDataFrame(make_corpus({"a": 1_900, "b": 100}), SCHEMA)
    merkle.write_manifest(docs_df, f"{tmp_path}/manifest [1]")
    manifest = merkle.Manifest.open(spark, f"{tmp_path}/manifest [1]")
    # The tree has seven levels, and each level needs at most two nodes on either side of a partition.
    assert (
        max(
            map(
                len,
                group_by_key(
                    multiproof.find_missing_nodes(manifest, manifest.leaves),
                    "partition",
                ).values(),
            )
        )
        <= 4 * 7
    )

    # Deliberately corrupt one text and one document id.
    corrupted_df = docs_df.replace("é5", "e5", "text").replace(-6, 1, "doc_id")
    failed_df = (
        multiproof.verify_corpus(manifest, corrupted_df)
        .where("NOT verified")
        .selectExpr("doc_id", "folded_root IS NULL")
    )
    assert collect_sorted_tuples(failed_df) == [(-6, True), (-5, False)]
    assert collect_sorted_tuples(
        multiproof.find_unlisted_documents(manifest, corrupted_df), "doc_id"
    ) == [(-5,), (1,)]

    proofs_df = multiproof.generate_proofs(
        manifest,
        manifest.leaves.where("doc_id % 97 = 0").withColumn("row", F.lit("mine")),
    )
    roots_df = proofs_df.select(
        "row", multiproof.compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    assert collect_sorted_tuples(roots_df) == [("mine", manifest.root)] * 21
    with pytest.raises(FileExistsError):
        merkle.write_manifest(docs_df, f"{tmp_path}/manifest [1]")


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.integers(2, 100).flatmap(
        lambda n: st.tuples(st.just(n), st.sets(st.integers(0, n - 1), min_size=1))
    )
)
def test_missing_nodes_form_minimal_exact_cover_of_remaining_leaves(case):
    n_leaves, known_indices = case
    known_leaves = pa.Table.from_pylist(
        [{"tree": 0, "index": index, "n_leaves": n_leaves} for index in known_indices]
    )
    missing_nodes = multiproof.MultiproofPaths(known_leaves, n_trees=1).missing()

    def get_leaf_range(level: int, index: int) -> range:
        return range(n_leaves)[index * 3**level : (index + 1) * 3**level]

    assert sorted(
        [
            *known_indices,
            *(leaf for _, *node in missing_nodes for leaf in get_leaf_range(*node)),
        ]
    ) == list(range(n_leaves))
    assert all(
        known_indices & set(get_leaf_range(level + 1, index // 3))
        for _, level, index in missing_nodes
    )


def test_empty_table_has_no_root(spark, tmp_path):
    docs_df = spark.createDataFrame([], SCHEMA)
    manifest = merkle.write_manifest(docs_df, f"{tmp_path}/manifest")
    assert (
        manifest.root,
        collect_rows(multiproof.verify_corpus(manifest, docs_df)),
    ) == (None, [])
