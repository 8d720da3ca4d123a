import pyarrow as pa
import pytest

from hopline import settings
from hopline.llm import queries, simhash, skew
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_random_text
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.plans import get_physical_plan

# Replaces a null id so that it sorts after all other ids.
NULL_ID_SENTINEL = 2**63


def expected_groups(rows: list[dict]) -> list[dict]:
    docs = {
        (
            NULL_ID_SENTINEL if row["doc_id"] is None else row["doc_id"],
            row["text"] or "",
        )
        for row in rows
    }
    fingerprints = {doc: brute_force.compute_simhash(doc[1]) for doc in docs}
    return [
        {
            "doc_id": None if doc[0] == NULL_ID_SENTINEL else doc[0],
            "fingerprint": f"{fingerprints[doc]:016x}",
            "component_id": (
                None if representative[0] == NULL_ID_SENTINEL else representative[0]
            ),
        }
        for doc, representative in brute_force.find_near_duplicate_groups(
            fingerprints, 2
        ).items()
    ]


def test_fingerprints_and_groups_match_reference(spark, odd_folder, odd_rows):
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, odd_folder)
    ) == collect_sorted_tuples(expected_groups(odd_rows))


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 9), (1, 3), (2, 1), (2, 6), (2, 999), (3, 20)]
)
def test_edges_connect_exactly_the_fingerprints_within_hamming_distance(
    spark, dice, set_limit, max_distance, cell_size
):
    set_limit(simhash.MAX_CELL_SIZE, cell_size)
    centres = [0, 2**64 - 1, *(dice.getrandbits(64) for _ in range(80))]
    perturbed = {
        centre ^ sum(1 << bit for bit in dice.sample(range(64), dice.randrange(4)))
        for centre in centres * 4 + centres[:3] * 30
    }
    fingerprints = [value - (value >> 63 << 64) for value in perturbed]
    edges = collect_sorted_tuples(
        simhash.link_fingerprints(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), max_distance
        )
    )
    assert all(((a ^ b) % 2**64).bit_count() <= max_distance for a, b in edges)
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.find_near_duplicate_groups(
        dict(zip(fingerprints, fingerprints)), max_distance
    )


def test_sliding_window_texts_cluster_transitively_on_large_input_code_paths(
    spark, dice, set_limit
):
    set_limit(settings.GRAPH_SIZE, 10)
    set_limit(skew.MAX_HOT_KEYS, 10)
    words = generate_random_text(dice, 2100).split()
    texts = [" ".join(words[start : start + 2000]) for start in range(80)] + [
        "a copy"
    ] * 30
    groups = (
        simhash.cluster_documents(documents(spark, texts))
        .select("doc.doc_id", "first.doc_id")
        .toDF("id", "first")
    )
    expected = expected_groups(
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )
    assert collect_sorted_tuples(groups) == collect_sorted_tuples(
        expected, "doc_id", "component_id"
    )
    assert (
        len({row["component_id"] for row in expected})
        < len({row["fingerprint"] for row in expected}) / 3
    )


def test_deduplication_keeps_one_row_per_group(odd_docs, odd_rows):
    deduplicated = collect_rows(simhash.drop_near_duplicates(odd_docs))
    representatives = [
        row for row in expected_groups(odd_rows) if row["doc_id"] == row["component_id"]
    ]
    assert collect_sorted_tuples(deduplicated, "doc_id") == collect_sorted_tuples(
        representatives, "doc_id"
    ) and all(row in odd_rows for row in deduplicated)


def test_skips_window_ranking_when_retained_rows_are_unique(spark, dice):
    text = generate_random_text(dice, 40)
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, [text, generate_random_text(dice, 40), text])
    )
    assert "Window" not in get_physical_plan(deduplicated)
    assert collect_sorted_tuples(deduplicated, "doc_id") == [(0,), (1,)]
