import pyarrow as pa
import pytest

from hopline.llm import queries, skew, suffix_dedup
from tests.llm import brute_force
from tests.llm.made_up import CLASHING_NAMES, documents, generate_random_text
from tests.support.compare import index_by_key, collect_rows, collect_sorted_tuples


def get_spans(row: dict) -> tuple[list, list]:
    return collect_sorted_tuples(row["shared_spans"]), collect_sorted_tuples(
        row["removed_spans"]
    )


@pytest.mark.parametrize(
    ("min_words", "seed_words", "seed_suffixes"), [(9, 1, 9999), (10, 3, 60), (6, 6, 2)]
)
def test_finds_all_shared_spans_among_many_partial_matches(
    spark, dice, set_limit, min_words, seed_words, seed_suffixes
):
    set_limit(suffix_dedup.MAX_SEED_SUFFIXES, seed_suffixes)
    set_limit(skew.MAX_HOT_KEYS, 20)
    # The long words differ only in the middle, and one word sorts between "a" and "a b".
    words = [
        "a",
        "a",
        "a",
        "b",
        "a\x01",
        "beginning-1-and-the-end",
        "beginning-2-and-the-end",
    ]
    texts = [" ".join(dice.choices(words, k=dice.randrange(90))) for _ in range(150)]
    texts += [
        f"{dice.choice(texts)[: dice.randrange(200)]}\n {dice.choice(texts)[-150:]}"
        for _ in range(40)
    ]
    result = suffix_dedup.find_shared_passages(
        documents(spark, texts), min_words, seed_words
    )
    expected = brute_force.find_shared_spans(dict(enumerate(texts)), min_words)
    assert {row["doc"]["doc_id"]: get_spans(row) for row in collect_rows(result)} == {
        doc_id: spans for doc_id, spans in expected.items() if spans[0]
    }


def test_spans_and_remaining_words_match_reference(spark, odd_folder, odd_rows):
    def doc_key(row: dict) -> tuple:
        return row["doc_id"] is None, row["doc_id"] or 0, row["text"] or ""

    spans_by_doc = brute_force.find_shared_spans(
        {doc_key(row): row["text"] for row in odd_rows}, 50
    )
    expected = []
    for row in odd_rows:
        removed_positions = {
            pos
            for start, end in spans_by_doc[doc_key(row)][1]
            for pos in range(start, end)
        }
        remaining_words = [
            word
            for pos, word in enumerate(brute_force.split_words(row["text"]))
            if pos not in removed_positions
        ]
        expected.append(
            {
                "id": row["doc_id"],
                "spans": spans_by_doc[doc_key(row)],
                "n": len(removed_positions),
                "left": remaining_words,
            }
        )
    result = [
        {
            "id": row["doc_id"],
            "spans": get_spans(row),
            "n": row["removed_words"],
            "left": brute_force.split_words(row["text"]),
        }
        for row in collect_rows(queries.shared_passages(spark, odd_folder))
    ]
    assert collect_sorted_tuples(result) == collect_sorted_tuples(expected)


def test_keeps_passage_in_first_document_and_preserves_whitespace(spark):
    texts = [
        "x a b c d y",
        " one\n\ttwo a  b\nc d\n\nthree \n",
        "a b c",
        None,
        "p q r s p q r s",
    ]
    docs = documents(spark, texts).selectExpr(
        "*", *(f"7 AS `{name}`" for name in [*CLASHING_NAMES, "shared_spans"])
    )
    rows_by_id = index_by_key(suffix_dedup.remove_shared_passages(docs, 4, 2), "doc_id")
    assert [rows_by_id[doc_id]["text"] for doc_id in range(5)] == [
        texts[0],
        " one\n\ttwo\n\nthree \n",
        *texts[2:],
    ]
    assert get_spans(rows_by_id[0]) == ([(1, 5)], []) and all(
        rows_by_id[1][name] == 7 for name in CLASHING_NAMES
    )


def test_suffixes_are_sampled_at_expected_rate(dice):
    doc_indices, _ = suffix_dedup.sample_suffixes(
        pa.array([generate_random_text(dice, 20_000)]), 50, 12
    )
    assert len(doc_indices) == pytest.approx(20_000 * 2 / 40, rel=0.1)
