import base64
import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from copy import copy
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hopline.llm import alignment, queries
from hopline.llm.encoders import JsonEncoder, SentencePieceEncoder
from tests.llm.made_up import documents
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.faults import inject_task_failures

EDGE_CASE_FRAGMENTS = [
    *"ast' \n\t.9é字🚏\xa0\x00",
    "  ",
    "     ",
    " the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
    "tokenisation",
]


@pytest.fixture(scope="module")
def encoders() -> tuple[JsonEncoder, SentencePieceEncoder]:
    byte_level_encoder = JsonEncoder(
        queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE), plain_specials=True
    )
    return byte_level_encoder, SentencePieceEncoder(
        queries.tokenizer_path(queries.PIECE_TOKENIZER_FILE)
    )


def brute_force_alignment(rows: list[dict]) -> tuple[list[dict], Counter]:
    """Align each document independently by token byte ranges, and return the alignments and global link counts."""
    a_tokenizer = Tokenizer.from_file(
        queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_TOKENIZER_FILE)
    )
    ranks = map(
        bytes.split,
        Path(queries.tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    a_bytes_by_id = {int(rank): base64.b64decode(token) for token, rank in ranks}

    def decode_b_token(token_id: int) -> bytes:
        byte_match = re.fullmatch(
            "<0x(..)>", piece := b_tokenizer.id_to_piece(token_id)
        )
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    alignments = []
    for row in rows:
        text = row["text"] or ""
        a_ids, b_ids = a_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, b_tokenizer.encode(text)
        decoded = [a_bytes_by_id[token_id] for token_id in a_ids], list(
            map(decode_b_token, b_ids)
        )
        if not text or any(
            b"".join(token_bytes) != f" {text}".encode() for token_bytes in decoded
        ):
            a_ids, b_ids, decoded = [], [], ([], [])
        a_ends, b_ends = (
            list(accumulate(map(len, token_bytes))) for token_bytes in decoded
        )
        groups = [
            "|".join(
                ",".join(
                    map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)])
                )
                for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
            )
            for start, end in pairwise([0, *sorted(set(a_ends) & set(b_ends))])
        ]
        links = [
            (a_id, b_id)
            for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
            for b_id in b_ids[
                bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1
            ]
        ]
        stats = {
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(links),
        }
        alignments.append(({"doc_id": row["doc_id"], **stats}, links, ";".join(groups)))

    link_counts = Counter(link for _, links, _ in alignments for link in links)
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }
    return [
        stats
        | {
            "n_best": sum(
                link_counts[link] == max_count_by_b_id[link[1]] for link in links
            )
        }
        | {"count_sum": sum(link_counts[link] for link in links), "groups": groups}
        for stats, links, groups in alignments
    ], link_counts


def test_per_word_encoding_matches_full_text_encoding(encoders):
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_TOKENIZER_FILE)
    )
    encoder = copy(encoders[1])
    assert encoder._may_cut

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from([*EDGE_CASE_FRAGMENTS, *"  ▁с", " " * 17]), max_size=20
            ).map("".join),
            max_size=8,
        )
    )
    def check_encoding(texts):
        encoded = [
            ids
            for chunk in encoder.encode(pa.array(["cut off", *texts])[1:])
            for ids in chunk.to_pylist()
        ]
        assert encoded == [reference_tokenizer.encode(text) for text in texts]

    check_encoding()


def test_task_retries_do_not_double_count_links(spark, encoders):
    docs_df = documents(spark, ["the tokenisation of words", "of the words", None])
    aligned = alignment.Alignment(inject_task_failures(docs_df), *encoders)
    assert_same_rows(
        aligned.documents(), brute_force_alignment(collect_rows(docs_df))[0]
    )


def test_edge_case_alignments_match_brute_force(spark, odd_folder, odd_rows):
    expected, _ = brute_force_alignment(odd_rows)
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(queries.token_alignments(spark, odd_folder), expected)


def test_broadcast_and_join_paths_give_same_scores_on_edge_cases(
    spark, encoders, dice, set_limit
):
    texts = [
        "".join(dice.choices(EDGE_CASE_FRAGMENTS, k=dice.randint(0, 12)))
        for _ in range(400)
    ]
    docs_df = documents(spark, [*texts, "a literal ▁ mark is not spelled back", None])
    expected, link_counts = brute_force_alignment(collect_rows(docs_df))
    aligned = alignment.Alignment(docs_df.repartition(3), *encoders)
    assert_same_rows(aligned.documents(), expected)
    assert expected[-2]["n_a"] == 0
    assert collect_sorted_tuples(
        aligned.link_counts(), "a_id", "b_id", "count"
    ) == sorted((*ids, n) for ids, n in link_counts.items())
    set_limit(alignment.MAX_BROADCAST_PAIRS, 1)
    assert_same_rows(aligned.documents(), expected)


def test_duplicate_windows_are_aligned_once(spark, encoders):
    aligned = alignment.Alignment(
        documents(spark, ["the tokenisation of the tokenisation"] * 50), *encoders
    )
    ((_, windows),) = aligned._blocks(
        aligned._tokens.toArrow().combine_chunks().to_batches()
    )
    assert (len(windows.codes), len(windows.link_borders) - 1) == (250, 3)


def test_handles_empty_tables_and_blank_documents(spark, encoders, empty_folder):
    assert queries.token_alignments(spark, empty_folder).count() == 0
    blank_df = alignment.Alignment(documents(spark, [None, ""]), *encoders).documents()
    assert collect_sorted_tuples(blank_df) == [
        (doc_id, *[0] * 6, "") for doc_id in (0, 1)
    ]


def test_parse_groups_returns_token_ids(spark):
    parsed_df = documents(spark, ["1,2|3;4|5,6", ""]).select(
        "doc_id", alignment.parse_groups(F.col("text"))
    )
    assert collect_sorted_tuples(parsed_df) == [
        (0, [{"a": [1, 2], "b": [3]}, {"a": [4], "b": [5, 6]}]),
        (1, []),
    ]
