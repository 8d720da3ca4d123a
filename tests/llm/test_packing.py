import math
import os
import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hopline.llm import packing, queries, tokens
from tests.llm.made_up import documents
from tests.support.compare import group_by_key, collect_rows, collect_sorted_tuples

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def count_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = group_by_key(pieces, "sequence_id")
    for sequence in sequences.values():
        offsets, lengths = zip(*collect_sorted_tuples(sequence, "offset", "length"))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@property_test_settings
@given(st.lists(st.integers(1, 12), max_size=9), st.integers(0, 40))
def test_best_fit_combination_is_optimal(lengths, capacity):
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    best_fit = packing.find_best_fit_combination(Counter(lengths), capacity)
    assert best_fit <= Counter(lengths) and sum(best_fit.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@property_test_settings
@given(
    st.dictionaries(
        st.integers(1, 30), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_packing_plan_assigns_every_piece_and_has_bounded_size(length_counts):
    plan = list(packing.plan_sequences(length_counts, 30))
    assigned_counts = Counter()
    for combination, n_sequences in plan:
        assert sum(combination.elements()) <= 30
        assigned_counts.update(
            {length: count * n_sequences for length, count in combination.items()}
        )
    assert assigned_counts == Counter(length_counts) and len(plan) < 4 * 30


def test_packing_uses_fewer_sequences_than_first_fit(spark):
    pieces_df = spark.range(600).selectExpr(
        "id % 9 AS doc_id", "0 AS piece", "if(id < 200, 3, 2) AS length", "1 AS _rank"
    )
    packed_df = packing.pack_pieces(pieces_df, 7)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert count_sequences(collect_rows(packed_df), 7) == 200
    with pytest.raises(ValueError, match="200 pieces"):
        packing.pack_pieces(pieces_df, 2)


def test_packs_full_documents_into_minimum_number_of_sequences(
    spark, odd_folder, odd_rows
):
    tokenizer = Tokenizer.from_file(vocabulary(queries.TOKENIZER_FILE))
    expected = []
    for row in odd_rows:
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                dict(
                    enumerate(
                        (
                            row["doc_id"],
                            piece_index,
                            start,
                            len(piece),
                            zlib.crc32(piece),
                        )
                    )
                )
            )
    actual = collect_rows(queries.packed_pieces(spark, odd_folder))
    assert collect_sorted_tuples(
        actual, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == collect_sorted_tuples(expected)
    assert count_sequences(actual, 4096) == math.ceil(
        sum(row["length"] for row in actual) / 4096
    )


def test_packed_sequences_round_trip_with_whitespace_preserved(spark):
    texts = ["One  two\nthree", " é 🚏 ", "", "a b"]
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    pieces_df = tokens.tokenize(
        documents(spark, texts), tokenizer_path, end_id=50256, max_length=9
    )
    decoded = {}
    for sequence in collect_rows(
        packing.assemble_sequences(packing.pack_pieces(pieces_df, 9))
    ):
        parts = np.split(np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:])
        decoded |= dict(
            zip(
                sequence["doc_ids"],
                Tokenizer.from_file(tokenizer_path).decode_batch(
                    [p.tolist() for p in parts]
                ),
            )
        )
    assert decoded == dict(enumerate(texts))
