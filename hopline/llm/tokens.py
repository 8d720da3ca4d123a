"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopline.llm.word_arrays import iter_chunk_slices

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

# Number of words per tokenizer call.
_WORDS_PER_BATCH = 128


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings]


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Encode each distinct word once, then yield each text's concatenated ids, batched by ``iter_chunk_slices``."""
    word_lists = (
        pc.ascii_split_whitespace(texts[rows]) for rows in iter_chunk_slices(texts)
    )
    word_batches = [
        (word_list.offsets, word_list.values.dictionary_encode())
        for word_list in word_lists
    ]
    vocabulary = pa.concat_arrays(
        [words.dictionary for _, words in word_batches]
    ).dictionary_encode()
    encoded = encode_distinct(vocabulary.dictionary)
    vocabulary_offset = 0
    for offsets, words in word_batches:
        ids = encoded.take(vocabulary.indices[vocabulary_offset:].take(words.indices))
        vocabulary_offset += len(words.dictionary)
        yield pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


class _Encoder:
    """Tokenizer wrapper that deduplicates words if the model has an end-of-word suffix and is whitespace-insensitive."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ends_word = None
        vocabulary = tokenizer.get_vocab()
        probe_ids = _encode(
            tokenizer,
            [
                " One two,  it's\tso?!\n\n4 5\r\n\x0bé\x0cof ",
                "One two , it's so ?! 4 5 é of",
            ],
        )
        if (
            suffix := getattr(tokenizer.model, "end_of_word_suffix", None)
        ) and probe_ids[0] == probe_ids[1]:
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the token ids of each text, batched by ``iter_chunk_slices``."""
        if self._ends_word is None:
            return (
                _encode(self._tokenizer, texts[rows].to_pylist())
                for rows in iter_chunk_slices(texts)
            )
        return (ids.to_pylist() for ids in _encode_by_word(texts, self._encode_words))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        punctuation_separated = pc.replace_substring_regex(
            words, r"^(\pL*[A-Za-z])([[:punct:]]+)$", r"\1 \2"
        )
        return pa.concat_arrays(
            list(_encode_by_word(punctuation_separated, self._encode_bare_words))
        )

    def _encode_bare_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(pc.utf8_is_alpha(words))
        groups = (
            words.take(order[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        encoded = pa.concat_arrays(
            [
                pa.array(self._encode_group(group.to_pylist()), pa.binary())
                for group in groups
            ]
        )
        return encoded.take(pc.sort_indices(order))

    def _encode_group(self, words: list[str]) -> list[bytes]:
        """Encode the words as one joined string, which halves the cost, and split the ids at end-of-word tokens.

        Falls back to encoding them individually unless every word is alphabetic and has one end-of-word token.
        """
        if all(map(str.isalpha, words)):
            (ids,) = _encode(self._tokenizer, [" ".join(words)])
            ends = (
                (
                    np.flatnonzero(self._ends_word[np.frombuffer(ids, TOKEN_ID_DTYPE)])
                    + 1
                )
                * TOKEN_ID_DTYPE.itemsize
            ).tolist()
            if len(ends) == len(words):
                return [ids[start:end] for start, end in zip([0, *ends], ends)]
        return _encode(self._tokenizer, words)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into ``CHUNK_SCHEMA`` rows of at most ``max_length`` tokens.

    ``ids`` holds little-endian uint32 token ids, and ``start`` is the chunk's token offset in the document. A null or
    empty text produces one chunk containing only ``end_id``. Duplicate rows produce duplicate chunks.
    ``tokenizer_file`` is a ``tokenizers`` JSON file; it is read on the driver and serialized with the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(tokenizer_json)
        for batch in batches:
            for rows, ids in zip(
                iter_chunk_slices(batch["text"]), encoder.encode(batch["text"])
            ):
                yield _split_into_chunks(batch["doc_id"][rows], ids, end_id, max_length)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    ).toDF("doc_id", "text")
    return texts.mapInArrow(tokenize_partition, CHUNK_SCHEMA)


def _split_into_chunks(
    doc_ids: pa.Array, encoded: list[bytes], end_id: int, max_length: int
) -> pa.RecordBatch:
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    max_bytes = max_length * TOKEN_ID_DTYPE.itemsize
    row_indices, chunk_indices, chunks = zip(
        *(
            (row_index, chunk_index, ids[start : start + max_bytes])
            for row_index, ids in enumerate(ids + end_token for ids in encoded)
            for chunk_index, start in enumerate(range(0, len(ids), max_bytes))
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(pa.array(row_indices)),
            "piece": pa.array(chunk_indices, pa.int32()),
            "start": np.array(chunk_indices, np.int64) * max_length,
            "length": np.array(
                [len(chunk) // TOKEN_ID_DTYPE.itemsize for chunk in chunks], np.int64
            ),
            "ids": pa.array(chunks, pa.binary()),
        }
    )
