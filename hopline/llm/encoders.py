"""Tokenizers that encode Arrow string arrays as Arrow lists of token ids, for use on executors.

The vocabulary file is read on the driver. Its contents are serialized with the tasks and loaded lazily on first use.
"""

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hopline.llm.word_arrays import iter_chunk_slices

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class Encoder(ABC):
    """Base class for tokenizers with ``n_ids`` token ids. No special tokens are added to the text.

    Most tokenizers never merge across certain byte pairs. Splitting a batch at those pairs and encoding each distinct
    fragment once gives exactly the same ids as encoding the full texts, and is several times faster.
    """

    n_ids: int
    _may_cut: bool
    _group_size = 256

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids for each chunk from ``iter_chunk_slices``. Texts must not be null."""
        if self._may_cut and len(texts):
            return self._encode_fragments(texts)
        return (
            self._encode_whole(texts[chunk_slice])
            for chunk_slice in iter_chunk_slices(texts)
        )

    @abstractmethod
    def spellings(self) -> pa.BinaryArray:
        """Return the byte sequence of each token id."""

    @abstractmethod
    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with the underlying tokenizer library."""

    @abstractmethod
    def _fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat array of fragments and each text's offset into it.

        Concatenating the ids of a text's fragments must give the ids of the full text.
        """

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode unsplit texts in small batches, since Python objects use far more memory than the raw bytes."""
        batches = (
            texts[start : start + self._group_size]
            for start in range(0, max(len(texts), 1), self._group_size)
        )
        return pa.concat_arrays(
            [
                pa.array(self._ids_of(batch.to_pylist()), pa.list_(pa.int32()))
                for batch in batches
            ]
        )

    def _encode_fragments(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        chunks = [
            self._fragments(texts[chunk_slice])
            for chunk_slice in iter_chunk_slices(texts)
        ]
        distinct = pa.concat_arrays(
            [fragments.dictionary for fragments, _ in chunks]
        ).dictionary_encode()
        encoded = self._encode_whole(distinct.dictionary.cast(pa.string()))
        start = 0
        for fragments, offsets in chunks:
            ids = encoded.take(
                distinct.indices[start : start + len(fragments.dictionary)]
            ).take(fragments.indices)
            start += len(fragments.dictionary)
            yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def id_type(n_ids: int) -> np.dtype:
    """Return the smallest little-endian dtype that fits ``n_ids`` ids while leaving its maximum value unused."""
    return np.dtype("<u2" if n_ids < 1 << 16 else "<u4")


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of the raw bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def unpack_binary_array(
    array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``values`` and ``offsets`` of a binary array. This is the inverse of ``pack_binary_array``."""
    array = array.cast(pa.binary())
    offsets = np.frombuffer(array.buffers()[1], np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer splits regardless of context.

    It always splits where whitespace follows non-whitespace, and where punctuation follows a letter.
    """
    whitespace_end_bytes = {
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace() or codepoint == 0x180E
    }
    is_safe = np.zeros((256, 256), bool)
    is_safe[
        np.ix_(
            [byte for byte in range(256) if byte not in whitespace_end_bytes],
            list(b" \n"),
        )
    ] = True
    is_safe[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    return is_safe


_SAFE_SPLIT_TABLE = _build_safe_split_table()


class JsonEncoder(Encoder):
    """Encoder for a ``tokenizers`` JSON file. With ``plain_specials``, special tokens are encoded as plain text."""

    def __init__(self, path: str, plain_specials: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._is_byte_level = "ByteLevel" in json.dumps(
            [pre_tokenizer, config.get("decoder")]
        )
        self._may_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config.get("normalizer")
                or config["model"].get("dropout")
            )
        )
        self._added = [token["content"] for token in config.get("added_tokens", ())]
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def spellings(self) -> pa.BinaryArray:
        if not self._is_byte_level:
            raise ValueError(
                "Only the entries of a byte-level vocabulary can be spelled in bytes."
            )
        # Printable Latin-1 bytes map to themselves; the rest map to consecutive code points starting at U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        unicode_to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in printable), 256)
        )
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.n_ids)
        )
        added_tokens = set(self._added)
        return pa.array(
            [
                (
                    t.encode()
                    if t in added_tokens
                    else t.translate(unicode_to_byte).encode("latin-1")
                )
                for t in tokens
            ]
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at the byte pairs in ``_SAFE_SPLIT_TABLE``. Texts that contain an added token are not split."""
        data, offsets = unpack_binary_array(texts, np.uint8)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = _SAFE_SPLIT_TABLE[data[:-1], data[1:]]
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                is_split[offsets[row] : offsets[row + 1]] = False
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        return pack_binary_array(
            data, split_points
        ).dictionary_encode(), np.searchsorted(split_points, offsets)


class SentencePieceEncoder(Encoder):
    """Encoder for a ``sentencepiece`` model file."""

    _group_size = 4096

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        self.n_ids = processor.vocab_size()
        self._may_cut = _respects_word_boundaries(processor)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def spellings(self) -> pa.BinaryArray:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARKER, " ").encode()

        return pa.array(list(map(id_to_bytes, range(self.n_ids))))

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def _fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts on the first space after each word. The model restores it as the next fragment's prefix."""
        data, offsets = unpack_binary_array(texts, np.uint8)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        is_non_space = (data[:-1] != ord(" ")) & (
            data[:-1] != _SPACE_MARKER.encode()[-1]
        )
        follows_separator = np.zeros(len(data) + 1, bool)
        follows_separator[2:] = (
            is_non_space
            & (data[1:] == ord(" "))
            & ~is_text_start[1:-1]
            & ~is_text_start[2:]
        )
        starts = np.flatnonzero(is_text_start | follows_separator)
        fragments = pack_binary_array(
            data[~follows_separator[1:]], starts - np.cumsum(follows_separator[starts])
        )
        return fragments.dictionary_encode(), np.searchsorted(starts, offsets)


def _respects_word_boundaries(processor: SentencePieceProcessor) -> bool:
    """Return whether the model can safely encode words independently.

    It must normalize only by escaping spaces and adding a prefix space, merge by rank, and have no multi-word pieces.
    """
    ids = list(range(processor.vocab_size()))
    pieces = processor.id_to_piece(ids)
    scores = processor.get_score(ids)
    probe = "  ".join(
        ["", "".join(map(chr, range(0xD800))), "e\N{COMBINING ACUTE ACCENT}", ""]
    )
    return (
        processor.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
        and all(score.is_integer() for score in scores)
        and _SPACE_MARKER in pieces
        and not any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces)
    )
