"""The words of an Arrow array of texts as NumPy arrays, for the steps that run inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopline.plans.packed import gather_runs, offsets

# Text that a task works on at once. The arrays made from it are some tens of times larger.
_CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` that hold about ``_CHUNK_BYTES`` each. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + _CHUNK_BYTES, "right"))
        yield slice(first, last)
        first = last


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two arrays of uint64, element by element."""
    mixed = (left * _HASH_MULTIPLIER + right) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


class WordArray:
    """All words of some texts, in order.

    Word ``i`` is the bytes ``starts[i]:ends[i]`` of ``data`` and belongs to text ``owners[i]``. Text ``t`` begins
    at byte ``origins[t]`` and has the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
        self.origins = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        is_space = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        borders = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = borders[0::2]
        self.ends = borders[1::2]
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A hash of each word's length and its first and last eight bytes. Equal words agree in every task."""
        eight_bytes = self._eight_bytes()
        lengths = self.ends - self.starts
        used = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = eight_bytes[self.starts] & used
        tail = eight_bytes[np.maximum(self.ends - 8, self.starts)] & used
        return combine_hashes(combine_hashes(head, lengths.astype(np.uint64)), tail)

    def whole_hashes(self) -> np.ndarray:
        """``hashes`` that also cover all bytes in between, for callers that never compare the words themselves."""
        hashes = self.hashes()
        long = np.flatnonzero(self.ends - self.starts > 16)
        firsts = offsets((self.ends[long] - self.starts[long] - 9) // 8)
        word, block = gather_runs(firsts, np.arange(len(long)))
        place = 8 * (block - firsts[word] + 1)
        inner = self._eight_bytes()[self.starts[long[word]] + place]
        np.add.at(hashes, long[word], combine_hashes(inner, place.astype(np.uint64)))
        return hashes

    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
