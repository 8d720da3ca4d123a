"""Align the tokens of two tokenizers, A and B, across a corpus for cross-tokenizer distillation.

Both tokenizers encode each full text with a leading space. A *group* ends wherever tokens from both end at the same
byte offset. A *link* is a pair of tokens with overlapping byte ranges; links are counted corpus-wide per id pair.

Most shared boundaries precede a token that starts with a space. These *anchors* split a document into roughly
word-sized windows. A window's alignment depends only on its two id sequences, so it is computed once per distinct
window in a chunk of documents, and each document is reassembled from its windows.

A text that is null, empty, or does not round-trip exactly through both tokenizers has no tokens, groups or links.
Duplicate rows are counted separately. Only ``doc_id`` and ``text`` are read.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.encoders import (
    Encoder,
    id_type,
    pack_binary_array,
    unpack_binary_array,
)
from hopline.llm.skew import skew_aware_left_join
from hopline.llm.word_arrays import iter_chunk_slices
from hopline.plans.packed import gather_runs, offsets
from hopline.plans.scratch import materialize, measure
from hopline.settings import ConfigLimit

# Maximum number of id pairs (17 bytes each) whose counts are broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_PAIRS = ConfigLimit("spark.hopline.llm.maxBroadcastPairs", 4_000_000)

_DOCUMENT_SCHEMA = (
    "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, "
    "n_best BIGINT, count_sum BIGINT"
)
_ID_BITS = 32


class _Vocabulary:
    """Lookup tables used for alignment, indexed by token id."""

    def __init__(self, encoder: Encoder):
        self.kind = id_type(encoder.n_ids)
        self.spellings = encoder.spellings()
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.is_spaced = pc.starts_with(self.spellings, " ").to_numpy(
            zero_copy_only=False
        )
        self.numerals = pa.array(np.arange(encoder.n_ids)).cast(pa.string())

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        return _join_strings(self.spellings.take(ids.values), ids.offsets, b"")


class _TokenSequences:
    """Concatenated token id sequences from one tokenizer. Sequence ``i`` starts at token offset ``borders[i]``."""

    def __init__(self, packed_ids: pa.BinaryArray, vocabulary: _Vocabulary):
        self.vocabulary = vocabulary
        self.ids, self.borders = unpack_binary_array(packed_ids, vocabulary.kind)
        # Start byte offset of each token, followed by the end offset of the last token.
        self.starts = offsets(vocabulary.lengths[self.ids])

    def anchor_candidates(self) -> np.ndarray:
        is_candidate = np.append(self.vocabulary.is_spaced[self.ids], True)
        is_candidate[self.borders] = True
        return np.flatnonzero(is_candidate)


class AlignedWindows:
    """A chunk of documents, dictionary-encoded as window ``codes``, with the alignment of each distinct window.

    The codes of document ``d`` start at ``borders[d]``, and the links of distinct window ``w`` start at
    ``link_borders[w]``. Each entry of ``pairs`` packs A's id into the high 32 bits and B's id into the low 32 bits.
    """

    def __init__(self, a: _TokenSequences, b: _TokenSequences):
        a_anchors = a.anchor_candidates()
        b_anchors = b.anchor_candidates()
        b_indices = np.searchsorted(b.starts[b_anchors], a.starts[a_anchors])
        is_shared = b.starts[b_anchors[b_indices]] == a.starts[a_anchors]
        a_anchors = a_anchors[is_shared]
        b_anchors = b_anchors[b_indices[is_shared]]
        self.borders = np.searchsorted(a_anchors, a.borders)
        self._n_tokens = {"n_a": np.diff(a.borders), "n_b": np.diff(b.borders)}

        a_windows = pack_binary_array(a.ids, a_anchors)
        b_windows = pack_binary_array(b.ids, b_anchors)
        sentinel = b"\xff" * a.ids.itemsize
        encoded = pc.binary_join_element_wise(
            a_windows, b_windows, sentinel
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[self.codes] = np.arange(len(self.codes))
        self._align(
            _TokenSequences(a_windows.take(unique_indices), a.vocabulary),
            _TokenSequences(b_windows.take(unique_indices), b.vocabulary),
        )

    def _align(self, a: _TokenSequences, b: _TokenSequences) -> None:
        """Start a link at each byte offset where either side starts a token, and a group where both do."""
        start_flags = np.zeros(a.starts[-1] + 1, np.uint8)
        start_flags[a.starts] = 1
        start_flags[b.starts] += 2
        link_starts = np.flatnonzero(start_flags)
        start_flags = start_flags[link_starts]
        a_token, b_token = (
            np.cumsum(is_start, dtype=np.int64) - 1
            for is_start in (start_flags & 1, start_flags >> 1)
        )
        self.pairs = (a.ids[a_token[:-1]].astype(np.int64) << _ID_BITS) + b.ids[
            b_token[:-1]
        ]
        self.link_borders = np.searchsorted(link_starts, a.starts[a.borders])

        group_starts = np.flatnonzero(start_flags == 3)
        self._group_borders = np.searchsorted(group_starts, self.link_borders)
        self._group_sides = ((a, a_token[group_starts]), (b, b_token[group_starts]))

    def pair_counts(self) -> pa.Table:
        """Return ``(pair, count)``, weighting the links of each distinct window by that window's frequency."""
        window_counts = np.bincount(self.codes, minlength=len(self.link_borders) - 1)
        links = pa.table(
            {
                "pair": self.pairs,
                "count": np.repeat(window_counts, np.diff(self.link_borders)),
            }
        )
        counts = links.group_by("pair", use_threads=False).aggregate([("count", "sum")])
        return counts.rename_columns(links.schema.names)

    def document_pairs(self) -> pa.Table:
        """Return ``(document, pair, count)``: the number of links per document and id pair."""
        window_indices, link_indices = gather_runs(self.link_borders, self.codes)
        doc_indices = np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))
        links = pa.table(
            {"document": doc_indices[window_indices], "pair": self.pairs[link_indices]}
        )
        counts = links.group_by(links.schema.names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.rename_columns([*links.schema.names, "count"])

    def sum_links(self, link_values: np.ndarray) -> np.ndarray:
        """Sum ``link_values``, which has one value per entry of ``pairs``, by document."""
        return self._sum_windows(np.diff(offsets(link_values)[self.link_borders]))

    def describe(self) -> dict[str, np.ndarray | pa.Array]:
        """Return each document's token, group and link counts, and its ``groups`` serialized as a string."""
        sides = (
            _join_strings(side.vocabulary.numerals.take(side.ids), starts, ",")
            for side, starts in self._group_sides
        )
        windows = _join_strings(
            pc.binary_join_element_wise(*sides, "|"), self._group_borders, ";"
        )
        return {
            **{
                name: counts.astype(np.int64) for name, counts in self._n_tokens.items()
            },
            "n_groups": self._sum_windows(np.diff(self._group_borders)),
            "n_links": self._sum_windows(np.diff(self.link_borders)),
            "groups": _join_strings(windows.take(self.codes), self.borders, ";"),
        }

    def _sum_windows(self, window_values: np.ndarray) -> np.ndarray:
        return np.diff(offsets(window_values[self.codes])[self.borders])


def _join_strings(
    parts: pa.Array, list_offsets: np.ndarray | pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), parts), separator
    )


class Alignment:
    """Token alignment of a corpus. The constructor encodes each text once and materializes the ids to shared storage.

    A space is prepended to each text for ``a``, whereas ``b`` must add that space itself, as SentencePiece models do.
    """

    def __init__(self, docs: DataFrame, a: Encoder, b: Encoder):
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabularies = _Vocabulary(a), _Vocabulary(b)
            for batch in batches:
                yield from _encode_with_both_tokenizers(batch, (a, b), vocabularies)

        def align_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.RecordBatch, AlignedWindows]]:
            vocabularies = _Vocabulary(a), _Vocabulary(b)
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_chunk_slices(batch["a_ids"])
            ):
                yield chunk, AlignedWindows(
                    *map(
                        _TokenSequences, (chunk["a_ids"], chunk["b_ids"]), vocabularies
                    )
                )

        texts = docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
        ).toDF("doc_id", "text")
        tokens = texts.mapInArrow(encode, "doc_id BIGINT, a_ids BINARY, b_ids BINARY")
        self._tokens = materialize(
            tokens.withColumn("row", F.monotonically_increasing_id())
        )
        self._blocks = align_chunks

    def link_counts(self) -> DataFrame:
        """Return ``(a_id, b_id, count, is_best)`` with the link count of each id pair.

        ``is_best`` marks the pairs with the highest count for their ``b_id``, including ties.
        """
        return self._counts[0].drop("pair")

    def documents(self) -> DataFrame:
        """Return the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and ``groups`` for each input row.

        ``groups`` is serialized as ``a1,a2|b1;a3|b2,b3``. ``count_sum`` is the sum of the corpus-wide counts of the
        row's links, and ``n_best`` is the number of those links marked ``is_best``.
        """
        counts, metrics = self._counts
        can_broadcast = metrics["n_pairs"] <= MAX_BROADCAST_PAIRS.of(
            counts.sparkSession
        )
        score = self._scored_in_tasks if can_broadcast else self._scored_by_join
        scored = score(counts.select("pair", "count", "is_best"))
        return scored.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups",
        )

    @cached_property
    def _counts(self) -> tuple[DataFrame, dict]:
        align_chunks = self._blocks

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch
                for _, windows in align_chunks(batches)
                for batch in windows.pair_counts().to_batches()
            )

        counts = (
            self._tokens.mapInArrow(count_pairs, "pair BIGINT, count BIGINT")
            .groupBy("pair")
            .agg(F.sum("count"))
        )
        id_exprs = (
            f"int(shiftright(pair, {_ID_BITS})) AS a_id",
            f"int(pair % {1 << _ID_BITS}) AS b_id",
        )
        counts = counts.toDF("pair", "count").selectExpr("pair", *id_exprs, "count")
        # Each b_id partition is bounded by A's vocabulary size: at most one pair per A id.
        is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        return measure(counts.withColumn("is_best", is_best), n_pairs=F.count("*"))

    def _scored_in_tasks(self, counts: DataFrame) -> DataFrame:
        table = counts.toArrow().sort_by("pair")
        align_chunks = self._blocks
        broadcast_counts = counts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in table.columns]
        )

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, count, is_best = broadcast_counts.value
            for chunk, windows in align_chunks(batches):
                chunk_pairs = pa.array(windows.pairs).dictionary_encode()
                indices = np.searchsorted(pairs, chunk_pairs.dictionary)[
                    chunk_pairs.indices.to_numpy()
                ]
                scores = {
                    "n_best": windows.sum_links(is_best[indices]),
                    "count_sum": windows.sum_links(count[indices]),
                }
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], **windows.describe(), **scores}
                )

        return self._tokens.mapInArrow(score, _DOCUMENT_SCHEMA)

    def _scored_by_join(self, counts: DataFrame) -> DataFrame:
        align_chunks = self._blocks

        def explode_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, windows in align_chunks(batches):
                for pair_batch in windows.document_pairs().to_batches():
                    row_ids = chunk["row"].take(pair_batch["document"])
                    yield pa.record_batch(
                        {
                            "row": row_ids,
                            "pair": pair_batch["pair"],
                            "n_links": pair_batch["count"],
                        }
                    )

        def describe_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, windows in align_chunks(batches):
                scores = {name: chunk[name] for name in ("n_best", "count_sum")}
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], **windows.describe(), **scores}
                )

        pairs = self._tokens.mapInArrow(
            explode_pairs, "row BIGINT, pair BIGINT, n_links BIGINT"
        )
        agg_exprs = F.expr("sum(IF(is_best, n_links, 0)) AS n_best"), F.expr(
            "sum(count * n_links) AS count_sum"
        )
        scores = (
            skew_aware_left_join(pairs, counts, "pair", "count", spread_by="row")
            .groupBy("row")
            .agg(*agg_exprs)
        )
        scored = self._tokens.join(scores, "row", "left").fillna(
            0, ["n_best", "count_sum"]
        )
        return scored.mapInArrow(describe_documents, _DOCUMENT_SCHEMA)


def _encode_with_both_tokenizers(
    batch: pa.RecordBatch,
    encoders: tuple[Encoder, Encoder],
    vocabularies: tuple[_Vocabulary, _Vocabulary],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's packed token ids from both tokenizers.

    Both id columns are empty unless the text is non-empty and both encodings decode to it with a leading space.
    """
    texts = batch["text"].cast(pa.string())
    prefixed_texts = pc.binary_join_element_wise(" ", texts, "")
    for rows, a_ids in zip(
        iter_chunk_slices(prefixed_texts), encoders[0].encode(prefixed_texts)
    ):
        sides = list(
            zip(
                (a_ids, pa.concat_arrays(list(encoders[1].encode(texts[rows])))),
                vocabularies,
            )
        )
        is_valid = pc.not_equal(texts[rows], "")
        for ids, vocabulary in sides:
            is_valid = pc.and_(
                is_valid,
                pc.equal(vocabulary.spell(ids), prefixed_texts[rows].cast(pa.binary())),
            )
        packed = (
            pack_binary_array(
                ids.values.to_numpy().astype(vocabulary.kind), ids.offsets
            )
            for ids, vocabulary in sides
        )
        columns = [
            batch["doc_id"][rows],
            *(pc.if_else(is_valid, ids, b"") for ids in packed),
        ]
        yield pa.record_batch(columns, names=["doc_id", "a_ids", "b_ids"])


def parse_groups(groups: Column) -> Column:
    """Parse a serialized ``groups`` column into an array of structs with the token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = (
            F.split(F.substring_index(group, "|", count), ",").cast("array<int>")
            for count in (1, -1)
        )
        return F.struct(*(side.alias(name) for side, name in zip(ids, "ab")))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)
