"""Exact substring deduplication across documents using a sparse suffix array.

Each window of ``min_words`` words samples only the suffix starting at its minimizer: the ``seed_words``-word n-gram
with the lowest hash (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). Identical windows
sample the same suffix, so no match is missed. Spark sorts the suffixes whose seed occurs in multiple documents.
Adjacent suffixes are then compared and their matches extended in both directions. Each suffix stores only the words
of its own windows; longer passages are assembled by merging the overlapping matches of consecutive suffixes.

A very frequent seed would cause skew by sending all its suffixes to one task. Its windows are grouped by hash
instead, which finds the same passages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.documents import join_results, document_key
from hopline.llm.expressions import (
    concat_range,
    let,
    find_matches,
    ngram_hashes,
    split_words,
)
from hopline.llm.skew import skew_aware_left_join
from hopline.llm.word_arrays import WordArray, iter_chunk_slices, combine_hashes
from hopline.plans.scratch import materialize
from hopline.plans.unions import union
from hopline.settings import ConfigLimit

# Maximum suffixes per seed to compare in a single task.
MAX_SEED_SUFFIXES = ConfigLimit("spark.hopline.llm.maxSeedSuffixes", 1_000)

_DOC_KEY_SCHEMA = "doc STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

# A sampled suffix. Its windows span ``left`` words before ``position`` and ``right`` words starting at it.
_ANCHOR_SCHEMA = f"{_DOC_KEY_SCHEMA}, seed BIGINT, position INT, left INT, right INT"

# A word range ``[start, end)`` that also occurs in another document, or in an earlier one if ``is_copy`` is true.
_MATCH_SCHEMA = f"{_DOC_KEY_SCHEMA}, start BIGINT, end BIGINT, is_copy BOOLEAN"

_SPACES_AND_WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]*+"


def sample_suffixes(
    texts: pa.Array, min_words: int, seed_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the source text index and the other ``_ANCHOR_SCHEMA`` columns per minimizer. Ties use the leftmost seed."""
    words = WordArray(texts)
    seeds_per_window = min_words - seed_words + 1
    word_hashes = words.hashes()
    seeds = np.zeros(max(len(word_hashes) - seed_words + 1, 0), np.uint64)
    for index in range(seed_words):
        seeds = combine_hashes(seeds, word_hashes[index : index + len(seeds)])

    # Pack each seed's index into its lower 32 bits so that the sliding-window minimum also gives the argmin.
    window_mins = seeds >> np.uint64(32) << np.uint64(32) | np.arange(
        len(seeds), dtype=np.uint64
    )
    width = 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        width = width + step

    window_starts = np.flatnonzero(
        words.owners[: len(window_mins)] == words.owners[min_words - 1 :]
    )
    minimizers = window_mins[window_starts].astype(np.uint32).astype(np.int64)
    first_windows = np.flatnonzero(np.diff(minimizers, prepend=-1))
    last_windows = np.flatnonzero(np.diff(minimizers, append=-1))
    anchors = minimizers[first_windows]
    text_indices = words.owners[anchors]
    return text_indices, {
        "seed": seeds[anchors].view(np.int64),
        "position": (anchors - words.offsets[text_indices]).astype(np.int32),
        "left": (anchors - window_starts[first_windows]).astype(np.int32),
        "right": (window_starts[last_windows] + min_words - anchors).astype(np.int32),
    }


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            text_indices, columns = sample_suffixes(
                batch["text"][chunk], min_words, seed_words
            )
            yield pa.record_batch(
                {"doc": batch["doc"][chunk].take(text_indices), **columns}
            )


def _common_prefix_lengths(
    seeds: np.ndarray, passages: pa.Array, max_words: int
) -> np.ndarray:
    """Return each passage's longest common prefix (LCP) with the previous one, in words, or -1 at a new seed.

    Passages must be sorted, and every word must be followed by a space.
    """
    tokens = pc.split_pattern(passages, " ")
    is_word = (
        np.arange(max_words + 1) < pc.list_value_length(tokens).to_numpy()[:, None]
    )
    token_ids = np.full(is_word.shape, -1, np.int32)
    token_ids[is_word] = tokens.values.dictionary_encode().indices.to_numpy()
    lcp = np.logical_and.accumulate(token_ids[1:] == token_ids[:-1], axis=1).sum(axis=1)
    return np.concatenate([[-1], np.where(seeds[1:] == seeds[:-1], lcp, -1)])


def extend_matches(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return the ``_MATCH_SCHEMA`` rows for a suffix array slice that contains all suffixes of each of its seeds.

    Suffixes that share their first ``n`` words form a contiguous run. Those that share their left context do too,
    when sorted by the preceding words. Two suffixes share a window if they are in the same run in both sort orders.
    """
    seeds, positions, left_lengths, right_lengths = (
        suffixes[name].to_numpy() for name in ("seed", "position", "left", "right")
    )
    right_lcp = _common_prefix_lengths(seeds, suffixes["suffix"], min_words)
    left_order = pc.sort_indices(
        suffixes, [("seed", "ascending"), ("leftwards", "ascending")]
    ).to_numpy()
    left_lcp = _common_prefix_lengths(
        seeds[left_order], suffixes["leftwards"].take(left_order), min_words
    )
    left_ranks = np.argsort(left_order)
    id_ranks, hash_ranks = (
        pc.rank(field, tiebreaker="dense").to_numpy()
        for field in suffixes["doc"].flatten()
    )
    doc_keys = id_ranks * np.uint64(len(hash_ranks) + 1) + hash_ranks
    doc_order = np.argsort(doc_keys)

    # Row 0 tracks windows found in any other document; row 1 tracks windows found in an earlier document.
    min_offsets = np.full((2, len(seeds)), min_words)
    max_offsets = np.full((2, len(seeds)), -1)
    for left_offset in range(left_lengths.max() + 1):
        rows = doc_order[
            (left_lengths[doc_order] >= left_offset)
            & (right_lengths[doc_order] >= min_words - left_offset)
        ]
        right_run_ids = np.cumsum(right_lcp < min_words - left_offset)
        left_run_ids = np.cumsum(left_lcp < left_offset)
        run_keys = (
            right_run_ids[rows] * (len(seeds) + 1) + left_run_ids[left_ranks[rows]]
        )
        _, first_indices, window_ids = np.unique(
            run_keys, return_index=True, return_inverse=True
        )
        is_copy = doc_keys[rows] != doc_keys[rows[first_indices]][window_ids]
        for match_type, matched_rows in enumerate(
            (rows[np.bincount(window_ids, is_copy)[window_ids] > 0], rows[is_copy])
        ):
            min_offsets[match_type, matched_rows] = np.minimum(
                min_offsets[match_type, matched_rows], left_offset
            )
            max_offsets[match_type, matched_rows] = left_offset

    match_types, rows = np.nonzero(max_offsets >= 0)
    start = positions[rows] - max_offsets[match_types, rows]
    end = positions[rows] - min_offsets[match_types, rows] + min_words
    return pa.record_batch(
        {
            "doc": suffixes["doc"].take(rows),
            "start": start,
            "end": end,
            "is_copy": match_types == 1,
        }
    )


def _match_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``extend_matches`` to a sorted partition, buffering each batch's last seed as it may span batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        seeds = batch["seed"].to_numpy()
        n_ready = int(np.searchsorted(seeds, seeds[-1]))
        if n_ready:
            yield extend_matches(batch[:n_ready], min_words)
        pending = [batch[n_ready:]]
    for batch in pending:
        yield extend_matches(batch, min_words)


def _find_shared_seed_suffixes(
    docs_df: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return sampled suffixes whose seed occurs in multiple documents, with their windows' text as ``passage``."""
    texts_df = docs_df.select(document_key(), "text")
    anchors_df = materialize(
        texts_df.mapInArrow(
            partial(_extract_anchors, min_words=min_words, seed_words=seed_words),
            _ANCHOR_SCHEMA,
        )
    )
    seed_stats_df = (
        anchors_df.groupBy("seed")
        .agg(
            F.count("*").alias("n_suffixes"),
            F.expr("min(xxhash64(doc)) != max(xxhash64(doc)) AS recurs"),
        )
        .where("n_suffixes > 1")
    )
    shared_anchors_df = (
        skew_aware_left_join(
            anchors_df, seed_stats_df, "seed", "n_suffixes", spread_by="doc"
        )
        .where("recurs")
        .groupBy("doc")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(position, left, right, seed, n_suffixes))) AS anchors"
            )
        )
    )

    def with_passages(words: Column) -> Column:
        def extract_passage(anchor: Column) -> Column:
            start = anchor["position"] - anchor["left"] + 1
            length = anchor["left"] + anchor["right"]
            return F.concat_ws(" ", F.slice(words, start, length))

        return F.transform(
            "anchors",
            lambda anchor: anchor.withField("passage", extract_passage(anchor)),
        )

    return texts_df.join(shared_anchors_df, "doc").select(
        "doc", F.inline(let(split_words(F.col("text")), with_passages))
    )


def _find_matches_by_sorting(suffixes_df: DataFrame, min_words: int) -> DataFrame:
    suffix_array_df = (
        suffixes_df.repartition("seed")
        .withColumn("words", F.split("passage", " "))
        .withColumn(
            "suffix", F.expr("concat_ws(' ', slice(words, left + 1, right), '')")
        )
        .withColumn(
            "leftwards", F.expr("concat_ws(' ', reverse(slice(words, 1, left)), '')")
        )
        .drop("passage", "words")
        .sortWithinPartitions("seed", "suffix")
    )
    return suffix_array_df.mapInArrow(
        partial(_match_adjacent_suffixes, min_words=min_words), _MATCH_SCHEMA
    )


def _find_matches_by_hashing(suffixes_df: DataFrame, min_words: int) -> DataFrame:
    """Find matches for hot seeds by window hash. Identical passages are deduplicated and processed only once."""
    doc_sort_key = F.expr("struct(doc.doc_id IS NULL AS is_unnamed, doc)")
    windows_df = materialize(
        suffixes_df.groupBy(F.xxhash64("passage").alias("key"), "passage")
        .agg(
            F.min(doc_sort_key).alias("first"),
            F.max(doc_sort_key).alias("last"),
            F.count("*").alias("n_copies"),
        )
        .select(
            "*",
            F.posexplode(ngram_hashes(F.split("passage", " "), min_words)).alias(
                "shift", "window"
            ),
        )
        .drop("passage")
    )
    window_owners_df = windows_df.groupBy("window").agg(
        F.expr("if(min(first) != max(last), min(first).doc, NULL) AS owner"),
        F.count("*").alias("n_passages"),
    )
    shared_windows_df = (
        skew_aware_left_join(
            windows_df.drop("first", "last"),
            window_owners_df,
            "window",
            "n_passages",
            spread_by="key",
        )
        .groupBy("key", "n_copies")
        .agg(
            F.expr(
                "collect_list(if(owner IS NULL, NULL, struct(shift, owner))) AS shared"
            )
        )
    )
    occurrences_df = suffixes_df.selectExpr(
        "doc", "position - left AS origin", "xxhash64(passage) AS key"
    )
    return (
        skew_aware_left_join(
            occurrences_df, shared_windows_df, "key", "n_copies", spread_by="doc"
        )
        .withColumn("is_copy", F.expr("explode(array(false, true))"))
        .withColumn(
            "shifts",
            F.expr(
                "filter(shared, window -> NOT is_copy OR window.owner != doc).shift"
            ),
        )
        .where("size(shifts) > 0")
        .withColumn("start", F.col("origin") + F.array_min("shifts"))
        .withColumn("end", F.col("origin") + F.array_max("shifts") + min_words)
        .select("doc", "start", "end", "is_copy")
    )


def find_shared_passages(
    docs_df: DataFrame, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Return ``(doc, shared_spans, removed_spans)`` for documents sharing ``min_words`` consecutive words with another.

    Spans are maximal, zero-based, end-exclusive ranges of word indices. ``shared_spans`` covers exactly the windows
    that also occur in another document, and ``removed_spans`` those that occur in a document with a lower ID (nulls
    last). Whitespace differences are ignored, as are repeats within a document or across its duplicate rows.
    ``seed_words`` affects only performance: longer seeds sample more suffixes but produce fewer chance matches.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError(f"seed_words must be from 1 to min_words, not {seed_words}")
    suffixes_df = materialize(
        _find_shared_seed_suffixes(docs_df, min_words, seed_words)
    )
    is_hot_seed = F.col("n_suffixes") > MAX_SEED_SUFFIXES.of(docs_df.sparkSession)
    matches_df = _find_matches_by_sorting(suffixes_df.where(~is_hot_seed), min_words)
    if not suffixes_df.where(is_hot_seed).isEmpty():
        matches_df = union(
            matches_df,
            _find_matches_by_hashing(suffixes_df.where(is_hot_seed), min_words),
        )

    span_window = Window.partitionBy("doc", "is_copy").orderBy("start")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        matches_df.repartition("doc")
        .withColumn("is_new", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_new").over(span_window))
        .groupBy("doc", "is_copy", "span")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS words"))
        .groupBy("doc")
        .agg(
            F.expr(
                "sort_array(collect_list(if(is_copy, NULL, words))) AS shared_spans"
            ),
            F.expr(
                "sort_array(collect_list(if(is_copy, words, NULL))) AS removed_spans"
            ),
        )
    )


def remove_shared_passages(
    docs_df: DataFrame, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Remove each shared passage from all but the first document that contains it, keeping every input row.

    Adds the span columns from ``find_shared_passages`` and their word counts, ``shared_words`` and ``removed_words``.
    Each word is removed along with its leading whitespace. Null, empty and short texts are unchanged, and a later
    exact duplicate becomes empty.
    """
    removed_spans = F.col("removed_spans")

    def concat_remaining_tokens(tokens: Column) -> Column:
        starts = F.array_prepend(removed_spans["end"], 0)
        ends = F.array_append(removed_spans["start"], F.size(tokens))
        return F.concat_ws(
            "",
            F.zip_with(
                starts, ends, lambda start, end: concat_range(tokens, start, end)
            ),
        )

    def count_words(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    deduplicated_text = let(
        find_matches(F.col("text"), _SPACES_AND_WORD_PATTERN), concat_remaining_tokens
    )
    return (
        join_results(docs_df, find_shared_passages(docs_df, min_words, seed_words))
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("shared_spans", "removed_spans")
            }
        )
        .withColumns(
            {
                "shared_words": count_words("shared_spans"),
                "removed_words": count_words("removed_spans"),
            }
        )
        .withColumn(
            "text",
            F.when(F.size(removed_spans) > 0, deduplicated_text).otherwise(
                F.col("text")
            ),
        )
    )
