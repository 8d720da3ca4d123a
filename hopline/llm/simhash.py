"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Fingerprints are indexed
by ``(position, byte)``, matching bytes are counted per pair, and candidates with at least ``8 - d`` are verified.

A single index would have only 2,048 posting lists, each a fixed fraction of the corpus. It is therefore partitioned
into cells of fingerprints that match in ``4 - d`` of their four byte pairs, so every near-duplicate pair shares a
cell. Oversized cells, caused by large near-duplicate clusters, skip pairwise comparison: their members are linked
through shared bit-flip variants instead.
"""

from collections.abc import Iterable
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.documents import (
    join_results,
    document_key,
    unique_column_name,
    exclude_documents,
)
from hopline.llm.expressions import constant_array, split_words
from hopline.llm.skew import skew_aware_left_join
from hopline.plans.components import connected_components
from hopline.plans.ordered import top_k_per_group
from hopline.plans.scratch import materialize, measure
from hopline.plans.unions import union
from hopline.settings import ConfigLimit

# Maximum cell size for pairwise comparison. Larger cells use a linear-time method that gives the same clusters.
MAX_CELL_SIZE = ConfigLimit("spark.hopline.llm.maxCellSize", 24)


def fingerprint_documents(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc, fingerprint)``, where a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle, and a
    text with no words has fingerprint 0.
    """
    words = split_words(F.translate("text", ascii_uppercase, ascii_lowercase))
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    shifted_words = [
        F.slice("words", index + 1, n_shingles) for index in range(shingle_words)
    ]
    shingle_fields = [F.col("shingle")[str(index)] for index in range(shingle_words)]
    shingle_hashes_df = (
        docs_df.select(document_key(), words.alias("words"))
        .select("doc", F.explode_outer(F.arrays_zip(*shifted_words)).alias("shingle"))
        .select(
            "doc",
            F.when(
                F.isnotnull("shingle"), F.xxhash64(F.concat_ws(" ", *shingle_fields))
            ).alias("hash"),
        )
    )

    # Pack two bit counters into each sum, in its lower and upper 32 bits.
    packed_sums = [
        F.expr(f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}L) AS sum_{bit}")
        for bit in range(32)
    ]
    bit_counts = [
        f"(shiftright(sum_{bit % 32}, {bit // 32 * 32}) & {(1 << 32) - 1}L)"
        for bit in range(64)
    ]
    fingerprint_sql = " | ".join(
        f"if(2 * {count} > n, shiftleft(1L, {bit}), 0L)"
        for bit, count in enumerate(bit_counts)
    )
    return (
        shingle_hashes_df.groupBy("doc")
        .agg(F.count("hash").alias("n"), *packed_sums)
        .selectExpr("doc", f"{fingerprint_sql} AS fingerprint")
    )


def link_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints within Hamming distance ``max_distance``.

    Every pair within that distance is connected, either directly or transitively.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(f"max_distance must be from 0 to 3, not {max_distance}")
    cells = []
    for free_pairs in combinations(range(4), max_distance):
        free_positions = [
            position for position in range(8) if position // 2 in free_pairs
        ]
        fixed_mask = _bitmask(
            bit for bit in range(64) if bit // 8 not in free_positions
        )
        cell_id = F.xxhash64(
            F.lit(fixed_mask), F.col("fingerprint").bitwiseAND(fixed_mask)
        )
        cells.append(
            F.struct(
                cell_id.alias("cell"),
                F.lit(sum(1 << position for position in free_positions)).alias("free"),
            )
        )
    members_df = distinct_df.select("fingerprint", F.inline(F.array(*cells)))
    shared_cells_df = (
        members_df.groupBy("cell")
        .agg(F.count("*").alias("n_members"))
        .where("n_members > 1")
    )
    members_df = materialize(
        skew_aware_left_join(
            members_df, shared_cells_df, "cell", "n_members", spread_by="fingerprint"
        ).dropna()
    )

    is_oversized = F.col("n_members") > MAX_CELL_SIZE.of(distinct_df.sparkSession)
    index_edges_df = _link_by_shared_bytes(
        members_df.where(~is_oversized), max_distance
    )
    bit_flip_edges_df = _link_by_bit_flips(
        members_df.where(is_oversized).select("fingerprint").distinct(), max_distance
    )
    return union(index_edges_df, bit_flip_edges_df).distinct()


def _bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _link_by_shared_bytes(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on each cell's ``free`` bytes and verify the Hamming distance of pairs with enough matching bytes."""
    postings_df = (
        members_df.withColumn("position", F.expr("explode(sequence(0, 7))"))
        .where("bit_get(free, position) = 1")
        .selectExpr(
            "cell",
            "position",
            "shiftrightunsigned(fingerprint, 8 * position) & 255 AS byte",
            "fingerprint",
        )
    )
    left_df, right_df = (
        postings_df.withColumnRenamed("fingerprint", side) for side in "ab"
    )
    fixed_bytes = 8 - 2 * max_distance
    min_matching_bytes = 8 - max_distance
    return (
        left_df.join(right_df.hint("merge"), ["cell", "position", "byte"])
        .where("a < b")
        .groupBy("cell", "a", "b")
        .count()
        .where(F.col("count") + fixed_bytes >= min_matching_bytes)
        .where(f"bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _link_by_bit_flips(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a bit-flip variant to a single representative.

    Any two fingerprints within ``max_distance`` bits share a variant halfway between them.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = constant_array(
        _bitmask(bits)
        for n_bits in range(outer_radius + 1)
        for bits in combinations(range(64), n_bits)
    )
    representative = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))
    )
    return (
        fingerprints_df.withColumn("flip", F.explode(flip_masks))
        .select(
            representative.over(Window.partitionBy(F.expr("fingerprint ^ flip"))).alias(
                "a"
            ),
            F.col("fingerprint").alias("b"),
        )
        .where("a != b")
    )


def cluster_documents(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc, fingerprint, first)`` per document, where ``first`` is the key of its cluster's canonical document.

    Clusters are connected components of fingerprints within Hamming distance ``max_distance``. The canonical document
    has the lowest ID, with nulls last. Texts with no words form one cluster. Identical fingerprints are deduplicated
    before linking, so exact duplicates are never compared pairwise.
    """
    fingerprints_df = materialize(fingerprint_documents(docs_df, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            _first("doc"), F.count("*").alias("n_docs")
        )
    )
    edges_df = link_fingerprints(distinct_df, max_distance).withColumn(
        "graph", F.lit(0).cast("long")
    )
    components_df = connected_components(edges_df).selectExpr(
        "node AS fingerprint", "component"
    )
    linked_df = materialize(distinct_df.join(components_df, "fingerprint"))

    clusters_df = linked_df.groupBy("component").agg(
        _first("first"), F.count("*").alias("n_prints")
    )
    assignments_df = skew_aware_left_join(
        linked_df.select("fingerprint", "component"),
        clusters_df,
        "component",
        "n_prints",
        spread_by="fingerprint",
    )
    canonical_df = distinct_df.join(
        assignments_df.selectExpr("fingerprint", "first AS first_linked"),
        "fingerprint",
        "left",
    ).selectExpr("fingerprint", "coalesce(first_linked, first) AS first", "n_docs")
    return skew_aware_left_join(
        fingerprints_df, canonical_df, "fingerprint", "n_docs", spread_by="doc"
    ).drop("n_docs")


def _first(key_col: str) -> Column:
    return F.min(
        F.struct(F.col(f"{key_col}.doc_id").isNull(), F.col(key_col).alias("key"))
    )["key"].alias("first")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per cluster: its canonical document, deduplicated if it has multiple rows.

    Rows are selected by key only, so text is shuffled at most once, and not at all when few keys are dropped.
    """
    canonical_flags_df = cluster_documents(
        docs_df, shingle_words, max_distance
    ).selectExpr("doc", "doc = first AS is_first")
    counts_df = docs_df.groupBy(document_key()).count().join(canonical_flags_df, "doc")
    duplicates_df, metrics = measure(
        counts_df.where("NOT is_first OR count > 1"), n_repeated=F.count_if("is_first")
    )
    unique_df = exclude_documents(docs_df, duplicates_df)
    if not metrics["n_repeated"]:
        return unique_df
    key_col = unique_column_name(docs_df, "_doc")
    rank_col = unique_column_name(docs_df, "_rank")
    repeated_df = join_results(
        docs_df, duplicates_df.where("is_first").select("doc"), "left_semi"
    ).withColumn(key_col, document_key())
    deduplicated_df = top_k_per_group(
        repeated_df,
        [key_col],
        [F.xxhash64(F.to_json(F.struct("*").dropFields("text")))],
        1,
        rank_col,
    )
    return union(unique_df, deduplicated_df.drop(key_col, rank_col))
