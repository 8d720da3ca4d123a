"""Bin-pack document pieces into sequences using minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Each sequence starts with the longest remaining piece, and a subset-sum search finds the best fit for the remaining
capacity. Pieces of equal length are interchangeable, so the search needs only a histogram of lengths, and each
combination is reused while enough pieces remain. The plan size therefore depends on the capacity rather than the
corpus size, and all pieces are packed globally. Spark counts the pieces, ranks them within each length and joins
them to the placement table.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.documents import unique_column_name
from hopline.llm.skew import count_rows_by_group, assign_row_numbers
from hopline.plans.scratch import measure

# Each row assigns the pieces of one length with rank in [``first_rank``, ``end_rank``) to consecutive sequences
# starting at ``first_sequence``. Each sequence gets ``per_sequence`` pieces, laid out contiguously from ``offset``.
_PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "per_sequence",
        "offset",
    )
)


def find_best_fit_combination(
    available_counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the piece counts, keyed by length, with the largest total length that does not exceed ``capacity``.

    Bit ``n`` of ``reachable_sums`` is set if a subset of the pieces tried so far sums to ``n``. Long pieces are tried
    first and the search stops at an exact fit, which saves short pieces for the sequences that need them.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in filter(available_counts.get, range(capacity, 0, -1)):
        # Binary splitting: batches of 1, 2, 4, ... pieces can be combined to form any count.
        n_usable = min(available_counts[length], capacity // length)
        batch_size = 1
        while n_usable:
            batch_size = min(batch_size, n_usable)
            steps.append((length, batch_size, reachable_sums))
            reachable_sums |= (reachable_sums << length * batch_size) & capacity_mask
            n_usable = n_usable - batch_size
            batch_size = 2 * batch_size
        if reachable_sums >> capacity:
            break

    combination = Counter()
    remaining_sum = reachable_sums.bit_length() - 1
    for length, batch_size, previous_sums in reversed(steps):
        if not (previous_sums >> remaining_sum) & 1:
            combination[length] += batch_size
            remaining_sum -= length * batch_size
    return combination


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(combination, n_sequences)`` pairs that cover all pieces, given their ``counts`` by length.

    A combination is repeated until too few pieces of one of its lengths remain. This leaves less than one sequence's
    worth of that length and at least halves its count, so there are fewer than ``4 * capacity`` combinations.
    """
    remaining = Counter(counts)
    for longest in sorted(remaining, reverse=True):
        while remaining[longest]:
            remaining[longest] -= 1
            combination = find_best_fit_combination(remaining, capacity - longest)
            remaining[longest] += 1
            combination[longest] += 1
            n_sequences = min(
                remaining[length] // count for length, count in combination.items()
            )
            remaining.subtract(
                {length: count * n_sequences for length, count in combination.items()}
            )
            yield combination, n_sequences


def _build_placement_table(counts: Mapping[int, int], capacity: int) -> pa.Table:
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for combination, n_sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            placement = (
                length,
                next_rank[length],
                next_rank[length] + count * n_sequences,
                first_sequence,
                count,
                offset,
            )
            placements.append(dict(zip(_PLACEMENT_SCHEMA.names, placement)))
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return pa.Table.from_pylist(placements, _PLACEMENT_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Duplicate rows are placed separately. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    has_invalid_length = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    pieces, metrics = measure(pieces, n_misfits=F.count_if(has_invalid_length))
    if metrics["n_misfits"]:
        raise ValueError(
            f"{metrics['n_misfits']} pieces do not have a length from 1 to {capacity}."
        )
    counts = count_rows_by_group(pieces, "length")
    rank_name = unique_column_name(pieces, "_rank")
    placement_name = unique_column_name(pieces, "_place")
    ranked = assign_row_numbers(
        pieces, "length", counts, F.xxhash64("doc_id", "piece"), rank_name
    )
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(counts, capacity)
    ).select(F.struct("*").alias(placement_name))

    rank = F.col(rank_name)
    placement = F.col(placement_name)
    join_condition = (
        (F.col("length") == placement["length"])
        & (rank >= placement["first_rank"])
        & (rank < placement["end_rank"])
    )
    index = rank - placement["first_rank"]
    output_columns = {
        "sequence_id": placement["first_sequence"]
        + F.call_function("div", index, placement["per_sequence"]),
        "offset": placement["offset"]
        + index % placement["per_sequence"] * F.col("length"),
    }
    return (
        ranked.join(F.broadcast(placements), join_condition)
        .withColumns(output_columns)
        .drop(rank_name, placement_name)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
