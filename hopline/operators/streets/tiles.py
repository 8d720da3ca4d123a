"""One superstep of a street search: vectorized shortest-path searches within a tile of bounded size.

Searches are split into batches to spread a hot tile across many tasks. Each task stores the distances of all
its searches in one flat array, indexed by ``search * n_nodes + node``, and relaxes them together.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.plans.balance import (
    repartition_by_keys,
    hint_join_by_size,
    with_group_aggregates,
)
from hopline.plans.packed import (
    to_list_array,
    attach_packed,
    trace_parent_paths,
    gather_runs,
    offsets,
    pack_rows,
    unpack_fields,
)

TILE_KEYS = ["place_id", "tile"]
SEARCH_KEYS = ["place_id", "group", "search"]
_BATCH_KEYS = [*TILE_KEYS, "batch"]

# Maximum number of distance labels that a task holds in memory at once.
MAX_LABELS = 2_000_000
# Distance range expanded per iteration, in mean link lengths. As in delta-stepping, this avoids most repeated work.
_WAVE_LINKS = 4
# Number of iterations between updates of each search's distance bound.
_WAVES_PER_CHECK = 4


def assign_batches(
    df: DataFrame, keys: Sequence[str], search_keys: Sequence[str], sized_by: DataFrame
) -> DataFrame:
    """Add ``batch``, capping each at roughly ``settings.BATCH_SEARCHES`` searches and ``settings.GRAPH_SIZE`` rows."""
    search_hash = f"xxhash64({', '.join(search_keys)})"
    spark = df.sparkSession
    n_searches = f"approx_count_distinct({search_hash}, 0.2)"
    n_batches = f"greatest(n_searches / {settings.BATCH_SEARCHES.of(spark)}, n_rows / {settings.GRAPH_SIZE.of(spark)})"
    with_counts = with_group_aggregates(
        df, keys, sized_by, n_searches=F.expr(n_searches), n_rows=F.count("*")
    )
    return with_counts.selectExpr(
        "* EXCEPT (n_searches, n_rows)",
        f"pmod({search_hash}, ceil({n_batches})) AS batch",
    )


def pack_batches(seeds: DataFrame, targets: DataFrame | None) -> DataFrame:
    """Pack seed rows and their groups' targets into input batches for ``search_batches``."""
    batched_seeds = assign_batches(
        seeds, TILE_KEYS, ["group", "search"], sized_by=seeds
    )
    batches = pack_rows(batched_seeds, _BATCH_KEYS, "seeds")
    if targets is None:
        return batches
    batch_targets = (
        batched_seeds.select(*_BATCH_KEYS, "group")
        .distinct()
        .join(hint_join_by_size(targets), [*TILE_KEYS, "group"])
    )
    return attach_packed(
        hint_join_by_size(batches, targets), batch_targets, _BATCH_KEYS, "targets"
    )


def search_batches(
    tiles: DataFrame, batches: DataFrame, paths: bool = False
) -> DataFrame:
    """Search from each batch's seeds within its tile, returning ``(place_id, group, search, reached)``.

    ``tiles`` has an array of ``links``, each ``(src, dst, length_m, is_exit)``. ``batches`` has arrays of:

    * ``seeds``, each ``(group, search, node_id, street_m, bound_m, n_targets)``. A search stops at
      ``bound_m``, or earlier at its farthest target if the tile contains all ``n_targets`` of them.
    * ``targets``, each ``(group, node_id)``. Only targets and exit nodes are reported in ``reached``. If
      this column is absent, every reached node is reported.
    """

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for batch in record_batch.to_struct_array():
                yield from search_batch(batch, paths)

    label_fields = "node_id: BIGINT, street_m: DOUBLE" + (
        ", path: ARRAY<BIGINT>" if paths else ""
    )
    schema = f"place_id BIGINT, group BIGINT, search BIGINT, reached ARRAY<STRUCT<{label_fields}>>"
    return repartition_by_keys(batches.join(tiles, TILE_KEYS), *_BATCH_KEYS).mapInArrow(
        search_partition, schema
    )


class Tile:
    """A tile's links in compressed sparse row (CSR) format, with nodes indexed in id order."""

    def __init__(self, links: pa.ListScalar, extra_nodes: np.ndarray):
        src, dst, length_m, is_exit = unpack_fields(
            links, "src", "dst", "length_m", "is_exit"
        )
        self.ids, node_idx = np.unique(
            np.concatenate([src, dst, extra_nodes]), return_inverse=True
        )
        src, dst = node_idx[: len(src)], node_idx[len(src) : 2 * len(src)]
        order = np.lexsort((dst, src))
        self.size = len(self.ids)
        self.starts = offsets(np.bincount(src, minlength=self.size))
        self.jump = (dst - src)[order]
        self.length_m = length_m[order]
        self.exits = dst[is_exit]
        self.wave_m = _WAVE_LINKS * length_m.mean() if length_m.any() else np.inf

    def relax(
        self,
        seeds: np.ndarray,
        seed_m: np.ndarray,
        bound_m: np.ndarray,
        stop_mask: np.ndarray,
        paths: bool,
    ) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Return shortest distances from the seed labels, parent pointers if ``paths``, and each search's final bound.

        ``stop_mask`` marks each search's targets. A search can stop early once it passes the farthest of them.
        """
        distance = np.full(len(bound_m) * self.size, np.inf)
        parent = np.full(len(distance), -1) if paths else None
        last_position = np.empty(len(distance), np.int64)
        np.minimum.at(distance, seeds, seed_m)
        target_labels = np.flatnonzero(stop_mask)
        bounded_searches, target_offsets = np.unique(
            target_labels // self.size, return_index=True
        )

        frontier, iteration = seeds, 0
        while len(frontier):
            if len(target_labels) and iteration % _WAVES_PER_CHECK == 0:
                farthest_m = np.maximum.reduceat(
                    distance[target_labels], target_offsets
                )
                bound_m[bounded_searches] = np.minimum(
                    bound_m[bounded_searches], farthest_m
                )
            frontier_m = distance[frontier]
            within_bound = frontier_m <= bound_m[frontier // self.size]
            in_bucket = frontier_m <= frontier_m.min() + self.wave_m
            active_labels = frontier[within_bound & in_bucket]

            active_idx, link_idx = gather_runs(self.starts, active_labels % self.size)
            src_labels = active_labels[active_idx]
            dst_labels = src_labels + self.jump[link_idx]
            candidate_m = distance[src_labels] + self.length_m[link_idx]
            improved_idx = np.flatnonzero(candidate_m < distance[dst_labels])
            dst_labels = dst_labels[improved_idx]
            candidate_m = candidate_m[improved_idx]
            np.minimum.at(distance, dst_labels, candidate_m)
            if paths:
                is_shortest = candidate_m == distance[dst_labels]
                parent[dst_labels[is_shortest]] = src_labels[improved_idx[is_shortest]]

            frontier = np.concatenate([frontier[within_bound & ~in_bucket], dst_labels])
            last_position[frontier] = positions = np.arange(len(frontier))
            frontier = frontier[last_position[frontier] == positions]
            iteration = iteration + 1
        return distance.reshape(-1, self.size), parent, bound_m


def search_batch(batch: pa.StructScalar, paths: bool) -> Iterator[pa.RecordBatch]:
    fields = unpack_fields(
        batch["seeds"], "group", "search", "node_id", "street_m", "bound_m", "n_targets"
    )
    order = np.lexsort(fields[2::-1])
    group, search, node_id, street_m, bound_m, n_targets = (
        field[order] for field in fields
    )
    is_first = np.r_[True, (group[1:] != group[:-1]) | (search[1:] != search[:-1])]
    search_offsets = np.flatnonzero(is_first)
    search_idx = np.cumsum(is_first) - 1

    report_all_nodes = "targets" not in batch
    target_group, target_id = (
        (group[:0], group[:0])
        if report_all_nodes
        else unpack_fields(batch["targets"], "group", "node_id")
    )
    tile = Tile(batch["links"], np.concatenate([node_id, target_id]))
    node_idx = np.searchsorted(tile.ids, node_id)
    target_idx = np.searchsorted(tile.ids, target_id)

    chunk_size = max(1, MAX_LABELS // tile.size)
    for chunk_start in range(0, len(search_offsets), chunk_size):
        first_rows = search_offsets[chunk_start : chunk_start + chunk_size]
        groups, group_idx = np.unique(group[first_rows], return_inverse=True)
        target_in_chunk = np.isin(target_group, groups)
        output_mask = np.zeros((len(groups), tile.size), bool)
        output_mask[
            np.searchsorted(groups, target_group[target_in_chunk]),
            target_idx[target_in_chunk],
        ] = True
        output_mask = output_mask[group_idx]

        seed_in_chunk = (search_idx >= chunk_start) & (
            search_idx < chunk_start + chunk_size
        )
        stop_mask = (
            output_mask & (output_mask.sum(axis=1) >= n_targets[first_rows])[:, None]
        )
        seeds = (search_idx[seed_in_chunk] - chunk_start) * tile.size + node_idx[
            seed_in_chunk
        ]
        distance, parent, final_bound_m = tile.relax(
            seeds, street_m[seed_in_chunk], bound_m[first_rows], stop_mask, paths
        )

        output_mask[:, slice(None) if report_all_nodes else tile.exits] = True
        output_mask &= np.isfinite(distance) & (distance <= final_bound_m[:, None])
        labels = np.flatnonzero(output_mask)
        reached = {
            "node_id": tile.ids[labels % tile.size],
            "street_m": distance.ravel()[labels],
        }
        if paths:
            path_sizes, path_labels = trace_parent_paths(parent, labels)
            reached["path"] = to_list_array(
                path_sizes, tile.ids[path_labels % tile.size]
            )
        yield pa.record_batch(
            {
                "place_id": pa.repeat(batch["place_id"], len(first_rows)),
                "group": group[first_rows],
                "search": search[first_rows],
                "reached": to_list_array(
                    output_mask.sum(axis=1), pa.record_batch(reached).to_struct_array()
                ),
            }
        )
