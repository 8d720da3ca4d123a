"""Distance matrices for overlapping groups of nodes, such as those of nearby travellers.

A source shared by several groups is searched once, until the targets of all those groups are reached.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.operators.streets.tiles import MAX_LABELS, Tile
from hopline.plans.balance import repartition_by_keys
from hopline.plans.packed import to_list_array

# Number of consecutive groups that share searches. Limits task size when a source appears in many groups.
_GROUPS_PER_POOL = 128

_RESULT_SCHEMA = "place_id BIGINT, group BIGINT, search BIGINT, reached ARRAY<STRUCT<node_id: BIGINT, street_m: DOUBLE>>"


def collect_search_groups(endpoints: DataFrame) -> DataFrame:
    """Aggregate ``(place_id, group, src, dst)`` rows into each group's ``sources``, ``targets`` and ``pool``.

    Rows are repartitioned by pool, so ``batch_distinct_sources`` needs no additional shuffle.
    """
    partitioned = endpoints.withColumn(
        "pool", F.expr(f"group DIV {_GROUPS_PER_POOL}")
    ).repartition("place_id", "pool")
    return (
        partitioned.groupBy("place_id", "pool", "group")
        .agg(
            F.collect_set("src").alias("sources"), F.collect_set("dst").alias("targets")
        )
        .where("size(sources) > 0 AND size(targets) > 0")
    )


def batch_distinct_sources(groups: DataFrame) -> DataFrame:
    """Split the distinct sources from ``collect_search_groups`` into batches, each with its pool's ``groups``."""
    batch_size = settings.BATCH_SEARCHES.of(groups.sparkSession)
    return (
        groups.groupBy("place_id", "pool")
        .agg(F.collect_list(F.struct("group", "sources", "targets")).alias("groups"))
        .withColumn(
            "sources", F.sort_array(F.array_distinct(F.flatten("groups.sources")))
        )
        .withColumn(
            "first", F.expr(f"explode(sequence(1, size(sources), {batch_size}))")
        )
        .withColumn("sources", F.slice("sources", "first", batch_size))
    )


def search_matrices(places: DataFrame, batches: DataFrame) -> DataFrame:
    """Search ``batch_distinct_sources`` batches over each place's ``links``, returning one row per group and source."""

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for batch in record_batch.to_struct_array():
                yield from _search_batch(batch)

    return repartition_by_keys(
        batches.join(places, "place_id"), "place_id", "pool", "first"
    ).mapInArrow(search_partition, _RESULT_SCHEMA)


def _search_batch(batch: pa.StructScalar) -> Iterator[pa.RecordBatch]:
    sources = batch["sources"].values.to_numpy()
    groups = batch["groups"].values
    tile = Tile(
        batch["links"],
        np.concatenate([sources, groups.field("targets").flatten().to_numpy()]),
    )
    chunk_size = max(1, MAX_LABELS // tile.size)
    for source_chunk in np.split(sources, range(chunk_size, len(sources), chunk_size)):
        rows = [
            np.flatnonzero(np.isin(source_chunk, group_sources.values))
            for group_sources in groups.field("sources")
        ]
        columns = [
            np.searchsorted(tile.ids, group_targets.values)
            for group_targets in groups.field("targets")
        ]
        target_mask = np.zeros((len(source_chunk), tile.size), bool)
        for indices in zip(rows, columns):
            target_mask[np.ix_(*indices)] = True

        seeds = np.arange(len(source_chunk)) * tile.size + np.searchsorted(
            tile.ids, source_chunk
        )
        distance, _, _ = tile.relax(
            seeds,
            np.zeros(len(source_chunk)),
            np.full(len(source_chunk), np.inf),
            target_mask,
            paths=False,
        )
        for group, group_rows, group_columns in zip(
            groups.field("group"), rows, columns
        ):
            street_m = distance[np.ix_(group_rows, group_columns)]
            is_reachable = np.isfinite(street_m)
            reached = {
                "node_id": tile.ids[group_columns][is_reachable.nonzero()[1]],
                "street_m": street_m[is_reachable],
            }
            yield pa.record_batch(
                {
                    "place_id": pa.repeat(batch["place_id"], len(group_rows)),
                    "group": pa.repeat(group, len(group_rows)),
                    "search": source_chunk[group_rows],
                    "reached": to_list_array(
                        is_reachable.sum(axis=1),
                        pa.record_batch(reached).to_struct_array(),
                    ),
                }
            )
