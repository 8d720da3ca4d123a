"""Nearest-neighbour search without a distance limit, over groups of sites that each fit in one task.

Each site is a *disc*: its centre is an actual object, and it may represent other objects within its radius.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.geo import EARTH_RADIUS_M
from hopline.plans.balance import (
    repartition_by_keys,
    hint_join_by_size,
    with_group_aggregates,
)
from hopline.plans.packed import pack_rows, unpack_fields

_POINTS_PER_BATCH = 2_000
# Maximum number of distances that a task holds in memory at once.
_MAX_DISTANCES = 4_000_000
# Floating-point tolerance for distance bounds, about 0.01 mm.
_DISTANCE_TOLERANCE = 1e-12


def pack_discs(discs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack ``(*keys, id, lon, lat, radius_m)`` rows into one row per key. The caller must bound the group size."""
    return pack_rows(discs.select(*keys, "id", "lon", "lat", "radius_m"), keys, "discs")


def join_nearest_discs(
    points: DataFrame,
    discs: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame,
    first_only: bool = False,
) -> DataFrame:
    """Join each distinct ``(*keys, lon, lat)`` to every ``disc`` of its key that could contain its nearest object.

    ``discs`` is the output of ``pack_discs``. With ``first_only``, return only the disc with the nearest centre,
    breaking ties by lowest id. ``sized_by`` is a table with roughly as many rows as ``points``.
    """
    keys = list(keys)

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for row in record_batch.to_struct_array():
                lon, lat = unpack_fields(row["points"], "lon", "lat")
                point_idx, disc_idx = map(
                    np.concatenate, zip(*find_candidate_discs(lon, lat, row["discs"]))
                )
                if first_only:
                    is_first = np.diff(point_idx, prepend=-1) != 0
                    point_idx, disc_idx = point_idx[is_first], disc_idx[is_first]
                matches = {
                    "lon": lon[point_idx],
                    "lat": lat[point_idx],
                    "disc": row["discs"].values.take(disc_idx),
                }
                yield pa.record_batch(
                    {key: pa.repeat(row[key], len(point_idx)) for key in keys} | matches
                )

    batches = (
        with_group_aggregates(
            points,
            keys,
            sized_by,
            count=F.expr("approx_count_distinct(xxhash64(lon, lat), 0.2)"),
        )
        # Adding zero normalizes -0.0 to 0.0: collect_set treats them as distinct, but joins do not.
        .selectExpr(*keys, "(lon + 0D AS lon, lat + 0D AS lat) AS point", "count")
        .groupBy(
            *keys,
            F.expr(
                f"pmod(xxhash64(point), ceil(count / {_POINTS_PER_BATCH})) AS batch"
            ),
        )
        .agg(F.collect_set("point").alias("points"))
        .join(hint_join_by_size(discs, sized_by), keys)
    )
    columns = [*(f"{key} BIGINT" for key in keys), "lon DOUBLE, lat DOUBLE"]
    schema = ", ".join(
        [
            *columns,
            "disc STRUCT<id: BIGINT, lon: DOUBLE, lat: DOUBLE, radius_m: DOUBLE>",
        ]
    )
    return repartition_by_keys(batches, *keys, "batch").mapInArrow(
        search_partition, schema
    )


def find_candidate_discs(
    lon: np.ndarray, lat: np.ndarray, discs: pa.ListScalar
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of points and their candidate discs, ordered by point, distance and id.

    The discs are sorted into spatially compact blocks. For each point, a block is pruned if its bounding circle
    is farther away than the nearest block centre.
    """
    ids, disc_lon, disc_lat, radius_m = unpack_fields(
        discs, "id", "lon", "lat", "radius_m"
    )
    block_size = math.isqrt(len(ids))
    lat_band = np.argsort(np.argsort(disc_lat)) // (block_size * math.isqrt(block_size))
    blocks = np.pad(
        np.lexsort((disc_lon, lat_band)), (0, -len(ids) % block_size), "edge"
    ).reshape(-1, block_size)
    is_valid = (np.arange(blocks.size) < len(ids)).reshape(blocks.shape)
    disc_xyz = _to_unit_vectors(disc_lon, disc_lat)[:, blocks]
    radius = radius_m[blocks] / EARTH_RADIUS_M
    centres = disc_xyz[
        :,
        np.arange(len(blocks)),
        _chord_distance(disc_xyz, disc_xyz.mean(axis=2, keepdims=True)).argmin(axis=1),
    ]
    block_radius = (_chord_distance(disc_xyz, centres[:, :, None]) + radius).max(axis=1)

    point_xyz = _to_unit_vectors(lon, lat)
    chunk_size = max(1, _MAX_DISTANCES // len(ids))
    for start in range(0, len(lon), chunk_size):
        chunk = point_xyz[:, start : start + chunk_size, None]
        centre_dist = _chord_distance(chunk, centres[:, None])
        min_dist = centre_dist.min(axis=1)
        point_idx, block_idx = np.nonzero(
            centre_dist - block_radius <= min_dist[:, None] + _DISTANCE_TOLERANCE
        )
        disc_dist = _chord_distance(chunk[:, point_idx], disc_xyz[:, block_idx])
        np.minimum.at(min_dist, point_idx, disc_dist.min(axis=1))
        pair_idx, slot_idx = np.nonzero(
            is_valid[block_idx]
            & (
                disc_dist - radius[block_idx]
                <= min_dist[point_idx, None] + _DISTANCE_TOLERANCE
            )
        )
        point_idx = start + point_idx[pair_idx]
        disc_idx = blocks[block_idx[pair_idx], slot_idx]
        order = np.lexsort(
            (
                ids[disc_idx],
                _haversine(
                    lon[point_idx],
                    lat[point_idx],
                    disc_lon[disc_idx],
                    disc_lat[disc_idx],
                ),
                point_idx,
            )
        )
        yield point_idx[order], disc_idx[order]


def _to_unit_vectors(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _chord_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the chord length on the unit sphere, which is cheap and ranks pairs like great-circle distance."""
    return np.sqrt(np.square(a - b).sum(axis=0))


def _haversine(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Return the haversine term for ranking near ties. Unlike ``_chord_distance``, mirrored points tie exactly."""
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lon_term
