"""Snaps points to the nearest street node in their place. Ties are broken by the lowest node id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.functions import geo
from hopline.operators.spatial import POSITION_COLUMNS, find_stops_near_places
from hopline.operators.timetable import STOP_KEYS
from hopline.plans import ordered
from hopline.plans.balance import find_skewed_keys, hint_join_by_size
from hopline.plans.discs import join_nearest_discs, pack_discs
from hopline.plans.scratch import materialize
from hopline.plans.unions import union

_PATCH_KEYS = ["place_id", "patch"]


class NodeIndex:
    """Spatial index of street nodes for snapping. Set ``reused`` to materialize it instead of recomputing it per use.

    If a place's nodes fit in one task, they are replicated to each batch of its points. A larger place is
    partitioned into patches, and each point is joined only to the patches that could contain its nearest node.
    """

    def __init__(self, nodes: DataFrame, reused: bool = False):
        self._large = find_skewed_keys(nodes, ["place_id"], settings.TILE_SIZE)
        nodes = nodes.select("place_id", "node_id", *POSITION_COLUMNS)
        if self._large is not None:
            self._outlines, self._patches = _partition_into_patches(
                nodes.join(self._large, "place_id", "left_semi")
            )
            nodes = nodes.join(self._large, "place_id", "left_anti")
        packed_nodes = _pack_nodes(nodes, ["place_id"])
        self._whole = materialize(packed_nodes) if reused else packed_nodes

    @property
    def places(self) -> DataFrame:
        """The ``place_id`` of each place with at least one node."""
        small_places = self._whole.select("place_id")
        return small_places if self._large is None else union(small_places, self._large)

    def nearest(self, points: DataFrame) -> DataFrame:
        """Return the nearest street node for each distinct point in a place, as ``(place_id, lon, lat, node_id, snap_m)``."""
        snapped = _snap_by_key(points, self._whole, ["place_id"])
        if self._large is None:
            return snapped
        large_place_points = points.select("place_id", *POSITION_COLUMNS).join(
            self._large, "place_id", "left_semi"
        )
        candidate_patches = join_nearest_discs(
            large_place_points, self._outlines, ["place_id"], sized_by=points
        )
        candidate_patches = materialize(
            candidate_patches.selectExpr(
                "place_id", "disc.id AS patch", *POSITION_COLUMNS
            )
        )
        candidate_nodes = _snap_by_key(candidate_patches, self._patches, _PATCH_KEYS)
        return union(
            snapped,
            ordered.first(
                candidate_nodes, ["place_id", *POSITION_COLUMNS], ["snap_m", "node_id"]
            ),
        )


def find_nearest_nodes(
    points: DataFrame, nodes: DataFrame, max_m: float | None = None
) -> DataFrame:
    """Run ``NodeIndex.nearest`` on a single-use index, dropping points with no node within ``max_m``."""
    snapped = NodeIndex(nodes).nearest(points)
    return snapped if max_m is None else snapped.where(F.col("snap_m") <= max_m)


def snap_to_nodes(
    points: DataFrame, nodes: DataFrame, max_m: float | None = None
) -> DataFrame:
    """Add ``node_id`` and ``snap_m`` to points. Points with no node in their place, or none within ``max_m``, are dropped."""
    return points.join(
        hint_join_by_size(find_nearest_nodes(points, nodes, max_m), points),
        ["place_id", *POSITION_COLUMNS],
    )


def extract_endpoints(requests: DataFrame) -> DataFrame:
    """Return ``(place_id, lon, lat)`` for every origin and destination."""
    return requests.selectExpr(
        "place_id", "stack(2, origin_lon, origin_lat, dest_lon, dest_lat) AS (lon, lat)"
    )


def attach_endpoint_nodes(requests: DataFrame, snapped: DataFrame) -> DataFrame:
    """Add ``src``, ``dst``, ``src_snap_m`` and ``dst_snap_m`` from the ``find_nearest_nodes`` result for the endpoints."""
    for prefix, node_col in (("origin", "src"), ("dest", "dst")):
        lookup = snapped.toDF(
            "place_id", f"{prefix}_lon", f"{prefix}_lat", node_col, f"{node_col}_snap_m"
        )
        requests = requests.join(hint_join_by_size(lookup, snapped), lookup.columns[:3])
    return requests


def snap_requests(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Snap the origin and destination of each valid request to street nodes in its place."""
    requests = materialize(requests)
    return attach_endpoint_nodes(
        requests, materialize(find_nearest_nodes(extract_endpoints(requests), nodes))
    )


def find_centre_nodes(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(place_id, node_id)`` of the street node nearest to each place's centre."""
    return find_nearest_nodes(places, nodes).select("place_id", "node_id")


def snap_place_stops(
    places: DataFrame, nodes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return each place's stops with the nearest ``node_id`` in that place and the snap distance ``snap_m``."""
    return snap_to_nodes(
        materialize(find_stops_near_places(places, stops).drop("distance_m")), nodes
    )


def flag_first_stop_per_node(snapped: DataFrame, scope_col: str) -> DataFrame:
    """Add ``is_first``, which is true for the stop with the lowest key per ``scope_col`` value and node."""
    first_stops = snapped.groupBy(scope_col, "node_id").agg(
        F.min(F.struct(*STOP_KEYS)).alias("_first")
    )
    joined = snapped.join(
        hint_join_by_size(first_stops, snapped), [scope_col, "node_id"]
    )
    return joined.select(
        *snapped.columns, (F.struct(*STOP_KEYS) == F.col("_first")).alias("is_first")
    )


def _pack_nodes(nodes: DataFrame, keys: list[str]) -> DataFrame:
    return pack_discs(
        nodes.selectExpr(*keys, "node_id AS id", *POSITION_COLUMNS, "0D AS radius_m"),
        keys,
    )


def _snap_by_key(points: DataFrame, discs: DataFrame, keys: list[str]) -> DataFrame:
    snap_m = geo.haversine_m(*POSITION_COLUMNS, "disc.lon", "disc.lat")
    matches = join_nearest_discs(
        points.select(*keys, *POSITION_COLUMNS),
        discs,
        keys,
        sized_by=points,
        first_only=True,
    )
    return matches.select(
        "place_id",
        *POSITION_COLUMNS,
        F.expr("disc.id AS node_id"),
        snap_m.alias("snap_m"),
    )


def _partition_into_patches(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a place's n nodes into about sqrt(n) equal patches. Return the patches' bounding discs and their packed nodes."""
    numbered = ordered.scan(
        nodes,
        ["place_id"],
        [geo.z_order(*POSITION_COLUMNS), "node_id"],
        n=ordered.row_number(),
    )
    with_counts = numbered.join(nodes.groupBy("place_id").count(), "place_id")
    patch_nodes = materialize(
        with_counts.selectExpr(*nodes.columns, "n DIV ceil(sqrt(count)) AS patch")
    )

    keys = _PATCH_KEYS
    centroids = patch_nodes.groupBy(keys).agg(
        F.avg("lon").alias("mean_lon"), F.avg("lat").alias("mean_lat")
    )
    centroid_distance_m = geo.haversine_m(*POSITION_COLUMNS, "mean_lon", "mean_lat")
    centres = (
        patch_nodes.join(centroids, keys)
        .groupBy(keys)
        .agg(F.min(F.struct(centroid_distance_m, *POSITION_COLUMNS)).alias("centre"))
    )
    discs = (
        patch_nodes.join(centres, keys)
        .groupBy(*keys, "centre")
        .agg(
            F.max(geo.haversine_m(*POSITION_COLUMNS, "centre.lon", "centre.lat")).alias(
                "radius_m"
            )
        )
        .selectExpr("place_id", "patch AS id", "centre.lon", "centre.lat", "radius_m")
    )
    return materialize(pack_discs(discs, ["place_id"])), materialize(
        _pack_nodes(patch_nodes, keys)
    )
