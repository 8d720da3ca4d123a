"""Deterministic sampling of origin-destination pairs."""

from pyspark.sql import DataFrame

from hopline.plans import ordered
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import materialize

PAIRS_PER_PLACE = 50


def sample_od_pairs(
    nodes: DataFrame, n_pairs: int = PAIRS_PER_PLACE, seed: int = 0
) -> DataFrame:
    """Sample ``n_pairs`` pairs of distinct nodes, with coordinates, from each place with at least two nodes.

    Sampling is uniform and with replacement, so pairs may repeat. Each sample is a hash of the seed, the place
    and the pair number, so the result is unaffected by row order, other places or task retries.
    """
    if n_pairs < 1:
        raise ValueError(f"n_pairs must be positive, not {n_pairs}")
    numbered_nodes = materialize(
        ordered.scan(nodes, ["place_id"], ["node_id"], number=ordered.row_number())
    )
    pairs = (
        nodes.groupBy("place_id")
        .count()
        .where("count >= 2")
        .selectExpr("*", f"explode(sequence(1, {n_pairs:d})) AS pair_no")
        .selectExpr(
            "place_id",
            "pair_no",
            f"pmod(xxhash64({seed:d}L, place_id, pair_no, 'src'), count) AS src_index",
            f"(src_index + 1 + pmod(xxhash64({seed:d}L, place_id, pair_no, 'dst'), count - 1)) % count AS dst_index",
        )
    )
    for endpoint in ("src", "dst"):
        node_lookup = numbered_nodes.selectExpr(
            "place_id",
            f"number - 1 AS {endpoint}_index",
            f"node_id AS {endpoint}",
            f"lon AS {endpoint}_lon",
            f"lat AS {endpoint}_lat",
        )
        pairs = pairs.join(
            hint_join_by_size(node_lookup, numbered_nodes),
            ["place_id", f"{endpoint}_index"],
        )
    return pairs.select(
        "place_id", "pair_no", "src", "dst", "src_lon", "src_lat", "dst_lon", "dst_lat"
    )
