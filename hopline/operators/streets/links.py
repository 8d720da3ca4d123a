"""Build routing links from raw street edges, and crop, filter and simplify street graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.geo import EARTH_RADIUS_M
from hopline.plans import ordered
from hopline.plans.balance import hint_join_by_size
from hopline.plans.components import connected_components
from hopline.plans.scratch import materialize

NODE_KEYS = ["place_id", "node_id"]
LINK_KEYS = ["place_id", "src", "dst"]


def build_directed_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge parallel edges into one link per ordered node pair, dropping self-loops and preserving one-way streets.

    ``length_m`` is the length of the parallel edge with the lowest key, and ``shortest_m`` is the minimum length.
    """
    merged_links = (
        edges.where("src != dst")
        .groupBy(LINK_KEYS)
        .agg(
            F.expr("min((edge_key, length_m)).length_m AS length_m"),
            F.expr("min(length_m) AS shortest_m"),
        )
    )
    return filter_links_by_nodes(merged_links, nodes)


def build_walking_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build links like ``build_directed_links``, but ignore edge direction. Every link has a reverse row."""
    undirected_edges = edges.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )
    return add_reverse_links(build_directed_links(nodes, undirected_edges))


def add_reverse_links(links: DataFrame) -> DataFrame:
    value_columns = [name for name in links.columns if name not in LINK_KEYS]
    return links.selectExpr(
        "place_id", "stack(2, src, dst, dst, src) AS (src, dst)", *value_columns
    )


def filter_links_by_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the links with both endpoints in ``nodes``."""
    filtered_links = links
    for endpoint in ("src", "dst"):
        endpoint_nodes = nodes.selectExpr("place_id", f"node_id AS {endpoint}")
        filtered_links = filtered_links.join(
            hint_join_by_size(endpoint_nodes, nodes),
            ["place_id", endpoint],
            "left_semi",
        )
    return filtered_links.select(links.columns)


def expand_neighbors(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """Join each ``(place_id, node_id, ...)`` row to its outgoing links, adding ``dst`` and ``length_m``."""
    return frontier.join(
        links.selectExpr("place_id", "src AS node_id", "dst", "length_m"), NODE_KEYS
    )


def filter_nodes_in_bbox(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each place's nodes within the bounding box that extends ``dist_m`` from its centre."""
    radius_deg = F.degrees(F.col("dist_m") / EARTH_RADIUS_M)
    bboxes = places.select(
        "place_id",
        F.expr("lon AS centre_lon"),
        F.expr("lat AS centre_lat"),
        radius_deg.alias("reach"),
    )
    in_bbox = "abs(lat - centre_lat) <= reach AND abs(lon - centre_lon) <= reach / cos(radians(centre_lat))"
    return nodes.join(bboxes, "place_id").where(in_bbox).select(nodes.columns)


def crop_street_graph(
    places: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the walking links with both endpoints inside their place's bounding box."""
    return build_walking_links(filter_nodes_in_bbox(places, nodes), edges).select(
        *LINK_KEYS, "length_m"
    )


def label_link_components(links: DataFrame) -> DataFrame:
    """Return ``(place_id, node_id, component_id)`` for two-way links. A component's id is its minimum node id."""
    components = connected_components(
        links.where("src < dst").select(LINK_KEYS).toDF("graph", "a", "b")
    )
    return components.toDF(*NODE_KEYS, "component_id")


def compute_street_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's connected component, its size, and whether it is the largest in its place."""
    node_components = nodes.join(label_link_components(links), NODE_KEYS, "left")
    node_components = materialize(
        node_components.selectExpr(
            *NODE_KEYS, "coalesce(component_id, node_id) AS component_id"
        )
    )
    sizes = _compute_component_sizes(node_components)
    largest = _select_largest_component(sizes).selectExpr(
        "place_id", "component_id AS largest_id"
    )
    return node_components.join(
        sizes.join(largest, "place_id"), ["place_id", "component_id"]
    ).selectExpr(
        *NODE_KEYS,
        "component_id",
        "component_size",
        "component_id = largest_id AS is_largest",
    )


def filter_largest_component(links: DataFrame) -> DataFrame:
    """Return the two-way links in each place's largest connected component, by node count."""
    links = materialize(links)
    node_components = materialize(label_link_components(links))
    largest = hint_join_by_size(
        _select_largest_component(_compute_component_sizes(node_components)),
        node_components,
    )
    retained_nodes = hint_join_by_size(
        node_components.join(largest, ["place_id", "component_id"], "left_semi"),
        node_components,
    )
    return links.join(
        retained_nodes.selectExpr("place_id", "node_id AS src"),
        ["place_id", "src"],
        "left_semi",
    )


def simplify_street_graph(links: DataFrame) -> DataFrame:
    """Contract paths of two-way links through degree-2 nodes into chains.

    Returns ``(place_id, node_a, node_b, length_m, n_links)``. The interior nodes of a chain form a
    connected component, so chains of any length are found together. An isolated cycle ends at its minimum node id.
    """
    links = materialize(links.where("src < dst").select(*LINK_KEYS, "length_m"))
    interior_nodes = (
        add_reverse_links(links)
        .groupBy("place_id", F.expr("src AS node_id"))
        .count()
        .where("count = 2")
    )
    node_chains = interior_nodes.join(
        hint_join_by_size(
            label_link_components(filter_links_by_nodes(links, interior_nodes)), links
        ),
        NODE_KEYS,
        "left",
    ).selectExpr(*NODE_KEYS, "coalesce(component_id, node_id) AS chain")
    node_chains = materialize(node_chains)
    for endpoint in ("src", "dst"):
        links = links.join(
            hint_join_by_size(node_chains).toDF(
                "place_id", endpoint, f"{endpoint}_chain"
            ),
            ["place_id", endpoint],
            "left",
        )
    # A link that touches no interior node has a null chain id and forms its own group.
    segments = links.selectExpr(
        "place_id",
        "coalesce(src_chain, dst_chain) AS chain",
        "IF(src_chain IS NULL, src, NULL) AS a",
        "IF(dst_chain IS NULL, dst, NULL) AS b",
        "length_m",
    )
    return (
        segments.groupBy("place_id", "chain", F.expr("IF(chain IS NULL, (a, b), NULL)"))
        .agg(
            F.expr("coalesce(min(least(a, b)), chain) AS node_a"),
            F.expr("coalesce(max(greatest(a, b)), chain) AS node_b"),
            F.expr("sum(length_m) AS length_m"),
            F.expr("count(*) AS n_links"),
        )
        .select("place_id", "node_a", "node_b", "length_m", "n_links")
    )


def prepare_chains(places: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Crop each place's graph to its bounding box, keep the largest component and simplify it into chains."""
    return simplify_street_graph(
        filter_largest_component(crop_street_graph(places, nodes, edges))
    )


def get_chain_endpoints(chains: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that are an endpoint of a chain."""
    endpoints = chains.selectExpr(
        "place_id", "explode(array(node_a, node_b)) AS node_id"
    ).distinct()
    return nodes.join(hint_join_by_size(endpoints, chains), NODE_KEYS, "left_semi")


def chains_to_edges(chains: DataFrame) -> DataFrame:
    """Convert chains to street edges. All share one ``edge_key``, so the shortest parallel chain is selected."""
    return chains.selectExpr(
        "place_id", "node_a AS src", "node_b AS dst", "0 AS edge_key", "length_m"
    )


def _compute_component_sizes(node_components: DataFrame) -> DataFrame:
    return node_components.groupBy("place_id", "component_id").agg(
        F.count("*").alias("component_size")
    )


def _select_largest_component(sizes: DataFrame) -> DataFrame:
    return ordered.first(
        sizes, ["place_id"], [F.desc("component_size"), "component_id"]
    )
