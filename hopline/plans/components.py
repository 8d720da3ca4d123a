"""Connected components of many graphs at once.

A graph within ``settings.GRAPH_SIZE`` is labelled in a single task. A larger one is first contracted with joins:
every node merges into the neighbour with the smallest hash, which removes a constant fraction of the nodes per
iteration regardless of diameter (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.plans.balance import repartition_and_group
from hopline.plans.scratch import materialize, measure
from hopline.plans.unions import union


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(graph, node, component)`` for the nodes of undirected ``(graph, a, b)`` edges, all BIGINT.

    Each component is identified by its smallest node id.
    """
    return _label_components(links.select("graph", "a", "b"), depth=0)


def _label_components(links: DataFrame, depth: int) -> DataFrame:
    limit = settings.GRAPH_SIZE.of(links.sparkSession)
    links, metrics = measure(links, n_links=F.count("*"))
    large_graphs = (
        links.groupBy("graph").count().where(f"count > {limit}").select("graph")
    )
    if metrics["n_links"] <= limit or large_graphs.isEmpty():
        return _label_locally(links)
    small_graph_labels = _label_locally(links.join(large_graphs, "graph", "left_anti"))
    return union(
        small_graph_labels,
        _label_by_contraction(links.join(large_graphs, "graph", "left_semi"), depth),
    )


def _label_by_contraction(links: DataFrame, depth: int) -> DataFrame:
    leaders = materialize(
        links.selectExpr("graph", "stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
        .groupBy("graph", "node")
        .agg(F.expr(f"min_by(other, xxhash64(other, {depth})) AS leader"))
    )
    contracted = (
        links.join(leaders.toDF("graph", "a", "x"), ["graph", "a"])
        .join(leaders.toDF("graph", "b", "y"), ["graph", "b"])
        .where("x != y")
        .selectExpr("graph", "least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
    leader_roots = _label_components(contracted, depth + 1).toDF(
        "graph", "leader", "root"
    )
    node_roots = leaders.join(leader_roots, ["graph", "leader"], "left")
    node_roots = materialize(
        node_roots.selectExpr("graph", "node", "coalesce(root, leader) AS root")
    )
    component_ids = node_roots.groupBy("graph", "root").agg(
        F.min("node").alias("component")
    )
    return node_roots.join(component_ids, ["graph", "root"]).select(
        "graph", "node", "component"
    )


def _label_locally(links: DataFrame) -> DataFrame:
    schema = "graph BIGINT, node BIGINT, component BIGINT"
    return repartition_and_group(links, "graph").applyInArrow(label_graph, schema)


def label_graph(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    graph = pa.repeat(links["graph"][0], len(nodes))
    return pa.table({"graph": graph, "node": nodes, "component": nodes[root]})
