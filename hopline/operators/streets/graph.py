"""Shortest-path street distances for DataFrames of source nodes.

A place within ``settings.GRAPH_SIZE`` is a single tile and is searched in one pass, with the number of tasks
scaled to its sources. Larger places are delegated to ``TiledGraph``.
"""

import math
from collections.abc import Callable
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.operators.streets import matrices
from hopline.operators.streets.links import (
    LINK_KEYS,
    NODE_KEYS,
    expand_neighbors,
    build_walking_links,
)
from hopline.operators.streets.tiled_graph import TiledGraph
from hopline.operators.streets.tiles import (
    SEARCH_KEYS,
    assign_batches,
    pack_batches,
    search_batches,
)
from hopline.plans import ordered
from hopline.plans.balance import find_skewed_keys, hint_join_by_size
from hopline.plans.packed import pack_tables
from hopline.plans.scratch import by_wave, materialize, written_rows
from hopline.plans.unions import union

# Seeds one unbounded search per node in the ``sources`` array, each in its own group.
_SOURCE_SEEDS_SQL = """transform(sources, node -> (
    node AS group, node AS search, node AS node_id, 0D AS street_m, double('inf') AS bound_m, 0L AS n_targets
)) AS seeds"""


class StreetGraph:
    """Directed graph of street ``nodes`` and ``(place_id, src, dst, length_m)`` links for shortest-path searches.

    ``large_places`` lists the places that were partitioned into tiles, or is None if there are none.
    """

    def __init__(self, nodes: DataFrame, links: DataFrame):
        self.nodes = nodes
        self.links = materialize(links.select(*LINK_KEYS, "length_m"))
        self.large_places = None
        if written_rows(self.links) > settings.GRAPH_SIZE.of(nodes.sparkSession):
            place_ids = union(nodes.select("place_id"), self.links.select("place_id"))
            self.large_places = find_skewed_keys(
                place_ids, ["place_id"], settings.GRAPH_SIZE
            )
        self._tiled, links = None, self.links
        if self.large_places is not None:
            self._tiled = TiledGraph(*self._of_large(nodes, links))
            nodes, links = self._of_large(nodes, links, how="left_anti")
        links = links.withColumn("is_exit", F.lit(False))
        nodes = nodes.select(NODE_KEYS)
        packed_graphs = pack_tables(["place_id"], links=links, nodes=nodes)
        self._whole = materialize(
            packed_graphs.selectExpr("place_id", "0L AS tile", "links")
        )

    @classmethod
    def for_walking(cls, nodes: DataFrame, edges: DataFrame) -> "StreetGraph":
        return cls(nodes, build_walking_links(nodes, edges))

    def in_waves(self, wave: Column) -> Callable[[int], "StreetGraph"]:
        """Return a function that maps a ``wave`` number to a graph that reads only that wave's packed links."""
        get_wave_partition = by_wave(self._whole.withColumn("wave", wave))

        def get_wave_graph(wave_no: int) -> StreetGraph:
            graph = copy(self)
            graph._whole = get_wave_partition(wave_no)
            return graph

        return get_wave_graph

    def search(
        self,
        seeds: DataFrame,
        targets: DataFrame | None = None,
        max_m: float = math.inf,
        paths: bool = False,
    ) -> DataFrame:
        """Run the general multi-source shortest-path search that the other methods build on.

        Each search starts from its ``(place_id, group, search, node_id, street_m)`` seeds, where ``street_m``
        is the initial distance. It looks for the distinct ``(place_id, group, node_id)`` targets of its group,
        or for every node if ``targets`` is None. Returns ``(place_id, group, search, reached)``, where ``reached``
        is an array of ``(node_id, street_m[, path])``; one search may produce several rows.
        """
        seeds = seeds.selectExpr(
            "place_id", "bigint(group)", "bigint(search)", "node_id", "double(street_m)"
        )
        seeds = seeds.toDF(*SEARCH_KEYS, "node_id", "street_m")
        if self._tiled is None:
            return self._search_whole(seeds, targets, max_m, paths)
        untiled_results = self._search_whole(
            *self._of_large(seeds, targets, how="left_anti"), max_m, paths
        )
        return union(
            untiled_results,
            self._tiled.search(*self._of_large(seeds, targets), max_m, paths),
        )

    def spread(self, seeds: DataFrame, max_m: float = math.inf) -> DataFrame:
        """Return ``(place_id, search, node_id, street_m)`` for every node reachable from ``seeds``, which share that schema."""
        results = self.search(seeds.withColumn("group", F.lit(0)), max_m=max_m)
        return results.selectExpr("place_id", "search", "inline(reached)")

    def distances_from(self, sources: DataFrame, max_m: float = math.inf) -> DataFrame:
        """Return ``(place_id, source, node_id, street_m)`` from each ``(place_id, node_id)`` source to every reachable node."""
        seeds = sources.selectExpr(*NODE_KEYS, "node_id AS search", "0 AS street_m")
        return self.spread(seeds, max_m).withColumnRenamed("search", "source")

    def distance_to_any(self, sources: DataFrame, max_m: float = math.inf) -> DataFrame:
        """Return each reachable node's distance from its nearest source, as ``(place_id, node_id, street_m)``."""
        return self.spread(
            sources.selectExpr(*NODE_KEYS, "0 AS search", "0 AS street_m").distinct(),
            max_m,
        ).drop("search")

    def between(self, pairs: DataFrame, paths: bool = False) -> DataFrame:
        """Return ``street_m``, and optionally the nodes in ``path``, for each connected ``(place_id, src, dst)`` pair."""
        targets = pairs.selectExpr("place_id", "src AS group", "dst AS node_id")
        if self._tiled is None:
            batches = assign_batches(targets, ["place_id"], ["group"], sized_by=pairs)
            batches = batches.groupBy("place_id", "batch").agg(
                F.expr("collect_set(group) AS sources"),
                F.expr("collect_set((group, node_id)) AS targets"),
            )
            batches = batches.selectExpr("*", "0L AS tile", _SOURCE_SEEDS_SQL)
            results = search_batches(
                hint_join_by_size(self._whole, self.links), batches, paths
            )
        else:
            seeds = targets.selectExpr(
                "place_id",
                "group",
                "group AS search",
                "group AS node_id",
                "0 AS street_m",
            )
            results = self.search(seeds.distinct(), targets.distinct(), paths=paths)
        return results.selectExpr(
            "place_id", "search AS src", "inline(reached)"
        ).withColumnRenamed("node_id", "dst")

    def matrices(self, endpoints: DataFrame, *sized_by: DataFrame) -> DataFrame:
        """Run ``search`` from every ``src`` to every ``dst`` within each ``(place_id, group)``.

        Searches from a common source are deduplicated across groups; in a tiled place, only across groups with identical nodes.
        ``sized_by`` are the materialized tables that ``endpoints`` is derived from, used to estimate its size.
        """
        groups = matrices.collect_search_groups(endpoints)
        packed_graphs = hint_join_by_size(self._whole, *(sized_by or [endpoints]))
        if self._tiled is None:
            return matrices.search_matrices(
                packed_graphs, matrices.batch_distinct_sources(groups)
            )
        nodes_hash = F.xxhash64(
            F.sort_array("sources"), F.size("sources"), F.sort_array("targets")
        )
        groups = materialize(groups.withColumn("nodes", nodes_hash))
        (untiled_groups,), (tiled_groups,) = self._of_large(
            groups, how="left_anti"
        ), self._of_large(groups)
        distinct_groups = tiled_groups.dropDuplicates(["place_id", "nodes"]).withColumn(
            "group", F.col("nodes")
        )
        sources = distinct_groups.selectExpr(
            "place_id", "group", "explode(sources) AS search"
        )
        seeds = sources.selectExpr("*", "search AS node_id", "0D AS street_m")
        targets = distinct_groups.selectExpr(
            "place_id", "group", "explode(targets) AS node_id"
        )
        results = self._tiled.search(seeds, targets, math.inf, paths=False)
        tiled_results = (
            results.withColumnRenamed("group", "nodes")
            .join(tiled_groups, ["place_id", "nodes"])
            .select(results.columns)
        )
        return union(
            matrices.search_matrices(
                packed_graphs, matrices.batch_distinct_sources(untiled_groups)
            ),
            tiled_results,
        )

    def nearest_source(self, sources: DataFrame) -> DataFrame:
        """Like ``distance_to_any``, but also return the nearest ``source``, breaking ties by lowest id."""
        distances = materialize(self.distance_to_any(sources))
        # A node's nearest sources are those that reach it within the shortest-path subgraph. With those links'
        # weights set to zero, a search that uses each source's rank as its initial distance finds the lowest id.
        shortest_path_links = (
            expand_neighbors(hint_join_by_size(distances), self.links)
            .join(
                hint_join_by_size(distances).toDF("place_id", "dst", "dst_m"),
                ["place_id", "dst"],
            )
            .where("street_m + length_m = dst_m")
            .selectExpr("place_id", "node_id AS src", "dst", "0D AS length_m")
        )
        distinct_sources = distances.join(
            hint_join_by_size(sources), NODE_KEYS, "left_semi"
        ).selectExpr("place_id", "node_id AS source")
        ranks = materialize(
            ordered.scan(
                distinct_sources,
                ["place_id"],
                ["source"],
                sized_by=distances,
                rank=ordered.row_number(),
            )
        )
        seeds = ranks.selectExpr(
            "place_id", "0 AS search", "source AS node_id", "rank AS street_m"
        )
        min_ranks = (
            StreetGraph(self.nodes, shortest_path_links)
            .spread(seeds)
            .selectExpr(*NODE_KEYS, "bigint(street_m) AS rank")
        )
        with_source = min_ranks.join(
            hint_join_by_size(ranks, distances), ["place_id", "rank"]
        )
        return with_source.join(hint_join_by_size(distances), NODE_KEYS).select(
            *NODE_KEYS, "source", "street_m"
        )

    def second_nearest(self, sources: DataFrame, nearest: DataFrame) -> DataFrame:
        """Return each node's distance from the closest source other than its ``nearest_source``, as ``(place_id, node_id, street_m)``.

        Nodes with the same nearest source form a Voronoi cell. A path from any other source last enters that cell
        over a boundary link, so one search seeded from all boundary links and confined to the cells covers all sources.
        """
        cell_lookups = [
            hint_join_by_size(nearest).toDF(
                "place_id", side, f"{side}_cell", f"{side}_m"
            )
            for side in ("src", "dst")
        ]
        links = materialize(
            self.links.join(cell_lookups[0], ["place_id", "src"]).join(
                cell_lookups[1], ["place_id", "dst"]
            )
        )
        boundary_seeds = links.where("src_cell != dst_cell").selectExpr(
            "place_id", "dst", "src_m + length_m"
        )
        # A source at zero distance from a source with a lower id belongs to that source's cell.
        source_cells = nearest.join(hint_join_by_size(sources), NODE_KEYS, "left_semi")
        colocated_seeds = source_cells.where("source != node_id").selectExpr(
            *NODE_KEYS, "0D AS street_m"
        )
        seeds = union(
            colocated_seeds, boundary_seeds.toDF(*colocated_seeds.columns)
        ).withColumn("search", F.lit(0))
        return (
            StreetGraph(self.nodes, links.where("src_cell = dst_cell"))
            .spread(seeds)
            .drop("search")
        )

    def _of_large(
        self, *dfs: DataFrame | None, how: str = "left_semi"
    ) -> list[DataFrame | None]:
        return [
            None if df is None else df.join(self.large_places, "place_id", how)
            for df in dfs
        ]

    def _search_whole(
        self, seeds: DataFrame, targets: DataFrame | None, max_m: float, paths: bool
    ) -> DataFrame:
        seeds = seeds.withColumns(
            {
                "tile": F.expr("0L"),
                "bound_m": F.lit(float(max_m)),
                "n_targets": F.expr("0L"),
            }
        )
        if targets is not None:
            targets = targets.withColumn("tile", F.expr("0L"))
        return search_batches(
            hint_join_by_size(self._whole, self.links),
            pack_batches(seeds, targets),
            paths,
        )
