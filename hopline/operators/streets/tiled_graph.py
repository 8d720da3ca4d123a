"""Distributed shortest-path search for places that are too large for one task.

The graph is partitioned into tiles along a space-filling curve. Joins propagate distances across tile boundaries
until they converge. The number of iterations scales with the number of tiles on a route, not the number of
streets (Yan et al., "Blogel", 2014).
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.functions.geo import z_order
from hopline.operators.streets.links import (
    LINK_KEYS,
    NODE_KEYS,
    add_reverse_links,
    label_link_components,
)
from hopline.operators.streets.tiles import (
    SEARCH_KEYS,
    TILE_KEYS,
    pack_batches,
    search_batches,
)
from hopline.plans import fixpoint, ordered
from hopline.plans.packed import pack_rows
from hopline.plans.scratch import materialize, create_scratch_folder
from hopline.plans.unions import union


class TiledGraph:
    """A street graph partitioned into tiles, with the same search semantics as ``StreetGraph.search``.

    ``is_home`` marks the tiles that hold a node's outgoing links. ``is_exit`` marks boundary nodes, which
    appear in more than one tile.
    """

    def __init__(self, nodes: DataFrame, links: DataFrame):
        tile_size = settings.TILE_SIZE.of(nodes.sparkSession)
        self._nodes = nodes.select(NODE_KEYS)
        self._components_folder = create_scratch_folder(
            nodes.sparkSession, "components"
        )
        z_values = nodes.select(
            "place_id", F.expr("node_id AS src"), z_order("lon", "lat").alias("curve")
        )
        # Partition links rather than nodes, so that even a high-degree node cannot exceed the tile size.
        numbered_links = ordered.scan(
            links.join(z_values, ["place_id", "src"]),
            ["place_id"],
            ["curve", "src", "dst"],
            n=ordered.row_number(),
        )
        self._links = materialize(
            numbered_links.selectExpr(
                *LINK_KEYS, "length_m", f"(n - 1) DIV {tile_size} AS tile"
            )
        )

        endpoints = self._links.selectExpr(
            *TILE_KEYS, "stack(2, src, true, dst, false) AS (node_id, is_home)"
        )
        members = endpoints.groupBy(*TILE_KEYS, "node_id").agg(
            F.expr("any(is_home) AS is_home")
        )
        exit_flags = members.groupBy(NODE_KEYS).agg(F.expr("count(*) > 1 AS is_exit"))
        self._members = materialize(members.join(exit_flags, NODE_KEYS))
        dst_exit_flags = self._members.selectExpr(
            *TILE_KEYS, "node_id AS dst", "is_exit"
        )
        self._tiles = materialize(
            pack_rows(
                self._links.join(dst_exit_flags, [*TILE_KEYS, "dst"]),
                TILE_KEYS,
                "links",
            )
        )

    def search(
        self, seeds: DataFrame, targets: DataFrame | None, max_m: float, paths: bool
    ) -> DataFrame:
        seeds = seeds.where(F.col("street_m") <= max_m)
        if paths:
            seeds = seeds.withColumn("path", F.array("node_id"))
        labels = (
            self._everywhere(seeds, max_m)
            if targets is None
            else self._towards(seeds, targets, max_m)
        )
        return labels.select(
            *SEARCH_KEYS,
            F.array(F.struct(*seeds.columns[len(SEARCH_KEYS) :])).alias("reached"),
        )

    def _everywhere(self, seeds: DataFrame, max_m: float) -> DataFrame:
        """Search to all nodes: converge on the tile boundaries first, then compute tile interiors in one pass."""
        boundary_labels = self._settle(
            seeds, seeds.select("place_id", "group", "node_id").limit(0), max_m
        )
        bounded_labels = boundary_labels.withColumns(
            {"bound_m": F.lit(float(max_m)), "n_targets": F.expr("0L")}
        )
        all_labels = union(
            boundary_labels,
            self._step(bounded_labels, self._members.where("is_home"), None),
        )
        return fixpoint.select_best_per_key(
            all_labels, [*SEARCH_KEYS, "node_id"], ["street_m"]
        )

    def _towards(self, seeds: DataFrame, targets: DataFrame, max_m: float) -> DataFrame:
        """Search to targets, splitting groups by component so an unreachable target cannot force a full traversal."""
        subgroup_keys = ["place_id", "group", "component_id"]
        targets = materialize(targets.join(self._components, NODE_KEYS))
        subgroups = materialize(
            targets.select(subgroup_keys)
            .distinct()
            .withColumn("piece", F.monotonically_increasing_id())
        )

        def assign_subgroups(df: DataFrame) -> DataFrame:
            return (
                df.join(subgroups, subgroup_keys)
                .withColumn("group", F.col("piece"))
                .drop("piece", "component_id")
            )

        subgroup_targets = assign_subgroups(targets)
        labels = self._settle(
            assign_subgroups(seeds.join(self._components, NODE_KEYS)).select(
                seeds.columns
            ),
            subgroup_targets,
            max_m,
        )
        target_labels = labels.join(
            subgroup_targets, ["place_id", "group", "node_id"], "left_semi"
        )
        return target_labels.withColumnRenamed("group", "piece").join(
            subgroups.select("piece", "group"), "piece"
        )

    def _settle(self, seeds: DataFrame, targets: DataFrame, max_m: float) -> DataFrame:
        """Iterate until distances converge at the seeds, the targets and the boundary nodes between them."""
        seeds = materialize(seeds)
        tile_targets = materialize(
            targets.join(self._members.select(*TILE_KEYS, "node_id"), NODE_KEYS)
        )
        target_counts = materialize(
            targets.groupBy("place_id", "group").agg(F.count("*").alias("n_targets"))
        )

        def expand_frontier(
            frontier: DataFrame,
            labels: DataFrame,
            entry_filter: str = "is_home AND is_exit",
        ) -> DataFrame:
            reached_stats = (
                labels.join(targets, ["place_id", "group", "node_id"], "left_semi")
                .groupBy(SEARCH_KEYS)
                .agg(
                    F.count("*").alias("n_found"), F.max("street_m").alias("farthest_m")
                )
            )
            bound_m = F.least(
                F.expr("IF(n_found = n_targets, farthest_m, NULL)"), F.lit(float(max_m))
            )
            bounded_frontier = (
                frontier.join(target_counts, ["place_id", "group"], "left")
                .join(reached_stats, SEARCH_KEYS, "left")
                .select(
                    *frontier.columns,
                    bound_m.alias("bound_m"),
                    F.expr("coalesce(n_targets, 0) AS n_targets"),
                )
                .where("street_m <= bound_m")
            )
            return self._step(
                bounded_frontier, self._members.where(entry_filter), tile_targets
            )

        initial_labels = union(seeds, expand_frontier(seeds, seeds, "is_home"))
        return fixpoint.relax(
            initial_labels, SEARCH_KEYS, ["node_id"], ["street_m"], expand_frontier
        )

    def _step(
        self, labels: DataFrame, entry_nodes: DataFrame, targets: DataFrame | None
    ) -> DataFrame:
        """Run one superstep: seed each tile with the labels at its entry nodes and return the resulting labels."""
        paths = "path" in labels.columns
        seeds = materialize(
            labels.drop("path").join(
                entry_nodes.select(*TILE_KEYS, "node_id"), NODE_KEYS
            )
        )
        results = search_batches(self._tiles, pack_batches(seeds, targets), paths)
        reached = results.selectExpr(*SEARCH_KEYS, "inline(reached)")
        if not paths:
            return reached
        path_prefixes = labels.selectExpr(
            *SEARCH_KEYS, "node_id AS entry", "path AS before"
        )
        joined = reached.withColumn("entry", F.col("path")[0]).join(
            path_prefixes, [*SEARCH_KEYS, "entry"]
        )
        return joined.withColumn(
            "path", F.expr("concat(before, slice(path, 2, size(path)))")
        ).select(reached.columns)

    @cached_property
    def _components(self) -> DataFrame:
        """Component ids, computed lazily and stored with the graph, which may outlive the search's scratch scope."""
        node_components = self._nodes.join(
            label_link_components(
                add_reverse_links(self._links.select(LINK_KEYS)).distinct()
            ),
            NODE_KEYS,
            "left",
        )
        node_components = node_components.selectExpr(
            *NODE_KEYS, "coalesce(component_id, node_id) AS component_id"
        )
        return materialize(node_components, self._components_folder)
