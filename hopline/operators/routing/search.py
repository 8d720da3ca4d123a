"""Partitions journey searches into batches and selects a solver for each batch based on its measured size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline import settings
from hopline.functions.geo import z_order
from hopline.operators.routing.batched import BATCH_KEYS, BatchedSearch
from hopline.operators.routing.joined import (
    SEARCH_KEYS,
    JoinedSearch,
    MultiSourceSearch,
)
from hopline.operators.routing.network import Network
from hopline.operators.streets.links import LINK_KEYS
from hopline.plans import ordered
from hopline.plans.balance import hint_join_by_size, get_partition_count
from hopline.plans.scratch import materialize, measure, written_rows
from hopline.plans.unions import union

# Number of low Z-order bits that vary within one district, a grid cell about 10 km wide.
_DISTRICT_BITS = 24
# Number of low bits of the ``turn`` sort key that hold the row index within a district.
_SORT_KEY_BITS = 38
# Sentinel district for walk-only searches.
_UNKNOWN_DISTRICT = 1 << 24


class JourneySearch:
    """Computes earliest arrivals for a DataFrame of searches.

    ``searches`` has ``(scope_id, variant, place_id, src, dst, start_s)``, where ``dst`` may be null, and a
    ``lon`` and ``lat`` within the scope. All searches in a scope have the same place and destination. ``scopes``
    has ``(scope_id, stop_no, node_id)``. ``sized_by`` is a materialized table used to estimate the size of ``searches``.

    Nearby searches are batched together because their stops largely overlap. A batch with too many stops or
    departures is split by scope, and a scope that still exceeds the limits falls back to a join-based solver.

    Set ``unlimited`` if the number of stops per scope is unbounded. Oversized scopes then use
    ``MultiSourceSearch``, which returns less detail.

    Searches with an empty scope may be flagged ``on_foot``. They are handled separately because their distant
    destinations would lengthen every walking search in a batch.
    """

    def __init__(
        self,
        network: Network,
        searches: DataFrame,
        scopes: DataFrame,
        unlimited: bool = False,
        sized_by: DataFrame | None = None,
    ):
        batch_size = settings.BATCH_SEARCHES.of(searches.sparkSession)
        assigned, metrics = measure(
            _assign_search_batches(
                network,
                searches,
                searches if sized_by is None else sized_by,
                batch_size,
            ),
            n_far_walks=F.count_if("is_far_walk"),
        )
        self._unbatched = (
            [assigned.where("is_far_walk")] if metrics["n_far_walks"] else []
        )
        batched = assigned.where("NOT is_far_walk").drop("is_far_walk")

        self._network = network
        self._scopes = network.with_boarding_rules(scopes)
        self._parts: list[BatchedSearch | JoinedSearch] = []
        remaining = self._take_fitting(batched, max_scopes=batch_size)
        if remaining is not None:
            scope_batch_id = F.min("turn").over(
                Window.partitionBy(*BATCH_KEYS, "scope_id")
            )
            remaining = self._take_fitting(
                materialize(remaining.withColumn("batch", scope_batch_id)), max_scopes=1
            )
        if remaining is not None:
            solver_cls = MultiSourceSearch if unlimited else JoinedSearch
            remaining = materialize(remaining.drop("batch", "turn", "opens_scope"))
            self._unbatched.append(remaining)
            self._parts.append(solver_cls(network, remaining, self._scopes))

    def arrivals(self) -> DataFrame:
        """Return ``by_transport_s``, ``by_walk_s`` and the direct walk time ``access_s`` per search and reached node."""
        return union(*(part.arrivals() for part in self._parts))

    def journeys(self) -> DataFrame:
        """Return ``arrival_s`` and the ``steps`` up to the last ride for each search with a transit route to its destination."""
        return union(*(part.journeys() for part in self._parts))

    def ways(self) -> DataFrame:
        """Return the direct ``street_m`` of each search with connected endpoints, plus its ``journeys`` row if any.

        Batched searches already include this distance, so it is computed here only for unbatched searches.
        """
        results = [
            part.ways() for part in self._parts if isinstance(part, BatchedSearch)
        ]
        if self._unbatched:
            pairs = materialize(
                union(
                    *(
                        searches.select(*SEARCH_KEYS, *LINK_KEYS)
                        for searches in self._unbatched
                    )
                )
            )
            walks = pairs.join(
                materialize(self._network.streets.between(pairs)), LINK_KEYS
            ).select(*SEARCH_KEYS, "street_m")
            if not isinstance(self._parts[-1], BatchedSearch):
                walks = walks.join(
                    self._parts[-1].journeys().hint("merge"), SEARCH_KEYS, "left"
                )
            results.append(walks)
        return union(*results, allow_missing=True)

    def _take_fitting(self, searches: DataFrame, max_scopes: int) -> DataFrame | None:
        """Add a ``BatchedSearch`` for the batches that fit in one task, and return the remaining searches or None."""
        network = self._network
        spark = searches.sparkSession
        batch_stops = (
            hint_join_by_size(searches)
            .where("opens_scope")
            .select(*BATCH_KEYS, "scope_id")
            .join(self._scopes, "scope_id")
        )
        # ``listed`` flags one row per stop in a batch, so the running totals end at the size of the whole batch.
        running_window = Window.partitionBy(BATCH_KEYS).orderBy(
            "node_id", "stop_no", "scope_id"
        )
        is_new = {
            name: ~F.col(name).eqNullSafe(F.lag(name).over(running_window))
            for name in ("node_id", "stop_no")
        }
        n_nodes = F.count_if("opens_node").over(running_window)
        n_rows = F.sum(
            F.when(F.col("listed"), F.col("n_departures") + max_scopes)
        ).over(running_window)
        exceeds_limit = (n_nodes > settings.BATCH_NODES.of(spark)) | (
            n_rows > settings.BATCH_ROWS.of(spark)
        )
        batch_stops, metrics = measure(
            batch_stops.join(
                hint_join_by_size(network.stop_loads, network.stops), "stop_no"
            )
            .repartition(get_partition_count(spark), *BATCH_KEYS)
            .withColumns({"opens_node": is_new["node_id"], "listed": is_new["stop_no"]})
            .withColumn("is_over", exceeds_limit),
            n_over=F.count_if("is_over"),
        )
        if not metrics["n_over"]:
            self._parts.append(BatchedSearch(network, searches, batch_stops))
            return None
        oversized_batches = materialize(
            batch_stops.where("is_over").select(BATCH_KEYS).distinct()
        )
        within_limit_dfs = (
            df.join(oversized_batches, BATCH_KEYS, "left_anti")
            for df in (searches, batch_stops)
        )
        self._parts.append(BatchedSearch(network, *within_limit_dfs))
        return searches.join(oversized_batches, BATCH_KEYS, "left_semi")


def _assign_search_batches(
    network: Network, searches: DataFrame, sized_by: DataFrame, batch_size: int
) -> DataFrame:
    """Assign each search a Z-order sort key (``turn``) and a ``batch`` within its place, grouping nearby searches.

    In a tiled place, the sort key is offset per district so that no batch spans two districts. This keeps the
    walks between a batch's nodes from crossing many tiles. Walk-only searches in a tiled place are flagged
    ``is_far_walk`` and should be excluded from batches. ``opens_scope`` flags the first search of each scope in a batch.
    """
    spark = searches.sparkSession
    large_places = network.streets.large_places
    if large_places is not None:
        searches = searches.join(
            large_places.selectExpr("place_id", "true AS is_large"), "place_id", "left"
        )
    default_flags = {
        name: F.lit(False)
        for name in ("on_foot", "is_large")
        if name not in searches.columns
    }
    searches = searches.withColumns(
        {"curve": z_order("lon", "lat"), **default_flags}
    ).withColumn(
        "district",
        F.expr(
            f"IF(on_foot, {_UNKNOWN_DISTRICT}L, IF(is_large, shiftright(curve, {_DISTRICT_BITS}), 0))"
        ),
    )
    district_keys = ["place_id", "district"]
    is_small = written_rows(sized_by) <= settings.WINDOW_ROWS.of(spark)
    sized_by = sized_by if is_small else searches
    numbered = ordered.scan(
        searches,
        district_keys,
        ["curve", *SEARCH_KEYS],
        sized_by=sized_by,
        n=ordered.row_number(),
    )
    numbered = numbered.withColumn(
        "turn", F.expr(f"shiftleft(district, {_SORT_KEY_BITS}) + n - 1")
    )
    return numbered.withColumn("batch", F.expr(f"turn DIV {batch_size}")).selectExpr(
        "scope_id",
        "bigint(variant) AS variant",
        "place_id",
        "src",
        "bigint(dst) AS dst",
        f"bigint({'NULL' if network.is_literal else 'start_s'}) AS start_s",
        "turn",
        "batch",
        "row_number() OVER (PARTITION BY place_id, district, batch, scope_id ORDER BY turn) = 1 AS opens_scope",
        "on_foot AND is_large <=> true AS is_far_walk",
    )
