"""Journey searches in batches of a checked size, each relaxed to its end inside one task.

A batch brings along only the stops in its scopes, the rides that leave them and the walks between their nodes.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hopline.operators.routing.labels import BatchLabelSolver
from hopline.operators.routing.network import Network
from hopline.plans.balance import repartition_and_group, hint_join_by_size
from hopline.plans.packed import to_list_array, pack_tables
from hopline.plans.unions import union

BATCH_KEYS = ["place_id", "batch"]

_JOURNEY_SCHEMA = "arrival_s BIGINT, steps ARRAY<STRUCT<node_id: BIGINT, time_s: BIGINT, went_by: STRING>>"


class BatchedSearch:
    """``searches`` and the ``members`` of their scopes by ``batch``. A batch's stop is ``listed`` in one member."""

    def __init__(self, network: Network, searches: DataFrame, members: DataFrame):
        stops = members.where("listed")
        boarding = stops.selectExpr(
            *BATCH_KEYS, "feed_id", "stop_id AS from_stop", "stop_no AS from_no"
        )
        rides = network.rides.join(
            hint_join_by_size(boarding, members), ["feed_id", "from_stop"]
        )
        self._batches = pack_tables(
            BATCH_KEYS,
            searches=searches,
            members=members.select(
                *BATCH_KEYS, "scope_id", "stop_no", "node_id", "boardable", "ready_s"
            ),
            stops=stops.selectExpr(
                *BATCH_KEYS, "stop_no", f"{_stop_key_sql('stop_id')} AS name"
            ),
            rides=rides.selectExpr(
                *BATCH_KEYS,
                "from_no",
                f"{_stop_key_sql('to_stop')} AS to_name",
                "ride_s",
                "departures",
            ),
        )
        walk_ends = union(
            stops.selectExpr(*BATCH_KEYS, "node_id AS src", "node_id AS dst"),
            searches.select(*BATCH_KEYS, "src", "dst"),
        )
        walks = network.streets.matrices(
            walk_ends.withColumnRenamed("batch", "group"), members, searches
        )
        self._walks = walks.withColumnRenamed("group", "batch")

    def arrivals(self) -> DataFrame:
        return self._solve(
            BatchLabelSolver.arrivals,
            "node_id BIGINT, by_transport_s BIGINT, by_walk_s BIGINT, access_s BIGINT",
        )

    def journeys(self) -> DataFrame:
        return self._solve(BatchLabelSolver.journeys, _JOURNEY_SCHEMA)

    def ways(self) -> DataFrame:
        return self._solve(BatchLabelSolver.ways, f"street_m DOUBLE, {_JOURNEY_SCHEMA}")

    def _solve(
        self, report: Callable[[BatchLabelSolver], pa.Table], columns: str
    ) -> DataFrame:
        def solve(batch: pa.Table, walks: pa.Table) -> pa.Table:
            return report(BatchLabelSolver(filter_rides_within_batch(batch), walks))

        batches, walks = (
            repartition_and_group(side, *BATCH_KEYS)
            for side in (self._batches, self._walks)
        )
        return batches.cogroup(walks).applyInArrow(
            solve, f"scope_id BIGINT, variant BIGINT, {columns}"
        )


def filter_rides_within_batch(batch: pa.Table) -> pa.Table:
    """A batch with only the rides that end at one of its own stops, ``to_no``. A join would shuffle them again."""
    stops = batch["stops"][0].values
    rides = batch["rides"][0].values
    to_no = stops.field("stop_no").take(
        pc.index_in(rides.field("to_name"), stops.field("name"))
    )
    inner = (
        pa.RecordBatch.from_struct_array(rides)
        .append_column("to_no", to_no)
        .filter(to_no.is_valid())
    )
    return batch.drop_columns("rides").append_column(
        "rides", to_list_array([len(inner)], inner.to_struct_array())
    )


def _stop_key_sql(stop: str) -> str:
    """The SQL for a text that names a stop of ``feed_id`` and no other."""
    return f"concat(length(feed_id), ':', feed_id, {stop})"
