"""Convert timetables to stop-to-stop connections ``(feed_id, from_stop, to_stop, depart_s, arrive_s)``.

Only arrival times are used. See ``calendars`` for filtering connections to a service date.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.operators.timetable import STOP_KEYS, TRIP_KEYS, repartition_by_trip
from hopline.plans import ordered
from hopline.plans.balance import hint_shuffle_hash, get_partition_count

_STOP_ORDER_COLUMNS = ["stop_sequence", "arrival_s", "stop_id"]

# Fraction of all partitions that one hour's edges are distributed across.
_TASK_SHARE_PER_HOUR = 0.25


def filter_valid_stop_times(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return stop times of known trips with a stop ID, sequence and valid arrival time. Duplicates are kept."""
    return _parse_stop_times(stop_times).join(
        hint_shuffle_hash(trips.select(TRIP_KEYS).distinct()), TRIP_KEYS, "left_semi"
    )


def _parse_stop_times(stop_times: DataFrame) -> DataFrame:
    non_null = stop_times.dropna(subset=[*TRIP_KEYS, "stop_sequence", "stop_id"])
    return non_null.where(clock.is_valid_time("arrival_time")).select(
        *TRIP_KEYS,
        "stop_sequence",
        "stop_id",
        clock.time_to_seconds("arrival_time").alias("arrival_s"),
    )


def timed_calls(
    trips: DataFrame, stop_times: DataFrame, **scan_steps: ordered.ScanStep
) -> DataFrame:
    """Deduplicate the output of ``filter_valid_stop_times`` and compute any ``scan_steps`` over each trip."""
    valid_stop_times = filter_valid_stop_times(trips, stop_times)
    return ordered.scan(
        valid_stop_times,
        TRIP_KEYS,
        _STOP_ORDER_COLUMNS,
        repeats="drop",
        sized_by=stop_times,
        **scan_steps,
    )


def timetable_connections(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Connect each valid stop time to the next in its trip, excluding self-loops and negative durations.

    All but the last copy of a duplicate stop time produce self-loops, so no deduplication pass is needed.
    """
    # Stop times compress so well that partitions of the usual shuffle size would spill to disk when sorted.
    num_partitions = get_partition_count(stop_times.sparkSession)
    known_trips = repartition_by_trip(trips).select(TRIP_KEYS).distinct()
    stop_pairs = ordered.scan(
        _parse_stop_times(stop_times),
        TRIP_KEYS,
        _STOP_ORDER_COLUMNS,
        repeats="count",
        sized_by=stop_times,
        n_tasks=num_partitions,
        call_no=ordered.dense_rank(),
        to_stop=ordered.lead("stop_id"),
        arrive_s=ordered.lead("arrival_s"),
    )
    connections = stop_pairs.where("to_stop != stop_id AND arrive_s >= arrival_s")
    # Use an inner join: a semi join would be pushed below the window and require an extra shuffle.
    return connections.join(hint_shuffle_hash(known_trips), TRIP_KEYS).selectExpr(
        *TRIP_KEYS,
        "int(call_no) AS call_no",
        "stop_id AS from_stop",
        "to_stop",
        "arrival_s AS depart_s",
        "arrive_s",
    )


def filter_valid_passages(passages: DataFrame) -> DataFrame:
    """Return passages with a valid arrival time before midnight, parsed to seconds in ``arrival_s``."""
    valid_passages = passages.where(clock.is_valid_time("arrival_time"))
    valid_passages = valid_passages.withColumn(
        "arrival_s", clock.time_to_seconds("arrival_time")
    )
    return valid_passages.where(F.col("arrival_s") < clock.SECONDS_PER_DAY)


def get_hop_targets(passages: DataFrame) -> DataFrame:
    """Return ``(feed_id, stop_id, arrival_s, to_stop)`` for each valid passage.

    ``to_stop`` is the next stop, or the previous stop at a terminus. It is null if missing or equal to ``stop_id``.
    """
    to_stop_sql = "nullif(coalesce(next_stop, previous_stop), stop_id) AS to_stop"
    return filter_valid_passages(passages).selectExpr(
        *STOP_KEYS, "arrival_s", to_stop_sql
    )


def first_passage(passages: DataFrame) -> DataFrame:
    """Return each stop's earliest ``arrival_s`` as ``first_s``."""
    return passages.groupBy(STOP_KEYS).agg(F.min("arrival_s").alias("first_s"))


def find_next_passage(
    probes: DataFrame, passages: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """As-of join each distinct probe to the first passage at its stop at or after ``time_s``.

    The match is a ``next`` struct of ``arrival_s`` and the ``detail_columns``, which also break ties.
    ``next`` is null if there is no match.
    """
    return ordered.as_of_join_forward(
        probes, passages, STOP_KEYS, ["arrival_s", *detail_columns]
    )


def next_vehicle_hops(hop_targets: DataFrame) -> DataFrame:
    """Infer connections from the output of ``get_hop_targets``.

    The input has no trip IDs, so each connection ends at the next arrival of any vehicle at its target stop.
    """
    probes = hop_targets.where("to_stop IS NOT NULL").selectExpr(
        "feed_id", "to_stop AS stop_id", "arrival_s AS time_s", "stop_id AS from_stop"
    )
    return (
        find_next_passage(probes, hop_targets)
        .where("next IS NOT NULL")
        .selectExpr(
            "feed_id",
            "from_stop",
            "stop_id AS to_stop",
            "time_s AS depart_s",
            "next.arrival_s AS arrive_s",
        )
    )


def hourly_transit_graph(connections: DataFrame) -> DataFrame:
    """Build one directed edge per stop pair and service hour, with ride count and duration statistics.

    Each partition holds buckets from only a few hours, so the output can be written partitioned by hour
    without another shuffle.
    """
    num_partitions = get_partition_count(connections.sparkSession)
    partition_columns = {
        "service_hour": F.expr(f"int(depart_s DIV {clock.SECONDS_PER_HOUR})"),
        "_slice": F.pmod(
            F.xxhash64("feed_id", "from_stop"),
            math.ceil(num_partitions * _TASK_SHARE_PER_HOUR),
        ),
    }
    rides = connections.selectExpr(
        "feed_id", "from_stop", "to_stop", "depart_s", "arrive_s - depart_s AS ride_s"
    )
    rides = rides.withColumns(partition_columns).repartition(
        num_partitions, *partition_columns
    )
    edges = rides.groupBy("feed_id", "from_stop", "to_stop", *partition_columns).agg(
        F.expr("count(*) AS n_rides"),
        F.expr("min(depart_s) AS first_depart_s"),
        F.expr("min(ride_s) AS min_ride_s"),
        F.expr("avg(ride_s) AS mean_ride_s"),
    )
    return edges.drop("_slice")
