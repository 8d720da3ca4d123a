"""Transit service metrics: service span, headways and stop spacing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.geo import haversine_m
from hopline.operators.timetable import STOP_KEYS, TRIP_KEYS
from hopline.plans import ordered
from hopline.plans.balance import hint_shuffle_hash
from hopline.plans.scratch import materialize

# Trips whose mean stop spacing exceeds this threshold are classified as rail.
MAX_BUS_HOP_M = 3000

# Number of calls per trip section. The hops of a section are packed into one row.
_CALLS_PER_SECTION = 256

_HEADWAYS_SQL = """zip_with(slice(times, 1, size(times) - 1), slice(times, 2, size(times) - 1),
                    (earlier, later) -> later - earlier)"""


def _collect_times_per_stop(calls: DataFrame) -> DataFrame:
    """Collect each stop's sorted, distinct arrival seconds. The array is bounded by the 360,000 possible clock values."""
    return calls.groupBy(STOP_KEYS).agg(
        F.count("*").alias("n_calls"),
        F.sort_array(F.collect_set("arrival_s")).alias("times"),
    )


def stop_service_span(calls: DataFrame) -> DataFrame:
    """Return each stop's number of timed calls, first and last arrival, and mean and maximum headway."""
    return _collect_times_per_stop(calls).selectExpr(
        *STOP_KEYS,
        "n_calls",
        "times[0] AS first_s",
        "element_at(times, -1) AS last_s",
        "try_divide(last_s - first_s, size(times) - 1) AS mean_headway_s",
        f"array_max({_HEADWAYS_SQL}) AS max_headway_s",
    )


def compute_headway_quantiles(calls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return each feed's approximate p50, p90 and p99 headway, with a relative rank error of ``1 / accuracy``."""
    headways = _collect_times_per_stop(calls).selectExpr(
        "feed_id", f"explode({_HEADWAYS_SQL}) AS gap_s"
    )
    summary = headways.groupBy("feed_id").agg(
        F.count("*").alias("n_headways"),
        F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return summary.selectExpr(
        "feed_id", "n_headways", "q[0] AS p50_s", "q[1] AS p90_s", "q[2] AS p99_s"
    )


def compute_trip_spacing(
    connections: DataFrame,
    stop_locations: DataFrame,
    max_bus_hop_m: float = MAX_BUS_HOP_M,
) -> DataFrame:
    """Return each trip's stop spacing, speed and ``is_bus`` flag, using only hops between stops with a location.

    Hops are packed into *sections* before the joins. Sections with identical hops share a *pattern*, and only
    the distinct patterns are exploded to compute distances.
    """

    def get_endpoint_locations(side: str) -> DataFrame:
        return stop_locations.selectExpr(
            "feed_id",
            f"stop_id AS {side}_stop",
            f"lon AS {side}_lon",
            f"lat AS {side}_lat",
        )

    sections = materialize(_build_trip_sections(connections))
    patterns = (
        sections.select("pattern", "feed_id", "ends")
        .distinct()
        .selectExpr("pattern", "feed_id", "posexplode(ends) AS (hop_no, hop)")
        .select("pattern", "feed_id", "hop_no", "hop.*")
        .join(
            hint_shuffle_hash(get_endpoint_locations("from")), ["feed_id", "from_stop"]
        )
        .join(hint_shuffle_hash(get_endpoint_locations("to")), ["feed_id", "to_stop"])
        .withColumn("hop_m", haversine_m("from_lon", "from_lat", "to_lon", "to_lat"))
        .groupBy("pattern")
        .agg(
            F.collect_list("hop_no").alias("measured"),
            F.sum("hop_m").alias("total_m"),
            F.max("hop_m").alias("max_m"),
        )
    )
    ride_seconds_sql = (
        "aggregate(measured, 0L, (total, hop_no) -> total + ride_s[hop_no])"
    )
    mean_hop_m = F.expr("sum(total_m) / sum(size(measured))")
    per_trip = sections.join(patterns.hint("merge"), "pattern").groupBy(TRIP_KEYS)
    return per_trip.agg(
        F.expr("sum(size(measured)) AS n_hops"),
        mean_hop_m.alias("mean_hop_m"),
        F.expr("max(max_m) AS max_hop_m"),
        F.expr(
            f"try_divide(3.6D * sum(total_m), sum({ride_seconds_sql})) AS speed_kmh"
        ),
        (mean_hop_m <= max_bus_hop_m).alias("is_bus"),
    )


def _build_trip_sections(connections: DataFrame) -> DataFrame:
    """Return one row per trip section, with arrays of its hops' ``ends`` and ``ride_s`` and a ``pattern`` hash."""
    numbered = connections.withColumn(
        "section", F.expr(f"call_no DIV {_CALLS_PER_SECTION}")
    )
    hops = F.expr(
        "sort_array(collect_list(((from_stop, to_stop) AS ends, arrive_s - depart_s AS ride_s))) AS hops"
    )
    packed = (
        ordered.group_by_hash(numbered, [*TRIP_KEYS, "section"])
        .agg(hops)
        .select(*TRIP_KEYS, "hops.ends", "hops.ride_s")
    )
    return packed.withColumn(
        "pattern", F.expr("unhex(left(sha2(to_json((feed_id, ends)), 256), 32))")
    )
