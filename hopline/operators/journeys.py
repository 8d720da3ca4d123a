"""Validation and reporting for stored journeys, keyed by ``path``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.functions.travel import CAR_OVERHEAD_S, TRANSPORT, WALK
from hopline.operators.spatial import POSITION_COLUMNS
from hopline.operators.zones import resolve_point_zones
from hopline.plans import ordered
from hopline.plans.scratch import materialize
from hopline.sources.journey_documents import OD_COLUMNS, METRICS, with_od_coordinates

# Maximum absolute difference allowed between the stored and recomputed ratios.
RATIO_TOLERANCE = 0.01

_VERDICT_SQL = f"""CASE
    WHEN {" OR ".join(f"{name} IS NULL" for name in (*OD_COLUMNS, *METRICS))} OR coalesce(array_size(steps), 0) = 0
        THEN 'incomplete'
    WHEN exists(moves, m -> m.time_s IS NULL OR NOT coalesce(m.mode IN ('{WALK}', '{TRANSPORT}'), false))
        THEN 'bad_step'
    WHEN NOT array_contains(moves.mode, '{TRANSPORT}') THEN 'no_ride'
    WHEN exists(moves, m -> m.mode = '{WALK}' AND m.mode_before <=> '{WALK}') THEN 'double_walk'
    WHEN array_min(moves.took_s) < 0 THEN 'time_falls'
    WHEN NOT drift_s <=> 0 OR time_car <= {CAR_OVERHEAD_S} THEN 'bad_metrics'
    WHEN abs(ratio_car_transport - time_transport / (time_car - {CAR_OVERHEAD_S})) > {RATIO_TOLERANCE}D
        THEN 'bad_metrics'
    ELSE 'ok' END"""


def audit_journeys(journeys: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` and ``drift_s``, the stored transit time minus the time derived from the steps.

    Also adds origin and destination coordinates, and ``moves``: each step with its duration and previous mode.
    """
    step_seconds = F.transform(
        "steps", lambda step: clock.clock_to_seconds(step["time"])
    )
    moves_sql = """transform(steps, (step, i) -> (
        step.wentBy AS mode, get(steps, i - 1).wentBy AS mode_before,
        _seconds[i] AS time_s, _seconds[i] - get(_seconds, i - 1) AS took_s))"""
    drift_sql = (
        "try_subtract(time_transport, try_element_at(_seconds, -1) - get(_seconds, 1))"
    )
    # explode() stops the optimizer from inlining _seconds into later filters, which would reparse all times per step.
    return (
        with_od_coordinates(journeys)
        .withColumn("_seconds", F.explode(F.array(step_seconds)))
        .selectExpr(
            "* EXCEPT (_seconds)", f"{moves_sql} AS moves", f"{drift_sql} AS drift_s"
        )
        .withColumn("verdict", F.expr(_VERDICT_SQL))
    )


def sound_journeys(journeys: DataFrame) -> DataFrame:
    """Return the journeys that pass ``audit_journeys``, including the audit columns."""
    return audit_journeys(journeys).where("verdict = 'ok'")


def exclude_walk_only(journeys: DataFrame) -> DataFrame:
    return journeys.where(F.array_contains("steps.wentBy", TRANSPORT))


def best_stored_journeys(journeys: DataFrame) -> DataFrame:
    """Return the earliest-arriving transit journey per origin-destination pair, breaking ties by greatest path."""
    arrival_s = clock.clock_to_seconds(F.expr("try_element_at(steps, -1).time"))
    candidates = (
        with_od_coordinates(exclude_walk_only(journeys))
        .select("path", *OD_COLUMNS, arrival_s.alias("arrival_s"))
        .dropna()
    )
    return (
        candidates.groupBy(*OD_COLUMNS)
        .agg(
            F.expr("max((-arrival_s AS earliness, path, arrival_s)) AS best"),
            F.count("*").alias("n_candidates"),
        )
        .select("best.path", *OD_COLUMNS, "best.arrival_s", "n_candidates")
    )


def compute_mode_split(valid_journeys: DataFrame) -> DataFrame:
    """Compute each valid journey's hop count, leg count, and seconds spent in transit and walking.

    A leg is a run of consecutive transit hops. Transit time includes waiting.
    """

    def build_duration_sql(mode: str) -> str:
        step_duration_sql = f"IF(m.mode = '{mode}', coalesce(m.took_s, 0), 0)"
        return f"aggregate(moves, 0L, (total, m) -> total + {step_duration_sql}) AS {mode}_s"

    return valid_journeys.selectExpr(
        "path",
        f"bigint(size(filter(moves, m -> m.mode = '{TRANSPORT}'))) AS n_hops",
        f"bigint(size(filter(moves, m -> m.mode = '{TRANSPORT}' AND NOT m.mode_before <=> m.mode))) AS n_legs",
        build_duration_sql(TRANSPORT),
        build_duration_sql(WALK),
    )


def compute_zone_accessibility(tagged_journeys: DataFrame) -> DataFrame:
    """Compare transit with driving per zone name for valid, zone-tagged journeys. Null zones are reported as ''."""
    journeys = materialize(
        tagged_journeys.selectExpr("coalesce(zone, '') AS zone", *METRICS)
    )
    journeys = journeys.withColumnsRenamed(
        {"ratio_car_transport": "ratio", "stops_density": "density"}
    )
    correlation_sql = """IF(min(density) < max(density) AND min(ratio) < max(ratio),
                        try_divide(covar_pop(density, ratio), stddev_pop(density) * stddev_pop(ratio)), NULL)"""
    summary = journeys.groupBy("zone").agg(
        F.expr("count(*) AS n_journeys"),
        F.expr("avg(time_car) AS mean_time_car"),
        F.expr("avg(time_transport) AS mean_time_transport"),
        F.expr("count_if(time_transport < time_car) AS transit_wins"),
        F.expr("avg(density) AS mean_density"),
        F.expr(f"{correlation_sql} AS density_ratio_corr"),
    )
    return summary.join(_median_ratio(journeys), "zone").select(
        "zone",
        "n_journeys",
        "mean_time_car",
        "mean_time_transport",
        "median_ratio",
        "transit_wins",
        "mean_density",
        "density_ratio_corr",
    )


def compute_ratio_quantiles(
    tagged_journeys: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate the ratio's 10th, 50th and 90th percentiles per zone, within a rank error of ``1 / accuracy``."""
    return (
        tagged_journeys.where("ratio_car_transport >= 0")
        .groupBy(F.expr("coalesce(zone, '') AS zone"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("ratio_car_transport", [0.1, 0.5, 0.9], accuracy).alias(
                "q"
            ),
        )
        .selectExpr(
            "zone", "n AS n_journeys", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )


def compute_zone_flows(valid_journeys: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the journey count and mean travel times for each pair of origin and destination zones."""
    journeys = materialize(
        valid_journeys.select(*OD_COLUMNS, "time_transport", "time_car")
    )
    point_zones = resolve_point_zones(
        journeys.selectExpr(f"stack(2, {', '.join(OD_COLUMNS)}) AS (lon, lat)"), zones
    )
    for prefix, zone_column in (("depart", "from_zone"), ("dest", "to_zone")):
        lookup = point_zones.select(*POSITION_COLUMNS, "zone_ord").toDF(
            f"{prefix}_lon", f"{prefix}_lat", zone_column
        )
        journeys = journeys.join(lookup, lookup.columns[:2])
    return journeys.groupBy("from_zone", "to_zone").agg(
        F.expr("count(*) AS n_journeys"),
        F.expr("avg(time_transport) AS mean_time_transport"),
        F.expr("avg(time_car) AS mean_time_car"),
    )


def _median_ratio(journeys: DataFrame) -> DataFrame:
    """Compute each zone's exact median ratio from cumulative counts.

    Spark's built-in median would collect all of a zone's values in a single task.
    """
    counts = journeys.groupBy("zone", "ratio").count()
    cumulative_counts = ordered.scan(
        counts,
        ["zone"],
        ["ratio"],
        sized_by=journeys,
        upto=ordered.running_sum("count"),
    )
    totals = counts.groupBy("zone").agg(F.sum("count").alias("n"))
    median_rows = cumulative_counts.join(totals, "zone").where(
        "2 * upto >= n AND 2 * (upto - count) <= n"
    )
    return median_rows.groupBy("zone").agg(F.avg("ratio").alias("median_ratio"))
