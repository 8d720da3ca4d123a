"""Zone assignment and statistics. Zones are ordered, named circles; where they overlap, the last takes precedence."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock, geo
from hopline.operators.spatial import POSITION_COLUMNS, join_within_radius
from hopline.operators.timetable import STOP_KEYS
from hopline.plans.scratch import materialize
from hopline.plans.unions import union
from hopline.sources import journey_documents


def join_containing_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each ``(lon, lat, ...)`` row to every zone that contains it, adding ``zone_ord``."""
    circles = zones.selectExpr(
        "zone_ord", "lon AS centre_lon", "lat AS centre_lat", "radius_m"
    )
    return join_within_radius(
        circles, points.where(geo.is_valid_coordinate(*POSITION_COLUMNS))
    ).select(*points.columns, "zone_ord")


def resolve_point_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``(lon, lat, zone_ord, n_zones)`` for each distinct position that lies in a zone."""
    zone_matches = join_containing_zones(
        points.select(POSITION_COLUMNS).distinct(), zones
    )
    return zone_matches.groupBy(POSITION_COLUMNS).agg(
        F.max("zone_ord").alias("zone_ord"), F.count("*").alias("n_zones")
    )


def assign_zones(journeys: DataFrame, zones: DataFrame) -> DataFrame:
    """Set each journey's ``zone`` to the zone containing its origin, keeping the existing value if none matches.

    Also adds ``zone_ord``, ``n_zones`` and ``changed``. All other columns are unchanged.
    """
    with_origin = journey_documents.with_od_coordinates(journeys).selectExpr(
        "*", "depart_lon AS lon", "depart_lat AS lat"
    )
    origin_zones = resolve_point_zones(with_origin, zones).join(
        zones.select("zone_ord", "zone_name"), "zone_ord"
    )
    return (
        with_origin.join(origin_zones, POSITION_COLUMNS, "left")
        .withColumn("changed", F.expr("NOT coalesce(zone_name, zone) <=> zone"))
        .withColumn("zone", F.coalesce("zone_name", "zone"))
        .selectExpr(
            *journeys.columns, "zone_ord", "coalesce(n_zones, 0) AS n_zones", "changed"
        )
    )


def zone_stop_density(zones: DataFrame, stops: DataFrame) -> DataFrame:
    """Count each zone's stops, feeds, stops assigned after resolving overlaps, and stops per square kilometre."""
    zone_matches = materialize(
        join_containing_zones(
            stops.groupBy("feed_id", *POSITION_COLUMNS).count(), zones
        )
    )
    totals = zone_matches.groupBy("zone_ord").agg(
        F.sum("count").alias("n_stops"), F.count_distinct("feed_id").alias("n_feeds")
    )
    assigned_counts = (
        zone_matches.groupBy("feed_id", *POSITION_COLUMNS, "count")
        .agg(F.max("zone_ord").alias("zone_ord"))
        .groupBy("zone_ord")
        .agg(F.sum("count").alias("n_assigned"))
    )
    count_columns = ["n_stops", "n_feeds", "n_assigned"]
    area_km2 = F.when(
        F.col("radius_m") > 0, math.pi * F.pow(F.col("radius_m") / 1000, 2)
    )
    return (
        zones.join(totals, "zone_ord", "left")
        .join(assigned_counts, "zone_ord", "left")
        .fillna(0, count_columns)
        .select(
            "zone_ord",
            "zone_name",
            *count_columns,
            F.try_divide("n_stops", area_km2).alias("stops_per_km2")
        )
    )


def compare_demand_and_service(
    zones: DataFrame, requests: DataFrame, stops: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count originating requests and vehicle calls for each zone and hour of the day."""
    demand = requests.groupBy(
        F.expr("origin_lon AS lon"),
        F.expr("origin_lat AS lat"),
        clock.hour_of_day("start_s").alias("hour_of_day"),
    ).agg(F.expr("count(*) AS n_requests"), F.expr("0L AS n_calls"))
    service = (
        calls.groupBy(*STOP_KEYS, clock.hour_of_day("arrival_s").alias("hour_of_day"))
        .agg(F.expr("0L AS n_requests"), F.expr("count(*) AS n_calls"))
        .join(stops, STOP_KEYS)
        .select(demand.columns)
    )
    zero_counts = zones.selectExpr(
        "zone_ord",
        "explode(sequence(0, 23)) AS hour_of_day",
        "0L AS n_requests",
        "0L AS n_calls",
    )
    return (
        union(
            zero_counts,
            join_containing_zones(union(demand, service), zones).select(
                zero_counts.columns
            ),
        )
        .groupBy("zone_ord", "hour_of_day")
        .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_calls").alias("n_calls"))
        .selectExpr(
            "*",
            "try_divide(n_calls, n_requests) AS calls_per_request",
            "n_requests > 0 AND n_calls = 0 AS unserved",
        )
    )
