"""Spatial queries on stops and requests: corridors, nearest neighbours, zones and sites."""

from pyspark.sql import DataFrame, SparkSession

from hopline.jobs import cleaning, exports
from hopline.operators import (
    connections,
    corridors,
    sites,
    snapping,
    spatial,
    stops,
    zones,
)
from hopline.operators.routing import legs
from hopline.operators.timetable import STOP_KEYS
from hopline.plans.scratch import materialize
from hopline.queries import common
from hopline.sources.tables import Tables


def stop_locations(spark: SparkSession, data: str) -> DataFrame:
    """Return one numeric position and GeoJSON point for each stop with valid coordinates."""
    return cleaning.locate_stops(Tables(spark, data), common.create_output_path(spark))


def validate_requests(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate travel requests and report whether each one can be routed."""
    validated = cleaning.screen_requests(
        Tables(spark, data), common.create_output_path(spark)
    )
    return validated.select("request_id", "n_copies", "verdict", "start_s")


def corridor_polygons(spark: SparkSession, data: str) -> DataFrame:
    """Return the vertices of each request's search corridor."""
    return corridors.build_corridor_polygons(common.valid_requests(Tables(spark, data)))


def corridor_stops(spark: SparkSession, data: str) -> DataFrame:
    """Return the served stops inside each request's corridor."""
    tables = Tables(spark, data)
    matched_stops = corridors.stops_in_corridor(
        common.valid_requests(tables), common.load_served_stops(tables)
    )
    return matched_stops.select("request_id", *STOP_KEYS, *spatial.POSITION_COLUMNS)


def corridor_stop_counts(spark: SparkSession, data: str) -> DataFrame:
    """Return each corridor's stop count and density, flagging corridors with too many stops to route."""
    tables = Tables(spark, data)
    stop_counts = corridors.count_corridor_stops(
        common.valid_requests(tables), common.load_served_stops(tables)
    )
    return stop_counts.select(
        "request_id", "n_stops", "too_many", "radius_m", "stops_density"
    )


def stops_per_area(spark: SparkSession, data: str) -> DataFrame:
    """Return each corridor's stops per square kilometre. Unlike ``stops_density``, this does not grow with length."""
    tables = Tables(spark, data)
    stop_counts = corridors.count_corridor_stops(
        common.valid_requests(tables), common.load_served_stops(tables)
    )
    return stop_counts.select("request_id", "n_stops", "stops_per_km2")


def hops_in_scope(spark: SparkSession, data: str) -> DataFrame:
    """Return the transit graph available to each request: the stop-to-stop edges inside its corridor."""
    return corridors.aggregate_corridor_hops(
        materialize(corridor_stops(spark, data)), common.rides(Tables(spark, data))
    )


def corridor_isolated_stops(spark: SparkSession, data: str) -> DataFrame:
    """Return the corridor stops that have no connection to another stop in the same corridor."""
    return corridors.find_isolated_stops(
        materialize(corridor_stops(spark, data)), common.rides(Tables(spark, data))
    )


def nearest_stops(spark: SparkSession, data: str) -> DataFrame:
    """Return the five nearest stops within two kilometres of each origin, among stops with valid coordinates."""
    return _find_nearest_stops(Tables(spark, data)).select(
        "request_id", "stop_rank", *STOP_KEYS, "distance_m"
    )


def next_passage_lookup(spark: SparkSession, data: str) -> DataFrame:
    """Return the next vehicle at each of a request's nearest stops."""
    tables = Tables(spark, data)
    return legs.next_vehicles(
        _find_nearest_stops(tables),
        connections.filter_valid_stop_times(tables.trips, tables.stop_times),
    )


def snap_requests(spark: SparkSession, data: str) -> DataFrame:
    """Snap each request's origin and destination to the nearest street nodes."""
    snapped = common.load_snapped_requests(Tables(spark, data))
    return snapped.select(
        "request_id", "place_id", "src", "dst", "src_snap_m", "dst_snap_m"
    )


def snap_place_stops(spark: SparkSession, data: str) -> DataFrame:
    """Snap each place's stops to street nodes and flag the first stop on each node."""
    flagged = snapping.flag_first_stop_per_node(
        materialize(common.load_place_stops(Tables(spark, data))), "place_id"
    )
    return flagged.select("place_id", *STOP_KEYS, "node_id", "snap_m", "is_first")


def export_stop_maps(spark: SparkSession, data: str) -> DataFrame:
    """Export the named stop markers around each place, nearest first."""
    return exports.export_stop_maps(
        Tables(spark, data), common.create_output_path(spark)
    )


def zone_stop_density(spark: SparkSession, data: str) -> DataFrame:
    """Return each zone's stop count, feed count and stops per square kilometre."""
    tables = Tables(spark, data)
    return zones.zone_stop_density(
        tables.study_zones, stops.get_stop_locations(tables.stops)
    )


def demand_versus_service(spark: SparkSession, data: str) -> DataFrame:
    """Compare the number of requests with the number of scheduled stop times, by zone and hour of day."""
    tables = Tables(spark, data)
    return zones.compare_demand_and_service(
        tables.study_zones,
        common.valid_requests(tables),
        stops.get_stop_locations(tables.stops),
        common.timed_calls(tables),
    )


def merge_nearby_stops(spark: SparkSession, data: str) -> DataFrame:
    """Assign each stop with valid coordinates to a site, a cluster of nearby stops from any feed."""
    return sites.merge_nearby_stops(stops.get_stop_locations(Tables(spark, data).stops))


def merged_stop_timetables(spark: SparkSession, data: str) -> DataFrame:
    """Return every passage with its current, previous and next stops replaced by their sites."""
    return cleaning.merge_sites(Tables(spark, data), common.create_output_path(spark))


def _find_nearest_stops(tables: Tables) -> DataFrame:
    return spatial.find_nearest_stops(
        common.valid_requests(tables), stops.get_stop_locations(tables.stops)
    )
