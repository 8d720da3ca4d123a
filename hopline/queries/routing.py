"""Journey planning queries for walking and transit."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.jobs import exports, planning, replanning, study
from hopline.operators.routing import legs, reach
from hopline.operators.routing.network import Network, prune_tables_for_requests
from hopline.operators.routing.planner import Planner, locate_requests
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import materialize
from hopline.queries import common
from hopline.sources import journey_documents as documents
from hopline.sources.tables import Tables

_METRICS = ["time_car", "stops_density", "time_transport", "ratio_car_transport"]


def plan_journeys(spark: SparkSession, data: str) -> DataFrame:
    """Plan each request's earliest-arrival journey by walking and transit, and compare it with driving."""
    tables = Tables(spark, data)
    plans = planning.plan_journeys(
        tables, tables.travel_requests, common.create_output_path(spark)
    )
    return plans.select(
        "request_id", "status", "arrival_s", "door_to_door_s", "walk_s", *_METRICS
    )


def plan_journeys_literal(spark: SparkSession, data: str) -> DataFrame:
    """Plan journeys in ``literal`` mode, which ignores the start time, for comparison with earlier studies."""
    tables = Tables(spark, data)
    plans = planning.plan_journeys(
        tables, tables.travel_requests, common.create_output_path(spark), literal=True
    )
    return plans.select("request_id", "status", "arrival_s", *_METRICS)


def plan_journeys_on_date(spark: SparkSession, data: str) -> DataFrame:
    """Plan each request's earliest-arrival journey using only the trips that run on the request date."""
    tables = Tables(spark, data)
    plans = planning.plan_journeys_on_date(
        tables, tables.travel_requests, common.create_output_path(spark)
    )
    return plans.select(
        "request_id",
        "service_date",
        "status",
        "arrival_s",
        "door_to_door_s",
        "walk_s",
        *_METRICS,
    )


def replan_after_refresh(spark: SparkSession, data: str) -> DataFrame:
    """Report which journeys improve or worsen when newer feed versions replace the timetables."""
    tables = Tables(spark, data)
    output_path = common.create_output_path(spark)
    journey_table = replanning.journey_table(spark, f"{output_path}/journeys")
    replanning.store_journeys(tables, tables.travel_requests, journey_table)
    return replanning.replan_after_refresh(
        tables,
        journey_table,
        common.restore_file_tree(tables.feed_files),
        f"{output_path}/refresh",
    )


def earliest_arrivals(spark: SparkSession, data: str) -> DataFrame:
    """Return each request's earliest arrival at every corridor stop node, on foot and by vehicle."""
    return _build_planner(spark, data).earliest_arrivals()


def earliest_arrivals_literal(spark: SparkSession, data: str) -> DataFrame:
    """Return earliest arrivals in ``literal`` mode, where each stop is initialized with its first vehicle of the day."""
    return _build_planner(spark, data, Network.literal).earliest_arrivals()


def journey_itineraries(spark: SparkSession, data: str) -> DataFrame:
    """Return the steps of each request's best journey."""
    successful_plans = _build_planner(spark, data).plans().where("status = 'ok'")
    return successful_plans.select(
        "request_id", "arrival_s", documents.format_step_times().alias("steps")
    )


def journey_documents(spark: SparkSession, data: str) -> DataFrame:
    """Return each journey in its stored document format: origin, destination, four metrics and steps."""
    return documents.journey_documents(
        _build_planner(spark, data).plans(), "request_id"
    )


def departure_time_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return each request's door-to-door time for six departure times across the day."""
    return _build_planner(spark, data).departure_profile()


def corridor_loss(spark: SparkSession, data: str) -> DataFrame:
    """Return each request's extra travel time from restricting the search to its corridor instead of a wider circle."""
    return _build_planner(spark, data).corridor_loss()


def access_egress_legs(spark: SparkSession, data: str) -> DataFrame:
    """Return the walking legs from each origin to every corridor stop, and from each stop to the destination."""
    return _build_access_egress_legs(Tables(spark, data)).drop("start_s")


def catchable_departures(spark: SparkSession, data: str) -> DataFrame:
    """Return the first departure each traveller can catch, per corridor stop and direction."""
    tables = Tables(spark, data)
    return legs.catchable_departures(
        _build_access_egress_legs(tables), common.rides(tables)
    )


def transit_isochrones(spark: SparkSession, data: str) -> DataFrame:
    """Return the travel time from each place's centre to every street node, on foot and with transit."""
    tables = Tables(spark, data)
    return reach.transit_isochrones(Network.scheduled(tables), tables.study_places)


def stop_travel_time_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Return the travel time, including transit, between every pair of stop nodes in each place."""
    return exports.export_travel_times(
        Tables(spark, data), common.create_output_path(spark)
    )


def route_cache_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Upsert requests into the route cache in two batches (odd days, then even days) and return the cache."""
    tables = Tables(spark, data)
    cache = planning.RouteCache(
        Network.scheduled(tables), common.create_output_path(spark)
    )
    is_odd_day = F.dayofmonth(clock.utc_date("requested_at")) % 2 == 1
    for batch_filter in (is_odd_day, ~is_odd_day):
        cache.merge(tables.travel_requests.where(batch_filter))
    return cache.read().select(
        "first_request_id",
        "place_id",
        "n_requests",
        "last_requested_at",
        "status",
        "arrival_s",
    )


def vehicle_loads(spark: SparkSession, data: str) -> DataFrame:
    """Return the vehicles each traveller takes and the peak load of each while the traveller is on board."""
    tables = Tables(spark, data)
    return planning.vehicle_loads(
        tables, tables.travel_requests, common.create_output_path(spark)
    )


def retime_timetables(spark: SparkSession, data: str) -> DataFrame:
    """Fit the line schedules to the travel requests and return each trip's new departure time."""
    tables = Tables(spark, data)
    return planning.retime_timetables(
        tables, tables.travel_requests, common.create_output_path(spark)
    )


def accessibility_study(spark: SparkSession, data: str) -> DataFrame:
    """Compare transit with driving for 50 random origin-destination pairs per place."""
    tables = Tables(spark, data)
    return study.accessibility_study(
        tables, tables.study_places, common.create_output_path(spark)
    )


def full_study_run(spark: SparkSession, data: str) -> DataFrame:
    """Run the study pipeline from the stored crawl to zone-tagged journeys and return a summary per place."""
    return study.run_study_pipeline(
        Tables(spark, data), common.create_output_path(spark)
    )


def _build_planner(
    spark: SparkSession,
    data: str,
    build: Callable[[Tables], Network] = Network.scheduled,
) -> Planner:
    tables = Tables(spark, data)
    requests = materialize(common.valid_requests(tables))
    return Planner(build(prune_tables_for_requests(tables, requests)), requests)


def _build_access_egress_legs(tables: Tables) -> DataFrame:
    network = Network(
        tables.street_nodes,
        tables.street_edges,
        common.load_served_stops(tables),
        rides=None,
    )
    requests, corridor_members = locate_requests(
        materialize(common.valid_requests(tables)), network
    )
    corridor_stops = corridor_members.join(
        hint_join_by_size(network.stops).drop("lon", "lat"), "stop_no"
    )
    return legs.access_egress_legs(requests, corridor_stops, network.streets)
