"""Queries on stops, trips and stop times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions import clock, paths
from hopline.jobs import cleaning, exports, timetables
from hopline.operators import (
    calendars,
    connections,
    learning,
    quality,
    service,
    stops,
    timetable,
)
from hopline.plans.scratch import materialize
from hopline.queries import common
from hopline.sources import feeds
from hopline.sources.tables import Tables


def stop_timetables(spark: SparkSession, data: str) -> DataFrame:
    """Return each served stop's timetable: its trips, their times, and their previous and next stops."""
    tables = Tables(spark, data)
    return timetable.stop_timetables(tables.stops, tables.trips, tables.stop_times)


def stop_timetable_pages(spark: SparkSession, data: str) -> DataFrame:
    """Return stop timetables in pages of bounded size, for stops with too many passages to fit in one row."""
    tables = Tables(spark, data)
    return timetable.stop_timetable_pages(tables.stops, tables.trips, tables.stop_times)


def trip_passages(spark: SparkSession, data: str) -> DataFrame:
    """Return every stop time in stop sequence order, with its direction and its previous and next stops."""
    tables = Tables(spark, data)
    return timetable.trip_passages(tables.stops, tables.trips, tables.stop_times)


def parse_clock_times(spark: SparkSession, data: str, offset_s: int = 300) -> DataFrame:
    """Parse arrival times into seconds and shift them by ``offset_s``, with and without wrapping at midnight."""
    arrivals = Tables(spark, data).stop_times.select(*quality.CALL, "arrival_time")
    return arrivals.withColumns(
        {
            "arrival_s": clock.clock_to_seconds("arrival_time"),
            "same_day_s": clock.parse_clock("arrival_time"),
            "shifted_clock": clock.add_seconds_to_time("arrival_time", offset_s),
            "wrapped_clock": clock.add_seconds_to_time(
                "arrival_time", offset_s, wrap=True
            ),
        }
    )


def service_dates(spark: SparkSession, data: str) -> DataFrame:
    """Expand each feed's weekly calendars and exceptions into the dates on which each service runs."""
    tables = Tables(spark, data)
    return calendars.service_dates(tables.calendar, tables.calendar_dates)


def daily_service_report(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each feed's scheduled service by day to show gaps, low-service days and expiry."""
    tables = Tables(spark, data)
    return calendars.summarize_daily_service(
        timetable_connections(spark, data),
        service_dates(spark, data),
        tables.trip_services,
    )


def timetable_connections(spark: SparkSession, data: str) -> DataFrame:
    """Return the connections between consecutive stops of every trip."""
    return common.rides(Tables(spark, data))


def next_vehicle_hops(spark: SparkSession, data: str) -> DataFrame:
    """Infer hops from stop documents, ending each at the next arrival of any trip at its target stop."""
    tables = Tables(spark, data)
    passages = timetable.build_document_passages(
        tables.stops, tables.trips, tables.stop_times
    )
    return connections.next_vehicle_hops(
        materialize(connections.get_hop_targets(passages))
    )


def first_passage(spark: SparkSession, data: str) -> DataFrame:
    """Return each stop's first passage before midnight, which ``literal`` mode uses as the start time at that stop."""
    tables = Tables(spark, data)
    passages = timetable.build_document_passages(
        tables.stops, tables.trips, tables.stop_times
    )
    return connections.first_passage(connections.filter_valid_passages(passages))


def hourly_transit_graph(spark: SparkSession, data: str) -> DataFrame:
    """Return the stop-to-stop graph for each hour of the service day."""
    return exports.export_hourly_graph(
        Tables(spark, data), common.create_output_path(spark)
    )


def stop_service_span(spark: SparkSession, data: str) -> DataFrame:
    """Return each stop's first and last service times and its headways."""
    return service.stop_service_span(common.timed_calls(Tables(spark, data)))


def approx_headway_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Return approximate quantiles of each feed's headways, covering typical and worst-case gaps."""
    tables = Tables(spark, data)
    return service.compute_headway_quantiles(
        connections.filter_valid_stop_times(tables.trips, tables.stop_times)
    )


def bus_trip_filter(spark: SparkSession, data: str) -> DataFrame:
    """Return each trip's stop spacing and speed, flagging trips whose spacing is typical of a bus."""
    tables = Tables(spark, data)
    return service.compute_trip_spacing(
        common.rides(tables), stops.get_stop_locations(tables.stops)
    )


def learn_vehicle_type(spark: SparkSession, data: str) -> DataFrame:
    """Predict the probability that each route is a bus route, training on the labels of all other feeds."""
    return learning.classify_routes(
        Tables(spark, data).trips, bus_trip_filter(spark, data)
    )


def cluster_stop_service(spark: SparkSession, data: str) -> DataFrame:
    """Cluster stops by the distribution of their service over the day."""
    return learning.cluster_stop_service(common.timed_calls(Tables(spark, data)))


def feed_row_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count stops, trips and stop times per feed and overall."""
    tables = Tables(spark, data)
    return quality.feed_row_counts(tables.stops, tables.trips, tables.stop_times)


def approx_corpus_distincts(spark: SparkSession, data: str) -> DataFrame:
    """Return approximate distinct counts of stops, trips and passages per feed and overall."""
    return quality.corpus_distincts(Tables(spark, data).stop_times)


def feed_quality_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each feed's invalid times, unknown IDs, duplicate keys and unreferenced records."""
    return cleaning.check_feeds(Tables(spark, data), common.create_output_path(spark))


def trip_order_conflicts(spark: SparkSession, data: str) -> DataFrame:
    """Return the trips whose time strings do not sort in stop sequence order."""
    return quality.trip_order_conflicts(Tables(spark, data).stop_times)


def interpolate_missing_times(spark: SparkSession, data: str) -> DataFrame:
    """Interpolate blank or malformed stop times."""
    return cleaning.repair_times(Tables(spark, data), common.create_output_path(spark))


def clean_timetables(spark: SparkSession, data: str) -> DataFrame:
    """Return the stop times left after cleaning broken references, duplicate keys, and missing or decreasing times."""
    tables = Tables(spark, data)
    return cleaning.clean_timetables(
        tables.stops, tables.trips, tables.stop_times, common.create_output_path(spark)
    )


def refresh_timetables(spark: SparkSession, data: str) -> DataFrame:
    """Return stops, trips and stop times after two refreshes: feeds modified on odd days, then on even days."""
    tables = Tables(spark, data)
    output_path = common.create_output_path(spark)
    store = timetables.TimetableStore(spark, f"{output_path}/timetables")
    files = tables.feed_files
    store.load(tables)
    feed_versions = feeds.discover_feeds(files).join(
        files.withColumnRenamed("path", "stop_times_path"), "stop_times_path"
    )
    batches = materialize(
        feed_versions.select(
            "feed_id",
            (2 - F.dayofmonth(clock.utc_date("modified_at")) % 2).alias("number"),
        )
    )
    for batch_id in (1, 2):
        batch_files = files.join(
            batches.where(F.col("number") == batch_id),
            paths.folder_of("path") == batches.feed_id,
            "left_semi",
        )
        timetables.refresh_timetables(
            spark,
            store,
            common.restore_file_tree(batch_files),
            f"{output_path}/refresh-{batch_id}",
            batch_id,
        )
    return store.rows()
