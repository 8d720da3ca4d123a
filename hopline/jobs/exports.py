"""Export precomputed tables and map layers for downstream tools. Each run overwrites the previous output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.operators import connections, maps, snapping, spatial
from hopline.operators.routing import reach
from hopline.operators.routing.network import Network
from hopline.operators.stops import get_served_stops, stored_stops
from hopline.operators.streets import walks
from hopline.operators.streets.graph import StreetGraph
from hopline.plans.balance import repartition_by_keys
from hopline.plans.scratch import submit_in_background, scratch_scope
from hopline.sources.outputs import OutputFolder
from hopline.sources.tables import Tables

MARKERS_PER_FILE = 100_000


def export_stop_maps(
    tables: Tables, output: str, stop_store: DataFrame | None = None
) -> DataFrame:
    """Write the stop ``markers``, a GeoJSON ``layer`` per place and the stop ``counts``, and return the markers.

    Stops come from ``stop_store`` if it is given; otherwise the served stops in ``tables`` are used.
    """
    folder = OutputFolder(tables.spark, output)
    with scratch_scope(tables.spark):
        stops = (
            get_served_stops(tables.stops, tables.trips, tables.stop_times)
            if stop_store is None
            else stored_stops(stop_store)
        )
        markers = folder.write(
            "markers", maps.build_stop_markers(tables.study_places, stops)
        )
    repartitioned = repartition_by_keys(
        markers, "place_id", F.expr(f"marker_no DIV {MARKERS_PER_FILE}")
    )
    folder.write(
        "layer",
        maps.build_marker_layer(repartitioned),
        "json",
        partition_by=["place_id"],
    )
    folder.write("counts", maps.count_stops_per_place(tables.study_places, markers))
    return markers


def export_hourly_graph(tables: Tables, output: str) -> DataFrame:
    """Write and return the stop-to-stop ``edges``, partitioned by service hour."""
    with scratch_scope(tables.spark):
        edges = connections.hourly_transit_graph(
            connections.timetable_connections(tables.trips, tables.stop_times)
        )
        folder = OutputFolder(tables.spark, output)
        return folder.write("edges", edges, partition_by=["service_hour"])


def export_transfers(tables: Tables, output: str) -> DataFrame:
    """Write and return the walking ``transfers`` between the stop nodes of each place."""
    with scratch_scope(tables.spark):
        graph_future = submit_in_background(
            tables.spark,
            lambda: StreetGraph.for_walking(tables.street_nodes, tables.street_edges),
        )
        stops = get_served_stops(tables.stops, tables.trips, tables.stop_times).select(
            spatial.POSITION_COLUMNS
        )
        stop_nodes = snapping.snap_place_stops(
            tables.study_places, tables.street_nodes, stops
        )
        transfers = walks.stop_transfer_matrix(stop_nodes, graph_future.result())
        return OutputFolder(tables.spark, output).write("transfers", transfers)


def export_travel_times(
    tables: Tables, output: str, start_time: str = reach.DEFAULT_START_TIME
) -> DataFrame:
    """Write and return the ``travel_times`` between the stop nodes of each place, laid out for reads by place.

    With few places, the output is partitioned by ``place_id``. With many, files are sorted by it instead, since the
    driver has to track every partition folder. Either way, a filter on ``place_id`` skips most of the table.
    """
    with scratch_scope(tables.spark):
        matrix = reach.stop_travel_time_matrix(
            Network.scheduled(tables), tables.study_places, start_time
        )
        folder = OutputFolder(tables.spark, output)
        if tables.study_places.count() <= settings.PLACE_FOLDERS.of(tables.spark):
            return folder.write("travel_times", matrix, partition_by=["place_id"])
        return folder.write("travel_times", matrix.sortWithinPartitions("place_id"))
