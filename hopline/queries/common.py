"""Input loaders and helpers shared by the query modules."""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from hopline.operators import connections, requests, snapping, spatial, stops
from hopline.operators.streets.graph import StreetGraph
from hopline.operators.timetable import STOP_KEYS
from hopline.plans.balance import repartition_if_narrow
from hopline.plans.scratch import submit_in_background, create_scratch_folder
from hopline.sources import file_tree, journey_documents
from hopline.sources.tables import Tables


def create_output_path(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "output").path


def restore_file_tree(files: DataFrame) -> str:
    """Write ``(path, content)`` rows out as a directory tree and return its root path."""
    root = f"{create_output_path(files.sparkSession)}/tree"
    file_tree.write_files(repartition_if_narrow(files, "path"), root)
    return root


def valid_requests(tables: Tables) -> DataFrame:
    return requests.valid_requests(tables.travel_requests, tables.street_nodes)


def load_served_stops(tables: Tables) -> DataFrame:
    return stops.get_served_stops(tables.stops, tables.trips, tables.stop_times).select(
        *STOP_KEYS, *spatial.POSITION_COLUMNS
    )


def load_place_stops(tables: Tables) -> DataFrame:
    return snapping.snap_place_stops(
        tables.study_places, tables.street_nodes, load_served_stops(tables)
    )


def load_snapped_requests(tables: Tables) -> DataFrame:
    return snapping.snap_requests(valid_requests(tables), tables.street_nodes)


def timed_calls(tables: Tables) -> DataFrame:
    return connections.timed_calls(tables.trips, tables.stop_times)


def rides(tables: Tables) -> DataFrame:
    return connections.timetable_connections(tables.trips, tables.stop_times)


def build_walking_graph_async(tables: Tables) -> Future[StreetGraph]:
    return submit_in_background(
        tables.spark,
        lambda: StreetGraph.for_walking(tables.street_nodes, tables.street_edges),
    )


def stored_journeys(tables: Tables) -> DataFrame:
    return journey_documents.stored_journeys(
        repartition_if_narrow(tables.journey_files, "path")
    )
