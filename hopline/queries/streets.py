"""Queries on street graphs and walking routes."""

from pyspark.sql import DataFrame, SparkSession

from hopline.jobs import exports, study
from hopline.operators import siting, snapping
from hopline.operators.streets import links, sampling, walks
from hopline.operators.streets.graph import StreetGraph
from hopline.plans.scratch import materialize
from hopline.queries import common
from hopline.sources.tables import Tables


def walking_graph(spark: SparkSession, data: str) -> DataFrame:
    """Return the bidirectional links used for all walking routes."""
    tables = Tables(spark, data)
    return links.build_walking_links(tables.street_nodes, tables.street_edges)


def crop_street_graph(spark: SparkSession, data: str) -> DataFrame:
    """Return the walking links inside the bounding box around each place's centre."""
    tables = Tables(spark, data)
    return links.crop_street_graph(
        tables.study_places, tables.street_nodes, tables.street_edges
    )


def street_components(spark: SparkSession, data: str) -> DataFrame:
    """Label each street node with its connected component and flag the largest component in each place."""
    return links.compute_street_components(
        Tables(spark, data).street_nodes, walking_graph(spark, data)
    )


def largest_component(spark: SparkSession, data: str) -> DataFrame:
    """Return the walking links of each place's largest connected component, where all nodes are mutually reachable."""
    return links.filter_largest_component(walking_graph(spark, data))


def simplify_street_graph(spark: SparkSession, data: str) -> DataFrame:
    """Simplify the walking graph by contracting each sequence of pass-through nodes into a single chain."""
    return links.simplify_street_graph(walking_graph(spark, data))


def prepare_street_graphs(spark: SparkSession, data: str) -> DataFrame:
    """Return the chains of each place's cropped, connected and simplified graph."""
    tables = Tables(spark, data)
    output_path = common.create_output_path(spark)
    _, chains = study.prepare_street_graphs(
        tables.study_places, tables.street_nodes, tables.street_edges, output_path
    )
    return chains


def sample_od_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Sample 50 random origin-destination pairs of street nodes per place."""
    return sampling.sample_od_pairs(Tables(spark, data).street_nodes)


def shortest_distances(spark: SparkSession, data: str) -> DataFrame:
    """Return shortest-path distances from each place's centre to all its nodes, respecting one-way streets."""
    tables = Tables(spark, data)
    graph = StreetGraph(
        tables.street_nodes,
        links.build_directed_links(tables.street_nodes, tables.street_edges),
    )
    distances = graph.distances_from(
        materialize(
            snapping.find_centre_nodes(tables.study_places, tables.street_nodes)
        )
    )
    return distances.selectExpr(
        *links.NODE_KEYS, "source AS source_node", "street_m AS distance_m"
    )


def shortest_walk_paths(spark: SparkSession, data: str) -> DataFrame:
    """Return each request's shortest walking path as a list of street nodes."""
    tables = Tables(spark, data)
    graph_future = common.build_walking_graph_async(tables)
    requests = common.load_snapped_requests(tables)
    routed = requests.join(
        graph_future.result().between(requests, paths=True), links.LINK_KEYS
    )
    return routed.selectExpr("request_id", "src", "dst", "street_m", "path AS nodes")


def walk_car_baselines(spark: SparkSession, data: str) -> DataFrame:
    """Return each request's direct walking and driving times."""
    tables = Tables(spark, data)
    graph_future = common.build_walking_graph_async(tables)
    requests = common.load_snapped_requests(tables)
    return walks.compute_walk_car_baselines(requests, graph_future.result()).selectExpr(
        "request_id",
        "street_m",
        "walk_s",
        "car_s",
        "time_car",
        "start_s + walk_s AS walk_arrival_s",
    )


def stop_transfer_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Return the walking transfer between every pair of stop nodes in each place."""
    return exports.export_transfers(
        Tables(spark, data), common.create_output_path(spark)
    )


def walk_to_nearest_stop(spark: SparkSession, data: str) -> DataFrame:
    """Return the shortest walk from each street node to its nearest stop."""
    tables = Tables(spark, data)
    graph_future = common.build_walking_graph_async(tables)
    return walks.compute_walk_to_nearest_stop(
        common.load_place_stops(tables), graph_future.result()
    )


def propose_new_stops(spark: SparkSession, data: str) -> DataFrame:
    """Propose up to three new stop sites per place that bring the most travellers within a short walk of a stop."""
    tables = Tables(spark, data)
    graph_future = common.build_walking_graph_async(tables)
    return siting.propose_new_stops(
        common.load_snapped_requests(tables),
        common.load_place_stops(tables),
        graph_future.result(),
    )


def stop_closure_impact(spark: SparkSession, data: str) -> DataFrame:
    """Return the extra distance travellers would walk if each stop location were closed."""
    tables = Tables(spark, data)
    graph_future = common.build_walking_graph_async(tables)
    return siting.compute_closure_impact(
        common.load_snapped_requests(tables),
        common.load_place_stops(tables),
        graph_future.result(),
    )


def estimate_mean_walk_distance(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the mean street distance of a random trip in each place."""
    graph_future = common.build_walking_graph_async(Tables(spark, data))
    return walks.estimate_mean_distance(
        street_components(spark, data).where("is_largest"), graph_future.result()
    )
