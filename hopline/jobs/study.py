"""Accessibility study: compare transit and car travel for random trips in each place."""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.functions.geo import EARTH_RADIUS_M
from hopline.jobs.ingest import FeedIngest
from hopline.jobs.journeys import tag_journey_zones
from hopline.jobs.store import load_stop_store, stop_store
from hopline.operators import maps, spatial
from hopline.operators.connections import timetable_connections
from hopline.operators.requests import OD_COLUMNS
from hopline.operators.routing.network import Network, prune_tables_for_requests
from hopline.operators.routing.planner import Planner
from hopline.operators.routing.reach import DEFAULT_START_TIME
from hopline.operators.stops import get_served_stops
from hopline.operators.streets import links
from hopline.operators.streets.sampling import PAIRS_PER_PLACE, sample_od_pairs
from hopline.plans.scratch import (
    submit_in_background,
    materialize,
    measure,
    scratch_scope,
)
from hopline.sources.journey_documents import journey_documents, read_journeys
from hopline.sources.outputs import OutputFolder
from hopline.sources.tables import FEED_TABLES, STREET_TABLES, Tables

PAIR_KEYS = "place_id BIGINT, pair_no INT"
RESULT_SCHEMA = (
    f"{PAIR_KEYS}, src BIGINT, dst BIGINT, status STRING, arrival_s BIGINT, door_to_door_s BIGINT, "
    "walk_s BIGINT, time_car BIGINT, stops_density DOUBLE, time_transport BIGINT, ratio_car_transport DOUBLE"
)


@dataclass(frozen=True)
class StudyDesign:
    """Study parameters: origin-destination (OD) pairs sampled per place, departure time and random seed."""

    n_pairs: int = PAIRS_PER_PLACE
    start: str = DEFAULT_START_TIME
    seed: int = 0


DEFAULT_DESIGN = StudyDesign()

# Plan batches concurrently so that the small stages of one batch do not leave the cluster idle.
_MAX_CONCURRENT_BATCHES = 2

# The (nodes, chains) DataFrames of the prepared street graphs.
_StreetGraph = tuple[DataFrame, DataFrame]


def default_batch_count(n_places: int) -> int:
    """Return the default number of batches for ``n_places`` places.

    Each batch has a fixed overhead, and an interruption loses one batch of work. Square-root scaling keeps both
    costs small relative to the whole run.
    """
    return 1 + math.ceil(math.sqrt(n_places / 1000))


def prepare_street_graphs(
    places: DataFrame, nodes: DataFrame, edges: DataFrame, output: str
) -> _StreetGraph:
    """Write and return the ``nodes`` and ``chains`` of each place's cropped, connected, simplified graph."""
    folder = OutputFolder(places.sparkSession, output, [places, nodes, edges])
    chains = folder.stage("chains", lambda: links.prepare_chains(places, nodes, edges))
    return (
        folder.stage("nodes", lambda: links.get_chain_endpoints(chains, nodes)),
        chains,
    )


def accessibility_study(
    tables: Tables,
    places: DataFrame,
    output: str,
    design: StudyDesign = DEFAULT_DESIGN,
    n_batches: int | None = None,
) -> DataFrame:
    """Plan trips for OD pairs sampled from each place's prepared nodes, and return one row per pair.

    Places are processed in ``n_batches`` batches, which defaults to ``default_batch_count``. Each batch is committed
    to ``plans`` independently, so a rerun on the same folder processes only the pending places.
    """

    def load_streets(pending_places: DataFrame) -> _StreetGraph:
        chains = materialize(
            links.prepare_chains(
                pending_places, tables.street_nodes, tables.street_edges
            )
        )
        return (
            materialize(links.get_chain_endpoints(chains, tables.street_nodes)),
            chains,
        )

    def load_timetable(pending_places: DataFrame) -> Network:
        pruned = prune_tables_for_requests(
            tables, _build_diagonal_requests(pending_places)
        )
        stops = get_served_stops(pruned.stops, pruned.trips, pruned.stop_times)
        return Network(
            None,
            None,
            stops,
            partial(timetable_connections, pruned.trips, pruned.stop_times),
        )

    folder = OutputFolder(
        tables.spark,
        output,
        tables.sources(*STREET_TABLES, *FEED_TABLES),
        **asdict(design),
    )
    return _plan_places_in_batches(
        places, load_streets, load_timetable, folder, design, n_batches
    )


def run_study_pipeline(
    tables: Tables,
    output: str,
    design: StudyDesign = DEFAULT_DESIGN,
    n_batches: int | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline on the stored crawl and street extracts, and return the per-place ``summary``.

    The stages write to ``ingest``, ``store``, ``streets``, ``study`` and ``zones`` under ``output``.
    """
    spark, places = tables.spark, tables.study_places
    inputs = tables.sources(
        "catalog_pages", "feed_downloads", "study_places", "study_zones", *STREET_TABLES
    )
    folder = OutputFolder(spark, output, inputs, **asdict(design))
    with scratch_scope(spark):
        extracts = (places, tables.street_nodes, tables.street_edges)
        streets_future = submit_in_background(
            spark, lambda: prepare_street_graphs(*extracts, folder.path("streets"))
        )
        ingest = FeedIngest.from_crawl(
            tables.catalog_pages, tables.feed_downloads, folder.path("ingest")
        )
        store = folder.run_once(
            "store",
            lambda target: load_stop_store(spark, ingest.documents_path, target),
        )
    stops, (nodes, chains) = stop_store(spark, store).read(), streets_future.result()

    def load_timetable(_: DataFrame) -> Network:
        return Network(None, None, stops, ingest.connections)

    study_folder = OutputFolder(spark, folder.path("study"))
    pairs = _plan_places_in_batches(
        places,
        lambda _: (nodes, chains),
        load_timetable,
        study_folder,
        design,
        n_batches,
    )
    journeys = read_journeys(spark, folder.path("study/journeys"), PAIR_KEYS)
    tagged = tag_journey_zones(journeys, tables.study_zones, folder.path("zones"))
    return folder.stage(
        "summary", lambda: _summarize(places, stops, nodes, pairs, tagged)
    )


def _plan_places_in_batches(
    places: DataFrame,
    load_streets: Callable[[DataFrame], _StreetGraph],
    load_timetable: Callable[[DataFrame], Network],
    folder: OutputFolder,
    design: StudyDesign,
    n_batches: int | None,
) -> DataFrame:
    spark = places.sparkSession
    start_s = clock.seconds_of(design.start)

    def write_journeys(part: str, plans: DataFrame) -> None:
        folder.json_stage(
            f"journeys/{part}", partial(journey_documents, plans, "place_id", "pair_no")
        )

    def plan_batches(
        get_planner: Callable[[int], Planner], batches: list[tuple[int, int]]
    ) -> None:
        for part_number, batch_id in batches:
            part = f"wave-{part_number:06d}"
            write_journeys(
                part,
                folder.stage(
                    f"plans/{part}", partial(_plan_pairs, get_planner(batch_id))
                ),
            )

    finished_parts = folder.finished_parts("plans")
    for part in finished_parts:
        write_journeys(part, folder.read(f"plans/{part}"))
    with scratch_scope(spark):
        pending_places, metrics = _find_pending_places(places, folder)
        batch_key = F.pmod(
            F.xxhash64("place_id"),
            n_batches or default_batch_count(metrics["n_places"]),
        )
        # A study with no pairs still commits one empty batch so that its outputs exist.
        if metrics["n_places"] or not finished_parts:
            timetable_future = submit_in_background(
                spark, partial(load_timetable, pending_places)
            )
            nodes, chains = load_streets(pending_places)
            network = timetable_future.result().with_streets(
                nodes, links.chains_to_edges(chains)
            )
            pairs = sample_od_pairs(nodes, design.n_pairs, design.seed).join(
                pending_places, "place_id"
            )
            requests, metrics = measure(
                _pairs_to_requests(pairs, start_s), waves=F.collect_set(batch_key)
            )
            get_planner = Planner(network, requests).in_waves(batch_key)
            next_part_number = (
                max(
                    (int(part.removeprefix("wave-")) for part in finished_parts),
                    default=0,
                )
                + 1
            )
            batches = list(
                enumerate(
                    sorted(metrics["waves"]) or ([] if finished_parts else [0]),
                    next_part_number,
                )
            )
            groups = (
                batches[i::_MAX_CONCURRENT_BATCHES]
                for i in range(_MAX_CONCURRENT_BATCHES)
            )
            for future in [
                submit_in_background(spark, partial(plan_batches, get_planner, group))
                for group in groups
            ]:
                future.result()
    return folder.read_parts("plans", RESULT_SCHEMA).join(
        places, "place_id", "left_semi"
    )


def _find_pending_places(
    places: DataFrame, folder: OutputFolder
) -> tuple[DataFrame, dict]:
    """Return the places that are not yet planned, and metrics that include their count.

    Raises ``ValueError`` if a place was already planned with a different extent.
    """
    places = places.withColumn("extent", F.xxhash64("lon", "lat", "dist_m"))
    planned = (
        folder.read_parts("plans", "place_id BIGINT, extent BIGINT")
        .distinct()
        .toDF("place_id", "planned")
    )
    pending_places, metrics = measure(
        places.join(planned, "place_id", "left").where("NOT extent <=> planned"),
        n_places=F.count("*"),
        n_moved=F.count("planned"),
    )
    if metrics["n_moved"]:
        raise ValueError(
            f"{folder.folder} holds {metrics['n_moved']} of the places with other extents; use a new folder."
        )
    return pending_places, metrics


def _build_diagonal_requests(places: DataFrame) -> DataFrame:
    """Build one request per place along the diagonal of its bounding box, scaled by two.

    The corridor around this request covers the corridors of all the place's OD pairs.
    """
    delta_lat = 2 * F.degrees(F.col("dist_m") / EARTH_RADIUS_M)
    delta_lon = delta_lat / F.cos(F.radians("lat"))
    lon = F.col("lon")
    lat = F.col("lat")
    return places.select(
        "place_id", lon - delta_lon, lat - delta_lat, lon + delta_lon, lat + delta_lat
    ).toDF("place_id", *OD_COLUMNS)


def _pairs_to_requests(pairs: DataFrame, start_s: int) -> DataFrame:
    return pairs.selectExpr(
        "monotonically_increasing_id() AS request_id",
        "place_id",
        "pair_no",
        "extent",
        "src AS drawn_src",
        "dst AS drawn_dst",
        "src_lon AS origin_lon",
        "src_lat AS origin_lat",
        "dst_lon AS dest_lon",
        "dst_lat AS dest_lat",
        f"{start_s}L AS start_s",
    )


def _plan_pairs(planner: Planner) -> DataFrame:
    """Return plans with the sampled node ids, since snapping may pick another node at the same coordinates."""
    plans = planner.plans().drop("request_id", "src", "dst")
    return plans.withColumnsRenamed({"drawn_src": "src", "drawn_dst": "dst"})


def _summarize(
    places: DataFrame,
    stops: DataFrame,
    nodes: DataFrame,
    pairs: DataFrame,
    tagged: DataFrame,
) -> DataFrame:
    nearby_stops = spatial.find_stops_near_places(
        places, stops.select(spatial.POSITION_COLUMNS), maps.MAP_RADIUS_M
    )
    journey_stats = tagged.groupBy("place_id").agg(
        F.count("*").alias("n_ok"),
        F.count("zone").alias("n_tagged"),
        F.avg("ratio_car_transport").alias("mean_ratio"),
    )
    return (
        maps.count_stops_per_place(places, nearby_stops)
        .join(
            nodes.groupBy("place_id").agg(F.count("*").alias("n_nodes")),
            "place_id",
            "left",
        )
        .join(
            pairs.groupBy("place_id").agg(F.count("*").alias("n_pairs")),
            "place_id",
            "left",
        )
        .join(journey_stats, "place_id", "left")
        .fillna(0, ["n_nodes", "n_pairs", "n_ok", "n_tagged"])
    )
