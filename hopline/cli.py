"""Run a job, a stream or a query. Every command writes into the folder given as --output."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hopline import queries, storage
from hopline.functions.clock import seconds_of
from hopline.jobs import (
    cleaning,
    exports,
    ingest,
    journeys,
    planning,
    replanning,
    store,
    study,
    timetables,
)
from hopline.operators.routing.network import Network
from hopline.plans.scratch import scratch_scope
from hopline.session import build_session
from hopline.sources.journey_documents import read_journeys
from hopline.sources.outputs import OutputFolder
from hopline.sources.stop_documents import read_stop_documents
from hopline.sources.tables import FEED_TABLES, Tables
from hopline.streaming.base import TableStream
from hopline.streaming.feeds import CompleteFeedStream, LatestArchiveStream
from hopline.streaming.journeys import ZoneTotals
from hopline.streaming.requests import RequestDemand, RouteAnswers


def clock(text: str) -> str:
    seconds_of(text)
    return text


def count(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


OPTIONS = {
    "--output": {"required": True, "help": "folder to write into"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--timetables": {
        "help": "output folder of clean-timetables or store-timetables, in place of the data's feeds"
    },
    "--current": {"required": True, "help": "output folder of store-timetables"},
    "--number": {
        "type": count,
        "required": True,
        "help": "the number with which the refresh marks its rows",
    },
    "--tree": {"required": True, "help": "folder tree of CSV feeds"},
    "--documents": {"required": True, "help": "folder of stop documents as JSON Lines"},
    "--parts": {"required": True, "help": "folder of one-journey JSON files"},
    "--journeys": {"required": True, "help": "folder of journeys as JSON Lines"},
    "--keys": {
        "default": "path STRING",
        "help": "the columns that name a journey, with their types",
    },
    "--literal": {
        "action": "store_true",
        "help": "use the rules of earlier studies, which ignore the start time",
    },
    "--store": {
        "help": "output folder of load-store, to use in place of the tables' timetables"
    },
    "--pairs": {
        "type": count,
        "default": study.DEFAULT_DESIGN.n_pairs,
        "help": "random trips per place",
    },
    "--start": {
        "type": clock,
        "default": study.DEFAULT_DESIGN.start,
        "help": "when travellers set out, as HH:MM:SS",
    },
    "--seed": {
        "type": int,
        "default": study.DEFAULT_DESIGN.seed,
        "help": "seed of the random trips",
    },
    "--waves": {
        "type": count,
        "help": "parts in which places are planned and committed; by default by their number",
    },
    "--page-size": {
        "type": count,
        "help": "write stop documents in pages of at most so many passages",
    },
    "--paged": {
        "action": "store_true",
        "help": "the stop documents, or the store, are in pages",
    },
    "--arrays": {
        "required": True,
        "help": "folder of JSON files that each hold an array of journeys",
    },
    "--table": {"required": True, "help": "output folder of store-journeys"},
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 minute'; else stop when caught up"
    },
    "--files-per-batch": {"type": count, "help": "most input files in one batch"},
    "name": {
        "choices": sorted(queries.discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


class RunContext(argparse.Namespace):
    """Parsed command-line options and the Spark session for a command."""

    spark: SparkSession

    @property
    def tables(self) -> Tables:
        tables = Tables(self.spark, self.data)
        if not self.timetables:
            return tables
        if storage.exists(self.spark, f"{self.timetables}/stops.parquet"):
            parquet_tables = Tables(self.spark, self.timetables)
            return tables.replacing(
                **{name: getattr(parquet_tables, name) for name in FEED_TABLES}
            )
        return tables.replacing(**self.timetable_store(self.timetables).tables())

    @property
    def stored(self) -> DataFrame | None:
        return (
            store.stop_store(self.spark, self.existing(self.store), self.paged).read()
            if self.store
            else None
        )

    @property
    def design(self) -> study.StudyDesign:
        return study.StudyDesign(self.pairs, self.start, self.seed)

    def timetable_store(self, folder: str) -> timetables.TimetableStore:
        return timetables.TimetableStore(self.spark, self.existing(folder))

    def existing(self, folder: str) -> str:
        if not storage.exists(self.spark, folder):
            raise FileNotFoundError(f"There is no folder {folder}")
        return folder


@dataclass(frozen=True)
class Command:
    purpose: str
    options: str
    action: Callable[[RunContext], object]


def _streaming_command(
    purpose: str, source_table: str, build_stream: Callable[[RunContext], TableStream]
) -> Command:
    def run_stream(run: RunContext) -> None:
        trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
        build_stream(run).start(
            run.tables.stream(source_table, run.files_per_batch), **trigger
        ).awaitTermination()

    return Command(purpose, "--data --every --files-per-batch", run_stream)


def _run_ingest(run: RunContext) -> None:
    ingest.archives_to_stop_documents(
        run.tables.catalog_pages, run.tables.feed_downloads, run.output, run.page_size
    )


def _store_journeys(run: RunContext) -> None:
    replanning.store_journeys(
        run.tables,
        run.tables.travel_requests,
        replanning.journey_table(run.spark, run.output),
    )


def _replan(run: RunContext) -> None:
    table = replanning.journey_table(run.spark, run.existing(run.table))
    replanning.replan_after_refresh(run.tables, table, run.tree, run.output)


def _refresh_documents(run: RunContext) -> None:
    folder = OutputFolder(run.spark, run.output)
    table = store.document_table(run.spark, folder.path("documents"))
    folder.write(
        "changes",
        store.refresh_stop_documents(
            table, read_stop_documents(run.spark, run.documents)
        ),
    )


def _refresh_timetables(run: RunContext) -> None:
    timetables.refresh_timetables(
        run.spark, run.timetable_store(run.current), run.tree, run.output, run.number
    )


def _tag_zones(run: RunContext) -> None:
    journeys.tag_journey_zones(
        read_journeys(run.spark, run.journeys, run.keys),
        run.tables.study_zones,
        run.output,
    )


def _prepare_streets(run: RunContext) -> None:
    study.prepare_street_graphs(
        run.tables.study_places,
        run.tables.street_nodes,
        run.tables.street_edges,
        run.output,
    )


def _run_query(run: RunContext) -> None:
    OutputFolder(run.spark, run.output).write(
        run.name, queries.discover_queries()[run.name](run.spark, run.data)
    )


COMMANDS = {
    "harvest": Command(
        "unpack a stored crawl into a tree of feeds",
        "--data",
        lambda run: ingest.harvest_feeds(
            run.tables.catalog_pages, run.tables.feed_downloads, run.output
        ),
    ),
    "unpack": Command(
        "write the files of all downloaded archives to a table",
        "--data",
        lambda run: ingest.unpack_feed_archives(run.tables.feed_downloads, run.output),
    ),
    "tidy": Command(
        "copy a tree of feeds with numbered folders and .csv endings",
        "--tree",
        lambda run: ingest.tidy_feed_folders(run.spark, run.tree, run.output),
    ),
    "inspect": Command(
        "count the lines and check the headers of a tree of feeds",
        "--tree",
        lambda run: ingest.inspect_tree(run.spark, run.tree, run.output),
    ),
    "build-documents": Command(
        "turn a tree of feeds into one JSON timetable per stop",
        "--tree --page-size",
        lambda run: ingest.build_stop_documents(
            run.spark, run.tree, run.output, run.page_size
        ),
    ),
    "ingest": Command(
        "harvest a stored crawl and build its stop documents",
        "--data --page-size",
        _run_ingest,
    ),
    "load-store": Command(
        "upsert stop documents into the store of located stops",
        "--documents --paged",
        lambda run: store.load_stop_store(
            run.spark, run.documents, run.output, run.paged
        ),
    ),
    "refresh-documents": Command(
        "replace feeds in a table of stop documents by newer editions",
        "--documents",
        _refresh_documents,
    ),
    "check-feeds": Command(
        "report each feed's faults and quarantine faulty stop times",
        "--data",
        lambda run: cleaning.check_feeds(run.tables, run.output),
    ),
    "locate-stops": Command(
        "give each stop one position and quarantine the rest",
        "--data",
        lambda run: cleaning.locate_stops(run.tables, run.output),
    ),
    "screen-requests": Command(
        "write valid and rejected travel requests apart",
        "--data",
        lambda run: cleaning.screen_requests(run.tables, run.output),
    ),
    "repair-times": Command(
        "fill in blank and garbled stop times",
        "--data",
        lambda run: cleaning.repair_times(run.tables, run.output),
    ),
    "clean-timetables": Command(
        "write consistent stops, trips and stop times, and quarantine the rest",
        "--data",
        lambda run: cleaning.clean_timetables(
            run.tables.stops, run.tables.trips, run.tables.stop_times, run.output
        ),
    ),
    "store-timetables": Command(
        "load stops, trips and stop times into tables that refresh-timetables keeps current",
        "--data",
        lambda run: timetables.TimetableStore(run.spark, run.output).load(run.tables),
    ),
    "refresh-timetables": Command(
        "replace feeds in the stored timetables by new editions",
        "--current --tree --number",
        _refresh_timetables,
    ),
    "export-timetables": Command(
        "write the stored timetables as plain input tables",
        "--current",
        lambda run: timetables.export_timetables(
            run.spark, run.timetable_store(run.current), run.output
        ),
    ),
    "merge-sites": Command(
        "merge nearby stops and pool their timetables",
        "--data",
        lambda run: cleaning.merge_sites(run.tables, run.output),
    ),
    "prepare-streets": Command(
        "crop, connect and simplify each place's streets", "--data", _prepare_streets
    ),
    "plan": Command(
        "plan every travel request and compare it with driving",
        "--data --literal --store --paged",
        lambda run: planning.plan_journeys(
            run.tables, run.tables.travel_requests, run.output, run.literal, run.stored
        ),
    ),
    "plan-on-date": Command(
        "plan every travel request with the vehicles that run on its date",
        "--data",
        lambda run: planning.plan_journeys_on_date(
            run.tables, run.tables.travel_requests, run.output
        ),
    ),
    "store-journeys": Command(
        "plan travel requests into a table that replan keeps current",
        "--data",
        _store_journeys,
    ),
    "replan": Command(
        "bring stored journeys up to date with new feed editions",
        "--data --table --tree",
        _replan,
    ),
    "cache-routes": Command(
        "merge travel requests into the shared route cache",
        "--data",
        lambda run: planning.RouteCache(
            Network.scheduled(run.tables), run.output
        ).merge(run.tables.travel_requests),
    ),
    "load-vehicles": Command(
        "put every traveller on their vehicles and count the people on each ride",
        "--data",
        lambda run: planning.vehicle_loads(
            run.tables, run.tables.travel_requests, run.output
        ),
    ),
    "retime": Command(
        "fit each line's departures to the travel requests",
        "--data",
        lambda run: planning.retime_timetables(
            run.tables, run.tables.travel_requests, run.output
        ),
    ),
    "study": Command(
        "plan random trips in every place, by transit and by car",
        "--data --pairs --start --seed --waves",
        lambda run: study.accessibility_study(
            run.tables, run.tables.study_places, run.output, run.design, run.waves
        ),
    ),
    "full-study": Command(
        "run everything from the stored crawl to a summary per place",
        "--data --pairs --start --seed --waves",
        lambda run: study.run_study_pipeline(
            run.tables, run.output, run.design, run.waves
        ),
    ),
    "merge-journeys": Command(
        "merge a folder of one-journey files into one data set",
        "--parts",
        lambda run: journeys.merge_journey_parts(run.spark, run.parts, run.output),
    ),
    "import-journeys": Command(
        "import JSON arrays of journeys and tag them with their zones",
        "--data --arrays",
        lambda run: journeys.import_merged_journeys(
            run.arrays, run.tables.study_zones, run.output
        ),
    ),
    "tag-zones": Command(
        "give each journey the zone in which it starts",
        "--data --journeys --keys",
        _tag_zones,
    ),
    "export-maps": Command(
        "write a GeoJSON layer of the stops around each place",
        "--data --store --paged",
        lambda run: exports.export_stop_maps(run.tables, run.output, run.stored),
    ),
    "export-hourly-graph": Command(
        "write one stop-to-stop graph per hour",
        "--data",
        lambda run: exports.export_hourly_graph(run.tables, run.output),
    ),
    "export-transfers": Command(
        "write the walks between each place's stop nodes",
        "--data",
        lambda run: exports.export_transfers(run.tables, run.output),
    ),
    "export-travel-times": Command(
        "write the travel times between each place's stop nodes",
        "--data --start",
        lambda run: exports.export_travel_times(run.tables, run.output, run.start),
    ),
    "stream-archives": _streaming_command(
        "keep each URL's newest good archive",
        "feed_downloads",
        lambda run: LatestArchiveStream(run.spark, run.output),
    ),
    "stream-feeds": _streaming_command(
        "list feeds as they become complete",
        "feed_files",
        lambda run: CompleteFeedStream(run.spark, run.output),
    ),
    "stream-journeys": _streaming_command(
        "tag arriving journeys and keep daily totals per zone",
        "journey_files",
        lambda run: ZoneTotals(run.tables.study_zones, run.output),
    ),
    "stream-routes": _streaming_command(
        "answer arriving travel requests",
        "travel_requests",
        lambda run: RouteAnswers(Network.scheduled(run.tables), run.output),
    ),
    "stream-demand": _streaming_command(
        "count arriving travel requests per place and hour",
        "travel_requests",
        lambda run: RequestDemand(run.spark, run.output),
    ),
    "query": Command(
        "write the result of a ready-made query as Parquet", "name --data", _run_query
    ),
}


def parse_args(argv: Sequence[str] | None) -> RunContext:
    parser = argparse.ArgumentParser(prog="hopline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        for option in [
            *command.options.replace("--data", "--data --timetables").split(),
            "--output",
        ]:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv, RunContext())


def main(argv: Sequence[str] | None = None) -> None:
    run = parse_args(argv)
    run.spark = SparkSession.getActiveSession() or build_session(
        f"hopline {run.command}"
    )
    with scratch_scope(run.spark):
        COMMANDS[run.command].action(run)
