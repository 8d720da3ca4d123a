"""Test each stream with two out-of-order micro-batches and one failure between a batch's writes and its commit."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hopline.operators.routing.network import Network
from hopline.queries import streams
from hopline.sources.tables import Tables
from hopline.streaming.feeds import CompleteFeedStream, LatestArchiveStream
from hopline.streaming.journeys import ZoneTotals
from hopline.streaming.requests import RequestDemand, RouteAnswers
from tests.support import feeds
from tests.support.compare import assert_same_rows, index_by_key, collect_sorted_tuples
from tests.support.dataset import to_arrow_table
from tests.support.routing import world_of


@pytest.fixture
def replay(spark, odd_data, tmp_path, monkeypatch):
    def run(stream, table: str):
        rows = odd_data.rows(table)
        landing_dir = tmp_path / "landing" / f"{table}.parquet"
        landing_dir.mkdir(parents=True)
        pq.write_table(to_arrow_table(table, rows[::2]), landing_dir / "first.parquet")
        source = Tables(spark, landing_dir.parent).stream(table, files_per_batch=1)
        original_absorb = stream.absorb

        def process_batch_then_fail(batch, batch_id):
            original_absorb(batch, batch_id)
            raise RuntimeError("stopped before the commit")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(stream, "absorb", process_batch_then_fail)
            stream.catch_up(source)
        pq.write_table(
            to_arrow_table(table, rows[1::2]), landing_dir / "second.parquet"
        )
        return stream.catch_up(source)

    return run


def expected_latest_archives(data) -> list[tuple]:
    latest_by_url = {}
    for row in sorted(
        data.rows("feed_downloads"),
        key=lambda row: (row["fetched_at"], row["download_id"]),
    ):
        if row["status"] == 200 and (files := feeds.unzip(row["content"])):
            latest_by_url[row["url"]] = (
                row["url"],
                row["download_id"],
                row["fetched_at"],
                len(files),
                sum(map(len, files.values())),
            )
    return sorted(latest_by_url.values())


def expected_answers(data) -> list[tuple]:
    request_times = {
        row["request_id"]: row["requested_at"] for row in data.rows("travel_requests")
    }
    rows = []
    for request_id, request in index_by_key(
        data.rows("validate_requests"), "request_id"
    ).items():
        plan = (
            world_of(data).plan(request_id)
            if request["verdict"] == "ok"
            else {"status": request["verdict"]}
        )
        rows.append(
            (
                request_id,
                request_times[request_id],
                plan["status"],
                plan.get("arrival_s"),
                plan.get("door_to_door_s"),
            )
        )
    return sorted(rows)


def test_zone_totals(spark, odd_data, tmp_path, replay):
    totals = replay(
        ZoneTotals(Tables(spark, odd_data.path).study_zones, tmp_path), "journey_files"
    )
    assert_same_rows(totals, odd_data.rows("stream_journey_zones"))
    tagged, quarantined = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("journeys", "quarantine")
    )
    assert collect_sorted_tuples(tagged, "path", "zone") == collect_sorted_tuples(
        odd_data.rows("tag_journey_zones"), "path", "zone"
    )
    json_files = [
        row
        for row in odd_data.rows("journey_files")
        if row["path"].endswith(".json") and "/" not in row["path"]
    ]
    assert sorted(
        collect_sorted_tuples(tagged, "path")
        + collect_sorted_tuples(quarantined, "path")
    ) == collect_sorted_tuples(json_files, "path")


def test_latest_archives(spark, odd_data, tmp_path, replay):
    assert collect_sorted_tuples(
        replay(LatestArchiveStream(spark, tmp_path), "feed_downloads")
    ) == expected_latest_archives(odd_data)


def test_complete_feeds(spark, odd_data, tmp_path, replay):
    assert_same_rows(
        replay(CompleteFeedStream(spark, tmp_path), "feed_files"),
        odd_data.rows("stream_complete_feeds"),
    )


def test_request_demand(spark, odd_data, tmp_path, replay):
    assert_same_rows(
        replay(RequestDemand(spark, tmp_path), "travel_requests"),
        odd_data.rows("stream_request_demand"),
    )


def test_route_answers(spark, odd_data, tmp_path, replay):
    stream = RouteAnswers(Network.scheduled(Tables(spark, odd_data.path)), tmp_path)
    assert collect_sorted_tuples(replay(stream, "travel_requests")) == expected_answers(
        odd_data
    )


def test_streams_from_single_file_source(spark, sample_data):
    assert collect_sorted_tuples(
        streams.stream_feed_archives(spark, sample_data.path)
    ) == expected_latest_archives(sample_data)
    assert collect_sorted_tuples(
        streams.stream_route_requests(spark, sample_data.path)
    ) == expected_answers(sample_data)
