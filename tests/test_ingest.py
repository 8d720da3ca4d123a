import io
import json
import zipfile
from pathlib import Path

import pytest
from hopline.operators import corpus
from hopline.plans.scratch import materialize
from hopline.queries import ingest
from tests.support import feeds
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    collect_rows,
    collect_sorted_tuples,
)

OPTIONAL_COLUMNS = ("route_id", "route_type", "stop_sequence")


def expected_harvested_files(spark, data) -> dict[str, tuple[int, bytes]]:
    links = ingest.catalog_dataset_links(spark, data.path)
    resources = ingest.catalog_resources(spark, data.path)
    return feeds.expected_harvest(data, collect_rows(links), collect_rows(resources))


def expected_archive_members(data) -> dict[tuple[int, str], bytes]:
    return {
        (download["download_id"], member): content
        for download in data.rows("feed_downloads")
        if download["status"] == 200
        for member, content in (feeds.unzip(download["content"]) or {}).items()
    }


def test_unpacks_all_readable_archives(spark, data):
    expected = [
        {
            "download_id": download_id,
            "member": member,
            **feeds.compute_fingerprint(content),
        }
        for (download_id, member), content in expected_archive_members(data).items()
    ]
    assert_same_rows(ingest.unpack_feed_archives(spark, data.path), expected)


def test_harvest_feeds_lists_extracted_files(spark, data):
    expected = [
        {"path": path, "download_id": download_id, **feeds.compute_fingerprint(content)}
        for path, (download_id, content) in expected_harvested_files(
            spark, data
        ).items()
    ]
    assert_same_rows(ingest.harvest_feeds(spark, data.path), expected)


def test_download_audit(spark, data):
    expected = []
    for resource in collect_rows(
        ingest.catalog_resources(spark, data.path).select(
            "page_url", "pos", "download_url"
        )
    ):
        attempts = group_by_key(data.rows("feed_downloads"), "url")[
            resource["download_url"]
        ]
        download = feeds.get_latest_successful_download(data, resource["download_url"])
        members = feeds.unzip(download["content"]) if download else None
        files_by_feed = feeds.group_texts_by_feed(
            {f"archive/{member}": "" for member in members or ()}
        )
        outcomes = {
            "not_fetched": not attempts,
            "failed": not download,
            "not_zip": members is None,
            "no_feed": all(len(files) < 3 for files in files_by_feed.values()),
        }
        outcome = next((name for name, applies in outcomes.items() if applies), "feed")
        expected.append(
            resource
            | {
                "n_attempts": len(attempts),
                "download_id": download and download["download_id"],
                "outcome": outcome,
            }
        )
    assert_same_rows(ingest.download_audit(spark, data.path), expected)


def expected_renames(paths) -> list[dict]:
    split_paths = [path.split("/") for path in paths]
    folders = sorted(
        {
            tuple(parts[:depth])
            for parts in split_paths
            for depth in range(1, len(parts))
        }
    )
    ranks = {
        folder: [other for other in folders if other[:-1] == folder[:-1]].index(folder)
        + 1
        for folder in folders
    }
    renames = []
    for path, parts in zip(paths, split_paths):
        file_name = parts[-1][:-4] + ".csv" if path.endswith(".txt") else parts[-1]
        new_path = "/".join(
            [
                *(str(ranks[tuple(parts[:depth])]) for depth in range(1, len(parts))),
                file_name,
            ]
        )
        renames.append(
            {
                "path": path,
                "new_path": new_path,
                "kept": not (path.endswith(".csv") and path[:-4] + ".txt" in paths),
            }
        )
    return renames


def test_tidy_feed_folders_normalizes_paths(spark, data):
    assert_same_rows(
        ingest.tidy_feed_folders(spark, data.path),
        expected_renames(feeds.get_feed_texts(data)),
    )


def test_feed_aliases_match_normalized_folders(spark, odd_data):
    new_paths = {
        row["path"]: row["new_path"]
        for row in expected_renames(feeds.get_feed_texts(odd_data))
    }
    complete_feeds = [
        feed for feed in odd_data.rows("discover_feeds") if feed["complete"]
    ]
    expected = [
        (feed["feed_id"], new_paths[feed["stops_path"]].rpartition("/")[0])
        for feed in complete_feeds
    ]
    assert collect_sorted_tuples(ingest.number_feeds(spark, odd_data.path)) == sorted(
        expected
    )


def test_feed_header_check(spark, data):
    expected = []
    for feed_id, files in feeds.group_texts_by_feed(feeds.get_feed_texts(data)).items():
        for table, text in files.items():
            header, records = feeds.split_csv(text)
            expected.append(
                {
                    "feed_id": feed_id,
                    "table_name": table,
                    "n_columns": len(header),
                    "missing": ",".join(
                        sorted(set(feeds.COLUMNS[table]) - {*OPTIONAL_COLUMNS, *header})
                    ),
                    "n_records": len(records),
                    "n_ragged": sum(len(record) != len(header) for record in records),
                }
            )
    assert_same_rows(ingest.feed_header_check(spark, data.path), expected)


def test_read_feed_tables_uses_per_file_headers(spark, data):
    actual = ingest.read_feed_tables(spark, data.path)
    expected = [
        {name: record.get(name) for name in actual.columns} | {"table_name": table}
        for table, records in feeds.parse_feed_tables(
            feeds.get_feed_texts(data)
        ).items()
        for record in records
    ]
    assert_same_rows(actual, expected)


def test_builds_stop_documents_from_feed_files(spark, data, tmp_path):
    expected = feeds.build_feed_dataset(
        data, tmp_path, feeds.get_feed_texts(data)
    ).rows("stop_timetables")
    assert_same_rows(ingest.build_stop_documents(spark, data.path), expected)


def test_read_documents_explodes_passages(spark, odd_data, tmp_path):
    expected = feeds.build_feed_dataset(
        odd_data, tmp_path, feeds.get_feed_texts(odd_data)
    ).rows("document_passages")
    passages = ingest.read_documents(spark, odd_data.path)
    assert collect_sorted_tuples(passages) == collect_sorted_tuples(
        expected, *passages.columns
    )


def test_end_to_end_ingest_counts(spark, data, tmp_path):
    texts = {
        path: content.decode(errors="replace")
        for path, (_, content) in expected_harvested_files(spark, data).items()
    }
    documents = group_by_key(
        feeds.build_feed_dataset(data, tmp_path, texts).rows("stop_timetables"),
        "feed_id",
    )
    expected = [
        {
            "feed_id": feed_id,
            "complete": len(files) == 3,
            "n_documents": len(documents[feed_id]),
            "n_times": sum(document["n_times"] for document in documents[feed_id]),
        }
        for feed_id, files in feeds.group_texts_by_feed(texts).items()
    ]
    assert_same_rows(ingest.archives_to_stop_documents(spark, data.path), expected)


def test_refresh_replaces_whole_feeds(spark, data, tmp_path):
    def count_passages_by_stop(documents: list[dict]) -> dict:
        return {
            key: sum(row["n_times"] for row in rows)
            for key, rows in group_by_key(documents, "feed_id", "stop_id").items()
        }

    before = count_passages_by_stop(data.rows("stop_timetables"))
    updates = count_passages_by_stop(
        feeds.build_feed_dataset(data, tmp_path, feeds.get_feed_texts(data)).rows(
            "stop_timetables"
        )
    )
    refreshed_feed_ids = {feed_id for feed_id, _ in updates}
    after = {
        key: count for key, count in before.items() if key[0] not in refreshed_feed_ids
    } | updates
    outcomes = {
        (True, True): "replaced",
        (True, False): "deleted",
        (False, True): "inserted",
    }
    expected = [
        (
            *key,
            (
                outcomes[key in before, key in after]
                if key[0] in refreshed_feed_ids
                else "kept"
            ),
            before.get(key),
            after.get(key),
        )
        for key in sorted(before | after)
    ]
    assert (
        collect_sorted_tuples(ingest.refresh_stop_documents(spark, data.path))
        == expected
    )
