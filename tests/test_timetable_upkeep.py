"""Test timetable cleaning and refresh."""

import random
from itertools import combinations

import pytest
from hopline.sources.tables import FEED_TABLES
from tests.support import feeds
from tests.support.compare import assert_same_rows, index_by_key
from tests.support.marks import parametrize_queries


def longest_non_decreasing_subsequence(times: list[int]) -> tuple[int, ...]:
    candidates = (
        indices
        for size in range(len(times), 0, -1)
        for indices in combinations(range(len(times)), size)
    )
    return next(
        indices
        for indices in candidates
        if all(times[a] <= times[b] for a, b in zip(indices, indices[1:]))
    )


@parametrize_queries("refresh_timetables")
def test_two_refreshes_replace_feeds_with_valid_updates(result, data, tmp_path):
    updates = feeds.build_feed_dataset(data, tmp_path, feeds.get_feed_texts(data))
    files_by_path = index_by_key(data.rows("feed_files"), "path")
    modified_day_by_feed = {
        feed["feed_id"]: files_by_path[feed["stop_times_path"]]["modified_at"]
        .utctimetuple()
        .tm_mday
        for feed in data.rows("discover_feeds")
    }
    refresh_no_by_feed = {
        row["feed_id"]: 2 - modified_day_by_feed[row["feed_id"]] % 2
        for row in updates.rows("stop_timetables")
    }
    expected = [
        dict.fromkeys(result[0])
        | row
        | {"table_name": name, "refresh_no": refresh_no_by_feed.get(row["feed_id"], 0)}
        for name in FEED_TABLES
        for source, is_new in ((data, False), (updates, True))
        for row in source.rows(name)
        if (row["feed_id"] in refresh_no_by_feed) == is_new
    ]
    assert refresh_no_by_feed
    assert_same_rows(result, expected)
