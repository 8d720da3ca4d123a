"""All hosts and list entries in these tests are synthetic."""

from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

import pytest

from hopline.llm.url_lists import MAX_BROADCAST_PATTERNS, flag_blocked_captures
from tests.support.compare import collect_sorted_tuples

CAPTURES_SCHEMA = "id INT, url STRING, fetched_at TIMESTAMP"
ENTRIES_SCHEMA = (
    "pattern STRING, action STRING, listed_at TIMESTAMP, expires_at TIMESTAMP"
)


def day(number: int | None) -> datetime | None:
    return (
        None
        if number is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=number)
    )


def collect_url_decisions(
    spark, captures: list[tuple], entries: list[tuple]
) -> list[tuple]:
    captures = spark.createDataFrame(
        [(i, url, day(fetch_day)) for i, (url, fetch_day) in enumerate(captures)],
        CAPTURES_SCHEMA,
    )
    entries = spark.createDataFrame(
        [(*entry[:2], *map(day, entry[2:])) for entry in entries], ENTRIES_SCHEMA
    )
    result = flag_blocked_captures(
        captures.selectExpr("*", "7 AS pattern", "7 AS _key", "7 AS blocked"), entries
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            result.where("pattern = 7 AND _key = 7"), "id", "blocked", "list_pattern"
        )
    ]


def test_decisions_match_hand_computed_cases(spark):
    entries = [
        ("Bad.example", "block", 10, None),
        ("bad.example.", "remove", 20, None),
        ("bad.example/", "block", 30, 40),
        ("bad.example/help", "allow", None, None),
        ("https://tie.example/a/", "allow", 5, None),
        *[("tie.example/a", "block", 5, None)] * 2,
        ("3.4", "block", None, None),
        (None, "block", None, None),
        ("", "block", None, None),
    ]
    cases = [
        ("http://bad.example/", 9, False, None),
        *[("http://user:pw@WWW.BAD.example.:8080/x?y#z", 10, True, "bad.example")] * 2,
        ("http://bad.example", 20, False, None),
        ("bad.example/helper", 39, True, "bad.example"),
        ("http://bad.example/help/me", 39, False, "bad.example/help"),
        ("http://bad.example/", 40, False, None),
        ("http://bad.example/", None, False, None),
        ("http://notbad.example/?bad.example", 15, False, None),
        ("http://tie.example//a/b", None, True, "tie.example/a"),
        ("http://1.2.3.4/", 1, False, None),
        (
            "http://" + "a." * 5000 + "bad.example" + "/a" * 5000,
            15,
            True,
            "bad.example",
        ),
        ("", 15, False, None),
        (None, None, False, None),
    ]
    assert collect_url_decisions(spark, [case[:2] for case in cases], entries) == [
        case[2:] for case in cases
    ]


@pytest.mark.parametrize("broadcast_patterns", [1, 1000])
def test_skewed_host_with_long_history_matches_reference(
    spark, dice, set_limit, broadcast_patterns
):
    set_limit(MAX_BROADCAST_PATTERNS, broadcast_patterns)
    hosts = ["hot.example"] * 5 + ["a.hot.example", "b.a.hot.example", "cold.example"]
    paths = ["", "/x", "/x/y", "/z"]
    captures = [
        (f"http://{dice.choice(hosts)}{dice.choice(paths)}", dice.randrange(100))
        for _ in range(600)
    ]
    entries = [
        (
            dice.choice(hosts) + dice.choice(paths),
            dice.choice(["block", "allow", None]),
            listed_day,
            listed_day + dice.randrange(30),
        )
        for listed_day in dice.choices(range(100), k=200)
    ]

    def expected_decision(url: str, fetch_day: int) -> tuple:
        active_matches, parsed_url = [], urlsplit(url)
        for pattern in {entry[0] for entry in entries}:
            host, slash, path = pattern.partition("/")
            history = [
                (start, action or "", end)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern
            ]
            _, action, end = max(
                (entry for entry in history if entry[0] <= fetch_day),
                default=(0, "", 0),
            )
            if (
                action
                and fetch_day < end
                and f".{parsed_url.hostname}".endswith(f".{host}")
            ):
                if f"{parsed_url.path}/".startswith(f"{slash}{path}/"):
                    active_matches.append(
                        (len(host), len(path), action == "block", pattern)
                    )
        return max(active_matches, default=(0, 0, False, None))[2:]

    assert collect_url_decisions(spark, captures, entries) == [
        expected_decision(*capture) for capture in captures
    ]


def test_empty_tables(spark):
    assert collect_url_decisions(spark, [("http://a.example", 1)], []) == [
        (False, None)
    ]
    assert collect_url_decisions(spark, [], [("a.example", "block", 1, 2)]) == []


def test_paths_are_normalised_before_matching(spark):
    entries = [
        ("h.example/bad", "block", None, None),
        ("h.example/%7Ea%2fb", "block", None, None),
    ]
    blocked_paths = [
        "/./bad/x",
        "/ok/../bad/x",
        "/%62ad/x",
        "/ok/%2E%2e/bad",
        "/../bad",
        "/~a%2Fb",
    ]
    allowed_paths = ["/bad/../ok", "/%2562ad", "/bad%2Fx", "/~a/b", "/%", "/%zz%ff/+"]
    decisions = collect_url_decisions(
        spark,
        [(f"http://h.example{path}", 1) for path in blocked_paths + allowed_paths],
        entries,
    )
    assert [is_blocked for is_blocked, _ in decisions] == [True] * len(
        blocked_paths
    ) + [False] * len(allowed_paths)
