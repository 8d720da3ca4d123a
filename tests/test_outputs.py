"""Tests for output stages, keyed tables and the side outputs of the jobs that use them."""

import json
import random

import pyarrow.parquet as pq
import pytest
from hopline.functions.clock import seconds_of
from hopline.jobs import exports, journeys
from hopline.operators.timetable import stop_timetables
from hopline.plans.fingerprints import compute_fingerprints
from hopline.sources.array_files import read_array_elements
from hopline.sources.journey_documents import (
    parse_bodies,
    read_journeys,
    stored_journeys,
)
from hopline.sources.outputs import OutputFolder
from hopline.sources.tables import Tables
from tests.support import feeds
from tests.support.compare import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    collect_sorted_tuples,
)


@pytest.fixture
def tables(spark, odd_data) -> Tables:
    return Tables(spark, odd_data.path)


def read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line)
        for part in folder.rglob("*.json")
        for line in part.read_bytes().splitlines()
    ]


def test_only_incomplete_stages_are_rebuilt(spark, tmp_path, stop_at):
    folder = OutputFolder(spark, tmp_path, seed=1)
    with stop_at("numbers"):
        folder.stage("numbers", lambda: spark.range(9))
    assert folder.stage("numbers", lambda: spark.range(2)).count() == 2
    assert (
        OutputFolder(spark, tmp_path, seed=1)
        .stage("numbers", lambda: pytest.fail("built again"))
        .count()
        == 2
    )
    with pytest.raises(ValueError, match="new folder"):
        OutputFolder(spark, tmp_path, seed=2)


def test_preexisting_files_are_not_overwritten(spark, tmp_path):
    feeds.write_file_tree(tmp_path, {"numbers/mine.txt": "keep"})
    for _ in range(2):
        with pytest.raises(FileExistsError):
            OutputFolder(spark, tmp_path).write("numbers", spark.range(2))
    assert feeds.read_file_tree(tmp_path / "numbers") == {"mine.txt": b"keep"}


def test_fingerprints_ignore_only_row_order(spark):
    rows = [(1, None, [None, "a"]), (2, 2, []), (2, 2, [])]
    variants = [
        rows,
        rows[::-1],
        rows[:2],
        rows[:1],
        [],
        [(None, 1, [None, "a"])],
        [(1, None, ["a", None])],
    ]
    dfs = [
        spark.createDataFrame(variant, "a INT, `b.c` INT, d ARRAY<STRING>")
        for variant in variants
    ]
    baseline, *others = compute_fingerprints(spark, dfs)
    assert baseline == others[0] and len(set(others)) == len(others)


def test_rejects_input_table_modified_in_place(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/table")
    for _ in range(2):
        OutputFolder(spark, tmp_path / "out", [f"{tmp_path}/table"])
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="new folder"):
        OutputFolder(spark, tmp_path / "out", [f"{tmp_path}/table"])


def test_merge_preserves_steps_and_overwrites_previous_output(spark, tmp_path):
    # A synthetic journey and a deliberately truncated copy.
    journey = {
        "time_car": 400,
        "steps": [{"node": 2**60 + 1, "time": "06:00:00", "wentBy": "walk"}],
    }
    for name in ("first", "second"):
        parts_dir = feeds.write_file_tree(
            tmp_path / name,
            {f"{name}.json": json.dumps(journey), "cut.json": json.dumps(journey)[:-2]},
        )
        journeys.merge_journey_parts(spark, parts_dir, tmp_path / "out")
    assert read_json_lines(tmp_path / "out/journeys") == [
        {"path": "second.json", **journey}
    ]
    assert collect_sorted_tuples(
        read_journeys(spark, f"{tmp_path}/out/journeys"), "path", "time_car"
    ) == [("second.json", 400)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "path"
    ) == [("cut.json",)]


def test_duplicate_keys_and_oversized_fields_do_not_affect_other_fields(
    spark, odd_data
):
    bodies = [
        row["body"]
        for row in odd_data.rows("journey_files")
        if row["body"].startswith(("{\n", '{"'))
    ]
    duplicate_keys = '{"time_car": "outdated", "meta": {"k": 1, "k": 2}, '
    modified = [duplicate_keys + body[1:] for body in bodies[:-1]] + [
        f'{{"note": "{"x" * 21_000_000}", {bodies[-1][1:]}'
    ]
    dfs = (
        spark.createDataFrame(enumerate(texts), "n INT, body STRING")
        for texts in (modified, bodies)
    )
    assert_same_rows(*(parse_bodies(df).drop("body") for df in dfs))


def generate_random_json_value(rng: random.Random, depth: int = 3):
    text = "".join(rng.choices('a"\\][,{}é\n', k=rng.randint(0, 6)))
    children = [
        generate_random_json_value(rng, depth - 1) for _ in range(rng.randint(0, depth))
    ]
    return rng.choice(
        [
            None,
            1.5,
            text,
            text,
            children,
            {f"{text}{i}": value for i, value in enumerate(children)},
        ]
    )


def test_deeply_nested_or_malformed_elements_do_not_affect_others(
    spark, tables, tmp_path
):
    # Synthetic journeys. The third has a syntax error at its deepest nesting level, and the fourth is not JSON.
    nested = [
        f'{{"time_car": 2, "steps": [{{"x": {"[" * 20_000}{leaf}{"]" * 20_000}}}]}}'
        for leaf in ('"]"', "1 1")
    ]
    bodies = ['{"time_car": 1}', *nested, "{oops}", '{"time_car": 5}']
    arrays_dir = feeds.write_file_tree(
        tmp_path / "arrays", {"day.json": f"[{','.join(bodies)}]"}
    )
    imported = journeys.import_merged_journeys(
        arrays_dir, tables.study_zones, tmp_path / "imported"
    )
    assert collect_sorted_tuples(imported, "journey_no", "time_car") == [
        (1, 1),
        (2, 2),
        (5, 5),
    ]
    parts_dir = feeds.write_file_tree(
        tmp_path / "parts", {f"{i}.json": body for i, body in enumerate(bodies)}
    )
    merged = journeys.merge_journey_parts(
        spark, parts_dir, tmp_path / "merged"
    ).selectExpr("time_car", "array_size(steps)")
    assert collect_sorted_tuples(merged) == [(1, None), (2, 1), (5, None)]


def test_merged_journeys_are_imported_in_order_and_tagged(
    spark, odd_data, tables, tmp_path
):
    expected = sorted(odd_data.rows("tag_journey_zones"), key=lambda row: row["path"])
    files_by_path = index_by_key(odd_data.rows("journey_files"), "path")
    merged = [json.loads(files_by_path[row["path"]]["body"]) for row in expected]
    files = {
        "all.json": json.dumps([*merged, 7, None], indent=4),
        "cut.json": json.dumps(merged)[:-1],
        "0.json": "[]",
    }
    imported = journeys.import_merged_journeys(
        feeds.write_file_tree(tmp_path / "arrays", files), tables.study_zones, tmp_path
    )
    assert collect_sorted_tuples(
        imported, "file_name", "journey_no", "zone", "zone_ord", "changed"
    ) == [
        ("all.json", journey_no, row["zone"], row["zone_ord"], row["changed"])
        for journey_no, row in enumerate(expected, 1)
    ]
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "file_name", "journey_no"
    )
    assert quarantined == [
        ("all.json", len(merged) + 1),
        ("all.json", len(merged) + 2),
        ("cut.json", 0),
    ]


def test_tagging_updates_only_zone_and_is_idempotent(tables, tmp_path, stop_at):
    stored = stored_journeys(tables.journey_files)
    with stop_at("tagged"):
        journeys.tag_journey_zones(stored, tables.study_zones, tmp_path / "once")
    tagged = journeys.tag_journey_zones(
        stored, tables.study_zones, tmp_path / "once"
    ).select(stored.columns)
    assert_same_rows(tagged.drop("zone"), stored.drop("zone"))
    retagged = journeys.tag_journey_zones(
        tagged, tables.study_zones, tmp_path / "twice"
    )
    assert_same_rows(retagged.where("NOT changed").select(stored.columns), tagged)


def test_exported_map_layers_match_markers(spark, odd_data, tables, tmp_path):
    markers = group_by_key(exports.export_stop_maps(tables, tmp_path), "place_id")
    counts = [
        (place["place_id"], len(markers[place["place_id"]]))
        for place in odd_data.rows("study_places")
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/counts")) == sorted(
        counts
    )
    for place_id, rows in markers.items():
        features = {
            f["properties"]["marker_no"]: f
            for f in read_json_lines(tmp_path / f"layer/place_id={place_id}")
        }
        assert {
            n: (f["type"], f["geometry"], f["properties"].get("popup"))
            for n, f in features.items()
        } == {
            row["marker_no"]: (
                "Feature",
                {"type": "Point", "coordinates": [row["lon"], row["lat"]]},
                row["popup"],
            )
            for row in rows
        }
