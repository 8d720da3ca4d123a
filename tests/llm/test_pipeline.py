from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hopline.llm import queries
from hopline.plans.scratch import scratch_scope
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_random_text
from tests.support.compare import collect_rows, collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(
    spark, odd_folder, odd_rows, monkeypatch
):
    stage_inputs = []

    def record_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(collect_rows(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_rows = collect_rows(corpus_pipeline.run(spark, odd_folder))
    raw, filtered, deduplicated, decontaminated, sanitised = stage_inputs
    assert (
        len(odd_rows)
        == len(raw)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(sanitised)
        > 0.6 * len(raw)
    )
    assert all(list(rows[0]) == list(raw[0]) for rows in stage_inputs)

    assert all(
        brute_force.compute_text_stats(row["text"])["n_words"] >= 10 for row in filtered
    )
    groups = brute_force.find_near_duplicate_groups(
        {i: brute_force.compute_simhash(row["text"]) for i, row in enumerate(filtered)},
        2,
    )
    assert sorted(groups[filtered.index(row)] for row in deduplicated) == sorted(
        set(groups.values())
    )
    benchmark_texts = pq.read_table(f"{odd_folder}/benchmark.parquet")[
        "text"
    ].to_pylist()
    assert collect_sorted_tuples(decontaminated) == collect_sorted_tuples(
        row
        for row in deduplicated
        if not any(text in row["text"] for text in benchmark_texts)
    )
    assert all(
        (row in sanitised) != bool(brute_force.identifiers(row["text"]))
        for row in decontaminated
    )
    assert all(
        row["n_chars"] == len(row["text"]) and not brute_force.identifiers(row["text"])
        for row in sanitised
    )
    assert collect_sorted_tuples(
        (row for row in packed_rows if row["piece"] == 0), "doc_id"
    ) == collect_sorted_tuples(sanitised, "doc_id")


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [2, 2]),
        ("near_duplicates", [0, 2]),
        *(
            (name, [0, 0, 1, 1, 2, 2])
            for name in ("decontamination", "personal_data", "packing")
        ),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(
    spark, sample_folder, dice, name, kept
):
    docs = documents(spark, [None, "", generate_random_text(dice, 40)]).selectExpr(
        "*", "string(NULL) AS source", "1 AS doc"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs.union(docs), sample_folder)
    assert [doc_id for (doc_id,) in collect_sorted_tuples(result, "doc_id")] == kept
    assert name == "packing" or result.columns == docs.columns


def test_empty_corpus_returns_no_rows(spark, empty_folder):
    def run_query(query) -> list[dict]:
        with scratch_scope(spark):
            return collect_rows(query(spark, empty_folder))

    all_queries = [
        corpus_pipeline.run,
        queries.quality_verdicts,
        queries.document_shards,
        queries.packed_pieces,
    ]
    all_queries += [
        queries.benchmark_leaks,
        queries.personal_data,
        queries.near_duplicate_groups,
    ]
    all_queries += [queries.shared_passages, queries.quality_scores]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(run_query, all_queries))
