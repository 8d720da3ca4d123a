import pytest

from hopline.llm import host_rules, queries, skew
from tests.llm import brute_force
from tests.llm.made_up import generate_random_text
from tests.support.compare import (
    group_by_key,
    index_by_key,
    collect_rows,
    collect_sorted_tuples,
)


def test_text_stats_match_brute_force(spark, odd_folder, odd_rows, without_python):
    actual = collect_rows(without_python(queries.quality_verdicts(spark, odd_folder)))
    expected = [
        {"doc_id": row["doc_id"], **brute_force.compute_text_stats(row["text"])}
        for row in odd_rows
    ]
    for row in expected:
        row["base_failed"] = (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
    assert collect_sorted_tuples(actual, *expected[0]) == collect_sorted_tuples(
        expected
    )
    assert all(row["kept"] == (not row["failed_rules"]) for row in actual)


@pytest.mark.parametrize("busy_keys", [3, 10_000])
def test_drops_all_documents_of_low_quality_host_unless_sample_is_small(
    spark, dice, set_limit, busy_keys
):
    set_limit(skew.MAX_HOT_KEYS, busy_keys)
    counts_by_host = {f"site{i}.example": (19 - i % 2, 1 + i % 2) for i in range(30)}
    counts_by_host |= {
        "https://WWW.Spam.example:80/a": (3, 20),
        "spam.example": (2, 20),
        "unlucky.example": (1, 2),
    }
    counts_by_host |= {None: (1, 30), "": (1, 30)}
    rows = [
        (generate_random_text(dice, 30) + " $$$" * 9 * (i >= n_good), host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for i in range(n_good + n_bad)
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id LONG, text STRING, url STRING",
    )
    retained_counts = {
        host: len(host_rows)
        for host, host_rows in group_by_key(
            host_rules.drop_rejected(docs_df, "url"), "url"
        ).items()
    }
    assert retained_counts == {
        host: n_good
        for host, (n_good, _) in counts_by_host.items()
        if "spam" not in str(host).lower()
    }


def test_recovers_beta_prior_from_simulated_failure_rates(spark, dice):
    doc_counts = [dice.randint(1, 200) for _ in range(3000)]
    rows = [
        (f"d{i}", 0, n_docs, dice.binomialvariate(n_docs, dice.betavariate(4, 16)))
        for i, n_docs in enumerate(doc_counts)
    ]
    rows += [("only", 1, 4, 3), ("one", 2, 1, 0), ("other", 2, 1, 0)]
    failures_df = spark.createDataFrame(
        rows, "domain STRING, rule INT, n_docs LONG, n_failed LONG"
    )
    rates = index_by_key(host_rules.smooth_failure_rates(failures_df), "domain")
    assert (rates["d0"]["prior_rate"], rates["d0"]["prior_docs"]) == pytest.approx(
        (0.2, 20), rel=0.1
    )
    assert [rates[domain]["rate"] for domain in ("only", "one")] == [0.75, 0]


def test_drop_rejected_preserves_columns_and_row_values(odd_docs, odd_rows):
    filtered_df = host_rules.drop_rejected(odd_docs, rules={"short": "n_words < 16"})
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        row for row in odd_rows if len(brute_force.split_words(row["text"])) >= 16
    )


@pytest.mark.parametrize("max_rate", [0.3, 0.6])
def test_host_evaluation_matches_brute_force(spark, dice, max_rate):
    rules = {"short": "n_words < 10", "symbols": "n_symbols > 0"}
    failures = {}
    for i in range(60):
        failure_probs = {"short": dice.betavariate(1, 3), "symbols": 0.1}
        doc_indices = range(dice.randint(1, 40))
        failures[f"site{i}.example"] = [
            {rule for rule in rules if dice.random() < failure_probs[rule]}
            for _ in doc_indices
        ]
    samples = [
        (
            "word " * (5 if "short" in failed_rules else 20)
            + "$" * ("symbols" in failed_rules),
            host,
            not failed_rules,
        )
        for host, host_failures in failures.items()
        for failed_rules in host_failures
    ]
    rows = [(doc_id, text, host) for doc_id, (text, host, _) in enumerate(samples)]
    docs_df = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    actual = host_rules.evaluate_documents(
        docs_df, rules=rules, max_failure_rate=max_rate
    )
    actual = index_by_key(
        actual.selectExpr("doc.doc_id", "host_failure_rate", "host_rejected", "kept"),
        "doc_id",
    )

    expected = brute_force.evaluate_hosts(failures, list(rules), max_rate)
    assert 0 < sum(rejected for _, rejected in expected.values()) < 30
    for doc_id, (_, host, is_clean) in enumerate(samples):
        rate, rejected = expected[host]
        assert actual[doc_id]["host_failure_rate"] == pytest.approx(rate, abs=1e-6)
        assert (actual[doc_id]["host_rejected"], actual[doc_id]["kept"]) == (
            rejected,
            is_clean and not rejected,
        )
