import math
import os
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hopline.llm import quality_scorer, weak_labels
from hopline.llm.quality_scorer import QualityScorer, TrainingConfig
from hopline.llm.word_arrays import WordArray
from tests.llm import brute_force
from tests.support.compare import (
    group_by_key,
    index_by_key,
    collect_rows,
    collect_sorted_tuples,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55, 0.5])
    true_labels = rng.random((50_000, 1)) < 0.8
    votes = np.where(
        rng.random((50_000, 6)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = weak_labels.ABSTAIN
    model = weak_labels.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == weak_labels.GOOD).sum(axis=1) >= (
        votes == weak_labels.BAD
    ).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels[:, 0]).mean() > (
        majority_vote == true_labels[:, 0]
    ).mean() + 0.05


def test_scorer_matches_labels_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = index_by_key(
        pq.read_table(f"{data_dir}/labels.parquet").to_pylist(), "doc_id"
    )
    is_held_out = docs.doc_id.isin(list(labels))
    scorer = QualityScorer.train(
        docs.where(~is_held_out), training=TrainingConfig(max_examples=500, n_parts=2)
    )
    scored = collect_sorted_tuples(
        docs.where(is_held_out).select("doc_id", scorer.score(docs.text))
    )
    for quality in (0, 1):
        assert (
            mean(
                (score >= 0.5) == quality
                for doc_id, score in scored
                if labels[doc_id]["quality"] == quality
            )
            > 0.95
        )


def test_every_row_gets_a_score(odd_docs, odd_rows):
    scored = collect_rows(
        quality_scorer.classify_quality(odd_docs, training=TrainingConfig(n_parts=2))
    )
    assert collect_sorted_tuples(scored, *odd_docs.columns) == collect_sorted_tuples(
        odd_rows
    )
    for text, rows in group_by_key(scored, "text").items():
        ((score, is_kept),) = set(collect_sorted_tuples(rows, "quality_score", "kept"))
        assert is_kept == (score >= 0.5) and 0 <= score <= (
            1 if brute_force.split_words(text) else 0
        )


def test_features_do_not_depend_on_other_texts_in_batch():
    row_indices, *batch_features = quality_scorer.extract_hashed_features(
        pa.array(["before", None, "One two two é", "", "after all"])
    )
    _, *single_features = quality_scorer.extract_hashed_features(
        pa.array([" One\ttwo two é\n"])
    )
    assert [array[row_indices == 2].tolist() for array in batch_features] == [
        array.tolist() for array in single_features
    ]
    assert np.square(single_features[1]).sum() == pytest.approx(1)


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * pos + "b" + "a" * (length - pos - 1)
        for length in range(1, 50)
        for pos in range(length)
    ]
    hashes = WordArray(pa.array([" ".join(words), "", words[-9]])).whole_hashes()
    assert len(set(hashes)) == len(words) and hashes[-1] == hashes[-10]


def test_label_model_matches_per_document_em(dice):
    def sample_vote(label: int, accuracy: float) -> int:
        return (
            weak_labels.ABSTAIN
            if dice.random() < 0.2
            else label if dice.random() < accuracy else 1 - label
        )

    rows = [
        [sample_vote(label, accuracy) for accuracy in (0.9, 0.8, 0.7, 0.85)]
        for label in dice.choices((0, 1, 1), k=150)
    ]
    posteriors = [
        (row.count(1) + 0.5) / (row.count(0) + row.count(1) + 1) for row in rows
    ]
    prior = np.broadcast_to(weak_labels._PRIOR_VOTES, (2, 3)).tolist()
    for _ in range(300):
        joint = []
        for label, weights in enumerate(
            ([1 - prob for prob in posteriors], posteriors)
        ):
            vote_counts = [list(prior[label]) for _ in rows[0]]
            for row, weight in zip(rows, weights):
                for counts, vote in zip(vote_counts, row):
                    counts[vote] += weight
            likelihoods = (
                math.prod(
                    counts[vote] / sum(counts) for counts, vote in zip(vote_counts, row)
                )
                for row in rows
            )
            joint.append(
                [(sum(weights) + 1) * likelihood for likelihood in likelihoods]
            )
        posteriors = [
            joint_good / (joint_bad + joint_good)
            for joint_bad, joint_good in zip(*joint)
        ]
    model = weak_labels.LabelModel.fit(*np.unique(rows, axis=0, return_counts=True))
    assert model.posterior(np.array(rows)) == pytest.approx(posteriors, abs=1e-5)
