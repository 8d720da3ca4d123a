"""A linear quality classifier over hashed features, trained on the posterior labels from ``weak_labels``.

Features are word unigrams and word-shape bigrams, which generalise to unseen words. The model is a logistic regression
trained by iterative parameter mixing (McDonald, Hall and Mann, 2010): each task runs gradient descent on its own
partition of the examples, and the weights are averaged after each pass. Scoring requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.expressions import WORD_PATTERN
from hopline.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
)
from hopline.llm.word_arrays import WordArray, iter_chunk_slices, combine_hashes
from hopline.plans.balance import repartition_and_group
from hopline.plans.ordered import top_k_per_group
from hopline.plans.scratch import materialize, scratch_scope

_FEATURE_BITS = 18
_FEATURE_SCHEMA = "indices ARRAY<INT>, strengths ARRAY<FLOAT>"

# Maps each byte to its character class for word-shape features. Punctuation maps to itself.
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"u" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class TrainingConfig:
    # Maximum number of training documents for the scorer, sampled uniformly by hash. The label model uses all documents.
    max_examples: int = 20_000
    n_parts: int = 16
    n_passes: int = 2
    steps_per_pass: int = 60


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format, as ``(rows, indices, values)``.

    Values are square roots of relative frequencies, so rows have unit L2 norm.
    """
    words = WordArray(texts)
    hashes = words.whole_hashes()
    byte_positions = (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    )
    first, middle, last = (
        _BYTE_SHAPES[words.data[position]] for position in byte_positions
    )
    shapes = first << np.uint64(16) | middle << np.uint64(8) | last
    bigram_hashes = combine_hashes(
        shapes[:-1] << np.uint64(24) | shapes[1:],
        (hashes[:-1] == hashes[1:]).astype(np.uint64),
    )
    in_same_text = words.owners[:-1] == words.owners[1:]
    rows = np.concatenate([words.owners, words.owners[1:][in_same_text]])
    indices = np.concatenate([hashes, bigram_hashes[in_same_text]]) >> np.uint64(
        64 - _FEATURE_BITS
    )
    flat_indices, counts = np.unique(
        rows << _FEATURE_BITS | indices.view(np.int64), return_counts=True
    )
    totals = np.bincount(rows)
    rows = flat_indices >> _FEATURE_BITS
    return (
        rows,
        flat_indices & ((1 << _FEATURE_BITS) - 1),
        np.sqrt(counts / totals[rows]),
    )


def _predict_probabilities(
    weights: np.ndarray, features: tuple[np.ndarray, ...], n_rows: int
) -> np.ndarray:
    """Apply the logistic regression model to each row. The last weight is the intercept."""
    rows, indices, values = features
    return 0.5 + 0.5 * np.tanh(
        (np.bincount(rows, weights[indices] * values, n_rows) + weights[-1]) / 2
    )


def _run_gradient_descent(
    weights: np.ndarray,
    features: tuple[np.ndarray, ...],
    targets: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Run gradient descent with momentum. Unit-norm rows bound the curvature, so one learning rate suits any data."""
    rows, indices, values = features
    velocity = np.zeros_like(weights)
    for _ in range(n_steps):
        errors = (
            _predict_probabilities(weights, features, len(targets)) - targets
        ) / len(targets)
        gradient = np.bincount(indices, errors[rows] * values, len(weights))
        gradient[-1] = errors.sum()
        velocity = 0.9 * velocity - 4 * gradient
        weights = weights + velocity
    return weights


def _sample_training_examples(
    docs: DataFrame,
    labelling_functions: Mapping[str, LabellingFunction],
    n_docs: int,
    training: TrainingConfig,
) -> DataFrame:
    @F.arrow_udf(_FEATURE_SCHEMA)
    def extract_features(texts: pa.Array) -> pa.Array:
        batches = []
        for chunk in iter_chunk_slices(texts):
            rows, indices, values = extract_hashed_features(texts[chunk])
            offsets = np.searchsorted(rows, np.arange(chunk.stop - chunk.start + 1))
            columns = (indices.astype(np.int32), values.astype(np.float32))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in columns
            ]
            batches.append(
                pa.StructArray.from_arrays(list_arrays, ["indices", "strengths"])
            )
        return pa.concat_arrays(batches)

    sampled = (
        docs.select("text", F.xxhash64("doc_id", "text").alias("draw"))
        .where(
            (F.pmod("draw", max(n_docs, 1)) < training.max_examples)
            & F.col("text").rlike(WORD_PATTERN)
        )
        .withColumn("part", F.pmod(F.xxhash64("draw"), training.n_parts))
        .select(
            "part",
            "draw",
            apply_labelling_functions(F.col("text"), labelling_functions).alias(
                "votes"
            ),
            extract_features("text").alias("features"),
        )
    )
    max_per_partition = max(1, training.max_examples // training.n_parts)
    return top_k_per_group(
        sampled, ["part"], ["draw"], max_per_partition, "rank"
    ).select("part", "rank", "votes", "features.*")


@dataclass(frozen=True)
class QualityScorer:
    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labelling_functions: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityScorer":
        """Train on unlabelled ``docs``, skipping texts without words. If none remain, the model always predicts 0.5."""
        label_model = fit_label_model(docs, labelling_functions)
        weights = np.zeros((1 << _FEATURE_BITS) + 1)

        def train_partition(partition: pa.Table) -> pa.Table:
            partition = partition.sort_by("rank")
            votes, *columns = (
                pc.list_flatten(partition[name]).to_numpy()
                for name in ("votes", "indices", "strengths")
            )
            features = (
                pc.list_parent_indices(
                    partition["indices"].combine_chunks()
                ).to_numpy(),
                *columns,
            )
            targets = label_model.posterior(votes.reshape(len(partition), -1))
            updated_weights = _run_gradient_descent(
                weights, features, targets, training.steps_per_pass
            )
            return pa.table(
                {
                    "part": partition["part"][:1],
                    "n": [len(partition)],
                    "weights": [updated_weights.astype("<f4").tobytes()],
                }
            )

        with scratch_scope(docs.sparkSession):
            partitions = repartition_and_group(
                materialize(
                    _sample_training_examples(
                        docs, labelling_functions, label_model.n_docs, training
                    )
                ),
                "part",
            )
            for _ in range(training.n_passes):
                if results := sorted(
                    partitions.applyInArrow(
                        train_partition, "part BIGINT, n BIGINT, weights BINARY"
                    ).collect()
                ):
                    partition_weights = [
                        np.frombuffer(row.weights, "<f4") for row in results
                    ]
                    weights = np.average(
                        partition_weights, axis=0, weights=[row.n for row in results]
                    )
        return cls(label_model, weights)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        weights = self.weights

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                scores[chunk] = _predict_probabilities(
                    weights,
                    extract_hashed_features(texts[chunk]),
                    chunk.stop - chunk.start,
                )
            return pa.array(scores)

        return F.when(
            text.rlike(WORD_PATTERN), F.round(predict_probability(text), 6)
        ).otherwise(0.0)


def classify_quality(
    docs: DataFrame,
    labelling_functions: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    training: TrainingConfig = TrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Train a scorer on ``docs`` and add the ``quality_score`` and ``kept`` columns.

    Identical texts get the same score. Rows are not deduplicated for training. Null texts and texts without words
    score 0.
    """
    score = QualityScorer.train(docs, labelling_functions, training).score(
        F.col("text")
    )
    return docs.withColumn("quality_score", score).withColumn(
        "kept", F.col("quality_score") >= min_score
    )
