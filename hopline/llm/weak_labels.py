"""Weak supervision: heuristic labelling functions (LFs) vote, and their accuracies are estimated from their agreement.

Expectation-maximisation (EM) fits each LF's vote distribution on good and bad documents (Dawid and Skene, 1979).
Documents with the same votes are interchangeable, so EM runs on the corpus-wide count of each vote combination.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.expressions import (
    count_characters,
    count_duplicates,
    non_blank_lines,
    let,
    find_matches,
    split_words,
)

# Takes a text and its words, and returns true for good, false for bad, or null to abstain.
LabellingFunction = Callable[[Column, Column], Column]

BAD, GOOD, ABSTAIN = range(3)

# Bounds the data collected to the driver: n LFs produce up to 3 ** n vote combinations.
MAX_LABELLING_FUNCTIONS = 12

# Pseudocounts indexed by true class and vote. They encode the prior that each LF is better than chance.
_PRIOR_VOTES = np.array([[1.0, 0.5, 0.5], [0.1, 1.0, 0.5]])


def _ratio(count: Column, items: Column) -> Column:
    return F.try_divide(count, F.size(items))


def _to_vote(is_good: Column, is_bad: Column) -> Column:
    return F.when(is_bad, False).when(is_good, True)


def _lf_few_symbols(text: Column, words: Column) -> Column:
    return _ratio(count_characters(text, "#*$%&|<>!"), words) <= 0.1


def _lf_mostly_lower_case(text: Column, words: Column) -> Column:
    return _ratio(count_characters(text, r"\p{Lu}"), words) <= 1


def _lf_plain_words(text: Column, words: Column) -> Column:
    irregular_words = F.filter(
        words, lambda word: ~word.rlike(r"^\p{P}?[\p{L}\p{M}\p{N}'’-]++\p{P}?$")
    )
    return let(
        _ratio(F.size(irregular_words), words),
        lambda ratio: _to_vote(ratio < 0.1, ratio > 0.2),
    )


def _lf_terminal_punctuation(text: Column, words: Column) -> Column:
    def punctuated_line_ratio(lines: Column) -> Column:
        punctuated_lines = F.filter(
            lines,
            lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(2)).rlike(
                "[^.?!][.?!]"
            ),
        )
        return _ratio(F.size(punctuated_lines), lines)

    return let(
        let(non_blank_lines(text), punctuated_line_ratio),
        lambda ratio: _to_vote(ratio > 0.7, ratio < 0.3),
    )


def _lf_has_sentences(text: Column, words: Column) -> Column:
    n_sentence_boundaries = F.size(find_matches(text, r"[.?!](?<=\p{L}.)\s\p{Lu}"))
    return F.when(F.size(words) >= 50, _ratio(n_sentence_boundaries, words) > 0.02)


def _lf_lexical_diversity(text: Column, words: Column) -> Column:
    """Vote on Herdan's C, which is far less sensitive to text length than the type-token ratio."""
    return F.when(
        F.size(words) >= 20,
        F.log(F.size(words) - count_duplicates(words)) / F.log(F.size(words)) > 0.8,
    )


def _make_repetition_lf(distance: int) -> LabellingFunction:
    def lf(text: Column, words: Column) -> Column:
        repeated_words = F.filter(
            words, lambda word, index: word == F.get(words, index - distance)
        )
        return F.when(F.size(words) >= 20, _ratio(F.size(repeated_words), words) <= 0.2)

    return lf


LABELLING_FUNCTIONS: Mapping[str, LabellingFunction] = {
    "few_symbols": _lf_few_symbols,
    "mostly_lower_case": _lf_mostly_lower_case,
    "plain_words": _lf_plain_words,
    "lines_end_sentences": _lf_terminal_punctuation,
    "has_sentences": _lf_has_sentences,
    "varied_words": _lf_lexical_diversity,
    "no_stutter": _make_repetition_lf(1),
    "no_separators": _make_repetition_lf(2),
}


def apply_labelling_functions(
    text: Column, lfs: Mapping[str, LabellingFunction]
) -> Column:
    """Return an array of each LF's vote: ``BAD``, ``GOOD`` or ``ABSTAIN``. All LFs abstain on a text without words."""

    def compute_votes(words: Column) -> Column:
        votes = (F.when(F.size(words) > 0, lf(text, words)) for lf in lfs.values())
        return F.array(
            *(F.coalesce(vote.cast("int"), F.lit(ABSTAIN)) for vote in votes)
        )

    return let(split_words(text), compute_votes)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model fitted to ``n_docs`` documents.

    ``class_shares[true_class]`` holds the class priors, and ``vote_rates[lf, true_class, vote]`` the conditional vote
    probabilities.
    """

    class_shares: np.ndarray
    vote_rates: np.ndarray
    n_docs: int

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
    ) -> "LabelModel":
        """Run EM on distinct rows of ``votes`` weighted by ``counts``, starting from each row's good-vote fraction."""
        one_hot_votes = np.eye(3)[votes]
        p_good = ((votes == GOOD).sum(axis=1) + 0.5) / (
            (votes != ABSTAIN).sum(axis=1) + 1
        )
        for _ in range(max_steps):
            weights = counts[:, None] * np.column_stack([1 - p_good, p_good])
            vote_counts = (
                np.einsum("rt,rlv->ltv", weights, one_hot_votes) + _PRIOR_VOTES
            )
            class_priors = (weights.sum(axis=0) + 1) / (counts.sum() + 2)
            model = cls(
                class_priors,
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
                int(counts.sum()),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-8):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of ``votes``."""
        log_likelihood_ratios = np.log(
            self.vote_rates[:, GOOD] / self.vote_rates[:, BAD]
        )
        log_odds = log_likelihood_ratios[
            np.arange(len(log_likelihood_ratios)), votes
        ].sum(axis=1)
        return 1 / (
            1 + np.exp(-log_odds) * self.class_shares[BAD] / self.class_shares[GOOD]
        )

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated accuracy, excluding abstentions."""
        joint = self.vote_rates[:, :, :ABSTAIN] * self.class_shares[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))


def fit_label_model(
    docs: DataFrame, lfs: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS
) -> LabelModel:
    """Fit a label model to the votes on ``docs``, excluding rows on which every LF abstains."""
    if not 1 <= len(lfs) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"Give 1 to {MAX_LABELLING_FUNCTIONS} labellers, not {len(lfs)}."
        )
    combinations = (
        docs.groupBy(apply_labelling_functions(F.col("text"), lfs)).count().collect()
    )
    frequency_table = np.array(
        sorted(
            [*votes, count] for votes, count in combinations if set(votes) != {ABSTAIN}
        ),
        np.int64,
    )
    frequency_table = frequency_table.reshape(-1, len(lfs) + 1)
    return LabelModel.fit(frequency_table[:, :-1], frequency_table[:, -1])
