"""Quality rules that judge a document by its own text and by the record of its host.

Rule failures are counted per domain. A small domain's rate says little, so it is shrunk towards the rate of the
corpus by a beta prior fitted to all domains (Kleinman, "Proportions with extraneous variance", 1973). A domain
that still fails too often is rejected with all its documents. Only built-in functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.documents import join_results, document_key
from hopline.llm.expressions import (
    count_characters,
    count_duplicates,
    non_blank_lines,
    extract_host,
    count_repeated_ngram_words,
    split_words,
)
from hopline.llm.skew import skew_aware_left_join
from hopline.plans.scratch import materialize

# When a document fails each rule, as SQL over the columns of ``measure_texts``.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
}

_PHRASE_NGRAM_SIZE = 5

# The fitted prior counts as at least and at most so many documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def extract_domain(host: str) -> Column:
    """The domain in a column of URLs or host names: the host without a leading ``www.`` or ``m.``."""
    return F.regexp_replace(extract_host(F.col(host)), r"^(?:www\d*|m)\.(?=.+\.)", "")


def compute_text_metrics(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc``, ``domain`` and the counts that rules are written in, for every row."""
    text, words = F.col("text"), F.col("words")
    split = docs.select(
        document_key(),
        extract_domain(host).alias("domain"),
        text,
        split_words(text).alias("words"),
        non_blank_lines(text).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_characters(text, "#*$%&|<>"),
        "n_capitals": count_characters(text, r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": count_duplicates(F.col("lines")),
        "n_repeat_words": count_repeated_ngram_words(words, _PHRASE_NGRAM_SIZE),
    }
    return split.select(
        "doc",
        "domain",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def smooth_failure_rates(failures: DataFrame) -> DataFrame:
    """Give rows of ``(domain, rule, n_docs, n_failed)`` the ``prior_rate``, and their posterior ``rate`` and ``error``.

    Each rule gets its own prior, by the method of moments. Where domains differ no more than chance explains,
    the prior is as strong as it may be.
    """
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    total, freedom = F.sum(n), F.count("*") - 1
    mean = F.sum(failed) / total
    variance = mean * (1 - mean)
    excess_spread = (
        F.sum(failed * failed / n) - total * mean * mean - variance * freedom
    )
    correlation = F.try_divide(
        excess_spread, variance * (total - F.sum(n * n) / total - freedom)
    )
    weakest, strongest = map(F.lit, _PRIOR_STRENGTH_BOUNDS)
    strength = F.greatest(
        weakest, F.least(strongest, F.when(correlation > 0, 1 / correlation - 1))
    )
    one_per_rule = failures.groupBy("rule").agg(
        mean.alias("prior_rate"), strength.alias("prior_docs")
    )
    return (
        failures.join(F.broadcast(one_per_rule), "rule")
        .withColumn(
            "rate",
            F.expr("(n_failed + prior_rate * prior_docs) / (n_docs + prior_docs)"),
        )
        .withColumn(
            "error",
            F.expr("sqrt(greatest(rate * (1 - rate), 0) / (n_docs + prior_docs + 1))"),
        )
    )


def evaluate_domains(
    checked: DataFrame, rule_names: list[str], max_failure_rate: float
) -> DataFrame:
    """One verdict per ``domain`` of documents with their ``failed_rules``.

    A domain is rejected if its shrunk rate for one rule, or for any rule at all, is above ``max_failure_rate``
    and also more than two standard errors above the rate of the corpus.
    """
    outcomes = [
        F.size("failed_rules") > 0,
        *(F.array_contains("failed_rules", name) for name in rule_names),
    ]
    failures = (
        checked.where("domain IS NOT NULL")
        .groupBy("domain")
        .agg(
            F.count("*").alias("n_docs"),
            F.array(*map(F.count_if, outcomes)).alias("counts"),
        )
        .selectExpr("domain", "n_docs", "posexplode(counts) AS (rule, n_failed)")
    )
    too_bad = (F.col("rate") > max_failure_rate) & F.expr(
        "rate - 2 * error > prior_rate"
    )
    return (
        smooth_failure_rates(failures)
        .groupBy("domain")
        .agg(
            F.max("n_docs").alias("host_docs"),
            F.round(F.min_by("rate", "rule"), 6).alias("host_failure_rate"),
            F.bool_or(too_bad).alias("host_rejected"),
        )
    )


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """For every row: its ``measure_texts``, its ``failed_rules``, its domain's verdict, and whether it is ``kept``.

    A document is kept if it fails no rule and its domain is not rejected. A null or empty text is too short.
    A document with a null or empty ``host`` is judged by its text alone. Repeated rows each count for their domain.
    """
    failed = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )
    checked = materialize(
        compute_text_metrics(docs, host).withColumn("failed_rules", failed)
    )
    verdicts = evaluate_domains(checked, list(rules), max_failure_rate).withColumn(
        "domain_key", F.xxhash64("domain")
    )
    # Documents without a domain get keys of their own, so that they do not meet in one task.
    keyed = checked.withColumn(
        "domain_key", F.expr("if(domain IS NULL, xxhash64(doc), xxhash64(domain))")
    )
    return (
        skew_aware_left_join(
            keyed, verdicts.drop("domain"), "domain_key", "host_docs", spread_by="doc"
        )
        .drop("domain_key")
        .fillna({"host_rejected": False})
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )


def drop_rejected(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps."""
    rejected = (
        evaluate_documents(docs, host, **options)
        .where("NOT kept")
        .select(F.struct("doc", "domain").alias("row"))
    )
    return join_results(
        docs,
        rejected,
        "left_anti",
        F.struct(document_key(), extract_domain(host).alias("domain")),
    )
