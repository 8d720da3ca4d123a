"""Redact PII from documents, along with the terms that could be used to re-identify it.

Each distinct identifier is a protected entity ``c`` with information content ``IC(c) = -log p(c)``. A term ``t``
discloses the fraction ``PMI(c, t) / IC(c)`` of it (Sánchez and Batet, "C-sanitized", 2016), where probabilities are
relative document frequencies. In a document that mentions the entity, a term above the threshold is generalised to a
broader term, or removed if the broader term is also above the threshold. Documents without identifiers are left
unchanged. Only built-in Spark functions are used.

A term co-occurs with every entity in its document. Pairs are pruned only where this cannot change the result: entities
with the same document set are evaluated as one group, terms that are too common or very rare need no pairs, and
documents with many entities, such as directories, are only checked against candidate pairs from other documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.documents import join_results, document_key, unique_column_name
from hopline.llm.expressions import concat_range, let, find_matches
from hopline.llm.identifiers import PII_PATTERNS, PiiPattern
from hopline.llm.skew import skew_aware_left_join
from hopline.plans import ordered
from hopline.plans.scratch import materialize_and_clean_up, materialize, measure
from hopline.plans.unions import union
from hopline.settings import ConfigLimit

# Approximate number of a document's entities joined to its terms per task. Documents with more are split across tasks.
ENTITIES_PER_BLOCK = ConfigLimit("spark.hopline.llm.entitiesPerBlock", 32)

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"

# Characters per block when rewriting text. Blocks are needed because ``substring`` scans from the start on every call.
_BLOCK_SIZE = 128


@dataclass(frozen=True)
class RedactionPolicy:
    """Configures which identifiers are redacted and the disclosure thresholds for related terms."""

    identifiers: Sequence[PiiPattern] = PII_PATTERNS
    # A term is redacted if it discloses at least this fraction of an entity's information content.
    max_disclosure: float = 0.95
    # Minimum number of distinct texts in which a term and an entity must co-occur. With 1, a word found nowhere else in
    # the corpus, such as a surname or password, is disclosive. Higher values keep such words and need repeated evidence.
    min_texts: int = 1
    # Maps lower-case terms to broader terms. Numbers generalise to a range ("75013" to "75*"). Other terms have none.
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def broader(self, term: Column) -> Column:
        is_number = F.ascii(term).between(ord("0"), ord("9")) & term.rlike(
            r"\A[0-9]++\z"
        )
        masked_number = F.when(
            is_number,
            F.concat(F.left(term, F.shiftright(F.length(term), 1)), F.lit("*")),
        )
        if not self.taxonomy:
            return masked_number
        taxonomy_map = F.map_from_arrays(
            F.lit(list(self.taxonomy)), F.lit(list(self.taxonomy.values()))
        )
        return F.coalesce(F.try_element_at(taxonomy_map, term), masked_number)

    def broader_feature(self, term: Column) -> Column:
        """Hash the broader term. A term without one falls back to its own hash, so it is removed if disclosive."""
        return F.xxhash64(F.coalesce(self.broader(term), term))

    def features(self, text: Column) -> Column:
        """Return the distinct hashes of a text's terms and their broader terms."""

        def hash_term(term: Column) -> Column:
            return let(
                F.lower(term),
                lambda lowered: F.array(
                    F.xxhash64(lowered), self.broader_feature(lowered)
                ),
            )

        return F.array_distinct(
            F.flatten(
                F.transform(
                    F.array_distinct(find_matches(text, _TERM_PATTERN)), hash_term
                )
            )
        )


def _matches_with_preceding_text(text: Column, pattern: str) -> Column:
    """Return a struct per match with its ``value`` and ``before``, the text since the previous match."""

    def zip_with_gaps(gaps: Column) -> Column:
        def build_match_struct(value: Column, index: Column) -> Column:
            return F.struct(value.alias("value"), gaps[index].alias("before"))

        return F.transform(find_matches(text, pattern), build_match_struct)

    return let(F.split(text, pattern), zip_with_gaps)


def _with_match_offsets(found: DataFrame, *keys: str) -> DataFrame:
    """Add ``start`` and ``end`` offsets. Each ``keys`` group must hold all matches of one search, numbered by ``index``."""
    with_lengths = found.withColumn(
        "step", F.length("before") + F.length("value")
    ).drop("before")
    with_end = with_lengths.withColumn(
        "end", F.sum("step").over(Window.partitionBy(*keys).orderBy("index"))
    )
    return with_end.withColumn("start", F.col("end") - F.length("value"))


def _find_pii_candidates(
    texts: DataFrame, identifiers: Sequence[PiiPattern]
) -> DataFrame:
    """Return all matches of every PII pattern. The ``entity`` hash is set only for valid matches."""

    def match_identifier(rank: int, identifier: PiiPattern) -> Column:
        def build_candidate(match: Column, index: Column) -> Column:
            entity = F.xxhash64(
                F.lit(identifier.kind), identifier.canonical(match["value"])
            )
            return F.struct(
                F.lit(rank).alias("rank"),
                F.lit(identifier.kind).alias("kind"),
                index.alias("index"),
                F.when(identifier.is_valid(match["value"]), entity).alias("entity"),
                *(match[name].alias(name) for name in ("value", "before")),
            )

        return F.transform(
            _matches_with_preceding_text(
                _prefilter_text(identifier), identifier.pattern
            ),
            build_candidate,
        )

    return texts.select(
        "doc",
        F.inline(
            F.concat(*(match_identifier(*ranked) for ranked in enumerate(identifiers)))
        ),
    )


def _prefilter_text(identifier: PiiPattern) -> Column:
    return F.when(F.col("text").contains(identifier.marker), F.col("text")).otherwise(
        ""
    )


def _group_entities(mentions: DataFrame) -> DataFrame:
    """Group entities that occur in the same set of documents, returning ``(doc, group, n_entity, n_texts)``."""
    mentions = materialize(mentions.distinct())
    entities = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("doc")).alias("group"),
        F.count("*").alias("n_entity"),
        F.count_distinct("doc.text_hash").alias("n_texts"),
    )
    return (
        skew_aware_left_join(mentions, entities, "entity", "n_entity", spread_by="doc")
        .drop("entity")
        .distinct()
    )


def _deduplicate_documents(docs: DataFrame) -> tuple[DataFrame, float]:
    """Return the distinct documents with their ``text``, and their count. Only duplicate rows have their text shuffled."""
    keyed = docs.select(document_key(), "text")
    row_counts, metrics = measure(
        keyed.groupBy("doc").count(), n_docs=F.count("*"), most=F.max("count")
    )
    if (metrics["most"] or 0) > 1:
        unique_rows, duplicate_rows = (
            keyed.join(row_counts.where("count > 1"), "doc", how)
            for how in ("left_anti", "left_semi")
        )
        keyed = union(unique_rows, duplicate_rows.distinct())
    return keyed, float(metrics["n_docs"])


def meetings_of(shared: DataFrame, groups: DataFrame, least_share: float) -> DataFrame:
    """Return ``(doc, feature, n_feature, group, n_entity)`` for every co-occurrence of each candidate pair.

    A feature and an entity group must co-occur at least twice, and in at least ``least_share`` of the feature's
    documents. Excluding fewer documents than that cannot hide such a pair, so that many of the documents with the most
    entities are deferred: they generate no pairs and only verify candidates from the others (prefix filtering).
    """
    multi_block = shared.where("n_blocks > 1")
    ranked = ordered.scan(
        multi_block, ["feature"], [F.desc("n_blocks"), "doc"], rank=ordered.row_number()
    )
    ranked, metrics = measure(
        ranked.withColumn(
            "waits",
            F.col("rank") < F.greatest(F.col("n_feature") * least_share, F.lit(2)),
        ),
        n_waiting=F.count_if("waits"),
    )
    prefix_rows = union(
        shared.where("n_blocks = 1"), ranked.where("NOT waits").select(shared.columns)
    )
    blocks = prefix_rows.selectExpr(
        "doc", "feature", "n_feature", "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    cooccurrences = blocks.join(groups, ["doc", "block"]).drop("block")
    if not metrics["n_waiting"]:
        return cooccurrences
    cooccurrences = materialize(cooccurrences)
    deferred_rows = ranked.where("waits").select("doc", "feature", "n_feature")
    candidates = deferred_rows.join(
        cooccurrences.select("feature", "group").distinct(), "feature"
    )
    return union(
        cooccurrences,
        candidates.join(groups, ["doc", "group"]).select(cooccurrences.columns),
    )


def find_disclosive_features(
    docs: DataFrame, texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``(doc, feature)`` rows where the feature reaches the disclosure threshold for any entity in the document.

    ``mentions`` holds the ``(doc, entity)`` pairs found in ``docs``, and ``texts`` the ``(doc, text)`` of those documents.
    """
    docs, n_docs = _deduplicate_documents(docs)

    def is_disclosive(
        joint_count_expr: str, entity_count_column: str = "n_entity"
    ) -> Column:
        joint_count = F.expr(joint_count_expr)
        inverse_frequency = n_docs / F.col(entity_count_column)
        disclosure = F.try_divide(
            F.log(
                joint_count * inverse_frequency / F.greatest("n_feature", joint_count)
            ),
            F.log(inverse_frequency),
        )
        return F.round(disclosure, 9) >= policy.max_disclosure

    count_aggs = (F.count("*"), F.count_distinct("doc.text_hash"))
    has_min_support = F.col("n_texts") >= policy.min_texts
    # An entity that appears in every document has zero information content, so there is nothing to disclose.
    groups = materialize(
        _group_entities(mentions)
        .where(has_min_support & (F.col("n_entity") < n_docs))
        .drop("n_texts")
    )
    n_blocks = F.ceil(F.count("*") / ENTITIES_PER_BLOCK.of(docs.sparkSession))
    frequency_bounds = F.max("n_entity").alias("n_entity"), F.min("n_entity").alias(
        "n_rarest"
    )
    doc_stats = groups.groupBy("doc").agg(*frequency_bounds, n_blocks.alias("n_blocks"))

    # Prune features that are too common to disclose an entity even if they occurred in all its documents, as most are.
    # This upper bound is highest for a document's most frequent entity, so only that entity needs to be checked.
    feature = F.explode(policy.features(F.col("text"))).alias("feature")
    vocabulary = (
        docs.select(feature).groupBy("feature").count().toDF("feature", "n_feature")
    )
    features = texts.join(doc_stats, "doc").select(*doc_stats.columns, feature)
    features = skew_aware_left_join(
        features, vocabulary, "feature", "n_feature", spread_by="doc"
    )
    candidates = materialize(features.where(is_disclosive("n_entity")))

    # A single co-occurrence discloses most about a document's rarest entity. If that suffices, no pair counts are needed.
    rare_disclosive = candidates.withColumn("n_texts", F.lit(1)).where(
        has_min_support & is_disclosive("1", "n_rarest")
    )

    blocks = groups.join(doc_stats.select("doc", "n_blocks"), "doc").withColumn(
        "block", F.pmod("group", "n_blocks")
    )
    # Lower bound: the share required for a single-document entity, minus a rounding margin. Other entities require more.
    min_share = max(n_docs, 1) ** (min(policy.max_disclosure, 1) - 1 - 1e-6)
    cooccurrences = meetings_of(
        candidates.where("n_feature > 1"), blocks.drop("n_blocks"), min_share
    )
    pair_columns = ["pair", "n_entity", "n_feature"]
    cooccurrences = materialize(
        cooccurrences.withColumn("pair", F.xxhash64("group", "feature")).select(
            "doc", "feature", *pair_columns
        )
    )

    pair_counts = (
        cooccurrences.groupBy(pair_columns)
        .agg(*count_aggs)
        .toDF(*pair_columns, "n_both", "n_texts")
    )
    flagged_pairs = pair_counts.select(
        "pair", "n_both", (has_min_support & is_disclosive("n_both")).alias("reveals")
    )
    disclosive = skew_aware_left_join(
        cooccurrences, flagged_pairs, "pair", "n_both", spread_by="doc"
    ).where("reveals")
    return materialize(
        union(
            rare_disclosive.select("doc", "feature"),
            disclosive.select("doc", "feature").distinct(),
        )
    )


def _find_term_spans(
    texts: DataFrame, disclosive_features: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the span and replacement for every occurrence of a disclosive term."""
    matches = texts.join(disclosive_features.select("doc").distinct(), "doc")
    matches = matches.select(
        "doc",
        F.posexplode(_matches_with_preceding_text(F.col("text"), _TERM_PATTERN)).alias(
            "index", "match"
        ),
    )
    term = F.lower("value")
    is_removed = F.col("is_removed")
    return (
        _with_match_offsets(matches.select("doc", "index", "match.*"), "doc")
        .withColumn("feature", F.xxhash64(term))
        .join(disclosive_features, ["doc", "feature"])
        .withColumn("feature", policy.broader_feature(term))
        .join(
            disclosive_features.withColumn("is_removed", F.lit(True)),
            ["doc", "feature"],
            "left",
        )
        .withColumn("rank", F.lit(len(policy.identifiers)))
        .withColumn("kind", F.when(is_removed, "removed").otherwise("generalised"))
        .withColumn(
            "replacement", F.when(is_removed, "").otherwise(policy.broader(term))
        )
    )


def find_pii_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add a ``spans`` column to ``docs``, with structs of ``start``, ``end``, ``kind`` and ``replacement``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by identifier order in the policy.
    ``kind`` is an identifier kind, "generalised" or "removed". Identifiers of different kinds can overlap;
    ``covered`` is the maximum end offset of the preceding spans. Null and empty texts have no spans. Duplicate rows
    count as one document in all statistics, and each gets the same spans as it would without duplicates.
    """
    spans = materialize_and_clean_up(docs.sparkSession, lambda: _spans(docs, policy))
    return join_results(docs, spans).withColumn("spans", F.coalesce("spans", F.array()))


def _spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    has_identifier = F.lit(False)
    for identifier in policy.identifiers:
        has_identifier |= F.exists(
            find_matches(_prefilter_text(identifier), identifier.pattern),
            identifier.is_valid,
        )
    texts = materialize(
        docs.where(has_identifier).select(document_key(), "text").distinct()
    )
    candidates = _find_pii_candidates(texts, policy.identifiers)

    span_columns = ["start", "rank", "end", "kind", "replacement"]
    pii_spans = _with_match_offsets(candidates, "doc", "rank").where(
        "entity IS NOT NULL"
    )
    pii_spans = pii_spans.withColumn(
        "replacement", F.expr("concat('[', upper(kind), ']')")
    )
    mentions = candidates.where("entity IS NOT NULL").select("doc", "entity")
    term_spans = _find_term_spans(
        texts, find_disclosive_features(docs, texts, mentions, policy), policy
    )
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union(
            pii_spans.select("doc", *span_columns),
            term_spans.select("doc", *span_columns),
        )
        .withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .where(f"rank < {len(policy.identifiers)} OR end > covered")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct(*span_columns, "covered"))).alias(
                "spans"
            )
        )
        .withColumn("spans", F.transform("spans", lambda span: span.dropFields("rank")))
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Apply the replacements from ``find_pii_spans`` to ``text``. Spans nested inside another span are skipped."""

    def rewrite_text(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            enclosing_text = concat_range(
                blocks, F.floor(start / _BLOCK_SIZE), F.ceil(end / _BLOCK_SIZE)
            )
            return enclosing_text.substr(start % _BLOCK_SIZE + 1, end - start)

        def render_segment(span: Column) -> Column:
            replacement = F.when(span["end"] > span["covered"], span["replacement"])
            return F.concat_ws(
                "", slice_text(span["covered"], span["start"]), replacement
            )

        return F.concat_ws(
            "",
            F.transform(spans, render_segment),
            slice_text(F.array_max(spans["end"]), F.length(text)),
        )

    return F.when(
        F.size(spans) > 0,
        let(find_matches(text, f"(?s).{{1,{_BLOCK_SIZE}}}+"), rewrite_text),
    ).otherwise(text)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``docs`` with ``text`` redacted and no columns added. Null texts remain null."""
    spans_column = unique_column_name(docs, "_spans")
    docs_with_spans = join_results(
        docs,
        materialize_and_clean_up(docs.sparkSession, lambda: _spans(docs, policy)).toDF(
            "doc", spans_column
        ),
    )
    return docs_with_spans.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_column))
    ).drop(spans_column)
