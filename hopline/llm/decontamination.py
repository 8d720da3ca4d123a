"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are normalized to templates that replace such tokens with typed placeholders, and sliding windows over the
templates are joined by hash. Matching windows with the same offset between document and item form one candidate
alignment, which is then verified once against the whole item. It is accepted if it fills the item's slots
consistently: equal values stay equal, and distinct names stay distinct. Case, punctuation and whitespace are ignored.
Only built-in Spark functions are used.

A window is joined on its template only if it contains a word, so a sequence of numbers matches only items with exactly
those numbers. In scripts that are written without spaces, every character is a token.

The corpus is split into windows once, regardless of benchmark size, and only windows that may match are shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.documents import document_key, exclude_documents
from hopline.llm.expressions import let, find_matches
from hopline.plans.scratch import materialize, measure
from hopline.settings import ConfigLimit

# Maximum number of benchmark windows (32 bytes each) to broadcast. Above this limit, the corpus is prefiltered with a
# bitset of at most this many rows.
MAX_BROADCAST_WINDOWS = ConfigLimit("spark.hopline.llm.maxBroadcastWindows", 2_000_000)

# Thai and Lao, Burmese, Khmer, kana, and the Han ideographs.
_UNSPACED_SCRIPT_CHARS = r"\u0E01-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
_TOKEN_PATTERN = rf"(?:[A-Za-z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_CHARS}]])++|[0-9]++(?:[.,][0-9]++)*+|[\p{{Sc}}%°{_UNSPACED_SCRIPT_CHARS}]"

# Numbers that are commonly spelled out.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion: names with a regular plural, then all other forms.
_UNIT_NAMES = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint gallon
second minute hour day week month year cent dollar euro degree
""".split()
_UNIT_FORMS = """
mm cm m km inch inches foot feet ft mph mg g kg oz lb lbs ml sec min hr hrs $ € £ ¥ % percent °
""".split()
UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_FORMS]

# Words that often start a sentence, so capitalization does not imply that they are names.
SENTENCE_STARTERS = """
a after all also an and are as at before but by calculate can choose consider could describe determine did do does
each every explain find for from given has have he her his how i if in is it let my name no now of on our select she
should since so solve some suppose that the their then there these they this those to was we were what when where
which while who whom whose why with would write you your
""".split()

# A token's template ``symbol`` is either one of these placeholders or its ``value``, which is non-negative.
_NUMBER, _UNIT, _NAME = -1, -2, -3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting benchmark leaks."""

    # Window size in tokens, and the minimum length of a matching run. A shorter item forms a single window.
    window: int = 8
    # Items with fewer tokens have too little context for slots and are matched verbatim.
    min_template_tokens: int = 5
    # Items with fewer tokens are treated as common phrases and match only documents that contain nothing else.
    min_phrase_tokens: int = 3
    # Maximum fraction of an alignment's slots that may conflict, since numbers in an item can be equal by coincidence.
    max_conflict_share: float = 0.15
    # A document leaks an item if it matches at least this number, or this fraction, of the item's tokens.
    min_tokens: int = 13
    min_share: float = 0.8


def to_template_tokens(text: Column) -> Column:
    """Tokenize text into structs of the template ``symbol`` and ``value``, a hash of the lowercased token.

    Any mixed-case word is a candidate name. Candidates are only resolved for benchmark items.
    """

    def classify_token(token: Column, lowered: Column) -> Column:
        symbol = (
            F.when(
                F.ascii(token).between(ord("0"), ord("9")) | lowered.isin(NUMBER_WORDS),
                _NUMBER,
            )
            .when(lowered.isin(UNITS), _UNIT)
            .when((token != lowered) & (token != F.upper(token)), _NAME)
            .otherwise(_hash_token(lowered))
        )
        return F.struct(symbol.alias("symbol"), _hash_token(lowered).alias("value"))

    def classify_tokens(tokens: Column) -> Column:
        return F.zip_with(
            tokens, F.transform(tokens, lambda token: F.lower(token)), classify_token
        )

    return let(find_matches(text, _TOKEN_PATTERN), classify_tokens)


def _hash_token(lowered: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(lowered), 1)


def build_item_templates(
    benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(item_id, question_id, wording, template, tokens)`` for every item with at least one token.

    Items that differ only in their slot values form one question, whose ``question_id`` is their minimum ``item_id``.
    Use this table to look up all items exposed by a reported leak. ``wording`` is a hash of the tokens.

    A token's ``slot`` is the position where its value first occurs, or null if the token must match literally. A
    capitalized word must match literally if it is in ``SENTENCE_STARTERS``, occurs in lowercase at least as often in
    the benchmark, or belongs to an item with no plain words. An item with no words at all is matched by value only.
    """
    items_df = materialize(
        benchmark_df.select(
            "item_id", to_template_tokens(F.col("text")).alias("tokens")
        )
    )
    items_df = items_df.where("size(tokens) > 0").withColumn(
        "wording", F.xxhash64("tokens")
    )
    tokens_df = items_df.select("wording", F.inline("tokens"))
    is_sentence_starter = F.col("value").isin(
        [_hash_token(F.lit(word)) for word in SENTENCE_STARTERS]
    )
    case_stats_df = tokens_df.groupBy("value").agg(
        F.expr("2 * count_if(symbol >= 0) >= count(*) AS is_common")
    )
    non_names_df = tokens_df.where(F.col("symbol") == _NAME).join(
        case_stats_df.where(F.col("is_common") | is_sentence_starter), "value"
    )

    is_name = f"t.symbol = {_NAME} AND has_plain AND NOT array_contains(coalesce(no_names, array()), t.value)"
    is_slot = f"is_long AND ({is_name} OR t.symbol IN ({_NUMBER}, {_UNIT}) AND (has_plain OR has_capital))"
    slot_sql = f"IF({is_slot}, array_position(tokens.value, t.value), NULL)"
    templates_df = materialize(
        items_df.join(
            non_names_df.groupBy("wording").agg(
                F.collect_set("value").alias("no_names")
            ),
            "wording",
            "left",
        )
        .withColumn("has_plain", F.array_max("tokens.symbol") >= 0)
        .withColumn("has_capital", F.array_contains("tokens.symbol", _NAME))
        .withColumn("is_long", F.size("tokens") >= config.min_template_tokens)
        .withColumn(
            "tokens",
            F.expr(
                f"transform(tokens, t -> (t.symbol AS symbol, t.value AS value, {slot_sql} AS slot))"
            ),
        )
        .withColumn(
            "template",
            F.expr(
                "xxhash64(transform(tokens, t -> (t.symbol, coalesce(t.slot, t.value))))"
            ),
        )
        .select("item_id", "wording", "template", "tokens")
    )
    questions_df = templates_df.groupBy("template").agg(
        F.min("item_id").alias("question_id")
    )
    return templates_df.join(questions_df, "template").select(
        "item_id", "question_id", "wording", "template", "tokens"
    )


def _explode_window_keys(templates_df: DataFrame, sizes: list[int]) -> DataFrame:
    """Explode the ``tokens`` array into ``start``, ``size`` and ``key`` rows, with up to two join keys per window.

    The first key hashes the window's template, provided it contains a plain word. The second treats names as literal
    words or, if the window has no words at all, hashes its literal numbers and units.
    """
    other_cols = [column for column in templates_df.columns if column != "tokens"]
    shifted_tokens = [
        F.slice("tokens", index + 1, F.size("tokens")) for index in range(max(sizes))
    ]

    def build_keys(size: int) -> list[Column]:
        tokens = [F.col("window")[str(index)] for index in range(size)]
        symbols, values = (
            [token[field] for token in tokens] for field in ("symbol", "value")
        )
        symbols_with_names = [
            F.when(symbol == _NAME, value).otherwise(symbol)
            for symbol, value in zip(symbols, values)
        ]
        has_plain = reduce(or_, (s >= 0 for s in symbols))
        has_name = reduce(or_, (s == _NAME for s in symbols))
        strict_key = F.when(has_name, F.xxhash64(*symbols_with_names)).when(
            ~has_plain, F.xxhash64(*values)
        )
        is_complete = symbols[-1].isNotNull()
        return [
            F.lit(size),
            F.when(is_complete & has_plain, F.xxhash64(*symbols)),
            F.lit(size),
            F.when(is_complete, strict_key),
        ]

    return (
        templates_df.select(
            *other_cols,
            F.posexplode(F.arrays_zip(*shifted_tokens)).alias("start", "window"),
        )
        .select(
            *other_cols,
            "start",
            F.stack(
                F.lit(2 * len(sizes)),
                *(expr for size in sizes for expr in build_keys(size)),
            ),
        )
        .toDF(*other_cols, "start", "size", "key")
    )


def find_window_matches(
    docs_df: DataFrame, wordings_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``(doc, wording, n_tokens, shift)`` for each document window that also occurs in a benchmark question."""
    item_windows_df, metrics = measure(
        _explode_window_keys(
            wordings_df.withColumn("n_tokens", F.size("tokens")),
            list(range(1, config.window + 1)),
        )
        .where(f"size = least(n_tokens, {config.window}) AND key IS NOT NULL")
        .groupBy("key", "template", "n_tokens", F.col("start").alias("item_start"))
        .agg(F.expr("min((item_id, wording)).wording AS wording"))
        .drop("template"),
        n_windows=F.count("*"),
        sizes=F.collect_set(F.least("n_tokens", F.lit(config.window))),
    )
    templates_df = docs_df.select(
        document_key(), to_template_tokens(F.col("text")).alias("tokens")
    )
    doc_windows_df = _explode_window_keys(
        templates_df, sorted(metrics["sizes"]) or [config.window]
    )
    if metrics["n_windows"] <= (
        broadcast_limit := MAX_BROADCAST_WINDOWS.of(docs_df.sparkSession)
    ):
        item_windows_df = F.broadcast(item_windows_df)
    else:
        word_index = F.pmod(F.shiftright("key", 6), broadcast_limit)
        bit_mask = F.expr("shiftleft(1L, int(key & 63))")
        bitset_df = item_windows_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        prefiltered_df = doc_windows_df.withColumn("word", word_index).join(
            F.broadcast(bitset_df), "word"
        )
        doc_windows_df = prefiltered_df.where(bit_mask.bitwiseAND(F.col("bits")) != 0)
    return doc_windows_df.join(item_windows_df, "key").selectExpr(
        "doc", "wording", "n_tokens", "start - item_start AS shift"
    )


def _candidate_alignments(
    docs_df: DataFrame, wordings_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per candidate alignment, with an entry in ``pairs`` for each token of its item."""
    matches_df = find_window_matches(docs_df, wordings_df, config).distinct()
    candidates_df = materialize(
        matches_df.groupBy("doc").agg(
            F.expr("collect_list((wording, n_tokens, shift)) AS proposals")
        )
    )
    aligned_tokens_sql = (
        "transform(sequence(p.shift, p.shift + p.n_tokens - 1), at -> get(own, at))"
    )
    pair_sql = """struct(
        position AS position, t.symbol AS symbol, t.slot AS slot, facing[position].value AS filling,
        facing[position].value <=> t.value AS is_same,
        facing[position].value <=> t.value OR t.slot IS NOT NULL AND facing[position].symbol <=> t.symbol AS fits
    )"""
    return (
        docs_df.select(document_key(), "text")
        .join(candidates_df, "doc")
        .withColumn("own", to_template_tokens(F.col("text")))
        .selectExpr(
            "doc",
            f"inline(transform(proposals, p -> (p.wording, size(own) AS n_own, {aligned_tokens_sql} AS facing)))",
        )
        .join(wordings_df, "wording")
        .where(f"size(tokens) >= least(n_own, {config.min_phrase_tokens})")
        .withColumns(
            {
                "n_tokens": F.size("tokens"),
                "pairs": F.expr(f"transform(tokens, (t, position) -> {pair_sql})"),
            }
        )
    )


def _filter_long_runs(flag_field: str, window_size: int) -> Column:
    """Filter ``pairs`` to consecutive runs that have ``flag_field`` set and are at least one window long."""

    def build_run_mask(run: Column) -> Column:
        is_long = F.length(run) >= F.least("n_tokens", F.lit(window_size))
        return F.array_append(F.array_repeat(is_long, F.length(run)), False)

    runs = F.split(
        F.array_join(
            F.transform(
                "pairs", lambda pair: F.when(pair[flag_field], "1").otherwise("0")
            ),
            "",
        ),
        "0",
    )
    return let(
        F.flatten(F.transform(runs, build_run_mask)),
        lambda mask: F.filter("pairs", lambda _, i: mask[i]),
    )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc, item_id, leaked_tokens, changed_slots)`` for each benchmark question found in a document.

    ``benchmark_df`` has the columns ``(item_id, text)``. A question is reported under the item that is quoted in full,
    if any, and otherwise under its minimum ``item_id``; ``build_item_templates`` lists its other items.
    ``changed_slots`` counts the slots whose values were replaced. Null and empty texts match nothing.

    Each alignment is evaluated both as a template and verbatim, so that coincidental matches next to an exact copy
    cannot invalidate it. An alignment with changed values must match at least half a window of the item's literal
    tokens, or all of them if the item has fewer.
    """

    def count_distinct_sql(condition: str, fields: str) -> str:
        return f"size(array_distinct(transform(filter(held, p -> {condition}), p -> struct({fields}))))"

    items_df = build_item_templates(benchmark_df, config)
    wordings_df = materialize(
        items_df.groupBy(items_df.columns[1:]).agg(F.min("item_id").alias("item_id"))
    )
    grouped_quotes = wordings_df.groupBy(
        "template", F.xxhash64("tokens.value").alias("quote")
    )

    is_slot = "p.slot IS NOT NULL"
    is_name = f"p.slot IS NOT NULL AND p.symbol = {_NAME}"
    slot_conflicts = f"{count_distinct_sql(is_slot, 'p.slot, p.filling')} - {count_distinct_sql(is_slot, 'p.slot')}"
    name_collisions = f"{count_distinct_sql(is_name, 'p.slot, p.filling')} - {count_distinct_sql(is_name, 'p.filling')}"
    min_literal_tokens = f"least(size(filter(pairs, p -> p.slot IS NULL)), least(n_tokens, {config.window}) / 2)"
    return (
        materialize(
            _candidate_alignments(docs_df, wordings_df, config).select(
                "doc", "template", "question_id", "n_tokens", "pairs"
            )
        )
        .withColumn(
            "held",
            F.explode(
                F.array(
                    *(
                        _filter_long_runs(flag, config.window)
                        for flag in ("fits", "is_same")
                    )
                )
            ),
        )
        .withColumns(
            {
                "n_changed": F.expr(count_distinct_sql("NOT p.is_same", "p.slot")),
                "quote": F.xxhash64("held.filling"),
            }
        )
        .where(
            f"n_changed = 0 OR size(filter(held, p -> p.slot IS NULL)) >= {min_literal_tokens}"
        )
        .where(
            f"{slot_conflicts} + {name_collisions} <= {config.max_conflict_share} * {count_distinct_sql(is_slot, 'p.position')}"
        )
        .join(
            grouped_quotes.agg(F.min("item_id").alias("quoted_id")),
            ["template", "quote"],
            "left",
        )
        .groupBy("doc", "template", "question_id", "n_tokens")
        .agg(
            F.expr("coalesce(min(quoted_id), question_id) AS item_id"),
            F.expr(
                "size(array_distinct(flatten(collect_set(held.position)))) AS leaked_tokens"
            ),
            F.expr("IF(count(quoted_id) > 0, 0, max(n_changed)) AS changed_slots"),
        )
        .where(
            f"leaked_tokens >= least({config.min_tokens}, {config.min_share} * n_tokens)"
        )
        .groupBy("doc", "item_id")
        .agg(
            F.max("leaked_tokens").alias("leaked_tokens"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )


def flag_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leaked ``item_ids`` and summed counts from ``find_leaks``."""
    metric_cols = ("leaked_tokens", "changed_slots")
    leaks = find_leaks(docs_df, benchmark_df, config).groupBy("doc")
    leaks = leaks.agg(
        F.expr("sort_array(collect_list(item_id)) AS ids"),
        *(F.sum(name).alias(name) for name in metric_cols),
    )
    flagged_df = (
        docs_df.select(document_key()).join(leaks, "doc", "left").fillna(0, metric_cols)
    )
    return flagged_df.selectExpr(
        "doc",
        "ids IS NOT NULL AS contaminated",
        "coalesce(ids, array()) AS item_ids",
        *metric_cols,
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that do not leak any benchmark item."""
    return exclude_documents(
        docs_df, materialize(find_leaks(docs_df, benchmark_df, config))
    )
