"""Column expressions for text processing. All run in near-linear time in the length of the text."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[int]) -> Column:
    """Build a BIGINT array that appears in the query plan as a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "ARRAY<BIGINT>")


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def split_words(text: Column) -> Column:
    return find_matches(text, WORD_PATTERN)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters of ``text`` in a regex character class, given without the enclosing brackets."""
    return F.length(
        F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{character_class}]+", "")
    ).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(
        items, lambda array: F.size(array) - F.size(F.array_distinct(array))
    ).cast("long")


def concat_range(strings: Column, start: Column, end: Column) -> Column:
    """Concatenate the strings in the index range ``[start, end)``. A reversed range yields an empty string."""
    return F.concat_ws(
        "",
        F.slice(
            strings,
            (start + 1).cast("int"),
            F.greatest(end - start, F.lit(0)).cast("int"),
        ),
    )


def ngram_hashes(words: Column, size: int) -> Column:
    """Return a 64-bit hash of every n-gram of ``size`` words. Shorter inputs form a single n-gram."""

    def hash_ngrams(word_array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_array) - size + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_array, start, size))
        )

    return let(words, hash_ngrams)


def count_repeated_ngram_words(words: Column, size: int) -> Column:
    """Count the words covered by n-grams of ``size`` words that occur more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(sorted_ngrams, i - 1)["hash"]) | (
                ngram["hash"] == F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(size))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda h, start: F.struct(h.alias("hash"), start.alias("start"))
            )
        )
        return F.when(count_duplicates(hashes) == 0, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    return let(ngram_hashes(words, size), count_from_hashes).cast("long")


def extract_host(url: Column) -> Column:
    """Extract the lowercase host of a URL or bare hostname, without user info, port or trailing dot. Null if absent."""
    pattern = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?(\[[^\]/]*+\]|[^\s/\\?#:]*+)"
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(".")), F.lit("")
    )
