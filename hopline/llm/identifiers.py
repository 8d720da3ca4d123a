"""Patterns for detecting PII in text: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.llm.expressions import let


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiPattern:
    """A PII type, detected as leftmost non-overlapping ``pattern`` matches. Invalid ones are dropped, not retried."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    # Normalizes a match so that different formats of the same identifier compare equal.
    canonical: Callable[[Column], Column] = F.lower
    # Substring that every match contains. Documents without it are skipped.
    marker: str = ""


# Quantifiers are possessive and matches are anchored to the start of a character run. This does not change the
# matches, but keeps matching linear in time and avoids stack overflows on long runs.
PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    PiiPattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    PiiPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    PiiPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        marker="+",
    ),
)


def build_name_pattern(names: Sequence[str], kind: str = "name") -> PiiPattern:
    """Build a case-insensitive pattern for a list of known names, to use alongside ``PII_PATTERNS``."""
    if not names or not all(names):
        raise ValueError("Give at least one name, and no empty one.")
    alternatives = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return PiiPattern(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
    )
