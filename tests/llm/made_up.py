"""Synthetic test documents. They contain no real addresses or numbers."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CLASHING_NAMES = [
    "doc",
    "_key",
    "_doc",
    "_order",
    "_slice",
    "_rank",
    "words",
    "count",
    "row",
    "keys",
    "domain",
    "a.b",
]


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words that are unlikely to occur in any other document."""
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    texts = pa.array(list(texts), pa.string())
    return spark.createDataFrame(
        pa.table({id_column: pa.array(range(len(texts)), pa.int64()), "text": texts})
    )


def make_edge_case_documents() -> list[dict]:
    rng = random.Random(1)
    duplicate_row_text = generate_random_text(rng, 70) + " me@home.example"
    long_text = generate_random_text(rng, 30_000)
    shared_text = generate_random_text(rng, 60)
    rows = [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "ÉA  İi\u00a0x 🚏 e\u0301 \x00 <|endoftext|> it's ΟΔΟΣ"),
        (9005, duplicate_row_text),
        (9005, duplicate_row_text),
        (9006, long_text),
        (9007, f"{long_text[:3000]} {long_text[:1000]}\nline\n\nline\n \n \nline \n"),
        (9008, "ab " * 3_000),
        (9009, shared_text),
        (None, shared_text),
        (None, generate_random_text(rng, 20)),
        (9010, generate_random_text(rng, 15)),
        (9010, generate_random_text(rng, 16)),
        (-(2**63), "🚏 x@y.example 10.0.0.1 " + generate_random_text(rng, 12)),
    ]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": None,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in rows
    ]
