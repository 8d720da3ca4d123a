"""Predefined queries over a directory containing the ``documents`` and ``benchmark`` Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.llm import (
    decontamination,
    host_rules,
    multiproof,
    packing,
    sanitisation,
    sharding,
    simhash,
    suffix_dedup,
)
from hopline.llm.alignment import Alignment
from hopline.llm.documents import read_table
from hopline.llm.encoders import JsonEncoder, SentencePieceEncoder
from hopline.llm.identifiers import PII_PATTERNS
from hopline.llm.merkle import write_manifest
from hopline.llm.quality_scorer import classify_quality
from hopline.llm.token_store import write_token_store
from hopline.llm.tokens import tokenize
from hopline.plans.scratch import create_scratch_folder

N_SHARDS = 24

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
STORE_EOS_TOKEN_ID = 2

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_training_chunks(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of at most ``MAX_SEQUENCE_LENGTH`` token ids, each with a checksum."""
    vocab_path = tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    return tokenize(docs, vocab_path, EOS_TOKEN_ID, MAX_SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's text statistics, failed quality rules, host-level result and ``kept`` flag."""
    return host_rules.evaluate_documents(
        read_table(spark, data, "documents"), host="source"
    ).selectExpr(
        *(
            "doc.doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        *("kept", "failed_rules", "host_failure_rate", "host_rejected"),
    )


def document_shards(spark: SparkSession, data: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, clustered by language, source and length."""
    docs = read_table(spark, data, "documents").selectExpr(
        *("doc_id", "lang", "source", "n_chars"),
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    dimensions = ["lang", "source", F.log1p("n_chars")]
    return sharding.assign_shards(
        docs, dimensions, F.col("size"), n_shards=N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = build_training_chunks(read_table(spark, data, "documents")).drop("ids")
    return packing.pack_pieces(pieces, MAX_SEQUENCE_LENGTH)


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    flagged = decontamination.flag_leaks(
        read_table(spark, data, "documents"), read_table(spark, data, "benchmark")
    )
    return flagged.select("doc.doc_id", *flagged.columns[1:])


def personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its PII spans, and all spans to redact."""
    kinds = [identifier.kind for identifier in PII_PATTERNS]

    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs_with_spans = sanitisation.find_pii_spans(
        read_table(spark, data, "documents").select("doc_id", "text")
    )
    return docs_with_spans.withColumn(
        "base", F.filter("spans", lambda span: span["kind"].isin(kinds))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = simhash.cluster_documents(
        read_table(spark, data, "documents"), SHINGLE_SIZE, MAX_HAMMING_DISTANCE
    )
    return clusters.selectExpr(
        "doc.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def shared_passages(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's passages of 50+ words shared with other documents, and its text without later copies."""
    deduplicated = suffix_dedup.remove_shared_passages(
        read_table(spark, data, "documents").select("doc_id", "text")
    )
    summary_columns = (
        "shared_words > 0 AS has_repeat",
        "shared_words",
        "removed_words",
    )
    return deduplicated.selectExpr(
        "doc_id", *summary_columns, "shared_spans", "removed_spans", "text"
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a weakly supervised classifier."""
    return classify_quality(read_table(spark, data, "documents")).select(
        "doc_id", "quality_score", "kept"
    )


def stored_token_ids(spark: SparkSession, data: str) -> DataFrame:
    """Write a new token store and return each document's position and checksum, read back through the index."""
    docs = read_table(spark, data, "documents")
    encoder = JsonEncoder(tokenizer_path(BYTE_TOKENIZER_FILE))
    store = write_token_store(
        docs,
        encoder,
        STORE_EOS_TOKEN_ID,
        f"{create_scratch_folder(spark, 'output').path}/tokens",
    )
    return store.scan(spark).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def build_audit_report(docs: DataFrame, corpus_copy: DataFrame) -> DataFrame:
    """Write a manifest of ``docs`` and verify each document's proof against its row in ``corpus_copy``."""
    manifest = write_manifest(
        docs, create_scratch_folder(docs.sparkSession, "manifest").path
    )
    digest = F.sha2(multiproof.concat_sibling_hashes(F.col("proof")), 256).alias(
        "proof_sha256"
    )
    audited = multiproof.verify_corpus(manifest, corpus_copy)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def token_alignments(spark: SparkSession, data: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and report how common those links are."""
    byte_encoder = JsonEncoder(tokenizer_path(BYTE_TOKENIZER_FILE), plain_specials=True)
    piece_encoder = SentencePieceEncoder(tokenizer_path(PIECE_TOKENIZER_FILE))
    aligned = Alignment(
        read_table(spark, data, "documents"), byte_encoder, piece_encoder
    ).documents()
    return aligned.selectExpr(
        "* EXCEPT (groups)", "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
