"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables. All stages but the last preserve the
columns of ``docs``. See ``hopline.llm`` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.llm import (
    decontamination,
    host_rules,
    packing,
    queries,
    sanitisation,
    simhash,
)
from hopline.llm.documents import read_table
from hopline.plans.scratch import materialize, create_scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return host_rules.drop_rejected(docs, host="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near-duplicates and repeated rows, keeping the row with the lowest id per group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_SIZE, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, and recompute ``n_chars`` if present. No rows are dropped."""
    sanitised = sanitisation.sanitise(docs)
    return (
        sanitised.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else sanitised
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of token ids, with its position in a training sequence. Null text counts as empty."""
    return packing.pack_pieces(
        queries.build_training_chunks(docs), queries.MAX_SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result as Parquet and deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
