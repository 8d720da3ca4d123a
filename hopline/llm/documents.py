"""Helpers for keying documents and joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import storage
from hopline.session import adopt


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    adopt(spark)
    return spark.read.parquet(f"{storage.literal(folder)}/{name}.parquet")


def document_key() -> Column:
    """Return the ``doc`` key struct. It is never null and, unlike a text hash, spreads duplicate texts in a shuffle."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame, results_df: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``df`` to the first column of ``results_df`` on ``key``, which defaults to ``document_key()``."""
    key_col = unique_column_name(df, "_key")
    keyed_df = df.withColumn(key_col, document_key() if key is None else key).drop(
        *results_df.columns[1:]
    )
    return keyed_df.join(
        results_df.withColumnRenamed(results_df.columns[0], key_col), key_col, how
    ).drop(key_col)


def exclude_documents(docs_df: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc`` key is not in ``unwanted``."""
    return join_results(docs_df, unwanted.select("doc"), "left_anti")
