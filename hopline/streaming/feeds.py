"""Streaming jobs for downloads and feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions import paths
from hopline.operators import harvest
from hopline.plans.scratch import materialize
from hopline.plans.unions import union
from hopline.sources import feeds
from hopline.sources.keyed_table import KeyedTable
from hopline.streaming.base import TableStream


class LatestArchiveStream(TableStream):
    """Upsert into ``archives`` the latest download per URL that extracts to at least one file."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "url STRING, download_id BIGINT, fetched_at TIMESTAMP, n_members BIGINT, n_bytes BIGINT"
        self._table = KeyedTable(spark, self.folder.path("archives"), schema, ["url"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_archives = materialize(harvest.good_archives(batch_df))
        self._table.upsert(
            valid_archives,
            lambda stored, updates: harvest.newest_per_url(union(stored, updates)),
        )

    def result(self) -> DataFrame:
        return self._table.read()


class CompleteFeedStream(TableStream):
    """Upsert each feed into ``feeds`` once all three of its files arrive. Incomplete feeds stay in the state store."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "feed_id STRING, ready_at TIMESTAMP, n_files BIGINT"
        self._table = KeyedTable(spark, self.folder.path("feeds"), schema, ["feed_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        first_seen = (
            F.min(F.when(feeds.table_name() == name, F.col("modified_at"))).alias(name)
            for name in feeds.COLUMNS
        )
        feed_files = stream_df.withColumn("feed_id", paths.folder_of("path")).where(
            "feed_id != ''"
        )
        return feed_files.groupBy("feed_id").agg(
            F.count("*").alias("n_files"), *first_seen
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(
            batch_df.dropna().select(
                "feed_id", F.greatest(*feeds.COLUMNS).alias("ready_at"), "n_files"
            )
        )

    def result(self) -> DataFrame:
        return self._table.read()
