"""Ingestion queries on the stored crawl and the raw feed directory tree."""

from pyspark.sql import DataFrame, SparkSession

from hopline.jobs import ingest, store
from hopline.operators import corpus, harvest, timetable
from hopline.plans.balance import repartition_if_narrow
from hopline.queries.common import restore_file_tree, create_output_path
from hopline.sources import catalog, feeds
from hopline.sources.csv_files import table_records
from hopline.sources.stop_documents import write_stop_documents
from hopline.sources.tables import Tables


def catalog_dataset_links(spark: SparkSession, data: str) -> DataFrame:
    """Extract absolute dataset URLs from the catalogue's listing pages."""
    return catalog.catalog_links(Tables(spark, data).catalog_pages)


def catalog_resources(spark: SparkSession, data: str) -> DataFrame:
    """Extract downloadable resources from the catalogue's dataset pages."""
    return catalog.catalog_resources(Tables(spark, data).catalog_pages)


def download_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each resource was downloaded and whether it contained a feed."""
    tables = Tables(spark, data)
    return harvest.download_audit(tables.catalog_pages, tables.feed_downloads)


def unpack_feed_archives(spark: SparkSession, data: str) -> DataFrame:
    """Extract all readable archives and return each file's name, size and checksum."""
    return ingest.unpack_feed_archives(
        Tables(spark, data).feed_downloads, create_output_path(spark)
    )


def harvest_feeds(spark: SparkSession, data: str) -> DataFrame:
    """Extract the resources listed in the crawl into a directory tree and return the file manifest."""
    tables = Tables(spark, data)
    manifest = ingest.harvest_feeds(
        tables.catalog_pages, tables.feed_downloads, create_output_path(spark)
    )
    return manifest.select("path", "download_id", "n_bytes", "sha256")


def tidy_feed_folders(spark: SparkSession, data: str) -> DataFrame:
    """Return each feed file's normalized path, with folders numbered and ``.txt`` renamed to ``.csv``."""
    feed_root = restore_file_tree(Tables(spark, data).feed_files)
    return ingest.tidy_feed_folders(spark, feed_root, create_output_path(spark)).drop(
        "stored_path"
    )


def number_feeds(spark: SparkSession, data: str) -> DataFrame:
    """Return each complete feed's short numbered alias, which is its folder name in the normalized tree."""
    files = Tables(spark, data).feed_files
    aliases = corpus.assign_folder_aliases(files).withColumnRenamed("folder", "feed_id")
    return aliases.join(feeds.complete_feeds(files), "feed_id", "left_semi")


def discover_feeds(spark: SparkSession, data: str) -> DataFrame:
    """List the feed folders and report whether each has all three required files."""
    return feeds.discover_feeds(Tables(spark, data).feed_files)


def corpus_line_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the lines and records in every stops and stop-times file, with running totals."""
    files = Tables(spark, data).feed_files
    return corpus.count_lines(files, table_records(files))


def feed_header_check(spark: SparkSession, data: str) -> DataFrame:
    """Report each feed file's missing columns and records with the wrong number of fields."""
    files = repartition_if_narrow(Tables(spark, data).feed_files, "path")
    return corpus.validate_headers(files, table_records(files))


def read_feed_tables(spark: SparkSession, data: str) -> DataFrame:
    """Union the records of all complete feeds into a common schema, tagged with their ``table_name``."""
    feed_root = restore_file_tree(Tables(spark, data).feed_files)
    return feeds.union_feeds(
        ingest.FeedIngest(spark, feed_root, create_output_path(spark)).tables
    ).drop("route_id", "route_type")


def build_stop_documents(spark: SparkSession, data: str) -> DataFrame:
    """Write the stop documents of all complete feeds as JSON and read them back."""
    return ingest.build_stop_documents(
        spark,
        restore_file_tree(Tables(spark, data).feed_files),
        create_output_path(spark),
    )


def archives_to_stop_documents(spark: SparkSession, data: str) -> DataFrame:
    """Convert the crawled archives to stop documents and return document and passage counts per feed."""
    tables = Tables(spark, data)
    return ingest.archives_to_stop_documents(
        tables.catalog_pages, tables.feed_downloads, create_output_path(spark)
    )


def read_documents(spark: SparkSession, data: str) -> DataFrame:
    """Flatten the JSON stop documents built from the feed files into one row per passage."""
    return timetable.explode_passages(build_stop_documents(spark, data))


def load_stop_store(spark: SparkSession, data: str) -> DataFrame:
    """Write the stop documents as JSON, load them into the keyed store and return the stored stops."""
    output_path = create_output_path(spark)
    write_stop_documents(
        _build_stop_documents(Tables(spark, data)), f"{output_path}/documents"
    )
    return store.load_stop_store(spark, f"{output_path}/documents", output_path).drop(
        "location", "times"
    )


def refresh_stop_documents(spark: SparkSession, data: str) -> DataFrame:
    """Refresh the existing stop documents from newer feed versions and report the change to each stop."""
    table = store.document_table(spark, create_output_path(spark))
    table.upsert(_build_stop_documents(Tables(spark, data)))
    return store.refresh_stop_documents(table, build_stop_documents(spark, data))


def _build_stop_documents(tables: Tables) -> DataFrame:
    return timetable.stop_timetables(tables.stops, tables.trips, tables.stop_times)
