"""Utilities for a directory tree of raw feeds: path normalization, line counts and header validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions import csv, paths
from hopline.plans import ordered
from hopline.sources import feeds
from hopline.sources.csv_files import ReadRecords


def assign_folder_aliases(files: DataFrame) -> DataFrame:
    """Return ``(folder, alias)`` for each folder that contains a file.

    An alias such as ``2/1`` replaces each path segment with its rank by name among its sibling folders.
    """
    ancestors = (
        files.select(paths.folder_of("path").alias("folder"))
        .where("folder != ''")
        .distinct()
        .select(
            "folder",
            F.posexplode(paths.folders_above(F.expr("folder || '/'"))).alias(
                "depth", "step"
            ),
        )
    )
    tree_edges = ancestors.select(
        paths.folder_of("step").alias("parent"), "step"
    ).distinct()
    sibling_ranks = ordered.scan(
        tree_edges, ["parent"], ["step"], number=ordered.row_number()
    )
    alias_segments = F.sort_array(F.collect_list(F.struct("depth", "number")))[
        "number"
    ].cast("array<string>")
    return (
        ancestors.join(sibling_ranks, "step")
        .groupBy("folder")
        .agg(F.array_join(alias_segments, "/").alias("alias"))
    )


def normalize_paths(files: DataFrame) -> DataFrame:
    """Return ``(path, new_path, kept)``, where ``new_path`` uses folder aliases and a ``.csv`` extension.

    If both ``x.txt`` and ``x.csv`` exist, ``x.txt`` takes precedence and ``kept`` is false for ``x.csv``.
    """
    files = files.select("path", paths.folder_of("path").alias("folder"))
    superseded_paths = files.where(F.col("path").endswith(".txt")).select(
        paths.with_csv_ending("path").alias("path"), F.lit(False).alias("kept")
    )
    new_path = F.concat_ws(
        "/", "alias", paths.with_csv_ending(paths.last_segment("path"))
    )
    return (
        files.join(assign_folder_aliases(files), "folder", "left")
        .join(superseded_paths, "path", "left")
        .select(
            "path", new_path.alias("new_path"), F.expr("coalesce(kept, true) AS kept")
        )
    )


def count_lines(
    files: DataFrame,
    read_records: ReadRecords,
    tables: Sequence[str] = ("stops", "stop_times"),
) -> DataFrame:
    """Count newlines and records in each folder's files, with a running total of lines per table."""
    files = files.where(feeds.table_name().isin(*tables))
    table_files = feeds.table_files(files)
    lines = read_records(feeds.file_names(*tables))
    file_counts = lines.groupBy("path").agg(
        F.sum("n_line_feeds").alias("n_lines"), F.count("line").alias("n_rows")
    )
    table_counts = table_files.join(file_counts, "path").select(
        "table_name", "feed_id", "n_lines", "n_rows"
    )
    return ordered.scan(
        table_counts,
        ["table_name"],
        ["feed_id"],
        sized_by=table_files,
        running_lines=ordered.running_sum("n_lines"),
    )


def validate_headers(files: DataFrame, read_records: ReadRecords) -> DataFrame:
    """Report each feed file's missing required columns and count records whose width differs from the header."""
    header_columns = csv.column_names("header")
    missing_columns = F.array_join(
        F.array_except(_required_columns(), header_columns), ","
    )
    is_ragged = F.array_size(csv.raw_fields("line")) != F.col("n_columns")
    counts = (
        read_records(
            feeds.file_names(*feeds.COLUMNS),
            n_columns=F.array_size(header_columns),
            missing=missing_columns,
        )
        .groupBy("path", "n_columns", "missing")
        .agg(
            F.count("line").alias("n_records"), F.count_if(is_ragged).alias("n_ragged")
        )
    )
    return feeds.files_of(feeds.discover_feeds(files)).join(counts, "path").drop("path")


def _required_columns() -> Column:
    required = {
        table: sorted(set(columns) - set(feeds.OPTIONAL_COLUMNS))
        for table, columns in feeds.COLUMNS.items()
    }
    required_by_table = F.create_map(
        *(F.lit(item) for entry in required.items() for item in entry)
    )
    return required_by_table[feeds.table_name()]
