"""Schemas and readers for the input tables, each stored as a Parquet file or directory in one data folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hopline import storage
from hopline.session import adopt

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Max micro-batch size when processing a stream's backlog, unless a file limit is given.
STREAM_BATCH_BYTES = 16 << 30

SCHEMAS = {
    "catalog_pages": "page_id BIGINT, url STRING, html STRING, fetched_at TIMESTAMP",
    "feed_downloads": "download_id BIGINT, url STRING, status INT, content BINARY, fetched_at TIMESTAMP",
    "feed_files": "path STRING, content STRING, modified_at TIMESTAMP",
    "stops": "feed_id STRING, stop_id STRING, stop_name STRING, stop_lon STRING, stop_lat STRING",
    "trips": "feed_id STRING, trip_id STRING, route_id STRING, direction_id STRING, route_type STRING",
    "stop_times": (
        "feed_id STRING, trip_id STRING, arrival_time STRING, departure_time STRING, stop_id STRING, "
        "stop_sequence INT"
    ),
    "study_places": "place_id BIGINT, place_name STRING, lon DOUBLE, lat DOUBLE, dist_m DOUBLE",
    "street_nodes": "place_id BIGINT, node_id BIGINT, lon DOUBLE, lat DOUBLE",
    "street_edges": "place_id BIGINT, src BIGINT, dst BIGINT, edge_key INT, length_m DOUBLE",
    "study_zones": "zone_ord BIGINT, zone_name STRING, lon DOUBLE, lat DOUBLE, radius_m DOUBLE",
    "travel_requests": (
        "request_id BIGINT, place_id BIGINT, origin_lon DOUBLE, origin_lat DOUBLE, dest_lon DOUBLE, "
        "dest_lat DOUBLE, start_time STRING, requested_at TIMESTAMP"
    ),
    "journey_files": "path STRING, body STRING, written_at TIMESTAMP",
    "calendar": (
        f"feed_id STRING, service_id BIGINT, {' INT, '.join(WEEKDAYS)} INT, start_date STRING, end_date STRING"
    ),
    "calendar_dates": "feed_id STRING, service_id BIGINT, exception_date STRING, exception_type INT",
    "trip_services": "feed_id STRING, trip_id STRING, service_id BIGINT",
}

FEED_TABLES = ("stops", "trips", "stop_times")
STREET_TABLES = ("street_nodes", "street_edges")
CALENDAR_TABLES = ("calendar", "calendar_dates", "trip_services")


def column_names(table: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table].split(", ")]


@dataclass(frozen=True)
class Tables:
    """Expose the tables in a data folder as attributes, e.g. ``Tables(spark, folder).stop_times``."""

    spark: SparkSession
    folder: str
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self):
        adopt(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name in self.replaced:
            return self.replaced[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{storage.literal(self.folder)}/{name}.parquet"
        )

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, {**self.replaced, **overrides})

    def sources(self, *names: str) -> list[DataFrame | str]:
        """Return the named tables as ``OutputFolder`` inputs: paths, or DataFrames for overridden tables."""
        return [
            self.replaced.get(name, f"{self.folder}/{name}.parquet") for name in names
        ]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that processes each Parquet file once, as it arrives."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
        return reader.parquet(f"{storage.literal(self.folder)}/{{{name}}}.parquet")
