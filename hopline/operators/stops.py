"""Stop location validation and deduplication. Stops are keyed by ``(feed_id, stop_id)`` because feeds reuse ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions import geo
from hopline.operators.timetable import STOP_KEYS, STOP_FIELDS, TRIP_KEYS
from hopline.plans import ordered
from hopline.plans.balance import find_unmatched_keys


def with_position(stops: DataFrame) -> DataFrame:
    """Add numeric ``lon`` and ``lat``, and a ``usable`` flag for stops with a non-null key and valid coordinates.

    ``(0, 0)`` is treated as invalid because publishers use it as a placeholder for an unknown position.
    """
    parsed = stops.withColumns(
        {"lon": geo.parse_degrees("stop_lon"), "lat": geo.parse_degrees("stop_lat")}
    )
    has_key = F.expr("feed_id IS NOT NULL AND stop_id IS NOT NULL")
    return parsed.withColumn(
        "usable",
        has_key
        & geo.is_valid_coordinate("lon", "lat")
        & F.expr("lon != 0 OR lat != 0"),
    )


def filter_invalid_stops(stops: DataFrame) -> DataFrame:
    """Return the stop records or documents that have a null key or invalid coordinates, unchanged."""
    return with_position(stops).where("NOT usable").select(stops.columns)


def get_stop_locations(stops: DataFrame) -> DataFrame:
    """Return one name, position and GeoJSON ``location`` for each stop with a valid record."""
    return _deduplicate_stops(stops).select(
        *STOP_KEYS, "stop_name", "lon", "lat", "location"
    )


def get_located_records(stops: DataFrame) -> DataFrame:
    """Return the full records selected by ``get_stop_locations``, breaking ties by the lowest raw coordinate strings."""
    return _deduplicate_stops(stops, F.asc("stop_lon"), F.asc("stop_lat"))


def get_served_stops(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return the valid stops served by known trips, with ``n_calls``. These are the stop store's stops, without documents."""
    calls = stop_times.dropna(subset=TRIP_KEYS).join(
        find_unmatched_keys(stop_times, trips, TRIP_KEYS), TRIP_KEYS, "left_anti"
    )
    return get_stop_locations(stops).join(
        calls.groupBy(STOP_KEYS).agg(F.count("*").alias("n_calls")).hint("merge"),
        STOP_KEYS,
    )


def deduplicate_stop_documents(documents: DataFrame) -> DataFrame:
    """Return one valid document per stop in the stop store schema, breaking ties by the highest ``n_times``."""
    deduplicated = _deduplicate_stops(
        documents, F.desc("n_times"), F.asc("stop_lon"), F.asc("stop_lat")
    )
    return deduplicated.select(
        *STOP_KEYS, "stop_name", "lon", "lat", "location", "n_times", "times"
    )


def deduplicate_stop_pages(pages: DataFrame) -> DataFrame:
    """Return the pages of the documents that ``deduplicate_stop_documents`` would keep."""
    totals = pages.groupBy(STOP_FIELDS).agg(F.sum("n_times").alias("n_total"))
    record = F.struct(*STOP_FIELDS).alias("record")
    deduplicated = _deduplicate_stops(
        totals, F.desc("n_total"), F.asc("stop_lon"), F.asc("stop_lat")
    ).select("*", record)
    selected_pages = deduplicated.join(
        pages.select(record, "page_no", "n_times", "times"), "record"
    )
    return selected_pages.select(
        *STOP_KEYS, "stop_name", "lon", "lat", "location", "page_no", "n_times", "times"
    )


def stored_stops(stop_store: DataFrame) -> DataFrame:
    """Return one row per stop from a stop store, whether or not it is paginated."""
    return (
        stop_store.where("page_no = 1")
        if "page_no" in stop_store.columns
        else stop_store
    )


def diff_feed_versions(
    before: DataFrame, new_versions: DataFrame, after: DataFrame
) -> DataFrame:
    """Classify each stop as kept, inserted, deleted or replaced after feeds are replaced by their ``new_versions``."""

    def count_stop_times(documents: DataFrame, output_col: str) -> DataFrame:
        return documents.groupBy(STOP_KEYS).agg(F.sum("n_times").alias(output_col))

    return (
        count_stop_times(before, "times_before")
        .join(count_stop_times(after, "times_after"), STOP_KEYS, "full")
        .join(
            new_versions.selectExpr("feed_id", "true AS renewed").distinct(),
            "feed_id",
            "left",
        )
        .selectExpr(
            *STOP_KEYS,
            """CASE WHEN renewed IS NULL THEN 'kept'
                    WHEN times_before IS NULL THEN 'inserted'
                    WHEN times_after IS NULL THEN 'deleted'
                    ELSE 'replaced' END AS outcome""",
            "times_before",
            "times_after",
        )
    )


def _deduplicate_stops(stops: DataFrame, *tie_breakers: Column) -> DataFrame:
    order_by = [
        F.asc("lon"),
        F.asc("lat"),
        F.asc_nulls_last("stop_name"),
        *tie_breakers,
    ]
    deduplicated = ordered.first(
        with_position(stops).where("usable"), STOP_KEYS, order_by
    )
    return deduplicated.withColumn("location", geo.geojson_point("lon", "lat"))
