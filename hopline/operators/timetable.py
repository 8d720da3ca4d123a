"""Build passages and stop documents: the vehicle arrivals at each stop, with their previous and next stops.

Stop documents use the feed as published: a trip is sorted by its ``arrival_time`` string and duplicate rows
fan out in joins. ``trip_passages`` instead sorts by ``stop_sequence`` and deduplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline import settings
from hopline.functions import clock
from hopline.plans import ordered
from hopline.plans.balance import (
    find_skewed_keys,
    hint_shuffle_hash,
    get_partition_count,
)
from hopline.plans.scratch import submit_in_background

TRIP_KEYS = ["feed_id", "trip_id"]
STOP_KEYS = ["feed_id", "stop_id"]
STOP_FIELDS = ["feed_id", "stop_id", "stop_name", "stop_lon", "stop_lat"]
PASSAGE_FIELDS = ["arrival_time", "direction", "next_stop", "previous_stop"]

# Sentinel that sorts passages without a valid arrival time last.
_UNTIMED_SORT_S = 1_000_000

# Duplicate rows are run-length encoded. Only the first and last copy are adjacent to a different row.
_EXPAND_DUPLICATES_SQL = """inline(IF(
    n_copies = 1,
    array((previous_stop AS before, next_stop AS after, 1L AS n)),
    array((previous_stop AS before, stop_id AS after, 1L AS n),
          (stop_id AS before, stop_id AS after, n_copies - 2 AS n),
          (stop_id AS before, next_stop AS after, 1L AS n))))"""


def repartition_by_trip(trips: DataFrame) -> DataFrame:
    """Drop trips with null keys and co-partition the rest with the scanned calls, so a join does not reshuffle calls."""
    return trips.dropna(subset=TRIP_KEYS).repartition(
        get_partition_count(trips.sparkSession), *TRIP_KEYS
    )


def with_neighbors_by_sequence(stop_times: DataFrame) -> DataFrame:
    """Deduplicate each trip's calls and add ``call_no`` and the previous and next stop, in ``stop_sequence`` order."""
    calls = stop_times.where("trip_id IS NOT NULL").select(
        *TRIP_KEYS,
        "stop_sequence",
        "stop_id",
        clock.clock_to_seconds("arrival_time").alias("arrival_s"),
    )
    return ordered.scan(
        calls,
        TRIP_KEYS,
        [F.asc_nulls_last(name) for name in ("stop_sequence", "arrival_s", "stop_id")],
        repeats="drop",
        n_tasks=get_partition_count(stop_times.sparkSession),
        call_no=ordered.row_number(),
        previous_stop=ordered.lag("stop_id"),
        next_stop=ordered.lead("stop_id"),
    )


def with_neighbors_by_clock_text(stop_times: DataFrame) -> DataFrame:
    """Add each trip's previous and next stop in ``arrival_time`` string order. ``n_copies`` counts duplicates."""
    sort_columns = ["arrival_time", "stop_sequence", "stop_id"]
    runs = ordered.scan(
        stop_times.where("trip_id IS NOT NULL").select(*TRIP_KEYS, *sort_columns),
        TRIP_KEYS,
        sort_columns,
        repeats="count",
        n_tasks=get_partition_count(stop_times.sparkSession),
        previous_stop=ordered.lag("stop_id"),
        next_stop=ordered.lead("stop_id"),
    )
    return (
        runs.selectExpr(*TRIP_KEYS, "stop_id", "arrival_time", _EXPAND_DUPLICATES_SQL)
        .where("n > 0")
        .withColumnsRenamed(
            {"before": "previous_stop", "after": "next_stop", "n": "n_copies"}
        )
    )


def attach_direction(calls: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the trip's ``direction`` to calls, dropping calls of unknown trips. Duplicate trips multiply ``n_copies``."""
    directions = (
        repartition_by_trip(trips)
        .groupBy(*TRIP_KEYS, F.col("direction_id").alias("direction"))
        .count()
    )
    return (
        calls.join(hint_shuffle_hash(directions), TRIP_KEYS)
        .withColumn("n_copies", F.expr("n_copies * count"))
        .drop("count")
    )


def attach_stops(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Join rows to each distinct record of their stop. ``n_records`` counts that record's duplicates."""
    return df.join(
        hint_shuffle_hash(
            stops.groupBy(STOP_FIELDS).agg(F.count("*").alias("n_records"))
        ),
        STOP_KEYS,
    )


def build_document_passages(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return the stop document passages at known stops as flat rows. ``n_copies`` counts duplicates."""
    return _build_unfiltered_passages(trips, stop_times).join(
        hint_shuffle_hash(stops.select(STOP_KEYS).distinct()), STOP_KEYS
    )


def stop_timetables(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Build one document per distinct served stop record, with its passages in ``times``, earliest first.

    Duplicate trips and stops are shuffled as counts and expanded last, and skewed stops are sorted across many
    tasks. Each document is still a single row, so use ``stop_timetable_pages`` for millions of passages.
    """
    spark = stop_times.sparkSession
    skewed_keys_future = submit_in_background(
        spark,
        lambda: find_skewed_keys(
            stop_times, STOP_KEYS, settings.COLLECTED_ROWS, exact=False
        ),
    )
    passages = _build_unfiltered_passages(trips, stop_times).select(
        *STOP_KEYS, _sort_seconds(), *PASSAGE_FIELDS, "n_copies"
    )
    passages_by_stop = ordered.collect_sorted(
        passages, STOP_KEYS, "runs", skewed_keys_future.result(), copies="n_copies"
    )
    passage_fields_sql = ", ".join(f"run.{name} AS {name}" for name in PASSAGE_FIELDS)
    times = F.expr(
        f"flatten(transform(runs, run -> array_repeat(({passage_fields_sql}), int(run.n_copies * n_records))))"
    )
    documents = attach_stops(passages_by_stop, stops).withColumn("times", times)
    return documents.selectExpr(*STOP_FIELDS, "bigint(size(times)) AS n_times", "times")


def stop_timetable_pages(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame, page_size: int = 100
) -> DataFrame:
    """Build paginated stop documents with at most ``page_size`` distinct passages per page.

    Each passage is listed once, with its duplicate count in ``n_copies``, so row size stays bounded.
    """
    distinct_passages = (
        _build_unfiltered_passages(trips, stop_times)
        .groupBy(*STOP_KEYS, *PASSAGE_FIELDS)
        .agg(F.sum("n_copies").alias("n_copies"))
        .select("*", _sort_seconds())
    )
    numbered_passages = ordered.scan(
        distinct_passages,
        STOP_KEYS,
        ["sort_s", *PASSAGE_FIELDS],
        sized_by=stop_times,
        position=ordered.row_number(),
    )
    pages = numbered_passages.groupBy(
        *STOP_KEYS, F.expr(f"(position - 1) DIV {page_size} + 1 AS page_no")
    ).agg(
        F.sum("n_copies").alias("n_copies"),
        F.sort_array(
            F.collect_list(F.struct("position", *PASSAGE_FIELDS, "n_copies"))
        ).alias("runs"),
    )
    passage_fields_sql = ", ".join(f"run.{name} AS {name}" for name in PASSAGE_FIELDS)
    return attach_stops(pages, stops).selectExpr(
        *STOP_FIELDS,
        "page_no",
        "n_copies * n_records AS n_times",
        f"transform(runs, run -> ({passage_fields_sql}, run.n_copies * n_records AS n_copies)) AS times",
    )


def explode_passages(documents: DataFrame) -> DataFrame:
    """Explode the ``times`` array of stop documents into flat rows."""
    return documents.selectExpr(*STOP_KEYS, "inline(times)")


def trip_passages(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return one row per distinct call of a known trip at a known stop. Previous and next stops may be unknown."""
    directions = (
        repartition_by_trip(trips)
        .groupBy(TRIP_KEYS)
        .agg(F.min("direction_id").alias("direction"))
    )
    return (
        with_neighbors_by_sequence(stop_times)
        .join(hint_shuffle_hash(directions), TRIP_KEYS)
        .join(hint_shuffle_hash(stops.select(STOP_KEYS).distinct()), STOP_KEYS)
        .selectExpr(
            *TRIP_KEYS,
            "int(call_no) AS call_no",
            "stop_sequence",
            "stop_id",
            "arrival_s",
            "direction",
            "previous_stop",
            "next_stop",
        )
    )


def _build_unfiltered_passages(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    return attach_direction(with_neighbors_by_clock_text(stop_times), trips).select(
        *STOP_KEYS, *PASSAGE_FIELDS, "n_copies"
    )


def _sort_seconds() -> Column:
    return F.coalesce(
        clock.clock_to_seconds("arrival_time"), F.lit(_UNTIMED_SORT_S)
    ).alias("sort_s")
