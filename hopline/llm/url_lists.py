"""Match crawl captures against a URL blocklist as of each page's fetch time.

The blocklist is a changelog of ``(pattern, action, listed_at, expires_at)`` entries. A pattern is a host, which also
matches its subdomains, with an optional path prefix. The action is "block" or "allow"; any other value removes the
pattern from the list. An entry is valid until it expires or the pattern's next entry supersedes it.

The as-of join unions captures with validity intervals and sorts them by pattern and time into equal-sized range
partitions. This avoids skew from hot hosts and patterns with long histories, and never builds capture-interval pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions.paths import remove_dot_segments
from hopline.llm.documents import join_results
from hopline.llm.expressions import extract_host, find_matches
from hopline.plans.ordered import lead, lag, scan_in_ranges
from hopline.plans.scratch import materialize, measure
from hopline.plans.unions import union
from hopline.settings import ConfigLimit

# Maximum interval count for which pattern hashes are broadcast to filter out unlisted captures before the sort.
MAX_BROADCAST_PATTERNS = ConfigLimit(
    "spark.hopline.llm.maxBroadcastPatterns", 5_000_000
)

# Actions in ascending priority, used to break ties between entries with the same pattern and timestamp.
_ACTIONS = ("allow", "block")

# Sentinels in epoch microseconds for a null ``listed_at``, ``expires_at`` and ``fetched_at``, respectively.
_ALWAYS = -(1 << 62)
_NEVER = 1 << 62
_LATEST = (1 << 62) - 1


def _labels(url: Column) -> Column:
    """Split the host into DNS labels. An IP address has no parent domains, so it is kept as a single label."""
    host = extract_host(url)
    return F.when(host.rlike(r"^(?:[0-9.]++$|\[)"), F.array(host)).otherwise(
        F.split(host, r"\.")
    )


def _path_segments(url: Column) -> Column:
    """Split the path into non-empty segments, preserving case and ignoring the query and fragment.

    The path is normalized per RFC 3986, section 6.2.2: percent-encoded unreserved characters are decoded, other
    escapes are uppercased, and ``.`` and ``..`` are resolved.
    """

    def normalize_escape(part: Column) -> Column:
        is_unreserved = part.rlike(
            r"(?i)\A%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
        )
        return (
            F.when(~part.startswith("%"), part)
            .when(is_unreserved, F.url_decode(part))
            .otherwise(F.upper(part))
        )

    path = F.regexp_extract(
        url, r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+[^/?#]*+([^\s?#]*+)", 1
    )
    decoded = F.array_join(
        F.transform(
            find_matches(path, r"%(?:\p{XDigit}{2})?+|[^%]++"), normalize_escape
        ),
        "",
    )
    normalized = F.when(
        url.contains("%") | url.contains("/."), remove_dot_segments(decoded)
    ).otherwise(path)
    return F.array_remove(F.split(normalized, "/"), "")


def _build_url_pattern(n_labels: Column, n_segments: Column) -> Column:
    host = F.concat_ws(".", F.slice("labels", -n_labels, n_labels))
    return F.concat_ws("/", host, F.slice("segments", 1, n_segments))


def _to_epoch_micros(timestamp_col: str, default: int) -> Column:
    return F.coalesce(
        F.unix_micros(F.col(timestamp_col).cast("timestamp")), F.lit(default)
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``(pattern, n_labels, n_segments, action, valid_from, valid_to)``, with no overlaps within a pattern.

    Intervals are half-open: ``[valid_from, valid_to)``. A null ``listed_at`` or ``expires_at`` leaves that end
    unbounded. Entries without a host are ignored, and duplicates are removed.
    """
    ranked_entry = F.struct(
        F.coalesce(
            F.array_position(F.lit(list(_ACTIONS)), F.col("action")), F.lit(0)
        ).alias("strength"),
        _to_epoch_micros("expires_at", _NEVER).alias("expiry"),
        "action",
    )
    changes = (
        entries.withColumns(
            {
                "labels": _labels(F.col("pattern")),
                "segments": _path_segments(F.col("pattern")),
            }
        )
        .where("labels IS NOT NULL")
        .groupBy(
            _build_url_pattern(F.size("labels"), F.size("segments")).alias("pattern"),
            F.size("labels").alias("n_labels"),
            F.size("segments").alias("n_segments"),
            _to_epoch_micros("listed_at", _ALWAYS).alias("valid_from"),
        )
        .agg(F.max(ranked_entry).alias("entry"))
    )
    return (
        scan_in_ranges(
            changes, ["pattern"], ["valid_from"], superseded=lead("valid_from")
        )
        .withColumn("valid_to", F.least("superseded", "entry.expiry"))
        .where("entry.strength > 0 AND valid_from < valid_to")
        .select(
            "pattern",
            "n_labels",
            "n_segments",
            "entry.action",
            "valid_from",
            "valid_to",
        )
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching blocklist entry to each ``(url, fetched_at)`` row.

    Among the entries valid at ``fetched_at``, the longest host match wins, with ties broken by the longest path. The
    match is returned in ``list_pattern``, ``list_action``, ``listed_from`` and ``listed_until``, which are null if
    nothing matches. Null URLs and URLs without a host are not blocked. A null ``fetched_at`` is treated as later than
    all entries and expiries. Duplicate captures get the same result.
    """
    intervals, metrics = measure(
        build_validity_intervals(entries),
        depths=F.collect_set(F.struct("n_labels", "n_segments")),
        n_intervals=F.count("*"),
    )
    # Only generate candidate patterns for the host and path depths that occur in the blocklist.
    depths = F.array(
        *(F.lit(list(depth)) for depth in sorted(metrics["depths"]) or [(1, 0)])
    )
    n_labels = F.col("depth")[0]
    n_segments = F.col("depth")[1]
    capture_key = F.struct(
        F.unhex(F.md5("url")).alias("url_hash"),
        _to_epoch_micros("fetched_at", _LATEST).alias("time"),
    )
    candidates = (
        captures.select(
            capture_key, _labels(F.col("url")), _path_segments(F.col("url"))
        )
        .toDF("capture", "labels", "segments")
        .withColumn("depth", F.explode(depths))
        .where((n_labels <= F.size("labels")) & (n_segments <= F.size("segments")))
        .select("capture", _build_url_pattern(n_labels, n_segments).alias("pattern"))
    )
    if metrics["n_intervals"] <= MAX_BROADCAST_PATTERNS.of(captures.sparkSession):
        pattern_hashes = intervals.select(
            F.xxhash64("pattern").alias("listed")
        ).distinct()
        candidates = candidates.join(
            F.broadcast(pattern_hashes),
            F.xxhash64("pattern") == F.col("listed"),
            "left_semi",
        )
    candidates = materialize(candidates.distinct())

    entry = F.struct(
        "n_labels", "n_segments", "pattern", "action", "valid_from", "valid_to"
    ).alias("entry")
    timeline = union(
        candidates.withColumn("time", F.col("capture.time")),
        intervals.select("pattern", F.col("valid_from").alias("time"), entry),
        allow_missing=True,
    )
    best_matches = (
        scan_in_ranges(
            timeline,
            ["pattern"],
            ["time", "capture"],
            latest=lag("entry", skip_nulls=True),
        )
        .where("capture IS NOT NULL AND time < latest.valid_to")
        .groupBy("capture")
        .agg(F.max("latest").alias("entry"))
        .selectExpr(
            "capture",
            "entry.pattern AS list_pattern",
            "entry.action AS list_action",
            f"timestamp_micros(nullif(entry.valid_from, {_ALWAYS})) AS listed_from",
            f"timestamp_micros(nullif(entry.valid_to, {_NEVER})) AS listed_until",
        )
    )
    return join_results(captures, best_matches, key=capture_key).withColumn(
        "blocked", F.col("list_action").eqNullSafe("block")
    )
