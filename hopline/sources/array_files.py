"""Read files that each contain one arbitrarily large JSON array as numbered elements.

Spark's JSON source reads such a file in a single task, and neither numbers its elements nor keeps malformed ones.
This module uses the text source with a comma delimiter instead, which allows any number of splits. A comma ends an
element if it is outside any string and at the top level of the array. Running sums of quotes and brackets detect this
within a split, and propagate across splits via one summary row each. Nothing is parsed, so nesting depth is unlimited.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline.plans.scratch import materialize
from hopline.plans.unions import union
from hopline.sources import file_scans

_SPLIT_KEYS = ["file", "split"]
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_OPENING = rf"\A{_WHITESPACE_PATTERN}\["
_CLOSING = rf"\]{_WHITESPACE_PATTERN}\z"


def read_array_elements(
    spark: SparkSession, folder: str, suffix: str = ".json"
) -> DataFrame:
    """Return ``(path, element_no, body)`` for the files directly in ``folder``, with elements numbered from 1.

    ``body`` is the raw text between top-level commas, so a malformed element does not affect the others as long as its
    quotes and brackets are balanced. A file that is not exactly one complete array yields a single row numbered 0.
    """
    files = materialize(
        file_scans.list_files(spark, folder, False, suffix).withColumn(
            "file", F.expr(file_scans.FILE)
        )
    )
    lines = file_scans.read_lines(files, folder, ",").where(
        F.isnull("name") | F.col("name").endswith(suffix)
    )
    fragments = materialize(_with_split_running_sums(lines))
    with_depth = _with_depth(fragments)
    splits = materialize(_compute_split_offsets(with_depth, files))

    local_index = F.sum("ends_element").over(
        Window.partitionBy(_SPLIT_KEYS).orderBy("row")
    ) - F.col("ends_element")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "row", "text")))["text"], ","
    )
    elements = (
        with_depth.join(splits.where("is_array"), _SPLIT_KEYS)
        .withColumn("element_no", F.col("n_before") + local_index + 1)
        .groupBy("path", "element_no", "n_elements")
        .agg(text.alias("body"))
        .withColumn("body", _remove_pattern_if(_OPENING, "element_no = 1"))
        .withColumn("body", _remove_pattern_if(_CLOSING, "element_no = n_elements"))
        .where(
            (F.col("n_elements") > 1)
            | ~F.col("body").rlike(rf"\A{_WHITESPACE_PATTERN}\z")
        )
    )
    invalid = files.join(splits.where("is_array"), "file", "left_anti")
    return union(
        elements.drop("n_elements"),
        invalid.selectExpr("path", "0L AS element_no", "'not an array' AS body"),
    )


def _with_split_running_sums(lines: DataFrame) -> DataFrame:
    """Add per-split running sums to each fragment: ``quotes``, and two net counts of opened brackets.

    Whether a split starts inside a string is not known yet, so both cases are computed. If it does, only brackets
    after an ``odd`` number of its quotes count; otherwise, only those after an ``even`` number.
    """

    def depth_delta(delimiters: Column) -> Column:
        return F.length(F.translate(delimiters, "]}", "")) - F.length(
            F.translate(delimiters, "[{", "")
        )

    window = (
        Window.partitionBy(_SPLIT_KEYS)
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    unquoted_delta = depth_delta(F.regexp_replace("marks", '"[^"]*+"?', ""))
    starts_even = (F.col("quotes") - F.col("n_quotes")) % 2 == 0
    return (
        lines.selectExpr(*_SPLIT_KEYS, "monotonically_increasing_id() AS row", "line")
        .withColumns(
            {"n_read": F.octet_length("line") + 1, "text": F.make_valid_utf8("line")}
        )
        .withColumn("marks", F.regexp_replace("text", r'(?s)\\.?|[^\\"\[\]{}]++', ""))
        .withColumns(
            {
                "n_quotes": F.length(F.translate("marks", "[]{}", "")),
                "outside": unquoted_delta,
            }
        )
        .withColumn("inside", depth_delta(F.col("marks")) - F.col("outside"))
        .withColumn("quotes", F.sum("n_quotes").over(window))
        .withColumn(
            "even",
            F.sum(
                F.when(starts_even, F.col("outside")).otherwise(F.col("inside"))
            ).over(window),
        )
        .withColumn(
            "odd",
            F.sum(
                F.when(starts_even, F.col("inside")).otherwise(F.col("outside"))
            ).over(window),
        )
        .withColumns(
            {
                "opens": F.col("text").rlike(_OPENING),
                "closes": F.col("text").rlike(_CLOSING),
            }
        )
        .select(
            *_SPLIT_KEYS,
            "row",
            "n_read",
            "quotes",
            "even",
            "odd",
            "opens",
            "closes",
            "text",
        )
    )


def _with_depth(fragments: DataFrame) -> DataFrame:
    """Add the file-level nesting ``depth`` at the end of each fragment, or null if it ends inside a string."""
    totals = fragments.groupBy(_SPLIT_KEYS).agg(
        *(F.max_by(name, "row").alias(name) for name in ("quotes", "even", "odd"))
    )
    delta = F.expr("IF(quotes_before % 2 = 0, even, odd)")
    offsets = totals.withColumn("quotes_before", _sum_preceding_splits(F.col("quotes")))
    offsets = materialize(
        offsets.select(
            *_SPLIT_KEYS,
            "quotes_before",
            _sum_preceding_splits(delta).alias("depth_before"),
        )
    )
    depth = F.when(
        F.expr("(quotes_before + quotes) % 2 = 0"), F.col("depth_before") + delta
    )
    with_depth = fragments.join(offsets, _SPLIT_KEYS).withColumn("depth", depth)
    return with_depth.withColumn("ends_element", F.expr("int(depth <=> 1)"))


def _compute_split_offsets(fragments: DataFrame, files: DataFrame) -> DataFrame:
    """Return each split's count of preceding elements, with its file's ``path``, ``n_elements`` and ``is_array``."""
    splits = fragments.groupBy(_SPLIT_KEYS).agg(
        F.expr("sum(ends_element) AS n_ended"),
        F.expr("sum(n_read) AS n_read"),
        F.expr("count_if(depth < 1) AS n_outside"),
        F.expr("min_by(opens, row) AS opens"),
        F.expr("max_by(closes AND depth <=> 0, row) AS closes"),
    )
    over_file = "OVER (PARTITION BY file)"
    # The text source drops a trailing comma and a three-byte BOM. Use the file size to detect the trailing comma.
    is_array = f"""min_by(opens, split) {over_file} AND max_by(closes, split) {over_file} AND sum(n_outside) {over_file} = 1
                   AND (n_bytes - sum(n_read) {over_file}) % 3 != 0"""
    offsets = splits.join(files, "file").withColumn(
        "n_before", _sum_preceding_splits(F.col("n_ended"))
    )
    return offsets.selectExpr(
        *_SPLIT_KEYS,
        "path",
        "n_before",
        f"sum(n_ended) {over_file} + 1 AS n_elements",
        f"{is_array} AS is_array",
    )


def _sum_preceding_splits(column: Column) -> Column:
    return F.sum(column).over(Window.partitionBy("file").orderBy("split")) - column


def _remove_pattern_if(pattern: str, condition: str) -> Column:
    return F.when(F.expr(condition), F.regexp_replace("body", pattern, "")).otherwise(
        F.col("body")
    )
