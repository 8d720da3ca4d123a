"""Parse and build journey documents, which contain two points, four metrics, the steps, and an optional zone.

Points are stored as ``[latitude, longitude]``, unlike GeoJSON. New journeys use the same order to stay
compatible with existing data. The rest of the library uses named columns.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hopline import storage
from hopline.functions import clock, geo
from hopline.plans.scratch import measure
from hopline.plans.unions import union

_POINT_TYPE = "STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>"
FIELD_TYPES = {
    "depart": _POINT_TYPE,
    "destination": _POINT_TYPE,
    "time_car": "BIGINT",
    "time_transport": "BIGINT",
    "ratio_car_transport": "DOUBLE",
    "stops_density": "DOUBLE",
    "steps": "ARRAY<STRUCT<node: BIGINT, time: STRING, wentBy: STRING>>",
    "zone": "STRING",
}
METRICS = ("time_car", "time_transport", "ratio_car_transport", "stops_density")
OD_COLUMNS = ("depart_lon", "depart_lat", "dest_lon", "dest_lat")

_STEP_TYPES = {"node": "BIGINT", "time": "STRING", "wentBy": "STRING"}
_SCHEMA = ", ".join(map(" ".join, FIELD_TYPES.items()))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
_SENTINEL_KEY = "_journeys"
_SENTINEL_OR_MISTYPED_PATTERN = (
    rf'"(?:{_SENTINEL_KEY}"|(?:type|time|wentBy|zone)"\s*+:\s*+[^"n])'
)
# A Unicode-escaped letter could keep a key from matching the pattern above.
_ESCAPED_LETTER_PATTERN = r"\\u00[4-7]"

# Nesting depth of a journey's innermost fields, such as the time of a step.
_MAX_FIELD_DEPTH = 3
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


def is_journey_part(path_col: str = "path") -> Column:
    """Return whether the path is a top-level ``.json`` file."""
    return F.col(path_col).endswith(".json") & ~F.col(path_col).contains("/")


def parse_journey_files(files: DataFrame) -> DataFrame:
    """Apply ``parse_bodies`` to the journey part files in a ``(path, body, ...)`` DataFrame."""
    return parse_bodies(files.where(is_journey_part()))


def parse_bodies(df: DataFrame) -> DataFrame:
    """Parse ``body`` into the document fields and add ``readable``, which is true if it is exactly one JSON object.

    For duplicate keys, the last value wins. Mistyped values become null; 450.0 is a valid integer but "450" is not.
    Well-typed bodies use Spark's parser. It would coerce a mistyped value to a string or corrupt neighboring fields,
    so only those bodies and deeply nested ones fall back to a Python parser. ``df`` is scanned once, and ``body`` is
    only guaranteed to be preserved for unreadable rows.
    """
    looks_like_object = F.coalesce(
        F.col("body").rlike(r"(?s)\A\s*+\{.*\}\s*+\z"), F.lit(False)
    )
    parsed, stats = measure(
        _with_well_typed_journey(df)
        .withColumns(
            {
                "readable": F.isnotnull("_journey"),
                "body": F.expr("IF(_journey IS NULL, body, NULL)"),
            }
        )
        .select(
            *df.columns, "readable", "_journey.*", looks_like_object.alias("_refused")
        ),
        n_refused=F.count_if("_refused"),
    )
    native_df = parsed.where("NOT _refused").drop("_refused")
    if not stats["n_refused"]:
        return native_df
    arrow_type = to_arrow_type(StructType.fromDDL(_SCHEMA))

    @F.arrow_udf(_SCHEMA)
    def parse_fallback(bodies: pa.Array) -> pa.Array:
        return pa.array(map(_parse_body, bodies.to_pylist()), arrow_type)

    fallback_df = parsed.where("_refused").withColumn(
        "_second", parse_fallback.asNondeterministic()("body")
    )
    return union(
        native_df,
        fallback_df.selectExpr(
            *df.columns, "_second IS NOT NULL AS readable", "_second.*"
        ),
    )


def filter_readable_journeys(parsed: DataFrame) -> DataFrame:
    return parsed.where("readable").drop("readable", "body")


def filter_unreadable_files(parsed: DataFrame) -> DataFrame:
    return parsed.where("NOT readable").drop("readable", *FIELD_TYPES)


def stored_journeys(files: DataFrame) -> DataFrame:
    """Return the readable journeys in a DataFrame of files, keyed by ``path``."""
    return filter_readable_journeys(parse_journey_files(files))


def with_od_coordinates(journeys: DataFrame) -> DataFrame:
    """Add the origin and destination coordinates as ``OD_COLUMNS``."""
    return journeys.selectExpr(
        "*",
        "get(depart.coordinates, 1) AS depart_lon",
        "get(depart.coordinates, 0) AS depart_lat",
        "get(destination.coordinates, 1) AS dest_lon",
        "get(destination.coordinates, 0) AS dest_lat",
    )


def format_step_times(steps_col: str = "steps") -> Column:
    """Convert planned steps to the storage schema, formatting seconds as time strings."""
    return F.transform(
        steps_col,
        lambda step: F.struct(
            step["node_id"].alias("node"),
            clock.format_time(step["time_s"]).alias("time"),
            step["went_by"].alias("wentBy"),
        ),
    )


def build_document_fields() -> dict[str, Column]:
    """Return the column expressions for a plan's journey document. They are null unless the plan found a journey."""
    fields = {
        "depart": geo.geojson_point("origin_lat", "origin_lon"),
        "destination": geo.geojson_point("dest_lat", "dest_lon"),
        **{name: F.col(name) for name in METRICS},
        "steps": format_step_times(),
    }
    return {
        name: F.when(F.col("status") == "ok", field) for name, field in fields.items()
    }


def journey_documents(plans: DataFrame, *keys: str) -> DataFrame:
    """Return one document per successful plan, keyed by the SQL expressions in ``keys``."""
    return (
        plans.where("status = 'ok'")
        .withColumns(build_document_fields())
        .selectExpr(*keys, *build_document_fields())
    )


def read_journeys(
    spark: SparkSession, path: str, keys: str = "path STRING"
) -> DataFrame:
    """Read JSON Lines recursively from ``path``, failing on malformed lines. ``keys`` is the key columns' DDL."""
    reader = spark.read.schema(f"{keys}, {_SCHEMA}")
    return reader.json(storage.literal(path), mode="FAILFAST", recursiveFileLookup=True)


def _with_well_typed_journey(df: DataFrame) -> DataFrame:
    """Add the ``_journey`` struct, which is null unless ``body`` is a single JSON object with no mistyped values."""
    # The parser stops after one value, so append a sentinel journey to detect trailing text in the body.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        "body",
        F.lit(f',{{"zone":"{_SENTINEL_KEY}"}}]}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL_KEY} ARRAY<STRUCT<{_SCHEMA}>>, _fault STRING",
        _STRICT_JSON_OPTIONS,
    )
    pair = F.col("_read")[_SENTINEL_KEY]
    body = F.col("body")
    is_well_formed = (
        F.isnull("_read._fault")
        & (F.array_size(pair) == 2)
        & (F.get(pair, 1)["zone"] == _SENTINEL_KEY)
    )
    needs_fallback = (
        body.rlike(_SENTINEL_OR_MISTYPED_PATTERN)
        | (body.contains("\\") & body.rlike(_ESCAPED_LETTER_PATTERN))
        | F.exists(F.get(pair, 0)["steps"], F.isnull).eqNullSafe(True)
    )
    return df.withColumn("_read", parsed).withColumn(
        "_journey", F.when(is_well_formed & ~needs_fallback, F.get(pair, 0))
    )


def _parse_body(body: str) -> dict | None:
    """Parse one body using the rules of ``parse_bodies``. Return None unless it is a single JSON object."""

    def parse_scalar(value, sql_type: str):
        if sql_type == "STRING":
            return (
                value.encode(errors="replace").decode()
                if isinstance(value, str)
                else None
            )
        if type(value) not in (int, float):
            return None
        if sql_type == "DOUBLE":
            return float(value)
        return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None

    def parse_array(values, parse_element) -> list | None:
        return list(map(parse_element, values)) if isinstance(values, list) else None

    def parse_point(value) -> dict | None:
        if not isinstance(value, dict):
            return None
        coordinates = parse_array(
            value.get("coordinates"), lambda number: parse_scalar(number, "DOUBLE")
        )
        return {
            "type": parse_scalar(value.get("type"), "STRING"),
            "coordinates": coordinates,
        }

    def parse_step(value) -> dict:
        return {
            name: parse_scalar(value.get(name), sql_type)
            for name, sql_type in _STEP_TYPES.items()
            if isinstance(value, dict)
        }

    try:
        journey = _load(body)
    except ValueError:
        return None
    return {
        **{name: parse_point(journey.get(name)) for name in ("depart", "destination")},
        **{
            name: parse_scalar(journey.get(name), FIELD_TYPES[name])
            for name in (*METRICS, "zone")
        },
        "steps": parse_array(journey.get("steps"), parse_step),
    }


def _load(text: str):
    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= 20 else float(digits)

    try:
        # NaN and Infinity are not valid JSON; parse_constant=int makes them raise ValueError.
        return json.loads(text, parse_int=parse_integer, parse_constant=int)
    except RecursionError:
        return _load(_prune_nested_values(text))


def _prune_nested_values(body: str) -> str:
    """Prune values nested deeper than any schema field. Each is validated separately to avoid deep recursion."""
    parts, bracket_stack, position = [], [], 0
    for token in _STRING_OR_BRACKET.finditer(body):
        parts += body[position : token.start()], token[0]
        position = token.end()
        if token[0] in "[{":
            bracket_stack.append(len(parts) - 1)
        elif token[0] in "]}" and bracket_stack:
            start = bracket_stack.pop()
            if len(bracket_stack) >= _MAX_FIELD_DEPTH:
                _load("".join(parts[start:]))
                parts[start:] = ["[]"]
    if bracket_stack:
        raise ValueError("A bracket is never closed.")
    return "".join(parts) + body[position:]
