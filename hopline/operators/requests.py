"""Validate travel requests: an origin, a destination, a start time and the place whose street network to use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock, geo

OD_COLUMNS = ["origin_lon", "origin_lat", "dest_lon", "dest_lat"]


def validate_requests(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``n_copies``, ``start_s`` and a validation ``verdict``.

    The verdict is the first of ``bad_point``, ``bad_time`` and ``no_streets`` that applies, otherwise ``ok``.
    """
    places_with_streets = nodes.selectExpr("place_id", "true AS has_streets").distinct()
    has_valid_coordinates = geo.is_valid_coordinate(
        "origin_lon", "origin_lat"
    ) & geo.is_valid_coordinate("dest_lon", "dest_lat")
    verdict = (
        F.when(~has_valid_coordinates, "bad_point")
        .when(F.isnull("start_s"), "bad_time")
        .when(F.isnull("has_streets"), "no_streets")
        .otherwise("ok")
    )
    return (
        requests.groupBy(requests.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn("start_s", clock.clock_to_seconds("start_time"))
        .join(places_with_streets, "place_id", "left")
        .select(*requests.columns, "n_copies", verdict.alias("verdict"), "start_s")
    )


def select_routable_requests(
    validated_requests: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return requests that passed validation, with only the routing columns and any ``extra_columns``."""
    return validated_requests.where("verdict = 'ok'").select(
        "request_id", "place_id", *OD_COLUMNS, "start_s", *extra_columns
    )


def valid_requests(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    return select_routable_requests(validate_requests(requests, nodes))
