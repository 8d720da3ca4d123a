"""Build map layers with a labelled marker for each stop near a place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import geo
from hopline.operators.spatial import POSITION_COLUMNS, find_stops_near_places
from hopline.operators.timetable import STOP_KEYS
from hopline.plans import ordered
from hopline.plans.scratch import materialize

MAP_RADIUS_M = 2000


def build_stop_markers(
    places: DataFrame, stops: DataFrame, radius_m: float = MAP_RADIUS_M
) -> DataFrame:
    """Return the stops near each place, ranked by distance. The nearest stop is used as the map centre."""
    nearby_stops = materialize(
        find_stops_near_places(
            places,
            stops.selectExpr(*STOP_KEYS, "stop_name AS popup", *POSITION_COLUMNS),
            radius_m,
        )
    )
    order_columns = ["distance_m", *STOP_KEYS]
    centres = ordered.first(nearby_stops, ["place_id"], order_columns).selectExpr(
        "place_id", "lon AS map_lon", "lat AS map_lat"
    )
    ranked_stops = ordered.scan(
        nearby_stops, ["place_id"], order_columns, marker_no=ordered.row_number()
    )
    return ranked_stops.join(centres, "place_id").selectExpr(
        "place_id",
        "int(marker_no) AS marker_no",
        *STOP_KEYS,
        "popup",
        *POSITION_COLUMNS,
        "distance_m",
        "map_lon",
        "map_lat"
    )


def build_marker_layer(markers: DataFrame) -> DataFrame:
    """Convert markers to GeoJSON point features, keeping ``place_id`` as a top-level column."""
    property_columns = [
        name for name in markers.columns if name not in POSITION_COLUMNS
    ]
    return markers.select(
        "place_id",
        F.lit("Feature").alias("type"),
        geo.geojson_point(*POSITION_COLUMNS).alias("geometry"),
        F.struct(*property_columns).alias("properties"),
    )


def count_stops_per_place(places: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(place_id, n_stops)`` for every place, including those with no matches."""
    counts = matches.groupBy("place_id").agg(F.count("*").alias("n_stops"))
    return (
        places.select("place_id")
        .join(counts, "place_id", "left")
        .fillna(0, ["n_stops"])
    )
