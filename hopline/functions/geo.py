"""Spherical geometry for points and circles. Coordinates are in degrees, longitude first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0

# Bounding box padding in degrees, so that floating-point error never excludes a point on the boundary.
BBOX_MARGIN = 1e-9


def haversine_m(
    lon1: ColumnOrName, lat1: ColumnOrName, lon2: ColumnOrName, lat2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres."""
    # Subtract before converting to radians so that mirrored points are exactly equidistant and ties are preserved.
    lat_term = F.pow(F.sin(F.radians(as_column(lat2) - as_column(lat1)) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(as_column(lon2) - as_column(lon1)) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    )
    # For antipodal points, floating-point error can push the argument above 1, where asin is NaN.
    return F.nanvl(F.asin(half_chord), F.pi() / 2) * (2 * EARTH_RADIUS_M)


def distance_upper_bound_m(lon_degrees: Column, lat_degrees: Column) -> Column:
    """Return an upper bound, valid at any latitude, on the distance between points that differ by the given degrees."""
    return F.radians(F.hypot(lon_degrees, lat_degrees) + BBOX_MARGIN) * EARTH_RADIUS_M


def is_valid_coordinate(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check whether longitude and latitude are both in range. Return false for null and NaN."""
    return F.coalesce((F.abs(lon) <= 180) & (F.abs(lat) <= 90), F.lit(False))


def parse_degrees(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. Return null for exponents, decimal commas, ``NaN`` and the like."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), trimmed.try_cast("double")
    )


def geojson_point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a GeoJSON Point struct with the coordinates in the given order."""
    return F.struct(F.lit("Point").alias("type"), F.array(x, y).alias("coordinates"))


def bbox_around(
    lon: Column, lat: Column, half_width: Column, half_height: Column
) -> Column:
    """Build a ``(west, east, south, north)`` bounding box from a centre and half-extents in degrees."""
    half_width = half_width + BBOX_MARGIN
    half_height = half_height + BBOX_MARGIN
    return F.struct(
        (lon - half_width).alias("west"),
        (lon + half_width).alias("east"),
        (lat - half_height).alias("south"),
        (lat + half_height).alias("north"),
    )


def circle_bbox(lon: ColumnOrName, lat: ColumnOrName, radius_m: ColumnOrName) -> Column:
    """Return the bounding box of a circle. It may cross the antimeridian, and spans all longitudes at a pole."""
    angular_radius = as_column(radius_m) / EARTH_RADIUS_M
    half_height = F.degrees(angular_radius)
    excludes_poles = F.abs(lat) + half_height < 89.999
    half_width = F.when(
        excludes_poles, F.degrees(F.asin(F.sin(angular_radius) / F.cos(F.radians(lat))))
    )
    return bbox_around(
        as_column(lon), as_column(lat), half_width.otherwise(180.0), half_height
    )


def z_order(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return a point's Z-order (Morton) code. Sorting by it clusters nearby points."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero bit between them, ready for interleaving.
        return F.conv(F.bin(F.floor(degrees * (2**24 / 360))), 4, 10).cast("long")

    return spread_bits(as_column(lon) + 180) * 2 + spread_bits(as_column(lat) + 90)
