"""The search corridor around an origin and a destination.

The corridor is a polygon inscribed in an ellipse, in unprojected degrees. The ellipse is centred between
the two endpoints; its major axis is twice their distance and its minor axis equals that distance. The corridor
is thus an affine transform of a regular polygon, which lets ``contains`` test one edge instead of all of them.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.functions.columns import ColumnOrName, as_column
from hopline.functions.geo import EARTH_RADIUS_M, bbox_around

NUM_SIDES = 19

# Floating-point tolerance, in degrees, for points that lie exactly on the boundary.
_BOUNDARY_TOLERANCE = 1e-13


class Corridor:
    """Column expressions for the corridor around each row's origin and destination."""

    def __init__(
        self,
        origin_lon: ColumnOrName = "origin_lon",
        origin_lat: ColumnOrName = "origin_lat",
        dest_lon: ColumnOrName = "dest_lon",
        dest_lat: ColumnOrName = "dest_lat",
        num_sides: int = NUM_SIDES,
    ):
        coords = [
            as_column(value) for value in (origin_lon, origin_lat, dest_lon, dest_lat)
        ]
        self.centre_lon = (coords[0] + coords[2]) / 2
        self.centre_lat = (coords[1] + coords[3]) / 2
        self._east = coords[2] - coords[0]
        self._north = coords[3] - coords[1]
        self._sides = num_sides
        self._sector = 2 * math.pi / num_sides

    def exists(self) -> Column:
        """Check that the origin and destination differ; otherwise the corridor has zero area."""
        return (self._east != 0) | (self._north != 0)

    def ring(self) -> Column:
        """Return the vertices as ``(lon, lat)`` structs, counter-clockwise from the tip beyond the destination."""

        def vertex_at(index: Column) -> Column:
            along = F.cos(index * self._sector)
            across = F.sin(index * self._sector) / 2
            return F.struct(
                (self.centre_lon + along * self._east - across * self._north).alias(
                    "lon"
                ),
                (self.centre_lat + along * self._north + across * self._east).alias(
                    "lat"
                ),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(self._sides - 1)), vertex_at)

    def box(self) -> Column:
        """Return the bounding box of the ellipse."""
        half_width = F.hypot(self._east, self._north / 2)
        half_height = F.hypot(self._north, self._east / 2)
        return bbox_around(self.centre_lon, self.centre_lat, half_width, half_height)

    def area_km2(self) -> Column:
        """Return the polygon's area in square kilometres, scaling degrees at the latitude of its centre."""
        square_degrees = (F.pow(self._east, 2) + F.pow(self._north, 2)) * (
            self._sides * math.sin(self._sector) / 4
        )
        return (
            square_degrees
            * math.radians(EARTH_RADIUS_M / 1000) ** 2
            * F.cos(F.radians(self.centre_lat))
        )

    def frame(self) -> Column:
        """Return the local coordinate frame that ``contains`` uses to map the corridor into the unit circle.

        The centre and axis are precomputed once per corridor to keep the per-point test cheap.
        """
        length = F.hypot(self._east, self._north)
        return F.struct(
            self.centre_lon.alias("lon"),
            self.centre_lat.alias("lat"),
            F.try_divide(self._east, length * length).alias("east"),
            F.try_divide(self._north, length * length).alias("north"),
            (
                math.cos(self._sector / 2)
                + F.try_divide(F.lit(_BOUNDARY_TOLERANCE), length)
            ).alias("side"),
        )

    def contains(
        self, frame: ColumnOrName, lon: ColumnOrName, lat: ColumnOrName
    ) -> Column:
        """Check whether a point lies inside or on the boundary of the polygon defined by ``frame``."""
        frame = as_column(frame)
        radius, projection = self._radius_and_reach(
            frame, as_column(lon) - frame["lon"], as_column(lat) - frame["lat"]
        )
        # Only points in the thin annulus between the inscribed and circumscribed circles need trigonometry.
        return (radius < 1.001) & (
            (radius <= frame["side"]) | (projection <= frame["side"])
        )

    def holds(self, frame: ColumnOrName, bbox: Column) -> Column:
        """Return true if ``bbox`` is fully inside the polygon, false if fully outside, null if it may straddle it."""
        frame = as_column(frame)
        width = bbox["east"] - bbox["west"]
        height = bbox["north"] - bbox["south"]
        dx = bbox["west"] + width / 2 - frame["lon"]
        dy = bbox["south"] + height / 2 - frame["lat"]
        edge_distance = self._radius_and_reach(frame, dx, dy)[1] - frame["side"]
        # Upper bound on half the box's diagonal in the frame. A point's projection changes no faster than it moves.
        margin = (F.hypot(width, height) + _BOUNDARY_TOLERANCE * 10) * F.hypot(
            frame["east"], frame["north"]
        )
        is_point = (width == 0) & (height == 0)
        return F.when(is_point, self.contains(frame, bbox["west"], bbox["south"])).when(
            F.abs(edge_distance) > margin, edge_distance < 0
        )

    def _radius_and_reach(
        self, frame: Column, dx: Column, dy: Column
    ) -> tuple[Column, Column]:
        """Return the length of an offset from the centre and its projection on the facing edge's normal, in ``frame``."""
        along = dx * frame["east"] + dy * frame["north"]
        across = (dy * frame["east"] - dx * frame["north"]) * 2
        radius = F.sqrt(F.pow(along, 2) + F.pow(across, 2))
        return radius, radius * F.cos(
            F.pmod(F.atan2(across, along), self._sector) - self._sector / 2
        )
