"""Travel times and the metrics that compare a journey with driving."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.functions.columns import ColumnOrName, as_column
from hopline.functions.geo import haversine_m

# Travel model parameters: speeds in km/h, the fixed overhead in seconds added to every drive (parking),
# and the search radius as a multiple of the straight-line distance from origin to destination.
WALK_KMH = 4
CAR_KMH = 30
CAR_OVERHEAD_S = 300
RADIUS_FACTOR = 1.5

# Travel modes of a journey step.
WALK = "walk"
TRANSPORT = "transport"


def kmh_to_mps(kmh: float) -> float:
    return (1 / 3.6) * kmh


def travel_seconds(distance_m: ColumnOrName, speed_kmh: float) -> Column:
    """Return the travel time in seconds, flooring both distance and result. The division deliberately uses doubles."""
    return F.floor(F.floor(distance_m) / kmh_to_mps(speed_kmh))


def walk_seconds(distance_m: ColumnOrName) -> Column:
    return travel_seconds(distance_m, WALK_KMH)


def divide_to_two_decimals(dividend: Column, divisor: Column) -> Column:
    """Divide two integers exactly and round half up to two decimals. Return null if the divisor is zero."""
    hundredths = F.call_function(
        "div", dividend * 200 + divisor, F.nullif(divisor * 2, F.lit(0))
    )
    return hundredths / 100.0


def transport_seconds(steps: ColumnOrName) -> Column:
    """Return the seconds from the end of a journey's first ride (its second step) to its last step."""
    return (
        F.try_element_at(steps, F.lit(-1))["time_s"]
        - F.try_element_at(steps, F.lit(2))["time_s"]
    )


def transit_car_ratio(time_transport: ColumnOrName, time_car: ColumnOrName) -> Column:
    """Return the ratio of transit time to driving time, excluding the fixed overhead in ``time_car``."""
    return divide_to_two_decimals(
        as_column(time_transport), as_column(time_car) - CAR_OVERHEAD_S
    )


def search_radius_m() -> Column:
    """Return the search radius used for a request's stop density, rounded down to whole metres."""
    return F.floor(
        haversine_m("origin_lon", "origin_lat", "dest_lon", "dest_lat") * RADIUS_FACTOR
    )


def stops_density(n_stops: ColumnOrName, radius_m: ColumnOrName) -> Column:
    """Return the number of stops per kilometre of search radius."""
    return divide_to_two_decimals(as_column(n_stops) * 1000, as_column(radius_m))
