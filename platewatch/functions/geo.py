"""Geospatial distance and indexing functions.

Results report great-circle miles rounded to hundredths. Indexes use *chord lengths*, Euclidean
distances between points on the unit sphere: they preserve great-circle ordering, need no
trigonometry, and have no discontinuity at the poles or the antimeridian.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.schemas import DOUBLE, LONG, MILES

# The Earth radius and conversion factor used for all published distances.
EARTH_RADIUS_METERS = 6378168
MILES_PER_METER = 0.0006213712

EARTH_RADIUS_MILES = EARTH_RADIUS_METERS * MILES_PER_METER
# The distance to the antipode, in hundredths of a mile.
MAX_DISTANCE_HUNDREDTHS = round(100 * math.pi * EARTH_RADIUS_MILES)

_Z_ORDER_STEPS = 2**30


def great_circle_meters(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the haversine distance between two points in degrees; null if any input is null."""
    lat1, lon1, lat2, lon2 = (
        F.radians(coord.cast(DOUBLE)) for coord in (lat1, lon1, lat2, lon2)
    )
    lat_term = F.pow(F.sin((lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin((lon2 - lon1) / 2), 2) * F.cos(lat1) * F.cos(lat2)
    half_chord = F.sqrt(F.abs(lat_term + lon_term))
    # least() ignores nulls, so it would put rows without coordinates at the antipode.
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2.0 * EARTH_RADIUS_METERS
    )


def distance_hundredths(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the distance in integer hundredths of a mile, rounded half up."""
    return F.floor(
        great_circle_meters(lat1, lon1, lat2, lon2) * MILES_PER_METER * 100 + 0.5
    )


def floor_to_hundredths(miles: float) -> int:
    """Convert ``miles`` to integer hundredths of a mile, rounding down."""
    return math.floor(miles * 100 + 1e-9)


def hundredths_to_miles(hundredths: Column) -> Column:
    """Convert integer hundredths of a mile to ``decimal(10,2)`` miles."""
    return (hundredths.cast("decimal(10,0)") * F.lit(Decimal("0.01"))).cast(MILES)


def miles_apart(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the distance in miles as ``decimal(10,2)``."""
    return hundredths_to_miles(distance_hundredths(lat1, lon1, lat2, lon2))


def has_coordinates() -> Column:
    """True where both ``latitude`` and ``longitude`` are non-null."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def has_valid_coordinates() -> Column:
    """True where ``latitude`` and ``longitude`` are in range. Null and NaN are invalid."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """Convert latitude and longitude to x, y and z on the unit sphere."""
    lat_rad = F.radians(latitude.cast(DOUBLE))
    lon_rad = F.radians(longitude.cast(DOUBLE))
    return [
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    ]


def unit_vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Invert ``unit_vector``, returning latitude and longitude within their valid ranges."""
    return F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x))


def miles_to_chord(miles: float) -> float:
    """Convert great-circle miles to a chord length on the unit sphere."""
    return 2 * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2)


def chord_to_hundredths(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance in rounded hundredths of a mile.

    An out-of-range chord (longer than 3) maps to more than ``MAX_DISTANCE_HUNDREDTHS``.
    """
    half_chord = F.greatest(chord / 2, F.lit(0.0))
    half_angle = F.asin(F.least(half_chord, F.lit(1.0))) + (half_chord > 1.5).cast(
        DOUBLE
    )
    return F.floor(half_angle * (200 * EARTH_RADIUS_MILES) + 0.5)


def z_order_code(latitude: Column, longitude: Column) -> Column:
    """Return the Z-order (Morton) code of a point; close codes usually mean nearby points."""

    def spread_bits(degrees: Column) -> Column:
        cell_index = F.pmod(
            F.floor((degrees.cast(DOUBLE) + 180) / 360 * _Z_ORDER_STEPS), _Z_ORDER_STEPS
        )
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return F.conv(F.bin(cell_index), 4, 10).cast(LONG)

    return spread_bits(latitude) * 2 + spread_bits(longitude)


def z_order_range(
    latitude: Column, longitude: Column, radius_hundredths: Column
) -> Column:
    """Return the ``least`` and ``greatest`` Z-order bounds for points within a rounded radius.

    Codes increase with both coordinates, so the bounds are two corners of the circle's bounding
    box. The range is null if that box comes near a pole or the antimeridian.
    """
    lat_delta = F.degrees((radius_hundredths + 1) / (100 * EARTH_RADIUS_MILES))
    max_abs_lat = F.abs(latitude) + lat_delta
    lon_delta = lat_delta / F.cos(F.radians(max_abs_lat))
    bounds = F.struct(
        z_order_code(latitude - lat_delta, longitude - lon_delta).alias("least"),
        z_order_code(latitude + lat_delta, longitude + lon_delta).alias("greatest"),
    )
    return F.when(
        (max_abs_lat < 89.99) & (F.abs(longitude) + lon_delta < 179.99), bounds
    )
