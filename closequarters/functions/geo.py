"""Distances, courses and map cells on a spherical Earth, in degrees, nautical miles and knots."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from closequarters.functions.columns import Operand, as_column, reusable

# Mean radius of the Earth, and the length of a nautical mile.
EARTH_RADIUS_NM = 3440.065
METERS_PER_NM = 1852.0

HALF_CIRCUMFERENCE_NM = math.pi * EARTH_RADIUS_NM
NM_PER_DEGREE = HALF_CIRCUMFERENCE_NM / 180
# The plane sailing approximation treats one minute of latitude as exactly one nautical mile.
CHART_NM_PER_DEGREE = 60.0
# Added to every search bound, so that floating-point error never excludes a point on the boundary.
MARGIN_DEGREES = 1e-6
MARGIN_NM = MARGIN_DEGREES * NM_PER_DEGREE

MAP_CELL_DEGREES = 0.02


@reusable
def haversine_nm(
    lat_1: Operand, lon_1: Operand, lat_2: Operand, lon_2: Operand
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lat_1, lon_1, lat_2, lon_2 = map(as_column, (lat_1, lon_1, lat_2, lon_2))
    cos_product = F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2))
    half_chord = F.sqrt(
        _haversine_of_angle(lat_2 - lat_1)
        + cos_product * _haversine_of_angle(lon_2 - lon_1)
    )
    # For antipodal points, rounding can push the half chord slightly above 1, where asin returns NaN.
    return F.nanvl(
        F.asin(half_chord) * (2 * EARTH_RADIUS_NM), F.lit(HALF_CIRCUMFERENCE_NM)
    )


def _haversine_of_angle(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) * 0.5), 2.0)


def point_distance_nm(lat_1: float, lon_1: float, lat_2: float, lon_2: float) -> float:
    """Compute ``haversine_nm`` on Python floats, for use in ordered scans."""
    north = math.sin(math.radians(lat_2 - lat_1) / 2)
    east = math.sin(math.radians(lon_2 - lon_1) / 2)
    cos_product = math.cos(math.radians(lat_1)) * math.cos(math.radians(lat_2))
    half_chord = math.sqrt(north * north + cos_product * (east * east))
    return math.asin(min(half_chord, 1.0)) * (2 * EARTH_RADIUS_NM)


def array_distance_nm(
    lat_1: np.ndarray, lon_1: np.ndarray, lat_2: np.ndarray, lon_2: np.ndarray
) -> np.ndarray:
    """Compute ``haversine_nm`` element-wise on NumPy arrays."""
    north = np.sin(np.radians(lat_2 - lat_1) / 2)
    east = np.sin(np.radians(lon_2 - lon_1) / 2)
    cos_product = np.cos(np.radians(lat_1)) * np.cos(np.radians(lat_2))
    half_chord = np.sqrt(north * north + cos_product * (east * east))
    return np.arcsin(np.minimum(half_chord, 1.0)) * (2 * EARTH_RADIUS_NM)


def earth_centered_nm(lat: Operand, lon: Operand) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centered x, y and z. On each axis, two points differ by at most their distance."""
    lat = F.radians(as_column(lat))
    lon = F.radians(as_column(lon))
    axis_distance = F.cos(lat) * EARTH_RADIUS_NM
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_NM,
    )


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle to [-180, 180]. Angles already in that range are preserved exactly."""
    return angle - F.rint(angle / 360.0) * 360.0


def in_bounding_box(center_lat: float, center_lon: float, radius_nm: float) -> Column:
    """Check whether ``lat`` and ``lon`` are within the minimum bounding box of a circle.

    Uses only comparisons with literals, which can be pushed down to a Parquet scan. The box
    may cross the antimeridian, and spans all longitudes if the circle contains a pole.
    """
    half_height = max(radius_nm, 0.0) / NM_PER_DEGREE + MARGIN_DEGREES
    in_lat_range = F.col("lat").between(
        center_lat - half_height, center_lat + half_height
    )
    if abs(center_lat) + half_height >= 90:
        return in_lat_range
    sin_half_width = math.sin(math.radians(half_height)) / math.cos(
        math.radians(center_lat)
    )
    half_width = math.degrees(math.asin(min(sin_half_width, 1.0)))
    west = center_lon - half_width
    east = center_lon + half_width
    lon = F.col("lon")
    if west <= -180:
        return in_lat_range & ((lon <= east) | (lon >= west + 360))
    if east >= 180:
        return in_lat_range & ((lon >= west) | (lon <= east - 360))
    return in_lat_range & lon.between(west, east)


@reusable
def chart_position(
    lat: Operand, lon: Operand, center_lat: Operand, center_lon: Operand
) -> tuple[Column, Column]:
    """Return nautical miles east and north of the center, in an equirectangular projection true to scale there."""
    lat, lon, center_lat, center_lon = map(
        as_column, (lat, lon, center_lat, center_lon)
    )
    nm_per_lon_degree = F.cos(F.radians(center_lat)) * CHART_NM_PER_DEGREE
    return (
        wrap_degrees(lon - center_lon) * nm_per_lon_degree,
        (lat - center_lat) * CHART_NM_PER_DEGREE,
    )


def chart_to_lat_lon(
    east: Column, north: Column, center_lat: Operand, center_lon: Operand
) -> tuple[Column, Column]:
    """Convert a ``chart_position`` back to latitude and longitude."""
    center_lat = as_column(center_lat)
    center_lon = as_column(center_lon)
    nm_per_lon_degree = F.cos(F.radians(center_lat)) * CHART_NM_PER_DEGREE
    return center_lat + north / CHART_NM_PER_DEGREE, wrap_degrees(
        center_lon + east / nm_per_lon_degree
    )


@reusable
def distance_key(distance_nm: Operand) -> Column:
    """Round a distance to an integer sort key in 1e-9 nautical miles, so floating-point noise does not affect order."""
    return F.floor(as_column(distance_nm) * 1e9 + 0.5)


@reusable
def speed_knots(distance_nm: Operand, seconds: Operand) -> Column:
    """Return the average speed for a distance and duration, or null if the duration is zero."""
    return F.try_divide(as_column(distance_nm), as_column(seconds) / 3600.0)


def is_valid_course(cog: Operand) -> Column:
    """Check whether a course over ground is in [0, 360). Transmitters send 360 for 'not available'."""
    cog = as_column(cog)
    return (cog >= 0) & (cog < 360)


@reusable
def velocity_knots(sog: Operand, cog: Operand) -> tuple[Column, Column]:
    """Return the east and north velocity components for a speed and course."""
    sog = as_column(sog)
    course = F.radians(as_column(cog))
    return sog * F.sin(course), sog * F.cos(course)


def course_difference(cog_1: Operand, cog_2: Operand) -> Column:
    """Return the smaller angle between two courses, from 0 to 180 degrees."""
    return F.abs(wrap_degrees(as_column(cog_1) - as_column(cog_2)))


def map_cell(
    lat: Operand = "lat", lon: Operand = "lon", degrees: float = MAP_CELL_DEGREES
) -> list[Column]:
    """Return a point's ``lat_cell`` and ``lon_cell`` on the regular latitude/longitude grid used for maps."""
    return [
        F.floor(as_column(lat) / degrees).alias("lat_cell"),
        F.floor(as_column(lon) / degrees).alias("lon_cell"),
    ]
