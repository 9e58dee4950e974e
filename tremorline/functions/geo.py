"""Planar and spherical geometry, and the constant-velocity travel-time model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

# Earth model: km per degree of arc, and P- and S-wave speeds in km/s.
KM_PER_DEGREE = 111.1
P_SPEED = 6.0
S_SPEED = 3.5

# Default depth for a crustal earthquake whose depth is unknown.
TYPICAL_DEPTH_KM = 6.0

EARTH_RADIUS_KM = math.degrees(KM_PER_DEGREE)


def km_per_degree_east(latitude: Column | str) -> Column:
    """Return the length in km of one degree of longitude at the given latitude."""
    return KM_PER_DEGREE * cos(radians(latitude))


def offset_km(
    longitude: Column,
    latitude: Column,
    from_longitude: str = "longitude",
    from_latitude: str = "latitude",
) -> tuple[Column, Column]:
    """Return the planar east and north offsets in km from a reference point (the epicentre)."""
    east = km_per_degree_east(from_latitude) * (longitude - col(from_longitude))
    return east, KM_PER_DEGREE * (latitude - col(from_latitude))


def shift_epicentre(east_km: str, north_km: str) -> tuple[Column, Column]:
    """Shift ``longitude`` and ``latitude`` by an offset in km. Inverse of :func:`offset_km`."""
    longitude = col("longitude") + col(east_km) / km_per_degree_east("latitude")
    latitude = col("latitude") + col(north_km) / KM_PER_DEGREE
    return longitude.alias("longitude"), latitude.alias("latitude")


def squared_norm(*components: Column) -> Column:
    """Return the sum of a vector's squared components."""
    first, *rest = (component * component for component in components)
    return sum(rest, first)


def vector_norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(squared_norm(*components))


def wave_speed(phase: Column) -> Column:
    """Return the model speed of a P or S phase in km/s."""
    return when(phase == "P", P_SPEED).when(phase == "S", S_SPEED)


def map_cell(
    cells_per_degree: int | Column,
    longitude: str = "longitude",
    latitude: str = "latitude",
) -> tuple[Column, Column]:
    """Return ``cell_x`` and ``cell_y`` of the map cell containing a point."""
    return (
        floor(col(longitude) * cells_per_degree).try_cast("int").alias("cell_x"),
        floor(col(latitude) * cells_per_degree).try_cast("int").alias("cell_y"),
    )


def to_cartesian(
    longitude: str = "longitude", latitude: str = "latitude"
) -> list[Column]:
    """Convert a surface point to Earth-centred Cartesian coordinates in km.

    This avoids special cases at the poles and the antimeridian.
    """
    axis_distance = EARTH_RADIUS_KM * cos(radians(latitude))
    return [
        axis_distance * cos(radians(longitude)),
        axis_distance * sin(radians(longitude)),
        EARTH_RADIUS_KM * sin(radians(latitude)),
    ]


def arc_to_chord(arc_km: Column | float) -> Column:
    """Convert a great-circle distance to the straight-line chord length."""
    half_angle = least(lit(arc_km) / (2 * EARTH_RADIUS_KM), lit(math.pi / 2))
    return 2 * EARTH_RADIUS_KM * sin(half_angle)


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance. Inverse of :func:`arc_to_chord`."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def great_circle_km(
    longitude: str, latitude: str, other_longitude: str, other_latitude: str
) -> Column:
    """Return the great-circle distance between two points. Coordinates must be non-null."""
    coord_pairs = zip(
        to_cartesian(longitude, latitude), to_cartesian(other_longitude, other_latitude)
    )
    return chord_to_arc(vector_norm(*(a - b for a, b in coord_pairs)))
