"""Column-level functions: all return native Spark ``Column`` expressions (no Python UDFs)."""

from tripwright.functions.scalar import (
    EARTH_RADIUS_KM,
    KM_PER_MILE,
    binary_code,
    day_part,
    haversine,
    key_uniform,
    positive_flag,
    row_uniform,
    seconds_between,
    speed_kmh,
    to_number,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "KM_PER_MILE",
    "binary_code",
    "day_part",
    "haversine",
    "key_uniform",
    "positive_flag",
    "row_uniform",
    "seconds_between",
    "speed_kmh",
    "to_number",
]
