"""Scalar column expressions for trip features.

Everything here builds a Catalyst expression, so it stays inside whole-stage code generation
and constant arguments (units, seeds, bounds) are folded while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius (km) of the great-circle distance, and kilometres per statute mile.
EARTH_RADIUS_KM = 6372.797
KM_PER_MILE = 1.60934

# Pickup time bins by hour of day, bounds inclusive; any other hour is "Night".
DAY_PARTS = (("AMRush", 7, 10), ("Afternoon", 11, 15), ("PMRush", 16, 19))
NIGHT = "Night"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine(lat1, lon1, lat2, lon2, unit: str = "km", legacy: bool = False) -> Column:
    """Great-circle distance between two points given in degrees.

    Numeric strings are accepted (``try_cast``); a NULL or unparseable input gives NULL.
    ``unit="miles"`` divides by 1.60934, any other unit means kilometres.  ``legacy=True``
    reproduces the historical variant that takes the latitude cosines in degrees and gives
    NULL when the intermediate term leaves [0, 1).
    """
    la1, lo1, la2, lo2 = (_col(c).try_cast("double") for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(la2 - la1)
    dlon = F.radians(lo2 - lo1)
    if legacy:
        cos1, cos2 = F.cos(la1), F.cos(la2)
    else:
        cos1, cos2 = F.cos(F.radians(la1)), F.cos(F.radians(la2))
    a = F.pow(F.sin(dlat / 2), 2) + cos1 * cos2 * F.pow(F.sin(dlon / 2), 2)
    c = 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
    if legacy:
        c = F.when((a >= 0) & (a < 1), c)
    km = c * F.lit(EARTH_RADIUS_KM)
    return km / F.lit(KM_PER_MILE) if unit == "miles" else km


def speed_kmh(distance_km, seconds) -> Column:
    """Mean speed in km/h from a distance in km and a duration in seconds (NULL for 0 s)."""
    return F.try_divide(_col(distance_km) * 1000, _col(seconds).cast("double")) * 3.6


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; NULL where an int can't hold them."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).try_cast("int")


def wall_clock_micros(time) -> Column:
    """Microseconds from 1970 to a time, by the clock: no time zone moves or repeats an hour."""
    t = _col(time)
    seconds = F.datediff(t, F.lit("1970-01-01")).cast("bigint") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def day_part(hour) -> Column:
    """Pickup time bin of an hour of day (0-23)."""
    h = _col(hour)
    expr = None
    for name, lo, hi in DAY_PARTS:
        expr = (F.when if expr is None else expr.when)(h.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit(NIGHT))


def positive_flag(c) -> Column:
    """1 when the value is above 0, else 0 (NULL and NaN give 0)."""
    v = _col(c)
    return F.when((v > 0) & ~F.isnan(v), 1).otherwise(0).cast("int")


def binary_code(c, zero_value: str = "male") -> Column:
    """0 for an exact match of ``zero_value``, 1 for anything else, NULL included."""
    return F.when(_col(c) == F.lit(zero_value), 0).otherwise(1).cast("int")


def to_number(c, dtype: str) -> Column:
    """Parse text as ``dtype`` ignoring surrounding white space; unparseable text gives NULL."""
    return F.trim(_col(c)).try_cast(dtype)


def key_uniform(key, seed: int) -> Column:
    """Portable uniform number in [0, 1) decided by a key and a seed alone.

    The first 8 hex digits of md5("<seed>:<key>") divided by 2^32.  It does not depend on
    partitioning or row order, and SQL engines with md5 can reproduce it.
    """
    h = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), _col(key).cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("double") / F.lit(4294967296.0)


def row_uniform(seed: int, *cols) -> Column:
    """Uniform number in [0, 1) from the content of a row and a seed.

    For tables without a key: identical rows get identical numbers, which is harmless for
    sampling because exact copies are indistinguishable in the output.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))
