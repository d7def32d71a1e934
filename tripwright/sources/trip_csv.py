"""Typed parsing of raw monthly trip CSV exports held as text lines.

Lines are parsed with ``from_csv`` against a fixed positional schema rather than with the
CSV reader's ``DROPMALFORMED`` mode, whose result depends on which columns a later query
projects.  Here every line is classified once: header, empty, good or malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 15 positional fields of a trip export line and their types.
TRIP_FIELDS = [
    ("trip_duration", "int"),
    ("start_time", "timestamp_ntz"),
    ("stop_time", "timestamp_ntz"),
    ("start_station_id", "int"),
    ("start_station_name", "string"),
    ("start_station_latitude", "double"),
    ("start_station_longitude", "double"),
    ("end_station_id", "int"),
    ("end_station_name", "string"),
    ("end_station_latitude", "double"),
    ("end_station_longitude", "double"),
    ("bike_id", "int"),
    ("usertype", "string"),
    ("birth_year", "int"),
    ("gender", "string"),
]
_RAW_SCHEMA = ", ".join(f"`{n}` STRING" for n, _ in TRIP_FIELDS)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside double quotes."""
    outside = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(outside, ",", -1))


# Export timestamps: yyyy-MM-dd HH:mm:ss.SSSS, split into parts without exceptions.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}\.[0-9]{4})$"


def _typed(raw: Column, dtype: str) -> Column:
    if dtype == "string":
        return raw
    if dtype == "timestamp_ntz":
        part = [F.regexp_extract(raw, TIME_PATTERN, i) for i in range(1, 7)]
        return F.when(
            raw.rlike(TIME_PATTERN),
            F.try_make_timestamp_ntz(*[p.cast("int") for p in part[:5]], part[5].cast("decimal(8,6)")),
        )
    return raw.try_cast(dtype)


def parse_trip_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Classify and type every line.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  ``headers`` holds each file's first
    line as (``file_name``, ``header``); by default it is taken from ``lines`` itself (one
    row per file, so the join side is small).  The result keeps every line once with a
    ``status`` of ``header``, ``empty``, ``good`` or ``malformed``, the raw ``line`` and the
    15 typed columns (NULL unless good).  Each field is parsed once: the typed values are
    computed in one projection and both the status and the output read them.
    """
    if headers is None:
        headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    joined = lines.join(F.broadcast(headers), "file_name", "left")  # one short row per file
    parsed = F.from_csv(F.col("line"), _RAW_SCHEMA, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    raw = joined.select("file_name", "line_no", "line", "header", parsed.alias("_raw"), field_count(F.col("line")).alias("_nfields"))
    texts = {name: F.nullif(F.col(f"_raw.{name}"), F.lit("")) for name, _ in TRIP_FIELDS}
    typed = raw.select(
        "file_name", "line_no", "line", "header", "_nfields",
        *[texts[n].alias(f"_t_{n}") for n, _ in TRIP_FIELDS],
        *[_typed(texts[n], t).alias(n) for n, t in TRIP_FIELDS],
    )
    ok = F.col("_nfields") == len(TRIP_FIELDS)
    for name, _ in TRIP_FIELDS:
        ok = ok & (F.col(f"_t_{name}").isNull() | F.col(name).isNotNull())
    status = (
        F.when(F.col("line") == F.col("header"), "header")
        .when(F.col("line") == "", "empty")
        .when(ok, "good")
        .otherwise("malformed")
    )
    out = typed.withColumn("status", status)
    return out.select(
        "file_name", "line_no", "line", "status",
        *[F.when(F.col("status") == "good", F.col(n)).alias(n) for n, _ in TRIP_FIELDS],
    )
