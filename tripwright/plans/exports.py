"""Publish trips as monthly CSV exports and load such exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.prepare import rename
from tripwright.plans.trips import TRIP_COLUMNS, trips_once
from tripwright.session import job_path, load
from tripwright.sources.files import read_csv, write_csv

# Names that the exporter spells in its own way; in all others blanks stand for underscores.
EXPORT_NAMES = {"trip_duration": "tripduration", "start_time": "starttime", "stop_time": "stoptime", "bike_id": "bikeid"}
MONTH = "start month"


def export_names(columns: list[str]) -> dict[str, str]:
    """The exporter's name of each column."""
    return {c: EXPORT_NAMES.get(c, c.replace("_", " ")) for c in columns}


def publish_trip_csv(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Write the trips as CSV files, a folder for each start month, and load them back by header name.

    Without trips there are no files, and the result is empty.
    """
    source = load(spark, sf_dir, "bike_trips")
    trips = trips_once(source).select(*TRIP_COLUMNS)
    if source.isEmpty():
        return trips
    names = export_names(trips.columns)
    path = path or job_path(spark, "exports", "bike_trips")
    months = F.date_format("start_time", "yyyy-MM").alias(MONTH)
    write_csv(rename(trips.select("*", months), names), path, header=True, partition_by=[MONTH])
    back = rename(read_csv(spark, path, header=True), {new: old for old, new in names.items()})
    return back.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in trips.schema))
