import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from tripwright.operators.prepare import rename
from tripwright.plans import exports, stations
from tripwright.plans import trips as T
from tripwright.sources.files import read_csv, write_csv


def test_csv_exports_lose_nothing(spark, sf_dir):
    back = exports.publish_trip_csv(spark, sf_dir)
    source = T.trips_once(spark.read.parquet(f"{sf_dir}/bike_trips.parquet")).select(*back.columns)
    assert back.count() == source.count()
    assert back.subtract(source).count() == 0 and source.subtract(back).count() == 0


def test_csv_keeps_odd_texts(spark, tmp_path):
    # Made-up texts that are hard to write as CSV.
    texts = [None, "", " a ", 'say "hi"', "a,b", "back\\slash", "two\nlines", "é", '"', "\\", "NULL"]
    df = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "id int, `free text` string, part int")
    write_csv(df, str(tmp_path / "out"), header=True, partition_by=["part"])
    back = {int(r["id"]): r["free text"] for r in read_csv(spark, str(tmp_path / "out"), header=True).collect()}
    assert back == dict(enumerate(texts))


def test_renames_see_earlier_ones(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename(df, {"a": "c", "c": "d"}).columns == ["d", "b"]
    with pytest.raises(ValueError):
        rename(df, [("a", "c")])


def test_station_directory(spark, sf_dir):
    assert_same(stations.build_station_directory(spark, sf_dir), stations.STATION_DIRECTORY_SQL, sf_dir)


def test_travel_times_halve_the_error_of_the_mean(spark, sf_dir):
    times = stations.estimate_travel_times(spark, sf_dir)
    cleaned = T.cleaned_trips(spark, sf_dir)
    routes = spark.read.parquet(f"{sf_dir}/station_distance.parquet").dropDuplicates(stations.PAIR)
    ridden = T.plausible_trips(cleaned, routes).where("start_station_id <> end_station_id").withColumn("hour", F.hour("start_time"))
    assert times.count() == 24 * routes.where("start_station_id <> end_station_id").count()
    assert times.where("seconds IS NULL OR seconds <= 0").count() == 0
    assert times.agg(F.sum("trips")).first()[0] == ridden.count()
    mean = ridden.agg(F.avg("trip_duration")).first()[0]
    errors = ridden.join(times, [*stations.PAIR, "hour"]).agg(
        F.avg(F.abs(F.col("trip_duration") - F.col("seconds"))), F.avg(F.abs(F.col("trip_duration") - mean))
    ).first()
    assert errors[0] <= errors[1] / 2


def test_demand_forecast_beats_the_mean(spark, sf_dir):
    forecast = stations.forecast_station_demand(spark, sf_dir)
    trips = T.trips_once(spark.read.parquet(f"{sf_dir}/bike_trips.parquet")).where("start_station_id IS NOT NULL")
    first, last = trips.agg(F.min(F.to_date("start_time")), F.max(F.to_date("start_time"))).first()
    earlier = trips.where(F.to_date("start_time") <= F.date_sub(F.lit(last), 28))
    n_stations = earlier.select("start_station_id").distinct().count()
    assert forecast.count() == 28 * n_stations
    assert forecast.where("forecast IS NULL OR forecast < 0").count() == 0
    mean = earlier.count() / n_stations / ((last - first).days + 1 - 28)
    errors = forecast.agg(F.avg((F.col("trips") - F.col("forecast")) ** 2), F.avg((F.col("trips") - mean) ** 2)).first()
    assert errors[0] <= errors[1]


def test_station_jobs_over_no_trips(spark, sf_dir, tmp_path):
    for name in ("bike_trips", "station_distance", "calendar_days"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (exports.publish_trip_csv, stations.build_station_directory, stations.estimate_travel_times, stations.forecast_station_demand):
        assert job(spark, str(tmp_path)).count() == 0


def test_fleet_use(spark, sf_dir):
    assert_same(stations.fleet_use_by_hour(spark, sf_dir), stations.FLEET_USE_BY_HOUR_SQL, sf_dir)
