from conftest import assert_same
from pyspark.sql import functions as F

from tripwright.plans import trips as T


def test_trip_duration_by_gender(spark, sf_dir):
    assert_same(T.trip_duration_by_gender(spark, sf_dir), T.TRIP_DURATION_BY_GENDER_SQL, sf_dir)


def test_clean_trips(spark, sf_dir):
    df = T.clean_trips(spark, sf_dir)
    assert_same(df, T.CLEAN_TRIPS_SQL, sf_dir)
    assert df.where((F.col("male_gender") + F.col("female_gender") + F.col("unknown_gender")) > 1).count() == 0


def test_enrich_trips(spark, sf_dir):
    assert_same(T.enrich_trips(spark, sf_dir), T.ENRICH_TRIPS_SQL, sf_dir)


def test_trip_speed_by_hour(spark, sf_dir):
    assert_same(T.trip_speed_by_hour(spark, sf_dir), T.TRIP_SPEED_BY_HOUR_SQL, sf_dir)


def test_station_pair_distance(spark, sf_dir):
    assert_same(T.station_pair_distance(spark, sf_dir), T.STATION_PAIR_DISTANCE_SQL, sf_dir)


def test_trips_delivered_once_are_not_shuffled(spark, monkeypatch):
    # Made-up trips: number 7 came three times, and two rows lack a number.
    rows = spark.range(100, numPartitions=4).selectExpr("id AS trip_id", "concat('trip ', id) AS name", "spark_partition_id() AS part")
    copies = spark.createDataFrame([(7, "trip 7", 0), (7, "trip 7", 0), (None, "none", 0), (None, "none", 0)], "trip_id bigint, name string, part int")
    once = T.trips_once(rows.union(copies))
    found = sorted(((r["trip_id"] is None, r["trip_id"], r["name"]) for r in once.collect()), key=str)
    assert found == sorted([(False, k, f"trip {k}") for k in range(100)] + [(True, None, "none")], key=str)
    assert once.where("trip_id <> 7 AND part <> spark_partition_id()").count() == 0
    monkeypatch.setattr(T, "BROADCAST_MAX_ROWS", 0)
    assert sorted(((r["trip_id"] is None, r["trip_id"], r["name"]) for r in T.trips_once(rows.union(copies)).collect()), key=str) == found


def test_deduplicate_trips(spark, sf_dir):
    assert_same(T.deduplicate_trips(spark, sf_dir), T.DEDUPLICATE_TRIPS_SQL, sf_dir)


def test_samples_and_splits(spark, sf_dir):
    assert_same(T.sample_trips_fraction(spark, sf_dir), T.SAMPLE_TRIPS_FRACTION_SQL, sf_dir)
    assert_same(T.split_trips(spark, sf_dir), T.SPLIT_TRIPS_SQL, sf_dir)
    assert_same(T.assign_trip_folds(spark, sf_dir), T.ASSIGN_TRIP_FOLDS_SQL, sf_dir)


def test_sample_independent_of_storage(spark, sf_dir):
    a = T.sample_trips_fraction(spark, sf_dir, 0.05, 7).select("trip_id")
    src = spark.read.parquet(f"{sf_dir}/bike_trips.parquet").repartition(3)
    from tripwright.operators.sampling import sample_fraction
    b = sample_fraction(src.dropDuplicates(["trip_id"]), "trip_id", 7, 0.05).select("trip_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    small = T.sample_trips_fraction(spark, sf_dir, 0.01, 7).select("trip_id")
    assert small.exceptAll(a).count() == 0


def test_forward_fill_trips(spark, sf_dir):
    assert_same(T.forward_fill_trips(spark, sf_dir), T.FORWARD_FILL_TRIPS_SQL, sf_dir)


def test_partition_round_trip(spark, sf_dir):
    df = T.partition_trips_by_month(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/bike_trips.parquet")
    assert df.drop("year", "month").exceptAll(src).count() == 0
    assert src.exceptAll(df.drop("year", "month")).count() == 0
    assert df.where((F.col("year") != F.year("start_time")) | (F.col("month") != F.month("start_time"))).count() == 0


def test_ingest_trip_csv(spark, sf_dir):
    good = T.ingest_trip_csv(spark, sf_dir)
    lines = spark.read.parquet(f"{sf_dir}/bike_trip_lines.parquet")
    from tripwright.sources.trip_csv import parse_trip_lines
    parsed = parse_trip_lines(lines)
    assert parsed.count() == lines.count()
    assert good.count() == parsed.where("status = 'good'").count()
    assert good.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_build_score_requests(spark, sf_dir):
    import json
    df = T.build_score_requests(spark, sf_dir)
    rows = df.collect()
    total = sum(r["trips"] for r in rows)
    for r in rows[:50]:
        body = json.loads(r["payload"])
        assert list(body) == ["data", "method"] and body["method"] == "predict"
        assert len(body["data"]) == r["trips"] and all(len(x) == 5 for x in body["data"])
    assert '": ' not in rows[0]["payload"]
    eligible = T.trips_once(spark.read.parquet(f"{sf_dir}/bike_trips.parquet")).where(
        "start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND bike_id IS NOT NULL "
        "AND birth_year IS NOT NULL AND gender RLIKE '^[0-9]+$'"
    )
    assert total == eligible.count()


def test_station_hourly_demand(spark, sf_dir):
    df = T.station_hourly_demand(spark, sf_dir)
    assert_same(df, T.STATION_HOURLY_DEMAND_SQL, sf_dir)
    n = T.clean(T.trips_once(spark.read.parquet(f"{sf_dir}/bike_trips.parquet"))).count()
    tot = df.agg(F.sum("trips_started"), F.sum("trips_ended")).first()
    assert tot[0] == n and tot[1] == n


def test_calendar_generator_matches_given_calendar(spark, sf_dir):
    from tripwright.operators.prepare import calendar
    given = spark.read.parquet(f"{sf_dir}/calendar_days.parquet")
    made = calendar(spark, "2013-01-01", "2020-12-31")
    assert made.count() == given.count() + 4
    assert given.exceptAll(made.select(*given.columns)).count() == 0


def test_complete_calendar(spark, sf_dir):
    df = T.complete_calendar(spark, sf_dir)
    assert_same(df, T.COMPLETE_CALENDAR_SQL, sf_dir)
    assert df.where("generated").count() >= 1


def test_dummies_refuses_collisions(spark):
    import pytest
    from tripwright.operators.prepare import dummies
    # made-up rows: a category whose name is an existing column
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, b int")
    with pytest.raises(ValueError):
        dummies(df, "k")
    out = dummies(df, "k", ["a"]).collect()
    assert [r["a"] for r in out] == [1, 0, 0]


def test_latest_trips(spark, sf_dir):
    assert_same(T.latest_trips(spark, sf_dir), T.LATEST_TRIPS_SQL, sf_dir)
    trips = T.trips_once(spark.read.parquet(f"{sf_dir}/bike_trips.parquet")).count()
    assert T.latest_trips(spark, sf_dir, trips + 5).count() == trips
