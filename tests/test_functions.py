"""Column functions and CSV parsing on small made-up rows, odd rows included."""

import math

from pyspark.sql import functions as F

from tripwright.functions import day_part, haversine, positive_flag, seconds_between
from tripwright.sources.trip_csv import parse_trip_lines


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(40.0, -74.0, 41.0, -74.0), (0.0, 0.0, 0.0, 0.0), (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    out = [r[0] for r in df.select(haversine("a", "b", "c", "d")).collect()]
    assert abs(out[0] - 6372.797 * math.radians(1.0)) < 1e-9 and out[1] == 0.0 and out[2] is None


def test_day_part_bounds_and_flags(spark):
    df = spark.createDataFrame([(h, float(t) if t is not None else None) for h, t in [(6, 1), (7, 0), (10, None), (11, -1), (15, 2), (16, 0), (19, 0), (20, 0)]], "h int, tip double")
    df = df.union(spark.createDataFrame([(0, float("nan"))], "h int, tip double"))
    got = [(r[0], r[1]) for r in df.select(day_part("h"), positive_flag("tip")).collect()]
    assert [g[0] for g in got] == ["Night", "AMRush", "AMRush", "Afternoon", "Afternoon", "PMRush", "PMRush", "Night", "Night"]
    assert [g[1] for g in got] == [1, 0, 0, 0, 1, 0, 0, 0, 0]


def test_seconds_truncate(spark):
    df = spark.createDataFrame([("2018-05-01 00:00:00.9", "2018-05-01 00:00:30.1")], "a string, b string").select(
        F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b"))
    assert df.select(seconds_between("a", "b")).first()[0] == 29
    far = spark.sql("SELECT TIMESTAMP'1950-01-01 00:00:00' AS a, TIMESTAMP'2050-01-01 00:00:00' AS b")
    assert far.select(seconds_between("a", "b")).first()[0] is None


def test_parse_dirty_lines(spark):
    # made-up export lines: header, good, quoted comma, N/A duration, NULL year, 16 fields, truncated, empty
    header = '"Trip Duration","Start Time","Stop Time","Start Station ID","Start Station Name","Start Station Latitude","Start Station Longitude","End Station ID","End Station Name","End Station Latitude","End Station Longitude","Bike ID","User Type","Birth Year","Gender"'
    good = '351,"2019-07-01 01:08:55.6354","2019-07-01 01:14:47.3784",1407,"A St, Corner",40.7,-73.9,2528,"B St",40.71,-73.99,29933,"Subscriber",1990,2'
    lines = [
        ("f", 1, header), ("f", 2, good), ("f", 3, good.replace("351,", '"N/A",', 1)),
        ("f", 4, good.replace(",1990,", ",NULL,")), ("f", 5, good + ",extra"), ("f", 6, good[:40]), ("f", 7, ""),
        ("f", 8, header), ("f", 9, good.replace('"Subscriber",1990', '"",')), ("f", 10, "   "),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = {r["line_no"]: r for r in parse_trip_lines(df).collect()}
    assert [out[i]["status"] for i in range(1, 10)] == ["header", "good", "malformed", "malformed", "malformed", "malformed", "empty", "header", "good"]
    assert out[10]["status"] == "malformed"
    assert out[2]["start_station_name"] == "A St, Corner" and out[2]["trip_duration"] == 351
    assert str(out[2]["start_time"]) == "2019-07-01 01:08:55.635400"
    assert out[9]["usertype"] is None and out[9]["birth_year"] is None
