"""Station and fleet jobs: the directory of stations, travel times between them, daily demand forecasts, and the use of the fleet."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.scalar import wall_clock_micros
from tripwright.operators import linear as L
from tripwright.operators.ordered import running_sum
from tripwright.plans.duration import save_model
from tripwright.plans.trips import cleaned_trips, plausible_trips, trips_once
from tripwright.session import cut_lineage, job_path, load
from tripwright.sources.files import save_table

PAIR = ["start_station_id", "end_station_id"]


# ---------------------------------------------------------------------------------------
# The station directory.


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per station: its most frequent name and position, and the trips it starts and ends.

    Names are compared after white space is tidied.  Mentions are counted once per spelling
    and position, so a busy station reaches later steps as a few rows.
    """
    sides = [
        F.struct(
            F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_station_name").alias("raw"),
            F.col(f"{side}_station_latitude").alias("latitude"), F.col(f"{side}_station_longitude").alias("longitude"),
            F.lit(int(side == "start")).alias("started"),
        )
        for side in ("start", "end")
    ]
    mentions = trips.select(F.explode(F.array(*sides)).alias("m")).select("m.*").where("station_id IS NOT NULL")
    name = F.nullif(F.trim(F.regexp_replace("raw", r"[ \t\r\n]+", " ")), F.lit(""))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    position = F.when(placed, F.struct("latitude", "longitude"))
    counts = cut_lineage(
        mentions.select("station_id", name.alias("name"), position.alias("position"), "started")
        .groupBy("station_id", "name", "position")
        .agg(F.sum("started").alias("starts"), F.sum(1 - F.col("started")).alias("ends"))
    )

    def most_frequent(c: str) -> DataFrame:
        per_value = counts.where(F.col(c).isNotNull()).groupBy("station_id", c).agg(F.sum(F.col("starts") + F.col("ends")).alias("n"))
        return per_value.groupBy("station_id").agg(F.min(F.struct(-F.col("n"), F.col(c))).getField(c).alias(c))

    traffic = counts.groupBy("station_id").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    joined = traffic.join(most_frequent("name"), "station_id", "left").join(most_frequent("position"), "station_id", "left")
    return joined.select("station_id", "name", "position.latitude", "position.longitude", "starts", "ends")


def build_station_directory(spark: SparkSession, sf_dir: str, table: str = "station_directory") -> DataFrame:
    """Derive the station directory from the trips and save it as a table."""
    save_table(station_directory(trips_once(load(spark, sf_dir, "bike_trips"))), table, job_path(spark, "tables", table))
    return spark.table(table)


STATION_DIRECTORY_SQL = r"""
WITH t AS (SELECT DISTINCT * FROM bike_trips),
m AS (
  SELECT start_station_id AS station_id, start_station_name AS raw, start_station_latitude AS latitude,
         start_station_longitude AS longitude, 1 AS started FROM t
  UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, 0 FROM t
),
c AS (SELECT *, nullif(trim(regexp_replace(raw, '[ \t\r\n]+', ' ', 'g')), '') AS name FROM m WHERE station_id IS NOT NULL),
names AS (
  SELECT station_id, name FROM c WHERE name IS NOT NULL GROUP BY station_id, name
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, name) = 1
),
places AS (
  SELECT station_id, latitude, longitude FROM c
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  GROUP BY station_id, latitude, longitude
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, latitude, longitude) = 1
),
traffic AS (SELECT station_id, sum(started) AS starts, sum(1 - started) AS ends FROM c GROUP BY station_id)
SELECT station_id, name, latitude, longitude, starts, ends
FROM traffic LEFT JOIN names USING (station_id) LEFT JOIN places USING (station_id)
"""


# ---------------------------------------------------------------------------------------
# Expected travel times.

# Without any trip to learn from, rides are taken to go at 15 km/h (0.24 seconds a metre).
SECONDS_PER_METRE = 0.24


def travel_times(trips: DataFrame, routes: DataFrame, model: PipelineModel) -> DataFrame:
    """Expected seconds of every route and hour: the model's time, moved towards the trips seen there.

    The model's time counts as much as one trip, so routes without trips get it unchanged.
    """
    hours = routes.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    seen = trips.groupBy(*PAIR, F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_duration").alias("ridden")
    )
    joined = model.transform(hours).join(seen, [*PAIR, "hour"], "left")
    n = F.coalesce("trips", F.lit(0))
    seconds = (F.col("expected") + F.coalesce("ridden", F.lit(0))) / (n + 1)
    return joined.select(*PAIR, "hour", n.cast("bigint").alias("trips"), seconds.alias("seconds"))


def estimate_travel_times(spark: SparkSession, sf_dir: str, table: str = "travel_times", model_path: str | None = None) -> DataFrame:
    """Learn ride times from trips and route lengths, and save the expected time of every route and hour."""
    routes = load(spark, sf_dir, "station_distance").dropDuplicates(PAIR).where("start_station_id <> end_station_id")
    routes = routes.withColumn("metres", F.coalesce(F.nanvl("real_distance", F.lit(None)), F.lit(0.0))).select(*PAIR, "metres")
    trips = plausible_trips(cleaned_trips(spark, sf_dir), routes).select(*PAIR, "start_time", "trip_duration")
    trips = cut_lineage(trips)
    fit = L.solve_ridge(L.gram(trips.join(routes, PAIR), "trip_duration", ["metres"]), 0.0)
    intercept, slope = (0.0, SECONDS_PER_METRE) if fit is None else (float(fit[0]), float(fit[1][0]))
    statement = f"SELECT *, greatest(1D, {intercept!r}D + {slope!r}D * metres) AS expected FROM __THIS__"
    path = model_path or job_path(spark, "models", "travel_times")
    save_model(PipelineModel(stages=[SQLTransformer(statement=statement)]), path)
    save_table(travel_times(trips, routes, PipelineModel.load(path)), table, job_path(spark, "tables", table))
    return spark.table(table)


# ---------------------------------------------------------------------------------------
# Daily demand per station.

# Earlier days whose total sets the level and the weekly pattern of the forecast.
RECENT_DAYS = 56


def forecast_station_demand(spark: SparkSession, sf_dir: str, days: int = 28, model_path: str | None = None) -> DataFrame:
    """Forecast the trips that each station starts on each of the last ``days`` dates from earlier dates alone.

    A station's mean per earlier day is scaled by how busy recent days of the same weekday
    were for all stations together.  Days without trips count as zero.
    """
    trips = trips_once(load(spark, sf_dir, "bike_trips")).where("start_station_id IS NOT NULL AND start_time IS NOT NULL")
    daily = cut_lineage(trips.groupBy("start_station_id", F.to_date("start_time").alias("date")).agg(F.count(F.lit(1)).alias("trips")))
    span = daily.agg(F.min("date").alias("first"), F.date_sub(F.max("date"), days - 1).alias("cut"))
    dated = daily.crossJoin(F.broadcast(span))  # one row
    earlier = dated.where("date < cut")
    means = earlier.groupBy("start_station_id").agg((F.sum("trips") / F.first(F.date_diff("cut", "first"))).alias("mean_trips"))

    recent = F.col("date") >= F.greatest(F.col("first"), F.date_sub("cut", RECENT_DAYS))
    totals = earlier.agg(
        (F.sum("trips") / F.first(F.date_diff("cut", "first"))).alias("usual"),
        F.first(F.least(F.date_diff("cut", "first"), F.lit(RECENT_DAYS))).alias("recent_days"),
        *(F.sum(F.when(recent & (F.weekday("date") == d), F.col("trips")).otherwise(0)).alias(f"day_{d}") for d in range(7)),
    ).first()
    levels = [1.0] * 7
    if totals["usual"] and totals["recent_days"] >= 7 * 4:
        levels = [7 * totals[f"day_{d}"] / totals["recent_days"] / totals["usual"] for d in range(7)]
    cases = " ".join(f"WHEN {d} THEN {level!r}D" for d, level in enumerate(levels))
    path = model_path or job_path(spark, "models", "station_demand")
    statement = f"SELECT *, mean_trips * CASE weekday(date) {cases} END AS forecast FROM __THIS__"
    save_model(PipelineModel(stages=[SQLTransformer(statement=statement)]), f"{path}/levels")
    means.write.mode("overwrite").parquet(f"{path}/stations")

    dates = span.select(F.explode(F.sequence("cut", F.date_add("cut", days - 1))).alias("date"))
    grid = spark.read.parquet(f"{path}/stations").crossJoin(F.broadcast(dates))  # ``days`` rows
    forecast = PipelineModel.load(f"{path}/levels").transform(grid)
    return forecast.join(daily, ["start_station_id", "date"], "left").select(
        "start_station_id", "date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "forecast"
    )


# ---------------------------------------------------------------------------------------
# Use of the fleet.

HOUR = 3_600_000_000


def fleet_use_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rides started, bikes used, riding time and most rides at once, for every hour with a ride under way.

    Rides are counted per hour and bike first, so a busy hour spreads over tasks.  How many are
    under way at once follows from a running total of starts less ends over all times.
    """
    trips = trips_once(load(spark, sf_dir, "bike_trips")).select("bike_id", wall_clock_micros("start_time").alias("began"), wall_clock_micros("stop_time").alias("ended"))
    trips = cut_lineage(trips.where(F.col("ended") > F.col("began")))

    def hour_of(micros: Column) -> Column:
        return F.floor(micros / F.lit(HOUR)).cast("bigint")

    begins = F.col("hour") * HOUR
    within = F.least(F.col("ended"), begins + HOUR) - F.greatest(F.col("began"), begins)
    touched = trips.select("*", F.explode(F.sequence(hour_of(F.col("began")), hour_of(F.col("ended") - 1))).alias("hour"))
    by_bike = touched.groupBy("hour", "bike_id").agg(
        F.count_if(F.col("began") >= begins).alias("started"), F.count_if(F.col("began") <= begins).alias("at_start"), F.sum(within).alias("micros")
    )
    by_hour = by_bike.groupBy("hour").agg(F.sum("started").alias("started"), F.count("bike_id").alias("bikes"), F.sum("micros").alias("micros"), F.sum("at_start").alias("at_start"))

    moments = F.array(F.struct(F.col("began").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ended").alias("at"), F.lit(-1).alias("change")))
    changes = cut_lineage(trips.select(F.inline(moments)).groupBy("at").agg(F.sum("change").alias("change")))
    levels = running_sum(changes, "at", ["change"])
    most = levels.groupBy(hour_of(F.col("at")).alias("hour")).agg(F.max(F.col("before_change") + F.col("change")).alias("most"))
    return by_hour.join(most, "hour", "left").select(
        F.expr("TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, CAST(hour AS INT))").alias("hour_start"), "started", "bikes",
        (F.col("micros") / 1_000_000).alias("ride_seconds"), F.greatest("at_start", "most").alias("most_at_once"),
    )


FLEET_USE_BY_HOUR_SQL = """
WITH t AS (
  SELECT bike_id, start_time AS a, stop_time AS b FROM (SELECT DISTINCT * FROM bike_trips) AS d WHERE stop_time > start_time
), h AS (
  SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM t
), m AS (
  SELECT date_trunc('hour', moment) AS hour_start, max(level) AS most
  FROM (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS level
        FROM (SELECT a AS moment, 1 AS change FROM t UNION ALL SELECT b, -1 FROM t) AS c GROUP BY moment) AS l
  GROUP BY 1
)
SELECT hour_start, count(*) FILTER (WHERE a >= hour_start) AS started, count(DISTINCT bike_id) AS bikes,
       sum(epoch_us(least(b, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour_start))) / 1000000 AS ride_seconds,
       greatest(count(*) FILTER (WHERE a <= hour_start), max(most)) AS most_at_once
FROM h LEFT JOIN m USING (hour_start) GROUP BY hour_start
"""
