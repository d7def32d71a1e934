"""Bike-trip jobs: ingest, de-duplicate, clean, enrich, summarise, partition and pack requests.

Every job reads whole tables and stays declarative, so Catalyst pushes filters and column
pruning into the Parquet scans and Spark plans the shuffles (partial aggregation on every
task before each exchange).  Dimension tables are broadcast only after their row count has
been checked; otherwise the join falls back to a shuffle join.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.functions.scalar import haversine, speed_kmh
from tripwright.operators.ordered import forward_fill
from tripwright.operators.prepare import BROADCAST_MAX_ROWS, broadcast_if_small, calendar, drop_missing, dummies, join_calendar
from tripwright.operators.profile import grouped_mean
from tripwright.operators.sampling import assign_folds, sample_fraction, split_label
from tripwright.session import RUN_ID, cut_lineage, job_path, load
from tripwright.sources.files import register_view, save_table, write_partitioned
from tripwright.sources.trip_csv import TRIP_FIELDS, parse_trip_lines

log = logging.getLogger(__name__)

TRIP_COLUMNS = ["trip_id"] + [n for n, _ in TRIP_FIELDS]
# Trip cleaning presets: longest kept duration (seconds) and the 0/1 flag columns.
MAX_TRIP_SECONDS = 3000
GENDER_FLAGS = (("unknown_gender", "0"), ("male_gender", "1"), ("female_gender", "2"))
USERTYPE_FLAGS = ("Subscriber", "Customer")
# Plausible cycling speeds in km/h, both bounds excluded.
SPEED_KMH_BOUNDS = (13.0, 32.0)
CALENDAR_COLUMNS = ["Day_of_month", "Day_of_week", "Month_Number", "Quarter_Number", "Week_of_month", "Year"]
REQUEST_FEATURES = ["start_station_id", "end_station_id", "bike_id", "birth_year", "gender"]
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def trips_once(trips: DataFrame) -> DataFrame:
    """One row per trip_id; repeated deliveries of a trip are identical rows.

    The numbers alone tell which trips were delivered repeatedly.  While these are few, only
    their rows are shuffled and all others stay where they are.
    """
    copied = trips.where("trip_id IS NOT NULL").groupBy("trip_id").agg((F.count(F.lit(1)) > 1).alias("_copied")).where("_copied")
    copied = cut_lineage(copied)
    if copied.count() > BROADCAST_MAX_ROWS:
        return trips.dropDuplicates(["trip_id"])
    marked = trips.join(F.broadcast(copied), "trip_id", "left").select(*trips.columns, "_copied")
    repeated = F.col("_copied").isNotNull() | F.col("trip_id").isNull()
    return marked.where(~repeated).union(marked.where(repeated).dropDuplicates(["trip_id"])).drop("_copied")


def gender_number(c: str = "gender"):
    """Gender code as an integer, NULL unless the text is a whole number."""
    return F.when(F.col(c).rlike(WHOLE_NUMBER), F.trim(F.col(c)).try_cast("int"))


# ---------------------------------------------------------------------------------------
# Mean duration per gender, with the view and table steps of a data-lake load.

TRIP_DURATION_BY_GENDER_SQL = """
SELECT gender, round(avg(trip_duration), 2) AS avg_trip_duration
FROM (SELECT DISTINCT trip_id, trip_duration, gender FROM bike_trips) AS t
GROUP BY gender
"""


def trip_duration_by_gender(spark: SparkSession, sf_dir: str, table: str = "bike_trips_lake") -> DataFrame:
    """Register the trips as a view, save them as a table and average duration per gender."""
    trips = load(spark, sf_dir, "bike_trips")
    register_view(trips, "bike_trips")
    save_table(trips, table, job_path(spark, "tables", table))
    saved = spark.table(table)
    return grouped_mean(trips_once(saved), ["gender"], "trip_duration", 2, "avg_trip_duration").select(
        F.col("gender").cast("string"), F.col("avg_trip_duration").cast("double")
    )


# ---------------------------------------------------------------------------------------
# Raw CSV lines to typed trips.


def split_trip_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed good rows, and malformed lines kept apart, of classified export lines."""
    good = parsed.where(F.col("status") == "good").select("file_name", F.col("line_no").cast("bigint"), *[n for n, _ in TRIP_FIELDS])
    bad = parsed.where(F.col("status") == "malformed").select("file_name", "line_no", "line")
    return good, bad


def ingest_trip_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed trips from the raw monthly exports; malformed lines go to a quarantine table.

    Lines are classified once and written by status to the shared folder; the typed rows,
    the quarantine and the NULL-usertype report all read that table, so the text is
    parsed a single time and the lineage is cut there.
    """
    lines = load(spark, sf_dir, "bike_trip_lines")
    path = job_path(spark, "ingest", "trip_lines")
    parse_trip_lines(lines).write.mode("overwrite").partitionBy("status").parquet(path)
    classified = spark.read.parquet(path)
    good = classified.where(F.col("status") == "good").select(
        "file_name", F.col("line_no").cast("bigint"), *[n for n, _ in TRIP_FIELDS]
    )
    null_users = good.agg(F.count_if(F.col("usertype").isNull())).first()[0]
    log.info("ingest_trip_csv: %d parsed rows have a NULL usertype; malformed lines in %s/status=malformed", null_users, path)
    return good


# ---------------------------------------------------------------------------------------
# Cleaning.


def clean(trips: DataFrame) -> DataFrame:
    """Drop incomplete, over-long, depot and zero-distance trips; flags replace gender and user type."""
    complete = drop_missing(trips)

    def at_origin(side: str):
        return (F.col(f"{side}_station_latitude") == 0) & (F.col(f"{side}_station_longitude") == 0)

    kept = complete.where((F.col("trip_duration") <= MAX_TRIP_SECONDS) & ~at_origin("start") & ~at_origin("end"))
    kept = dummies(kept, "gender", [v for _, v in GENDER_FLAGS], {v: n for n, v in GENDER_FLAGS})
    kept = dummies(kept, "usertype", list(USERTYPE_FLAGS))
    dist = haversine("start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude")
    out = kept.withColumn("distance_bwn_stations", dist).where(F.col("distance_bwn_stations") > 0)
    keep = [c for c in TRIP_COLUMNS if c not in ("usertype", "gender")]
    return out.select(*keep, *[n for n, _ in GENDER_FLAGS], *USERTYPE_FLAGS, "distance_bwn_stations")


def cleaned_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of cleaned trips, which is saved once per run for all jobs that read it."""
    table = cleaned_table(sf_dir)
    return spark.table(table) if spark.catalog.tableExists(table) else clean_trips(spark, sf_dir)


def cleaned_table(sf_dir: str) -> str:
    """Name of this run's table of cleaned trips from one data folder."""
    return f"clean_trips_{RUN_ID}_{hashlib.sha1(sf_dir.rstrip('/').encode()).hexdigest()[:12]}"


CLEAN_TRIPS_SQL = """
SELECT trip_id, trip_duration, start_time, stop_time, start_station_id, start_station_name,
       start_station_latitude, start_station_longitude, end_station_id, end_station_name,
       end_station_latitude, end_station_longitude, bike_id, birth_year,
       CASE WHEN gender = '0' THEN 1 ELSE 0 END AS unknown_gender,
       CASE WHEN gender = '1' THEN 1 ELSE 0 END AS male_gender,
       CASE WHEN gender = '2' THEN 1 ELSE 0 END AS female_gender,
       CASE WHEN usertype = 'Subscriber' THEN 1 ELSE 0 END AS Subscriber,
       CASE WHEN usertype = 'Customer' THEN 1 ELSE 0 END AS Customer,
       d AS distance_bwn_stations
FROM (
  SELECT *, 2 * atan2(sqrt(a), sqrt(1 - a)) * 6372.797 AS d
  FROM (
    SELECT *, pow(sin(radians(end_station_latitude - start_station_latitude) / 2), 2)
              + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
              * pow(sin(radians(end_station_longitude - start_station_longitude) / 2), 2) AS a
    FROM (SELECT DISTINCT * FROM bike_trips) AS u
    WHERE trip_duration IS NOT NULL AND start_time IS NOT NULL AND stop_time IS NOT NULL
      AND start_station_id IS NOT NULL AND start_station_name IS NOT NULL
      AND start_station_latitude IS NOT NULL AND NOT isnan(start_station_latitude)
      AND start_station_longitude IS NOT NULL AND NOT isnan(start_station_longitude)
      AND end_station_id IS NOT NULL AND end_station_name IS NOT NULL
      AND end_station_latitude IS NOT NULL AND NOT isnan(end_station_latitude)
      AND end_station_longitude IS NOT NULL AND NOT isnan(end_station_longitude)
      AND bike_id IS NOT NULL AND usertype IS NOT NULL AND birth_year IS NOT NULL AND gender IS NOT NULL
      AND trip_duration <= 3000
      AND NOT (start_station_latitude = 0 AND start_station_longitude = 0)
      AND NOT (end_station_latitude = 0 AND end_station_longitude = 0)
  ) AS f
) AS g
WHERE d > 0
"""


def clean_trips(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Clean the trips and save them as a table, by default the one that the enrichment and training jobs read."""
    table = table or cleaned_table(sf_dir)
    trips = trips_once(load(spark, sf_dir, "bike_trips"))
    null_users = trips.agg(F.count_if(F.col("usertype").isNull())).first()[0]
    log.info("clean_trips: %d trips have a NULL usertype before cleaning", null_users)
    save_table(clean(trips), table, job_path(spark, "tables", table))
    return spark.table(table)


def latest_trips(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` trips that started last, latest first, each once however often it was delivered.

    Start times and numbers alone say where the list ends.  Whole rows are read from that time on only.
    """
    trips, latest_first = load(spark, sf_dir, "bike_trips"), [F.col("start_time").desc(), F.col("trip_id").desc()]
    ends = trips.select("start_time", "trip_id").distinct().orderBy(*latest_first).limit(n).agg(F.min("start_time")).first()[0]
    found = trips_once(trips.where(F.col("start_time") >= F.lit(ends))).orderBy(*latest_first).limit(n)
    return found.select(F.row_number().over(Window.orderBy(*latest_first)).alias("position"), *TRIP_COLUMNS)


LATEST_TRIPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, trip_id DESC) AS INTEGER) AS position, {', '.join(TRIP_COLUMNS)}
FROM (SELECT DISTINCT * FROM bike_trips) AS t
ORDER BY position LIMIT 10
"""


# ---------------------------------------------------------------------------------------
# Enrichment with route distances and the calendar.


def plausible_trips(cleaned: DataFrame, distances: DataFrame) -> DataFrame:
    """Trips with a known route pair and a plausible speed."""
    pairs = distances.select("start_station_id", "end_station_id")
    # A semi join keeps each trip once however often its pair is listed.
    routed = cleaned.join(broadcast_if_small(pairs), ["start_station_id", "end_station_id"], "left_semi")
    lo, hi = SPEED_KMH_BOUNDS
    speed = speed_kmh(F.col("distance_bwn_stations"), F.col("trip_duration"))
    return routed.where((speed > lo) & (speed < hi))


def enrich(cleaned: DataFrame, distances: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips with a known route pair and a plausible speed, plus hour and calendar fields."""
    fast = plausible_trips(cleaned, distances).withColumns(
        {"hour": F.hour("start_time").cast("int"), "date": F.to_date("start_time")}
    )
    cal = calendar.select("Date", *CALENDAR_COLUMNS)
    joined = join_calendar(fast, cal, on="date", calendar_key="Date")
    return joined.select(
        "trip_id", "trip_duration", "start_station_id", "birth_year", *[n for n, _ in GENDER_FLAGS], *USERTYPE_FLAGS,
        "distance_bwn_stations", "hour", *CALENDAR_COLUMNS,
    )


def enriched_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrich(cleaned_trips(spark, sf_dir), load(spark, sf_dir, "station_distance"), load(spark, sf_dir, "calendar_days"))


def enrich_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips joined to route pairs and the calendar, with hour, plausible speeds only."""
    return enriched_trips(spark, sf_dir)


ENRICH_TRIPS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT c.trip_id, c.trip_duration, c.start_station_id, c.birth_year, c.unknown_gender, c.male_gender,
       c.female_gender, c.Subscriber, c.Customer, c.distance_bwn_stations,
       CAST(hour(c.start_time) AS INTEGER) AS hour, k.Day_of_month, k.Day_of_week, k.Month_Number,
       k.Quarter_Number, k.Week_of_month, k.Year
FROM c
LEFT JOIN calendar_days AS k ON k.Date = CAST(c.start_time AS DATE)
WHERE EXISTS (SELECT 1 FROM station_distance AS s
              WHERE s.start_station_id = c.start_station_id AND s.end_station_id = c.end_station_id)
  AND c.distance_bwn_stations * 1000 / c.trip_duration * 3.6 > 13
  AND c.distance_bwn_stations * 1000 / c.trip_duration * 3.6 < 32
"""


def trip_speed_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips, mean speed and mean duration per hour of day over the enriched trips."""
    e = enriched_trips(spark, sf_dir)
    return e.groupBy("hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(speed_kmh(F.col("distance_bwn_stations"), F.col("trip_duration"))).alias("avg_speed_kmh"),
        F.avg("trip_duration").cast("double").alias("avg_trip_duration"),
    )


TRIP_SPEED_BY_HOUR_SQL = f"""
WITH e AS ({ENRICH_TRIPS_SQL})
SELECT hour, count(*) AS trips, avg(distance_bwn_stations * 1000 / trip_duration * 3.6) AS avg_speed_kmh,
       avg(trip_duration) AS avg_trip_duration
FROM e GROUP BY hour
"""


# ---------------------------------------------------------------------------------------
# Station pairs: straight-line against route distance.


def station_pair_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per ridden station pair with a route: trips, mean great-circle km, route km, detour ratio.

    Trips are aggregated to pairs first (partial aggregation absorbs a hot station), so
    only one row per pair meets the distance table in the join.
    """
    trips = trips_once(load(spark, sf_dir, "bike_trips")).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    gc = haversine("start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude")
    pairs = trips.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(gc).alias("great_circle_km")
    )
    routes = load(spark, sf_dir, "station_distance").dropDuplicates(["start_station_id", "end_station_id"])
    joined = pairs.join(routes, ["start_station_id", "end_station_id"])
    route_km = F.col("real_distance") / 1000.0
    return joined.select(
        "start_station_id", "end_station_id", F.col("trips").cast("bigint"), "great_circle_km",
        route_km.alias("route_km"),
        F.when(F.col("great_circle_km") != 0, route_km / F.col("great_circle_km")).alias("detour_ratio"),
    )


STATION_PAIR_DISTANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
p AS (
  SELECT start_station_id, end_station_id, count(*) AS trips,
         avg(2 * atan2(sqrt(a), sqrt(1 - a)) * 6372.797) AS great_circle_km
  FROM (SELECT *, pow(sin(radians(end_station_latitude - start_station_latitude) / 2), 2)
                  + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
                  * pow(sin(radians(end_station_longitude - start_station_longitude) / 2), 2) AS a FROM t) AS x
  GROUP BY start_station_id, end_station_id
),
r AS (SELECT DISTINCT start_station_id, end_station_id, real_distance FROM station_distance)
SELECT p.start_station_id, p.end_station_id, p.trips, p.great_circle_km, r.real_distance / 1000.0 AS route_km,
       CASE WHEN p.great_circle_km <> 0 THEN r.real_distance / 1000.0 / p.great_circle_km END AS detour_ratio
FROM p JOIN r USING (start_station_id, end_station_id)
"""


# ---------------------------------------------------------------------------------------
# De-duplication, folder partitioning, repeatable samples.


def deduplicate(trips: DataFrame) -> DataFrame:
    """One row per trip_id with the number of rows that carried it."""
    others = [c for c in trips.columns if c != "trip_id"]
    return trips.groupBy("trip_id").agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select(*trips.columns, "copies")


def deduplicate_trips(spark: SparkSession, sf_dir: str, table: str = "trips_deduplicated") -> DataFrame:
    """Remove repeated deliveries and save the result as a table."""
    save_table(deduplicate(load(spark, sf_dir, "bike_trips")), table, job_path(spark, "tables", table))
    return spark.table(table)


DEDUPLICATE_TRIPS_SQL = """
SELECT trip_id, any_value(trip_duration) AS trip_duration, any_value(start_time) AS start_time,
       any_value(stop_time) AS stop_time, any_value(start_station_id) AS start_station_id,
       any_value(start_station_name) AS start_station_name, any_value(start_station_latitude) AS start_station_latitude,
       any_value(start_station_longitude) AS start_station_longitude, any_value(end_station_id) AS end_station_id,
       any_value(end_station_name) AS end_station_name, any_value(end_station_latitude) AS end_station_latitude,
       any_value(end_station_longitude) AS end_station_longitude, any_value(bike_id) AS bike_id,
       any_value(usertype) AS usertype, any_value(birth_year) AS birth_year, any_value(gender) AS gender,
       count(*) AS copies
FROM bike_trips GROUP BY trip_id
"""


def partition_trips_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the trips in year/month folders and read them back through a file glob."""
    path = job_path(spark, "partitioned", "bike_trips")
    trips = load(spark, sf_dir, "bike_trips").withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )
    write_partitioned(trips, path, ["year", "month"])
    back = spark.read.option("basePath", path).parquet(f"{path}/year=*/month=*/*.parquet")
    return back.select(*TRIP_COLUMNS, F.col("year").cast("int"), F.col("month").cast("int"))


def sample_trips_fraction(spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of trips decided by trip_id and seed."""
    return sample_fraction(trips_once(load(spark, sf_dir, "bike_trips")), "trip_id", seed, fraction)


def uniform_sql(key: str, seed: int) -> str:
    """SQL for the same key-and-seed uniform number as ``key_uniform``."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


SAMPLE_TRIPS_FRACTION_SQL = f"SELECT DISTINCT * FROM bike_trips WHERE {uniform_sql('trip_id', 42)} < 0.01"


def split_trips(spark: SparkSession, sf_dir: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 42) -> DataFrame:
    """Train or test side of every trip, decided by trip_id and seed."""
    trips = trips_once(load(spark, sf_dir, "bike_trips").select("trip_id"))
    return trips.select("trip_id", split_label("trip_id", seed, weights, ("train", "test")).alias("split"))


SPLIT_TRIPS_SQL = f"""
SELECT DISTINCT trip_id, CASE WHEN {uniform_sql('trip_id', 42)} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM bike_trips
"""


def assign_trip_folds(spark: SparkSession, sf_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """One of k folds per trip, decided by trip_id and seed."""
    return assign_folds(trips_once(load(spark, sf_dir, "bike_trips").select("trip_id")), "trip_id", seed, k)


ASSIGN_TRIP_FOLDS_SQL = f"""
SELECT DISTINCT trip_id, CAST(least(floor({uniform_sql('trip_id', 42)} * 5), 4) AS INTEGER) AS fold FROM bike_trips
"""


# ---------------------------------------------------------------------------------------
# Forward fill over the whole trip order.

FILL_COLUMNS = ["start_station_id", "end_station_id", "usertype", "birth_year", "gender"]


def forward_fill_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Carry the latest earlier known rider and station fields forward in trip_id order."""
    trips = trips_once(load(spark, sf_dir, "bike_trips").select("trip_id", *FILL_COLUMNS))
    return forward_fill(trips, FILL_COLUMNS, "trip_id").select("trip_id", *FILL_COLUMNS)


FORWARD_FILL_TRIPS_SQL = """
SELECT trip_id,
       last_value(start_station_id IGNORE NULLS) OVER w AS start_station_id,
       last_value(end_station_id IGNORE NULLS) OVER w AS end_station_id,
       last_value(usertype IGNORE NULLS) OVER w AS usertype,
       last_value(birth_year IGNORE NULLS) OVER w AS birth_year,
       last_value(gender IGNORE NULLS) OVER w AS gender
FROM (SELECT DISTINCT trip_id, start_station_id, end_station_id, usertype, birth_year, gender FROM bike_trips) AS t
WINDOW w AS (ORDER BY trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------------------------------
# Scoring requests built from trips.


def build_requests(trips: DataFrame, feature_cols: Sequence[str], keys: Sequence[str], order_by: str) -> DataFrame:
    """One JSON request per key group holding the feature rows in ``order_by`` order."""
    packed = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("o"), F.array(*feature_cols).alias("row")))).alias("rows"),
    )
    payload = F.to_json(F.struct(F.transform("rows", lambda r: r["row"]).alias("data"), F.lit("predict").alias("method")))
    return packed.select(*keys, F.col("trips").cast("bigint"), payload.alias("payload"))


def build_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """JSON scoring requests per start date and start station, rows in trip order."""
    trips = trips_once(load(spark, sf_dir, "bike_trips")).withColumns(
        {"gender_code": gender_number("gender"), "start_date": F.to_date("start_time")}
    )
    eligible = trips.where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull() & F.col("bike_id").isNotNull()
        & F.col("birth_year").isNotNull() & F.col("gender_code").isNotNull()
    )
    feats = ["start_station_id", "end_station_id", "bike_id", "birth_year", "gender_code"]
    return build_requests(eligible, feats, ["start_date", "start_station_id"], "trip_id")


# ---------------------------------------------------------------------------------------
# Station demand by hour.


def station_hourly_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned trips started and ended per station and hour of day, for rebalancing.

    Each trip contributes a start event and an end event from one stacked projection; the
    grouped sum is partially aggregated on every task, so a station that starts a large
    share of all trips never sends its rows to one task.
    """
    c = cleaned_trips(spark, sf_dir)
    events = c.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.hour("start_time").alias("hour"),
                         F.lit(1).alias("started"), F.lit(0).alias("ended")),
                F.struct(F.col("end_station_id").alias("station_id"), F.hour("stop_time").alias("hour"),
                         F.lit(0).alias("started"), F.lit(1).alias("ended")),
            )
        ).alias("e")
    ).select("e.*")
    return events.groupBy("station_id", "hour").agg(
        F.sum("started").cast("bigint").alias("trips_started"), F.sum("ended").cast("bigint").alias("trips_ended")
    ).withColumn("net_outflow", F.col("trips_started") - F.col("trips_ended"))


STATION_HOURLY_DEMAND_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
e AS (
  SELECT start_station_id AS station_id, hour(start_time) AS hour, 1 AS started, 0 AS ended FROM c
  UNION ALL
  SELECT end_station_id AS station_id, hour(stop_time) AS hour, 0 AS started, 1 AS ended FROM c
)
SELECT station_id, CAST(hour AS INTEGER) AS hour, CAST(sum(started) AS BIGINT) AS trips_started, CAST(sum(ended) AS BIGINT) AS trips_ended,
       CAST(sum(started) - sum(ended) AS BIGINT) AS net_outflow
FROM e GROUP BY station_id, hour
"""


# ---------------------------------------------------------------------------------------
# Calendar rows for every date the trips span.


def complete_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The calendar over the span of trip start dates, with generated rows where the given
    calendar lacks a date (``generated`` marks them)."""
    span = load(spark, sf_dir, "bike_trips").agg(
        F.min(F.to_date("start_time")).alias("lo"), F.max(F.to_date("start_time")).alias("hi")
    ).first()
    given = load(spark, sf_dir, "calendar_days")
    if span["lo"] is None:
        return given.limit(0).withColumn("generated", F.lit(False))
    made = calendar(spark, str(span["lo"]), str(span["hi"]))
    kept = given.join(made.select("Date"), "Date", "left_semi").withColumn("generated", F.lit(False))
    missing = made.join(given.select("Date"), "Date", "left_anti").withColumn("generated", F.lit(True))
    return kept.unionByName(missing)


COMPLETE_CALENDAR_SQL = """
WITH span AS (SELECT min(CAST(start_time AS DATE)) AS lo, max(CAST(start_time AS DATE)) AS hi FROM bike_trips),
days AS (SELECT CAST(d AS DATE) AS Date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d))
SELECT c.*, false AS generated FROM calendar_days AS c, span WHERE c.Date BETWEEN span.lo AND span.hi
UNION ALL
SELECT days.Date, strftime(days.Date, '%d/%m/%Y') AS Day, strftime(days.Date, '%A') AS Day_Name,
       CAST(day(days.Date) AS INTEGER) AS Day_of_month, CAST(isodow(days.Date) AS INTEGER) AS Day_of_week,
       strftime(days.Date, '%m') AS Month, strftime(days.Date, '%B') AS Month_Name,
       CAST(month(days.Date) AS INTEGER) AS Month_Number, CAST(quarter(days.Date) AS INTEGER) AS Quarter_Number,
       CAST(floor((day(days.Date) - 1) / 7) + 1 AS INTEGER) AS Week_of_month,
       strftime(days.Date, '%Y-%m') AS Year_Month, CAST(year(days.Date) AS INTEGER) AS Year, true AS generated
FROM days WHERE days.Date NOT IN (SELECT Date FROM calendar_days)
"""
