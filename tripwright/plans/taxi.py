"""Taxi jobs: time-range scans, tip features, rule-based tip scoring, curves, samples, splits
and model-ready preparation.

The week of trips is selected with a timestamp predicate that Spark pushes into the Parquet
scan; when the trips are stored in year/month folders the same range prunes the folders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.scalar import day_part, positive_flag, seconds_between
from tripwright.operators.metrics import classification_metrics, confusion_matrix, pr_curve, roc_curve
from tripwright.operators.sampling import sample_n, stratified_split
from tripwright.session import job_path, load
from tripwright.sources.files import read_time_range, save_table, write_partitioned

WEEK_START = "2018-05-01 00:00:00"
WEEK_END = "2018-05-07 00:00:00"
TIP_FEATURES = ["tipped", "fareAmount", "paymentType", "passengerCount", "tripDistance", "tripTimeSecs", "pickupTimeBin"]
# Outlier bounds on the narrowed tip features, as (low, high, brackets).
TIP_FEATURE_BOUNDS = {
    "fareAmount": (1, 250, "[]"),
    "paymentType": (1, 2, "[]"),
    "passengerCount": (0, 8, "()"),
    "tripDistance": (0, 100, "[]"),
    "tripTimeSecs": (30, 7200, "[]"),
}
TIME_BINS = ["AMRush", "Afternoon", "Night", "PMRush"]
NUMERIC_TIP_INPUTS = ["paymentType", "fareAmount", "passengerCount", "tripDistance", "tripTimeSecs"]
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def int_from_text(c: str) -> Column:
    """Integer from text holding a whole number (surrounding spaces allowed), else NULL."""
    return F.when(F.col(c).rlike(INTEGER_TEXT), F.trim(F.col(c)).try_cast("int"))


def read_taxi_week(spark: SparkSession, sf_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Trips whose pickup lies in [start, end], read from year/month folders with pruning.

    The trips are first stored by puYear and puMonth; the range is then turned into a
    partition filter so only folders that can hold it are listed and read.
    """
    path = job_path(spark, "partitioned", "taxi_trips")
    write_partitioned(load(spark, sf_dir, "taxi_trips"), path, ["puYear", "puMonth"])
    df = read_time_range(spark, path, "tpepPickupDateTime", start, end, "puYear", "puMonth")
    cols = load(spark, sf_dir, "taxi_trips").columns
    return df.select(*[F.col(c).cast("int") if c in ("puYear", "puMonth") else F.col(c) for c in cols])


READ_TAXI_WEEK_SQL = f"""
SELECT * FROM taxi_trips
WHERE tpepPickupDateTime BETWEEN TIMESTAMP '{WEEK_START}' AND TIMESTAMP '{WEEK_END}'
"""


def tip_features(trips: DataFrame) -> DataFrame:
    """Tip flag, narrowed numbers, trip seconds and pickup time bin; outliers removed."""
    f = trips.select(
        positive_flag("tipAmount").alias("tipped"),
        F.col("fareAmount").cast("float").alias("fareAmount"),
        int_from_text("paymentType").alias("paymentType"),
        F.col("passengerCount").cast("int").alias("passengerCount"),
        F.col("tripDistance").cast("float").alias("tripDistance"),
        seconds_between("tpepPickupDateTime", "tpepDropoffDateTime").alias("tripTimeSecs"),
        day_part(F.hour("tpepPickupDateTime")).alias("pickupTimeBin"),
    )
    cond = F.lit(True)
    for c, (lo, hi, kind) in TIP_FEATURE_BOUNDS.items():
        col = F.col(c)
        cond = cond & (col >= lo if kind[0] == "[" else col > lo) & (col <= hi if kind[1] == "]" else col < hi)
    return f.where(F.coalesce(cond, F.lit(False)))


def tip_feature_rows(spark: SparkSession, sf_dir: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """The week's tip features, read with the pickup range pushed into the scan."""
    s, e = (F.lit(datetime.fromisoformat(x)).cast("timestamp_ntz") for x in (start, end))
    week = load(spark, sf_dir, "taxi_trips").where(F.col("tpepPickupDateTime").between(s, e))
    return tip_features(week)


def taxi_tip_features(spark: SparkSession, sf_dir: str, table: str = "taxi_tip_features") -> DataFrame:
    """One week of tip features, saved as a table."""
    save_table(tip_feature_rows(spark, sf_dir), table, job_path(spark, "tables", table))
    return spark.table(table)


TAXI_TIP_FEATURES_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN tipAmount > 0 AND NOT isnan(tipAmount) THEN 1 ELSE 0 END AS tipped,
         CAST(fareAmount AS FLOAT) AS fareAmount,
         CASE WHEN regexp_matches(paymentType, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(paymentType) AS INTEGER) END AS paymentType,
         passengerCount,
         CAST(tripDistance AS FLOAT) AS tripDistance,
         CAST(date_sub('second', tpepPickupDateTime, tpepDropoffDateTime) AS INTEGER) AS tripTimeSecs,
         CASE WHEN hour(tpepPickupDateTime) BETWEEN 7 AND 10 THEN 'AMRush'
              WHEN hour(tpepPickupDateTime) BETWEEN 11 AND 15 THEN 'Afternoon'
              WHEN hour(tpepPickupDateTime) BETWEEN 16 AND 19 THEN 'PMRush'
              ELSE 'Night' END AS pickupTimeBin
  FROM taxi_trips
  WHERE tpepPickupDateTime BETWEEN TIMESTAMP '{WEEK_START}' AND TIMESTAMP '{WEEK_END}'
) AS f
WHERE fareAmount BETWEEN 1 AND 250 AND paymentType BETWEEN 1 AND 2 AND passengerCount > 0 AND passengerCount < 8
  AND tripDistance BETWEEN 0 AND 100 AND tripTimeSecs BETWEEN 30 AND 7200
"""


# ---------------------------------------------------------------------------------------
# The card-payment rule as a tip classifier, and fare as a tip score.


def card_rule(df: DataFrame) -> DataFrame:
    return df.withColumn("predicted", F.when(F.col("paymentType") == 1, 1).otherwise(0))


def tip_rule_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips per true tip flag and card-rule prediction, all four cells listed."""
    return confusion_matrix(card_rule(tip_feature_rows(spark, sf_dir)), "tipped", "predicted", [0, 1])


TIP_RULE_CONFUSION_SQL = f"""
WITH f AS ({TAXI_TIP_FEATURES_SQL}),
g AS (SELECT t.tipped, p.predicted FROM (VALUES (0), (1)) AS t(tipped), (VALUES (0), (1)) AS p(predicted))
SELECT g.tipped, g.predicted, count(f.tipped) AS rows
FROM g LEFT JOIN f ON f.tipped = g.tipped AND (CASE WHEN f.paymentType = 1 THEN 1 ELSE 0 END) = g.predicted
GROUP BY g.tipped, g.predicted
"""


def tip_rule_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy, error and weighted F1, precision and recall of the card rule."""
    return classification_metrics(tip_rule_confusion(spark, sf_dir), "tipped", "predicted")


def fare_tip_roc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC curve and area of fare amount as a tip score."""
    return roc_curve(tip_feature_rows(spark, sf_dir), "tipped", "fareAmount")


def fare_tip_pr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision-recall curve and area of fare amount as a tip score."""
    return pr_curve(tip_feature_rows(spark, sf_dir), "tipped", "fareAmount")


def tip_rate_by_time_bin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of tipped trips and mean fare per pickup time bin and payment type."""
    f = tip_feature_rows(spark, sf_dir)
    return f.groupBy("pickupTimeBin", "paymentType").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tipped").alias("tip_rate"),
        F.avg(F.col("fareAmount").cast("double")).alias("avg_fare"),
    )


TIP_RATE_BY_TIME_BIN_SQL = f"""
WITH f AS ({TAXI_TIP_FEATURES_SQL})
SELECT pickupTimeBin, paymentType, count(*) AS trips, avg(tipped) AS tip_rate, avg(CAST(fareAmount AS DOUBLE)) AS avg_fare
FROM f GROUP BY pickupTimeBin, paymentType
"""


# ---------------------------------------------------------------------------------------
# Samples and splits.


def sample_taxi_n(spark: SparkSession, sf_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) taxi trips without replacement, repeatably for a seed."""
    return sample_n(load(spark, sf_dir, "taxi_trips"), n, seed)


def stratified_split_taxi(spark: SparkSession, sf_dir: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Tip feature rows split so each tip class sends exactly round(t c) rows to test."""
    return stratified_split(tip_feature_rows(spark, sf_dir), "tipped", seed, test_share)


# ---------------------------------------------------------------------------------------
# Model-ready preparation: impute, one-hot encode, standardize.


def fit_tip_preparation(df: DataFrame) -> dict:
    """Statistics of the preparation, from one aggregate over the fitting rows.

    Imputing a mean leaves the mean unchanged and adds nothing to the squared deviations,
    so each slot's population deviation after imputation follows from the non-NULL
    moments; every one-hot slot's mean is its share.  Categories are the distinct bins
    (NULL read as '') of the fitting rows, a bounded list.
    """
    bins = [r[0] for r in df.select(F.coalesce(F.col("pickupTimeBin"), F.lit("")).alias("b")).distinct().collect()]
    bins = sorted(bins)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in NUMERIC_TIP_INPUTS:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"mean_{c}"), F.var_pop(v).alias(f"var_{c}"), F.count(v).alias(f"cnt_{c}")]
    for b in bins:
        aggs.append(F.avg(F.when(F.coalesce(F.col("pickupTimeBin"), F.lit("")) == b, 1.0).otherwise(0.0)).alias(f"share_{b}"))
    row = df.agg(*aggs).first()
    n = row["n"] or 0
    stats = {"numeric": {}, "bins": {}}
    for c in NUMERIC_TIP_INPUTS:
        mean, var, cnt = row[f"mean_{c}"], row[f"var_{c}"], row[f"cnt_{c}"]
        sd = (var * cnt / n) ** 0.5 if n and var is not None else 0.0
        stats["numeric"][c] = (mean, sd)
    for b in bins:
        p = row[f"share_{b}"] or 0.0
        stats["bins"][b] = (p, (p * (1 - p)) ** 0.5)
    return stats


def tip_preparation_sql(
    stats: dict, bins: list[str] | None = None, keep: tuple[str, ...] = ("tipped",), prefix: str = "",
    passthrough: bool = False,
) -> str:
    """A SELECT over ``__THIS__`` applying fitted statistics (usable in a SQLTransformer).

    With ``passthrough`` every input column is kept and the prepared slots are named with
    ``prefix``, so raw columns travel with the scores.
    """
    exprs = ["*"] if passthrough else [f"`{k}`" for k in keep]
    for c, (mean, sd) in stats["numeric"].items():
        m = "CAST(NULL AS DOUBLE)" if mean is None else repr(float(mean))
        filled = f"coalesce(CAST(`{c}` AS DOUBLE), {m})"
        exprs.append(f"CASE WHEN {sd!r} > 0 THEN ({filled} - {m}) / {sd!r} ELSE 0.0 END AS `{prefix}{c}`")
    for b in bins if bins is not None else TIME_BINS:
        p, sd = stats["bins"].get(b, (0.0, 0.0))
        slot = f"CASE WHEN coalesce(pickupTimeBin, '') = '{b}' THEN 1.0 ELSE 0.0 END"
        exprs.append(f"CASE WHEN {sd!r} > 0 THEN ({slot} - {p!r}) / {sd!r} ELSE 0.0 END AS `{prefix}bin_{b}`")
    return "SELECT " + ", ".join(exprs) + " FROM __THIS__"


def prepare_tip_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Imputed, one-hot encoded and standardized tip features, fitted on all rows."""
    f = tip_feature_rows(spark, sf_dir)
    stats = fit_tip_preparation(f)
    return SQLTransformer(statement=tip_preparation_sql(stats)).transform(f)


# ---------------------------------------------------------------------------------------
# Features for tree models of trip distance.

INDEXED_FEATURES = ["tipped", "fareAmount", "paymentType", "passengerCount", "tripTimeSecs"]


def index_distance_features(spark: SparkSession, sf_dir: str, max_categories: int = 3, model_path: str | None = None) -> DataFrame:
    """Trip distance and its features, where features with few distinct values become category indices from 0.

    The fitted value maps are saved to ``model_path``, so later rows are indexed alike.
    """
    rows = tip_feature_rows(spark, sf_dir)
    indexer = VectorIndexer(inputCol="raw", outputCol="indexed", maxCategories=max_categories, handleInvalid="keep")
    model_path = model_path or job_path(spark, "models", "distance_features")
    Pipeline(stages=[VectorAssembler(inputCols=INDEXED_FEATURES, outputCol="raw"), indexer]).fit(rows).write().overwrite().save(model_path)
    indexed = PipelineModel.load(model_path).transform(rows).withColumn("values", vector_to_array("indexed"))
    return indexed.select("tripDistance", *[F.col("values")[i].alias(c) for i, c in enumerate(INDEXED_FEATURES)])
