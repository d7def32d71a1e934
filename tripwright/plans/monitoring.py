"""Care for the duration models in use: choose among saved ones, see where they err, and watch for drift."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.ordered import running_sum
from tripwright.plans import duration as D
from tripwright.session import cut_lineage, load, path_exists


def choose_duration_model(
    spark: SparkSession, sf_dir: str, lasso_path: str | None = None, ridge_path: str | None = None, best_path: str | None = None
) -> DataFrame:
    """Compare all saved duration models on trips that none of them learnt from, and save the best to ``best_path``.

    Models are loaded by path; only those not found there are trained first.  Without any
    unseen trip the result is empty and nothing is saved.
    """
    lasso_path = lasso_path or f"{D.model_dir(spark, 'duration_lasso', sf_dir)}/model"
    ridge_path = ridge_path or D.model_dir(spark, "duration_ridge", sf_dir)
    if not path_exists(spark, f"{lasso_path}/metadata"):
        D.train_duration_lasso(spark, sf_dir, model_path=lasso_path)
    paths = {"lasso": lasso_path} | {name: f"{ridge_path}/{name}" for name in D.RIDGE_MODELS}
    if not all(path_exists(spark, f"{path}/metadata") for path in paths.values()):
        D.train_duration_ridge(spark, sf_dir, models_path=ridge_path)

    # The ridge job's sample holds the lowest draws of the same numbers that split the lasso
    # job's trips, so the lasso job's test side is new to both.
    scored = D.request_model_rows(spark, sf_dir).where(D.split_side("trip_id", D.SEED) == "test")
    for name, path in paths.items():
        scored = PipelineModel.load(path).transform(scored).withColumnRenamed("prediction", name).drop("features")
    predictions = F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in paths])
    y = F.col(D.LABEL).cast("double")
    e = y - F.col("s.prediction")
    scores = scored.select(D.LABEL, F.explode(predictions).alias("s")).groupBy("s.model").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        (1 - F.try_divide(F.avg(e * e), F.var_pop(y))).alias("r2"),
    )
    ranked = scores.orderBy("rmse", "model").collect()  # one row per model
    if ranked:
        D.save_model(PipelineModel.load(paths[ranked[0]["model"]]), best_path or D.model_dir(spark, "duration_best", sf_dir))
    return spark.createDataFrame(
        [(*r, k == 0) for k, r in enumerate(ranked)], "model string, rows bigint, rmse double, mae double, r2 double, is_best boolean"
    )


def diagnose_duration_model(spark: SparkSession, sf_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of the least-squares model's residuals, and observed against predicted durations per feature value.

    Distances are taken by whole kilometres.  Without a unique fit there are no rows.
    """
    scored = cut_lineage(D.ols_scored(spark, sf_dir).where("prediction IS NOT NULL"))
    e = F.col(D.LABEL) - F.col("prediction")
    bounds = scored.agg(F.min(e).alias("least"), F.max(e).alias("greatest"))
    width = (F.col("greatest") - F.col("least")) / bins
    residual_bin = F.when(width > 0, F.least(F.floor((e - F.col("least")) / width) + 1, F.lit(bins))).otherwise(1)
    values = {"residual": residual_bin} | {c: F.floor(c) for c in D.OLS_FEATURES}
    reports = F.array(*[F.struct(F.lit(name).alias("report"), v.cast("int").alias("value")) for name, v in values.items()])
    found = (
        scored.crossJoin(F.broadcast(bounds))  # one row
        .select(D.LABEL, "prediction", "least", "greatest", F.explode(reports).alias("r"))
        .groupBy("r.report", "r.value", "least", "greatest")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(D.LABEL).alias("mean_observed"), F.avg("prediction").alias("mean_predicted"))
    )
    is_bin, last = F.col("report") == "residual", (F.col("value") == bins) | (width == 0)
    lower = F.col("least") + (F.col("value") - 1) * width
    upper = F.when(last, F.col("greatest")).otherwise(F.col("least") + F.col("value") * width)
    return found.select(
        "report", "value", F.when(is_bin, lower).alias("lower"), F.when(is_bin, upper).alias("upper"), "rows", "mean_observed", "mean_predicted"
    )


def monitor_request_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the features in valid scoring requests lie from those of the trips, one row per feature.

    ``distance`` is the greatest gap between the two cumulative shares (Kolmogorov-Smirnov);
    ``unseen_share`` is the share of request rows whose value no trip has.  Both are NULL
    where either side has no rows.
    """
    def counted(rows: DataFrame, values: list, requested: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), v.cast("double").alias("value")) for c, v in zip(D.REQUEST_FEATURES, values)])
        n = F.count(F.lit(1))
        return rows.select(F.explode(pairs).alias("p")).groupBy("p.feature", "p.value").agg((n * requested).alias("asked"), (n * (1 - requested)).alias("ridden"))

    valid = D.parse_requests(load(spark, sf_dir, "score_requests").dropDuplicates(["request_id"])).where("error IS NULL")
    requests = counted(valid.select(F.explode("data").alias("row")), [F.col("row")[i] for i in range(len(D.REQUEST_FEATURES))], 1)
    trips = counted(D.request_model_rows(spark, sf_dir), [F.col(c) for c in D.REQUEST_FEATURES], 0)
    counts = cut_lineage(requests.union(trips).groupBy("feature", "value").agg(F.sum("asked").alias("asked"), F.sum("ridden").alias("ridden")))

    totals = counts.groupBy("feature").agg(
        F.sum("asked").alias("request_rows"), F.sum("ridden").alias("trip_rows"), F.sum(F.when(F.col("ridden") == 0, F.col("asked")).otherwise(0)).alias("unseen")
    )
    shares = running_sum(counts, "value", ["asked", "ridden"], ["feature"]).join(F.broadcast(totals), "feature")  # one row per feature
    gap = F.try_divide(F.col("before_asked") + F.col("asked"), "request_rows") - F.try_divide(F.col("before_ridden") + F.col("ridden"), "trip_rows")
    distances = shares.groupBy("feature").agg(F.max(F.abs(gap)).alias("distance"))
    names = spark.createDataFrame([(c,) for c in D.REQUEST_FEATURES], "feature string")
    both = F.col("trip_rows") > 0
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", F.coalesce("request_rows", F.lit(0)).alias("request_rows"), F.coalesce("trip_rows", F.lit(0)).alias("trip_rows"),
        F.when(both, F.try_divide("unseen", "request_rows")).alias("unseen_share"), "distance",
    )
