"""Trip-duration models: least squares, ridge and lasso, cross-validation, penalty search,
fit reports, saved models, column scoring and JSON request scoring.

Linear fits use sufficient statistics (``operators.linear``): one aggregation pass per fit
or per set of folds, a solve whose size is the feature count, and predictions as plain
column expressions.  A fitted linear model is saved as a Spark ``PipelineModel`` holding one
``SQLTransformer`` stage, so it reloads with ``PipelineModel.load`` and scores inside
whole-stage code generation.  The L1 model of the 70/30 experiment is fitted with MLlib's
``LinearRegression`` under ``TrainValidationSplit``.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.scalar import key_uniform
from tripwright.operators import linear as L
from tripwright.operators.metrics import fit_report, grouped_error_report, regression_metrics
from tripwright.operators.ordered import forward_fill
from tripwright.operators.prepare import drop_missing
from tripwright.operators.python_models import python_prediction, save_python_model
from tripwright.operators.sampling import assign_folds, sample_fraction
from tripwright.operators.tuning import cross_validate
from tripwright.plans.trips import cleaned_trips, enriched_trips, gender_number, trips_once
from tripwright.session import job_path, load, path_exists
from tripwright.sources.files import save_table

LABEL = "trip_duration"
OLS_FEATURES = ["distance_bwn_stations", "Subscriber", "male_gender", "female_gender", "birth_year"]
LASSO_FEATURES = ["start_station_id", "end_station_id", "bike_id", "gender"]
REQUEST_FEATURES = ["start_station_id", "end_station_id", "bike_id", "birth_year", "gender"]
RIDGE_ALPHAS = (0.001, 0.01, 0.1, 1.0)
RIDGE_MODELS = ("ols", "ridge", "ridge_cv")
SEED = 42
JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


# ---------------------------------------------------------------------------------------
# Saved linear models.


def linear_sql(intercept: float, weights: dict, output: str = "prediction") -> str:
    terms = " + ".join(f"{float(w)!r} * CAST(`{c}` AS DOUBLE)" for c, w in weights.items())
    return f"SELECT *, {float(intercept)!r} + {terms} AS `{output}` FROM __THIS__"


def linear_model(intercept: float, weights: dict, output: str = "prediction") -> PipelineModel:
    """A fitted linear model as a one-stage pipeline (a SQL projection)."""
    return PipelineModel(stages=[SQLTransformer(statement=linear_sql(intercept, weights, output))])


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def score_saved(path: str, df: DataFrame) -> DataFrame:
    """``df`` scored by the model saved at ``path``, whichever process saved it."""
    return PipelineModel.load(path).transform(df)


def fit_dict(features: list[str], fit) -> tuple[float, dict]:
    intercept, w = fit
    return float(intercept), {c: float(v) for c, v in zip(features, w)}


# ---------------------------------------------------------------------------------------
# Input rows.


def ols_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaned_trips(spark, sf_dir).select("trip_id", LABEL, *OLS_FEATURES)


def lasso_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips with the label and the four integer features all present."""
    t = trips_once(load(spark, sf_dir, "bike_trips")).withColumn("gender", gender_number("gender"))
    t = t.select("trip_id", LABEL, *LASSO_FEATURES)
    return t.dropna(subset=[LABEL, *LASSO_FEATURES])


def request_model_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = trips_once(load(spark, sf_dir, "bike_trips")).withColumn("gender", gender_number("gender"))
    return t.select("trip_id", LABEL, *REQUEST_FEATURES).dropna(subset=[LABEL, *REQUEST_FEATURES])


# ---------------------------------------------------------------------------------------
# Least squares, ridge and lasso.


def ols_fit(spark: SparkSession, sf_dir: str):
    return L.solve_ridge(L.gram(ols_rows(spark, sf_dir), LABEL, OLS_FEATURES), 0.0)


def ols_trip_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares coefficients of trip duration on the cleaned-trip features."""
    return L.coefficients_frame(spark, OLS_FEATURES, ols_fit(spark, sf_dir))


def ridge_trip_duration(spark: SparkSession, sf_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients with the penalty ``alpha * sum(w^2)`` in raw feature units."""
    g = L.gram(ols_rows(spark, sf_dir), LABEL, OLS_FEATURES)
    return L.coefficients_frame(spark, OLS_FEATURES, L.solve_ridge(g, alpha))


def lasso_penalty(g: L.Gram, lam: float) -> np.ndarray:
    """Per-feature L1 weights ``lam * s_y * s_j`` from sample standard deviations."""
    sy, sx = L.sample_std(g)
    return lam * sy * sx


def lasso_fit(spark: SparkSession, sf_dir: str, lam: float = 1.0):
    g = L.gram(lasso_rows(spark, sf_dir), LABEL, LASSO_FEATURES)
    return L.solve_lasso(g, lasso_penalty(g, lam))


def lasso_trip_duration(spark: SparkSession, sf_dir: str, lam: float = 1.0) -> DataFrame:
    """Lasso coefficients with the penalty scaled by label and feature spreads."""
    return L.coefficients_frame(spark, LASSO_FEATURES, lasso_fit(spark, sf_dir, lam))


# ---------------------------------------------------------------------------------------
# Cross-validation and penalty search from per-fold statistics.


def cross_validate_duration(spark: SparkSession, sf_dir: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """Train and test R2 and MSE of least squares per fold, from one grouped pass."""
    rows = assign_folds(ols_rows(spark, sf_dir), "trip_id", seed, k)
    per_fold = L.grouped_gram(rows, "fold", LABEL, OLS_FEATURES)
    total = None
    for g in per_fold.values():
        total = g if total is None else total + g
    out = []
    for f in range(k):
        test = per_fold.get(f)
        train = total - test if test is not None else total
        fit = L.solve_ridge(train, 0.0)
        if fit is None or test is None or test.n == 0:
            out.append((f, int(train.n), int(test.n if test else 0), None, None, None, None))
            continue
        tr_mse, te_mse = train.mse(*fit), test.mse(*fit)
        tr_var, te_var = train.var_y(), test.var_y()
        out.append((
            f, int(train.n), int(test.n),
            1 - tr_mse / tr_var if tr_var > 0 else None, 1 - te_mse / te_var if te_var > 0 else None,
            tr_mse, te_mse,
        ))
    schema = "fold int, train_rows bigint, test_rows bigint, train_r2 double, test_r2 double, train_mse double, test_mse double"
    scores = spark.createDataFrame(out, schema)
    name = "duration_cv_scores"
    save_table(scores, name, job_path(spark, "tables", name))
    return spark.table(name)


def ridge_search(per_fold: dict, alphas, k: int) -> list[tuple[float, float]]:
    total = None
    for g in per_fold.values():
        total = g if total is None else total + g
    scores = []
    for a in alphas:
        mses = []
        for f in range(k):
            test = per_fold.get(f)
            if test is None or test.n == 0:
                continue
            fit = L.solve_ridge(total - test, a)
            mses.append(test.mse(*fit) if fit is not None else float("nan"))
        scores.append((float(a), float(np.mean(mses)) if mses else None))
    return scores


def grid_search_ridge(spark: SparkSession, sf_dir: str, k: int = 5, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Mean 5-fold test MSE per ridge penalty; the best penalty is refitted and saved to ``model_path``."""
    rows = assign_folds(ols_rows(spark, sf_dir), "trip_id", seed, k)
    per_fold = L.grouped_gram(rows, "fold", LABEL, OLS_FEATURES)
    scores = ridge_search(per_fold, RIDGE_ALPHAS, k)
    valid = [(m, a) for a, m in scores if m is not None and not np.isnan(m)]
    best = min(valid)[1] if valid else None
    total = None
    for g in per_fold.values():
        total = g if total is None else total + g
    if best is not None:
        fit = L.solve_ridge(total, best)
        if fit is not None:
            save_model(linear_model(*fit_dict(OLS_FEATURES, fit)), model_path or job_path(spark, "models", "ridge_duration"))
    return spark.createDataFrame(
        [(a, m, a == best) for a, m in scores], "alpha double, mean_test_mse double, is_best boolean"
    )


def selection_rows(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    """Enriched trips without gaps, and the names of their features."""
    rows = drop_missing(enriched_trips(spark, sf_dir))
    return rows, [c for c in rows.columns if c not in ("trip_id", LABEL)]


def select_duration_features(
    spark: SparkSession, sf_dir: str, lambdas: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0), seed: int = SEED, model_path: str | None = None
) -> DataFrame:
    """Lasso coefficients at several penalties and their error on held-out trips; the best is refitted on all and saved.

    One pass gives the sums of both sides.  Each fit starts from the weights of the next
    stronger penalty, and held-out errors follow from the sums.
    """
    rows, features = selection_rows(spark, sf_dir)
    sides = L.grouped_gram(rows.withColumn("held_out", key_uniform("trip_id", seed) < 0.25), "held_out", LABEL, features)
    if len(sides) < 2:
        raise ValueError("there are too few trips to hold some out")
    train, start, found = sides[False], None, []
    for lam in sorted(set(lambdas), reverse=True):
        fit = L.solve_lasso(train, lasso_penalty(train, lam), start=start)
        start = fit[1]
        found.append((sides[True].mse(*fit) ** 0.5, lam, fit))
    best = min(found, key=lambda f: (f[0], -f[1]))
    whole = train + sides[True]
    refit = L.solve_lasso(whole, lasso_penalty(whole, best[1]), start=best[2][1])
    save_model(linear_model(*fit_dict(features, refit)), model_path or job_path(spark, "models", "duration_features"))
    out = [(float(lam), term, weight, rmse, lam == best[1]) for rmse, lam, fit in found for term, weight in L.coefficient_rows(features, fit)]
    return spark.createDataFrame(out, "lambda double, term string, coefficient double, holdout_rmse double, is_best boolean")


def compare_duration_models(
    spark: SparkSession, sf_dir: str, estimators: dict[int, Estimator], setting: str = "setting", k: int = 5, seed: int = SEED, model_path: str | None = None
) -> DataFrame:
    """Cross-validate regression models of trip duration; the one with the lowest mean test error is refitted on all trips and saved.

    ``estimators`` maps a number, which becomes the column ``setting``, to any estimator that
    reads ``features``.  Of equally good ones the smallest number wins.
    """
    rows, features = selection_rows(spark, sf_dir)
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(assign_folds(rows, "trip_id", seed, k)).select(LABEL, "features", "fold")
    folder = job_path(spark, "experiments", "duration_models")
    assembled.write.parquet(folder)
    assembled = spark.read.parquet(folder)
    scores = cross_validate(assembled, estimators, LABEL)
    if not scores:
        raise ValueError("there are no trips to learn from")
    best = min(estimators, key=lambda e: (np.mean([s[-1] for s in scores if s[0] == e]), e))
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), estimators[best]])
    save_model(pipeline.fit(rows), model_path or job_path(spark, "models", "duration_best"))
    schema = f"{setting} int, fold int, train_rows bigint, test_rows bigint, train_r2 double, test_r2 double, train_mse double, test_mse double, is_best boolean"
    return spark.createDataFrame([(*s, s[0] == best) for s in scores], schema)


def tune_duration_tree(spark: SparkSession, sf_dir: str, depths: tuple[int, ...] = (2, 5, 8, 12), k: int = 5, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Train and test scores per fold of regression trees of several depths; the best depth is refitted and saved."""
    trees = {depth: DecisionTreeRegressor(labelCol=LABEL, maxDepth=depth, seed=seed) for depth in depths}
    return compare_duration_models(spark, sf_dir, trees, "depth", k, seed, model_path)


# ---------------------------------------------------------------------------------------
# Fit reports of the least-squares model.


def ols_scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned trips with their least-squares prediction, NULL when the fit is not unique."""
    fit = ols_fit(spark, sf_dir)
    prediction = F.lit(None).cast("double") if fit is None else L.linear_expr(*fit_dict(OLS_FEATURES, fit))
    return ols_rows(spark, sf_dir).withColumn("prediction", prediction)


def duration_fit_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Errors, R2, normalized RMSE and Spearman of least squares on its own trips."""
    return fit_report(ols_scored(spark, sf_dir), LABEL, "prediction")


def duration_median_error_approx(spark: SparkSession, sf_dir: str, rel_error: float = 0.001) -> DataFrame:
    """One-pass median absolute error within ``rel_error * n`` in rank."""
    s = ols_scored(spark, sf_dir)
    e = F.abs(F.col(LABEL).cast("double") - F.col("prediction"))
    return s.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        # rank error at most 1 / accuracy: twice the needed accuracy leaves a margin
        F.percentile_approx(e, F.lit(0.5), F.lit(int(round(2 / rel_error)))).alias("median_abs_error"),
    )


def residual_bins(df: DataFrame, label: str, pred: str, bins: int = 10) -> DataFrame:
    """Observed against predicted per equal-width bin of the prediction (non-empty bins, rows with a prediction)."""
    df = df.where(F.col(pred).isNotNull())
    bounds = df.agg(F.min(pred).alias("lo_p"), F.max(pred).alias("hi_p"))
    j = df.crossJoin(bounds)
    w = (F.col("hi_p") - F.col("lo_p")) / bins
    b = F.when(w > 0, F.least(F.floor((F.col(pred) - F.col("lo_p")) / w) + 1, F.lit(bins))).otherwise(F.lit(1)).cast("int")
    j = j.withColumn("bin", b).withColumn("_w", w)
    y = F.col(label).cast("double")
    out = j.groupBy("bin").agg(
        F.first("lo_p").alias("lo_p"), F.first("_w").alias("_w"), F.first("hi_p").alias("hi_p"),
        F.count(F.lit(1)).alias("rows"), F.avg(y).alias("mean_observed"), F.avg(pred).alias("mean_predicted"),
        F.avg(y - F.col(pred)).alias("mean_residual"),
    )
    lower = F.col("lo_p") + (F.col("bin") - 1) * F.col("_w")
    upper = F.when((F.col("bin") == bins) | (F.col("_w") == 0), F.col("hi_p")).otherwise(F.col("lo_p") + F.col("bin") * F.col("_w"))
    return out.select(
        "bin", lower.alias("lower"), upper.alias("upper"), F.col("rows").cast("bigint"),
        "mean_observed", "mean_predicted", "mean_residual",
    )


def duration_residual_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observed against predicted duration across ten bins of the least-squares prediction."""
    return residual_bins(ols_scored(spark, sf_dir), LABEL, "prediction")


# ---------------------------------------------------------------------------------------
# The 70/30 lasso experiment, its saved model, and scoring with it.


def model_dir(spark: SparkSession, name: str, sf_dir: str) -> str:
    """Stable model folder for a named model trained on a given data folder."""
    tag = hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_path(spark, "models", f"{name}-{tag}", fresh=False)


def split_side(key: str, seed: int, train_share: float = 0.7) -> Column:
    return F.when(key_uniform(key, seed) < train_share, "train").otherwise("test")


def train_duration_lasso(spark: SparkSession, sf_dir: str, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Fit the L1 model on 70% of trips (75/25 holdout tuning), save it to ``model_path``, score the 30%."""
    rows = lasso_rows(spark, sf_dir).withColumn("split", split_side("trip_id", seed))
    base = model_dir(spark, "duration_lasso", sf_dir)
    rows.write.mode("overwrite").parquet(f"{base}/split")
    rows = spark.read.parquet(f"{base}/split")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    assembler = VectorAssembler(inputCols=[c for c in LASSO_FEATURES], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, [1.0]).addGrid(lr.elasticNetParam, [1.0]).build()
    tvs = TrainValidationSplit(
        estimator=lr, estimatorParamMaps=grid, trainRatio=0.75, seed=seed,
        evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"),
    )
    model = Pipeline(stages=[assembler, tvs]).fit(train)
    best = PipelineModel(stages=[model.stages[0], model.stages[1].bestModel])
    save_model(best, model_path or f"{base}/model")
    test.write.mode("overwrite").parquet(f"{base}/test")
    scored = best.transform(test)
    counts = rows.groupBy().agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("test_rows"),
    )
    metrics = regression_metrics(scored, LABEL, "prediction").select("rmse", "mse", "mae", "r2")
    out = counts.crossJoin(metrics)
    out.write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")


def saved_lasso(spark: SparkSession, sf_dir: str) -> PipelineModel:
    path = f"{model_dir(spark, 'duration_lasso', sf_dir)}/model"
    if not path_exists(spark, f"{path}/metadata"):
        train_duration_lasso(spark, sf_dir)
    return PipelineModel.load(path)


def score_trips_saved_model(spark: SparkSession, sf_dir: str, table: str = "scored_trips") -> DataFrame:
    """Reload the saved duration model, score every trip with complete features, and save them as a table."""
    model = saved_lasso(spark, sf_dir)
    scored = model.transform(lasso_rows(spark, sf_dir)).select("trip_id", LABEL, "prediction")
    save_table(scored, table, job_path(spark, "tables", table))
    return spark.table(table)


def predict_duration_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lasso model applied as a column expression over raw trip columns."""
    intercept, weights = fit_dict(LASSO_FEATURES, lasso_fit(spark, sf_dir))
    trips = trips_once(load(spark, sf_dir, "bike_trips")).withColumn("gender", gender_number("gender"))
    return trips.select("trip_id", L.linear_expr(intercept, weights).alias("prediction"))


def coefficients_model(intercept: float | None, weights: list[float]) -> object:
    """A Python object that predicts with linear coefficients, or nothing without an intercept."""
    class Coefficients:
        def predict(self, rows):
            return [None if intercept is None else intercept + sum(w * x for w, x in zip(weights, row)) for row in rows]

    return Coefficients()


def score_trips_python_model(spark: SparkSession, sf_dir: str, model_path: str | None = None, features: list[str] | None = None) -> DataFrame:
    """Score the cleaned trips with any Python object that has ``predict``, saved in the file ``model_path``.

    ``features`` names the columns that it reads, in order.  Without a path, the least-squares
    coefficients are written to a file first.
    """
    if model_path is None:
        fit = ols_fit(spark, sf_dir)
        model = coefficients_model(None, []) if fit is None else coefficients_model(float(fit[0]), [float(w) for w in fit[1]])
        model_path = save_python_model(model, f"{job_path(spark, 'models', 'duration_python')}/model.pickle")
    prediction = python_prediction(spark, model_path, features or OLS_FEATURES)
    return cleaned_trips(spark, sf_dir).select("trip_id", LABEL, prediction.alias("prediction"))


# ---------------------------------------------------------------------------------------
# JSON scoring requests.

REQUEST_SCHEMA_NUM = "struct<data: array<array<double>>>"
REQUEST_SCHEMA_TEXT = "struct<data: array<array<string>>>"


def parse_requests(requests: DataFrame, width: int = 5) -> DataFrame:
    """``requests`` with two more columns: the rows of numbers in ``data``, and the ``error`` of a request that is not valid.

    The payload is parsed twice: as numbers for scoring and as token text to check that every
    value is a JSON number.
    """
    num = F.from_json(F.col("payload"), REQUEST_SCHEMA_NUM).getField("data")
    txt = F.from_json(F.col("payload"), REQUEST_SCHEMA_TEXT).getField("data")
    # Within brackets, text after the object or a second object shows as an error or a second element.
    whole = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    parsed = requests.withColumns({"_num": num, "_txt": F.when(F.size(whole) == 1, txt)})
    bad_width = F.exists("_txt", lambda r: F.coalesce(F.size(r), F.lit(-1)) != width)
    bad_value = F.exists("_txt", lambda r: F.exists(r, lambda v: v.isNull() | ~v.rlike(JSON_NUMBER)))
    bad_number = F.exists("_num", lambda r: F.exists(r, lambda v: v.isNull()))
    error = (
        F.when(F.col("payload").isNull(), F.lit("payload is NULL"))
        .when(F.col("_txt").isNull() | F.col("_num").isNull(), F.lit("payload is not JSON with a 'data' array of arrays"))
        .when(F.size("_txt") == 0, F.lit("'data' is empty"))
        .when(bad_width, F.lit(f"every inner row of 'data' must hold exactly {width} values"))
        .when(bad_value | bad_number, F.lit("'data' holds a value that is not a number"))
    )
    return parsed.withColumn("error", error).withColumnRenamed("_num", "data").drop("_txt")


def score_requests(requests: DataFrame, intercept: float, weights: list[float], width: int = 5) -> DataFrame:
    """Ordered predictions per request, or an error for the whole request.

    Prediction is a ``transform`` over the array, so order is kept without exploding.
    """
    def predict(r: Column) -> Column:
        expr = F.lit(float(intercept))
        for i, w in enumerate(weights):
            expr = expr + F.lit(float(w)) * r.getItem(i)
        return expr

    return parse_requests(requests, width).select(
        "request_id", "received_at",
        F.when(F.col("error").isNull(), F.transform("data", predict)).alias("predictions"),
        "error",
    )


def request_model(spark: SparkSession, sf_dir: str) -> tuple[float, list[float]]:
    """Least-squares duration model over the five request features."""
    g = L.gram(request_model_rows(spark, sf_dir), LABEL, REQUEST_FEATURES)
    fit = L.solve_ridge(g, 0.0)
    if fit is None:
        raise ValueError("the request model has no unique least-squares fit")
    return float(fit[0]), [float(v) for v in fit[1]]


def score_request_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every distinct scoring request with the duration model."""
    intercept, weights = request_model(spark, sf_dir)
    reqs = load(spark, sf_dir, "score_requests").dropDuplicates(["request_id"])
    return score_requests(reqs, intercept, weights)


# ---------------------------------------------------------------------------------------
# The 1% sample experiment: least squares, standardized ridge, cross-validated ridge.


def train_duration_ridge(
    spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = SEED, models_path: str | None = None
) -> DataFrame:
    """OLS, standardized ridge and CV-chosen ridge on a forward-filled 1% sample, each saved in a folder of ``models_path``."""
    models_path = models_path or model_dir(spark, "duration_ridge", sf_dir)
    trips = trips_once(load(spark, sf_dir, "bike_trips")).withColumn("gender", gender_number("gender"))
    sample = sample_fraction(trips.select("trip_id", LABEL, *REQUEST_FEATURES), "trip_id", seed, fraction)
    filled = forward_fill(sample, REQUEST_FEATURES, "trip_id").dropna(subset=[LABEL, *REQUEST_FEATURES])
    base = job_path(spark, "experiments", "duration_ridge")
    filled.write.mode("overwrite").parquet(f"{base}/sample")
    filled = spark.read.parquet(f"{base}/sample")
    n_rows = filled.count()
    # The sample was drawn with ``seed``; the split and the folds use derived seeds so they
    # are independent of the sampling draw.
    sides = filled.withColumn("split", split_side("trip_id", seed + 1)).withColumn(
        "fold", F.least(F.floor(key_uniform("trip_id", seed + 2) * 5), F.lit(4)).cast("int")
    )
    train = sides.where(F.col("split") == "train")
    test = sides.where(F.col("split") == "test")
    g = L.gram(train, LABEL, REQUEST_FEATURES)
    cxx, _, _ = g.centred()
    fits = {"ols": (None, L.solve_ridge(g, 0.0)), "ridge": (1.0, L.solve_ridge(g, 1.0 * np.diag(cxx)))}
    per_fold = L.grouped_gram(train, "fold", LABEL, REQUEST_FEATURES)
    scores = [(m, a) for a, m in ridge_search(per_fold, RIDGE_ALPHAS, 5) if m is not None and not np.isnan(m)]
    best = min(scores)[1] if scores else RIDGE_ALPHAS[-1]
    fits["ridge_cv"] = (best, L.solve_ridge(g, best))
    # All fitted models score the test rows in one stacked frame, so their metrics come
    # from the same few jobs.
    preds = []
    for name, (alpha, fit) in fits.items():
        if fit is None:
            continue
        intercept, weights = fit_dict(REQUEST_FEATURES, fit)
        save_model(linear_model(intercept, weights), f"{models_path}/{name}")
        preds.append(F.struct(F.lit(name).alias("model"), L.linear_expr(intercept, weights).alias("prediction")))
    reports = {}
    if preds:
        stacked = test.select(LABEL, F.explode(F.array(*preds)).alias("s")).select(LABEL, "s.model", "s.prediction")
        reports = {r["model"]: r for r in grouped_error_report(stacked, LABEL, "prediction", "model").collect()}
    results = []
    for name, (alpha, _) in fits.items():
        rep = reports.get(name)
        results.append((name, alpha, n_rows, rep["r2"] if rep else None, rep["mse"] if rep else None,
                        rep["median_abs_error"] if rep else None))
    out = spark.createDataFrame(results, "model string, alpha double, rows bigint, r2 double, mse double, median_abs_error double")
    out.write.mode("overwrite").parquet(f"{base}/runs")
    return spark.read.parquet(f"{base}/runs")
