import json

import numpy as np
import pytest
from conftest import duck
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tripwright.functions.scalar import key_uniform
from tripwright.operators import linear as L
from tripwright.operators.python_models import save_python_model
from tripwright.operators.sampling import assign_folds
from tripwright.plans import duration as D
from tripwright.plans.trips import CLEAN_TRIPS_SQL, cleaned_trips


def _xy(sf_dir, features):
    con = duck(sf_dir)
    rows = np.array(con.execute(f"SELECT trip_duration, {', '.join(features)} FROM ({CLEAN_TRIPS_SQL}) AS c").fetchall(), dtype=float)
    return rows[:, 1:], rows[:, 0]


def test_ols_matches_numpy(spark, sf_dir):
    x, y = _xy(sf_dir, D.OLS_FEATURES)
    a = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in D.ols_trip_duration(spark, sf_dir).collect()}
    terms = ["intercept", *D.OLS_FEATURES]
    for t, b in zip(terms, beta):
        assert abs(got[t] - b) <= 1e-6 * max(1, abs(b))


def test_ridge_matches_closed_form(spark, sf_dir):
    x, y = _xy(sf_dir, D.OLS_FEATURES)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    got = {r["term"]: r["coefficient"] for r in D.ridge_trip_duration(spark, sf_dir, 1.0).collect()}
    for c, v in zip(D.OLS_FEATURES, w):
        assert abs(got[c] - v) <= 1e-6 * max(1, abs(v))


def assert_lasso_optimum(x, y, intercept, w, lam):
    """Each weight's gradient is balanced by its penalty, or within it at a weight of 0."""
    y = np.asarray(y)
    l1 = lam * y.std(ddof=1) * x.std(axis=0, ddof=1)
    slope = ((y - intercept - x @ w)[:, None] * (x - x.mean(axis=0))).mean(axis=0)
    assert np.all(np.abs(slope) <= l1 * (1 + 1e-6) + 1e-9)
    assert np.allclose(slope[w != 0], (np.sign(w) * l1)[w != 0], rtol=1e-6)


@pytest.mark.parametrize("lam", [1.0, 0.01, 0.001])
def test_lasso_optimality(spark, sf_dir, lam):
    data = D.lasso_rows(spark, sf_dir).select("trip_duration", *D.LASSO_FEATURES).toPandas().astype(float)
    intercept, w = D.lasso_fit(spark, sf_dir, lam)
    assert_lasso_optimum(data[D.LASSO_FEATURES].values, data["trip_duration"], intercept, w, lam)
    assert (w != 0).any() == (lam < 1)


def test_features_are_selected_on_held_out_trips(spark, sf_dir, tmp_path):
    out = D.select_duration_features(spark, sf_dir, model_path=f"file://{tmp_path}/model")
    rows, features = D.selection_rows(spark, sf_dir)
    data = rows.withColumn("held_out", key_uniform("trip_id", D.SEED) < 0.25).toPandas()
    sides = {held_out: (part[features].astype(float).values, part["trip_duration"].astype(float)) for held_out, part in data.groupby("held_out")}
    found = {lam: {r["term"]: r for r in out.collect() if r["lambda"] == lam} for lam in (0.001, 0.01, 0.1, 1.0)}
    for lam, terms in found.items():
        b, w = terms["intercept"]["coefficient"], np.array([terms[c]["coefficient"] for c in features])
        assert_lasso_optimum(*sides[False], b, w, lam)
        x, y = sides[True]
        assert terms["Year"]["coefficient"] == 0 and abs(terms["Year"]["holdout_rmse"] - ((y - b - x @ w) ** 2).mean() ** 0.5) < 1e-6
    best = min(found, key=lambda lam: (found[lam]["Year"]["holdout_rmse"], -lam))
    assert {lam for lam, terms in found.items() if terms["intercept"]["is_best"]} == {best} and best < 1
    assert D.score_saved(f"file://{tmp_path}/model", rows).where("prediction IS NULL").count() == 0


def test_trees_are_compared_over_folds(spark, sf_dir, tmp_path):
    out = {(r["depth"], r["fold"]): r for r in D.tune_duration_tree(spark, sf_dir, (2, 6), k=3, model_path=f"file://{tmp_path}/model").collect()}
    rows, features = D.selection_rows(spark, sf_dir)
    n = rows.count()
    assert len(out) == 6
    for fold in range(3):
        small, large = out[2, fold], out[6, fold]
        assert small["train_rows"] == large["train_rows"] == n - large["test_rows"] and large["train_mse"] <= small["train_mse"]
    assert sum(out[2, fold]["test_rows"] for fold in range(3)) == n and {d for d, f in out if out[d, f]["is_best"]} == {6}
    folds = VectorAssembler(inputCols=features, outputCol="features").transform(assign_folds(rows, "trip_id", D.SEED, 3))
    model = DecisionTreeRegressor(labelCol="trip_duration", maxDepth=2, seed=D.SEED).fit(folds.where("fold <> 1"))
    test = model.transform(folds.where("fold = 1")).select("trip_duration", "prediction").toPandas()
    mse = ((test["trip_duration"] - test["prediction"]) ** 2).mean()
    assert abs(out[2, 1]["test_mse"] / mse - 1) < 0.02 and abs(out[2, 1]["test_r2"] - 1 + mse / test["trip_duration"].var(ddof=0)) < 0.02
    assert PipelineModel.load(f"file://{tmp_path}/model").stages[-1].depth == 6


def test_any_python_model_scores_trips(spark, sf_dir, tmp_path):
    class Steps:  # made up for the test: not linear, and silent about short trips
        def __init__(self):
            self.limit = 1.5

        def predict(self, rows):
            return [None if r[0] < self.limit else float("nan") if r[1] > 1990 else r[0] ** 2 + r[1] % 7 for r in rows]

    path = save_python_model(Steps(), f"file://{tmp_path}/new/model.pickle")
    features = ["distance_bwn_stations", "birth_year"]
    out = {r["trip_id"]: r["prediction"] for r in D.score_trips_python_model(spark, sf_dir, path, features).collect()}
    trips = cleaned_trips(spark, sf_dir).select("trip_id", *features).collect()
    assert len(out) == len(trips) and None in out.values()
    for t in trips:
        want, = Steps().predict([[float(t[c]) for c in features]])
        assert out[t["trip_id"]] == (None if want != want else want)
    linear = D.score_trips_python_model(spark, sf_dir).join(D.ols_scored(spark, sf_dir).select("trip_id", F.col("prediction").alias("p")), "trip_id")
    assert linear.where(F.abs(F.col("prediction") - F.col("p")) < 1e-6).count() == len(trips)


def test_cross_validation_and_grid(spark, sf_dir):
    cv = D.cross_validate_duration(spark, sf_dir).collect()
    n = D.ols_rows(spark, sf_dir).count()
    assert sum(r["test_rows"] for r in cv) == n
    assert all(r["train_rows"] + r["test_rows"] == n and 0 <= r["train_r2"] <= 1 for r in cv)
    data = assign_folds(D.ols_rows(spark, sf_dir), "trip_id", D.SEED, 3).toPandas().astype(float)
    train, test = data[data["fold"] != 1], data[data["fold"] == 1]
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[D.OLS_FEATURES]]), train["trip_duration"], rcond=None)[0]
    mse = ((test["trip_duration"] - beta[0] - test[D.OLS_FEATURES] @ beta[1:]) ** 2).mean()
    row = next(r for r in cv if r["fold"] == 1)
    assert abs(row["test_mse"] / mse - 1) < 1e-9 and abs(row["test_r2"] - 1 + mse / test["trip_duration"].var(ddof=0)) < 1e-9
    gs = {r["alpha"]: r for r in D.grid_search_ridge(spark, sf_dir, k=3).collect()}
    assert len(gs) == 4 and [r["alpha"] for r in gs.values() if r["is_best"]] == [min(gs, key=lambda a: (gs[a]["mean_test_mse"], a))]
    assert abs(gs[0.001]["mean_test_mse"] / np.mean([r["test_mse"] for r in cv]) - 1) < 1e-6


def test_fit_metrics(spark, sf_dir):
    m = D.duration_fit_metrics(spark, sf_dir).first()
    s = D.ols_scored(spark, sf_dir).select("trip_duration", "prediction").toPandas()
    e = s["trip_duration"] - s["prediction"]
    assert abs(m["mse"] - (e ** 2).mean()) < 1e-6 * m["mse"]
    assert abs(m["median_abs_error"] - e.abs().median()) < 1e-9
    ranks_y = s["trip_duration"].rank(method="average")
    ranks_p = s["prediction"].rank(method="average")
    assert abs(m["spearman"] - np.corrcoef(ranks_y, ranks_p)[0, 1]) < 1e-9
    a = D.duration_median_error_approx(spark, sf_dir).first()
    srt = np.sort(e.abs().values)
    n = len(srt)
    lo = np.searchsorted(srt, a["median_abs_error"], "left")
    hi = np.searchsorted(srt, a["median_abs_error"], "right")
    assert lo - 0.001 * n - 1 <= n / 2 <= hi + 0.001 * n + 1
    bins = D.duration_residual_bins(spark, sf_dir).collect()
    assert sum(b["rows"] for b in bins) == n
    assert abs(sum(b["rows"] * b["mean_residual"] for b in bins)) / n < 1e-6


def test_lasso_experiment_and_reload(spark, sf_dir):
    m = D.train_duration_lasso(spark, sf_dir).first()
    assert m["train_rows"] + m["test_rows"] == D.lasso_rows(spark, sf_dir).count()
    assert abs(m["rmse"] ** 2 - m["mse"]) < 1e-6 * m["mse"] and m["r2"] >= -0.01
    scored = D.score_trips_saved_model(spark, sf_dir)
    path = f"{D.model_dir(spark, 'duration_lasso', sf_dir)}/model"
    again = PipelineModel.load(path).transform(D.lasso_rows(spark, sf_dir)).select("trip_id", F.col("prediction").alias("p2"))
    diff = scored.join(again, "trip_id").where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9 * F.abs(F.col("p2")))
    assert diff.count() == 0 and scored.groupBy("trip_id").count().where("count > 1").count() == 0
    col = D.predict_duration_column(spark, sf_dir)
    assert col.count() == D.trips_once(spark.read.parquet(f"{sf_dir}/bike_trips.parquet")).count()
    intercept, w = D.lasso_fit(spark, sf_dir)
    direct = {r["trip_id"]: intercept + sum(a * r[c] for a, c in zip(w, D.LASSO_FEATURES)) for r in D.lasso_rows(spark, sf_dir).collect()}
    assert {r["trip_id"]: round(r["prediction"], 6) for r in col.collect() if r["prediction"] is not None} == {t: round(p, 6) for t, p in direct.items()}


def test_score_requests_brute_force(spark, sf_dir):
    intercept, w = D.request_model(spark, sf_dir)
    out = {r["request_id"]: r for r in D.score_request_batch(spark, sf_dir).collect()}
    raw = {r["request_id"]: r["payload"] for r in spark.read.parquet(f"{sf_dir}/score_requests.parquet").collect()}
    assert set(out) == set(raw)
    for rid, payload in raw.items():
        r = out[rid]
        assert (r["predictions"] is None) != (r["error"] is None)
        try:
            data = json.loads(payload)["data"] if payload else None
        except (ValueError, TypeError, KeyError):
            data = None
        ok = (
            isinstance(data, list) and len(data) > 0
            and all(isinstance(x, list) and len(x) == 5 and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in x) for x in data)
        )
        assert ok == (r["error"] is None), (payload, r["error"])
        if ok:
            want = [intercept + sum(a * b for a, b in zip(w, x)) for x in data]
            assert np.allclose(r["predictions"], want, rtol=1e-9)


def test_ridge_experiment(spark, sf_dir):
    rows = {r["model"]: r for r in D.train_duration_ridge(spark, sf_dir, fraction=0.2).collect()}
    assert set(rows) == {"ols", "ridge", "ridge_cv"} and rows["ridge_cv"]["alpha"] in D.RIDGE_ALPHAS
    assert rows["ols"]["r2"] >= -0.01


def test_grouped_error_report_matches_pandas(spark):
    from tripwright.operators.metrics import grouped_error_report
    # made-up scored rows for two models, with ties in the errors
    rows = [("a", float(y), float(y + (i % 5) - 2)) for i, y in enumerate(range(1, 400))]
    rows += [("b", float(y), float(y * 0.9)) for y in range(1, 301)]
    df = spark.createDataFrame(rows, "model string, y double, p double")
    got = {r["model"]: r for r in grouped_error_report(df, "y", "p", "model").collect()}
    import pandas as pd
    pdf = pd.DataFrame(rows, columns=["model", "y", "p"])
    for m, g in pdf.groupby("model"):
        e = g["y"] - g["p"]
        assert got[m]["rows"] == len(g)
        assert abs(got[m]["mse"] - (e ** 2).mean()) < 1e-9
        assert abs(got[m]["median_abs_error"] - e.abs().median()) < 1e-12
        assert abs(got[m]["r2"] - (1 - (e ** 2).mean() / g["y"].var(ddof=0))) < 1e-9


def test_least_squares_with_constant_features_or_no_rows(spark):
    rows = spark.range(1003).selectExpr("id * 2.0 + 1 AS y", "id AS x", "1.7D AS c", "3.3D AS d")
    for constant in ("c", "d"):
        assert L.solve_ridge(L.gram(rows, "y", ["x", constant])) is None
    assert L.solve_ridge(L.gram(rows.where("id < 0"), "y", ["x"])) is None
    seconds = rows.withColumn("t", F.lit(1.56e9) + F.col("x"))
    assert abs(L.solve_ridge(L.gram(seconds, "y", ["t"]))[1][0] - 2) < 1e-9
    intercept, weights = L.solve_ridge(L.gram(rows, "y", ["x"]))
    assert abs(intercept - 1) < 1e-6 and abs(weights[0] - 2) < 1e-9


def test_requests_must_be_one_json_object(spark):
    # Made-up payloads: the first is sound, the others hold more or other text than JSON allows.
    sound = '{"data": [[1, 2, 3, 4, 5]], "method": "predict"}'
    payloads = [sound, f" {sound} ", sound + "}", sound + " x", sound + "," + sound, sound.replace('"', "'"), sound[:-1], None]
    made = spark.createDataFrame([(k, None, p) for k, p in enumerate(payloads)], "request_id bigint, received_at timestamp, payload string")
    out = {r["request_id"]: r for r in D.score_requests(made, 1.0, [1.0] * 5).collect()}
    assert [out[k]["predictions"] for k in range(8)] == [[16.0], [16.0]] + [None] * 6
    assert all(out[k]["error"] for k in range(2, 8))
