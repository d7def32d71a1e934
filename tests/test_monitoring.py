import subprocess
import sys
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.plans import  duration, monitoring, taxi
from tripwright.plans import trips as T


def test_saved_models_are_compared_and_the_best_scores_in_another_process(spark, sf_dir, tmp_path):
    paths = {k: str(tmp_path / k) for k in ("lasso_path", "ridge_path", "best_path")}
    first = monitoring.choose_duration_model(spark, sf_dir, **paths).collect()
    assert {r["model"] for r in first} == {"lasso", "ols", "ridge", "ridge_cv"}
    assert len({r["rows"] for r in first}) == 1 and sum(r["is_best"] for r in first) == 1
    assert all(r["mae"] <= r["rmse"] for r in first)
    assert monitoring.choose_duration_model(spark, sf_dir, **paths).collect() == first

    rows = duration.request_model_rows(spark, sf_dir).orderBy("trip_id").limit(20)
    rows.write.parquet(str(tmp_path / "rows"))
    here = duration.score_saved(paths["best_path"], rows).agg(F.sum("prediction")).first()[0]
    code = (
        "import sys; from pyspark.sql import SparkSession; from tripwright.plans.duration import score_saved\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print('sum', score_saved(sys.argv[1], spark.read.parquet(sys.argv[2])).selectExpr('sum(prediction)').first()[0])"
    )
    said = subprocess.run([sys.executable, "-c", code, paths["best_path"], str(tmp_path / "rows")], capture_output=True, text=True, check=True).stdout
    assert float(said.split("sum ")[1]) == pytest.approx(here)


def test_residual_report_matches_numpy(spark, sf_dir):
    found = monitoring.diagnose_duration_model(spark, sf_dir).toPandas()
    rows = duration.ols_scored(spark, sf_dir).select("trip_duration", "prediction").toPandas()
    assert (found.groupby("report")["rows"].sum() == len(rows)).all()
    counts, edges = np.histogram(rows["trip_duration"] - rows["prediction"], bins=10)
    bins = found[found["report"] == "residual"].set_index("value")
    assert [bins["rows"].get(k + 1, 0) for k in range(10)] == counts.tolist()
    assert bins["lower"].tolist() == pytest.approx([edges[k - 1] for k in bins.index])
    assert bins["upper"].tolist() == pytest.approx([edges[k] for k in bins.index])
    flags = found[found["report"].isin(["Subscriber", "male_gender", "female_gender"])]
    assert flags["mean_observed"].tolist() == pytest.approx(flags["mean_predicted"].tolist())


def test_drift_matches_numpy(spark, sf_dir):
    found = {r["feature"]: r for r in monitoring.monitor_request_drift(spark, sf_dir).collect()}
    requests = spark.read.parquet(f"{sf_dir}/score_requests.parquet").dropDuplicates(["request_id"])
    asked = np.array([row for r in duration.parse_requests(requests).where("error IS NULL").collect() for row in r["data"]])
    trips = duration.request_model_rows(spark, sf_dir).select(*duration.REQUEST_FEATURES).toPandas().to_numpy(dtype=float)
    for k, name in enumerate(duration.REQUEST_FEATURES):
        a, b = np.sort(asked[:, k]), np.sort(trips[:, k])
        at = np.union1d(a, b)
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert (found[name]["request_rows"], found[name]["trip_rows"]) == (len(a), len(b))
        assert found[name]["distance"] == pytest.approx(gap)
        assert found[name]["unseen_share"] == pytest.approx(np.mean(~np.isin(a, b)))


def test_drift_without_requests(spark, sf_dir, tmp_path):
    spark.read.parquet(f"{sf_dir}/score_requests.parquet").limit(0).write.parquet(str(tmp_path / "score_requests.parquet"))
    spark.read.parquet(f"{sf_dir}/bike_trips.parquet").write.parquet(str(tmp_path / "bike_trips.parquet"))
    found = monitoring.monitor_request_drift(spark, str(tmp_path)).collect()
    assert len(found) == 5
    assert all(r["request_rows"] == 0 and r["trip_rows"] > 0 and r["distance"] is None and r["unseen_share"] is None for r in found)


def test_small_sets_of_values_are_indexed(spark, sf_dir):
    source = taxi.tip_feature_rows(spark, sf_dir)
    found = taxi.index_distance_features(spark, sf_dir)
    renumbered = source.select(
        "tripDistance", *(F.col(c).cast("double") for c in ("tipped", "fareAmount")), (F.col("paymentType") - 1).cast("double"),
        *(F.col(c).cast("double") for c in ("passengerCount", "tripTimeSecs")),
    )
    assert found.count() == source.count() and found.exceptAll(renumbered).count() == 0


def test_a_failed_write_keeps_the_earlier_table(spark, tmp_path):
    from tripwright.sources.files import save_table

    save_table(spark.range(3), "kept_table", str(tmp_path / "a"))
    with pytest.raises(Exception):
        save_table(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")), "kept_table", str(tmp_path / "b"))
    assert spark.table("kept_table").count() == 3
    save_table(spark.table("kept_table").where("id > 0"), "kept_table", str(tmp_path / "c"))
    assert spark.table("kept_table").count() == 2
