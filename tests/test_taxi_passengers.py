from conftest import assert_same, duck
from pyspark.sql import functions as F
from tripwright.plans import taxi as X


def test_read_taxi_week(spark, sf_dir):
    df = X.read_taxi_week(spark, sf_dir)
    assert_same(df, X.READ_TAXI_WEEK_SQL, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "puYear" in plan


def test_taxi_tip_features(spark, sf_dir):
    assert_same(X.taxi_tip_features(spark, sf_dir), X.TAXI_TIP_FEATURES_SQL, sf_dir)


def test_tip_rule(spark, sf_dir):
    assert_same(X.tip_rule_confusion(spark, sf_dir), X.TIP_RULE_CONFUSION_SQL, sf_dir)
    m = X.tip_rule_metrics(spark, sf_dir).first()
    assert abs(m["weighted_recall"] - m["accuracy"]) < 1e-12 and abs(m["error"] + m["accuracy"] - 1) < 1e-12
    assert_same(X.tip_rate_by_time_bin(spark, sf_dir), X.TIP_RATE_BY_TIME_BIN_SQL, sf_dir)


def test_roc_pr_brute_force(spark, sf_dir):
    rows = [(r["tipped"], float(r["fareAmount"])) for r in X.tip_feature_rows(spark, sf_dir).collect()]
    pos = [s for t, s in rows if t == 1]
    neg = [s for t, s in rows if t != 1]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos[:400] for n in neg[:400])
    roc = X.fare_tip_roc(spark, sf_dir).orderBy(F.desc("threshold")).collect()
    # exact pair count over all rows
    import bisect
    ns = sorted(neg)
    total = 0.0
    for p in pos:
        lo = bisect.bisect_left(ns, p)
        hi = bisect.bisect_right(ns, p)
        total += lo + 0.5 * (hi - lo)
    assert abs(roc[0]["area_under_roc"] - total / (len(pos) * len(neg))) < 1e-9
    assert abs(roc[-1]["tpr"] - 1) < 1e-12 and abs(roc[-1]["fpr"] - 1) < 1e-12
    assert wins >= 0
    pr = X.fare_tip_pr(spark, sf_dir).orderBy(F.desc("threshold")).collect()
    assert abs(pr[-1]["recall"] - 1) < 1e-12 and abs(pr[-1]["precision"] - len(pos) / len(rows)) < 1e-12
    area, prev_r, prev_p = 0.0, 0.0, pr[0]["precision"]
    for r in pr:
        area += (r["recall"] - prev_r) * (r["precision"] + prev_p) / 2
        prev_r, prev_p = r["recall"], r["precision"]
    assert abs(area - pr[0]["area_under_pr"]) < 1e-9


def test_sample_and_stratified(spark, sf_dir):
    s = X.sample_taxi_n(spark, sf_dir, 1000, 3)
    src = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet")
    assert s.count() == min(1000, src.count()) and s.exceptAll(src).count() == 0
    assert X.sample_taxi_n(spark, sf_dir, 10**9, 3).count() == src.count()
    st = X.stratified_split_taxi(spark, sf_dir)
    per = {r["tipped"]: (r["c"], r["t"]) for r in st.groupBy("tipped").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for c, t in per.values():
        assert t == int(0.25 * c + 0.5)
    assert st.drop("split").exceptAll(X.tip_feature_rows(spark, sf_dir)).count() == 0


def test_prepare_tip_features(spark, sf_dir):
    df = X.prepare_tip_features(spark, sf_dir)
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in df.columns[1:]], *[F.stddev_pop(c).alias(f"s_{c}") for c in df.columns[1:]]).first()
    for c in df.columns[1:]:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1) < 1e-9 or abs(stats[f"s_{c}"]) < 1e-12


def test_sample_n_equals_a_full_sort(spark, sf_dir, monkeypatch):
    from tripwright.operators import sampling
    src = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet")
    want = src.withColumn("_u", sampling.row_uniform(5, *src.columns)).orderBy("_u", *src.columns).limit(500).drop("_u")
    for bucket_rows in (sampling.RANK_BUCKET_ROWS, 300):
        monkeypatch.setattr(sampling, "RANK_BUCKET_ROWS", bucket_rows)
        got = sampling.sample_n(src, 500, 5)
        assert got.count() == 500
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_one_month_is_written_by_several_tasks(spark, tmp_path):
    import glob

    from tripwright.sources import write_partitioned
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        rows = spark.range(0, 400_000, 1, 8).selectExpr("id", "uuid() AS text", "if(id % 1000 = 0, 4, 5) AS month")
        write_partitioned(rows, f"{tmp_path}/months", ["month"])
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{tmp_path}/months/month=5/*.parquet")) > 2
    assert spark.read.parquet(f"{tmp_path}/months").count() == 400_000
