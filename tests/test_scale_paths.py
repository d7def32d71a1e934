"""The bucketed paths that only engage on large inputs give the same answers as the
single-bucket path; bucket sizes are shrunk so small tables cross bucket edges."""

import pytest
from pyspark.sql import functions as F

from tripwright.operators import metrics, ordered, profile, sampling


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(ordered, "BUCKET_ROWS", 500)
    monkeypatch.setattr(sampling, "RANK_BUCKET_ROWS", 300)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_buckets_are_cut_in_levels(spark, small_buckets, monkeypatch):
    monkeypatch.setattr(ordered, "FANOUT", 4)
    # made-up order with gaps, and rows without a place in it
    rows = [(k * k,) for k in range(30_000)] + [(None,)] * 10
    found = ordered.with_range_bucket(spark.createDataFrame(rows, "at bigint"), "at").toPandas().sort_values("at", na_position="first")
    assert found["_bucket"].is_monotonic_increasing
    sizes = found.groupby("_bucket").size()
    assert len(sizes) >= 60 and sizes.max() < 2 * 500


@pytest.mark.parametrize("fanout", [3, 100])
def test_forward_fill_across_buckets(spark, sf_dir, small_buckets, monkeypatch, fanout):
    monkeypatch.setattr(ordered, "FANOUT", fanout)
    trips = spark.read.parquet(f"{sf_dir}/bike_trips.parquet").dropDuplicates(["trip_id"])
    cols = ["usertype", "birth_year"]
    got = ordered.forward_fill(trips.select("trip_id", *cols), cols, "trip_id")
    pdf = trips.select("trip_id", *cols).toPandas().sort_values("trip_id")
    want = pdf.ffill()
    g = got.toPandas().sort_values("trip_id")
    assert list(g["usertype"].fillna("<null>")) == list(want["usertype"].fillna("<null>"))
    assert list(g["birth_year"].fillna(-1)) == list(want["birth_year"].fillna(-1))


def test_average_rank_across_buckets(spark, sf_dir, small_buckets):
    taxi = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet").select("fareAmount")
    ranks = ordered.average_rank(taxi, "fareAmount").toPandas()
    vals = taxi.toPandas()["fareAmount"].dropna()
    want = vals.rank(method="average").groupby(vals).first()
    got = ranks.set_index("fareAmount")["avg_rank"]
    assert len(got) == len(want)
    assert (abs(got.sort_index() - want.sort_index()) < 1e-9).all()


def test_exact_median_across_buckets(spark, small_buckets):
    # made-up values with ties and an even count
    vals = [(float(v),) for v in [5, 1, 3, 3, 9, 7, 7, 2, 8, 4] * 120]
    df = spark.createDataFrame(vals, "x double")
    med = metrics.exact_median(df, "x").first()["median"]
    import statistics
    assert med == statistics.median(v for (v,) in vals)


def test_stratified_and_sample_n_across_buckets(spark, sf_dir, small_buckets):
    taxi = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet")
    s = sampling.sample_n(taxi, 700, 3)
    assert s.count() == 700 and s.exceptAll(taxi).count() == 0
    flagged = taxi.withColumn("tipped", (F.col("tipAmount") > 0).cast("int"))
    st = sampling.stratified_split(flagged, "tipped", 5, 0.25)
    per = st.groupBy("tipped").agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in per:
        assert r["t"] == int(0.25 * r["c"] + 0.5)


def test_roc_matches_pairs_across_buckets(spark, small_buckets):
    # made-up scores with ties across both classes
    rows = [(i % 3 == 0 and 1 or 0, float(i % 17)) for i in range(2000)]
    df = spark.createDataFrame(rows, "label int, score double")
    area = metrics.roc_curve(df, "label", "score").first()["area_under_roc"]
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert abs(area - wins / (len(pos) * len(neg))) < 1e-12


@pytest.mark.parametrize("broadcast_rows", [0, 2_000_000])
def test_rank_correlations_with_gaps(spark, small_buckets, monkeypatch, broadcast_rows):
    monkeypatch.setattr(profile, "BROADCAST_MAX_ROWS", broadcast_rows)
    # made-up columns: a frequent value, ties, both zeros, and gaps in different rows
    rows = [(float(i % 7) if i % 3 else 0.0, None if i % 5 == 0 else -0.0 if i % 11 == 0 else float(i * i % 101), i % 13 if i % 4 else None, None) for i in range(1500)]
    df = spark.createDataFrame(rows, "a double, b double, c int, empty int")
    found = {(r["column_a"], r["column_b"]): r for r in profile.correlations(df, df.columns).collect()}
    values = df.toPandas().astype("float64")
    assert len(found) == 6
    for (a, b), r in found.items():
        both = values[[a, b]].dropna()
        assert r["rows"] == len(both)
        if b == "empty":
            assert r["pearson"] is None and r["spearman"] is None
        else:
            assert abs(r["pearson"] - both.corr().iloc[0, 1]) < 1e-9
            assert abs(r["spearman"] - both.rank().corr().iloc[0, 1]) < 1e-9
