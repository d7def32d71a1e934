"""Model evaluation as aggregates: regression errors, confusion matrices, class-weighted
scores, ROC and precision-recall curves.

Every metric is a grouped or global aggregate with partial aggregation.  Curves are built
from one row per distinct score with bucketed running totals (``running_sum``), so the
whole scored table is never sorted in one task; exact medians use the same running
totals over distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.ordered import running_sum, value_counts
from tripwright.operators.profile import correlations


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence | None = None) -> DataFrame:
    """Rows per (label, prediction); with ``classes`` every pair is listed, empty ones as 0."""
    counts = df.groupBy(F.col(label).alias(label), F.col(pred).alias(pred)).agg(F.count(F.lit(1)).alias("rows"))
    if classes is None:
        return counts
    spark = df.sparkSession
    dtype = dict(df.dtypes)[label]
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], f"{label} {dtype}, {pred} {dtype}")
    return grid.join(counts, [label, pred], "left").select(
        label, pred, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def classification_metrics(confusion: DataFrame, label: str, pred: str, rows: str = "rows") -> DataFrame:
    """Accuracy, error and class-size-weighted F1, precision and recall from confusion counts.

    A class with no predictions has precision 0; F1 is 0 when precision and recall are 0.
    """
    true_c = confusion.groupBy(F.col(label).alias("c")).agg(F.sum(rows).alias("t"))
    pred_c = confusion.groupBy(F.col(pred).alias("c")).agg(F.sum(rows).alias("p"))
    hits = confusion.where(F.col(label) == F.col(pred)).select(F.col(label).alias("c"), F.col(rows).alias("h"))
    per = true_c.join(pred_c, "c", "left").join(hits, "c", "left").fillna(0, ["p", "h"])
    prec = F.when(F.col("p") > 0, F.col("h") / F.col("p")).otherwise(0.0)
    rec = F.when(F.col("t") > 0, F.col("h") / F.col("t")).otherwise(0.0)
    per = per.withColumns({"prec": prec, "rec": rec})
    f1 = F.when((F.col("prec") + F.col("rec")) > 0, 2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec"))).otherwise(0.0)
    agg = per.agg(
        F.sum("t").alias("n"), F.sum("h").alias("hits"),
        F.sum(F.col("t") * F.col("prec")).alias("wp"), F.sum(F.col("t") * F.col("rec")).alias("wr"),
        F.sum(F.col("t") * f1).alias("wf"),
    )
    n = F.col("n").cast("double")
    acc = F.col("hits") / n
    return agg.select(
        acc.alias("accuracy"), (1 - acc).alias("error"), (F.col("wf") / n).alias("f1"),
        (F.col("wp") / n).alias("weighted_precision"), (F.col("wr") / n).alias("weighted_recall"),
    )


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score: positives, negatives, and totals at strictly higher scores."""
    s = F.col(score).cast("double")
    valid = df.where(s.isNotNull() & ~F.isnan(s))
    per = valid.groupBy(s.alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )
    return running_sum(per, "threshold", ["pos", "neg"], descending=True)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points per distinct score (score >= threshold is positive) and the trapezoid area.

    Equal scores form one step, so ties count half in the area.  NULL when a class is absent.
    """
    pts = _score_counts(df, label, score)
    tot = pts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = pts.crossJoin(tot)
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    tpr = F.when(ok, (F.col("before_pos") + F.col("pos")) / P)
    fpr = F.when(ok, (F.col("before_neg") + F.col("neg")) / N)
    piece = F.when(ok, F.col("neg") / N * (2 * F.col("before_pos") + F.col("pos")) / (2 * P))
    j = j.withColumns({"tpr": tpr, "fpr": fpr, "_piece": piece})
    area = j.agg(F.sum("_piece").alias("area_under_roc"))
    return j.crossJoin(area).select(
        "threshold", "fpr", "tpr", F.when(ok, F.col("area_under_roc")).alias("area_under_roc")
    )


def pr_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Precision-recall points per distinct score and their trapezoid area.

    The curve starts at recall 0 with the precision of the highest threshold.
    """
    pts = _score_counts(df, label, score)
    tot = pts.agg(F.sum("pos").alias("P"))
    j = pts.crossJoin(tot)
    P = F.col("P").cast("double")
    ok = F.col("P") > 0
    cum_pos = F.col("before_pos") + F.col("pos")
    cum_all = cum_pos + F.col("before_neg") + F.col("neg")
    before_all = F.col("before_pos") + F.col("before_neg")
    prec = cum_pos / cum_all
    prev_prec = F.when(before_all > 0, F.col("before_pos") / before_all).otherwise(prec)
    piece = F.when(ok, F.col("pos") / P * (prec + prev_prec) / 2)
    j = j.withColumns({"recall": F.when(ok, cum_pos / P), "precision": prec.cast("double"), "_piece": piece})
    area = j.agg(F.sum("_piece").alias("area_under_pr"))
    return j.crossJoin(area).select(
        "threshold", "recall", "precision", F.when(ok, F.col("area_under_pr")).alias("area_under_pr")
    )


def exact_median(df: DataFrame, col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Exact median of a column (mean of the two middle values when the count is even),
    per group of ``partition_by`` when given.

    Uses per-value counts and bucketed running totals, so memory per task is bounded by a
    bucket of distinct values, not by the whole column.
    """
    keys = list(partition_by)
    counts = value_counts(df, col, keys)
    ranked = running_sum(counts, col, ["rows"], keys)
    n = counts.groupBy(*keys).agg(F.sum("rows").alias("n"))
    j = ranked.join(F.broadcast(n), keys) if keys else ranked.crossJoin(n)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)

    def covers(r: Column) -> Column:
        return (F.col("before_rows") < r) & (r <= F.col("before_rows") + F.col("rows"))

    return j.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo), F.col(col))) + F.max(F.when(covers(hi), F.col(col)))) / 2).cast("double").alias("median")
    )


def grouped_error_report(df: DataFrame, label: str, pred: str, group: str) -> DataFrame:
    """Per group (such as a model name): rows, mse, r2 and the exact median absolute error,
    with every group handled by the same few jobs."""
    y = F.col(label).cast("double")
    e = y - F.col(pred).cast("double")
    base = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(e * e).alias("mse"), F.var_pop(y).alias("var_y")
    )
    med = exact_median(df.select(group, F.abs(e).alias("abs_error")), "abs_error", [group])
    return base.join(med, group, "left").select(
        group, "rows", "mse", F.when(F.col("var_y") > 0, 1 - F.col("mse") / F.col("var_y")).alias("r2"),
        F.col("median").alias("median_abs_error"),
    )


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """rows, mse, rmse, mae, r2 (against the label's population variance) and normalized rmse."""
    y = F.col(label).cast("double")
    e = y - F.col(pred).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.var_pop(y).alias("var_y"), (F.max(y) - F.min(y)).alias("range_y"),
    )
    rmse = F.sqrt(F.col("mse"))
    return agg.select(
        F.col("rows").cast("bigint"), "mse", rmse.alias("rmse"), "mae",
        F.when(F.col("var_y") > 0, 1 - F.col("mse") / F.col("var_y")).alias("r2"),
        F.when(F.col("range_y") > 0, rmse / F.col("range_y")).alias("normalized_rmse"),
    )


def fit_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Regression metrics plus the exact median absolute error and Spearman correlation.

    The report needs several passes (moments, ranked absolute errors, ranked label and
    prediction), so the two scored columns are persisted for its duration and the
    one-row result is computed before they are released.
    """
    scored = df.select(F.col(label).cast("double").alias("y"), F.col(pred).cast("double").alias("p")).persist()
    try:
        base = regression_metrics(scored, "y", "p")
        abs_err = scored.select(F.abs(F.col("y") - F.col("p")).alias("abs_error"))
        med = exact_median(abs_err, "abs_error").select(F.col("median").alias("median_abs_error"))
        corr = correlations(scored, ["y", "p"])
        row = base.crossJoin(med).crossJoin(corr.select("spearman")).select(*FIT_REPORT_COLUMNS).first()
    finally:
        scored.unpersist()
    return df.sparkSession.createDataFrame([tuple(row)], FIT_REPORT_SCHEMA)


FIT_REPORT_COLUMNS = ["rows", "mse", "rmse", "mae", "median_abs_error", "r2", "normalized_rmse", "spearman"]
FIT_REPORT_SCHEMA = (
    "rows bigint, mse double, rmse double, mae double, median_abs_error double, r2 double, "
    "normalized_rmse double, spearman double"
)
