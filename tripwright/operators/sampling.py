"""Repeatable sampling, splits, folds and leaderboards.

Keyed operators decide each row from its key and the seed alone (``key_uniform``), so the
result is the same however the table is stored, ordered or split.  Keyless ones hash the
row content (``row_uniform``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.scalar import key_uniform, row_uniform
from tripwright.operators.prepare import broadcast_if_small

# Expected rows per bucket when ranking rows by their random number.
RANK_BUCKET_ROWS = 1_000_000


def sample_fraction(df: DataFrame, key: str, seed: int, fraction: float = 0.01) -> DataFrame:
    """Bernoulli sample: a row is kept when its key's uniform number is below ``fraction``.

    Monotone in ``fraction``: a row kept at one fraction is kept at any larger one.
    """
    return df.where(key_uniform(key, seed) < F.lit(fraction))


def split_label(key: str, seed: int, weights: Sequence[float] = (0.7, 0.3), names: Sequence[str] = ("train", "test")):
    """Column naming the side of each row for normalized ``weights``."""
    total = float(sum(weights))
    u = key_uniform(key, seed)
    expr = None
    acc = 0.0
    for w, name in list(zip(weights, names))[:-1]:
        acc += w / total
        expr = (F.when if expr is None else expr.when)(u < F.lit(acc), F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def random_split(df: DataFrame, key: str, seed: int, weights: Sequence[float] = (0.7, 0.3)) -> list[DataFrame]:
    """Disjoint, complete parts with the given weights, decided by key and seed."""
    names = [f"part{i}" for i in range(len(weights))]
    labelled = df.withColumn("_side", split_label(key, seed, weights, names))
    return [labelled.where(F.col("_side") == n).drop("_side") for n in names]


def assign_folds(df: DataFrame, key: str, seed: int, k: int = 5, fold_col: str = "fold") -> DataFrame:
    """One of ``k`` equally likely folds per row, decided by key and seed."""
    return df.withColumn(fold_col, F.least(F.floor(key_uniform(key, seed) * k), F.lit(k - 1)).cast("int"))


def sample_n(df: DataFrame, n: int, seed: int, key: str | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatably for a seed.

    Rows are ordered by their uniform number (ties broken by content) and the first ``n``
    kept, without sorting them all or merging them in one task: the number is cut into
    equal-width buckets, bucket counts (one number per million rows) locate the bucket holding the
    n-th row, and only that bucket is ranked.
    """
    cols = df.columns
    u = key_uniform(key, seed) if key else row_uniform(seed, *cols)
    total = df.count()
    if n >= total:
        return df
    k = max(1, math.ceil(total / RANK_BUCKET_ROWS))
    b = df.withColumn("_u", u).withColumn("_b", F.least(F.floor(F.col("_u") * k), F.lit(k - 1)).cast("int"))
    counts = sorted((r["_b"], r["c"]) for r in b.groupBy("_b").agg(F.count(F.lit(1)).alias("c")).collect())
    before, cut = 0, None
    for bucket, c in counts:
        if before + c >= n:
            cut = bucket
            break
        before += c
    w = Window.partitionBy("_b").orderBy("_u", *cols)
    edge = b.where(F.col("_b") == cut).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n - before)
    return b.where(F.col("_b") < cut).select(*cols).unionByName(edge.select(*cols))


def stratified_split(
    df: DataFrame, label: str, seed: int, test_share: float = 0.25, split_col: str = "split", key: str | None = None
) -> DataFrame:
    """Exactly ``round(test_share * c)`` rows of each class ``c`` (halves up) go to test.

    Rows are ranked within their class by a uniform number.  The number is uniform, so
    equal-width buckets of it are equally full: per (class, bucket) counts give each
    bucket's offset, and a window inside each bucket finishes the rank.
    """
    cols = df.columns
    u = key_uniform(key, seed) if key else row_uniform(seed, *cols)
    counted = df.withColumn("_u", u)
    class_sizes = counted.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = class_sizes.agg(F.sum("_c")).first()[0] or 0
    k = max(1, math.ceil(total / RANK_BUCKET_ROWS))
    b = counted.withColumn("_b", F.least(F.floor(F.col("_u") * k), F.lit(k - 1)).cast("int"))
    per_bucket = b.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(label, "_b", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"))
    # Null-safe joins: a NULL label is a class of its own.
    offsets = offsets.alias("o").join(class_sizes.alias("c"), F.col(f"o.{label}").eqNullSafe(F.col(f"c.{label}"))).select(
        F.col(f"o.{label}").alias(label), "o._b", "o._off", "c._c"
    )
    off = broadcast_if_small(offsets).alias("off")
    joined = b.alias("b").join(
        off, F.col(f"b.{label}").eqNullSafe(F.col(f"off.{label}")) & (F.col("b._b") == F.col("off._b")), "left"
    ).select("b.*", "off._off", "off._c")
    within = Window.partitionBy(label, "_b").orderBy("_u", *cols)
    rank = F.row_number().over(within) + F.col("_off")
    test_n = F.floor(F.col("_c") * F.lit(test_share) + F.lit(0.5))
    out = joined.withColumn(split_col, F.when(rank <= test_n, "test").otherwise("train"))
    return out.select(*cols, split_col)


def leaderboard(
    trials: DataFrame, metric: str, k: int | None = None, higher_is_better: bool = True, id_col: str = "trial_id"
) -> DataFrame:
    """Trials ordered by ``metric`` in its better direction, then by id; NULL metrics last."""
    order = F.col(metric).desc_nulls_last() if higher_is_better else F.col(metric).asc_nulls_last()
    ranked = trials.withColumn("position", F.row_number().over(Window.orderBy(order, F.col(id_col))).cast("int"))
    return ranked.where(F.col("position") <= k) if k is not None else ranked
