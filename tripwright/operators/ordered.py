"""Computations over a total order, without funnelling the table through one task.

A window with no partition key sends every row to a single task.  Instead the order column
is cut into range buckets at approximate quantiles, windows run inside each bucket, and a
small per-bucket table carries values or totals across bucket boundaries.  Hot groups
therefore spread over many buckets.  Buckets are cut in levels, each into at most ``FANOUT``
parts, so no sketch grows with the table and no split points pass through the driver program.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.operators.prepare import broadcast_if_small

# Rows per range bucket.
BUCKET_ROWS = 1_000_000
# Parts into which one level cuts a bucket.
FANOUT = 100


def with_range_bucket(df: DataFrame, order_col: str, bucket_col: str = "_bucket", rows: int | None = None) -> DataFrame:
    """Add a bucket number that never decreases with ``order_col``, NULLs first.

    Each level sketches the quantiles of every bucket so far and cuts it there, until a
    bucket has about ``BUCKET_ROWS`` rows.
    """
    wanted = math.ceil((df.count() if rows is None else rows) / BUCKET_ROWS)
    value, out = F.col(order_col).cast("double"), df.withColumn(bucket_col, F.lit(0).cast("bigint"))
    while wanted > 1:
        k = min(wanted, FANOUT)
        quantiles = F.percentile_approx(value, F.array(*[F.lit(i / k) for i in range(1, k)]), F.lit(4 * k))
        splits = out.groupBy(bucket_col).agg(quantiles.alias("_splits"))
        part = F.size(F.filter(F.coalesce("_splits", F.array()), lambda split: F.coalesce(split < value, F.lit(False))))
        out = out.join(broadcast_if_small(splits), bucket_col).withColumn(bucket_col, F.col(bucket_col) * k + part).drop("_splits")
        wanted = math.ceil(wanted / k)
    return out


def forward_fill(
    df: DataFrame, cols: Sequence[str], order_by: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace each NULL in ``cols`` by the latest earlier non-NULL value in ``order_by`` order.

    Leading NULLs stay NULL.  ``order_by`` must be unique within a partition key.
    """
    keys = list(partition_by)
    b = with_range_bucket(df, order_by)
    last_known = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order_by).alias("o"), F.col(c).alias("v")))).getField("v").alias(c)
        for c in cols
    ]
    per_bucket = b.groupBy(*keys, "_bucket").agg(*last_known)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *keys, "_bucket", *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols]
    )
    joined = b.join(broadcast_if_small(carried), [*keys, "_bucket"], "left")
    upto = Window.partitionBy(*keys, "_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"_carry_{c}")) for c in cols}
    return joined.withColumns(filled).drop("_bucket", *[f"_carry_{c}" for c in cols])


def running_sum(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    partition_by: Sequence[str] = (),
    descending: bool = False,
    prefix: str = "before_",
) -> DataFrame:
    """Add ``before_<c>``: the sum of ``c`` over rows strictly earlier in the order.

    ``order_col`` must be unique within a partition key (as in a table of distinct values).
    """
    keys = list(partition_by)
    src = df.withColumn("_ord", -F.col(order_col) if descending else F.col(order_col))
    b = with_range_bucket(src, "_ord")
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    joined = b.join(broadcast_if_small(offsets), [*keys, "_bucket"], "left")
    within = Window.partitionBy(*keys, "_bucket").orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumns(
        {f"{prefix}{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_off_{c}") for c in sum_cols}
    )
    return out.drop("_bucket", "_ord", *[f"_off_{c}" for c in sum_cols])


def value_counts(df: DataFrame, col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-missing value (NULL and NaN skipped)."""
    c = F.col(col)
    valid = c.isNotNull()
    if dict(df.dtypes)[col] in ("double", "float"):
        valid = valid & ~F.isnan(c)
    return df.where(valid).groupBy(*partition_by, col).agg(F.count(F.lit(1)).alias("rows"))


def average_rank(df: DataFrame, col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Tie-averaged rank of every distinct value: values below it plus (rows + 1) / 2."""
    counts = value_counts(df, col, partition_by)
    ranked = running_sum(counts, col, ["rows"], partition_by)
    return ranked.select(
        *partition_by, col, "rows", (F.col("before_rows") + (F.col("rows") + 1) / 2.0).cast("double").alias("avg_rank")
    )
