"""Profiling: missing counts, column info, descriptions, quantiles, modes, frequent values,
histograms, correlations, associations and duplicates.

Each report is one wide aggregate (partial aggregation on every task, one small shuffle)
that is then unpivoted into one row per column; nothing scans the table once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.operators.ordered import running_sum
from tripwright.operators.prepare import BROADCAST_MAX_ROWS, broadcast_if_small, is_missing

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
FLOATING_TYPES = ("float", "double")
# Binary logarithm of the distinct-count sketch's registers; estimates stay within about 1%,
# and small counts are exact.
SKETCH_BITS = 14


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _valid(df: DataFrame, c: str) -> Column:
    return ~is_missing(df, c)


def _unpivot_row(row, names: Sequence[str], fields: Sequence[str]) -> list[tuple]:
    return [(n, *[row[f"{f}__{i}"] for f in fields]) for i, n in enumerate(names)]


def exact_distinct_counts(df: DataFrame, cols: Sequence[str]) -> dict:
    """Exact distinct counts of non-missing values for many columns in one shuffle.

    Values are stacked as (position, text) pairs and grouped, with partial aggregation on
    every task, instead of one distinct aggregate per column (which copies every row once
    per column).  The result has one entry per column, so it is collected.
    """
    types = dict(df.dtypes)
    items = []
    for i, c in enumerate(cols):
        col = _q(c)
        if types[c] in FLOATING_TYPES:
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)  # -0.0 and 0.0 are one value
        value = F.when(_valid(df, c), col.cast("string"))
        items.append(F.struct(F.lit(i).alias("pos"), value.alias("v")))
    stacked = df.select(F.explode(F.array(*items)).alias("s")).select("s.pos", "s.v").where(F.col("v").isNotNull())
    pairs = stacked.groupBy("pos", "v").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["pos"]: r["d"] for r in pairs.groupBy("pos").agg(F.count(F.lit(1)).alias("d")).collect()}
    return {c: int(counts.get(i, 0)) for i, c in enumerate(cols)}


def grouped_mean(df: DataFrame, keys: Sequence[str], col: str, digits: int | None = 2, alias: str | None = None) -> DataFrame:
    """Mean of ``col`` per group, rounded half away from zero to ``digits`` places."""
    m = F.avg(col)
    if digits is not None:
        m = F.round(m, digits)
    return df.groupBy(*keys).agg(m.alias(alias or f"avg_{col}"))


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL-or-NaN count, the row count and the missing share."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(is_missing(df, c)).alias(f"m__{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = wide.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m__{i}").alias("missing")) for i, c in enumerate(cols)])).alias("s"),
    )
    return stacked.select(
        "s.column_name", "s.missing", "rows", F.try_divide(F.col("s.missing"), F.col("rows")).cast("double").alias("missing_share")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name and non-missing count."""
    cols = df.columns
    types = dict(df.dtypes)
    wide = df.agg(*[F.count_if(_valid(df, c)).alias(f"n__{i}") for i, c in enumerate(cols)])
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.lit(types[c]).alias("data_type"),
                        F.col(f"n__{i}").alias("non_null"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.*")


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES]


def _as_double_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form (column_name, value) of the non-missing numeric values."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.when(_valid(df, c), _q(c).cast("double")).alias("value"))
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of many numeric columns: (column_name, p, value).

    With a column's n sorted values v1..vn, h = p (n - 1) and i = floor(h), the quantile is
    v(i+1) + (h - i) (v(i+2) - v(i+1)).  Values are reduced to per-(column, value) counts,
    whose ranks come from bucketed running totals, so no task ever holds a whole column.
    """
    long = _as_double_values(df, cols)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_sum(counts, "value", ["rows"], partition_by=["column_name"])
    sizes = counts.groupBy("column_name").agg(F.sum("rows").alias("n"))
    pa = F.array(*[F.lit(float(p)) for p in probs])
    targets = sizes.select("column_name", "n", F.explode(pa).alias("p")).withColumns(
        {"h": F.col("p") * (F.col("n") - 1)}
    ).withColumns({"r1": F.floor("h") + 1, "r2": F.least(F.floor("h") + 2, F.col("n"))})
    ends = targets.select(
        "column_name", "p", "h", F.explode(F.array(F.col("r1"), F.col("r2"))).alias("r")
    ).distinct()
    hit = ranked.join(broadcast_if_small(ends), "column_name").where(
        (F.col("before_rows") < F.col("r")) & (F.col("r") <= F.col("before_rows") + F.col("rows"))
    )
    per_rank = hit.select("column_name", "p", "h", "r", "value")
    lo = per_rank.alias("lo")
    joined = targets.alias("t").join(
        lo, (F.col("t.column_name") == F.col("lo.column_name")) & (F.col("t.p") == F.col("lo.p")) & (F.col("lo.r") == F.col("t.r1"))
    ).join(
        per_rank.alias("hi"),
        (F.col("t.column_name") == F.col("hi.column_name")) & (F.col("t.p") == F.col("hi.p")) & (F.col("hi.r") == F.col("t.r2")),
    )
    frac = F.col("t.h") - F.floor(F.col("t.h"))
    return joined.select(
        F.col("t.column_name").alias("column_name"), F.col("t.p").alias("p"),
        (F.col("lo.value") + frac * (F.col("hi.value") - F.col("lo.value"))).alias("value"),
    )


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Moments come from one wide aggregate.  ``exact`` quartiles come from
    ``exact_quantiles`` (distributed ranks); otherwise ``percentile_approx`` sketches them
    in the same aggregate with bounded memory.
    """
    parts = []
    for i, c in enumerate(cols):
        v = F.when(_valid(df, c), _q(c).cast("double"))
        parts += [
            F.count(v).alias(f"count__{i}"),
            F.avg(v).alias(f"mean__{i}"),
            F.stddev_samp(v).alias(f"std__{i}"),
            F.min(v).alias(f"min__{i}"),
            F.max(v).alias(f"max__{i}"),
        ]
        if not exact:
            parts.append(F.percentile_approx(v, F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)]), F.lit(10000)).alias(f"q__{i}"))
    fields = ["count", "mean", "std", "min", "max"]
    wide = df.agg(*parts)
    out = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields],
                        *([] if exact else [F.col(f"q__{i}").alias("q")]),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.*")
    if exact:
        q = exact_quantiles(df, cols, (0.25, 0.5, 0.75)).groupBy("column_name").agg(
            *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
        )
        out = out.join(q, "column_name", "left")
    else:
        out = out.select("*", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")).drop("q")
    out = out.withColumn("count", F.col("count").cast("bigint")).withColumn("std", F.when(F.col("count") >= 2, F.col("std")))
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], rel_error: float = 0.001) -> DataFrame:
    """One-pass approximate percentiles with rank error ``rel_error`` (Greenwald-Khanna sketch).

    Each returned value is one of the column's values; monotone in p.
    """
    # Spark bounds the rank error by 1 / accuracy; twice the needed accuracy leaves a margin.
    accuracy = max(1, int(round(2.0 / rel_error)))
    parts = []
    for i, c in enumerate(cols):
        v = F.when(_valid(df, c), _q(c).cast("double"))
        parts.append(F.percentile_approx(v, F.array(*[F.lit(float(p)) for p in probs]), F.lit(accuracy)).alias(f"q__{i}"))
    wide = df.agg(*parts)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"q__{i}").alias("vals")) for i, c in enumerate(cols)])
    per_col = wide.select(F.explode(arr).alias("s")).select("s.column_name", "s.vals")
    pa = F.array(*[F.lit(float(p)) for p in probs])
    return per_col.select(
        "column_name", F.explode(F.arrays_zip(pa.alias("p"), F.col("vals").alias("value"))).alias("z")
    ).select("column_name", F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value per column (compared as text), ties to the smallest value.

    Per-value counts are reduced with one ``min`` over (-count, value) per column, so the
    choice is a plain aggregate with partial aggregation, not a window.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("_pos"), _q(c).cast("string").alias("value")) for i, c in enumerate(cols)])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("_pos", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("_pos").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("m"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "_pos int, column_name string")
    return names.join(best, "_pos", "left").select(
        "column_name",
        F.col("m.v").alias("mode"),
        F.coalesce(-F.col("m.k"), F.lit(0)).cast("bigint").alias("mode_count"),
    )


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most common non-NULL values per column (compared as text) with count and share.

    Order: count descending, ties by value.  The rank filter over the per-value counts is
    planned as a per-task group limit before the final shuffle.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in cols])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = df.agg(*[F.count(_q(c)).alias(f"t__{i}") for i, c in enumerate(cols)])
    tot_long = totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t__{i}").alias("non_null")) for i, c in enumerate(cols)])).alias("s")
    ).select("s.*")
    return top.join(F.broadcast(tot_long), "column_name").select(
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.col("non_null")).cast("double").alias("share"),
    )


def distinct_estimates(df: DataFrame, cols: Sequence[str], bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct counts of non-NULL values from HyperLogLog sketches of their hashes, in one pass."""
    def estimate(c: str) -> Column:
        value = F.when(_q(c).isNotNull(), F.xxhash64(_q(c)))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, bits)), F.lit(0))

    wide = df.agg(*[estimate(c).alias(f"d__{i}") for i, c in enumerate(cols)])
    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d__{i}").alias("approx_distinct")) for i, c in enumerate(cols)])
    return wide.select(F.explode(counts).alias("s")).select("s.*")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts between each column's min and max; the max goes to the last bin.

    A constant column gives one bin covering [m, m]; empty bins are listed.
    """
    long = _as_double_values(df, cols)
    bounds = long.groupBy("column_name").agg(F.min("value").alias("lo_v"), F.max("value").alias("hi_v"))
    bounds = F.broadcast(bounds)
    w = (F.col("hi_v") - F.col("lo_v")) / bins
    binned = long.join(bounds, "column_name").withColumn(
        "bin",
        F.when(F.col("hi_v") == F.col("lo_v"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo_v")) / w) + 1, F.lit(bins))
        ).cast("int"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        "column_name", "lo_v", "hi_v",
        F.explode(F.when(F.col("hi_v") == F.col("lo_v"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    out = grid.join(counts, ["column_name", "bin"], "left")
    lower = F.when(F.col("hi_v") == F.col("lo_v"), F.col("lo_v")).otherwise(F.col("lo_v") + (F.col("bin") - 1) * w)
    upper = F.when(F.col("hi_v") == F.col("lo_v"), F.col("hi_v")).when(F.col("bin") == bins, F.col("hi_v")).otherwise(F.col("lo_v") + F.col("bin") * w)
    return out.select(
        "column_name", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _pearson_parts(a: Column, b: Column, prefix: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.covar_samp(a, b).alias(f"{prefix}cov"),
        F.stddev_samp(a).alias(f"{prefix}sa"),
        F.stddev_samp(b).alias(f"{prefix}sb"),
    ]


def pearson_expr(n: Column, cov: Column, sa: Column, sb: Column) -> Column:
    """Sample correlation; NULL for fewer than 2 rows or a constant side."""
    r = F.when((n >= 2) & (sa > 0) & (sb > 0), cov / (sa * sb))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def _partner_ranks(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """(column, value, ranks): a value's tie-averaged rank among the rows that also have each other column.

    One grouping counts all columns' values, so a frequent value is one row before anything is
    ordered, and one running total per partner column turns the counts into ranks.
    """
    sizes = [f"n{j}" for j in range(len(names))]
    own = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(names)])
    stacked = values.select(*names, F.explode(own).alias("_own")).select(*names, "_own.*").where("value IS NOT NULL")
    counts = stacked.groupBy("column", "value").agg(*[F.count(c).alias(n) for c, n in zip(names, sizes)])
    totals = running_sum(counts, "value", sizes, ["column"])
    return totals.select("column", "value", F.array(*[F.col(f"before_{n}") + (F.col(n) + 1) / 2.0 for n in sizes]).alias("ranks"))


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson and Spearman correlation of each unordered pair, over rows where both exist.

    Each column is ranked once, for all its pairs together.  Its ranks go back to the rows by
    value: broadcast if there are few distinct values, else by a join whose frequent values
    Spark splits among tasks.  The rows of a pair exist only while its moments are added up.
    """
    names = [f"x{i}" for i in range(len(cols))]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    values = df.select(*[F.when(_valid(df, c), _q(c).cast("double")).alias(x) for c, x in zip(cols, names)]).persist()
    ranks = _partner_ranks(values, names).persist()
    try:
        distinct = {r["column"]: r["count"] for r in ranks.groupBy("column").count().collect()}
        ranked = values
        for i, x in enumerate(names):
            own = ranks.where(F.col("column") == i).select(F.col("value").alias(x), F.col("ranks").alias(f"r{i}"))
            ranked = ranked.join(F.broadcast(own) if distinct.get(i, 0) * len(names) <= BROADCAST_MAX_ROWS else own, x, "left")
        sides = [
            F.struct(
                F.lit(p).alias("pair"), F.col(f"x{i}").alias("a"), F.col(f"x{j}").alias("b"),
                F.col(f"r{i}")[j].alias("ra"), F.col(f"r{j}")[i].alias("rb"),
            )
            for p, (i, j) in enumerate(pairs)
        ]
        both = ranked.select(F.explode(F.array(*sides)).alias("s")).select("s.*").where("a IS NOT NULL AND b IS NOT NULL")
        stats = both.groupBy("pair").agg(
            *_pearson_parts(F.col("a"), F.col("b"), "p_"),
            F.covar_samp("ra", "rb").alias("s_cov"), F.stddev_samp("ra").alias("s_sa"), F.stddev_samp("rb").alias("s_sb"),
        )
        found = {
            r["pair"]: (r["rows"], r["pearson"], r["spearman"])
            for r in stats.select(
                "pair", F.col("p_n").alias("rows"),
                pearson_expr(F.col("p_n"), F.col("p_cov"), F.col("p_sa"), F.col("p_sb")).alias("pearson"),
                pearson_expr(F.col("p_n"), F.col("s_cov"), F.col("s_sa"), F.col("s_sb")).alias("spearman"),
            ).collect()
        }
    finally:
        ranks.unpersist()
        values.unpersist()
    # One row per pair: the ranked values are released once these few rows are known.
    return df.sparkSession.createDataFrame(
        [(cols[i], cols[j], *found.get(p, (0, None, None))) for p, (i, j) in enumerate(pairs)],
        "column_a string, column_b string, rows bigint, pearson double, spearman double",
    )


def cramers_v(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cramér's V of each unordered pair of categorical columns (no continuity correction).

    All pairs' contingency counts come from one grouped aggregation of the stacked pairs.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pair"), _q(a).cast("string").alias("x"), _q(b).cast("string").alias("y"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("s")
    ).select("s.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    cells = stacked.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    wx = Window.partitionBy("pair", "x")
    wy = Window.partitionBy("pair", "y")
    wp = Window.partitionBy("pair")
    cells = cells.withColumns({"rx": F.sum("o").over(wx), "cy": F.sum("o").over(wy), "n": F.sum("o").over(wp)})
    # chi2 = sum over observed cells of O^2 / E, minus n (cells with O = 0 contribute E - 2E + E = 0 to that form).
    per_pair = cells.groupBy("pair").agg(
        F.first("n").alias("rows"),
        (F.sum(F.col("o") * F.col("o") / (F.col("rx") * F.col("cy") / F.col("n"))) - F.first("n")).alias("chi2"),
        F.count_distinct("x").alias("r"),
        F.count_distinct("y").alias("c"),
    )
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string")
    k = F.least("r", "c")
    v = F.when(k > 1, F.sqrt(F.greatest(F.lit(0.0), F.col("chi2")) / F.col("rows") / (k - 1)))
    return names.join(per_pair, "pair", "left").select(
        "column_a", "column_b", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.least(F.lit(1.0), v).alias("cramers_v"),
    )


def duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows (over ``cols``) stored more than once, with their number of copies."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: missing, distinct and zero counts, population moments, text lengths, flags.

    One aggregation pass computes all columns' statistics (distinct counts are exact).
    """
    cols = df.columns
    types = dict(df.dtypes)
    distinct = exact_distinct_counts(df, cols)
    parts = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        t = types[c]
        valid = _valid(df, c)
        parts += [F.count_if(~valid).alias(f"miss__{i}"), F.lit(distinct[c]).cast("bigint").alias(f"dist__{i}")]
        if t in NUMERIC_TYPES:
            v = F.when(valid, _q(c).cast("double"))
            parts += [
                F.count_if(_q(c) == 0).alias(f"zero__{i}"), F.avg(v).alias(f"mean__{i}"), F.stddev_pop(v).alias(f"std__{i}"),
                F.skewness(v).alias(f"skew__{i}"), F.kurtosis(v).alias(f"kurt__{i}"),
            ]
        if t == "string":
            parts += [F.min(F.length(_q(c))).alias(f"minl__{i}"), F.max(F.length(_q(c))).alias(f"maxl__{i}")]
    wide = df.agg(*parts)
    structs = []
    for i, c in enumerate(cols):
        t = types[c]
        num = t in NUMERIC_TYPES
        txt = t == "string"
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"miss__{i}").cast("bigint").alias("missing"),
                F.col(f"dist__{i}").cast("bigint").alias("distinct"),
                (F.col(f"zero__{i}").cast("bigint") if num else F.lit(None).cast("bigint")).alias("zeros"),
                (F.col(f"mean__{i}") if num else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"std__{i}") if num else F.lit(None).cast("double")).alias("std"),
                (F.col(f"skew__{i}") if num else F.lit(None).cast("double")).alias("skewness"),
                (F.col(f"kurt__{i}") if num else F.lit(None).cast("double")).alias("kurtosis"),
                (F.col(f"minl__{i}") if txt else F.lit(None)).cast("int").alias("min_length"),
                (F.col(f"maxl__{i}") if txt else F.lit(None)).cast("int").alias("max_length"),
                (F.col(f"dist__{i}") == 1).alias("is_constant"),
                (F.col(f"dist__{i}") == F.col("n")).alias("is_unique"),
                (F.coalesce(F.abs(F.col(f"skew__{i}")) > 20, F.lit(False)) if num else F.lit(False)).alias("is_skewed"),
            )
        )
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
