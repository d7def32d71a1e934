"""Linear least-squares models from sufficient statistics.

A linear model's fit and its squared error depend on the data only through means and centred
products of label and features.  Spark computes those in one aggregation with partial
aggregation on every task; the driver then solves a system whose size is the number of
features, never the number of rows.  Statistics per group (for cross-validation folds) come
from the same single pass.  Products are centred while they are summed, so features that
vary little around a large value, such as times within an hour, keep their digits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative size below which a singular value of the centred design counts as zero.
RANK_TOL = 1e-10
# Relative deviation from its mean below which a feature counts as constant.
ROUNDING = 1e-12


class Gram:
    """Row count, means, and sums of centred products of one group of rows, the label in the last place."""

    def __init__(self, n: float, mean: np.ndarray, scatter: np.ndarray):
        self.n, self.mean, self.scatter = n, mean, scatter

    def __add__(self, other: "Gram") -> "Gram":
        return self._combined(other, 1.0)

    def __sub__(self, other: "Gram") -> "Gram":
        return self._combined(other, -1.0)

    def _combined(self, other: "Gram", sign: float) -> "Gram":
        n = self.n + sign * other.n
        if n <= 0 or not other.n or not self.n:
            return Gram(max(n, 0.0), other.mean if other.n and not self.n else self.mean, self.scatter + sign * other.scatter)
        gap = other.mean - self.mean
        return Gram(n, self.mean + sign * gap * other.n / n, self.scatter + sign * other.scatter + sign * np.outer(gap, gap) * self.n * other.n / n)

    @property
    def mean_x(self) -> np.ndarray:
        return self.mean[:-1]

    @property
    def mean_y(self) -> float:
        return float(self.mean[-1])

    def centred(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Sums of centred products: features by features, features by label, and of the label."""
        return self.scatter[:-1, :-1].copy(), self.scatter[:-1, -1].copy(), float(self.scatter[-1, -1])

    def var_y(self) -> float:
        """Population variance of the label."""
        return max(self.centred()[2], 0.0) / self.n if self.n else float("nan")

    def sse(self, intercept: float, w: np.ndarray) -> float:
        """Sum of squared residuals of ``y - intercept - x.w`` over the group."""
        to_residual = np.append(-w, 1.0)
        return max(float(to_residual @ self.scatter @ to_residual), 0.0) + self.n * float(to_residual @ self.mean - intercept) ** 2

    def mse(self, intercept: float, w: np.ndarray) -> float:
        return self.sse(intercept, w) / self.n if self.n else float("nan")


def _gram_aggs(label: Column, feats: Sequence[Column]) -> list[Column]:
    columns = [*feats, label]
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(columns)]]
    return aggs + [F.covar_pop(a, columns[j]).alias(f"cov{i}_{j}") for i, a in enumerate(columns) for j in range(i, len(columns))]


def _to_gram(row, k: int) -> Gram:
    scatter = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            scatter[i, j] = scatter[j, i] = (row[f"cov{i}_{j}"] or 0.0) * row["n"]
    return Gram(float(row["n"] or 0.0), np.array([row[f"mean{i}"] or 0.0 for i in range(k + 1)], dtype=float), scatter)


def gram(df: DataFrame, label: str, features: Sequence[str]) -> Gram:
    """Sufficient statistics of ``label`` on ``features`` (cast to double) in one pass."""
    y = F.col(label).cast("double")
    xs = [F.col(c).cast("double") for c in features]
    return _to_gram(df.agg(*_gram_aggs(y, xs)).first(), len(features))


def grouped_gram(df: DataFrame, group: str, label: str, features: Sequence[str]) -> dict:
    """One ``Gram`` per value of ``group`` (such as a fold number), from one pass."""
    y = F.col(label).cast("double")
    xs = [F.col(c).cast("double") for c in features]
    rows = df.groupBy(group).agg(*_gram_aggs(y, xs)).collect()
    return {r[group]: _to_gram(r, len(features)) for r in rows}


def solve_ridge(g: Gram, penalty: np.ndarray | float = 0.0) -> tuple[float, np.ndarray] | None:
    """Minimise SSE + sum_j penalty_j * w_j^2 with an unpenalised intercept.

    ``penalty`` 0 is ordinary least squares.  Returns None when the minimiser is not unique
    (a rank-deficient design with no penalty on the deficient direction).
    """
    if g.n < 1:
        return None
    cxx, cxy, _ = g.centred()
    k = len(cxy)
    pen = np.broadcast_to(np.asarray(penalty, dtype=float), (k,))
    # What folds leave of a constant feature when they are taken apart is rounding error of its mean.
    constant = np.diag(cxx) <= g.n * (ROUNDING * g.mean_x) ** 2
    cxx[constant], cxx[:, constant] = 0.0, 0.0
    cxy = np.where(constant, 0.0, cxy)
    a = cxx + np.diag(pen)
    scale = np.sqrt(np.maximum(np.diag(a), 0.0))
    if np.any(scale == 0):
        return None
    a_s = a / np.outer(scale, scale)
    sv = np.linalg.svd(a_s, compute_uv=False)
    if sv[-1] <= RANK_TOL * sv[0]:
        return None
    w = np.linalg.solve(a_s, cxy / scale) / scale
    intercept = g.mean_y - float(g.mean_x @ w)
    return intercept, w


def solve_lasso(g: Gram, l1: np.ndarray, max_sweeps: int = 100_000, tol: float = 1e-13, start: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """Minimise (1/2n) SSE + sum_j l1_j |w_j| with an unpenalised intercept.

    Cyclic coordinate descent on the centred Gram matrix, run until no weight moves by more
    than ``tol`` relative to its scale; exact zeros come from the soft threshold.  It begins at
    the weights ``start``, such as those of a similar penalty, or at zero.
    """
    cxx, cxy, _ = g.centred()
    n = g.n
    a = cxx / n
    b = cxy / n
    k = len(b)
    varies = np.diag(a) > (ROUNDING * g.mean_x) ** 2
    w = np.zeros(k) if start is None else np.where(varies, start, 0.0)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(k):
            if not varies[j]:
                continue
            rho = b[j] - float(a[j] @ w) + a[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1[j], 0.0) / a[j, j]
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(a[j, j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.sqrt(max(g.var_y(), 0.0))):
            break
    return g.mean_y - float(g.mean_x @ w), w


def lasso_objective(g: Gram, intercept: float, w: np.ndarray, l1: np.ndarray) -> float:
    return g.sse(intercept, w) / (2 * g.n) + float(np.sum(l1 * np.abs(w)))


def sample_std(g: Gram) -> tuple[float, np.ndarray]:
    """Sample standard deviations (divisor n - 1) of the label and of each feature."""
    cxx, _, cyy = g.centred()
    d = max(g.n - 1, 1.0)
    return float(np.sqrt(max(cyy, 0.0) / d)), np.sqrt(np.maximum(np.diag(cxx), 0.0) / d)


def linear_expr(intercept: float, weights: Mapping[str, float], cast: str = "double") -> Column:
    """``intercept + sum(weight * feature)`` as a column expression (NULL if any feature is NULL)."""
    expr = F.lit(float(intercept))
    for c, w in weights.items():
        expr = expr + F.lit(float(w)) * F.col(c).cast(cast)
    return expr


def coefficient_rows(features: Sequence[str], fit: tuple[float, np.ndarray] | None) -> list[tuple]:
    """(term, coefficient) rows, intercept first; all NULL for a non-unique fit."""
    terms = ["intercept", *features]
    if fit is None:
        return [(t, None) for t in terms]
    intercept, w = fit
    return [("intercept", float(intercept))] + [(c, float(v)) for c, v in zip(features, w)]


def coefficients_frame(spark, features: Sequence[str], fit) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(features, fit), "term string, coefficient double")
