"""Compare estimators: concurrent trials within a time budget, and cross-validation of any regression model."""

from __future__ import annotations

import concurrent.futures as cf
import time
import uuid
import warnings
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PARALLEL_TRIALS = 4


def run_trials(spark: SparkSession, trials: Mapping[Any, Callable[[], Any]], deadline: float | None = None, parallelism: int = PARALLEL_TRIALS) -> dict[Any, Any]:
    """Results of the trials that end before ``deadline`` (a ``time.monotonic`` value), at most ``parallelism`` at once.

    Each trial runs its Spark jobs in a group of its own, and groups that are unfinished at the
    deadline are cancelled.  A trial that fails gives a warning and no result.
    """
    sc, run_id = spark.sparkContext, uuid.uuid4().hex[:8]

    def run(key: Any) -> Any:
        sc.setJobGroup(f"trials-{run_id}-{key}", f"trial {key}", interruptOnCancel=True)
        return trials[key]()

    with cf.ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {pool.submit(run, key): key for key in trials}
        done, late = cf.wait(futures, timeout=None if deadline is None else max(0.0, deadline - time.monotonic()))
        running = [f for f in late if not f.cancel()]
        while running:  # a trial that is between two Spark jobs outlives one cancellation
            for f in running:
                sc.cancelJobGroup(f"trials-{run_id}-{futures[f]}")
            running = list(cf.wait(running, timeout=0.2).not_done)
    for f in done:
        if f.exception() is not None:
            warnings.warn(f"trial {futures[f]} failed: {f.exception()}", stacklevel=2)
    return {futures[f]: f.result() for f in done if f.exception() is None}


def cross_validate(rows: DataFrame, estimators: Mapping[Any, Estimator], label: str, fold: str = "fold", parallelism: int = PARALLEL_TRIALS) -> list[tuple]:
    """(setting, fold, train rows, test rows, train r2, test r2, train mse, test mse) for every estimator and fold.

    ``rows`` holds the label, whatever the estimators read, and a fold number.  Each model learns
    from the other folds and then scores all rows in one pass, which gives both sides.  The
    rows are persisted meanwhile.  R2 is NULL where the label doesn't vary, and a side without
    rows has no scores.  A model that can't be fitted is an error.
    """
    rows = rows.persist()
    try:
        folds = sorted(r[0] for r in rows.select(fold).distinct().collect())
        y = F.col(label).cast("double")

        def side(test: bool) -> list:
            here = (F.col("held_out") == test).alias("here")
            value, error = F.when(here, y), F.when(here, (y - F.col("prediction")) ** 2)
            return [F.count(value).alias(f"rows_{test}"), F.avg(error).alias(f"mse_{test}"), F.var_pop(value).alias(f"var_{test}")]

        def scored(setting: Any, number: int) -> Callable[[], Row]:
            held_out = F.col(fold) == number
            return lambda: estimators[setting].fit(rows.where(~held_out)).transform(rows).withColumn("held_out", held_out).agg(*side(False), *side(True)).first()

        trials = {(setting, number): scored(setting, number) for setting in estimators for number in folds}
        found = run_trials(rows.sparkSession, trials, parallelism=parallelism)
    finally:
        rows.unpersist()
    if missing := trials.keys() - found.keys():
        raise RuntimeError(f"no model could be fitted for {sorted(missing)}")

    def r2(row: Row, test: bool) -> float | None:
        return 1 - row[f"mse_{test}"] / row[f"var_{test}"] if row[f"var_{test}"] else None

    return [(*key, r["rows_False"], r["rows_True"], r2(r, False), r2(r, True), r["mse_False"], r["mse_True"]) for key, r in ((key, found[key]) for key in trials)]
