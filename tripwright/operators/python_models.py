"""Score tables with models that are plain Python objects in a file, whatever library they come from."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripwright.session import open_store, ship_package

BATCH_ROWS = 10_000


def save_python_model(model: Any, path: str) -> str:
    """Write an object to a new file; classes that no module holds are written with it."""
    store, name = open_store(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        out.write(cloudpickle.dumps(model))
    return path


def load_python_model(path: str) -> Any:
    """The object in a file.  Loading runs code that the file names, so it must come from someone trusted."""
    store, name = open_store(path)
    with store.open_input_stream(name) as file:
        return pickle.loads(file.read())


def python_prediction(spark: SparkSession, path: str, features: Sequence[str]) -> Column:
    """What the model's ``predict`` returns for each row's features, as a double; none and NaN become NULL.

    ``predict`` gets an array with one row of numbers per table row and returns one number for
    each.  Missing features are NaN.  Each Python worker loads the model once.
    """
    ship_package(spark)

    def load() -> Callable[[np.ndarray], np.ndarray]:
        model = load_python_model(path)
        return lambda rows: np.array([np.nan if p is None else float(p) for p in model.predict(rows)])

    predict = predict_batch_udf(load, return_type=DoubleType(), batch_size=BATCH_ROWS, input_tensor_shapes=[[len(features)]])
    prediction = predict(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in features]))
    return F.when(~F.isnan(prediction), prediction)
