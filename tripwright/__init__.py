"""tripwright: distributed preparation, profiling, modelling and scoring of tabular trip data on Spark.

Every operator is expressed with DataFrames, Spark SQL, MLlib or Structured Streaming so the
work is partitioned and shuffled by Spark; only bounded results (vocabularies, coefficients,
metrics) ever reach the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
