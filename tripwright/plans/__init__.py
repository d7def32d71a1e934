"""The jobs: each is a function of a SparkSession and a folder of Parquet tables that returns a DataFrame."""
