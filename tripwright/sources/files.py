"""File sources and table sinks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Read Parquet from a folder or a glob.

    A glob that reaches the data files drops partition columns unless ``base_path`` names the
    root of the partitioned tree, so pass it whenever the glob goes below the root.
    """
    reader = spark.read
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


# Values come back as they were: quotes are doubled, blanks and line breaks stay, and only
# a quoted empty field is an empty text (an unquoted one is NULL).
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A reader turns each text equal to this value into NULL, so it is a noncharacter that no text holds.
READ_AS_NULL = "\uffff"


def read_csv(spark: SparkSession, path: str, header: bool = False, sep: str = ",") -> DataFrame:
    """Read CSV as text columns (positional ``_c0``, ``_c1`` ... without a header), no inference.

    With a header, a file whose column names differ from those of the others stops the job.
    """
    return spark.read.options(
        **CSV_OPTIONS, emptyValue="", nullValue=READ_AS_NULL, multiLine=True, header=header, sep=sep, enforceSchema=not header
    ).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, partition_by: list[str] | None = None) -> str:
    """Write CSV files that ``read_csv`` reads back without loss, in folders by ``partition_by``.

    Quoted line breaks keep a reader from splitting a file, so files hold at most a million rows.
    """
    keys = partition_by or []
    # Rows are dealt out before they become text, which is longer.
    dealt = df.hint("rebalance", *(F.col(f"`{c}`") for c in keys)) if keys else df
    writer = dealt.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in df.columns)).write
    writer.options(**CSV_OPTIONS, emptyValue='""', nullValue="", header=header, maxRecordsPerFile=1_000_000).partitionBy(*keys).csv(path)
    return path


def read_time_range(
    spark: SparkSession,
    path: str,
    ts_col: str,
    start: str | datetime,
    end: str | datetime,
    year_col: str | None = None,
    month_col: str | None = None,
) -> DataFrame:
    """Rows whose ``ts_col`` lies in [start, end], both ends included.

    When the data is stored in year/month folders, the equivalent filter on the partition
    columns prunes every folder the range cannot touch; the timestamp filter itself is pushed
    to the Parquet scan.
    """
    start_ts = datetime.fromisoformat(str(start)) if not isinstance(start, datetime) else start
    end_ts = datetime.fromisoformat(str(end)) if not isinstance(end, datetime) else end
    df = spark.read.parquet(path)
    cond = F.col(ts_col).between(F.lit(start_ts).cast("timestamp_ntz"), F.lit(end_ts).cast("timestamp_ntz"))
    if year_col and month_col:
        lo, hi = start_ts.year * 12 + start_ts.month, end_ts.year * 12 + end_ts.month
        ym = F.col(year_col) * 12 + F.col(month_col)
        cond = ym.between(lo, hi) & cond
    return df.where(cond)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view and return the frame."""
    df.createOrReplaceTempView(name)
    return df


def save_table(df: DataFrame, name: str, path: str, mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Save ``df`` as a catalog table stored at ``path``, which must be a new location.

    ``mode="overwrite"`` replaces an earlier table of that name; ``"errorifexists"`` fails if
    the table exists.  All files are written before the name is switched to them, so a failed
    write leaves the earlier table as it was.
    """
    if mode == "errorifexists":
        df.write.format(fmt).mode(mode).option("path", path).saveAsTable(name)
        return name
    spark = df.sparkSession
    df.write.format(fmt).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return name


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> str:
    """Write Parquet folders by ``partition_by``; rows are clustered by the keys first so each
    task writes few files, and a folder with many rows is split among several tasks."""
    (df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path))
    return path
