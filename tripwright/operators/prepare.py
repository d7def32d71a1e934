"""Row-level preparation: renames, casts, missing-value filters, range filters and joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table that is broadcast to every task; bigger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 2_000_000


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in mapping order (renames may chain) in one projection."""
    if not isinstance(mapping, Mapping):
        raise ValueError("rename expects a mapping of old to new names")
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns; unparseable values become NULL unless ``strict``, which raises."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()})


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN for a floating column."""
    dtype = dict(df.dtypes)[c]
    col = F.col(f"`{c}`")
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    """Drop rows with NULL or NaN (any or all of ``subset``); empty strings are values."""
    cols = list(subset or df.columns)
    flags = [is_missing(df, c) for c in cols]
    if how == "all":
        cond = flags[0]
        for f in flags[1:]:
            cond = cond & f
    else:
        cond = flags[0]
        for f in flags[1:]:
            cond = cond | f
    return df.where(~cond)


def drop_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or the empty string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.where(cond)


def filter_ranges(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Keep rows inside every bound in one conjunction (pushed down where possible).

    Each bound is ``(low, high)`` or ``(low, high, "[]")`` with brackets for closed ends and
    parentheses for open ones; ``None`` leaves a side unbounded.  NULL fails every bound.
    """
    cond = F.lit(True)
    for c, spec in bounds.items():
        lo, hi = spec[0], spec[1]
        kind = spec[2] if len(spec) > 2 else "[]"
        col = F.col(c)
        cond = cond & col.isNotNull()
        if lo is not None:
            cond = cond & (col >= lo if kind[0] == "[" else col > lo)
        if hi is not None:
            cond = cond & (col <= hi if kind[1] == "]" else col < hi)
    return df.where(cond)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies."""
    return df.dropDuplicates(list(keys))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only behind a measured size bound; otherwise a plain (shuffle) side."""
    return F.broadcast(df) if df.count() <= max_rows else df


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on every shared column name; refuses a join with nothing shared."""
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("natural_join: the tables share no column, which would be a cross product")
    return left.join(right, shared, how)


def join_calendar(df: DataFrame, calendar: DataFrame, on: str = "date", calendar_key: str = "Date") -> DataFrame:
    """Left join of date attributes, keeping the fact table's key column only.

    The calendar has one row per date, so its size is bounded by the date span; it is
    broadcast after that bound is checked.
    """
    cal = calendar.dropDuplicates([calendar_key]).withColumnRenamed(calendar_key, "_cal_date")
    joined = df.join(broadcast_if_small(cal), F.col(on) == F.col("_cal_date"), "left")
    return joined.drop("_cal_date")


def dummies(df: DataFrame, col: str, categories=None, names=None, drop: bool = False) -> DataFrame:
    """One 0/1 column per category of ``col`` (exact match; NULL gives all zeros).

    ``categories`` fixes the vocabulary; otherwise the sorted distinct values are used.  ``names`` maps categories to column names (default: the value).
    Name collisions with existing columns are refused.
    """
    if categories is None:
        # One value per column of the result.
        categories = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
    names = names or {c: str(c) for c in categories}
    new = [names[c] for c in categories]
    clash = (set(new) & (set(df.columns) - {col})) | ({n for n in new if new.count(n) > 1})
    if clash:
        raise ValueError(f"dummy column names collide: {sorted(clash)}")
    out = df.withColumns({names[c]: F.when(F.col(col) == F.lit(c), 1).otherwise(0) for c in categories})
    return out.drop(col) if drop else out


def calendar(spark, start: str, end: str) -> DataFrame:
    """Date dimension from ``start`` to ``end`` (inclusive), one row per date.

    Day is dd/MM/yyyy, names are full English names, Day_of_week runs Monday 1 to Sunday 7,
    and Week_of_month is 1 for days 1 to 7, 2 for days 8 to 14, and so on.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("Date")
    )
    return calendar_attributes(days, "Date")


def calendar_attributes(days: DataFrame, date_col: str = "Date") -> DataFrame:
    d = F.col(date_col)
    return days.select(
        d.alias("Date"),
        F.date_format(d, "dd/MM/yyyy").alias("Day"),
        F.date_format(d, "EEEE").alias("Day_Name"),
        F.dayofmonth(d).alias("Day_of_month"),
        (F.weekday(d) + 1).alias("Day_of_week"),
        F.date_format(d, "MM").alias("Month"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.month(d).alias("Month_Number"),
        F.quarter(d).alias("Quarter_Number"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("Week_of_month"),
        F.date_format(d, "yyyy-MM").alias("Year_Month"),
        F.year(d).alias("Year"),
    )
