"""Cleaning: measure fill, the active-row filter, audit stamps and counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import MEASURE_COLUMNS


def active_rows(flights: str = "arr_flights") -> Column:
    """Rows with a positive flight count once null and NaN count as 0.

    Written against the raw column (``> 0`` and not NaN, since Spark orders
    NaN above every number) so the comparison reaches the Parquet scan as a
    pushed filter instead of waiting for the fill.
    """
    c = F.col(flights)
    return (c > 0) & ~F.isnan(c)


def fill_measures(df: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """Null and NaN measures become 0; key columns stay as they are.

    The filled columns are declared non-nullable, which keeps the generated
    code of every expression built on them free of null checks.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.nanvl(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in present})


def keep_active(df: DataFrame) -> DataFrame:
    return df.where(active_rows())


def stamp(df: DataFrame, name: str, at: _dt.datetime | None = None) -> DataFrame:
    """Add one audit time for the whole write (the query start, unless given)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def filter_accounting(raw: DataFrame) -> DataFrame:
    """Rows entering cleaning, rows kept and rows removed, in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(active_rows()).alias("rows_after"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )
