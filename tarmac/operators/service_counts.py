"""Distinct carrier-airport services over any span of months, from one small summary per month.

A summary is a sketch of fixed size (about 16 kB), however many services a month has.
Sketches of several months merge into that of all of them, so a service that runs in
many months counts once, and Silver isn't needed again. The standard error is 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.services import calendar_rows

_LOG_SIZE = 14

SUMMARY_SCHEMA = "month int, services binary"


def monthly_service_sketches(silver: DataFrame) -> DataFrame:
    """One row per month with Silver rows: ``month`` (year * 100 + month) and the sketch of its ``services``."""
    return (
        calendar_rows(silver, ["carrier", "airport"])
        .groupBy((F.col("year") * 100 + F.col("month")).alias("month"))
        .agg(F.hll_sketch_agg(F.xxhash64("carrier", "airport"), F.lit(_LOG_SIZE)).alias("services"))
    )


def service_counts_any_span(sketches: DataFrame) -> DataFrame:
    """The estimated number of distinct services for every pair of first and last month.

    For each last month, sketches are merged backwards one by one, so every span costs one merge.
    """
    months = sketches.agg(F.array_sort(F.collect_list("month")).alias("all")).scalar()
    ends = F.filter("months", lambda m: m >= F.col("month"))
    placed = sketches.withColumn("months", months).select(F.col("month").alias("first_month"), "services", F.explode(ends).alias("last_month"))
    back = Window.partitionBy("last_month").orderBy(F.col("first_month").desc()).rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("services").over(back)
    return placed.select("first_month", "last_month", F.hll_sketch_estimate(merged).cast("double").alias("services_estimate"))
