"""Approximate answers and samples, for cheap exploration at scale.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
sketches; both are mergeable aggregates, so each task sketches its own rows
and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.analytics import silver_rows

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct carrier-airport services per year."""
    silver = silver_rows(spark, tables_dir).where(
        F.col("year").isNotNull() & F.col("carrier").isNotNull() & F.col("airport").isNotNull()
    )
    return silver.groupBy("year").agg(
        F.approx_count_distinct(F.struct("carrier", "airport"), DISTINCT_RSD).cast("double").alias("routes_estimate")
    )


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of row mean delay per carrier."""
    silver = silver_rows(spark, tables_dir).where(F.col("carrier").isNotNull())
    q = F.percentile_approx("avg_delay_per_flight", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return silver.groupBy("carrier").agg(q.alias("q")).select(
        "carrier", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_median_on_time_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median on-time rate per airport and year, with the exact row count."""
    silver = silver_rows(spark, tables_dir).where(F.col("airport").isNotNull() & F.col("year").isNotNull())
    return silver.groupBy("airport", "year").agg(
        F.percentile_approx("on_time_pct", 0.5, QUANTILE_ACCURACY).alias("median_on_time"),
        F.count(F.lit(1)).alias("rows"),
    )


def stratified_sample_by_carrier(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240601
) -> DataFrame:
    """Each Silver row kept independently with probability ``fraction``.

    Equal inclusion rates in every carrier make the stratified sample a
    Bernoulli sample of all rows, which needs no per-carrier fractions and
    no knowledge of the carriers in advance.
    """
    silver = silver_rows(spark, tables_dir).select(
        "year", "month", "carrier", "airport", "arr_flights", "avg_delay_per_flight"
    )
    return silver.sample(withReplacement=False, fraction=float(fraction), seed=seed)
