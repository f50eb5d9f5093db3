"""KPI breakdowns of Silver rows along other keys, and label distributions.

Distribution shares are computed on the aggregated rows (a window per carrier
or year over at most a handful of rows each), never on Silver rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.rounding import exact_mean_r2, r0, r2
from tarmac.operators.kpis import KPI_COLUMNS, kpi_summary, min_volume
from tarmac.operators.ranking import global_rank, with_previous_change, with_rank
from tarmac.schemas import CAUSE_PRIORITY


def carrier_year_kpis(silver: DataFrame) -> DataFrame:
    keys = ["carrier", "carrier_name", "year"]
    return kpi_summary(silver, keys).select(*keys, *KPI_COLUMNS)


def carrier_airport_kpis(silver: DataFrame) -> DataFrame:
    keys = ["carrier", "airport"]
    return kpi_summary(silver, keys, extra={"silver_rows": F.count(F.lit(1))})


def monthly_kpis(silver: DataFrame) -> DataFrame:
    return kpi_summary(silver, ["year", "month"])


def calendar_month_seasonality(silver: DataFrame) -> DataFrame:
    return kpi_summary(silver, ["month"], extra={"years_seen": F.count_distinct("year")})


def carrier_rank_by_year(silver: DataFrame) -> DataFrame:
    ranked = with_rank(carrier_year_kpis(silver), "avg_delay_per_flight", "performance_rank", partition_by=["year"])
    return ranked.select("year", "carrier", "carrier_name", "avg_delay_per_flight", "performance_rank")


def airport_rank_by_year(silver: DataFrame, min_flights: float = 5000.0) -> DataFrame:
    keys = ["year", "airport", "airport_name"]
    kpis = kpi_summary(silver, keys, extra={"_flights_raw": F.sum("arr_flights")})
    busy = min_volume(kpis, min_flights)
    return global_rank(
        busy, "avg_delay_per_flight", "delay_rank", descending=True, dense=True, partition_by=["year"]
    ).select(*keys, *KPI_COLUMNS, "delay_rank")


def carrier_yoy_trends(silver: DataFrame) -> DataFrame:
    yearly = (
        silver.where(F.col("carrier").isNotNull() & F.col("year").isNotNull())
        .groupBy("carrier", "year")
        .agg(
            exact_mean_r2(F.col("avg_delay_per_flight")).alias("avg_delay_per_flight"),
            exact_mean_r2(F.col("on_time_pct")).alias("avg_on_time_pct"),
        )
    )
    return with_previous_change(
        yearly,
        order_by="year",
        partition_by=["carrier"],
        relative={"yoy_delay_change_pct": "avg_delay_per_flight"},
        absolute={"yoy_on_time_change": "avg_on_time_pct"},
    )


def carrier_cancellation_trend(silver: DataFrame) -> DataFrame:
    """Per carrier code and year: cancellations, mean cancellation rate, change in points.

    The change is against the carrier's previous year present (gaps bridged),
    null in its first year; names are ignored, so a renamed carrier stays one
    series.
    """
    yearly = (
        silver.where(F.col("carrier").isNotNull() & F.col("year").isNotNull())
        .groupBy("carrier", "year")
        .agg(
            r0(F.sum("arr_cancelled")).alias("total_cancellations"),
            exact_mean_r2(F.col("cancellation_rate")).alias("avg_cancellation_rate"),
        )
    )
    return with_previous_change(
        yearly, order_by="year", partition_by=["carrier"], absolute={"yoy_cancellation_change": "avg_cancellation_rate"}
    )


def _share_of(group: list[str], count_col: str) -> F.Column:
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return r2(F.col(count_col) / total * 100)


def dominant_cause_counts(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("carrier", "dominant_cause").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share_pct", _share_of(["carrier"], "rows"))


def delay_category_by_year(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("year", "delay_category").agg(
        F.count(F.lit(1)).alias("rows"), r0(F.sum("arr_flights")).alias("flights")
    )
    return counts.withColumn("row_share_pct", _share_of(["year"], "rows"))


def overall_cause_totals(silver: DataFrame) -> DataFrame:
    """One row per cause: minutes, share of all cause minutes, rows it dominates.

    A single global aggregate (one partial row per task), then unpivoted.
    """
    aggs = []
    for i, (label, minutes) in enumerate(CAUSE_PRIORITY):
        aggs.append(F.sum(F.coalesce(F.col(minutes), F.lit(0.0))).alias(f"m{i}"))
        aggs.append(F.count_if(F.col("dominant_cause") == label).alias(f"d{i}"))
    totals = silver.agg(*aggs)
    all_minutes = None
    for i in range(len(CAUSE_PRIORITY)):
        all_minutes = F.col(f"m{i}") if all_minutes is None else all_minutes + F.col(f"m{i}")
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("cause"),
                F.col(f"m{i}").alias("m"),
                F.col(f"d{i}").alias("d"),
            )
            for i, (label, _) in enumerate(CAUSE_PRIORITY)
        ]
    )
    per_cause = totals.select(all_minutes.alias("all_m"), F.inline(rows))
    return per_cause.select(
        "cause",
        r0(F.col("m")).alias("minutes"),
        r2(F.try_divide(F.col("m"), F.when(F.col("all_m") != 0, F.col("all_m"))) * 100).alias("share_pct"),
        F.col("d").alias("dominant_rows"),
    )
