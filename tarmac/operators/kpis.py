"""Report aggregates over Silver rows.

The KPI set: r0 of summed flights, delay minutes and cancellations, and r2 of
the unweighted means of the rounded row rates (each row weighs the same,
whatever its flight count). Means are exact: see
:mod:`tarmac.functions.rounding`.

All aggregates are ordinary ``groupBy().agg()`` expressions, so Spark computes
a partial aggregate in every task before the shuffle; a key holding a third
of all rows sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.rounding import exact_mean_r2, exact_remainder_r2, r0, r2

KPI_COLUMNS = [
    "total_flights",
    "total_delay_mins",
    "total_cancellations",
    "avg_delay_per_flight",
    "avg_on_time_pct",
    "avg_cancellation_rate",
]

CAUSE_MIX_COLUMNS = [
    "total_delay_mins",
    "avg_pct_carrier",
    "avg_pct_weather",
    "avg_pct_nas",
    "avg_pct_late_aircraft",
    "avg_pct_security",
]

#: The column that counts flights.
FLIGHTS = "arr_flights"

SHARES = ["pct_carrier_delay", "pct_weather_delay", "pct_nas_delay", "pct_late_aircraft_delay"]


def kpi_aggregates() -> dict[str, Column]:
    return {
        "total_flights": r0(F.sum("arr_flights")),
        "total_delay_mins": r0(F.sum("arr_delay")),
        "total_cancellations": r0(F.sum("arr_cancelled")),
        "avg_delay_per_flight": exact_mean_r2(F.col("avg_delay_per_flight")),
        "avg_on_time_pct": exact_mean_r2(F.col("on_time_pct")),
        "avg_cancellation_rate": exact_mean_r2(F.col("cancellation_rate")),
    }


def kpi_summary(silver: DataFrame, keys: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """The KPI set per distinct key tuple; null keys form their own groups."""
    aggs = {**kpi_aggregates(), **(extra or {})}
    return silver.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def cause_mix(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Summed delay minutes and mean cause shares, security as the remainder.

    The security share never reads ``security_delay``: it is 100 minus the
    four unrounded mean shares, so a row without delay counts as 100%
    security and rounding can leave it slightly below 0.
    """
    aggs = {
        "total_delay_mins": r0(F.sum("arr_delay")),
        "avg_pct_carrier": exact_mean_r2(F.col("pct_carrier_delay")),
        "avg_pct_weather": exact_mean_r2(F.col("pct_weather_delay")),
        "avg_pct_nas": exact_mean_r2(F.col("pct_nas_delay")),
        "avg_pct_late_aircraft": exact_mean_r2(F.col("pct_late_aircraft_delay")),
        "avg_pct_security": exact_remainder_r2([F.col(c) for c in SHARES]),
    }
    return silver.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def flight_weighted_kpis(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Rates from the totals, so each flight weighs the same."""
    sums = silver.groupBy(*keys).agg(
        F.sum("arr_flights").alias("_f"),
        F.sum("arr_del15").alias("_d15"),
        F.sum("arr_cancelled").alias("_x"),
        F.sum("arr_delay").alias("_m"),
    )
    f = F.col("_f")
    return sums.select(
        *keys,
        r0(f).alias("total_flights"),
        r2(F.try_divide(F.col("_m"), f)).alias("delay_per_flight"),
        r2(F.try_divide(f - F.col("_d15"), f) * 100).alias("on_time_pct"),
        r2(F.try_divide(F.col("_x"), f) * 100).alias("cancellation_rate"),
    )


def min_volume(df: DataFrame, threshold: float, flights: str = "_flights_raw") -> DataFrame:
    """Keep groups whose unrounded flight sum reaches ``threshold``."""
    return df.where(F.col(flights) >= F.lit(threshold)).drop(flights)
