"""Service history of carrier-airport pairs and per-carrier time series.

Everything is pre-aggregated to one row per (carrier, airport, month) or
(carrier, month) before any window runs, so a window partition holds one
series of at most a few hundred months, whatever the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.rounding import r0, r2
from tarmac.operators.ranking import global_rank


def calendar_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with non-null keys and year, and a real calendar month."""
    cond = F.col("year").isNotNull() & F.col("month").between(1, 12)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return year * 12 + (month - 1)


def carrier_market_share(silver: DataFrame) -> DataFrame:
    flights = (
        calendar_rows(silver, ["carrier", "airport"])
        .groupBy("airport", "year", "carrier")
        .agg(F.sum("arr_flights").alias("_f"))
    )
    at_airport = Window.partitionBy("airport", "year")
    return flights.select(
        "airport",
        "year",
        "carrier",
        r0(F.col("_f")).alias("flights"),
        r2(F.try_divide(F.col("_f"), F.sum("_f").over(at_airport)) * 100).alias("share_pct"),
        F.rank().over(at_airport.orderBy(F.col("_f").desc())).cast("int").alias("share_rank"),
    )


def rolling_twelve_month_delay(silver: DataFrame) -> DataFrame:
    monthly = (
        calendar_rows(silver, ["carrier", "airport"])
        .groupBy("carrier", "year", "month")
        .agg(F.sum("arr_flights").alias("_f"), F.sum("arr_delay").alias("_m"))
        .withColumn("_i", month_index(F.col("year"), F.col("month")))
    )
    w = Window.partitionBy("carrier").orderBy("_i").rangeBetween(-11, 0)
    return monthly.select(
        "carrier",
        "year",
        "month",
        r0(F.sum("_f").over(w)).alias("window_flights"),
        r2(F.try_divide(F.sum("_m").over(w), F.sum("_f").over(w))).alias("delay_per_flight"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    )


def reported_months(raw: DataFrame) -> DataFrame:
    """Distinct (carrier, airport, month index) with any report, whatever its measures."""
    return (
        calendar_rows(raw, ["carrier", "airport"])
        .select("carrier", "airport", month_index(F.col("year"), F.col("month")).alias("_i"))
        .distinct()
    )


def yyyymm(i: Column) -> Column:
    """A month index as year * 100 + month."""
    return (F.floor(i / 12) * 100 + (i % 12) + 1).cast("int")


def route_service_spans(raw: DataFrame) -> DataFrame:
    spans = reported_months(raw).groupBy("carrier", "airport").agg(
        F.min("_i").alias("_lo"), F.max("_i").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    return spans.select(
        "carrier",
        "airport",
        yyyymm(F.col("_lo")).alias("first_month"),
        yyyymm(F.col("_hi")).alias("last_month"),
        F.col("_n").cast("int").alias("months_reported"),
        (F.col("_hi") - F.col("_lo") + 1 - F.col("_n")).cast("int").alias("months_missing"),
    )


def missing_service_months(raw: DataFrame) -> DataFrame:
    """Every month strictly inside a pair's reported span that has no report.

    The span of each pair is expanded to its calendar months (a few hundred
    at most) and the reported months removed with an anti join on the pair
    and month, both sides partitioned by the pair.
    """
    reported = reported_months(raw)
    spans = reported.groupBy("carrier", "airport").agg(F.min("_i").alias("_lo"), F.max("_i").alias("_hi"))
    inside = spans.where(F.col("_hi") - F.col("_lo") > 1).select(
        "carrier", "airport", F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("_i")
    )
    gaps = inside.join(reported, ["carrier", "airport", "_i"], "left_anti")
    return gaps.select(
        "carrier",
        "airport",
        F.floor(F.col("_i") / 12).cast("int").alias("year"),
        ((F.col("_i") % 12) + 1).cast("int").alias("month"),
    )


def routes_added_dropped(silver: DataFrame) -> DataFrame:
    active = calendar_rows(silver, ["carrier", "airport"]).select("carrier", "airport", "year").distinct()
    now = active.withColumn("_now", F.lit(True))
    before = active.select("carrier", "airport", (F.col("year") + 1).alias("year")).withColumn("_before", F.lit(True))
    both = now.join(before, ["carrier", "airport", "year"], "full_outer")
    per_year = both.groupBy("year").agg(
        F.count_if(F.col("_now").isNotNull()).alias("active"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).alias("added"),
        F.count_if(F.col("_now").isNull() & F.col("_before").isNotNull()).alias("dropped"),
    )
    span = active.agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    years = span.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("year"))
    return years.join(per_year, "year", "left").select(
        "year",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
    )


def worst_month_per_carrier(silver: DataFrame) -> DataFrame:
    monthly = (
        calendar_rows(silver, ["carrier", "airport"])
        .groupBy("carrier", "year", "month")
        .agg(F.sum("arr_flights").alias("_f"), F.sum("arr_delay").alias("_m"))
        .withColumn("_dpf", F.try_divide(F.col("_m"), F.col("_f")))
    )
    # Largest value first; on a tie the earliest month (smallest index) wins.
    order = F.struct(F.col("_dpf"), (-month_index(F.col("year"), F.col("month"))).alias("_neg_i"))
    best = monthly.groupBy("carrier").agg(F.max_by(F.struct("year", "month", "_dpf", "_f"), order).alias("b"))
    return best.select(
        "carrier",
        F.col("b.year").alias("year"),
        F.col("b.month").alias("month"),
        r2(F.col("b._dpf")).alias("delay_per_flight"),
        r0(F.col("b._f")).alias("flights"),
    )


def carrier_delay_trend_slope(silver: DataFrame) -> DataFrame:
    yearly = (
        silver.where(F.col("carrier").isNotNull() & F.col("year").isNotNull())
        .groupBy("carrier", "year")
        .agg(F.try_divide(F.sum("arr_delay"), F.sum("arr_flights")).alias("_y"))
    )
    x = F.col("year").cast("double")
    return yearly.groupBy("carrier").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.when(F.count(F.lit(1)) >= 2, F.try_divide(F.covar_pop(x, F.col("_y")), F.var_pop(x))).alias("slope"),
    )


def airport_delay_percentile(silver: DataFrame) -> DataFrame:
    per_airport = (
        silver.where(F.col("airport").isNotNull() & F.col("year").isNotNull())
        .groupBy("year", "airport")
        .agg(F.sum("arr_flights").alias("_f"), F.sum("arr_delay").alias("_m"))
        .withColumn("_dpf", F.try_divide(F.col("_m"), F.col("_f")))
    )
    airports = per_airport.groupBy("year").agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(per_airport, "_dpf", "_rank", partition_by=["year"]).join(airports, "year")
    return ranked.select(
        "year",
        "airport",
        r0(F.col("_f")).alias("flights"),
        r2(F.col("_dpf")).alias("delay_per_flight"),
        ((F.col("_rank") - 1) / F.greatest(F.col("_n") - 1, F.lit(1))).alias("pct_rank"),
    )


def cancellation_hotspots(silver: DataFrame, k: int = 10, min_flights: float = 100.0) -> DataFrame:
    cols = ["year", "month", "carrier", "airport", "arr_flights", "arr_cancelled", "cancellation_rate"]
    return (
        silver.where(F.col("arr_flights") >= F.lit(float(min_flights)))
        .select(*cols)
        .orderBy(
            F.col("cancellation_rate").desc_nulls_last(),
            F.col("year").asc_nulls_first(),
            F.col("month").asc_nulls_first(),
            F.col("carrier").asc_nulls_first(),
            F.col("airport").asc_nulls_first(),
            F.col("arr_cancelled").desc_nulls_last(),
        )
        .limit(int(k))
    )


def cancellation_anomalies(silver: DataFrame, min_rows: int = 12, z_limit: float = 3.0) -> DataFrame:
    """Rows whose cancellation rate is more than ``z_limit`` deviations above their series.

    Series statistics come from a partial aggregate per (carrier, airport);
    the rows are then joined back to them. Adaptive execution turns the join
    into a broadcast when the statistics turn out small, and splits a skewed
    series otherwise.
    """
    rows = silver.where(F.col("carrier").isNotNull() & F.col("airport").isNotNull())
    stats = (
        rows.groupBy("carrier", "airport")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("cancellation_rate").alias("_m"),
            F.stddev_pop("cancellation_rate").alias("_s"),
        )
        .where((F.col("_n") >= min_rows) & (F.col("_s") > 0))
    )
    flagged = rows.select("carrier", "airport", "year", "month", "cancellation_rate").join(
        stats, ["carrier", "airport"]
    )
    flagged = flagged.where(F.col("cancellation_rate") > F.col("_m") + F.lit(z_limit) * F.col("_s"))
    return flagged.select(
        "carrier",
        "airport",
        "year",
        "month",
        "cancellation_rate",
        r2((F.col("cancellation_rate") - F.col("_m")) / F.col("_s")).alias("z"),
    )
