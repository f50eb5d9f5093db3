"""Delay over time at one carrier-airport service: severe episodes and lasting shifts in level.

Both work on one row per service and month, so a window or an array holds one
service's months, whatever the number of raw rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from tarmac.functions.rounding import r0
from tarmac.operators.services import calendar_rows, month_index, yyyymm

_SERVICE = ["carrier", "airport"]


def severe_delay_episodes(silver: DataFrame) -> DataFrame:
    """Unbroken runs of severely delayed months per service, with their length and delay minutes.

    A month is severe if any of its rows is. A month that isn't, or that has no row, ends a run.
    """
    months = (
        calendar_rows(silver, _SERVICE)
        .groupBy(*_SERVICE, month_index(F.col("year"), F.col("month")).alias("at"))
        .agg(F.bool_or(F.col("delay_category") == "Severe").alias("severe"), F.sum("arr_delay").alias("delay"))
        .where("severe")
    )
    # Within a run, a month's position among the severe months grows as fast as the calendar.
    run = F.col("at") - F.row_number().over(Window.partitionBy(*_SERVICE).orderBy("at"))
    runs = months.withColumn("run", run).groupBy(*_SERVICE, "run")
    return runs.agg(
        yyyymm(F.min("at")).alias("first_month"),
        yyyymm(F.max("at")).alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        r0(F.sum("delay")).alias("total_delay_mins"),
    ).drop("run")


def level_spans(values: np.ndarray, least: int) -> list[int]:
    """Where the cheapest cut of a series into spans of ``least`` values or more begins each span.

    The cost is the squared deviation from each span's mean plus a penalty per span that
    follows the series' own noise. Equal costs go to fewer spans, then to earlier cuts.
    """
    n, spread = len(values), np.abs(values - values[0]).max()
    if n < 2 * least or not 0 < spread < np.inf:
        return [0]
    # Distances from the first value in units of the widest one: the scale of the series doesn't matter.
    scaled = (values - values[0]) / spread
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (scaled, scaled**2))
    penalty = (np.diff(scaled) ** 2).sum() / (n - 1) * np.log(n)
    cost, cuts = np.full(n + 1, np.inf), {0: []}
    cost[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        own = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        # Rounding makes costs equal that differ by the order of additions only.
        total = np.round(cost[start] + np.maximum(own, 0.0) + penalty, 9)
        cost[end] = total.min()
        _, cuts[end] = min((len(cuts[i]), [*cuts[i], i]) for i in np.flatnonzero(total == cost[end]).tolist())
    return cuts[n]


_SHIFTS = ArrayType(StructType().add("at", IntegerType()).add("delay_before", DoubleType()).add("delay_after", DoubleType()))


def _shifts(least: int):
    """The first month of every span but the first in a series of months, with the mean before and after."""

    @F.arrow_udf(_SHIFTS)
    def shifts(series: pa.Array) -> pa.Array:
        found = []
        for months in series:
            at, values = (months.values.field(k).to_numpy(zero_copy_only=False) for k in ("at", "value"))
            starts = level_spans(values, least)
            means = [float(own.mean()) for own in np.split(values, starts[1:])]
            found.append(
                [
                    {"at": int(at[start]), "delay_before": before, "delay_after": after}
                    for start, before, after in zip(starts[1:], means, means[1:], strict=False)
                ]
            )
        kind = pa.struct([("at", pa.int32()), ("delay_before", pa.float64()), ("delay_after", pa.float64())])
        return pa.array(found, pa.list_(kind))

    return shifts


def delay_level_shifts(silver: DataFrame, min_months: int = 12) -> DataFrame:
    """Months in which a service's delay per flight moved to another level, with the mean before and after.

    A series is cut into spans of at least ``min_months`` reported months where that lowers
    the squared deviation from the spans' means by more than the month-to-month noise
    explains. Shorter series than two spans have no shift.
    """
    monthly = (
        calendar_rows(silver, _SERVICE)
        .groupBy(*_SERVICE, month_index(F.col("year"), F.col("month")).alias("at"))
        .agg((F.sum("arr_delay") / F.sum("arr_flights")).alias("value"))
    )
    series = (
        monthly.groupBy(*_SERVICE)
        .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("months"))
        .where(F.size("months") >= 2 * min_months)
    )
    found = series.select(*_SERVICE, F.explode(_shifts(min_months)("months")).alias("shift"))
    return found.select(*_SERVICE, yyyymm(F.col("shift.at")).alias("shift_month"), "shift.delay_before", "shift.delay_after")
