"""Row metrics of a monthly arrival row.

Order of operations follows the published definitions exactly (divide, then
multiply by 100, then round), because a different order changes the last
rounded digit on some rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schemas import CAUSE_PRIORITY, DEFAULT_BAND, DELAY_BANDS, SHARE_COLUMNS


def _div(a: Column, b: Column) -> Column:
    # Rows reaching these metrics have positive flights and filled measures,
    # so the quotient always exists; try_divide keeps a stray zero from
    # aborting a job under ANSI arithmetic, and the coalesce (never taken)
    # declares the result non-null so no null checks are generated after it.
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def delay_band(mean_delay: Column, bands=DELAY_BANDS, default: str = DEFAULT_BAND) -> Column:
    """First band whose lower bound the (already rounded) value reaches."""
    expr = None
    for label, lower in bands:
        cond = mean_delay >= F.lit(lower)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def dominant_cause(causes=CAUSE_PRIORITY) -> Column:
    """Label of the cause with the most minutes; ties go to the earlier cause."""
    top = F.greatest(*[F.col(c) for _, c in causes])
    expr = None
    for label, c in causes[:-1]:
        cond = F.col(c) == top
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(causes[-1][0])


def ratio_columns() -> dict[str, Column]:
    """The unrounded rates and shares, keyed by the Silver column they become."""
    flights, delay = F.col("arr_flights"), F.col("arr_delay")
    ratios = {
        "on_time_pct": _div(flights - F.col("arr_del15"), flights) * 100,
        "cancellation_rate": _div(F.col("arr_cancelled"), flights) * 100,
        "avg_delay_per_flight": _div(delay, flights),
    }
    for name, src in SHARE_COLUMNS.items():
        ratios[name] = F.when(delay > 0, _div(F.col(src), delay) * 100).otherwise(0.0)
    return ratios


def label_columns(mean_delay: str = "avg_delay_per_flight") -> dict[str, Column]:
    """Severity band of the rounded mean delay, and the dominant cause."""
    return {"delay_category": delay_band(F.col(mean_delay)), "dominant_cause": dominant_cause()}
