"""Validation rules, quarantine, duplicates and name consistency of raw rows.

Rule predicates treat a comparison with null or NaN as false (Spark orders
NaN above every number, so the NaN cases are excluded explicitly).

Duplicate checks group by all 21 columns once: Spark's grouping treats null
as equal to null and NaN as equal to NaN, and the partial aggregate collapses
repeats inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.names import loose_name, normal_name
from tarmac.functions.rounding import is_finite, r0
from tarmac.schemas import GRAIN_COLUMNS, MEASURE_COLUMNS, STAT_COLUMNS

_DELAY_MINUTES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]


def _num(c: str) -> Column:
    """The value when it is a number (not null, not NaN); comparisons on it are safe."""
    return F.when(~F.isnan(c), F.col(c))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def row_rules() -> dict[str, Column]:
    """Named predicates on a raw row; each is true or false, never null."""
    flights = F.col("arr_flights")
    cause_sum = None
    for c in _DELAY_MINUTES:
        cause_sum = F.col(c) if cause_sum is None else cause_sum + F.col(c)
    six = _DELAY_MINUTES + ["arr_delay"]
    return {
        "null_key": _any([F.col(c).isNull() for c in GRAIN_COLUMNS]),
        "bad_month": _true(~F.col("month").between(1, 12)),
        "no_flights": flights.isNull() | F.isnan(flights) | (flights <= 0),
        "fractional_flights": _true(is_finite(flights) & (flights % 1 != 0)),
        "nan_measure": _true(_any([F.isnan(c) for c in MEASURE_COLUMNS])),
        "negative_measure": _true(_any([_true(_num(c) < 0) for c in MEASURE_COLUMNS])),
        "del15_above_flights": _true(_num("arr_del15") > _num("arr_flights")),
        "cancelled_above_flights": _true(_num("arr_cancelled") > _num("arr_flights")),
        "cause_minutes_mismatch": _true(
            _all([F.col(c).isNotNull() & ~F.isnan(c) for c in six])
            & (F.abs(cause_sum - F.col("arr_delay")) > 0.5)
        ),
    }


def distinct_rows_with_counts(raw: DataFrame) -> DataFrame:
    """Each distinct raw row (all 21 columns) with how often it occurs."""
    return raw.groupBy(*STAT_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))


def data_quality_report(raw: DataFrame) -> DataFrame:
    rules = row_rules()
    distinct = distinct_rows_with_counts(raw)
    n = F.col("occurrences")
    summary = distinct.agg(
        F.sum(n).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(pred, n).otherwise(0)).alias(name) for name, pred in rules.items()],
    )
    grains = distinct.select(*GRAIN_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("g"))
    summary = summary.select(
        "*",
        (F.col("_rows") - F.col("_distinct")).alias("duplicate_row"),
        (F.col("_rows") - grains.scalar()).alias("duplicate_grain"),
    )
    names = list(rules) + ["duplicate_row", "duplicate_grain"]
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("failing_rows")) for r in names])
    return summary.select(F.inline(pairs))


def quarantine_split(raw: DataFrame) -> DataFrame:
    """Every raw row with ``status`` (valid or quarantined) and its sorted ``reasons``."""
    rules = row_rules()
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in rules.items()])))
    tagged = raw.select(*STAT_COLUMNS, reasons.alias("reasons"))
    return tagged.select(
        *STAT_COLUMNS,
        F.when(F.size("reasons") == 0, "valid").otherwise("quarantined").alias("status"),
        "reasons",
    )


def grain_duplicates(raw: DataFrame) -> DataFrame:
    per_grain = distinct_rows_with_counts(raw).groupBy(*GRAIN_COLUMNS).agg(
        F.sum("occurrences").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_grain.where(F.col("rows") > 1).withColumn("conflicting", F.col("versions") > 1)


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    return distinct_rows_with_counts(raw).where(F.col("occurrences") >= 2)


def carrier_name_conflicts(raw: DataFrame) -> DataFrame:
    names = (
        raw.where(F.col("carrier").isNotNull() & F.col("carrier_name").isNotNull())
        .select("carrier", "carrier_name")
        .distinct()
    )
    per_code = names.groupBy("carrier").agg(
        F.sort_array(F.collect_list("carrier_name")).alias("names"),
        F.count_distinct(normal_name(F.col("carrier_name"))).alias("normal_names"),
    )
    return per_code.where(F.size("names") >= 2)


def shared_carrier_names(raw: DataFrame) -> DataFrame:
    pairs = (
        raw.where(F.col("carrier").isNotNull() & F.col("carrier_name").isNotNull())
        .select(normal_name(F.col("carrier_name")).alias("normal_name"), "carrier")
        .distinct()
    )
    per_name = pairs.groupBy("normal_name").agg(F.sort_array(F.collect_list("carrier")).alias("codes"))
    return per_name.where(F.size("codes") >= 2)


def airport_name_variants(raw: DataFrame) -> DataFrame:
    names = (
        raw.where(F.col("airport").isNotNull() & F.col("airport_name").isNotNull())
        .groupBy("airport", "airport_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_code = names.groupBy("airport").agg(
        F.count(F.lit(1)).alias("exact_names"),
        F.count_distinct(loose_name(F.col("airport_name"))).alias("loose_names"),
        F.sum("_rows").alias("rows"),
    )
    return per_code.where(F.col("exact_names") >= 2)


def cause_reconciliation(raw: DataFrame, tolerance: float = 0.5) -> DataFrame:
    rows = raw.where(F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull() & ~F.isnan("arr_delay"))
    cause_sum = None
    for c in _DELAY_MINUTES:
        v = F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c))
        cause_sum = v if cause_sum is None else cause_sum + v
    diff = F.abs(cause_sum - F.col("arr_delay"))
    mismatch = diff > tolerance
    return rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
        r0(F.coalesce(F.sum(F.when(mismatch, diff)), F.lit(0.0))).alias("abs_diff_minutes"),
    )
