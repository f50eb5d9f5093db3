"""Ranks, period-over-period changes and ordered top-k reports.

Ranks run over aggregated report rows (one per carrier, airport or year),
never over Silver rows. Where a natural partition exists (rank within a
year, change within a carrier) the window is partitioned by it. A ranking
over the whole table uses :func:`global_rank`, which never gathers the table
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.rounding import r2


def _order(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def with_rank(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = False,
    dense: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Rank rows by ``value``; equal values share a rank.

    ``rank`` leaves a gap after a tie (1, 1, 3), ``dense`` does not (1, 1, 2).
    """
    w = Window.orderBy(_order(value, descending))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(_order(value, descending))
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(out, fn.over(w).cast("int"))


def _order_key(value: str, descending: bool) -> tuple[Column, Column]:
    """(class, key) whose ascending order is the requested order of ``value``.

    Ascending puts nulls first and NaN last (Spark's order); descending puts
    NaN first, then numbers from the largest, then nulls.
    """
    v = F.col(value)
    if descending:
        cls = F.when(v.isNull(), 2).when(F.isnan(v), 0).otherwise(1)
        key = F.when(cls == 1, -v)
    else:
        cls = F.when(v.isNull(), 0).when(F.isnan(v), 2).otherwise(1)
        key = F.when(cls == 1, v)
    return cls, key


def global_rank(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = False,
    dense: bool = False,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Rank every row of ``df`` by ``value``, in all or within ``partition_by``, over many tasks.

    The distinct values (one row each, so no value is hot) are cut into as many
    ranges as the session has shuffle partitions, at approximate quantiles
    computed in the same plan. Totals per range give each range its offset; a
    window partitioned by range gives the position inside it. Ranks are exact:
    the quantiles only balance the ranges. The result is joined back on the
    value, null-safely. One large partition, such as a year with all airports,
    is spread as well.
    """
    keys = partition_by or []
    buckets = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cls, key = _order_key(value, descending)
    values = df.select(*keys, cls.alias("_c"), key.alias("_k")).groupBy(*keys, "_c", "_k").agg(F.count(F.lit(1)).alias("_n"))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = values.where(F.col("_c") == 1).agg(F.percentile_approx("_k", qs, 10_000).alias("b")).scalar()
    below = F.greatest(F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("_k"))), F.lit(0)), F.lit(0))
    bucket = F.when(F.col("_c") == 1, below + 1).otherwise(F.when(F.col("_c") == 0, 0).otherwise(buckets + 1))
    values = values.withColumn("_bounds", bounds).withColumn("_b", bucket).drop("_bounds")
    totals = values.groupBy(*keys, "_b").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_vals"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_of_{c}") for c in keys],
        F.col("_b").alias("_of_b"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_off"),
        F.coalesce(F.sum("_vals").over(before), F.lit(0)).alias("_vals_off"),
    )
    within = Window.partitionBy(*keys, "_b").orderBy("_c", "_k")
    placed = values.select(
        *keys,
        "_c",
        "_k",
        "_b",
        F.coalesce(F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rows_in"),
        (F.row_number().over(within) - 1).alias("_vals_in"),
    )
    same = F.col("_b") == F.col("_of_b")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    ranked = placed.join(offsets, same)
    position = (F.col("_vals_off") + F.col("_vals_in")) if dense else (F.col("_rows_off") + F.col("_rows_in"))
    ranks = ranked.select(
        *[F.col(c).alias(f"_at_{c}") for c in keys], F.col("_c").alias("_at_c"), F.col("_k").alias("_at_k"), (position + 1).cast("int").alias(out)
    )
    here = (F.col("_c") == F.col("_at_c")) & F.col("_k").eqNullSafe(F.col("_at_k"))
    for c in keys:
        here = here & F.col(c).eqNullSafe(F.col(f"_at_{c}"))
    return df.withColumns({"_c": cls, "_k": key}).join(ranks, here).select(*df.columns, out)


def with_previous_change(
    df: DataFrame,
    order_by: str,
    partition_by: list[str] | None = None,
    relative: dict[str, str] | None = None,
    absolute: dict[str, str] | None = None,
) -> DataFrame:
    """Change of each value against the previous row in ``order_by`` order.

    ``relative`` maps output name to value column: r2((cur - prev) / prev * 100),
    null in the first row and when the previous value is 0. ``absolute`` maps
    output name to value column: r2(cur - prev), null in the first row. The
    previous row is the previous key present, so a missing period is bridged.
    Nulls in ``order_by`` sort first.
    """
    w = Window.orderBy(F.col(order_by).asc_nulls_first())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(order_by).asc_nulls_first())
    cols = {}
    for out, value in (relative or {}).items():
        prev = F.lag(value, 1).over(w)
        cols[out] = r2(F.try_divide(F.col(value) - prev, F.when(prev != 0, prev)) * 100)
    for out, value in (absolute or {}).items():
        prev = F.lag(value, 1).over(w)
        cols[out] = r2(F.col(value) - prev)
    return df.withColumns(cols)


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows in a total order (planned as TakeOrderedAndProject)."""
    ranked = df.orderBy(*order).limit(int(k))
    return ranked.select(*columns) if columns else ranked
