"""The delivery feed: current versions, merges, revisions and delivery lag.

A record is one ``feed_id``; re-sent copies carry the same id and identical
content. The grain is (year, month, carrier, airport); the current record of
a grain is the one delivered last, ties going to the larger id. Picking it is
an ordinary aggregate (``max_by`` over (delivered_at, feed_id)), so each task
keeps one candidate per grain before the only shuffle, and neither re-sent
copies nor out-of-order delivery need a step of their own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schemas import GRAIN_COLUMNS, STAT_COLUMNS

RECORD_COLUMNS = ["feed_id", "delivered_at", *STAT_COLUMNS]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per feed_id (copies are identical, so any copy will do)."""
    return feed.select(*RECORD_COLUMNS).dropDuplicates(["feed_id"])


def with_grain(df: DataFrame) -> DataFrame:
    cond = None
    for c in GRAIN_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def _version_order() -> Column:
    return F.struct("delivered_at", "feed_id")


def latest_versions(feed: DataFrame) -> DataFrame:
    """Current record of every grain, with the number of distinct records."""
    records = with_grain(feed.select(*RECORD_COLUMNS))
    rest = [c for c in RECORD_COLUMNS if c not in GRAIN_COLUMNS]
    best = records.groupBy(*GRAIN_COLUMNS).agg(
        F.max_by(F.struct(*rest), _version_order()).alias("cur"),
        F.size(F.collect_set("feed_id")).cast("long").alias("versions"),
    )
    return best.select(*[F.col(f"cur.{c}").alias(c) if c in rest else F.col(c) for c in RECORD_COLUMNS], "versions")


def version_history(feed: DataFrame) -> DataFrame:
    """Every distinct record with the time span in which it was its grain's current one.

    ``version`` counts a grain's records in delivery order; ``valid_from`` is the delivery
    and ``valid_to`` the next one, null for the current record. The span includes its
    start only, so records delivered at the same time leave the earlier ones empty spans.
    Re-sent copies follow each other in the window and are dropped there.
    """
    in_order = Window.partitionBy(*GRAIN_COLUMNS).orderBy("delivered_at", "feed_id")
    records = with_grain(feed.select(*RECORD_COLUMNS)).withColumn("_last", F.lag("feed_id").over(in_order))
    once = records.where(F.col("_last").isNull() | (F.col("_last") != F.col("feed_id")))
    return once.select(
        "feed_id",
        *STAT_COLUMNS,
        F.row_number().over(in_order).cast("long").alias("version"),
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(in_order).alias("valid_to"),
    )


def current_at(history: DataFrame, at: _dt.datetime) -> DataFrame:
    """The records of a version history that were current at a point in time."""
    then = F.lit(at).cast("timestamp")
    return history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))


def without_file(feed: DataFrame, file_name: str) -> DataFrame:
    """Grains whose current record came from one delivery file, with that record's id and what takes its place.

    ``restored`` is the current record among those of all other files, null if there is none.
    """
    records = with_grain(feed.select("file_name", *RECORD_COLUMNS))
    rest = F.struct("feed_id", *[c for c in STAT_COLUMNS if c not in GRAIN_COLUMNS])
    other = F.when(F.col("file_name") != file_name, _version_order())
    current = records.groupBy(*GRAIN_COLUMNS).agg(
        F.max_by(F.struct("file_name", "feed_id"), _version_order()).alias("current"), F.max_by(rest, other).alias("restored")
    )
    return current.where(F.col("current.file_name") == file_name).select(
        *GRAIN_COLUMNS, F.col("current.feed_id").alias("withdrawn_feed_id"), "restored"
    )


def without_grains(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without those of the grains in ``keys``; rows with a null grain part stay.

    Only rows of the months in ``keys`` take part in the join on the whole grain, which
    shuffles them once ``keys`` is large. All others are copied as they are.
    """
    month = ["year", "month"]
    months = F.broadcast(keys.select(*month).distinct())
    reached = rows.join(months, month, "left_semi").join(keys.select(*GRAIN_COLUMNS), GRAIN_COLUMNS, "left_anti")
    return rows.join(months, month, "left_anti").select(*rows.columns).unionByName(reached)


def upsert(target: DataFrame, source: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Replace target rows of each source grain by the source row; insert the rest.

    Target rows with a null grain part never match. ``origin`` tells kept
    target rows (``stats``) from source rows (``feed``). The anti join is
    taken over ``keys`` if given: any table with the grains of ``source``, copies
    allowed, that is cheaper to read.
    """
    kept = without_grains(target.select(*STAT_COLUMNS), keys if keys is not None else source)
    return kept.withColumn("origin", F.lit("stats")).unionByName(
        source.select(*STAT_COLUMNS).withColumn("origin", F.lit("feed"))
    )


def _zero_if_missing(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def revision_impact(feed: DataFrame) -> DataFrame:
    records = with_grain(distinct_records(feed))
    measures = F.struct(
        _zero_if_missing(F.col("arr_flights")).alias("f"), _zero_if_missing(F.col("arr_delay")).alias("d")
    )
    per_grain = records.groupBy(*GRAIN_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(measures, _version_order()).alias("first"),
        F.max_by(measures, _version_order()).alias("cur"),
    )
    restated = per_grain.where(F.col("_n") >= 2)
    return restated.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("restated_grains"),
        F.sum(F.col("cur.f") - F.col("first.f")).alias("flights_change"),
        F.sum(F.col("cur.d") - F.col("first.d")).alias("delay_change"),
    )


def duplicate_report(feed: DataFrame) -> DataFrame:
    per_file = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("feed_id").alias("distinct_ids")
    )
    return per_file.withColumn("resent_copies", F.col("records") - F.col("distinct_ids"))


_MICROS_PER_DAY = 86_400_000_000


def delivery_lag(feed: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Days from month end (first instant of the next month, UTC) to delivery."""
    records = distinct_records(feed).where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    next_year = F.col("year") + F.when(F.col("month") == 12, 1).otherwise(0)
    next_month = F.when(F.col("month") == 12, 1).otherwise(F.col("month") + 1)
    month_end = F.make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    micros = F.unix_micros(F.col("delivered_at")) - F.unix_micros(month_end)
    lag = F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("long").alias("lag_days")
    lags = records.select("year", "month", lag)
    return lags.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag_days").alias("min_lag_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("long").alias("median_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_records"),
    )
