"""Running delivery counts per UTC delivery day.

Two running aggregates share one source: distinct records per day, and
distinct carrier-airport-months per day. Streaming aggregation has no
distinct count, so each deduplicates first (state keyed by id, or by day and
grain) and then counts. The per-day results are small (one row per day), so
each micro-batch writes the complete per-day result through
``foreachBatch``; a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import GRAIN_COLUMNS

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def records_per_day(stream: DataFrame) -> DataFrame:
    unique = stream.dropDuplicates(["feed_id"]).select(utc_date("delivered_at").alias("delivery_date"))
    return unique.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("records"))


def grains_per_day(stream: DataFrame) -> DataFrame:
    cond = None
    for c in GRAIN_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    dated = stream.where(cond).select(utc_date("delivered_at").alias("delivery_date"), *GRAIN_COLUMNS)
    unique = dated.dropDuplicates(["delivery_date", *GRAIN_COLUMNS])
    return unique.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("grains"))


def _write_complete(table: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return write


def complete_counts(counts: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep ``table`` equal to the latest complete per-day result."""
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_complete(table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_counts(records: DataFrame, grains: DataFrame) -> DataFrame:
    """Join the two stored per-day results; a day without grains has 0."""
    return records.join(grains, "delivery_date", "left").select(
        "delivery_date", "records", F.coalesce("grains", F.lit(0)).cast("long").alias("grains")
    )
