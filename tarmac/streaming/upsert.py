"""Merge each micro-batch into a table of current monthly records.

Rows are stored by version, reporting year and month. A micro-batch rewrites
only the months it touches: it reads their current rows (and no other folder), keeps per grain the
record delivered last (ties to the larger id), and writes them as a new version.
A log of one row per month and version, appended last, switches readers to it.
A batch that stops before its log entry changes nothing, and replaying a batch
picks the same winners again, so every restart converges to the same table.

Running totals are kept the same way: a batch recomputes them for the months it
rewrites, from the current records only. A restated record is thus withdrawn
with no bookkeeping of its own, and readers add up one small row per month and
carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.operators.cleaning import fill_measures, keep_active
from tarmac.operators.feed import RECORD_COLUMNS, with_grain
from tarmac.schemas import FEED_SCHEMA, GRAIN_COLUMNS
from tarmac.sources.versions import markers

_MICROS_PER_DAY = 86_400_000_000
_STORED = [f for f in FEED_SCHEMA.fields if f.name in RECORD_COLUMNS]


def _latest_per_grain(df: DataFrame) -> DataFrame:
    rest = [c for c in RECORD_COLUMNS if c not in GRAIN_COLUMNS]
    best = df.groupBy(*GRAIN_COLUMNS).agg(
        F.max_by(F.struct(*rest), F.struct("delivered_at", "feed_id")).alias("cur")
    )
    return best.select(*[F.col(f"cur.{c}").alias(c) if c in rest else F.col(c) for c in RECORD_COLUMNS])


_LOG = "version long, year int, month int"
_ROWS = StructType([*_STORED, StructField("version", LongType())])
_TOTALS = "year int, month int, carrier string, grains long, flights double, delay double, version long"


def _newest(rows: DataFrame, log: DataFrame) -> DataFrame:
    """The ``rows`` of every month's newest version in ``log``.

    There is one version per month, so the list is short. As a filter on the folder
    names it keeps the scan away from all other months and versions.
    """
    newest = log.groupBy("year", "month").agg(F.max("version").alias("version")).collect()
    place = F.concat_ws("/", "version", "year", "month")
    return rows.where(place.isin([f"{r['version']}/{r['year']}/{r['month']}" for r in newest]))


def _current(spark: SparkSession, table: str, log: DataFrame | None) -> DataFrame:
    if log is None:
        return spark.createDataFrame([], StructType(_STORED)).select(*RECORD_COLUMNS)
    return _newest(spark.read.schema(_ROWS).parquet(f"{table}/rows"), log).select(*RECORD_COLUMNS)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current record of every grain merged so far."""
    return _current(spark, table, markers(spark, f"{table}/log", _LOG))


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Grains, flights and delay minutes of the current records with flights, by year, month and carrier."""
    log = markers(spark, f"{table}/log", _LOG)
    if log is None:
        return spark.createDataFrame([], _TOTALS).drop("version")
    return _newest(spark.read.schema(_TOTALS).parquet(f"{table}/totals"), log).drop("version")


def merge_batch(batch: DataFrame, table: str, totals: bool = False) -> None:
    """Upsert one batch of records into the stored table by grain; keep its ``totals`` if asked to."""
    spark = batch.sparkSession
    incoming = with_grain(batch.select(*RECORD_COLUMNS))
    months = incoming.select("year", "month").distinct()
    log = markers(spark, f"{table}/log", _LOG)
    touched = _current(spark, table, None if log is None else log.join(months, ["year", "month"], "left_semi"))
    version = 1 + (0 if log is None else log.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0])
    merged = _latest_per_grain(incoming.unionByName(touched)).withColumn("version", F.lit(version).cast("long"))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version", "year", "month")
        .parquet(f"{table}/rows")
    )
    if totals:
        rewritten = spark.read.schema(_ROWS).parquet(f"{table}/rows").where(F.col("version") == version)
        (
            _totals(rewritten)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(f"{table}/totals")
        )
    months.select(F.lit(version).cast("long").alias("version"), "year", "month").coalesce(1).write.mode("append").parquet(f"{table}/log")


def _totals(records: DataFrame) -> DataFrame:
    measured = fill_measures(keep_active(records), ["arr_flights", "arr_delay"])
    return measured.groupBy("version", "year", "month", "carrier").agg(
        F.count(F.lit(1)).alias("grains"), F.sum("arr_flights").alias("flights"), F.sum("arr_delay").alias("delay")
    )


def delivered_before_close(records: DataFrame, close_after_days: int) -> DataFrame:
    """Records delivered at most ``close_after_days`` after their reporting month ended (UTC).

    A month closes for good at that delivery time: later restatements are
    dropped, whichever batch brings them, so a closed month is not rewritten.
    """
    december = F.col("month") == 12
    month_end = F.make_timestamp(
        F.col("year") + F.when(december, 1).otherwise(0),
        F.when(december, 1).otherwise(F.col("month") + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    )
    closes = F.unix_micros(month_end) + F.lit(close_after_days * _MICROS_PER_DAY)
    return records.where(F.col("month").between(1, 12) & (F.unix_micros("delivered_at") <= closes))


def upsert_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, totals: bool = False):
    """Start a query that merges every micro-batch into ``table``, with running ``totals`` if asked to."""
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: merge_batch(batch, table, totals))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
