"""Streaming queries over the delivery table, each run to the end of its input.

Each entry starts its streaming query with an available-now trigger (all
input present at start, in as many micro-batches as the source allows),
waits for it, and returns what the sink holds. The same functions in
:mod:`tarmac.streaming` run unchanged with a processing-time trigger on a
live landing folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.rounding import r0, r2
from tarmac.plans import sqltext as q
from tarmac.operators.feed import RECORD_COLUMNS
from tarmac.schemas import ARRIVAL_FEED
from tarmac.sources.tables import table_path
from tarmac.sources.workspace import new_run_dir
from tarmac.streaming import counts as sc
from tarmac.streaming.enrich import ALERT_COLUMNS, ENRICHED_COLUMNS, append_to_files, enriched_records, severe_alerts
from tarmac.streaming.source import delivery_stream
from tarmac.streaming.upsert import delivered_before_close, read_current, read_totals, upsert_stream

# A reporting month closes this many days after it ends (deliveries later
# than that count as late in the delivery-lag report too).
MONTH_CLOSE_DAYS = 60


def _feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return delivery_stream(spark, table_path(tables_dir, ARRIVAL_FEED), max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def streaming_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered record once, enriched, appended to a Parquet sink."""
    run = new_run_dir(spark, "stream-enrich")
    sink, ckpt = posixpath.join(run, "sink"), posixpath.join(run, "checkpoint")
    _run(append_to_files(enriched_records(_feed(spark, tables_dir)), sink, ckpt))
    return spark.read.parquet(sink).select(*ENRICHED_COLUMNS)


def streaming_severe_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per severely delayed record, appended as records arrive."""
    run = new_run_dir(spark, "stream-alerts")
    sink, ckpt = posixpath.join(run, "sink"), posixpath.join(run, "checkpoint")
    _run(append_to_files(severe_alerts(_feed(spark, tables_dir)), sink, ckpt))
    return spark.read.parquet(sink).select(*ALERT_COLUMNS)


def streaming_upsert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table of current monthly records, merged micro-batch by micro-batch."""
    run = new_run_dir(spark, "stream-upsert")
    table, ckpt = posixpath.join(run, "current"), posixpath.join(run, "checkpoint")
    _run(upsert_stream(_feed(spark, tables_dir), table, ckpt))
    return read_current(spark, table)


def _running_totals(stream: DataFrame, label: str) -> DataFrame:
    run = new_run_dir(stream.sparkSession, label)
    table, ckpt = posixpath.join(run, "current"), posixpath.join(run, "checkpoint")
    _run(upsert_stream(stream, table, ckpt, totals=True))
    return read_totals(stream.sparkSession, table)


def streaming_carrier_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: current grains, flights and delay per flight, restatements replacing what they restate."""
    totals = _running_totals(_feed(spark, tables_dir), "stream-carrier").groupBy("carrier").agg(
        F.sum("grains").alias("grains"), F.sum("flights").alias("_f"), F.sum("delay").alias("_m")
    )
    return totals.select(
        "carrier", "grains", r0(F.col("_f")).alias("total_flights"),
        r2(F.try_divide(F.col("_m"), F.col("_f"))).alias("delay_per_flight"),
    )


def streaming_month_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month: current grains, flights and delay, closed 60 days after month end."""
    open_months = delivered_before_close(_feed(spark, tables_dir), MONTH_CLOSE_DAYS)
    totals = _running_totals(open_months, "stream-months").groupBy("year", "month").agg(
        F.sum("grains").alias("grains"), F.sum("flights").alias("_f"), F.sum("delay").alias("_m")
    )
    return totals.select(
        "year", "month", "grains", r0(F.col("_f")).alias("total_flights"),
        r0(F.col("_m")).alias("total_delay_mins"),
        r2(F.try_divide(F.col("_m"), F.col("_f"))).alias("delay_per_flight"),
    )


def streaming_daily_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records and carrier-airport-months per UTC delivery day, kept running."""
    run = new_run_dir(spark, "stream-daily")
    rec_table, grain_table = posixpath.join(run, "records"), posixpath.join(run, "grains")
    feed = _feed(spark, tables_dir)
    _run(sc.complete_counts(sc.records_per_day(feed), rec_table, posixpath.join(run, "ck-records")))
    _run(sc.complete_counts(sc.grains_per_day(feed), grain_table, posixpath.join(run, "ck-grains")))
    return sc.daily_counts(spark.read.parquet(rec_table), spark.read.parquet(grain_table))


# Reference SQL: each statement restates, over the whole delivery table at
# once, what the streaming query above it holds after consuming it; the test
# suite runs it on DuckDB and compares results.

_ENRICHED_LIST = ", ".join(ENRICHED_COLUMNS)

STREAMING_ENRICH_SQL = (
    f"WITH recs AS {q.FEED_RECORDS}, silver AS {q.silver_sql('recs', carry=('feed_id', 'delivered_at'))}\n"
    f"SELECT {_ENRICHED_LIST} FROM silver"
)

STREAMING_SEVERE_ALERTS_SQL = (
    f"WITH recs AS {q.FEED_RECORDS}, silver AS {q.silver_sql('recs', carry=('feed_id', 'delivered_at'))}\n"
    "SELECT feed_id, delivered_at, carrier, airport, year, month, avg_delay_per_flight FROM silver "
    "WHERE delay_category = 'Severe'"
)

STREAMING_UPSERT_SINK_SQL = (
    f"SELECT feed_id, delivered_at, {q.STAT_LIST} FROM {q.LATEST_VERSIONS} AS lv"
)

STREAMING_CARRIER_KPIS_SQL = f"""
WITH cur AS {q.LATEST_VERSIONS}, silver AS {q.silver_sql('cur')}
SELECT carrier, count(*) AS grains, {q.r0('sum(arr_flights)')} AS total_flights,
       {q.r2(q.div('sum(arr_delay)', 'sum(arr_flights)'))} AS delay_per_flight
FROM silver GROUP BY carrier"""

STREAMING_DAILY_DELIVERY_COUNTS_SQL = f"""
WITH recs AS (SELECT *, CAST(timezone('UTC', delivered_at) AS DATE) AS delivery_date FROM {q.FEED_RECORDS} AS r)
SELECT delivery_date, count(*) AS records,
       count(DISTINCT CASE WHEN {q.GRAIN_NOT_NULL} THEN (year, month, carrier, airport) END) AS grains
FROM recs GROUP BY delivery_date"""
