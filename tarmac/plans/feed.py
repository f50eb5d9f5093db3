"""Queries over the delivery feed ``arrival_feed``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tarmac.operators import feed as fo
from tarmac.operators.enrich import enrich
from tarmac.plans import jobs
from tarmac.plans import sqltext as q
from tarmac.plans.gold import airline_performance
from tarmac.sources.tables import arrival_feed, arrival_stats
from tarmac.schemas import GRAIN_COLUMNS, RAW_SCHEMA, STAT_COLUMNS
from tarmac.sources.versions import (
    current_version,
    fill_version,
    markers,
    read_version,
    switch_to,
    version_log,
    write_version,
)
from tarmac.sources.workspace import layer_paths, new_run_dir

DEFAULT_SINCE = _dt.datetime(2023, 7, 1, tzinfo=_dt.timezone.utc)


def feed_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record of every carrier-airport-month, with its version count."""
    return fo.latest_versions(arrival_feed(spark, tables_dir))


def merged_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = arrival_feed(spark, tables_dir)
    return fo.upsert(arrival_stats(spark, tables_dir), fo.latest_versions(feed), keys=feed)


MERGED_SCHEMA = StructType([*RAW_SCHEMA.fields, StructField("origin", StringType())])


def merge_deliveries(spark: SparkSession, table: str, feed: DataFrame) -> None:
    """Merge the current version of every delivered month into a stored monthly table.

    The table changes at once or, if the job stops, not at all; merging the same
    feed again leaves it as it is.
    """
    stored = read_version(spark, table, MERGED_SCHEMA)
    write_version(fo.upsert(stored, fo.latest_versions(feed), keys=feed), table)


def stats_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored monthly table after delivered restatements are merged in."""
    table = f"{new_run_dir(spark, 'stats_merge')}/arrival_stats"
    write_version(arrival_stats(spark, tables_dir).withColumn("origin", F.lit("stats")), table)
    merge_deliveries(spark, table, arrival_feed(spark, tables_dir))
    return read_version(spark, table, MERGED_SCHEMA)


HISTORY_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        *RAW_SCHEMA.fields,
        StructField("version", LongType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
    ]
)


def record_history(spark: SparkSession, table: str, feed: DataFrame) -> None:
    """Add delivered records to the stored history of all versions.

    Records may come late or again: each takes its place by delivery time, and spans
    are drawn anew around it. The table changes at once or not at all.
    """
    stored = read_version(spark, table, HISTORY_SCHEMA).withColumnRenamed("valid_from", "delivered_at")
    write_version(fo.version_history(stored.select(*fo.RECORD_COLUMNS).unionByName(feed.select(*fo.RECORD_COLUMNS))), table)


def read_history(spark: SparkSession, table: str, at: _dt.datetime | None = None) -> DataFrame:
    """The stored history, or only what was current at ``at``."""
    history = read_version(spark, table, HISTORY_SCHEMA)
    return history if at is None else fo.current_at(history, at)


def stats_version_history(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Every delivered version of each carrier-airport-month with its time span, as stored.

    With ``at``, only the versions that were current then.
    """
    table = f"{new_run_dir(spark, 'history')}/versions"
    record_history(spark, table, arrival_feed(spark, tables_dir))
    return read_history(spark, table, at)


def stats_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly records as they stood on 1 July 2023, read from the stored history."""
    return stats_version_history(spark, tables_dir, DEFAULT_SINCE).drop("version", "valid_to")


_RUN_FACTS = "run_at timestamp, records_read long, replaced_rows long, merged_rows long, table_rows long"


def catch_up(spark: SparkSession, table: str, feed: DataFrame) -> None:
    """Merge the deliveries of every year that ended since the last run into the stored monthly table.

    A run belongs to 00:00 UTC on 1 January and merges what was delivered in the year
    before. It changes the rows, the watermark and the run log at once, as its log entry
    is the marker that lets readers see its rows. So a stopped run leaves no trace, and
    a finished one isn't repeated. Years without deliveries have no run.
    """
    log = version_log(spark, table, _RUN_FACTS)
    last = None if log is None else log.agg(F.max(_utc_year(F.col("run_at")))).first()[0]
    # A record delivered at the very start of a year belongs to the run at that moment.
    due = (_utc_year(F.col("delivered_at") - F.expr("INTERVAL 1 MICROSECOND")) + 1).alias("year")
    runs = feed.select(due, "feed_id").groupBy("year").agg(F.count_distinct("feed_id").alias("records")).orderBy("year")
    rows = read_version(spark, table, MERGED_SCHEMA).count()
    for year, records in runs.where(F.col("year") > (last or 0)).collect():
        start, end = (_dt.datetime(y, 1, 1, tzinfo=_dt.timezone.utc) for y in (year - 1, year))
        delivered = feed.where((F.col("delivered_at") > F.lit(start)) & (F.col("delivered_at") <= F.lit(end)))
        merged = fo.upsert(read_version(spark, table, MERGED_SCHEMA), fo.latest_versions(delivered), keys=delivered)
        version = current_version(spark, table) + 1
        seen = fill_version(merged, table, version, merged=F.count_if(F.col("origin") == "feed"))
        counts = {
            "records_read": records,
            "replaced_rows": rows + seen["merged"] - seen["rows"],
            "merged_rows": seen["merged"],
            "table_rows": seen["rows"],
        }
        facts = {name: F.lit(n).cast("long") for name, n in counts.items()}
        switch_to(spark, table, version, run_at=F.lit(end).cast("timestamp"), **facts)
        rows = seen["rows"]


def _utc_year(at: Column) -> Column:
    days = F.floor(F.unix_micros(at) / F.lit(86_400_000_000.0)).cast("int")
    return F.year(F.date_from_unix_date(days))


def run_log(spark: SparkSession, table: str) -> DataFrame:
    """One row per catch-up run, as stored with its data."""
    return version_log(spark, table, _RUN_FACTS).where(F.col("run_at").isNotNull()).drop("version")


def _republish(spark: SparkSession, table: str, paths: dict[str, str]) -> None:
    """Silver and all four reports, rebuilt from the stored monthly table."""
    stats = read_version(spark, table, MERGED_SCHEMA).select(*STAT_COLUMNS)
    jobs.reload_years(spark, stats, paths["silver"])
    jobs.publish_gold(spark, paths["silver"], paths)


def feed_catch_up_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of yearly merges that bring ``arrival_stats`` up to date with all deliveries."""
    run = new_run_dir(spark, "catch-up")
    table = f"{run}/arrival_stats"
    write_version(arrival_stats(spark, tables_dir).withColumn("origin", F.lit("stats")), table)
    catch_up(spark, table, arrival_feed(spark, tables_dir))
    _republish(spark, table, layer_paths(run))
    return run_log(spark, table)


def largest_file(feed: DataFrame) -> str:
    """The delivery file with the most distinct records; ties go to the first name."""
    files = feed.groupBy("file_name").agg(F.count_distinct("feed_id").alias("n"))
    return files.orderBy(F.col("n").desc(), "file_name").first()["file_name"]


def withdraw_file(spark: SparkSession, table: str, feed: DataFrame, stats: DataFrame, file_name: str) -> DataFrame:
    """Take a delivery file's records out of the stored monthly table; return what took their place.

    Every carrier-airport-month whose current record came from the file gets the current
    record of the other files back, else its rows of ``stats``, else none. The table
    changes at once, and withdrawing the file again changes nothing.
    """
    # Stored, as one file's records are few: joins with them then need no shuffle of whole tables.
    found, place = fo.without_file(feed, file_name), new_run_dir(spark, "withdrawn")
    found.write.parquet(place)
    taken = spark.read.schema(found.schema).parquet(place)
    kept = fo.without_grains(read_version(spark, table, MERGED_SCHEMA), taken)
    from_feed = taken.where(F.col("restored").isNotNull())
    rest = [c for c in STAT_COLUMNS if c not in GRAIN_COLUMNS]
    back = from_feed.select(*GRAIN_COLUMNS, *[f"restored.{c}" for c in rest]).withColumn("origin", F.lit("feed"))
    original = stats.join(taken.where(F.col("restored").isNull()), GRAIN_COLUMNS, "left_semi").withColumn("origin", F.lit("stats"))
    write_version(kept.unionByName(back).unionByName(original), table)
    before = original.groupBy(*GRAIN_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    source = F.when(F.col("restored").isNotNull(), "feed").when(F.col("rows").isNotNull(), "stats").otherwise("none")
    return taken.join(before, GRAIN_COLUMNS, "left").select(
        *GRAIN_COLUMNS,
        "withdrawn_feed_id",
        source.alias("restored_from"),
        F.col("restored.feed_id").alias("restored_feed_id"),
        F.when(F.col("restored").isNotNull(), 1).otherwise(F.coalesce("rows", F.lit(0))).cast("long").alias("restored_rows"),
    )


def delivery_file_withdrawal(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """What took the place of a faulty delivery file's records; by default that of the largest file."""
    run = new_run_dir(spark, "withdrawal")
    table, feed, stats = f"{run}/arrival_stats", arrival_feed(spark, tables_dir), arrival_stats(spark, tables_dir)
    write_version(stats.withColumn("origin", F.lit("stats")), table)
    merge_deliveries(spark, table, feed)
    replaced = withdraw_file(spark, table, feed, stats, file_name or largest_file(feed))
    _republish(spark, table, layer_paths(run))
    return replaced


def merged_airline_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier ranking after restatements and new months are merged in."""
    merged = merged_stats(spark, tables_dir).select(*STAT_COLUMNS)
    return airline_performance(enrich(merged, stamp_time=False))


def enriched_increment(feed: DataFrame, since: _dt.datetime) -> DataFrame:
    """Records delivered after ``since``, enriched, with the delivery columns."""
    fresh = fo.distinct_records(feed).where(F.col("delivered_at") > F.lit(since).cast("timestamp"))
    return enrich(fresh, stamp_time=False).select(
        "feed_id", "delivered_at", "year", "month", "carrier", "airport",
        "arr_flights", "avg_delay_per_flight", "delay_category",
    )


def load_increment(
    spark: SparkSession, feed: DataFrame, target: str, since: _dt.datetime | None = None
) -> DataFrame:
    """Store the enriched records delivered after ``since`` under ``target``, then the new watermark.

    ``since`` defaults to the watermark stored by the previous load. The new one
    is the largest delivery time read, kept or not, and never goes back; a load
    from it finds nothing new. Every load has a folder of its own, named by its
    start, so one that stopped before its watermark is replaced by its rerun.
    Earlier loads are never rewritten.
    """
    if since is None:
        since = stored_watermark(spark, target)
    if since is None:
        raise ValueError("no watermark given and none stored yet")
    start = F.lit(since).cast("timestamp")
    rows = enriched_increment(feed, since)
    name = spark.range(1).select(F.unix_micros(start)).first()[0]
    rows.write.mode("overwrite").parquet(f"{target}/rows/since={name}")
    mark = feed.agg(F.greatest(F.max("delivered_at"), start).alias("watermark"))
    mark.write.mode("append").parquet(f"{target}/_watermarks")
    return rows


def stored_watermark(spark: SparkSession, target: str):
    """Latest stored watermark of a load target, or None before the first load."""
    marks = markers(spark, f"{target}/_watermarks", "watermark timestamp")
    return None if marks is None else marks.agg(F.max("watermark")).first()[0]


def incremental_feed_load(spark: SparkSession, tables_dir: str, since: _dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Load records delivered after ``since``; return what the load stored."""
    target = new_run_dir(spark, "incremental")
    rows = load_increment(spark, arrival_feed(spark, tables_dir), target, since)
    return spark.read.schema(rows.schema).parquet(f"{target}/rows").select(*rows.columns)


def feed_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: records, distinct ids and re-sent copies."""
    return fo.duplicate_report(arrival_feed(spark, tables_dir))


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and year: restated grains and how restatements moved the figures."""
    return fo.revision_impact(arrival_feed(spark, tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month: delivery lag after month end and late deliveries."""
    return fo.delivery_lag(arrival_feed(spark, tables_dir))


# Reference SQL: each statement restates the query above it over the input
# tables; the test suite runs it on DuckDB and compares results.

FEED_LATEST_VERSIONS_SQL = f"SELECT * FROM {q.LATEST_VERSIONS} AS lv"

_HISTORY = f"""(SELECT feed_id, {q.STAT_LIST}, row_number() OVER w AS version, delivered_at AS valid_from,
         lead(delivered_at) OVER w AS valid_to
  FROM {q.FEED_RECORDS} AS r WHERE {q.GRAIN_NOT_NULL}
  WINDOW w AS (PARTITION BY year, month, carrier, airport ORDER BY delivered_at, feed_id))"""

STATS_VERSION_HISTORY_SQL = f"SELECT * FROM {_HISTORY} AS h"

STATS_AS_OF_SQL = f"""
SELECT feed_id, {q.STAT_LIST}, delivered_at AS valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, carrier, airport ORDER BY delivered_at DESC, feed_id DESC) AS rn
  FROM {q.FEED_RECORDS} AS r WHERE {q.GRAIN_NOT_NULL} AND delivered_at <= TIMESTAMPTZ '2023-07-01 00:00:00+00') AS v
WHERE rn = 1"""

DELIVERY_FILE_WITHDRAWAL_SQL = f"""
WITH f AS (SELECT file_name FROM arrival_feed GROUP BY file_name ORDER BY count(DISTINCT feed_id) DESC, file_name LIMIT 1),
r AS (SELECT r.*, r.file_name = f.file_name AS faulty FROM {q.FEED_RECORDS} AS r, f WHERE {q.GRAIN_NOT_NULL}),
v AS (SELECT *, row_number() OVER (PARTITION BY year, month, carrier, airport ORDER BY delivered_at DESC, feed_id DESC) AS pos,
             row_number() OVER (PARTITION BY year, month, carrier, airport, faulty ORDER BY delivered_at DESC, feed_id DESC) AS own
      FROM r),
s AS (SELECT year, month, carrier, airport, count(*) AS n FROM arrival_stats GROUP BY ALL)
SELECT year, month, carrier, airport, v.feed_id AS withdrawn_feed_id,
       CASE WHEN o.feed_id IS NOT NULL THEN 'feed' WHEN s.n > 0 THEN 'stats' ELSE 'none' END AS restored_from,
       o.feed_id AS restored_feed_id, CASE WHEN o.feed_id IS NOT NULL THEN 1 ELSE coalesce(s.n, 0) END AS restored_rows
FROM (SELECT * FROM v WHERE pos = 1 AND faulty) AS v
LEFT JOIN (SELECT * FROM v WHERE own = 1 AND NOT faulty) AS o USING (year, month, carrier, airport)
LEFT JOIN s USING (year, month, carrier, airport)"""

_MERGED = f"""merged AS (
  SELECT {q.STAT_LIST}, 'stats' AS origin FROM arrival_stats t WHERE NOT EXISTS (
    SELECT 1 FROM {q.LATEST_VERSIONS} AS c
    WHERE c.year = t.year AND c.month = t.month AND c.carrier = t.carrier AND c.airport = t.airport)
  UNION ALL
  SELECT {q.STAT_LIST}, 'feed' AS origin FROM {q.LATEST_VERSIONS} AS s)"""

STATS_UPSERT_MERGE_SQL = f"WITH {_MERGED} SELECT * FROM merged"

MERGED_AIRLINE_PERFORMANCE_SQL = f"""WITH {_MERGED}, silver AS {q.silver_sql('merged')}
SELECT carrier, carrier_name, total_flights, total_delay_mins, total_cancellations,
       avg_delay_per_flight, avg_on_time_pct, avg_cancellation_rate,
       CAST(rank() OVER (ORDER BY avg_delay_per_flight) AS INTEGER) AS performance_rank
FROM (SELECT carrier, carrier_name, {q.kpi_select()} FROM silver GROUP BY carrier, carrier_name) AS k"""

INCREMENTAL_FEED_LOAD_SQL = f"""WITH fresh AS (
  SELECT * FROM {q.FEED_RECORDS} AS r WHERE delivered_at > TIMESTAMPTZ '2023-07-01 00:00:00+00'),
silver AS {q.silver_sql('fresh', carry=('feed_id', 'delivered_at'))}
SELECT feed_id, delivered_at, year, month, carrier, airport, arr_flights, avg_delay_per_flight, delay_category
FROM silver"""

FEED_DUPLICATE_REPORT_SQL = """
SELECT file_name, count(*) AS records, count(DISTINCT feed_id) AS distinct_ids,
       count(*) - count(DISTINCT feed_id) AS resent_copies
FROM arrival_feed GROUP BY file_name"""

REVISION_IMPACT_SQL = f"""
WITH ranked AS (
  SELECT carrier, year,
         row_number() OVER (PARTITION BY year, month, carrier, airport ORDER BY delivered_at, feed_id) AS rf,
         row_number() OVER (PARTITION BY year, month, carrier, airport ORDER BY delivered_at DESC, feed_id DESC) AS rc,
         count(*) OVER (PARTITION BY year, month, carrier, airport) AS n,
         CASE WHEN arr_flights IS NULL OR isnan(arr_flights) THEN 0 ELSE arr_flights END AS f,
         CASE WHEN arr_delay IS NULL OR isnan(arr_delay) THEN 0 ELSE arr_delay END AS d
  FROM {q.FEED_RECORDS} AS r WHERE {q.GRAIN_NOT_NULL})
SELECT carrier, year, count(*) FILTER (WHERE rc = 1) AS restated_grains,
       sum(CASE WHEN rc = 1 THEN f WHEN rf = 1 THEN -f ELSE 0 END) AS flights_change,
       sum(CASE WHEN rc = 1 THEN d WHEN rf = 1 THEN -d ELSE 0 END) AS delay_change
FROM ranked WHERE n >= 2 GROUP BY carrier, year"""

FEED_DELIVERY_LAG_SQL = f"""
WITH lags AS (
  SELECT year, month,
         CAST(floor((epoch_us(delivered_at) - epoch_us(make_timestamp(
             year + CASE WHEN month = 12 THEN 1 ELSE 0 END, CASE WHEN month = 12 THEN 1 ELSE month + 1 END,
             1, 0, 0, 0))) / 86400000000) AS BIGINT) AS lag
  FROM {q.FEED_RECORDS} AS r WHERE year IS NOT NULL AND month BETWEEN 1 AND 12),
ordered AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY lag) AS pos,
                   count(*) OVER (PARTITION BY year, month) AS n FROM lags)
SELECT year, month, count(*) AS records, min(lag) AS min_lag_days,
       max(lag) FILTER (WHERE pos = (n + 1) // 2) AS median_lag_days,
       max(lag) AS max_lag_days, count(*) FILTER (WHERE lag > 60) AS late_records
FROM ordered GROUP BY year, month"""
