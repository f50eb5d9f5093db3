"""Streaming queries over a delivery folder fed in several files and runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, same_rows, tables
from tarmac.operators import feed as fo
from tarmac.operators.feed import RECORD_COLUMNS
from tarmac.operators.enrich import enrich
from tarmac.sources.tables import arrival_feed
from tarmac.streaming.enrich import ENRICHED_COLUMNS
from tarmac.streaming.upsert import _current, merge_batch, read_current, read_totals


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The delivery table split into one file per delivery month, in delivery order."""
    root = tmp_path_factory.mktemp("landing")
    feed = arrival_feed(spark, tables("sf0.01")).withColumn("_m", F.date_format("delivered_at", "yyyyMM"))
    months = sorted(r[0] for r in feed.select("_m").distinct().collect())
    for i, m in enumerate(months):
        feed.where(F.col("_m") == m).drop("_m").coalesce(1).write.parquet(str(root / "all" / f"part-{i:04d}"))
    files = []
    for d in sorted(os.listdir(root / "all")):
        files += [os.path.join(root / "all", d, f) for f in os.listdir(root / "all" / d) if f.endswith(".parquet")]
    for i, f in enumerate(files):
        os.makedirs(root / "stream", exist_ok=True)
        os.link(f, root / "stream" / f"{i:05d}.parquet")
    return str(root / "stream"), len(files)


def _batch_enriched(spark):
    recs = fo.distinct_records(arrival_feed(spark, tables("sf0.01")))
    return enrich(recs, stamp_time=False).select(*ENRICHED_COLUMNS)


def test_upsert_replay_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "current")
    batch = arrival_feed(spark, tables("sf0.001"))
    merge_batch(batch, table)
    once = rows_of(read_current(spark, table))
    merge_batch(batch, table)
    assert same_rows(once, rows_of(read_current(spark, table)))


def test_merge_that_stops_before_its_log_entry_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "current")
    feed = arrival_feed(spark, tables("sf0.001"))
    early, late = feed.where("delivered_at < '2023-01-01'"), feed.where("delivered_at >= '2023-01-01'")
    merge_batch(early, table)
    once = rows_of(read_current(spark, table))
    # What a merge leaves that stopped after its rows: a version without a log entry.
    late.select(*RECORD_COLUMNS).withColumn("version", F.lit(2)).write.mode("append").partitionBy(
        "version", "year", "month"
    ).parquet(f"{table}/rows")
    assert same_rows(once, rows_of(read_current(spark, table)))
    merge_batch(late, table)
    latest = fo.latest_versions(feed).drop("versions")
    assert same_rows(rows_of(read_current(spark, table).select(*latest.columns)), rows_of(latest))


def _totals_of(records):
    current = enrich(fo.latest_versions(records), stamp_time=False)
    return rows_of(
        current.groupBy("year", "month", "carrier").agg(F.count(F.lit(1)), F.sum("arr_flights"), F.sum("arr_delay"))
    )


def test_a_merge_reads_the_touched_months_only(spark, tmp_path):
    table = str(tmp_path / "current")
    merge_batch(arrival_feed(spark, tables("sf0.001")), table)
    log = spark.read.parquet(f"{table}/log").where("year = 2022 and month = 5")
    plan = _current(spark, table, log)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "concat_ws(/, cast(version" in filters


def test_running_totals_are_right_after_every_batch_and_a_replay(spark, tmp_path):
    table = str(tmp_path / "current")
    feed = arrival_feed(spark, tables("sf0.001"))
    thirds = [feed.where(F.pmod(F.hash("feed_id"), F.lit(3)) == i) for i in range(3)]  # out of delivery order
    assert read_totals(spark, table).isEmpty()
    seen = feed.limit(0)
    for batch in thirds:
        seen = seen.unionByName(batch)
        for _ in range(2):
            merge_batch(batch, table, totals=True)
            assert same_rows(rows_of(read_totals(spark, table)), _totals_of(seen))


def test_totals_leave_out_what_a_stopped_batch_wrote(spark, tmp_path):
    table = str(tmp_path / "current")
    feed = arrival_feed(spark, tables("sf0.001"))
    early, late = feed.where("year < 2022"), feed.where("year >= 2022")
    merge_batch(early, table, totals=True)
    # What a merge leaves that stopped before its log entry.
    spark.read.parquet(f"{table}/totals").withColumn("version", F.lit(2)).write.mode("append").partitionBy(
        "version"
    ).parquet(f"{table}/totals")
    assert same_rows(rows_of(read_totals(spark, table)), _totals_of(early))
    merge_batch(late, table, totals=True)
    assert same_rows(rows_of(read_totals(spark, table)), _totals_of(feed))
