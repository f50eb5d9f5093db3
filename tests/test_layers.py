"""Stored layers: reruns, partial reloads, null years, empty input, pruning, restarts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from tarmac.sources.versions import current_path, exists
from tarmac.sources.workspace import layer_paths

# Year, carrier, airport, flights, del15, cancelled, delay (month 1).
FX = [
    (2018, "P", "AAA", 50000, 0, 0, 0),
    (2019, "P", "BBB", 10000, 2000, 100, 200000),
    (2019, "Q", "BBB", 40000, 4000, 0, 400000),
    (2021, "R", "CCC", 60000, 15000, 1200, 900000),
    (2021, "S", "DDD", 49999, 49999, 0, 1499970),
]


def _line(y, c, a, f, d15, x, m):
    year = "" if y is None else str(y)
    return f"{year},1,{c},{c},{a},{a},{f},{d15},0,0,0,0,0,{x},0,{m},{m},0,0,0,0"


@pytest.fixture
def paths(tmp_path):
    return layer_paths(str(tmp_path / uuid.uuid4().hex))


def _stored(spark, path):
    folder = current_path(spark, path) if exists(spark, f"{path}/_current") else path
    return sorted(tuple(r) for r in spark.read.parquet(folder).drop("ingested_at", "pipeline_ts").collect())


def _year_files(root, year):
    folder = os.path.join(root, f"year={year}")
    out = {}
    for f in sorted(os.listdir(folder)):
        with open(os.path.join(folder, f), "rb") as fh:
            out[f] = (os.stat(os.path.join(folder, f)).st_mtime_ns, fh.read())
    return out


def _listing(root):
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            p = os.path.join(d, f)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_incremental_load_stores_its_watermark(spark, tmp_path):
    import datetime as dt

    from conftest import tables
    from tarmac.plans.feed import load_increment, stored_watermark
    from tarmac.sources.tables import arrival_feed

    feed = arrival_feed(spark, tables("sf0.01"))
    target = str(tmp_path / "loads")
    first = load_increment(spark, feed, target, dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)).count()
    assert first > 0
    mark = stored_watermark(spark, target)
    assert mark == feed.agg(F.max("delivered_at")).first()[0]
    assert load_increment(spark, feed, target).count() == 0
    assert spark.read.parquet(f"{target}/rows").count() == first


def test_incremental_load_reruns_after_a_stop(spark, tmp_path):
    import datetime as dt

    from conftest import tables
    from tarmac.plans.feed import enriched_increment, load_increment, stored_watermark
    from tarmac.sources.tables import arrival_feed

    feed, target = arrival_feed(spark, tables("sf0.01")), str(tmp_path / "loads")
    since = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    # A load that stored its rows but not its watermark.
    load_increment(spark, feed, target, since)
    stopped = str(tmp_path / "stopped")
    folder = [p.name for p in (tmp_path / "loads" / "rows").iterdir() if p.is_dir()]
    enriched_increment(feed, since).write.parquet(f"{stopped}/rows/{folder[0]}")
    load_increment(spark, feed, stopped, since)
    rows = spark.read.parquet(f"{stopped}/rows")
    assert rows.count() == rows.select("feed_id").distinct().count() > 0
    # Records without flights are dropped, but they were read.
    none = feed.withColumn("arr_flights", F.lit(0.0))
    load_increment(spark, none, str(tmp_path / "none"), since)
    assert stored_watermark(spark, str(tmp_path / "none")) == feed.agg(F.max("delivered_at")).first()[0]


def test_merge_replaces_the_table_at_once_and_repeats_safely(spark, tmp_path):
    from conftest import rows_of, same_rows, tables
    from tarmac.plans.feed import MERGED_SCHEMA, merge_deliveries
    from tarmac.sources.tables import arrival_feed, arrival_stats
    from tarmac.sources.versions import read_version, write_version

    table, feed = str(tmp_path / "stats"), arrival_feed(spark, tables("sf0.001"))
    write_version(arrival_stats(spark, tables("sf0.001")).withColumn("origin", F.lit("stats")), table)
    before = rows_of(read_version(spark, table, MERGED_SCHEMA))
    # A write that stopped before its marker.
    spark.range(3).write.parquet(f"{table}/v2")
    assert same_rows(before, rows_of(read_version(spark, table, MERGED_SCHEMA)))
    merge_deliveries(spark, table, feed)
    once = rows_of(read_version(spark, table, MERGED_SCHEMA))
    merge_deliveries(spark, table, feed)
    assert same_rows(once, rows_of(read_version(spark, table, MERGED_SCHEMA))) and len(once) > len(before) / 2
