"""Stored history, yearly catch-up merges and file withdrawal: laws, reruns and interrupted writes."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, same_rows, tables
from tarmac.operators.feed import latest_versions, upsert
from tarmac.plans import feed as fp
from tarmac.schemas import STAT_COLUMNS
from tarmac.sources.layers import read_table_at, write_table
from tarmac.sources.tables import arrival_feed, arrival_stats
from tarmac.sources.versions import read_version, write_version

SF = "sf0.001"


def _utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def _stats_table(spark, path):
    write_version(arrival_stats(spark, tables(SF)).withColumn("origin", F.lit("stats")), path)
    return path


def test_a_failed_write_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "report")
    write_table(spark.range(10), path)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_table(broken.repartition(4), path)
    assert read_table_at(spark, path).count() == 10
    assert write_table(read_table_at(spark, path).where("id < 3"), path) == 3
    assert read_table_at(spark, path).count() == 3
    with pytest.raises(FileNotFoundError):
        read_table_at(spark, str(tmp_path / "other"))


def test_history_reads_back_any_past_state(spark, tmp_path):
    feed, table = arrival_feed(spark, tables(SF)), str(tmp_path / "history")
    # The later half is recorded first: the order of arrival doesn't matter.
    fp.record_history(spark, table, feed.where("feed_id % 2 = 1"))
    fp.record_history(spark, table, feed)
    once = rows_of(fp.read_history(spark, table))
    fp.record_history(spark, table, feed.where("feed_id % 3 = 0"))
    assert same_rows(once, rows_of(fp.read_history(spark, table)))
    first = feed.agg(F.min("delivered_at")).first()[0]
    for at in (first, _utc(2020, 1, 1), _utc(2022, 3, 5), _utc(2023, 12, 31), _utc(2100, 1, 1)):
        then = latest_versions(feed.where(F.col("delivered_at") <= F.lit(at).cast("timestamp")))
        assert same_rows(rows_of(fp.read_history(spark, table, at).select("feed_id", *STAT_COLUMNS)), rows_of(then.select("feed_id", *STAT_COLUMNS)))


def test_catch_up_runs_add_up_and_end_as_one_merge(spark, tmp_path):
    feed, table = arrival_feed(spark, tables(SF)), _stats_table(spark, str(tmp_path / "stats"))
    before = arrival_stats(spark, tables(SF)).count()
    # The first run only has the deliveries of its time; later runs go on from its watermark.
    fp.catch_up(spark, table, feed.where(F.col("delivered_at") <= F.lit(_utc(2022, 1, 1))))
    assert fp.run_log(spark, table).count() == 1
    fp.catch_up(spark, table, feed)
    log = fp.run_log(spark, table).orderBy("run_at").collect()
    for run in log:
        before += run["merged_rows"] - run["replaced_rows"]
        assert run["table_rows"] == before
    assert sum(r["records_read"] for r in log) == feed.select("feed_id").distinct().count()
    assert len(log) == len({r["run_at"] for r in log}) > 1
    merged = rows_of(read_version(spark, table, fp.MERGED_SCHEMA).drop("origin"))
    assert same_rows(merged, rows_of(fp.merged_stats(spark, tables(SF)).drop("origin")))
    fp.catch_up(spark, table, feed)
    assert fp.run_log(spark, table).count() == len(log)


def test_a_delivery_at_new_year_belongs_to_the_run_at_that_moment(spark, tmp_path):
    one = arrival_feed(spark, tables(SF)).where("year is not null and month is not null and carrier is not null and airport is not null").limit(1)
    edge = one.withColumn("delivered_at", F.lit(_utc(2022, 1, 1)).cast("timestamp"))
    table = _stats_table(spark, str(tmp_path / "stats"))
    fp.catch_up(spark, table, edge)
    assert [r[0] for r in fp.run_log(spark, table).selectExpr("unix_seconds(run_at)").collect()] == [int(_utc(2022, 1, 1).timestamp())]


def test_a_merge_shuffles_only_rows_of_delivered_months(spark, capsys):
    months = [(2020, 1), (2020, 2), (2021, 1), (None, 1), (2021, None)]
    rows = [(y, m, c, a) for y, m in months for c in ("AA", "BB", None) for a in ("X", "Y", None)] * 2
    table = spark.createDataFrame(rows, "year int, month int, carrier string, airport string")
    table = table.select(*[F.col(c) if c in table.columns else F.lit(None).alias(c) for c in STAT_COLUMNS])
    delivered = table.where("(year = 2020 and month = 2 and carrier = 'AA') or year is null or carrier is null").distinct()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the deliveries were many
    try:
        merged = upsert(table, delivered)
        merged.explain()
        assert re.search(r"BroadcastHashJoin \[year#\d+, month#\d+\], .*LeftAnti", capsys.readouterr().out)
        kept = [tuple(r) for r in merged.where("origin = 'stats'").select("year", "month", "carrier", "airport").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    replaced = {(2020, 2, "AA", "X"), (2020, 2, "AA", "Y")}
    assert sorted(kept, key=repr) == sorted((r for r in rows if r not in replaced), key=repr)


def test_a_withdrawal_works_out_the_faulty_records_once(spark, tmp_path):
    feed, stats = arrival_feed(spark, tables(SF)), arrival_stats(spark, tables(SF))
    table = _stats_table(spark, str(tmp_path / "stats"))
    fp.merge_deliveries(spark, table, feed)
    replaced = fp.withdraw_file(spark, table, feed, stats, fp.largest_file(feed))
    assert not set(feed.inputFiles()) & set(replaced.inputFiles())


def test_withdrawing_a_file_equals_a_merge_without_it(spark, tmp_path):
    feed, stats = arrival_feed(spark, tables(SF)), arrival_stats(spark, tables(SF))
    table, name = _stats_table(spark, str(tmp_path / "stats")), fp.largest_file(feed)
    fp.merge_deliveries(spark, table, feed)
    assert fp.withdraw_file(spark, table, feed, stats, name).count() > 0
    other = _stats_table(spark, str(tmp_path / "other"))
    fp.merge_deliveries(spark, other, feed.where(F.col("file_name") != name))
    want = rows_of(read_version(spark, other, fp.MERGED_SCHEMA))
    assert same_rows(rows_of(read_version(spark, table, fp.MERGED_SCHEMA)), want)
    fp.withdraw_file(spark, table, feed, stats, name)
    assert same_rows(rows_of(read_version(spark, table, fp.MERGED_SCHEMA)), want)
