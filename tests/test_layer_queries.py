"""The stored-layer queries over the test tables: counts, layouts and round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import duck_rows, rows_of, same_rows, tables
from tarmac.plans import gold, refresh
from tarmac.plans.gold import SILVER_ROWS_SQL
from tarmac.schemas import DERIVED_COLUMNS, STAT_COLUMNS


def test_silver_enrich_stores_the_silver_rows(spark):
    stored = refresh.silver_enrich(spark, tables("sf0.01"))
    assert stored.columns == STAT_COLUMNS + DERIVED_COLUMNS + ["pipeline_ts"]
    assert stored.select("pipeline_ts").distinct().count() == 1
    cols = ", ".join(STAT_COLUMNS + DERIVED_COLUMNS)
    want = duck_rows(f"SELECT {cols} FROM {SILVER_ROWS_SQL} AS s", tables("sf0.01"))
    assert same_rows(rows_of(stored.drop("pipeline_ts")), want)


def test_gold_publish_counts_match_the_reports(spark):
    counts = {r[0]: r[1] for r in refresh.gold_publish(spark, tables("sf0.01")).collect()}
    direct = {
        "airline_performance": gold.airline_performance_from_tables(spark, tables("sf0.01")).count(),
        "delay_causes": gold.delay_causes_from_tables(spark, tables("sf0.01")).count(),
        "airport_rankings": gold.airport_rankings_from_tables(spark, tables("sf0.01")).count(),
        "yearly_trends": gold.yearly_trends_from_tables(spark, tables("sf0.01")).count(),
    }
    assert counts == direct


def test_layered_refresh_counts_its_layers(spark):
    full = {r[0]: r[1] for r in refresh.layered_refresh(spark, tables("sf0.01")).collect()}
    bronze = refresh.bronze_ingest(spark, tables("sf0.01"))
    assert full["bronze"] == bronze.count()
    assert full["silver"] == bronze.where((F.col("arr_flights") > 0) & ~F.isnan("arr_flights")).count()


def test_layer_readback_layouts(spark):
    rows = {r["layer"]: r for r in refresh.layer_readback(spark, tables("sf0.01")).collect()}
    bronze_cols = rows["bronze"]["column_names"].split(",")
    silver_cols = rows["silver"]["column_names"].split(",")
    assert bronze_cols == STAT_COLUMNS + ["ingested_at"] and rows["bronze"]["column_count"] == 22
    assert silver_cols == [c for c in STAT_COLUMNS if c != "year"] + ["ingested_at"] + DERIVED_COLUMNS + ["pipeline_ts", "year"]
    assert rows["silver"]["column_count"] == 32


def test_sample_rows_come_from_the_archive(spark):
    sample = rows_of(refresh.sample_rows(spark, tables("sf0.01"), k=7))
    archive = rows_of(refresh.bronze_ingest(spark, tables("sf0.01")).select(*STAT_COLUMNS))
    assert len(sample) == 7
    for row in set(sample):
        assert sample.count(row) <= archive.count(row)
