"""Layer jobs run over the input tables, each into a fresh folder of its own.

These entries store what they build under the cluster's shared work folder
(see :mod:`tarmac.sources.workspace`) and return what was stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import filter_accounting as _filter_accounting
from tarmac.plans import jobs
from tarmac.plans import sqltext as q
from tarmac.schemas import DERIVED_COLUMNS, STAT_COLUMNS
from tarmac.sources.layers import layer_summary, read_bronze, read_silver, read_silver_years, read_table_at
from tarmac.sources.tables import arrival_csv_lines, arrival_feed, arrival_stats
from tarmac.sources.workspace import layer_paths, new_run_dir


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the export lines into the raw archive; return the stored archive."""
    paths = layer_paths(new_run_dir(spark, "bronze"))
    jobs.run_bronze(arrival_csv_lines(spark, tables_dir), paths["bronze"])
    return read_bronze(spark, paths["bronze"])


def _stored_silver_from_stats(spark: SparkSession, tables_dir: str, label: str) -> str:
    path = layer_paths(new_run_dir(spark, label))["silver"]
    jobs.reload_years(spark, arrival_stats(spark, tables_dir), path)
    return path


def silver_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich ``arrival_stats`` into year-partitioned Silver; return the stored rows."""
    path = _stored_silver_from_stats(spark, tables_dir, "silver")
    return jobs.silver_rows_of(spark, path).drop("ingested_at")  # these rows never were in the archive


def filter_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering cleaning, kept, and removed for having no positive flights."""
    return _filter_accounting(arrival_stats(spark, tables_dir))


def gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store Silver from ``arrival_stats``, then the four reports; rows per report."""
    run = new_run_dir(spark, "gold")
    paths = layer_paths(run)
    jobs.reload_years(spark, arrival_stats(spark, tables_dir), paths["silver"])
    counts = jobs.publish_gold(spark, paths["silver"], paths)
    return jobs.counts_frame(spark, counts, "gold_table", "rows_written")


def layered_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh over the export lines; stored rows per table written."""
    paths = layer_paths(new_run_dir(spark, "refresh"))
    counts = jobs.refresh(spark, arrival_csv_lines(spark, tables_dir), paths)
    return jobs.counts_frame(spark, counts)


def silver_year_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver after loading the delivered records over ``arrival_stats`` Silver."""
    path = _stored_silver_from_stats(spark, tables_dir, "reload")
    jobs.reload_years(spark, arrival_feed(spark, tables_dir).select(*STAT_COLUMNS), path)
    return jobs.silver_rows_of(spark, path).select(
        "year", "month", "carrier", "airport", "arr_flights", "arr_delay",
        "avg_delay_per_flight", "delay_category", "dominant_cause",
    )


def reports_after_year_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored carrier ranking after delivered records replaced their years in Silver.

    The reports follow from the reloaded years and the stored sums of all others.
    """
    paths = layer_paths(new_run_dir(spark, "report-reload"))
    jobs.reload_years(spark, arrival_stats(spark, tables_dir), paths["silver"])
    jobs.publish_gold(spark, paths["silver"], paths)
    jobs.reload_reports(spark, arrival_feed(spark, tables_dir).select(*STAT_COLUMNS), paths)
    return read_table_at(spark, paths["airline_performance"])


def layer_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the raw and Silver layers, then describe each as read back."""
    paths = layer_paths(new_run_dir(spark, "readback"))
    jobs.refresh(spark, arrival_csv_lines(spark, tables_dir), paths, bronze=True, silver=True)
    return layer_summary(read_bronze(spark, paths["bronze"]), "bronze").unionByName(
        layer_summary(read_silver(spark, paths["silver"]), "silver")
    )


def silver_year_slice(spark: SparkSession, tables_dir: str, years=(2019, 2021)) -> DataFrame:
    """Stored Silver rows of the chosen years only (partition-pruned read)."""
    path = _stored_silver_from_stats(spark, tables_dir, "slice")
    return read_silver_years(spark, path, years).select(*STAT_COLUMNS, *DERIVED_COLUMNS)


def sample_rows(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Any ``k`` rows of the stored raw archive."""
    paths = layer_paths(new_run_dir(spark, "sample"))
    jobs.run_bronze(arrival_csv_lines(spark, tables_dir), paths["bronze"])
    return read_bronze(spark, paths["bronze"]).select(*STAT_COLUMNS).limit(int(k))


# Reference SQL: each statement restates the query above it over the input
# tables; the test suite runs it on DuckDB and compares results.

FILTER_ACCOUNTING_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE arr_flights > 0 AND NOT isnan(arr_flights)) AS rows_after,
       count(*) - count(*) FILTER (WHERE arr_flights > 0 AND NOT isnan(arr_flights)) AS rows_removed
FROM arrival_stats"""

REPORTS_AFTER_YEAR_RELOAD_SQL = f"""
WITH old AS {q.silver_sql('arrival_stats')}, batch AS {q.silver_sql('arrival_feed')},
silver AS (
  SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.year IS NOT DISTINCT FROM old.year)
  UNION ALL SELECT * FROM batch)
SELECT *, CAST(rank() OVER (ORDER BY avg_delay_per_flight) AS INTEGER) AS performance_rank
FROM (SELECT carrier, carrier_name, {q.kpi_select()} FROM silver GROUP BY carrier, carrier_name) AS k"""

_SILVER_COLUMNS = ", ".join(STAT_COLUMNS + DERIVED_COLUMNS)

SILVER_YEAR_SLICE_SQL = q.with_silver(f"SELECT {_SILVER_COLUMNS} FROM silver WHERE year IN (2019, 2021)")

SILVER_YEAR_RELOAD_SQL = f"""
WITH old AS {q.silver_sql('arrival_stats')}, batch AS {q.silver_sql('arrival_feed')},
kept AS (SELECT * FROM old WHERE NOT EXISTS (
  SELECT 1 FROM batch b WHERE b.year IS NOT DISTINCT FROM old.year)),
stored AS (SELECT * FROM kept UNION ALL SELECT * FROM batch)
SELECT year, month, carrier, airport, arr_flights, arr_delay, avg_delay_per_flight, delay_category, dominant_cause
FROM stored"""
