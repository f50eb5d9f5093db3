"""The four report tables, built from one Silver dataset.

* ``airline_performance``: KPI set per (carrier, carrier_name), ranked by mean
  delay per flight, lowest first, ties sharing a rank with a gap after.
* ``delay_causes``: per carrier name, delay minutes and mean cause shares,
  security as the remainder.
* ``airport_rankings``: KPI set per (airport, airport_name) with at least
  50,000 flights, dense-ranked by mean delay, worst first.
* ``yearly_trends``: KPI set per year with the change in mean delay and
  on-time rate against the previous year present.

Each builder is one aggregate (partial aggregation before the shuffle) and,
for the ranked tables, a distributed rank over the aggregated rows. It takes Silver
rows or, with ``over=partials``, their partial sums; jobs that store all four reports
read Silver once for the sums and build every report from these. Reports are
sorted by range, so stored files follow one another in order and no task ever
holds a whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import kpis
from tarmac.operators.enrich import enrich
from tarmac.operators.kpis import KPI_COLUMNS, min_volume
from tarmac.operators.ranking import global_rank, with_previous_change
from tarmac.plans import sqltext as q
from tarmac.sources.layers import read_table_at, write_table
from tarmac.sources.tables import arrival_stats
from tarmac.sources.workspace import new_run_dir

AIRPORT_MIN_FLIGHTS = 50_000.0

AIRLINE_PERFORMANCE_COLUMNS = ["carrier", "carrier_name", *KPI_COLUMNS, "performance_rank"]
AIRPORT_RANKINGS_COLUMNS = ["airport", "airport_name", *KPI_COLUMNS, "delay_rank"]
YEARLY_TRENDS_COLUMNS = [
    "year",
    "total_flights",
    "total_cancellations",
    "total_delay_mins",
    "avg_delay_per_flight",
    "avg_on_time_pct",
    "avg_cancellation_rate",
    "yoy_delay_change_pct",
    "yoy_on_time_change",
]


def airline_performance(rows: DataFrame, over=kpis) -> DataFrame:
    carriers = over.kpi_summary(rows, ["carrier", "carrier_name"])
    ranked = global_rank(carriers, "avg_delay_per_flight", "performance_rank")
    return (
        ranked.select(*AIRLINE_PERFORMANCE_COLUMNS)
        .orderBy(F.col("performance_rank"), F.col("carrier").asc_nulls_first(), F.col("carrier_name").asc_nulls_first())
    )


def delay_causes(rows: DataFrame, over=kpis) -> DataFrame:
    return (
        over.cause_mix(rows, ["carrier_name"])
        .orderBy(F.col("total_delay_mins").desc_nulls_last(), F.col("carrier_name").asc_nulls_first())
    )


def airport_rankings(rows: DataFrame, over=kpis, min_flights: float = AIRPORT_MIN_FLIGHTS) -> DataFrame:
    airports = over.kpi_summary(rows, ["airport", "airport_name"], extra={"_flights_raw": F.sum(over.FLIGHTS)})
    busy = min_volume(airports, min_flights)
    ranked = global_rank(busy, "avg_delay_per_flight", "delay_rank", descending=True, dense=True)
    return (
        ranked.select(*AIRPORT_RANKINGS_COLUMNS)
        .orderBy(F.col("delay_rank"), F.col("airport").asc_nulls_first(), F.col("airport_name").asc_nulls_first())
    )


def yearly_trends(rows: DataFrame, over=kpis) -> DataFrame:
    trends = with_previous_change(
        over.kpi_summary(rows, ["year"]),
        order_by="year",
        relative={"yoy_delay_change_pct": "avg_delay_per_flight"},
        absolute={"yoy_on_time_change": "avg_on_time_pct"},
    )
    return trends.select(*YEARLY_TRENDS_COLUMNS).orderBy(F.col("year").asc_nulls_first())


GOLD_BUILDERS = {
    "airline_performance": airline_performance,
    "delay_causes": delay_causes,
    "airport_rankings": airport_rankings,
    "yearly_trends": yearly_trends,
}


def _silver_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(arrival_stats(spark, tables_dir), stamp_time=False)


def _stored(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}"
    write_table(report, path)
    return read_table_at(spark, path, report.schema)


def airline_performance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier ranking over ``arrival_stats``, stored as Parquet and read back."""
    return _stored(spark, airline_performance(_silver_from_tables(spark, tables_dir)), "airline_performance")


def delay_causes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cause breakdown per carrier name, stored as Parquet and read back."""
    return _stored(spark, delay_causes(_silver_from_tables(spark, tables_dir)), "delay_causes")


def airport_rankings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy-airport ranking, stored as Parquet and read back."""
    return _stored(spark, airport_rankings(_silver_from_tables(spark, tables_dir)), "airport_rankings")


def yearly_trends_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year trends, stored as Parquet and read back."""
    return _stored(spark, yearly_trends(_silver_from_tables(spark, tables_dir)), "yearly_trends")


SILVER_ROWS_SQL = q.silver_sql("arrival_stats")

AIRLINE_PERFORMANCE_SQL = f"""
SELECT carrier, carrier_name, total_flights, total_delay_mins, total_cancellations,
       avg_delay_per_flight, avg_on_time_pct, avg_cancellation_rate,
       CAST(rank() OVER (ORDER BY avg_delay_per_flight ASC NULLS FIRST) AS INTEGER) AS performance_rank
FROM (SELECT carrier, carrier_name, {q.kpi_select()}
      FROM {SILVER_ROWS_SQL} AS silver GROUP BY carrier, carrier_name) AS kpis
ORDER BY performance_rank, carrier NULLS FIRST, carrier_name NULLS FIRST
"""

DELAY_CAUSES_SQL = f"""
SELECT carrier_name, {q.cause_mix_select()}
FROM {SILVER_ROWS_SQL} AS silver
GROUP BY carrier_name
ORDER BY total_delay_mins DESC, carrier_name NULLS FIRST
"""

AIRPORT_RANKINGS_SQL = f"""
SELECT airport, airport_name, total_flights, total_delay_mins, total_cancellations,
       avg_delay_per_flight, avg_on_time_pct, avg_cancellation_rate,
       CAST(dense_rank() OVER (ORDER BY avg_delay_per_flight DESC NULLS LAST) AS INTEGER) AS delay_rank
FROM (SELECT airport, airport_name, {q.kpi_select()}
      FROM {SILVER_ROWS_SQL} AS silver GROUP BY airport, airport_name
      HAVING sum(arr_flights) >= 50000) AS kpis
ORDER BY delay_rank, airport NULLS FIRST, airport_name NULLS FIRST
"""

YEARLY_TRENDS_SQL = f"""
SELECT year, total_flights, total_cancellations, total_delay_mins, avg_delay_per_flight,
       avg_on_time_pct, avg_cancellation_rate,
       {q.r2(q.div('avg_delay_per_flight - prev_delay', 'prev_delay') + ' * 100')} AS yoy_delay_change_pct,
       {q.r2('avg_on_time_pct - prev_on_time')} AS yoy_on_time_change
FROM (SELECT *, lag(avg_delay_per_flight) OVER (ORDER BY year ASC NULLS FIRST) AS prev_delay,
             lag(avg_on_time_pct) OVER (ORDER BY year ASC NULLS FIRST) AS prev_on_time
      FROM (SELECT CAST(year AS INTEGER) AS year, {q.kpi_select()}
            FROM {SILVER_ROWS_SQL} AS silver GROUP BY year) AS kpis) AS t
ORDER BY year NULLS FIRST
"""
