"""Top-k views of Silver and of the report tables.

Each is an ordered ``limit``, which Spark plans as TakeOrderedAndProject:
every task keeps its own best k rows and only those reach the final merge.
Ties are broken on the table's key so the same rows come back every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.ranking import top_k
from tarmac.plans import gold
from tarmac.plans import sqltext as q
from tarmac.plans.analytics import silver_rows


def _asc(c: str):
    return F.col(c).asc_nulls_first()


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def worst_records(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k Silver rows with the highest mean delay per flight."""
    order = [_desc("avg_delay_per_flight"), _asc("year"), _asc("month"), _asc("carrier"), _asc("airport"), _asc("arr_flights")]
    cols = [
        "carrier_name", "airport", "month", "arr_flights", "avg_delay_per_flight", "delay_category",
        "dominant_cause", "pct_carrier_delay", "pct_weather_delay", "pct_late_aircraft_delay",
    ]
    return top_k(silver_rows(spark, tables_dir), order, k, cols)


def top_carriers(spark: SparkSession, tables_dir: str, k: int = 21) -> DataFrame:
    """The first k carriers of the performance ranking."""
    ranking = gold.airline_performance(silver_rows(spark, tables_dir))
    cols = ["performance_rank", "carrier_name", "avg_delay_per_flight", "avg_on_time_pct", "avg_cancellation_rate", "total_flights"]
    return top_k(ranking, [_asc("performance_rank"), _asc("carrier"), _asc("carrier_name")], k, cols)


def top_cause_mix(spark: SparkSession, tables_dir: str, k: int = 21) -> DataFrame:
    """The k carrier names with the most delay minutes, with cause shares."""
    causes = gold.delay_causes(silver_rows(spark, tables_dir))
    return top_k(causes, [_desc("total_delay_mins"), _asc("carrier_name")], k)


def worst_airports(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first k airports of the delay ranking, worst first."""
    ranking = gold.airport_rankings(silver_rows(spark, tables_dir))
    cols = ["delay_rank", "airport", "airport_name", "avg_delay_per_flight", "avg_on_time_pct", "total_flights"]
    return top_k(ranking, [_asc("delay_rank"), _asc("airport"), _asc("airport_name")], k, cols)


def best_airports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k ranked airports with the lowest mean delay, best first."""
    ranking = gold.airport_rankings(silver_rows(spark, tables_dir))
    cols = ["delay_rank", "airport", "airport_name", "avg_delay_per_flight", "avg_on_time_pct"]
    return top_k(ranking, [_desc("delay_rank"), _asc("airport"), _asc("airport_name")], k, cols)


def trend_summary(spark: SparkSession, tables_dir: str, k: int = 11) -> DataFrame:
    """The first k years of the yearly trends."""
    trends = gold.yearly_trends(silver_rows(spark, tables_dir))
    cols = ["year", "total_flights", "avg_delay_per_flight", "avg_on_time_pct", "yoy_delay_change_pct", "yoy_on_time_change"]
    return top_k(trends, [_asc("year")], k, cols)


# Reference SQL: each statement restates the query above it over the input
# tables; the test suite runs it on DuckDB and compares results.

WORST_RECORDS_SQL = q.with_silver("""
SELECT carrier_name, airport, month, arr_flights, avg_delay_per_flight, delay_category, dominant_cause,
       pct_carrier_delay, pct_weather_delay, pct_late_aircraft_delay
FROM silver
ORDER BY avg_delay_per_flight DESC, year NULLS FIRST, month NULLS FIRST, carrier NULLS FIRST,
         airport NULLS FIRST, arr_flights NULLS FIRST
LIMIT 5""")

TOP_CARRIERS_SQL = f"""
SELECT performance_rank, carrier_name, avg_delay_per_flight, avg_on_time_pct, avg_cancellation_rate, total_flights
FROM ({gold.AIRLINE_PERFORMANCE_SQL}) AS r
ORDER BY performance_rank, carrier NULLS FIRST, carrier_name NULLS FIRST LIMIT 21"""

TOP_CAUSE_MIX_SQL = f"""
SELECT * FROM ({gold.DELAY_CAUSES_SQL}) AS c ORDER BY total_delay_mins DESC, carrier_name NULLS FIRST LIMIT 21"""

WORST_AIRPORTS_SQL = f"""
SELECT delay_rank, airport, airport_name, avg_delay_per_flight, avg_on_time_pct, total_flights
FROM ({gold.AIRPORT_RANKINGS_SQL}) AS r ORDER BY delay_rank, airport NULLS FIRST, airport_name NULLS FIRST LIMIT 20"""

BEST_AIRPORTS_SQL = f"""
SELECT delay_rank, airport, airport_name, avg_delay_per_flight, avg_on_time_pct
FROM ({gold.AIRPORT_RANKINGS_SQL}) AS r ORDER BY delay_rank DESC, airport NULLS FIRST, airport_name NULLS FIRST LIMIT 10"""

TREND_SUMMARY_SQL = f"""
SELECT year, total_flights, avg_delay_per_flight, avg_on_time_pct, yoy_delay_change_pct, yoy_on_time_change
FROM ({gold.YEARLY_TRENDS_SQL}) AS t ORDER BY year NULLS FIRST LIMIT 11"""
