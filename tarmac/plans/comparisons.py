"""Queries that compare carriers, years, places and months, and repair of raw rows, over ``arrival_stats``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import comparisons, episodes, intervals, recovery, service_counts
from tarmac.plans import sqltext as q
from tarmac.plans.analytics import silver_rows
from tarmac.sources.layers import read_table_at, write_table
from tarmac.sources.tables import arrival_stats
from tarmac.sources.workspace import new_run_dir


def carrier_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's delay per flight and what its peers had at the same places and times."""
    return comparisons.carrier_peer_comparison(silver_rows(spark, tables_dir))


def carrier_delay_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's mean delay with a 95% interval, from redrawn airports."""
    return intervals.carrier_delay_intervals(silver_rows(spark, tables_dir))


def delay_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's change in delay per flight, split by carrier into own change and shift of flights."""
    return comparisons.delay_change_drivers(silver_rows(spark, tables_dir))


def region_city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI set per city and region, with the total."""
    return comparisons.region_city_rollup(silver_rows(spark, tables_dir))


def severe_delay_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of severely delayed months per carrier and airport."""
    return episodes.severe_delay_episodes(silver_rows(spark, tables_dir))


def delay_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which the delay level of a carrier at an airport changed lastingly."""
    return episodes.delay_level_shifts(silver_rows(spark, tables_dir))


def service_counts_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct services of every span of months, from one stored summary per month."""
    path = f"{new_run_dir(spark, 'service-counts')}/months"
    write_table(service_counts.monthly_service_sketches(silver_rows(spark, tables_dir)), path)
    return service_counts.service_counts_any_span(read_table_at(spark, path))


def recover_missing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the measures restored that their other figures determine, as stored for the Silver job."""
    path = f"{new_run_dir(spark, 'recovered')}/arrival_stats"
    repaired = recovery.recover_missing_measures(arrival_stats(spark, tables_dir))
    write_table(repaired, path)
    return read_table_at(spark, path, repaired.schema)


# Reference SQL: each statement restates the query above it over the input
# tables; the test suite runs it on DuckDB and compares results.

CARRIER_PEER_COMPARISON_SQL = q.with_silver("""
, own AS (SELECT carrier, airport, year, month, sum(arr_flights) AS f, sum(arr_delay) AS d FROM silver
          WHERE carrier IS NOT NULL AND airport IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
          GROUP BY ALL),
pairs AS (SELECT o.carrier, o.airport, o.year, o.month, o.f, o.d, sum(p.d) / sum(p.f) AS peer_rate
          FROM own o JOIN own p ON p.airport = o.airport AND p.year = o.year AND p.month = o.month AND p.carrier <> o.carrier
          GROUP BY ALL)
SELECT carrier, sum(f) AS compared_flights, sum(d) / sum(f) AS delay_per_flight,
       sum(f * peer_rate) / sum(f) AS expected_delay_per_flight
FROM pairs GROUP BY carrier""")

DELAY_CHANGE_DRIVERS_SQL = q.with_silver("""
, y AS (SELECT year, sum(arr_flights) AS f, sum(arr_delay) AS d FROM silver WHERE year IS NOT NULL GROUP BY year),
years AS (SELECT *, lag(year) OVER w AS year0, lag(f) OVER w AS f0, lag(d) OVER w AS d0 FROM y WINDOW w AS (ORDER BY year)),
c AS (SELECT year, coalesce('=' || carrier, '') AS k, any_value(carrier) AS carrier, sum(arr_flights) AS f, sum(arr_delay) AS d
      FROM silver WHERE year IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT k, carrier FROM c),
b AS (SELECT t.year, k.carrier, c0.f AS cf0, c0.d / c0.f AS r0, c1.f AS cf1, c1.d / c1.f AS r1, t.f0, t.d0, t.f, t.d
      FROM years t JOIN k ON true
      LEFT JOIN c c0 ON c0.year = t.year0 AND c0.k = k.k LEFT JOIN c c1 ON c1.year = t.year AND c1.k = k.k
      WHERE t.year0 IS NOT NULL AND (c0.k IS NOT NULL OR c1.k IS NOT NULL)),
s AS (SELECT year, carrier, coalesce(r0, r1) AS r0, coalesce(r1, r0) AS r1, coalesce(cf0, 0) / f0 AS s0,
             coalesce(cf1, 0) / f AS s1, (d0 / f0 + d / f) / 2 AS r FROM b)
SELECT year, carrier, (r1 - r0) * (s0 + s1) / 2 AS rate_effect, (s1 - s0) * ((r0 + r1) / 2 - r) AS mix_effect FROM s""")

REGION_CITY_ROLLUP_SQL = q.with_silver(f"""
, votes AS (SELECT airport, airport_name, row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, airport_name) AS pos
            FROM silver WHERE airport IS NOT NULL AND airport_name IS NOT NULL GROUP BY airport, airport_name),
heads AS (SELECT airport, split_part(airport_name, ':', 1) AS head FROM votes
          WHERE pos = 1 AND contains(airport_name, ':') AND contains(split_part(airport_name, ':', 1), ',')),
places AS (SELECT airport, trim(split_part(head, ',', -1)) AS region,
                  trim(left(head, length(head) - length(split_part(head, ',', -1)) - 1)) AS city FROM heads),
placed AS (SELECT s.*, p.region, p.city FROM silver s LEFT JOIN places p ON p.airport = s.airport)
SELECT CASE grouping(region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS level, region, city,
       count(DISTINCT airport) AS airports, {q.kpi_select()}
FROM placed GROUP BY ROLLUP (region, city)""")

_CALENDAR = "carrier IS NOT NULL AND airport IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12"

SEVERE_DELAY_EPISODES_SQL = q.with_silver(f"""
, m AS (SELECT carrier, airport, year * 12 + month AS i, year * 100 + month AS ym, sum(arr_delay) AS d
        FROM silver WHERE {_CALENDAR} GROUP BY ALL HAVING bool_or(delay_category = 'Severe')),
r AS (SELECT *, i - row_number() OVER (PARTITION BY carrier, airport ORDER BY i) AS run FROM m)
SELECT carrier, airport, min(ym) AS first_month, max(ym) AS last_month, CAST(count(*) AS INTEGER) AS months,
       {q.r0('sum(d)')} AS total_delay_mins
FROM r GROUP BY carrier, airport, run""")
