"""Report queries over Silver rows derived from ``arrival_stats``.

Silver is computed in the same plan as the report (not stored first), so the
flight filter and the column selection reach the raw Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.names import loose_name
from tarmac.operators import breakdowns as b
from tarmac.operators import services as s
from tarmac.operators.enrich import enrich
from tarmac.operators.kpis import cause_mix, flight_weighted_kpis, kpi_summary
from tarmac.plans import sqltext as q
from tarmac.sources.tables import arrival_stats


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of ``arrival_stats`` without the processing time."""
    return enrich(arrival_stats(spark, tables_dir), stamp_time=False)


def airport_kpis_by_name_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI set per airport code and loose name form, with the exact names merged.

    Spelling variants of one airport's name (case, white space) land in one
    group instead of splitting its figures; ``names`` lists the exact
    variants seen (a handful per group).
    """
    silver = silver_rows(spark, tables_dir)
    keyed = silver.withColumn("name_key", loose_name(F.col("airport_name")))
    return kpi_summary(
        keyed, ["airport", "name_key"], extra={"names": F.sort_array(F.collect_set("airport_name"))}
    )


def carrier_year_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI set per (carrier, carrier_name, year)."""
    return b.carrier_year_kpis(silver_rows(spark, tables_dir))


def carrier_airport_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI set per (carrier, airport) code pair with its Silver row count."""
    return b.carrier_airport_kpis(silver_rows(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide KPI set per (year, month)."""
    return b.monthly_kpis(silver_rows(spark, tables_dir))


def calendar_month_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI set per calendar month pooled over years, with years seen."""
    return b.calendar_month_seasonality(silver_rows(spark, tables_dir))


def carrier_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked within each year by mean delay, lowest first."""
    return b.carrier_rank_by_year(silver_rows(spark, tables_dir))


def airport_rank_by_year(spark: SparkSession, tables_dir: str, min_flights: float = 5000.0) -> DataFrame:
    """Busy airports dense-ranked within each year by mean delay, worst first."""
    return b.airport_rank_by_year(silver_rows(spark, tables_dir), min_flights)


def carrier_yoy_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code: yearly mean delay and on-time rate with year-over-year change."""
    return b.carrier_yoy_trends(silver_rows(spark, tables_dir))


def carrier_cancellation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code: yearly cancellation rate and its change against the previous year."""
    return b.carrier_cancellation_trend(silver_rows(spark, tables_dir))


def flight_weighted_carrier_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code: rates from the totals, each flight weighing the same."""
    return flight_weighted_kpis(silver_rows(spark, tables_dir), ["carrier"])


def airport_cause_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport code: delay minutes and mean cause shares."""
    return cause_mix(silver_rows(spark, tables_dir), ["airport"])


def yearly_cause_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: delay minutes and mean cause shares."""
    return cause_mix(silver_rows(spark, tables_dir), ["year"])


def dominant_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each cause dominates a carrier's rows."""
    return b.dominant_cause_counts(silver_rows(spark, tables_dir))


def delay_category_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity band distribution per year, in rows and flights."""
    return b.delay_category_by_year(silver_rows(spark, tables_dir))


def overall_cause_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes, share and dominance of each delay cause over all rows."""
    return b.overall_cause_totals(silver_rows(spark, tables_dir))


def carrier_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of flights at each airport and year."""
    return s.carrier_market_share(silver_rows(spark, tables_dir))


def rolling_twelve_month_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: delay per flight over the twelve calendar months to each month."""
    return s.rolling_twelve_month_delay(silver_rows(spark, tables_dir))


def route_service_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reported month of each carrier-airport pair, and the gaps."""
    return s.route_service_spans(arrival_stats(spark, tables_dir))


def missing_service_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unreported month inside a carrier-airport pair's span."""
    return s.missing_service_months(arrival_stats(spark, tables_dir))


def routes_added_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, added and dropped carrier-airport services per year."""
    return s.routes_added_dropped(silver_rows(spark, tables_dir))


def cancellation_hotspots(spark: SparkSession, tables_dir: str, k: int = 10, min_flights: float = 100.0) -> DataFrame:
    """The k rows with the highest cancellation rate among rows with enough flights."""
    return s.cancellation_hotspots(silver_rows(spark, tables_dir), k, min_flights)


def worst_month_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's month with the most delay minutes per flight."""
    return s.worst_month_per_carrier(silver_rows(spark, tables_dir))


def carrier_delay_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of yearly delay per flight, per carrier."""
    return s.carrier_delay_trend_slope(silver_rows(spark, tables_dir))


def airport_delay_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's percent rank of delay per flight within its year."""
    return s.airport_delay_percentile(silver_rows(spark, tables_dir))


def cancellation_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose cancellation rate is far above their series' history."""
    return s.cancellation_anomalies(silver_rows(spark, tables_dir))


# Reference SQL: each statement restates the query above it over the input
# tables; the test suite runs it on DuckDB and compares results.

AIRPORT_KPIS_BY_NAME_VARIANT_SQL = q.with_silver(f"""
SELECT airport, lower(regexp_replace(airport_name, '\\s+', '', 'g')) AS name_key, {q.kpi_select()},
       coalesce(list_sort(list(DISTINCT airport_name) FILTER (WHERE airport_name IS NOT NULL)), []) AS names
FROM silver GROUP BY 1, 2""")

CARRIER_YEAR_KPIS_SQL = q.with_silver(f"""
SELECT carrier, carrier_name, year, {q.kpi_select()}
FROM silver GROUP BY carrier, carrier_name, year""")

CARRIER_AIRPORT_KPIS_SQL = q.with_silver(f"""
SELECT carrier, airport, {q.kpi_select()}, count(*) AS silver_rows
FROM silver GROUP BY carrier, airport""")

MONTHLY_KPIS_SQL = q.with_silver(f"""
SELECT year, month, {q.kpi_select()} FROM silver GROUP BY year, month""")

CALENDAR_MONTH_SEASONALITY_SQL = q.with_silver(f"""
SELECT month, {q.kpi_select()}, count(DISTINCT year) AS years_seen FROM silver GROUP BY month""")

CARRIER_RANK_BY_YEAR_SQL = q.with_silver(f"""
SELECT year, carrier, carrier_name, avg_delay_per_flight,
       CAST(rank() OVER (PARTITION BY year ORDER BY avg_delay_per_flight) AS INTEGER) AS performance_rank
FROM (SELECT carrier, carrier_name, year, {q.exact_mean('avg_delay_per_flight')} AS avg_delay_per_flight
      FROM silver GROUP BY carrier, carrier_name, year) AS k""")

AIRPORT_RANK_BY_YEAR_SQL = q.with_silver(f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY avg_delay_per_flight DESC) AS INTEGER) AS delay_rank
FROM (SELECT year, airport, airport_name, {q.kpi_select()}
      FROM silver GROUP BY year, airport, airport_name HAVING sum(arr_flights) >= 5000) AS k""")

CARRIER_YOY_TRENDS_SQL = q.with_silver(f"""
SELECT carrier, year, avg_delay_per_flight, avg_on_time_pct,
       {q.r2(q.div('avg_delay_per_flight - p_d', 'p_d') + ' * 100')} AS yoy_delay_change_pct,
       {q.r2('avg_on_time_pct - p_o')} AS yoy_on_time_change
FROM (SELECT *, lag(avg_delay_per_flight) OVER (PARTITION BY carrier ORDER BY year) AS p_d,
             lag(avg_on_time_pct) OVER (PARTITION BY carrier ORDER BY year) AS p_o
      FROM (SELECT carrier, year, {q.exact_mean('avg_delay_per_flight')} AS avg_delay_per_flight,
                   {q.exact_mean('on_time_pct')} AS avg_on_time_pct
            FROM silver WHERE carrier IS NOT NULL AND year IS NOT NULL GROUP BY carrier, year) AS y) AS t""")

CARRIER_CANCELLATION_TREND_SQL = q.with_silver(f"""
SELECT carrier, year, total_cancellations, avg_cancellation_rate,
       {q.r2('avg_cancellation_rate - lag(avg_cancellation_rate) OVER (PARTITION BY carrier ORDER BY year)')} AS yoy_cancellation_change
FROM (SELECT carrier, year, {q.r0('sum(arr_cancelled)')} AS total_cancellations,
             {q.exact_mean('cancellation_rate')} AS avg_cancellation_rate
      FROM silver WHERE carrier IS NOT NULL AND year IS NOT NULL GROUP BY carrier, year) AS y""")

FLIGHT_WEIGHTED_CARRIER_KPIS_SQL = q.with_silver(f"""
SELECT carrier, {q.r0('F')} AS total_flights, {q.r2(q.div('M', 'F'))} AS delay_per_flight,
       {q.r2(q.div('F - D15', 'F') + ' * 100')} AS on_time_pct, {q.r2(q.div('X', 'F') + ' * 100')} AS cancellation_rate
FROM (SELECT carrier, sum(arr_flights) AS F, sum(arr_del15) AS D15, sum(arr_cancelled) AS X, sum(arr_delay) AS M
      FROM silver GROUP BY carrier) AS s""")

AIRPORT_CAUSE_MIX_SQL = q.with_silver(f"SELECT airport, {q.cause_mix_select()} FROM silver GROUP BY airport")

YEARLY_CAUSE_MIX_SQL = q.with_silver(f"SELECT year, {q.cause_mix_select()} FROM silver GROUP BY year")

DOMINANT_CAUSE_COUNTS_SQL = q.with_silver(f"""
SELECT carrier, dominant_cause, rows, {q.r2('rows / sum(rows) OVER (PARTITION BY carrier) * 100')} AS share_pct
FROM (SELECT carrier, dominant_cause, count(*) AS rows FROM silver GROUP BY carrier, dominant_cause) AS c""")

DELAY_CATEGORY_BY_YEAR_SQL = q.with_silver(f"""
SELECT year, delay_category, rows, flights, {q.r2('rows / sum(rows) OVER (PARTITION BY year) * 100')} AS row_share_pct
FROM (SELECT year, delay_category, count(*) AS rows, {q.r0('sum(arr_flights)')} AS flights
      FROM silver GROUP BY year, delay_category) AS c""")

_CALENDAR = "year IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL AND month BETWEEN 1 AND 12"

CARRIER_MARKET_SHARE_SQL = q.with_silver(f"""
SELECT airport, year, carrier, {q.r0('f')} AS flights,
       {q.r2('f / sum(f) OVER (PARTITION BY airport, year) * 100')} AS share_pct,
       CAST(rank() OVER (PARTITION BY airport, year ORDER BY f DESC) AS INTEGER) AS share_rank
FROM (SELECT airport, year, carrier, sum(arr_flights) AS f FROM silver WHERE {_CALENDAR}
      GROUP BY airport, year, carrier) AS s""")

ROLLING_TWELVE_MONTH_DELAY_SQL = q.with_silver(f"""
SELECT carrier, year, month, {q.r0('wf')} AS window_flights, {q.r2(q.div('wm', 'wf'))} AS delay_per_flight,
       CAST(wn AS INTEGER) AS months_in_window
FROM (SELECT carrier, year, month,
             sum(f) OVER w AS wf, sum(m) OVER w AS wm, count(*) OVER w AS wn
      FROM (SELECT carrier, year, month, year * 12 + month - 1 AS i, sum(arr_flights) AS f, sum(arr_delay) AS m
            FROM silver WHERE {_CALENDAR} GROUP BY carrier, year, month) AS s
      WINDOW w AS (PARTITION BY carrier ORDER BY i RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)) AS t""")

_REPORTED = f"""reported AS (SELECT DISTINCT carrier, airport, year * 12 + month - 1 AS i
  FROM arrival_stats WHERE {_CALENDAR})"""

ROUTE_SERVICE_SPANS_SQL = f"""WITH {_REPORTED}
SELECT carrier, airport,
       CAST((min(i) // 12) * 100 + min(i) % 12 + 1 AS INTEGER) AS first_month,
       CAST((max(i) // 12) * 100 + max(i) % 12 + 1 AS INTEGER) AS last_month,
       CAST(count(*) AS INTEGER) AS months_reported,
       CAST(max(i) - min(i) + 1 - count(*) AS INTEGER) AS months_missing
FROM reported GROUP BY carrier, airport"""

MISSING_SERVICE_MONTHS_SQL = f"""WITH {_REPORTED},
spans AS (SELECT carrier, airport, min(i) AS lo, max(i) AS hi FROM reported GROUP BY carrier, airport),
inside AS (SELECT carrier, airport, unnest(range(lo + 1, hi)) AS i FROM spans)
SELECT carrier, airport, CAST(i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month
FROM inside WHERE NOT EXISTS (
  SELECT 1 FROM reported r WHERE r.carrier = inside.carrier AND r.airport = inside.airport AND r.i = inside.i)"""

ROUTES_ADDED_DROPPED_SQL = q.with_silver(f"""
, active AS (SELECT DISTINCT carrier, airport, year FROM silver WHERE {_CALENDAR}),
years AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM active)
SELECT y.year,
  (SELECT count(*) FROM active a WHERE a.year = y.year) AS active,
  (SELECT count(*) FROM active a WHERE a.year = y.year AND NOT EXISTS (
     SELECT 1 FROM active b WHERE b.carrier = a.carrier AND b.airport = a.airport AND b.year = y.year - 1)) AS added,
  (SELECT count(*) FROM active a WHERE a.year = y.year - 1 AND NOT EXISTS (
     SELECT 1 FROM active b WHERE b.carrier = a.carrier AND b.airport = a.airport AND b.year = y.year)) AS dropped
FROM years y""").replace("\n, active AS", ",\nactive AS")

CANCELLATION_HOTSPOTS_SQL = q.with_silver("""
SELECT year, month, carrier, airport, arr_flights, arr_cancelled, cancellation_rate
FROM silver WHERE arr_flights >= 100
ORDER BY cancellation_rate DESC, year NULLS FIRST, month NULLS FIRST, carrier NULLS FIRST,
         airport NULLS FIRST, arr_cancelled DESC
LIMIT 10""")

WORST_MONTH_PER_CARRIER_SQL = q.with_silver(f"""
SELECT carrier, year, month, {q.r2('dpf')} AS delay_per_flight, {q.r0('f')} AS flights
FROM (SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY dpf DESC, year, month) AS rn
      FROM (SELECT carrier, year, month, sum(arr_flights) AS f, sum(arr_delay) / sum(arr_flights) AS dpf
            FROM silver WHERE {_CALENDAR} GROUP BY carrier, year, month) AS m) AS r
WHERE rn = 1""")

OVERALL_CAUSE_TOTALS_SQL = q.with_silver(
    ",\ntotals AS (SELECT "
    + ", ".join(
        f"sum(coalesce({c}, 0)) AS m_{i}, count(*) FILTER (WHERE dominant_cause = '{label}') AS d_{i}"
        for i, (label, c) in enumerate(
            [("Late Aircraft", "late_aircraft_delay"), ("Carrier", "carrier_delay"), ("NAS", "nas_delay"),
             ("Weather", "weather_delay"), ("Security", "security_delay")]
        )
    )
    + " FROM silver)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{label}' AS cause, {q.r0(f'm_{i}')} AS minutes, "
        f"{q.r2(q.div(f'm_{i}', 'm_0 + m_1 + m_2 + m_3 + m_4') + ' * 100')} AS share_pct, d_{i} AS dominant_rows FROM totals"
        for i, label in enumerate(["Late Aircraft", "Carrier", "NAS", "Weather", "Security"])
    )
)

CARRIER_DELAY_TREND_SLOPE_SQL = q.with_silver("""
SELECT carrier, CAST(count(*) AS INTEGER) AS years,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, year) END AS slope
FROM (SELECT carrier, year, sum(arr_delay) / sum(arr_flights) AS y
      FROM silver WHERE carrier IS NOT NULL AND year IS NOT NULL GROUP BY carrier, year) AS t
GROUP BY carrier""")

AIRPORT_DELAY_PERCENTILE_SQL = q.with_silver(f"""
SELECT year, airport, {q.r0('f')} AS flights, {q.r2('dpf')} AS delay_per_flight,
       percent_rank() OVER (PARTITION BY year ORDER BY dpf) AS pct_rank
FROM (SELECT year, airport, sum(arr_flights) AS f, sum(arr_delay) / sum(arr_flights) AS dpf
      FROM silver WHERE airport IS NOT NULL AND year IS NOT NULL GROUP BY year, airport) AS t""")

CANCELLATION_ANOMALIES_SQL = q.with_silver(f"""
SELECT s.carrier, s.airport, s.year, s.month, s.cancellation_rate, {q.r2('(s.cancellation_rate - m) / sd')} AS z
FROM silver s JOIN (SELECT carrier, airport, avg(cancellation_rate) AS m, stddev_pop(cancellation_rate) AS sd
                    FROM silver WHERE carrier IS NOT NULL AND airport IS NOT NULL
                    GROUP BY carrier, airport HAVING count(*) >= 12) AS st
  ON s.carrier = st.carrier AND s.airport = st.airport
WHERE sd > 0 AND s.cancellation_rate > m + 3 * sd""")
