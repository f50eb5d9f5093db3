"""SQL fragments shared by the reference SQL statements kept beside each plan.

The statements restate, in plain SQL over the input tables, what a plan
returns; the test suite runs them on an independent engine (DuckDB) and
compares results. Two engine differences are bridged here: rounding goes
through the shortest decimal text of a double (half away from zero, as Spark
does), and means of two-decimal values are taken exactly in hundredths.
"""

from __future__ import annotations

from tarmac.schemas import KEY_COLUMNS, MEASURE_COLUMNS


def r2(x: str) -> str:
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def r0(x: str) -> str:
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE)"


def div(a: str, b: str) -> str:
    return f"(({a}) / NULLIF(({b}), 0))"


def _half_away(num: str, den: str) -> str:
    return (
        f"(CASE WHEN ({num}) < 0 THEN -((2 * -({num}) + ({den})) // (2 * ({den}))) "
        f"ELSE (2 * ({num}) + ({den})) // (2 * ({den})) END)"
    )


def exact_mean(x: str) -> str:
    s = f"sum(CAST(round(({x}) * 100) AS BIGINT))"
    n = f"count({x})"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE {_half_away(s, n)} / 100.0 END)"


def exact_remainder(cols: list[str]) -> str:
    s = " + ".join(f"sum(CAST(round(({c}) * 100) AS BIGINT))" for c in cols)
    n = f"count({cols[0]})"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE {_half_away(f'10000 * {n} - ({s})', n)} / 100.0 END)"


def _filled(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"


def _share(c: str) -> str:
    return f"CASE WHEN arr_delay > 0 THEN {r2(div(c, 'arr_delay') + ' * 100')} ELSE 0.0 END"


def silver_sql(source: str = "arrival_stats", carry: tuple[str, ...] = ()) -> str:
    """Silver rows (without the processing time) from a raw-row relation.

    ``carry`` names extra source columns passed through unchanged.
    """
    keys = ", ".join(list(carry) + KEY_COLUMNS)
    filled = ",\n    ".join(_filled(c) for c in MEASURE_COLUMNS)
    top = "greatest(late_aircraft_delay, carrier_delay, nas_delay, weather_delay, security_delay)"
    mean_delay = r2(div("arr_delay", "arr_flights"))
    return f"""(SELECT *,
    {r2(div('arr_flights - arr_del15', 'arr_flights') + ' * 100')} AS on_time_pct,
    {r2(div('arr_cancelled', 'arr_flights') + ' * 100')} AS cancellation_rate,
    {mean_delay} AS avg_delay_per_flight,
    CASE WHEN {mean_delay} >= 30 THEN 'Severe' WHEN {mean_delay} >= 20 THEN 'High'
         WHEN {mean_delay} >= 10 THEN 'Medium' ELSE 'Low' END AS delay_category,
    CASE WHEN late_aircraft_delay = {top} THEN 'Late Aircraft'
         WHEN carrier_delay = {top} THEN 'Carrier'
         WHEN nas_delay = {top} THEN 'NAS'
         WHEN weather_delay = {top} THEN 'Weather' ELSE 'Security' END AS dominant_cause,
    {_share('carrier_delay')} AS pct_carrier_delay,
    {_share('weather_delay')} AS pct_weather_delay,
    {_share('nas_delay')} AS pct_nas_delay,
    {_share('late_aircraft_delay')} AS pct_late_aircraft_delay
  FROM (SELECT {keys},
    {filled}
    FROM {source}) AS filled
  WHERE arr_flights > 0)"""


def kpi_select() -> str:
    return f"""{r0('sum(arr_flights)')} AS total_flights,
    {r0('sum(arr_delay)')} AS total_delay_mins,
    {r0('sum(arr_cancelled)')} AS total_cancellations,
    {exact_mean('avg_delay_per_flight')} AS avg_delay_per_flight,
    {exact_mean('on_time_pct')} AS avg_on_time_pct,
    {exact_mean('cancellation_rate')} AS avg_cancellation_rate"""


def cause_mix_select() -> str:
    shares = ["pct_carrier_delay", "pct_weather_delay", "pct_nas_delay", "pct_late_aircraft_delay"]
    return f"""{r0('sum(arr_delay)')} AS total_delay_mins,
    {exact_mean('pct_carrier_delay')} AS avg_pct_carrier,
    {exact_mean('pct_weather_delay')} AS avg_pct_weather,
    {exact_mean('pct_nas_delay')} AS avg_pct_nas,
    {exact_mean('pct_late_aircraft_delay')} AS avg_pct_late_aircraft,
    {exact_remainder(shares)} AS avg_pct_security"""


def with_silver(body: str, source: str = "arrival_stats", carry: tuple[str, ...] = ()) -> str:
    """A statement over ``silver`` rows derived from ``source``."""
    return f"WITH silver AS {silver_sql(source, carry)}\n{body}"


STAT_LIST = ", ".join(KEY_COLUMNS + MEASURE_COLUMNS)
GRAIN_NOT_NULL = "year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL"

# Distinct delivery records (copies of a record are identical).
FEED_RECORDS = "(SELECT DISTINCT ON (feed_id) * FROM arrival_feed)"

LATEST_VERSIONS = f"""(SELECT feed_id, delivered_at, {STAT_LIST}, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, carrier, airport
                                ORDER BY delivered_at DESC, feed_id DESC) AS rn,
         count(*) OVER (PARTITION BY year, month, carrier, airport) AS versions
  FROM {FEED_RECORDS} AS r WHERE {GRAIN_NOT_NULL}) AS v WHERE rn = 1)"""
