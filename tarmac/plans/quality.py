"""Data-quality queries over raw ``arrival_stats`` rows and export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import quality as qo
from tarmac.plans import sqltext as q
from tarmac.schemas import MEASURE_COLUMNS
from tarmac.sources.csv_export import audit_export_lines
from tarmac.sources.layers import write_partitioned
from tarmac.sources.tables import arrival_csv_lines, arrival_stats
from tarmac.sources.workspace import new_run_dir


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each validation rule, plus repeated rows and grains."""
    return qo.data_quality_report(arrival_stats(spark, tables_dir))


def write_quarantine(tagged: DataFrame, path: str) -> int:
    """Store valid and quarantined rows as two tables in one pass.

    The rows are written once, partitioned by status, so ``<path>/status=valid``
    and ``<path>/status=quarantined`` are the two tables and the input is
    scanned a single time. Returns the rows written.
    """
    return write_partitioned(tagged, path, ["status"])


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw rows into a valid table and a quarantine with reasons; read both back."""
    tagged = qo.quarantine_split(arrival_stats(spark, tables_dir))
    path = f"{new_run_dir(spark, 'quarantine')}/rows"
    write_quarantine(tagged, path)
    # The declared schema names the partition column, so either table may be
    # empty (no folder) and the status still comes back from the folder names.
    return spark.read.schema(tagged.schema).parquet(path).select(*tagged.columns)


def grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier-airport-months reported more than once, exact repeats told from conflicts."""
    return qo.grain_duplicates(arrival_stats(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their count."""
    return qo.exact_duplicate_rows(arrival_stats(spark, tables_dir))


def carrier_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes under several names, with how many differ beyond case and spacing."""
    return qo.carrier_name_conflicts(arrival_stats(spark, tables_dir))


def shared_carrier_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier names used by more than one code."""
    return qo.shared_carrier_names(arrival_stats(spark, tables_dir))


def airport_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes reported under several names."""
    return qo.airport_name_variants(arrival_stats(spark, tables_dir))


def cause_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: rows whose cause minutes do not add up to total delay."""
    return qo.cause_reconciliation(arrival_stats(spark, tables_dir))


def csv_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, blanks, rows, short/long rows and bad numbers."""
    return audit_export_lines(arrival_csv_lines(spark, tables_dir))


# Reference SQL: each statement restates the query above it over the input
# tables; the test suite runs it on DuckDB and compares results.

_SIX = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay", "arr_delay"]

_RULES_SQL = {
    "null_key": "(year IS NULL OR month IS NULL OR carrier IS NULL OR airport IS NULL)",
    "bad_month": "coalesce(NOT (month BETWEEN 1 AND 12), false)",
    "no_flights": "(arr_flights IS NULL OR isnan(arr_flights) OR arr_flights <= 0)",
    "fractional_flights": "coalesce(isfinite(arr_flights) AND arr_flights % 1 <> 0, false)",
    "nan_measure": "(" + " OR ".join(f"coalesce(isnan({c}), false)" for c in MEASURE_COLUMNS) + ")",
    "negative_measure": "(" + " OR ".join(f"coalesce({c} < 0 AND NOT isnan({c}), false)" for c in MEASURE_COLUMNS) + ")",
    "del15_above_flights": "coalesce(NOT isnan(arr_del15) AND NOT isnan(arr_flights) AND arr_del15 > arr_flights, false)",
    "cancelled_above_flights": "coalesce(NOT isnan(arr_cancelled) AND NOT isnan(arr_flights) AND arr_cancelled > arr_flights, false)",
    "cause_minutes_mismatch": "coalesce(" + " AND ".join(f"NOT isnan({c})" for c in _SIX)
    + " AND abs(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay - arr_delay) > 0.5, false)",
}

DATA_QUALITY_REPORT_SQL = (
    "WITH flagged AS (SELECT "
    + ", ".join(f"{expr} AS {name}" for name, expr in _RULES_SQL.items())
    + " FROM arrival_stats)\n"
    + "\nUNION ALL\n".join(f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {name}) AS failing_rows FROM flagged" for name in _RULES_SQL)
    + "\nUNION ALL\nSELECT 'duplicate_row', (SELECT count(*) FROM arrival_stats) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_stats) AS d)"
    + "\nUNION ALL\nSELECT 'duplicate_grain', (SELECT count(*) FROM arrival_stats) - "
    "(SELECT count(*) FROM (SELECT DISTINCT year, month, carrier, airport FROM arrival_stats) AS g)"
)

QUARANTINE_INVALID_ROWS_SQL = (
    f"SELECT {q.STAT_LIST}, CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'quarantined' END AS status, reasons FROM (SELECT *, "
    "list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {expr} THEN '{name}' END" for name, expr in _RULES_SQL.items())
    + "], lambda x: x IS NOT NULL)) AS reasons FROM arrival_stats) AS t"
)

_STATS = q.STAT_LIST

GRAIN_DUPLICATES_SQL = f"""
SELECT year, month, carrier, airport, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM (SELECT {_STATS}, count(*) AS n FROM arrival_stats GROUP BY {_STATS}) AS d
GROUP BY year, month, carrier, airport HAVING sum(n) > 1"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_STATS}, count(*) AS occurrences FROM arrival_stats GROUP BY {_STATS} HAVING count(*) >= 2"""


def _normal_sql(c: str) -> str:
    return f"lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


CARRIER_NAME_CONFLICTS_SQL = f"""
SELECT carrier, list_sort(list(DISTINCT carrier_name)) AS names, count(DISTINCT {_normal_sql('carrier_name')}) AS normal_names
FROM arrival_stats WHERE carrier IS NOT NULL AND carrier_name IS NOT NULL
GROUP BY carrier HAVING count(DISTINCT carrier_name) >= 2"""

SHARED_CARRIER_NAMES_SQL = f"""
SELECT {_normal_sql('carrier_name')} AS normal_name, list_sort(list(DISTINCT carrier)) AS codes
FROM arrival_stats WHERE carrier IS NOT NULL AND carrier_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT carrier) >= 2"""

AIRPORT_NAME_VARIANTS_SQL = """
SELECT airport, count(DISTINCT airport_name) AS exact_names,
       count(DISTINCT lower(regexp_replace(airport_name, '\\s+', '', 'g'))) AS loose_names, count(*) AS rows
FROM arrival_stats WHERE airport IS NOT NULL AND airport_name IS NOT NULL
GROUP BY airport HAVING count(DISTINCT airport_name) >= 2"""

_CAUSE_SUM = " + ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END" for c in _SIX[:-1]
)

CAUSE_RECONCILIATION_SQL = f"""
SELECT carrier, count(*) AS checked_rows, count(*) FILTER (WHERE abs(d) > 0.5) AS mismatched_rows,
       {q.r0('coalesce(sum(abs(d)) FILTER (WHERE abs(d) > 0.5), 0)')} AS abs_diff_minutes
FROM (SELECT carrier, ({_CAUSE_SUM}) - arr_delay AS d FROM arrival_stats
      WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)) AS t
GROUP BY carrier"""
