"""Column lists and declared schemas of every layer.

Schemas are declared, never inferred: an empty layer still has a schema,
and a read never needs a sampling pass.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Identifying columns of a monthly row, in stored order.
KEY_COLUMNS = ["year", "month", "carrier", "carrier_name", "airport", "airport_name"]

# The 15 measures, in stored order. All are doubles, counts included.
MEASURE_COLUMNS = [
    "arr_flights",
    "arr_del15",
    "carrier_ct",
    "weather_ct",
    "nas_ct",
    "security_ct",
    "late_aircraft_ct",
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
]

STAT_COLUMNS = KEY_COLUMNS + MEASURE_COLUMNS

# The grain a monthly row is meant to be unique on.
GRAIN_COLUMNS = ["year", "month", "carrier", "airport"]

INT_COLUMNS = ["year", "month"]
TEXT_COLUMNS = ["carrier", "carrier_name", "airport", "airport_name"]

# Delay causes in tie-break priority order: when several causes share the
# largest number of minutes, the first one listed here is the dominant one.
CAUSE_PRIORITY = [
    ("Late Aircraft", "late_aircraft_delay"),
    ("Carrier", "carrier_delay"),
    ("NAS", "nas_delay"),
    ("Weather", "weather_delay"),
    ("Security", "security_delay"),
]

# Cause share columns kept in Silver (security is reported as a remainder).
SHARE_COLUMNS = {
    "pct_carrier_delay": "carrier_delay",
    "pct_weather_delay": "weather_delay",
    "pct_nas_delay": "nas_delay",
    "pct_late_aircraft_delay": "late_aircraft_delay",
}

# Severity bands on the rounded mean delay per flight: (label, lower bound).
DELAY_BANDS = [("Severe", 30.0), ("High", 20.0), ("Medium", 10.0)]
DEFAULT_BAND = "Low"

DERIVED_COLUMNS = [
    "on_time_pct",
    "cancellation_rate",
    "avg_delay_per_flight",
    "delay_category",
    "dominant_cause",
    *SHARE_COLUMNS,
]


def _field(name: str) -> StructField:
    if name in INT_COLUMNS:
        return StructField(name, IntegerType(), True)
    if name in TEXT_COLUMNS:
        return StructField(name, StringType(), True)
    return StructField(name, DoubleType(), True)


RAW_SCHEMA = StructType([_field(c) for c in STAT_COLUMNS])

BRONZE_SCHEMA = StructType(
    RAW_SCHEMA.fields + [StructField("ingested_at", TimestampType(), True)]
)

_DERIVED_FIELDS = [
    StructField("on_time_pct", DoubleType(), True),
    StructField("cancellation_rate", DoubleType(), True),
    StructField("avg_delay_per_flight", DoubleType(), True),
    StructField("delay_category", StringType(), True),
    StructField("dominant_cause", StringType(), True),
] + [StructField(c, DoubleType(), True) for c in SHARE_COLUMNS]

# Silver as computed, before storage moves the partition column to the end.
SILVER_SCHEMA = StructType(
    RAW_SCHEMA.fields + _DERIVED_FIELDS + [StructField("pipeline_ts", TimestampType(), True)]
)

# Silver as stored from Bronze and read back: year comes last.
STORED_SILVER_SCHEMA = StructType(
    [f for f in BRONZE_SCHEMA.fields if f.name != "year"]
    + _DERIVED_FIELDS
    + [StructField("pipeline_ts", TimestampType(), True), StructField("year", IntegerType(), True)]
)

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType(), True),
        StructField("delivered_at", TimestampType(), True),
        StructField("file_name", StringType(), True),
    ]
    + RAW_SCHEMA.fields
)

CSV_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("line", StringType(), True),
    ]
)

# Standard table names inside a tables folder.
ARRIVAL_STATS = "arrival_stats"
ARRIVAL_FEED = "arrival_feed"
ARRIVAL_CSV_LINES = "arrival_csv_lines"

TABLE_SCHEMAS = {
    ARRIVAL_STATS: RAW_SCHEMA,
    ARRIVAL_FEED: FEED_SCHEMA,
    ARRIVAL_CSV_LINES: CSV_LINES_SCHEMA,
}
