"""Input tables, read with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import ARRIVAL_CSV_LINES, ARRIVAL_FEED, ARRIVAL_STATS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table from a folder of ``<name>.parquet`` tables.

    The schema is declared, so no footer sampling is needed and the column
    types are the same whatever the files hold.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows: one per carrier, airport and month (dirty, as delivered)."""
    return read_table(spark, tables_dir, ARRIVAL_STATS)


def arrival_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records of the monthly statistics, restatements included."""
    return read_table(spark, tables_dir, ARRIVAL_FEED)


def arrival_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export files, one row per text line."""
    return read_table(spark, tables_dir, ARRIVAL_CSV_LINES)
