"""Stored tables replaced as one atomic change.

A table has two folders. A write fills the one that readers don't use; a one-row
marker, written last, switches readers over. A write that stops before its marker
changes nothing, and the next attempt takes its place. The previous version stays
until the write after next, so a reader is only cut off by two writes in a row.

A marker can carry facts about its version, such as a watermark or a run's counts,
which then take effect together with the data.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder is there, on any storage that Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def markers(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The markers written so far, or None before the first."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else None


def version_log(spark: SparkSession, table: str, facts: str = "") -> DataFrame | None:
    """Every version of ``table`` with the ``facts`` (a column list) stored with it."""
    return markers(spark, posixpath.join(table, "_current"), "version long" + (f", {facts}" if facts else ""))


def current_version(spark: SparkSession, table: str) -> int:
    """The number of the version readers see; 0 before the first."""
    found = version_log(spark, table)
    last = None if found is None else found.orderBy(F.col("version").desc()).first()
    return 0 if last is None else last["version"]


def version_path(table: str, version: int) -> str:
    """The folder of a version; every other version shares it."""
    return posixpath.join(table, f"v{2 - version % 2}")


def current_path(spark: SparkSession, table: str) -> str:
    """The folder that holds the current rows of ``table``."""
    version = current_version(spark, table)
    if not version:
        raise FileNotFoundError(f"no stored table at {table}")
    return version_path(table, version)


def read_version(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current rows of ``table``; none before the first version."""
    version = current_version(spark, table)
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, version))


def fill_version(df: DataFrame, table: str, version: int, partition_by: Sequence[str] = (), **measures: Column) -> dict[str, int]:
    """Write ``df`` as ``version``, unseen by readers; return its ``rows`` and any other aggregates asked for."""
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in measures.items()])
    observed.write.mode("overwrite").partitionBy(*partition_by).parquet(version_path(table, version))
    return seen.get


def switch_to(spark: SparkSession, table: str, version: int, **facts: Column) -> None:
    """Let readers see ``version`` from now on, and store ``facts`` with it."""
    marker = spark.range(0, 1, 1, 1).select(F.lit(version).cast("long").alias("version"), *[c.alias(n) for n, c in facts.items()])
    marker.write.mode("append").parquet(posixpath.join(table, "_current"))


def write_version(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the rows of ``table`` by ``df``, which may read the version it replaces; return the rows written."""
    version = current_version(df.sparkSession, table) + 1
    rows = fill_version(df, table, version, partition_by)["rows"]
    switch_to(df.sparkSession, table, version)
    return rows
