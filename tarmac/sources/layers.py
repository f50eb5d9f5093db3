"""Stored layers: Parquet writes with the right overwrite semantics, and reads.

* Unpartitioned tables (raw archive, reports) are replaced whole on each write,
  as one atomic change: a write that fails leaves the old table as it was, and a
  rerun never adds rows. See :mod:`tarmac.sources.versions`.
* Silver is partitioned by year and written with dynamic partition overwrite:
  only the years present in the batch are replaced, the others stay as they
  were. A null year lands in Spark's default partition folder.
* Every read declares its schema, so an empty layer reads as an empty table
  instead of failing schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.schemas import BRONZE_SCHEMA, STORED_SILVER_SCHEMA
from tarmac.sources.versions import current_path, write_version


def write_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df``, or leave it as it was on failure; return the rows written."""
    return write_version(df, path)


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> int:
    """Replace the table at ``path`` with ``df`` stored in one folder per value of ``columns``."""
    obs = Observation("partitioned_write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").partitionBy(*columns).parquet(path)
    return int(obs.get["rows"])


def dealt_by_year(df: DataFrame) -> DataFrame:
    """``df`` shuffled for a write into year folders.

    The rebalance hint lets adaptive execution split a large year over several
    tasks and merge small ones, so each year gets a few well-sized files rather
    than one file per input task, and no single task has to take a whole year.
    """
    return df.hint("rebalance", "year")


def write_year_partitions(df: DataFrame, path: str, replace_all: bool = False, dealt: bool = False) -> int:
    """Write Silver rows into year folders; return the rows written.

    With ``replace_all`` false (the default) only the years present in ``df``
    are replaced and every other year folder is left untouched. ``dealt`` tells that
    ``df`` comes from :func:`dealt_by_year` rows and needs no shuffle here.
    """
    obs = Observation("silver_write")
    observed = (df if dealt else dealt_by_year(df)).observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("year")
        .parquet(path)
    )
    return int(obs.get["rows"])


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current rows of a table that ``write_table`` stored; a missing table is an error."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_path(spark, path))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_table_at(spark, path, BRONZE_SCHEMA)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stored Silver with its declared schema, ``year`` last (from the folder names).

    Columns that no stored batch has, such as ``ingested_at`` for rows that
    never were in the archive, read as null. A folder without files is an empty
    table; a path that doesn't exist is an error, so a mistyped path never
    passes for an empty layer.
    """
    return spark.read.schema(STORED_SILVER_SCHEMA).parquet(path)


def read_silver_years(spark: SparkSession, path: str, years) -> DataFrame:
    """Only the chosen years of stored Silver.

    The predicate is on the partition column, so the scan lists and opens the
    chosen year folders only (``PartitionFilters`` in the plan). A null year is
    never chosen.
    """
    years = [int(y) for y in years]
    silver = read_silver(spark, path)
    if not years:
        return silver.where(F.lit(False))
    return silver.where(F.col("year").isin(years))


def layer_summary(rows: DataFrame, layer: str) -> DataFrame:
    """Row count, column count and column names of a stored layer, as read back."""
    return rows.agg(F.count(F.lit(1)).alias("rows_read")).select(
        F.lit(layer).alias("layer"),
        "rows_read",
        F.lit(len(rows.columns)).cast("int").alias("column_count"),
        F.lit(",".join(rows.columns)).alias("column_names"),
    )
