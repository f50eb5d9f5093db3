"""Input tables, intermediate tables and column handling shared by the operators."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.workspace import new_run_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table from a folder of ``<name>.parquet`` tables, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that outlive any executor, nothing above
    is computed twice, and the planner knows the table's true size: it
    broadcasts a small one and shuffles a large one.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_pairs(packs: DataFrame, group: str, share: int = 16) -> DataFrame:
    """Every block of a group (``block``, ``pack``) with every block of the same group (``other_block``, ``other``).

    ``blocks`` is the number of blocks in the group, numbered from 0. The blocks on the
    left are dealt over tasks, ``share`` at a time, and those on the right go to each of
    these tasks. So a task's work grows with a group's size, not with its square.
    """
    shares = F.ceil(F.col("blocks") / share)
    left = packs.select(group, "block", "pack", F.pmod("block", shares).alias("share"))
    right = packs.select(
        group,
        F.col("block").alias("other_block"),
        F.col("pack").alias("other"),
        F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share"),
    )
    return left.join(right, [group, "share"])


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct ``row``, so that no name can clash with an operator's own."""
    return F.struct(*[column(c) for c in df.columns]).alias("row")


def restored(columns: list[str], replaced: dict[str, Column]) -> list[Column]:
    """The select list that unpacks ``row`` and adds or replaces the ``replaced`` columns.

    An input column whose name equals a result's (in any letter case) gives way
    to the result, in place.
    """
    new = {name.lower(): value.alias(name) for name, value in replaced.items()}
    kept = [new.pop(c.lower(), None) if c.lower() in new else F.col("row")[c].alias(c) for c in columns]
    return [c for c in kept if c is not None] + list(new.values())


def fingerprint(*columns: Column | str) -> list[Column]:
    """Two 64-bit hashes which together identify equal values."""
    return [F.xxhash64(*columns).alias("key_a"), F.xxhash64(F.lit(1), *columns).alias("key_b")]


def uniform(value: Column) -> Column:
    """A 64-bit hash as a number from 0 (included) to 1."""
    return F.least(value / F.lit(2.0**64) + 0.5, F.lit(1.0 - 2.0**-53))
