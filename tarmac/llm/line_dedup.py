"""Removal of lines that many documents share, such as menus and notices.

Every line is normalised (outer ASCII white space stripped, A to Z lower-cased)
and hashed. Hashes are counted once per document; those found in too many
documents lose all their lines, and the other lines are put together again in
their old order. Lines travel as hashes and positions, never as text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import column, fingerprint, restored, stored, whole_row

_SPACE = " \t\n\x0b\x0c\r"


def _line_keys(text: Column) -> Column:
    """The hash of each line's normal form, null where it is empty."""
    def key(line: Column) -> Column:
        normal = F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
        return F.nullif(F.xxhash64(normal), F.xxhash64(F.lit("")))

    return F.transform(F.split(text, "\n"), key)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, text: str = "text") -> DataFrame:
    """``docs`` without the lines whose normal form occurs in ``min_documents`` rows or more.

    Adds ``n_lines`` (lines before) and ``n_dropped``. Blank lines are never
    dropped. A null text counts as one empty line and stays null. Repeated rows
    count as documents of their own. Input columns called ``n_lines`` or
    ``n_dropped`` are replaced. A document without shared lines keeps its text
    byte for byte.

    The count of each line is combined before the shuffle, so a line in every
    document costs one row per task. Equal texts share one list of positions.
    """
    keys = stored(
        docs.where(column(text).isNotNull()).select(_line_keys(column(text)).alias("keys"), *fingerprint(column(text))),
        "line-keys",
    )
    common = stored(
        keys.select(F.explode(F.array_distinct("keys")).alias("line"))
        .where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("line"),
        "common-lines",
    )
    dropped = (
        keys.select("key_a", "key_b", F.posexplode("keys").alias("at", "line"))
        .join(common, "line")
        .groupBy("key_a", "key_b")
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )
    # The lines kept are the stretches between neighbouring dropped positions.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("dropped") + 1),
        lambda i: F.slice(
            "lines", F.element_at("edges", i) + 2, F.element_at("edges", i + 1) - F.element_at("edges", i) - 1
        ),
    )
    rest = F.when(F.col("dropped").isNull(), F.col("row")[text]).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return (
        docs.select(whole_row(docs), *fingerprint(column(text)))
        .join(dropped, ["key_a", "key_b"], "left")
        .withColumn("lines", F.split(F.col("row")[text], "\n"))
        .withColumn("edges", edges)
        .select(
            *restored(
                docs.columns,
                {
                    text: rest,
                    "n_lines": F.when(F.col("lines").isNull(), 1).otherwise(F.size("lines")).cast("long"),
                    "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
                },
            )
        )
    )
