"""A training mixture with a set share of words for each source.

Words are summed per source, targets follow from the weights, and a source's
repetition rate is its target over its size. Each document is emitted
floor(rate) times plus one more time with the probability of the fraction left,
drawn from a hash of the document. Of several hash seeds the one whose draws
come nearest to the source's target is used, so small sources meet theirs too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.store import column, restored, stored, uniform, whole_row

#: Hash seeds tried for each source.
SEEDS = 48


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target words for each row (``source``, ``source_size``) of ``sizes``.

    Sources in code point order, null last, take ``weights`` in turn. Targets
    share the sum of all sizes by weight, but none exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight. So every target
    is ``least(weight * level, most * size)`` for one common level: sources
    sorted by the level at which they reach their limit show where it lies.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    )
    limited = sizes.select("source", "source_size", weight.alias("weight")).withColumns(
        {"limit": most * F.col("source_size"), "reach": most * F.col("source_size") / F.col("weight")}
    )
    rising = Window.orderBy("reach", F.col("source").asc_nulls_last())
    earlier, later = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum(
        "weight"
    ).over(later)
    reached = F.struct(F.row_number().over(rising).alias("nth"), level.alias("level"), "reach")
    levels = limited.withColumn("reached", reached).withColumn(
        "level",
        F.min(F.when(F.col("reached.level") <= F.col("reached.reach"), F.col("reached"))).over(everything)["level"],
    )
    target = F.least(F.col("weight") * F.coalesce("level", F.lit(float("inf"))), F.col("limit"))
    return levels.select("source", "source_size", target.alias("target"))


def mixture(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
    text: str = "text",
    source: str = "source",
    identity: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (words of its source) and ``copies`` for each row.

    A document is never taken more than ``most`` (rounded up) times. A null
    source is a source of its own; a null or empty text has no words and leaves
    its source's size unchanged. Rows that repeat an id and text draw alike.
    Sources without words get no copies. An empty table gives an empty table.
    Input columns with the names of the results are replaced.
    """
    draw = F.xxhash64(column(identity), column(text)).alias("draw")
    sizes = stored(
        docs.select(column(source).cast("string").alias("source"), draw, count_words(column(text)).alias("size")),
        "mixing-sizes",
    )
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing-totals")
    rates = stored(
        source_targets(totals, weights, most).withColumn(
            "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        ),
        "mixing-rates",
    )
    named = rates.select(F.col("source").alias("named"), "rate", "source_size", "target")
    tried = sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).groupBy("source", "target").agg(
        *[F.sum(F.col("size") * _copies(F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS)]
    )
    misses = F.array(
        *[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)]
    )
    chosen = tried.select(F.col("source").alias("chosen"), F.array_min(misses)["seed"].alias("seed"))
    plan = stored(named.join(chosen, F.col("named").eqNullSafe(F.col("chosen"))).drop("chosen"), "mixing-plan")
    return (
        docs.select(whole_row(docs), column(source).cast("string").alias("source"), draw)
        .join(plan, F.col("source").eqNullSafe(F.col("named")))
        .select(
            *restored(
                docs.columns,
                {"source_size": F.col("source_size"), "target": F.col("target"), "copies": _copies(F.col("seed"))},
            )
        )
    )


def _copies(seed: Column) -> Column:
    whole = F.floor("rate")
    extra = uniform(F.xxhash64("draw", seed.cast("int"))) < F.col("rate") - whole
    return (whole + extra.cast("int")).cast("int")


def repeated(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its ``copies`` say; rows with none are left out."""
    names = [c for c in mixed.columns if c != copies]
    rows = mixed.where(column(copies) > 0)
    return rows.select(*[column(c) for c in names], F.explode(F.sequence(F.lit(1), column(copies))).alias("copy")).select(
        *[column(c) for c in names]
    )
