"""Shards of equal row counts that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are put into a
seeded random order and ranked; a row's fractional rank is its rank over the
size of its source. Sorting all rows by fractional rank interleaves the sources
in proportion, so cutting that order into equal runs gives every shard each
source's share, to within one row per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.store import column, restored, uniform, whole_row


def stratified_shards(
    rows: DataFrame, shards: int, stratum: str = "source", identity: tuple[str, ...] = ("doc_id",), seed: int = 17
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by one row at most. The order depends on ``seed`` and on
    the ``identity`` columns only, so a rerun gives every row the same place.

    A null stratum counts as a stratum of its own. Rows with equal identity and
    stratum take neighbouring ranks in any order. An empty table gives an empty
    table. Input columns called ``shard`` or ``slot`` are replaced.

    No task holds a whole source or a whole shard: ranks are counted within
    ranges of the random order, and offsets come from counts per range.
    """
    pieces = max(64, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    name = column(stratum)
    named = [name.isNotNull().alias("known"), F.coalesce(name.cast("string"), F.lit("")).alias("name")]
    order = F.xxhash64(F.lit(seed), *[column(c) for c in identity])
    keyed = rows.select(whole_row(rows), *named, order.alias("order")).withColumn(
        "piece", F.floor(uniform(F.col("order")) * pieces).cast("int")
    )

    counted = rows.select(*named, order.alias("order")).groupBy(
        "known", "name", F.floor(uniform(F.col("order")) * pieces).cast("int").alias("piece")
    ).agg(F.count(F.lit(1)).alias("n"))
    of_stratum = Window.partitionBy("known", "name")
    before = of_stratum.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select(
        "known",
        "name",
        "piece",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.sum("n").over(of_stratum).alias("total"),
    )
    local = Window.partitionBy("known", "name", "piece").orderBy("order")
    ranked = (
        keyed.withColumn("rank", F.row_number().over(local))
        .join(offsets, ["known", "name", "piece"])
        .withColumn("rank", F.col("rank") + F.col("offset"))
        .withColumn("run", F.expr(f"((2 * rank - 1) * {pieces}L) div (2 * total)"))
        .withColumn("fraction", (2 * F.col("rank") - 1) / (2 * F.col("total")))
    )

    # Of a stratum with t rows, (2tc + p - 1) div 2p rows lie in the first c of p runs.
    starts = (
        counted.groupBy("known", "name")
        .agg(F.sum("n").alias("total"))
        .select("total", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("run"))
        .groupBy(F.col("run").cast("long").alias("run"))
        .agg(
            F.sum(F.expr(f"(2 * total * run + {pieces - 1}L) div {2 * pieces}L")).alias("start"),
            F.sum("total").alias("all_rows"),
        )
    )
    place = Window.partitionBy("run").orderBy("fraction", "known", "name", "order")
    placed = (
        ranked.withColumn("place", F.row_number().over(place) - 1)
        .join(F.broadcast(starts), "run")  # one row per run
        .withColumn("place", F.col("place") + F.col("start"))
        .withColumn("shard", F.expr(f"(place * {shards}L) div all_rows"))
    )
    first = F.expr(f"(shard * all_rows + {shards - 1}L) div {shards}L")
    return placed.select(
        *restored(rows.columns, {"shard": F.col("shard").cast("int"), "slot": F.col("place") - first})
    )
