"""How far a carrier's mean delay could be off by chance: intervals by resampling airports.

Rows of one airport go together, so whole airports are drawn, not rows. Draws work
on one sum and one count per airport. They are made in blocks that Spark spreads over
tasks, each with a seed of its own, so reruns agree.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Draws per carrier. The percentiles they give are off by about 0.1 percentage points.
DRAWS = 20_000
_BLOCK = 500
_CELLS = 1 << 20


def resampled_means(sums: np.ndarray, counts: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """The mean over all rows of as many groups as there are, drawn with replacement, ``draws`` times."""
    rng, n = np.random.default_rng(seed), len(sums)
    step = max(1, _CELLS // n)
    sizes = [min(step, draws - i) for i in range(0, draws, step)]
    picks = (rng.multinomial(n, np.full(n, 1 / n), size) for size in sizes)
    return np.concatenate([(times @ sums) / (times @ counts) for times in picks])


@F.arrow_udf(ArrayType(DoubleType()))
def _block_of_means(carriers: pa.Array, blocks: pa.Array, airports: pa.Array) -> pa.Array:
    found = []
    for carrier, block, own in zip(carriers.to_pylist(), blocks.to_pylist(), airports, strict=True):
        sums, counts = (np.asarray(own.values.field(k), np.float64) for k in ("total", "rows"))
        found.append(resampled_means(sums, counts, _BLOCK, zlib.crc32(f"{block}:{carrier}".encode())))
    return pa.array(found, pa.list_(pa.float64()))


def carrier_delay_intervals(silver: DataFrame) -> DataFrame:
    """Each carrier's mean delay per flight over its rows, with the bounds of its 95% interval.

    The bounds are the 2.5th and 97.5th percentiles of the mean over redrawn airports. A
    carrier with one airport has no spread.
    """
    airports = (
        silver.dropna(subset=["carrier", "airport"])
        .groupBy("carrier", "airport")
        .agg(F.sum("avg_delay_per_flight").alias("total"), F.count(F.lit(1)).alias("rows"))
    )
    carriers = airports.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("airports"),
        (F.sum("total") / F.sum("rows")).alias("mean_delay"),
        F.array_sort(F.collect_list(F.struct("airport", "total", "rows"))).alias("own"),
    )
    blocks = carriers.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(DRAWS // _BLOCK)))).repartition("carrier", "block")
    means = blocks.select("carrier", "airports", "mean_delay", F.explode(_block_of_means("carrier", "block", "own")).alias("mean"))
    bounds = F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975)))
    found = means.groupBy("carrier", "airports", "mean_delay").agg(bounds.alias("bounds"))
    return found.select("carrier", "airports", "mean_delay", F.get("bounds", F.lit(0)).alias("low"), F.get("bounds", F.lit(1)).alias("high"))
