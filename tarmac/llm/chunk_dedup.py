"""Passages that documents share, found by content-defined chunking.

A gear hash rolls over the bytes of a text and cuts it where the hash of the
last bytes has a certain pattern. Cuts depend on nearby bytes only, so a passage
is cut alike wherever it stands, and an insertion moves no cut but those next
to it. Chunks are compared by digest; runs of neighbouring chunks that also
occur elsewhere are repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tarmac.llm.spans import without_spans
from tarmac.llm.store import column, fingerprint, restored, stored, whole_row
from tarmac.llm.text_bytes import blocks, lists, run_hashes, utf8

#: A cut comes where four bits of the hash are 0 and no such place lies in the 12 bytes before: 35 bytes apart on average.
CUT_BITS, LEAST = 4, 12

_GEAR = np.random.default_rng(20240611).integers(0, 1 << 32, 256, dtype=np.int64).astype(np.uint32)
_CHUNKS = StructType().add("digests", ArrayType(LongType())).add("starts", ArrayType(IntegerType()))


def chunk_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the chunks of the texts in ``data`` begin."""
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # the hash of the last 32 bytes, doubling what it covers
        gear[step:] += gear[:-step].copy() << np.uint32(step)
    match = np.flatnonzero(gear >> np.uint32(32 - CUT_BITS) == 0)
    match = match[np.diff(match, prepend=-LEAST - 1) > LEAST] + 1
    # Matches in text that repeats every few bytes always have another just before them, so its two ends are cuts.
    periodic = np.zeros(len(data) + 1, bool)
    for period in range(1, LEAST + 1):
        same = data[period:] == data[:-period]
        for step in (1, 2, 4, 8, 16):  # true where the last 32 bytes are
            same[step:] &= same[:-step].copy()
            same[:step] = False
        periodic[period:-1] |= same
    turns = np.flatnonzero(periodic[1:] != periodic[:-1]) + 1
    cuts = np.concatenate([match, turns])
    return np.unique(np.concatenate([cuts[cuts < len(data)], ends[:-1][np.diff(ends) > 0]]))


@F.arrow_udf(_CHUNKS)
def _chunks(texts: pa.Array) -> pa.Array:
    data, ends = utf8(texts)
    digests, starts, n = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for a, b in blocks(ends):
        own, edges = data[ends[a] : ends[b]], ends[a : b + 1] - ends[a]
        first = chunk_starts(own, edges)
        cuts = np.searchsorted(first, edges)
        digests.append(run_hashes(own, first))
        starts.append(first - np.repeat(edges[:-1], np.diff(cuts)))
        n.append(np.diff(cuts))
    cuts = np.cumsum(np.concatenate(n))
    return pa.StructArray.from_arrays(
        [lists(np.concatenate(digests).view(np.int64), cuts, pa.int64()), lists(np.concatenate(starts), cuts, pa.int32())],
        ["digests", "starts"],
    )


def repeated_passages(docs: DataFrame, min_bytes: int = 128, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of repeated chunks of at least ``min_bytes`` bytes, one row per run.

    Returns ``doc_id``, ``key_a`` and ``key_b`` (a fingerprint of the text),
    ``first`` and ``last`` (byte places, both included) and ``copies``: the parts
    of the run, as ``first`` and ``last``, that can be removed. Each is at least
    ``min_bytes`` long and has only chunks that occur earlier, by document id and
    place. The first of its kind is in no such part, so one copy of every chunk
    stays, and a short phrase seen before leaves no hole in a new passage.

    A passage loses up to a chunk at either end. Nulls and empty texts have no
    passages; rows with equal id and text count once; a null id comes first.
    Occurrences within one document count. Digests are counted before the
    shuffle, so a passage in every document costs one row per task.
    """
    chunked = docs.select(column(doc_id).cast("long").alias("doc_id"), *fingerprint(column(text)), _chunks(column(text)).alias("c"), F.octet_length(column(text)).alias("size"))
    rows = chunked.select(
        "doc_id", "key_a", "key_b", "size", F.posexplode("c.digests").alias("nth", "digest"), F.col("c.starts").alias("starts")
    ).select(
        "doc_id",
        "key_a",
        "key_b",
        "nth",
        "digest",
        F.get("starts", F.col("nth")).alias("first"),
        (F.coalesce(F.get("starts", F.col("nth") + 1), "size") - 1).alias("last"),
    )
    place = F.struct("doc_id", "key_a", "key_b", "first")
    repeated = stored(
        rows.groupBy("digest").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high").select("digest", "low"),
        "repeated-chunks",
    )
    found = rows.join(repeated, "digest").withColumn("original", F.col("low") == place)
    of_text = Window.partitionBy("doc_id", "key_a", "key_b").orderBy("nth")
    runs = found.dropDuplicates(["doc_id", "key_a", "key_b", "nth"]).select(
        "*",
        (F.col("nth") - F.row_number().over(of_text)).alias("run"),
        F.count_if("original").over(of_text.rowsBetween(Window.unboundedPreceding, 0)).alias("part"),
    )
    # A part is a chunk that is the first of its kind and the copies up to the next such chunk.
    parts = runs.groupBy("doc_id", "key_a", "key_b", "run", "part").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min(F.when(~F.col("original"), F.col("first"))).alias("copy_first"),
    )
    copy = F.struct(F.col("copy_first").alias("first"), "last")
    return (
        parts.groupBy("doc_id", "key_a", "key_b", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.collect_list(F.when(F.col("last") - F.col("copy_first") + 1 >= min_bytes, copy)).alias("copies"),
        )
        .where(F.col("last") - F.col("first") + 1 >= min_bytes)
        .drop("run")
    )


def drop_repeated_passages(docs: DataFrame, min_bytes: int = 128, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every repeated passage removed except where it comes first (see ``repeated_passages``)."""
    spans = (
        repeated_passages(docs, min_bytes, doc_id, text)
        .groupBy(F.col("doc_id").alias("own_id"), "key_a", "key_b")
        .agg(F.flatten(F.collect_list("copies")).alias("spans"))
    )
    keyed = docs.select(whole_row(docs), column(doc_id).cast("long").alias("id"), *fingerprint(column(text)))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (keyed["key_a"] == spans["key_a"]) & (keyed["key_b"] == spans["key_b"])
    old = F.col("row")[text]
    rest = F.when(F.col("spans").isNull(), old).otherwise(F.decode(without_spans(old, F.col("spans")), "UTF-8"))
    return keyed.join(spans, same, "left").select(*restored(docs.columns, {text: rest}))
