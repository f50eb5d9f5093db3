"""Near-duplicate vectors by random projection passes.

Each pass deals the vectors into buckets by the sides of random hyperplanes they
lie on, and compares all vectors of a bucket. Similar vectors tend to share
a bucket; other hyperplanes in the next pass bring together pairs that this one
kept apart. Linked pairs of all passes are united.

Hyperplanes hardly divide a dense group, so some buckets can be far larger than
others. Those are compared in full too, in blocks dealt over many tasks. The
share of pairs that meet thus doesn't depend on how the vectors are spread, but
the work grows with the square of a dense group's size.

Inside each component all vectors are compared in blocks, so ``n_links`` is exact
for it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tarmac.llm.components import connected_components
from tarmac.llm.store import block_pairs, column, stored

#: Vectors of a component that are compared with as many others at a time.
BLOCK = 512

_LINKS = ArrayType(StructType().add("a", LongType()).add("b", LongType()))


def passes_needed(rows: int, similarity: float, window: int, missed: float) -> int:
    """Passes after which two vectors of the given ``similarity`` have shared a bucket, but for a share ``missed``."""
    same_side = 1 - math.acos(similarity) / math.pi
    met = same_side ** (math.log2(max(2, 2 * rows / window)))
    return max(4, math.ceil(math.log(missed) / math.log(1 - met)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _buckets(width: int, passes: int, planes: int, seed: int):
    """The bucket of each vector in every pass, by the sides of ``planes`` hyperplanes."""

    @F.arrow_udf(ArrayType(LongType()))
    def buckets(vectors: pa.Array) -> pa.Array:
        normals = np.random.default_rng(seed).standard_normal((width, passes * planes))
        sides = (_matrix(vectors, width) @ normals > 0).reshape(len(vectors), passes, planes)
        values = sides @ (1 << np.arange(planes)) + (np.arange(passes) << planes)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * passes, pa.int32()), pa.array(values.ravel(), pa.int64()))

    return buckets


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``n`` rows over the links ``a``, ``b``."""
    roots = np.arange(n)
    while True:
        low, new = np.minimum(roots[a], roots[b]), roots.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _links(width: int, similarity: float):
    """Links that connect all similar vectors of which one is in the left and one in the right block."""

    @F.arrow_udf(_LINKS)
    def links(left: pa.Array, right: pa.Array) -> pa.Array:
        found, ends = [np.empty((2, 0), np.int64)], [0]
        for x, y in zip(left, right, strict=True):
            x, y = x.values, y.values
            a, b = np.nonzero(_matrix(x.field("vector"), width) @ _matrix(y.field("vector"), width).T >= similarity)
            ids = np.concatenate([np.asarray(x.field("id")), np.asarray(y.field("id"))])
            roots = _roots(len(ids), a, len(x) + b)
            linked = np.flatnonzero(ids[roots] != ids)
            found.append(np.stack([ids[linked], ids[roots[linked]]]))
            ends.append(ends[-1] + len(linked))
        a, b = np.concatenate(found, axis=1)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]))

    return links


def _links_in_buckets(hashed: DataFrame, width: int, similarity: float, largest: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar vectors which share a bucket.

    A bucket of more than ``largest`` vectors is compared in blocks. If that takes
    more work than comparing all vectors of such buckets with each other once,
    the latter is done.
    """
    links = _links(width, similarity)
    dealt = hashed.select("id", "vector", F.explode("buckets").alias("bucket"))
    sizes = stored(dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "vector-buckets")
    pack = F.collect_list(F.struct("id", "vector")).alias("pack")
    small = dealt.join(sizes.where(F.col("members") <= largest), "bucket").groupBy("bucket").agg(pack)
    found = small.select(F.explode(links("pack", "pack")).alias("r")).select("r.*")
    large = sizes.where(F.col("members") > largest)
    work = large.agg(F.sum(F.col("members").cast("double") ** 2)).first()[0]
    if not work:
        return found
    crowded = dealt.join(large, "bucket")
    dense = stored(crowded.select("id").distinct(), "dense-vectors")
    n = dense.count()
    if n**2 < work:
        crowded = hashed.join(dense, "id").select("id", "vector", F.lit(-1).cast("long").alias("bucket"), F.lit(n).cast("long").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK)
    packs = stored(
        crowded.groupBy("bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block")).agg(pack),
        "dense-blocks",
    )
    pairs = block_pairs(packs, "bucket").where("block <= other_block")
    return found.union(pairs.select(F.explode(links("pack", "other")).alias("r")).select("r.*"))


def _linked(width: int, similarity: float):
    """For each vector of the left block how many vectors the linked ones of the right block stand for."""

    @F.arrow_udf(ArrayType(LongType()))
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = a.values, b.values
            near = _matrix(a.field("vector"), width) @ _matrix(b.field("vector"), width).T >= similarity
            out.append(near.astype(np.int64) @ np.asarray(b.field("copies")))
        return pa.array(out, pa.list_(pa.int64()))

    return linked


def similar_vectors(
    table: DataFrame,
    similarity: float = 0.9,
    window: int = 256,
    missed: float = 0.001,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    seed: int = 11,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``table``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``similarity``. The number of passes follows from the number of vectors so
    that a pair just at the limit is missed with a chance of about ``missed``;
    closer pairs and those with common neighbours are missed far less often.
    A bucket holds one to two times ``window`` vectors on average.

    Vectors that are null, empty or zero, or hold a null or a value that is not
    finite, link with nothing, as do rows with a null id, and both are kept.
    Vectors link only with others of the same length. Equal vectors, however
    many, are compared as one. Other columns are ignored; an empty table gives
    an empty table.
    """
    vector = column(embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0) & column(vec_id).isNotNull(), F.lit(False))
    rows = table.select(
        column(vec_id).cast("long").alias("id"), F.when(usable, column(embedding)).alias("vector")
    ).withColumns({"key_a": F.xxhash64("vector"), "key_b": F.xxhash64(F.lit(1), "vector")})
    distinct = stored(
        rows.where("vector is not null")
        .groupBy("key_a", "key_b")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    found = None
    for width, n in sorted((r.width, r.n) for r in distinct.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).collect()):
        own = _components_of(distinct.where(F.size("vector") == width), width, n, similarity, window, missed, seed)
        found = own if found is None else found.union(own)
    if found is None:
        found = distinct.select("key_a", "key_b", F.col("id").alias("component"), F.col("copies").alias("links"))
    return (
        rows.select("id", "key_a", "key_b", F.col("vector").isNotNull().alias("usable"))
        .join(found.withColumn("usable", F.lit(True)), ["key_a", "key_b", "usable"], "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _components_of(
    distinct: DataFrame, width: int, n: int, similarity: float, window: int, missed: float, seed: int
) -> DataFrame:
    """``component`` and ``links`` (the vector and its copies included) of distinct vectors of one length."""
    passes = passes_needed(n, similarity, window, missed)
    planes = max(0, math.floor(math.log2(n / window)))
    if not planes:
        passes = 1  # all vectors share one bucket
    hashed = stored(distinct.select("id", "vector", _buckets(width, passes, planes, seed)("vector").alias("buckets")), "vector-hashes")
    links = stored(_links_in_buckets(hashed, width, similarity, 4 * window).distinct(), "vector-links")
    labels = connected_components(links)
    labels = stored(labels.union(labels.select("component", "component").distinct()), "vector-components")
    sizes = labels.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = distinct.join(labels.withColumnRenamed("node", "id"), "id")
    packs = stored(
        members.join(sizes, "component")
        .groupBy("component", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("id", "copies", "vector")).alias("pack")),
        "vector-blocks",
    )
    counts = (
        block_pairs(packs, "component")
        .select(F.explode(F.arrays_zip(F.col("pack.id").alias("id"), _linked(width, similarity)("pack", "other").alias("links"))).alias("r"))
        .groupBy(F.col("r.id").alias("id"))
        .agg(F.sum("r.links").alias("links"))
    )
    return (
        distinct.join(labels.withColumnRenamed("node", "id"), "id", "left")
        .join(counts, "id", "left")
        .select("key_a", "key_b", F.coalesce("component", "id").alias("component"), F.coalesce("links", "copies").alias("links"))
    )
