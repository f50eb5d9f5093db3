"""Compression of vectors to a few bytes by product quantisation, exact to the last bit.

Components are scaled to integers and each vector is cut into equal parts. Every
part has a codebook of its own, refined by rounds of nearest-entry assignment
and averaging; a vector's code lists the nearest entry of each part.

Distances are exact, so codes don't depend on partitions, machines or the BLAS
library. They come from float64 matrix products: integers are split into limbs
short enough for every sum of products to stay below 2**53, and the products are
put together again in 64-bit integers.

A round is one pass over the vectors. Each task adds up its own sums, and one row
per codebook component reaches the caller, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import column, stored


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as float64 digits of ``bits`` bits, lowest first; the last digit carries the sign."""
    digits = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        digits.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*digits, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot product of each row of ``a`` with each row of ``b``, all of 64-bit integers."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    others = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(others):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row, the first of equals, and its squared distance."""
    distance = (entries**2).sum(axis=1) - 2 * exact_products(rows, entries)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(rows)), best] + (rows**2).sum(axis=1)


def _whole(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, as (vector, part, component)."""
    flat = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    width = len(flat) // max(len(vectors), 1)
    if width % parts or (np.diff(np.asarray(vectors.offsets)) != width).any():
        raise ValueError(f"vectors must have one length, divisible by {parts}")
    if len(flat) and 4 * width * float(np.abs(flat).max()) ** 2 >= 2.0**63:
        raise ValueError("components are too large for distances in 64-bit integers")
    return flat.astype(np.int64).reshape(len(vectors), parts, width // parts)


def usable(vector: Column) -> Column:
    """True for a vector that is not null and has finite components only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


class Codebooks:
    """Codebooks fitted to a table of vectors, and the codes they give.

    ``entries`` has one array per part: up to ``size`` rows of integer components.
    """

    def __init__(self, entries: np.ndarray, scale: int) -> None:
        self.entries, self.scale = entries, scale

    @classmethod
    def fit(cls, vectors: DataFrame, id: str, vector: str, parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
        """Start from the ``size`` usable vectors with the smallest ids and refine over all vectors.

        Each round assigns every part to its nearest entry and replaces an entry by the
        mean of its parts, rounded down; an entry without parts stays. Fewer vectors than
        ``size`` give as many entries. ``parts`` must divide the vectors' length, and
        scaled components must be small enough for distances to fit 64 bits.
        """
        rows = vectors.where(usable(column(vector)))
        first = rows.select(column(id).alias("id"), column(vector).alias("v")).orderBy("id", "v").limit(size).collect()
        start = pa.array([r["v"] for r in first], pa.list_(pa.float64()))
        books = cls(_whole(start, scale, parts).transpose(1, 0, 2), scale)
        if first:
            for _ in range(rounds):
                books = books._refined(rows.select(column(vector).alias("v")))
        return books

    def _refined(self, rows: DataFrame) -> Codebooks:
        entries, scale = self.entries, self.scale
        parts, size, width = entries.shape

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The last component of each entry counts its parts.
            sums = np.zeros((parts, size, width + 1), np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                whole = _whole(batch.column(0), scale, parts)
                for p in range(parts):
                    own, _ = nearest(whole[:, p], entries[p])
                    order = np.argsort(own, kind="stable")
                    begins = np.flatnonzero(np.diff(own[order], prepend=-1))
                    used = own[order][begins]
                    sums[p, used, :width] += np.add.reduceat(whole[order, p], begins)
                    sums[p, used, width] += np.diff(begins, append=len(own))
            cells = np.flatnonzero(sums)
            yield pa.record_batch([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "total"])

        totals = np.zeros((parts, size, width + 1), np.int64)
        for cell, total in rows.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            totals.ravel()[cell] = total
        count = totals[:, :, width:]
        means = np.floor_divide(totals[:, :, :width], np.maximum(count, 1))
        return Codebooks(np.where(count > 0, means, entries), scale)

    def encode(self, vector: Column) -> Column:
        """A struct of ``code`` (two hex digits per part) and ``error`` (its squared distance) for usable vectors."""
        entries, scale = self.entries, self.scale

        @F.arrow_udf("code string, error long")
        def codes(vectors: pa.Array) -> pa.Array:
            parts = len(entries)
            own, error = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
            if len(vectors):
                whole = _whole(vectors, scale, parts)
                for p in range(parts):
                    own[:, p], distance = nearest(whole[:, p], entries[p])
                    error += distance
            digits = own.tobytes().hex()
            text = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(error)], ["code", "error"])

        return codes(vector)

    def decode(self, code: str) -> list[float]:
        """The vector that a code stands for."""
        own = bytes.fromhex(code)
        return [(x + 0.5) / self.scale for p, e in enumerate(own) for x in self.entries[p, e].tolist()]


def compress(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """The usable rows of ``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    Rows whose vector is null or has null or non-finite components are left out.
    Repeated rows get equal codes. Input columns called ``code`` or ``error`` are replaced.
    An empty table gives no rows.
    """
    books = Codebooks.fit(vectors, id, vector)
    rows = vectors.where(usable(column(vector)))
    others = [column(c) for c in vectors.columns if c.lower() not in (vector.lower(), "code", "error")]
    found = rows.select(*others, books.encode(column(vector)).alias("found of vector"))
    names = [column(c) for c in found.columns[:-1]]
    return stored(found.select(*names, "`found of vector`.code", "`found of vector`.error"), "vector-codes"), books
