"""Byte spans of texts: merging them and cutting them out."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from tarmac.llm.text_bytes import utf8

SPANS = ArrayType(StructType().add("first", IntegerType()).add("last", IntegerType()))

_CUT = (
    StructType()
    .add("n_bytes", LongType())
    .add("n_removed", LongType())
    .add("n_spans", LongType())
    .add("kept_sha256", StringType())
)


def merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same bytes as spans that neither overlap nor touch, in order."""
    if not len(first):
        return first, last
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))
    return first[new], last[np.append(new[1:], len(last)) - 1]


def _pieces(texts: pa.Array, spans: pa.Array):
    """For each text its bytes, its merged spans and the stretches between them."""
    data, ends = utf8(texts)
    spans = spans.fill_null(pa.scalar([], spans.type))
    cuts, flat = np.asarray(spans.offsets), spans.values
    first, last = (np.asarray(flat.field(k)).astype(np.int64) for k in ("first", "last"))
    view = memoryview(data)
    for i in range(len(texts)):
        a, b = merged(first[cuts[i] : cuts[i + 1]], last[cuts[i] : cuts[i + 1]])
        own = view[ends[i] : ends[i + 1]]
        edges = zip(np.append(0, b + 1).tolist(), np.append(a, len(own)).tolist(), strict=True)
        yield own, a, b, (own[x:y] for x, y in edges)


@F.arrow_udf(_CUT)
def cut_summary(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Bytes in all and removed, maximal removed runs, and the SHA-256 of what is kept."""
    rows = []
    for own, a, b, kept in _pieces(texts, spans):
        digest = hashlib.sha256()
        for piece in kept:
            digest.update(piece)
        rows.append((len(own), int((b - a + 1).sum()), len(a), digest.hexdigest()))
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _CUT.names)


@F.arrow_udf(BinaryType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text outside its ``spans``."""
    return pa.array([b"".join(kept) for _, _, _, kept in _pieces(texts, spans)], pa.binary())
