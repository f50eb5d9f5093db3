"""Near-duplicate documents by MinHash over word shingles.

A document's signature comes from one permutation: its shingle hashes are
dealt into bins, each bin keeps its smallest, and an empty bin borrows from a
bin picked by a hash of its own number (optimal densification). Groups of bins
form bands; documents that agree on a band share a bucket. In a bucket each
document is compared with the bucket's centre only, not with all others, and
every candidate pair is confirmed on the full shingle sets.

A pair whose members both differ from the centre would be missed by that, so
a bucket in which several components are left is compared in full: its shingle
sets are packed into blocks of bounded size, and the overlaps of all sets of two
blocks are one matrix product. No pair becomes a row; a block returns at most one
edge for each of its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tarmac.llm.components import connected_components
from tarmac.llm.store import block_pairs, column, fingerprint, restored, stored, whole_row
from tarmac.llm.text_bytes import blocks, letter_table, lists, mix, utf8, word_hashes

#: Bands and bins per band: two sets of similarity 0.75 share no bucket once in 40,000 cases.
BANDS, BAND = 28, 4

#: Shingles in a block, about; every document counts for DOCUMENT more, which bounds a block's documents.
BLOCK, DOCUMENT = 1 << 15, 64

#: Columns of a block's matrix that are filled at a time.
COLUMNS = 1 << 12

#: Words end at ASCII white space.
LETTERS = letter_table(b" \t\n\x0b\x0c\r")

_SIGNATURE = (
    StructType().add("n", IntegerType()).add("set_a", LongType()).add("set_b", LongType()).add("bands", ArrayType(LongType()))
)

_U = np.uint64
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], _U)


def shingle_sets(data: np.ndarray, ends: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin.

    A shingle is ``width`` words in a row (five at most); a text with fewer
    words has one shingle of all its words.
    """
    words, cuts = word_hashes(data, ends, LETTERS)
    padded = np.append(words, np.zeros(width, _U))
    full = sum((padded[k : k + len(words)] * _PLACE[k] for k in range(width)), np.zeros(len(words), _U))
    sets = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(mix(full[a : b - width + 1]))
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            sets.append(mix(np.array([(words[a:b] * _PLACE[: b - a]).sum() + _U(b - a)], _U)) if b > a else words[:0])
    return np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))


def _borrowed(attempt: int, bins: int) -> np.ndarray:
    """The bin that each bin borrows from at the given attempt."""
    own = np.arange(bins, dtype=_U)
    if attempt >= 8 * bins:  # every bin is tried in the end
        return ((own + _U(attempt)) % _U(bins)).astype(np.int64)
    return (mix(own * _U(0x10001) + _U(attempt + 1)) % _U(bins)).astype(np.int64)


def bands(sets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The band keys of each set (one row per set; sets without shingles must be left out)."""
    n, bins = len(cuts) - 1, BANDS * BAND
    owner = np.repeat(np.arange(n), np.diff(cuts))
    place = owner * bins + (((sets >> _U(32)) * _U(bins)) >> _U(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if n else np.empty(0, np.int64)
    signature, filled = np.zeros(n * bins, _U), np.zeros(n * bins, bool)
    signature[place[first]], filled[place[first]] = sets[first], True
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        source = empty // bins * bins + _borrowed(attempt, bins)[empty % bins]
        found = filled[source]
        signature[empty[found]] = signature[source[found]]
        empty, attempt = empty[~found], attempt + 1
    rows = signature.reshape(n, BANDS, BAND)
    return mix((rows * _PLACE[:BAND]).sum(2, dtype=_U) + np.arange(1, BANDS + 1, dtype=_U) * _PLACE[4])


@F.arrow_udf(_SIGNATURE)
def _signatures(texts: pa.Array) -> pa.Array:
    data, ends = utf8(texts)
    size, set_a, set_b, keys = [], [], [], []
    for a, b in blocks(ends):
        sets, cuts = shingle_sets(data[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
        n = np.diff(cuts)
        some = n > 0
        size.append(n)
        for out, salt in ((set_a, 0), (set_b, 1)):
            sums = np.zeros(b - a, _U)
            if some.any():
                sums[some] = np.add.reduceat(mix(sets + _PLACE[salt]), cuts[:-1][some])
            out.append(sums)
        keys.append(bands(sets, np.append(cuts[:-1][some], cuts[-1])).ravel())
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, _U)
    size = join(size).astype(np.int64)
    cuts = np.append(0, np.cumsum((size > 0) * BANDS))
    columns = [pa.array(size, pa.int32()), pa.array(join(set_a).view(np.int64)), pa.array(join(set_b).view(np.int64))]
    return pa.StructArray.from_arrays([*columns, lists(join(keys).view(np.int64), cuts, pa.int64())], ["n", "set_a", "set_b", "bands"])


@F.arrow_udf(ArrayType(LongType()))
def _shingles(texts: pa.Array) -> pa.Array:
    data, ends = utf8(texts)
    parts = [shingle_sets(data[ends[a] : ends[b]], ends[a : b + 1] - ends[a]) for a, b in blocks(ends)]
    sizes = np.concatenate([np.diff(cuts) for _, cuts in parts]) if parts else np.empty(0, np.int64)
    values = np.concatenate([sets for sets, _ in parts]) if parts else np.empty(0, _U)
    return lists(values.view(np.int64), np.append(0, np.cumsum(sizes)), pa.int64())


def near_duplicates(docs: DataFrame, similarity: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if their sets of five-word shingles overlap by at
    least ``similarity`` percent of their union. ``component_id`` is the
    smallest id reachable over links, itself included, and ``kept`` is true for
    the row that has it: one document of each group.

    A null, empty or blank text has no shingles and is linked with nothing; it
    is kept. A row with a null id takes no part, has no component and is kept.
    Rows that repeat an id each follow their own text. Equal sets, however many,
    count as one document from the first step on. Other columns are ignored.
    """
    ids = column(doc_id).cast("long")
    texts = docs.select(ids.alias("id"), column(text).alias("text"))
    signed = stored(texts.select("id", _signatures("text").alias("s")).select("id", "s.*"), "signatures")
    usable = signed.where(F.col("id").isNotNull() & (F.col("n") > 0))
    sets = stored(
        usable.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands")),
        "distinct-sets",
    )
    labels = _components(texts, sets, similarity)
    named = (
        sets.select("set_a", "set_b", F.col("id").alias("node"))
        .join(labels, "node", "left")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    )
    return (
        signed.drop("bands")
        .join(named, ["set_a", "set_b"], "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _components(texts: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Components of the distinct ``sets``, by their ids."""
    dealt = sets.select("id", "n", F.explode("bands").alias("bucket"))
    centres = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min(F.struct("id", "n")).alias("centre"))
    others = stored(dealt.join(centres.where("members > 1").drop("members"), "bucket").where("id != centre.id"), "buckets")
    candidates = others.select("id").union(others.select("centre.id")).distinct()
    shingles = stored(
        texts.join(sets.join(candidates, "id").select("id", "set_a", "set_b"), "id")
        .select("id", "set_a", "set_b", _shingles("text").alias("shingles"), _signatures("text").alias("s"))
        .where("set_a = s.set_a and set_b = s.set_b")
        .groupBy("id")
        .agg(F.first("shingles").alias("shingles")),
        "shingles",
    )
    pairs = (
        others.where(100 * F.least("n", "centre.n").cast("long") >= similarity * F.greatest("n", "centre.n").cast("long"))
        .select(F.col("centre.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    links = stored(_confirmed(pairs, shingles, similarity), "near-links")
    labels = connected_components(links).withColumnRenamed("node", "id")
    labelled = others.join(labels, "id", "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("component"))
    return connected_components(links.union(_links_in_buckets(labelled, shingles, similarity)))


def _links_in_buckets(members: DataFrame, shingles: DataFrame, similarity: int, block: int = BLOCK) -> DataFrame:
    """Edges (``a``, ``b``) that join all ``members`` of a bucket which are linked across their components.

    Of buckets with the same members only one is compared.
    """
    mixed = (
        members.groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count(F.lit(1)).alias("members"),
            F.bit_xor(F.xxhash64("id")).alias("ids_a"),
            F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("ids_b"),
            F.ceil(F.sum(F.col("n").cast("long") + DOCUMENT) / block).alias("blocks"),
        )
        .where("low < high")
        .groupBy("members", "ids_a", "ids_b")
        .agg(F.min(F.struct("bucket", "blocks")).alias("first"))
        .select("first.*")
    )
    packed = stored(
        members.join(mixed, "bucket")
        .join(shingles, "id")
        .groupBy("bucket", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("id", "component", "shingles")).alias("pack")),
        "blocks",
    )
    across = block_pairs(packed, "bucket").where("block < other_block")
    compared = packed.select(F.col("pack").alias("sets")).union(across.select(F.concat("pack", "other")))
    edges = compared.select(F.explode(_edges("sets", F.lit(similarity))).alias("edge")).select("edge.*").distinct()
    return stored(edges, "near-links")


@F.arrow_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
def _edges(blocks: pa.Array, similarity: pa.Array) -> pa.Array:
    found = []
    for block in blocks:
        ids, components, sets = (block.values.flatten()[k] for k in range(3))
        ids = ids.to_numpy(zero_copy_only=False)
        root = linked_rows(
            components.to_numpy(zero_copy_only=False),
            sets.value_lengths().to_numpy(zero_copy_only=False),
            sets.flatten().to_numpy(zero_copy_only=False),
            similarity[0].as_py(),
        )
        joined = np.flatnonzero(root != np.arange(len(root)))
        found.append((ids[root[joined]], ids[joined]))
    a, b = (np.concatenate([x[k] for x in found]) if found else np.empty(0, np.int64) for k in range(2))
    ends = np.append(0, np.cumsum([len(x[0]) for x in found]))
    pairs = pa.StructArray.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs)


def linked_rows(components: np.ndarray, sizes: np.ndarray, values: np.ndarray, similarity: int) -> np.ndarray:
    """For each set the first one that it reaches over links between different ``components``.

    ``values`` holds the sets one after the other, ``sizes`` their lengths.
    """
    n = len(sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = (count > 1)[column]
    column, row = (np.cumsum(count > 1) - 1)[column[shared]], np.repeat(np.arange(n), sizes)[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((n, n))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        holds = np.zeros((n, COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    linked = 100 * common >= similarity * (sizes[:, None] + sizes - common)
    a, b = np.nonzero(linked & (components[:, None] != components))
    root = np.arange(n)
    while len(a):
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return root


def _confirmed(pairs: DataFrame, shingles: DataFrame, similarity: int) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    common = F.size(F.array_intersect("left", "right")).cast("long")
    return (
        pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .withColumn("common", common)
        .where(100 * F.col("common") >= similarity * (F.size("left") + F.size("right") - F.col("common")))
        .select("a", "b")
    )


def drop_near_duplicates(docs: DataFrame, similarity: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates (see ``near_duplicates``).

    Of rows with equal id and text one stays at most. Rows that share an id but
    not the text are documents of their own. Rows with a null id all stay.
    """
    ids = column(doc_id).cast("long")
    if docs.where(ids.isNotNull()).groupBy(ids.alias("id")).count().where("count > 1").isEmpty():
        return _without_near_duplicates(docs, similarity, doc_id, text)
    distinct = docs.where(ids.isNotNull()).select(whole_row(docs), ids.alias("id"), *fingerprint(column(text))).dropDuplicates(["id", "key_a", "key_b"])
    # Numbers in the order of the ids, so that the smallest id of a group stays.
    numbered = stored(
        distinct.orderBy("id", "key_a", "key_b").select("row", F.col("row")[text].alias("text"), F.monotonically_increasing_id().alias("number")),
        "numbered-documents",
    )
    kept = _without_near_duplicates(numbered, similarity, "number", "text")
    return kept.select(*restored(docs.columns, {})).union(docs.where(ids.isNull()))


def _without_near_duplicates(docs: DataFrame, similarity: int, doc_id: str, text: str) -> DataFrame:
    """``docs``, whose ids are unique, with one document of each group."""
    found = near_duplicates(docs, similarity, doc_id, text)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, column(doc_id) == F.col("dropped_id"), "left_anti")
