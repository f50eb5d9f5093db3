"""Exact removal of long strings that occur more than once in a corpus.

Think of all suffixes of all texts, sorted by their first ``width`` bytes only:
suffixes that sort as equal are exactly the repeated windows of that width. The
sort goes digit by digit, most significant first, and a suffix that is alone in
its group leaves at once, so few go far:

1. The first digit is the window's anchor: of its ``GRAM``-byte strings the one
   with the smallest hash. Equal windows have equal anchors at the same place,
   and neighbouring windows share one, so a digit stands for a whole run of
   suffixes (one row in about 125 bytes of text).
2. The second digit is all the text that the windows of a run cover. Runs that
   agree on it, as inside long copies, are repeated as a whole.
3. Only runs with the same anchor but different surroundings, as at the ends of
   a copied passage, are sorted window by window, by a hash of all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tarmac.llm.spans import SPANS, cut_summary
from tarmac.llm.store import column, fingerprint, restored, stored, whole_row
from tarmac.llm.text_bytes import _SYMBOLS, blocks, lists, mix, powers, utf8

GRAM = 150
#: Runs of one anchor sorted by one task; the windows of more are dealt out by their place around the anchor.
GROUP = 20_000
#: Bytes hashed at a time, in long texts too; temporary arrays take about 100 times as much memory.
PIECE = 1 << 17

_U = np.uint64
_PLACE_BITS = 28
_RUNS = ArrayType(
    StructType()
    .add("anchor", LongType())
    .add("around", LongType())
    .add("times", IntegerType())
    .add("first", IntegerType())
    .add("last", IntegerType())
    .add("place", IntegerType())
)


def _sums(data: np.ndarray) -> np.ndarray:
    return np.append(_U(0), np.cumsum((_SYMBOLS[data] + _U(1)) * powers(len(data))[0], dtype=_U))


def _hashes(sums: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the bytes from each ``first`` up to ``end``."""
    return mix((sums[end] - sums[first]) * powers(len(sums))[1][first])


def _anchor_runs(data: np.ndarray, ends: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Runs of window starts with the same anchor, over all texts of ``width`` bytes or more."""
    sums, n = _sums(data), len(data)
    grams = n - GRAM + 1
    keys = mix((sums[GRAM:] - sums[:grams]) * powers(n + 1)[1][:grams]) if grams > 0 else np.empty(0, _U)
    lowest = (keys >> _U(_PLACE_BITS) << _U(_PLACE_BITS)) | np.arange(len(keys), dtype=_U)
    span, left = 1, width - GRAM + 1
    while span < left:  # the minimum of each stretch of ``left`` keys
        step = min(span, left - span)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        span += step
    sizes = np.maximum(np.diff(ends) - width + 1, 0)
    start = np.repeat(ends[:-1], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = (lowest[start] & _U((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    first, last, place = start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start, place[new]
    around = _hashes(sums, first, last + width) ^ mix(((place - first) * (1 << 32) + last - first).astype(_U))
    anchor = keys[place]
    # In a text that repeats itself, neighbouring runs are alike: one row for all.
    owner = np.searchsorted(ends, first, "right") - 1
    same = (anchor[1:] == anchor[:-1]) & (around[1:] == around[:-1]) & (owner[1:] == owner[:-1]) & (first[1:] == last[:-1] + 1)
    new = np.flatnonzero(np.append(True, ~same)) if len(first) else first
    final = np.append(new[1:], len(first)) - 1 if len(new) else new
    base = ends[owner[new]]
    return {
        "anchor": anchor[new].view(np.int64),
        "around": around[new].view(np.int64),
        "times": final - new + 1,
        "first": first[new] - base,
        "last": last[final] - base,
        "place": place[new] - base,
        "owner": owner[new],
    }


def _pieces(ends: np.ndarray, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Texts ``a`` to ``b`` with their bytes ``low`` to ``high``, about ``PIECE`` at a time.

    Pieces of a long text overlap, so that each window is whole in exactly one. A run
    cut in two this way has other surroundings than its copies, and is sorted by window.
    """
    for a, b in blocks(ends, PIECE):
        for low in range(ends[a], ends[b] - width + 1, PIECE):
            yield a, b, low, min(low + PIECE + width - 1, ends[b])


def _runs(width: int):
    @F.arrow_udf(_RUNS)
    def runs(texts: pa.Array) -> pa.Array:
        data, ends = utf8(texts)
        parts = []
        for a, b, low, high in _pieces(ends, width):
            found = _anchor_runs(data[low:high], np.clip(ends[a : b + 1], low, high) - low, width)
            inside = {k: found[k] + (low - ends[a]) for k in ("first", "last", "place")}
            parts.append(found | inside | {"owner": found["owner"] + a})
        names = _RUNS.elementType.names
        flat = {k: np.concatenate([p[k] for p in parts]) if parts else np.empty(0, np.int64) for k in [*names, "owner"]}
        kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
        rows = pa.StructArray.from_arrays([pa.array(flat[k], t) for k, t in zip(names, kinds, strict=True)], names)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(flat["owner"], np.arange(len(texts) + 1)), pa.int32()), rows)

    return runs


def _hashes_at(data: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """The hash of the window at each ``start``."""
    order = np.argsort(start, kind="stable")
    ordered, out = start[order], np.empty(len(start), _U)
    for low in range(0, len(data), PIECE):
        some = slice(*np.searchsorted(ordered, [low, low + PIECE]))
        if some.start < some.stop:
            first = ordered[some] - low
            out[order[some]] = _hashes(_sums(data[low : low + PIECE + width - 1]), first, first + width)
    return out


def _window_hashes(width: int):
    """The hash of each window of a run in each text."""

    @F.arrow_udf(ArrayType(ArrayType(LongType())))
    def windows(texts: pa.Array, runs: pa.Array) -> pa.Array:
        data, ends = utf8(texts)
        cuts, flat = np.asarray(runs.offsets), runs.values
        first, last = (np.asarray(flat.field(k)).astype(np.int64) for k in ("first", "last"))
        out = [np.empty(0, _U)]
        for i in range(len(texts)):
            a, b = first[cuts[i] : cuts[i + 1]], last[cuts[i] : cuts[i + 1]]
            n = b - a + 1
            start = np.repeat(a, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out.append(_hashes_at(data[ends[i] : ends[i + 1]], start, width))
        inner = lists(np.concatenate(out).view(np.int64), np.append(0, np.cumsum(last - first + 1)), pa.int64())
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), inner)

    return windows


def _repeated_windows(batches: Iterator[pa.RecordBatch], width: int, enough: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Spans of windows that occur twice, from runs in the order of their anchors."""
    held: list[pa.RecordBatch] = []

    def found(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        anchor, around, part = (np.asarray(table[k]) for k in ("anchor", "around", "part"))
        # Equal texts bring the same run more than once.
        new = np.append(True, (np.diff(anchor) != 0) | (np.diff(around) != 0) | (np.diff(part) != 0))
        table = table.filter(pa.array(new))
        windows = table["windows"].combine_chunks()
        keys, cuts = np.asarray(windows.flatten()), np.append(0, np.cumsum(np.asarray(windows.value_lengths())))
        order = np.argsort(keys, kind="stable")
        equal = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        at = np.flatnonzero(twice)
        run = np.searchsorted(cuts, at, "right") - 1
        start = at - cuts[run] + np.asarray(table["first"]).astype(np.int64)[run]
        fresh = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(start) != 1))) if len(at) else at
        final = np.append(fresh[1:], len(at)) - 1 if len(at) else at
        rows = table.take(pa.array(run[fresh]))
        return pa.RecordBatch.from_arrays(
            [rows["key_a"].combine_chunks(), rows["key_b"].combine_chunks(), pa.array(start[fresh], pa.int32()), pa.array(start[final] + width - 1, pa.int32())],
            ["key_a", "key_b", "first", "last"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(len(b["windows"].flatten()) for b in held) < enough:
            continue
        table = pa.Table.from_batches(held)
        anchor, part = np.asarray(table["anchor"]), np.asarray(table["part"])
        done = int(np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))[-1] + 1) if (anchor != anchor[-1]).any() or (part != part[-1]).any() else 0
        if done:
            yield found(table.slice(0, done))
            held = table.slice(done).to_batches()
    if held:
        yield found(pa.Table.from_batches(held))


def remove_repeats(docs: DataFrame, width: int = 400, text: str = "text") -> DataFrame:
    """What is left of each text without the bytes of any ``width``-byte string that also starts elsewhere.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` (of the bytes kept) to ``docs``; its ``text`` column is left
    out. Strings are judged on the input, overlapping ones count, and so do two
    in the same text; none reaches from one text into another. ``width`` must
    exceed 150.

    A null is an empty text; texts shorter than ``width`` stay whole. Rows with
    equal texts of ``width`` bytes or more lose everything. Input columns with
    the names of the results are replaced. Strings are compared by 64-bit hashes.
    """
    keep = [c for c in docs.columns if c != text]
    keys = docs.select(*fingerprint(column(text)), _runs(width)(column(text)).alias("runs"))
    runs = stored(keys.select("key_a", "key_b", F.explode("runs").alias("run")).select("key_a", "key_b", "run.*"), "anchor-runs")
    groups = (
        runs.groupBy("anchor")
        .agg(F.sum("times").alias("all"), F.min("around").alias("low"), F.max("around").alias("high"))
        .where("`all` > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    )
    shared = stored(runs.join(groups, "anchor"), "shared-runs")
    alike = shared.groupBy("anchor", "around", "mixed").agg(
        F.sum("times").alias("all"), F.min(F.struct("key_a", "key_b", "first", "last", "place")).alias("one")
    )
    whole = shared.join(alike.where("`all` > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "key_a", "key_b", "first", (F.col("last") + width - 1).alias("last")
    )
    mixed = alike.where("mixed")
    parts = mixed.groupBy("anchor").agg((1 + F.floor(F.count(F.lit(1)) / GROUP)).alias("parts"))
    span = width - GRAM + 1
    part = F.explode(F.sequence(F.lit(0), F.least("parts", F.lit(span)).cast("int") - 1))
    step = F.ceil(F.lit(span) / F.least("parts", F.lit(span))).cast("int")
    open_runs = (
        mixed.join(parts, "anchor")
        .select("anchor", "around", "one.*", step.alias("step"), part.alias("part"))
        .withColumn("last", F.least("last", F.col("place") - F.col("part") * F.col("step")))
        .withColumn("first", F.greatest("first", F.col("place") - (F.col("part") + 1) * F.col("step") + 1))
        .where("first <= last")
    )
    known = (
        whole.distinct()
        .select("key_a", "key_b", F.struct("first", "last").alias("span"), F.lit(None).alias("run"))
        .union(open_runs.select("key_a", "key_b", F.lit(None), F.struct("anchor", "around", "part", "first", "last")))
        .groupBy("key_a", "key_b")
        .agg(F.collect_list("span").alias("spans"), F.collect_list("run").alias("runs"))
    )
    none = F.array().cast(SPANS)
    unsettled = F.coalesce(F.size("runs"), F.lit(0)) > 0
    rows = stored(
        docs.select(whole_row(docs.select(*[column(c) for c in keep])), column(text).alias("text"), *fingerprint(column(text)))
        .join(known, ["key_a", "key_b"], "left")
        .withColumn("spans", F.coalesce("spans", none))
        .select(
            "row",
            "key_a",
            "key_b",
            cut_summary("text", "spans").alias("cut"),
            F.when(unsettled, F.col("text")).alias("text"),
            F.when(unsettled, F.col("spans")).alias("spans"),
            F.when(unsettled, F.col("runs")).alias("runs"),
        ),
        "settled-texts",
    )
    sorted_runs = (
        rows.where("runs is not null")
        .select("key_a", "key_b", F.explode(F.arrays_zip("runs", _window_hashes(width)("text", "runs").alias("windows"))).alias("r"))
        .select("key_a", "key_b", "r.runs.*", "r.windows")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "around")
    )
    more = (
        sorted_runs.mapInArrow(lambda b: _repeated_windows(b, width), "key_a long, key_b long, first int, last int")
        .distinct()
        .groupBy("key_a", "key_b")
        .agg(F.collect_list(F.struct("first", "last")).alias("more"))
    )
    late = rows.where("runs is not null").join(more, ["key_a", "key_b"], "left").select(
        "row", cut_summary("text", F.concat("spans", F.coalesce("more", none))).alias("cut")
    )
    results = {c: F.col("cut")[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")}
    return rows.where("runs is null").select("row", "cut").union(late).select(*restored(keep, results))
