"""Passages of benchmark items in training documents, found through a positional index.

The index is a table with one row per document: for each word that any item
uses (and a few others), the places where the document has it. To find a window of words, the
places of its rarest word give candidate starts, and the lists of its other
words, moved by their offsets, are intersected with them, rarest first. What is
left after the last list is an exact phrase. With some slack in the places the
same intersection gives proximity matches: passages with small changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import column, restored, stored, whole_row
from tarmac.llm.text_bytes import blocks, letter_table, lists, utf8, word_hashes

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
LETTERS = letter_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

#: Words of benchmark text searched for at a time.
ITEM_WORDS = 500_000

#: Places where a window may start that are looked at together.
CANDIDATES = 1 << 20

#: The index holds words whose leading hash bits, this many, some benchmark word has too.
MARK_BITS = 24

_POSTINGS = "n_words int, terms array<long>, ends array<int>, places array<int>"
_NONE = np.empty(0, np.int64)
_MATCHES = "spans array<struct<first:int,last:int>>, items array<string>, near_items array<string>"


def _item_words(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    @F.arrow_udf("array<long>")
    def words(texts: pa.Array) -> pa.Array:
        hashes, ends = word_hashes(*utf8(texts), LETTERS)
        return lists(hashes.view(np.int64), ends, pa.int64())

    return benchmark.select(column(item_id).cast("string").alias("item"), words(column(text)).alias("words")).where(
        F.size("words") > 0
    )


def _marks(words: DataFrame) -> np.ndarray:
    """A bit for every value of the leading hash bits, set if some word has it; 2 MB for any benchmark."""
    term = words.select(F.explode("words").alias("term"))
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(term, {64 - MARK_BITS}) & 63 as int))")
    rows = term.groupBy(F.shiftrightunsigned("term", 70 - MARK_BITS).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    marks = np.zeros(1 << (MARK_BITS - 6), np.int64)
    marks[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return marks.view(np.uint64)


def _postings(marks: np.ndarray):
    """Places of the marked words in each text."""

    @F.arrow_udf(_POSTINGS)
    def postings(texts: pa.Array) -> pa.Array:
        data, ends = utf8(texts)
        out = []
        for a, b in blocks(ends):
            hashes, cuts = word_hashes(data[ends[a] : ends[b]], ends[a : b + 1] - ends[a], LETTERS)
            mark = hashes >> np.uint64(64 - MARK_BITS)
            used = np.flatnonzero(marks[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1))
            terms, term = np.unique(hashes[used], return_inverse=True)
            owner = np.searchsorted(cuts, used, "right") - 1
            key = owner * len(terms) + term
            order = np.argsort(key, kind="stable")
            used, owner, term, key = used[order], owner[order], term[order], key[order]
            new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
            rows = np.arange(b - a + 1)
            of_text, of_term = np.searchsorted(owner, rows), np.searchsorted(owner[new], rows)
            stops = np.append(new[1:], len(key)) - of_text[owner[new]]
            out.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(np.diff(cuts), pa.int32()),
                        lists(terms[term[new]].view(np.int64), of_term, pa.int64()),
                        lists(stops, of_term, pa.int32()),
                        lists(used - cuts[owner], of_text, pa.int32()),
                    ],
                    ["n_words", "terms", "ends", "places"],
                )
            )
        kind = pa.struct(
            {"n_words": pa.int32(), "terms": pa.list_(pa.int64()), "ends": pa.list_(pa.int32()), "places": pa.list_(pa.int32())}
        )
        return pa.chunked_array(out, kind).combine_chunks() if out else pa.array([], kind)

    return postings


class _Windows:
    """Every run of ``length`` words of some items, as columns of word numbers; -1 beyond a short item."""

    def __init__(self, items: list[str], words: list[np.ndarray], length: int):
        self.items, self.length = np.array(items, object), length
        self.terms, numbers = np.unique(np.concatenate(words), return_inverse=True)
        rows, owners, at = [], [], 0
        for i, own in enumerate(words):
            row = np.full(max(len(own), length), -1, np.int64)
            row[: len(own)] = numbers[at : at + len(own)]
            at += len(own)
            rows.append(np.lib.stride_tricks.sliding_window_view(row, length))
            owners.append(np.full(len(rows[-1]), i))
        self.rows, self.owners = np.concatenate(rows), np.concatenate(owners)
        self.sizes = (self.rows >= 0).sum(1)

    def found(self, keys: np.ndarray, width: int, slack: int, portion: int = CANDIDATES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows and start places that occur, in portions; ``keys`` are word number * width + place, sorted."""
        bounds = np.searchsorted(keys, np.arange(len(self.terms) + 1) * width)
        often = np.append(np.diff(bounds), np.iinfo(np.int64).max)  # the last for -1
        held = np.flatnonzero(often[self.rows].min(1) > 0)
        by_rarity = np.argsort(often[self.rows[held]], 1, kind="stable")
        rarest = self.rows[held, by_rarity[:, 0]]
        shifts = 2 * slack + 1
        ends = np.cumsum(often[rarest] * shifts)
        for first in range(0, int(ends[-1]) if len(ends) else 0, portion):
            nth = np.arange(first, min(first + portion, ends[-1]))
            row = np.searchsorted(ends, nth, "right")
            place, shift = np.divmod(nth - ends[row] + often[rarest[row]] * shifts, shifts)
            start = keys[bounds[rarest[row]] + place] % width - by_rarity[row, 0] + shift - slack
            for k in range(1, self.length):
                offset = by_rarity[row, k]
                term = self.rows[held[row], offset]
                least = term * width + start + offset - slack
                at = np.minimum(np.searchsorted(keys, least), len(keys) - 1)
                fits = (term < 0) | ((keys[at] >= least) & (keys[at] <= least + 2 * slack))
                row, start = row[fits], start[fits]
            yield held[row], start


def _matches(windows: _Windows, slack: int):
    """Where the ``windows`` occur in indexed texts."""

    @F.arrow_udf(_MATCHES)
    def matches(n_words: pa.Array, terms: pa.Array, ends: pa.Array, places: pa.Array) -> pa.Array:
        parts = list(blocks(np.asarray(places.offsets).astype(np.int64))) or [(0, 0)]
        return pa.concat_arrays([in_texts(*[x.slice(a, b - a) for x in (n_words, terms, ends, places)]) for a, b in parts])

    def in_texts(n_words: pa.Array, terms: pa.Array, ends: pa.Array, places: pa.Array) -> pa.Array:
        n = len(n_words)
        gap = windows.length + 2 * slack + 1
        base = gap + np.append(0, np.cumsum(np.asarray(n_words).astype(np.int64) + gap))
        width = int(base[-1]) + gap
        listed = np.asarray(ends.flatten()).astype(np.int64)
        of_doc = np.diff(np.asarray(terms.offsets))
        doc = np.repeat(np.arange(n), of_doc)
        fresh = np.append(True, doc[1:] != doc[:-1]) if len(doc) else np.empty(0, bool)
        counts = np.where(fresh, listed, np.diff(listed, prepend=0))
        hashes = np.asarray(terms.flatten()).view(np.uint64)
        number = np.minimum(np.searchsorted(windows.terms, hashes), len(windows.terms) - 1)
        wanted = np.repeat(windows.terms[number] == hashes, counts)
        keys = np.repeat(number * width + base[doc], counts) + np.asarray(places.flatten())
        keys = np.sort(keys[wanted])
        if not len(keys):
            keys = np.array([-1])
        spans, items, near = _NONE, _NONE, _NONE
        for window, start in windows.found(keys, width, 0):
            spans = np.union1d(spans, start * (windows.length + 1) + windows.sizes[window])
            items = np.union1d(items, found_items(window, start, base, n))
        for window, start in windows.found(keys, width, slack) if slack else ():
            near = np.union1d(near, found_items(window, start, base, n))
        start, size = np.divmod(spans, windows.length + 1)
        return pa.StructArray.from_arrays(
            [_spans(start, start + size - 1, base, n), names(items, n), names(near, n)], ["spans", "items", "near_items"]
        )

    def found_items(window: np.ndarray, start: np.ndarray, base: np.ndarray, n: int) -> np.ndarray:
        owner = np.clip(np.searchsorted(base, start, "right") - 1, 0, n - 1)
        return owner * len(windows.items) + windows.owners[window]

    def names(pairs: np.ndarray, n: int) -> pa.Array:
        doc, item = np.divmod(pairs, len(windows.items))
        return lists(windows.items[item], np.searchsorted(doc, np.arange(n + 1)), pa.string())

    return matches


def _spans(start: np.ndarray, last: np.ndarray, base: np.ndarray, n: int) -> pa.Array:
    """Overlapping or touching matches as one span each, by document, in words of the document."""
    order = np.argsort(start, kind="stable")
    start, last = start[order], np.maximum.accumulate(last[order]) if len(order) else last
    new = np.flatnonzero(np.append(True, start[1:] > last[:-1] + 1)) if len(start) else np.empty(0, np.int64)
    first, final = start[new], np.append(last[new[1:] - 1], last[-1:]) if len(new) else last
    doc = np.searchsorted(base, first, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(first - base[doc], pa.int32()), pa.array(final - base[doc], pa.int32())], ["first", "last"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32()), spans)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 13,
    slack: int = 2,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` (columns ``keep``, or all) with what each holds of the ``benchmark``.

    Adds ``n_words``; ``spans``, the word places inside any occurrence of
    ``length`` consecutive words of an item (all words of a shorter item);
    ``n_hit``, the number of those places; ``items``, the items found; and
    ``near_items``, those with a window whose words all lie at most ``slack``
    places from where the phrase has them. A short item takes part whole.

    A null or empty text has no words and no matches, and an item without words
    matches nothing. Repeated rows each get their own result. An empty
    benchmark or table gives no matches. Input columns with the names of the
    results are replaced.

    Documents are never shuffled. The benchmark is the query set: its text goes to
    every task in blocks of a fixed size. Tasks look at a bounded number of candidate
    places at a time, however common the words are.
    """
    keep = docs.columns if keep is None else keep
    words = stored(_item_words(benchmark, item_id, item_text), "benchmark-words")
    postings = _postings(_marks(words))
    index = stored(
        docs.select(whole_row(docs.select(*[column(c) for c in keep])), postings(column(text)).alias("postings")), "word-index"
    )
    total = words.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = -(-total // ITEM_WORDS)
    results = []
    for part in range(parts):
        rows = words.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()  # one block of the query set
        if rows:
            windows = _Windows([r.item for r in rows], [np.array(r.words, np.int64).view(np.uint64) for r in rows], length)
            find = _matches(windows, slack)
            results.append(f"found_{part}")
            index = index.withColumn(results[-1], find(*[F.col("postings")[c] for c in ("n_words", "terms", "ends", "places")]))

    def together(field: str, kind: str):
        every = [F.col(r)[field] for r in results]
        return F.concat(*every) if every else F.array().cast(kind)

    spans = F.array_sort(together("spans", "array<struct<first:int,last:int>>"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(-1).alias("last"), F.lit(0).alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["last"], span["last"]).alias("last"),
            (seen["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(seen["last"], span["first"] - 1))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    return index.withColumn("spans", spans).select(
        *restored(
            keep,
            {
                "n_words": F.col("postings.n_words"),
                "n_hit": covered,
                "spans": F.col("spans"),
                "items": F.array_distinct(together("items", "array<string>")),
                "near_items": F.array_distinct(together("near_items", "array<string>")),
            },
        )
    )


def contaminated() -> Column:
    """True where at least a twentieth of a document's words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit").cast("long") >= F.col("n_words"))
