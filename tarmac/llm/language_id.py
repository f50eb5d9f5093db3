"""Language of a text by a small convolutional network over its bytes.

The network slides filters two, three and four bytes wide over a window of
fixed length, keeps each filter's largest response and turns these into
language probabilities. It is trained with NumPy on a bounded sample of labelled
texts. A text is cut into windows that cover it whole, all windows of a batch
are run together, and their probabilities are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import column, uniform
from tarmac.llm.text_bytes import blocks, utf8

#: Bytes of a window.
WINDOW = 256
#: Filters of each width.
FILTERS = 8
WIDTHS = (2, 3, 4)

#: Byte classes: 0 pads, 1 to 26 are letters in either case, then digits, white space, other ASCII, and each byte above.
_SYMBOLS = 160


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 29, np.int64)
    classes[65:91] = classes[97:123] = np.arange(1, 27)
    classes[48:58] = 27
    classes[[9, 10, 11, 12, 13, 32]] = 28
    classes[128:] = np.arange(30, 158)
    return classes


_CLASSES = _byte_classes()


def windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of the windows that cover each text, and how many each text has.

    Rows have three more places than a window, always padding, for the filters
    that begin at its last bytes.
    """
    sizes = np.diff(ends)
    n = -(-sizes // WINDOW)
    first = np.repeat(ends[:-1], n) + WINDOW * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    left = np.minimum(np.repeat(ends[1:], n) - first, WINDOW)
    places = np.arange(WINDOW)
    out = np.zeros((len(first), WINDOW + 3), np.int64)
    if len(first):
        padded = np.append(_CLASSES[data], np.zeros(WINDOW, np.int64))
        out[:, :WINDOW] = np.where(places < left[:, None], padded[first[:, None] + places], 0)
    return out, n


class ByteNetwork:
    """Multi-width convolution, maximum over the window, and softmax."""

    def __init__(self, labels: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.labels = labels
        total = FILTERS * len(WIDTHS)
        #: Weight of each byte class at each place of each filter; unused places of narrow filters stay 0.
        self.used = np.repeat(np.array([[k < w for w in WIDTHS] for k in range(max(WIDTHS))]), FILTERS, 1)
        self.weights = [
            random.normal(0, 0.1, (max(WIDTHS), _SYMBOLS, total)).astype(np.float32) * self.used[:, None],
            np.zeros(total, np.float32),
            random.normal(0, 0.3, (total, len(labels))).astype(np.float32),
            np.zeros(len(labels), np.float32),
        ]

    def _pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to two neighbouring bytes at places 0 and 1, and at places 2 and 3."""
        w = self.weights[0]
        pair = lambda a, b: (w[a][:, None] + w[b][None, :]).reshape(_SYMBOLS * _SYMBOLS, -1)
        return pair(0, 1), np.ascontiguousarray(pair(2, 3)[:, FILTERS:])

    def responses(self, rows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The filters' responses at every place of every window."""
        low, high = tables
        pairs = rows[:, :-1] * _SYMBOLS + rows[:, 1:]
        out = low.take(pairs[:, :WINDOW].ravel(), 0)
        out[:, FILTERS:] += high.take(pairs[:, 2:].ravel(), 0)
        return out.reshape(len(rows), WINDOW, -1)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights[2] + self.weights[3]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def probabilities(self, rows: np.ndarray, batch: int = 64) -> np.ndarray:
        tables = self._pair_tables()
        pooled = [self.responses(rows[i : i + batch], tables).max(1) for i in range(0, len(rows), batch)]
        return self._softmax(np.concatenate(pooled) + self.weights[1])

    def fit(self, rows: np.ndarray, classes: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise cross-entropy with Adam."""
        random = np.random.default_rng(7)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step, places = 0, np.arange(max(WIDTHS))
        for epoch in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                responses = self.responses(rows[own], self._pair_tables())
                best = responses.argmax(1)
                pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0] + self.weights[1]
                error = self._softmax(pooled)
                error[np.arange(len(own)), classes[own]] -= 1
                error /= len(own)
                back = (error @ self.weights[2].T) * (pooled > 0)
                filters = np.zeros_like(self.weights[0])
                seen = rows[own][np.arange(len(own))[:, None, None], best[:, :, None] + places]
                np.add.at(filters, (places, seen, np.arange(back.shape[1])[None, :, None]), back[:, :, None])
                filters *= self.used[:, None]
                step += 1
                slower = rate * 0.5**epoch
                for w, (m, v), g in zip(
                    self.weights, moments, (filters, back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)), strict=True
                ):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= slower * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)


def train(labelled: DataFrame, text: str = "text", label: str = "lang", per_label: int = 1000, pieces: int = 3) -> ByteNetwork:
    """A network fitted to the rows of ``labelled`` that have a label and a text with letters.

    About ``per_label`` texts of each label are used (fewer if there are fewer),
    chosen by a hash of the text, and ``pieces`` windows from random places of
    each. That bounds what the driver gathers, whatever the table's size. Without
    labelled rows the network knows no language.
    """
    usable = labelled.where(column(label).isNotNull() & has_letters(column(text))).select(
        column(label).alias("label"), column(text).alias("text")
    )
    sizes = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}  # one row per language
    network = ByteNetwork(sorted(sizes))
    if not sizes:
        return network
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(per_label / n))])
    place = lambda i: 1 + F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.length("text") - WINDOW + 1, F.lit(1)))
    sample = (
        usable.where(uniform(F.xxhash64("text")) < share[F.col("label")])
        .select("label", F.explode(F.array(*[F.substring("text", place(i).cast("int"), F.lit(WINDOW)) for i in range(pieces)])).alias("piece"))
        .toArrow()
        .combine_chunks()
        .sort_by([("label", "ascending"), ("piece", "ascending")])
    )
    rows, n = windows(*utf8(sample["piece"].combine_chunks()))
    classes = np.searchsorted(network.labels, np.array(sample["label"].to_pylist(), str))
    network.fit(rows, np.repeat(classes, n))
    return network


def has_letters(text: Column) -> Column:
    """False for a null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(network: ByteNetwork, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for ``text``, read whole.

    ``lang`` is ``und`` with score 0 for a null, for a text without any letter,
    and for every text if the network knows no language.
    """
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        data, ends = utf8(texts)
        means = np.zeros((len(texts), max(1, len(network.labels))))
        for a, b in blocks(ends):
            rows, n = windows(data[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
            if len(rows) and network.labels:
                sums = np.append(np.zeros((1, len(network.labels))), np.cumsum(network.probabilities(rows), 0, dtype=float), 0)
                stops = np.append(0, np.cumsum(n))
                means[a:b] = np.diff(sums[stops], axis=0) / np.maximum(n, 1)[:, None]
        best = means.argmax(1)
        names = np.array(network.labels or ["und"], object)[best]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.clip(means.max(1), 0, 1))], ["lang", "score"]
        )

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letters(text), predict(text)).otherwise(unknown)
