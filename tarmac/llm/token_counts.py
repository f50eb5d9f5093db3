"""Token counts under a SentencePiece vocabulary, without token ids.

No piece of the vocabulary reaches from the end of a word over the space behind
it, so the pieces of a text are those of its pre-tokens: each run of spaces
with the word that follows. In each batch of documents the distinct pre-tokens
are counted once, a worker remembers those it has seen, and the counts are
joined back to the documents' pre-tokens and summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text_bytes import blocks, run_hashes, utf8

#: Pre-tokens whose counts a worker remembers; beyond it starts anew.
REMEMBERED = 500_000

_workers: dict[int, _Counter] = {}


class _Counter:
    """Piece counts of pre-tokens under one model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[int, int] = {}

    def counts(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        keys, at, back = np.unique(run_hashes(data, first), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        last = np.append(first[1:], len(data))
        names = keys.tolist()
        new = [i for i, key in enumerate(names) if key not in self.known]
        # The model puts one space before a text itself.
        words = [data[first[i] + 1 : last[i]].tobytes().decode("utf-8", "replace") for i in at[new]]
        for i, word, ids in zip(new, words, self.pieces.encode(words, num_threads=1), strict=True):
            self.known[names[i]] = len(ids) if word else 1
        return np.array([self.known[key] for key in names], np.int64)[back]


def check_model(model: bytes) -> None:
    """Raise ``ValueError`` unless ``model`` keeps texts as they are and has no piece with a space behind a letter."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    inner = any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size()))
    kept = "".join(pieces.encode("ﬁ  a ", out_type=str)) == "▁ﬁ▁▁a▁"
    if inner or not kept:
        raise ValueError("the vocabulary has pieces that span words or changes the texts: count whole texts instead")


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """The number of tokens of ``text`` under the SentencePiece model at ``model_path`` (long).

    No begin, end or other special tokens are added, and nothing is cut off. A
    null or empty text has none. The model file is read here and sent to the
    workers, which need no access to the path.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    check_model(model)
    sent = spark.sparkContext.broadcast(model)  # one vocabulary file

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        key = hash(sent.value)
        counter = _workers.get(key) or _workers.setdefault(key, _Counter(sent.value))
        out = np.zeros(len(texts), np.int64)
        data, ends = utf8(texts)
        for a, b in blocks(ends):
            part = pc.replace_substring(texts[a:b].fill_null(""), "▁", " ")
            spaced = pc.if_else(pc.equal(pc.binary_length(part), 0), "", pc.binary_join_element_wise(" ", part, ""))
            bytes_, edges = utf8(spaced)
            if not len(bytes_):
                continue
            begins = bytes_ == 32
            begins[1:] &= bytes_[:-1] != 32
            begins[edges[:-1][np.diff(edges) > 0]] = True
            first = np.flatnonzero(begins)
            sums = np.append(0, np.cumsum(counter.counts(bytes_, first)))
            out[a:b] = np.diff(sums[np.searchsorted(first, edges)])
        return pa.array(out)

    return count(text)
