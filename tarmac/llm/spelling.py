"""Groups of words that are one letter apart, such as misspellings and their right form.

A word is seen as a binary vector: one dimension for the first ``e`` in it, one for
the second, and so on. Inserting, deleting or replacing a letter changes at most
two dimensions. Dimensions are dealt into a few parts, and every way of leaving two
parts out gives one signature of the rest; words at most two dimensions apart share
the signature that leaves out the parts where they differ. An equi-join on
signatures thus finds all pairs, and the edit distance confirms them.

One edit also leaves a word's first or last letters as they are. Signatures hold
them as well, so that a join key has few words however large the vocabulary is.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import stored

_PARTS = 5


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, A to Z lower-cased; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0)), F.array().cast("array<string>"))


def _part(dimensions: Column, part: int) -> Column:
    """The exclusive or of one part's dimensions, each a hash that occurs once."""
    own = F.filter(dimensions, lambda d: F.pmod(d, F.lit(_PARTS)) == part)
    return F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))


def _with_signatures(words: DataFrame, edge: int) -> DataFrame:
    """``word`` with each of its join keys (``key``)."""
    letters = F.array_sort(F.split("word", ""))
    split = words.select("word", letters.alias("letters")).select(
        "word", F.transform("letters", lambda c, i: F.xxhash64(c, i - F.array_position("letters", c))).alias("dims")
    )
    split = split.select("word", *[_part(F.col("dims"), p).alias(f"part_{p}") for p in range(_PARTS)])
    keys = [
        F.xxhash64(F.lit(side), letters, *[F.lit(p) for p in kept], *[f"part_{p}" for p in kept])
        for side, letters in enumerate([F.left("word", F.lit(edge)), F.right("word", F.lit(edge))])
        for kept in combinations(range(_PARTS), _PARTS - 2)
    ]
    return split.select("word", F.explode(F.array(*keys)).alias("key"))


def _shuffled(words: DataFrame) -> DataFrame:
    """``words`` as the side of a join that is never broadcast.

    Vocabularies grow with the texts. Their compressed files, and the keys made from each
    word, take many times the memory that the planner expects, and a broadcast table has
    to fit the driver.
    """
    return words.hint("merge")


def near_pairs(words: DataFrame, min_length: int = 1) -> DataFrame:
    """Each pair ``a`` < ``b`` of the distinct ``word`` values that one inserted, deleted or replaced letter tells apart.

    ``min_length`` is the length of the shortest word; the longer, the fewer candidates.
    """
    keys = _with_signatures(words, min_length // 2)
    pairs = keys.withColumnRenamed("word", "a").join(_shuffled(keys.withColumnRenamed("word", "b")), "key")
    return pairs.where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def word_forms(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every distinct word with the more frequent word that it is probably a variant of.

    ``words`` has one row per occurrence in ``word``; nulls and words of under ``min_length``
    letters or ``min_count`` occurrences are left out. Results: ``word``; ``n``, its occurrences;
    ``n_near``, the words one letter apart; ``form``, the most frequent of these (ties: the
    first by code point) if it occurs at least ``ratio`` times as often, else null; ``form_n``,
    its occurrences; ``root``, where following forms ends, the word itself without a form. No
    words give no rows.
    """
    counts = stored(
        words.where(F.char_length("word") >= min_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count),
        "word-counts",
    )
    pairs = stored(near_pairs(counts, min_length), "near-words")
    near = pairs.union(pairs.select("b", "a")).toDF("word", "other").join(_shuffled(counts.toDF("other", "other_n")), "other")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        counts.join(_shuffled(best), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.other")).alias("form"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(_shuffled(_roots(forms)), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of every word that has one. Each pass doubles the steps taken, and frequencies grow at every step."""
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(_shuffled(later), "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(_shuffled(later), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
