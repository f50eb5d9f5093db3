"""Spelling variants against a comparison of all pairs of words; the words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected_forms(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [x for x in counts if _one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def _occurrences():
    rng = random.Random(6)
    alphabet = "aabbcdeéß"
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(5, 9))) for _ in range(60)}
    for word in sorted(words):
        for _ in range(4):
            i, c = rng.randrange(len(word)), rng.choice(alphabet)
            words |= {word[:i] + word[i + 1 :], word[:i] + c + word[i:], word[:i] + c + word[i + 1 :]}
    # Chains in which each word is a variant of the next, anagrams, and a word that repeats one letter.
    counts = {w: rng.choice([1, 5, 6, 30, 160]) for w in sorted(words)}
    counts |= {"kettenglied": 5, "kettengliedx": 25, "kettengliedxy": 125, "kettengliedxyz": 625, "aaaaaaa": 9, "aaaaaaaa": 50, "abcabc": 5, "cbacba": 500}
    return counts


@pytest.mark.parametrize("shuffled", [False, True])
def test_forms_equal_a_comparison_of_all_pairs(spark, shuffled):
    counts = _occurrences()
    rows = [(w, "extra") for w, n in counts.items() for _ in range(n)] + [(None, "extra"), ("", "extra")]
    if shuffled:
        random.Random(7).shuffle(rows)
    found = spelling.word_forms(spark.createDataFrame(rows, "word string, n string").repartition(4))
    assert {tuple(r) for r in found.collect()} == expected_forms({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


def test_short_words_pair_up_too(spark):
    words = ["a", "b", "ab", "ba", "abc", "c", "xyz"]
    found = spelling.near_pairs(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in words for b in words if a < b and _one_apart(a, b)}


def test_vocabularies_are_never_broadcast(spark, capsys):
    # Small enough for the planner to broadcast either side if it were free to.
    counts = spark.createDataFrame([("letter", 25), ("lettre", 5), ("leter", 5)], "word string, n long")
    words = counts.select(F.explode(F.array_repeat("word", F.col("n").cast("int"))).alias("word"))
    for found in (spelling.near_pairs(counts), spelling.word_forms(words, min_length=5)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_no_words(spark):
    assert spelling.word_forms(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    texts = [("Don't STOP, Ärger÷2 ΑΒΓ x1y\x00z",), (None,), ("",), ("1 2",)]
    found = spark.createDataFrame(texts, "text string").select(spelling.letter_runs(F.col("text"))).collect()
    assert [r[0] for r in found] == [["don", "t", "stop", "Ärger÷", "x", "y", "z"], [], [], []]
    assert Counter(found[0][0])["t"] == 1
