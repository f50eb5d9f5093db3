"""Stages of the corpus pipeline, on small texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_when_none_states_its_language(spark):
    texts = ["some words", "12 !?", None, "mots", ""]
    docs = spark.createDataFrame([(i, t, None, "web", 0) for i, t in enumerate(texts)], SCHEMA)
    found = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"], r["lang"]) for r in found} == {(0, "some words", "und"), (3, "mots", "und")}


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark):
    copied, own, other = (" ".join(f"{stem}{i}" for i in range(40)) for stem in ("copied", "own", "other"))
    rows = [(1, copied), (2, copied + " end"), (2, own), (3, other), (3, other), (4, other), (5, None), (5, None), (None, own), (None, own)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], SCHEMA)
    found = corpus_pipeline.distinct_documents(spark, docs, "")
    assert found.columns == docs.columns
    left = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    assert left == sorted([(1, copied), (2, own), (3, other), (5, None), (None, own), (None, own)], key=str)


def _words(rng, n):
    return " ".join(f"word{''.join(rng.choice('abcdefghij') for _ in range(6))}" for _ in range(n))


def test_contaminated_documents_go_and_clean_ones_stay(spark, tmp_path):
    rng = random.Random(1)
    item = _words(rng, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {1: item, 2: f"{_words(rng, 30)} {item.upper()}", 3: _words(rng, 50), 4: f"{_words(rng, 900)} {item}", 5: None}
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in texts.items()], SCHEMA)
    kept = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    # The fourth holds the item too, but as less than a twentieth of its words.
    assert kept.columns == docs.columns and {r["doc_id"]: r["text"] for r in kept.collect()} == {i: texts[i] for i in (3, 4, 5)}


def test_sources_are_mixed_and_dealt_to_equal_shards(spark):
    rng = random.Random(2)
    rows = [(i, _words(rng, rng.randrange(5, 30)), "en", rng.choice("aaab"), 1) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.weighted_sources(spark, docs, "")
    words = Counter()
    for r in mixed.collect():
        assert r["text"] == rows[r["doc_id"]][1]
        words[r["source"]] += len(r["text"].split())
    # Source b weighs twice as much as a.
    assert mixed.columns == docs.columns and 1.9 < words["b"] / words["a"] < 2.1
    placed = corpus_pipeline.training_shards(spark, mixed, "").collect()
    sizes = Counter(r["shard"] for r in placed)
    assert set(sizes) == set(range(corpus_pipeline.SHARDS)) and max(sizes.values()) - min(sizes.values()) <= 1
