"""Every corpus operator against a brute-force version, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    chunk_dedup,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    minhash,
    mixing,
    sharding,
    suffix_dedup,
    token_counts,
)
from tarmac.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, row string, shard string"


def _words(rng, n, stem="w"):
    return [f"{stem}{rng.randrange(4000)}" for _ in range(n)]


def _texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, repeats, odd characters, blanks and nulls."""
    rng = random.Random(3)
    passage = " ".join(_words(rng, 90, "Passage"))
    texts: list[str | None] = [None, "", "   ", "\n\n", "a", "no", "Ünïcode ▁ und  Leer \t zeichen", "ab " * 600, "ab " * 400, "x" * 3000]
    for _ in range(60):
        lines = [" ".join(_words(rng, rng.randrange(3, 40))) for _ in range(rng.randrange(1, 8))]
        if rng.random() < 0.3:
            lines.insert(rng.randrange(len(lines)), " All Rights Reserved. ")
        if rng.random() < 0.2:
            lines.append(" ".join(_words(rng, 5)) + " " + passage)
        texts.append("\n".join(lines))
    for text in texts[12:24]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts += [text, " ".join(words)]
    nul = "one two\x00 three \x00four five\x00six seven eight nine"
    return [*texts, "\x00", "abc\x00", "abc", "ab \x00", "ab ", nul, nul.replace("\x00", ""), nul.replace("\x00", " ")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return [(i, t, "xx", rng.choice(["hot", "hot", "hot", "b", None]), "clash", "old") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_shards_are_equal_and_hold_the_same_mixture(docs, none, rows):
    found = sharding.stratified_shards(docs, 5).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    for source in ("hot", "b", None):
        own = Counter(r["shard"] for r in found if r["source"] == source)
        assert max(own.values()) - min(own[s] for s in range(5)) <= 2
    again = sharding.stratified_shards(docs.repartition(7), 5).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in found} == {(r["doc_id"], r["shard"], r["slot"]) for r in again}
    assert sharding.stratified_shards(none, 5).count() == 0


def test_common_lines_go_and_others_stay_in_place(docs, none, rows):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    for r in line_dedup.drop_common_lines(docs, 4).collect():
        lines = (rows[r["doc_id"]][1] or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 4]
        assert (r["text"] or "") == "\n".join(kept)
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))
    assert line_dedup.drop_common_lines(none).count() == 0


def test_benchmark_passages_are_found_word_by_word(spark, docs, none, rows):
    long = rows[20][1].split()
    near = [*long[:5], long[6], long[5], *long[7:13]]
    items = [(0, " ".join(long[:15]).upper()), (1, rows[30][1][:60]), (2, "no"), (3, None), (4, "..."), (5, " ".join(near))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall(_lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    for r in found:
        words, hit, own = pattern.findall(_lower(rows[r["doc_id"]][1])), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    own |= names
        assert (r["n_words"], r["n_hit"], set(r["items"])) == (len(words), len(hit), own)
    assert "5" in next(r for r in found if r["doc_id"] == 20)["near_items"]
    assert decontamination.benchmark_matches(none, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_very_common_words_are_found(spark):
    """Texts and items of two words only, so that nearly every place is a candidate."""
    rng = random.Random(12)
    make = lambda n: " ".join(rng.choices(["the", "of"], k=n))
    texts = [make(n) for n in (900, 40, 12, 0, 300)] + ["the " * 500]
    items = [make(60) for _ in range(6)] + ["the " * 40, "of", "of the of"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = [(i, w[k : k + 13]) for i, w in enumerate(x.split() for x in items) for k in range(max(1, len(w) - 12))]
    for r in decontamination.benchmark_matches(table, benchmark).collect():
        words, hit, own = texts[r["doc_id"]].split(), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    own.add(str(item))
        assert (r["n_hit"], set(r["items"])) == (len(hit), own)


def test_portions_of_candidates_lose_no_match():
    rng = np.random.default_rng(13)
    text, items = rng.integers(0, 2, 400), [rng.integers(0, 2, n) for n in (30, 3, 9)]
    windows = decontamination._Windows(["a", "b", "c"], items, 5)
    width = 500
    keys = np.sort(text * width + 10 + np.arange(400))
    fits = lambda row, at: all(at + k < 400 and text[at + k] == word for k, word in enumerate(row) if word >= 0)
    expected = {(w, 10 + at) for w, row in enumerate(windows.rows) for at in range(400) if fits(row, at)}
    for portion in (1, 97, decontamination.CANDIDATES):
        found = [(w, at) for part in windows.found(keys, width, 0, portion) for w, at in zip(*map(np.ndarray.tolist, part), strict=True)]
        assert len(found) == len(expected) and set(found) == expected


def test_near_duplicates_equal_all_pairs(docs, none, rows):
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(r[1]))
        sets[r[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in range(5):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = minhash.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        (i, len(s), root[i], root[i] == i) for i, s in sets.items()
    }
    assert {r["doc_id"] for r in minhash.drop_near_duplicates(docs).collect()} == {i for i, r in root.items() if r == i}
    assert minhash.near_duplicates(none).count() == 0


def test_one_bucket_compared_in_many_blocks_loses_no_link(spark):
    """Rows drift from one text to another, so most pairs of the bucket are too far apart."""
    rng = random.Random(5)
    sets = {i: list(range(3 * i, 3 * i + 40)) for i in range(30)} | {100 + i: rng.sample(range(200), 30) for i in range(20)}
    shingles = spark.createDataFrame(list(sets.items()), "id long, shingles array<long>")
    members = shingles.selectExpr("1L bucket", "id", "size(shingles) n", "id component")
    members = members.union(members.selectExpr("2L", "id", "n", "component"))
    root = {i: 0 if i < 100 else i for i in sets}
    for block in (200, 1000, minhash.BLOCK):
        edges = minhash._links_in_buckets(members, shingles, 75, block)
        found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
        assert {i: found.get(i, i) for i in sets} == root
    one = members.withColumn("component", F.lit(0).cast("long"))
    assert minhash._links_in_buckets(one, shingles, 75).isEmpty()


def test_sets_are_compared_over_many_columns_at_a_time():
    sets = [np.arange(0, 9000), np.arange(1000, 10000), np.arange(20000, 29000), np.arange(0), np.arange(500, 9500)]
    found = minhash.linked_rows(np.array([0, 1, 2, 3, 0]), np.array([len(s) for s in sets]), np.concatenate(sets), 75)
    assert found.tolist() == [0, 0, 2, 3, 0]


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.1 * rng.standard_normal((20, 16)), base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    root = np.arange(len(units))
    for _ in range(5):
        root = np.array([root[row].min() for row in linked])
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.similar_vectors(table).collect()}
    assert found == {i: (linked[i].sum() - 1, root[i], root[i] == i) for i in range(len(units))} | {
        100 + i: (0, 100 + i, True) for i in range(len(odd))
    }


def test_similar_vectors_in_a_dense_group_are_found(spark):
    """All vectors have a cosine of about 0.8 with each other, planted pairs one of about 0.91."""
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    own = unit(rng.standard_normal((3000, 64)))
    own[1:600:2] = unit(0.56 * own[0:600:2] + 0.83 * own[1:600:2])
    vectors = unit(0.8**0.5 * unit(rng.standard_normal(64)) + 0.2**0.5 * own)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    linked = vectors @ vectors.T >= 0.9
    assert linked.sum() > len(linked) + 300
    root = np.arange(len(linked))
    for _ in range(8):
        root = np.array([root[row].min() for row in linked])
    found = embedding_dedup.similar_vectors(table, window=16).collect()
    assert np.mean([r["component_id"] == root[r["vec_id"]] for r in found]) > 0.998


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    # Two made-up languages that share no syllable.
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ent", "olg", "iff"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    train = spark.createDataFrame([(make(k), k) for k in ("aa", "bb") for _ in range(150)] + [(None, "aa"), ("kato", None)], "text string, lang string")
    network = language_id.train(train, per_label=100)
    tests = [(make(k), k) for k in ("aa", "bb") for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    table = spark.createDataFrame(tests, "text string, lang string")
    got = table.select("lang", language_id.language(network, F.col("text")).alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1 for r in got)
    assert language_id.train(train.limit(0)).labels == []


def test_mixture_meets_its_targets(docs, none, rows):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    targets, free, total = {}, {"b": 1, "hot": 2, None: 3}, sum(sizes.values())
    while free:
        left, weight = total - sum(targets.values()), sum(free.values())
        full = [k for k, w in free.items() if left * w / weight > 3 * sizes[k]]
        targets |= {k: 3 * sizes[k] for k in full} if full else {k: left * w / weight for k, w in free.items()}
        free = {k: w for k, w in free.items() if full and k not in full}
    mixed = mixing.mixture(docs).collect()
    taken = Counter()
    for r in mixed:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * len((r["text"] or "").split())
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.1)
    assert mixing.repeated(mixing.mixture(docs)).count() == sum(r["copies"] for r in mixed)
    assert mixing.mixture(none).count() == 0


def test_token_counts_equal_those_of_whole_texts(spark, docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in docs.select("doc_id", token_counts.token_count(spark, F.col("text"), path).alias("n")).collect():
        assert r["n"] == len(whole.encode(rows[r["doc_id"]][1] or ""))


def test_repeated_strings_are_removed_exactly(docs, none, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    found = suffix_dedup.remove_repeats(docs).collect()
    assert len(found) == len(rows) and sum(r["n_removed"] > 0 for r in found) > 10
    for r in found:
        text, gone = texts[r["doc_id"]], set()
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone |= set(range(i, i + 400))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), len(gone), runs)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_repeated_strings_in_long_texts(spark):
    rng = random.Random(11)
    shared, *own = ("".join(rng.choices("abcdefgh", k=n)) for n in (300_000, 150_000, 70_001, 400))
    texts = [f"{own[0]}0{shared}1", f"2{shared}3{own[1]}", f"{own[2]}4", "no" * 200_000]
    kept = [f"{own[0]}01", f"23{own[1]}", f"{own[2]}4", ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in suffix_dedup.remove_repeats(table).collect():
        text, left = texts[r["doc_id"]], kept[r["doc_id"]]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), len(text) - len(left), r["doc_id"] != 2)
        assert r["kept_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_repeated_strings_are_sought_in_little_memory():
    rng = random.Random(12)
    long = rng.randbytes(1_500_000).hex()
    short = [long[i : i + 3000] for i in range(0, len(long), 3000)]
    runs, windows = suffix_dedup._runs(400).func, suffix_dedup._window_hashes(400).func
    few = pa.array([[{"first": 5, "last": 9}]])
    for work, *columns in ((runs, pa.array([long])), (runs, pa.array(short)), (windows, pa.array([long]), few)):
        tracemalloc.start()
        work(*columns)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40 << 20


def test_shared_passages_are_found_and_one_copy_stays(spark, none):
    rng = random.Random(8)
    passage = " ".join(_words(rng, 60, "shared"))
    texts = [" ".join(_words(rng, 100, f"own{i}x")) for i in range(12)]
    table = spark.createDataFrame(
        [(i, f"{t[:300]} {passage} {t[300:]}" if i < 5 else t) for i, t in enumerate(texts)] + [(20, None), (21, "")],
        "doc_id long, text string",
    )
    assert {r["doc_id"] for r in chunk_dedup.repeated_passages(table).collect()} == set(range(5))
    left = {r["doc_id"]: r["text"] for r in chunk_dedup.drop_repeated_passages(table).collect()}
    assert passage in left[0] and len(left) == 14
    assert all(len(left[i]) < len(texts[i]) + 0.4 * len(passage) for i in range(1, 5))
    assert all(left[i] == texts[i] for i in range(5, 12))
    assert chunk_dedup.drop_repeated_passages(none).count() == 0


def test_one_copy_of_adjoining_passages_stays(spark):
    rng = random.Random(9)
    whole, new = (" ".join(_words(rng, 400, stem)) for stem in ("old", "new"))
    cuts, places = (chunk_dedup.chunk_starts(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)])) for t in (whole, new))
    a, b, c, d, e = cuts[:: len(cuts) // 5][:5]  # passages of whole chunks, so that two repeats adjoin
    phrase = new[places[20] - 40 : places[21] + 1]
    texts = [whole[a:c], whole[b:d], whole[c:e], phrase, new, new]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in chunk_dedup.drop_repeated_passages(table).collect()}
    assert left[0] == texts[0] and left[3] == phrase and left[4] == new
    assert whole[c:d] in left[1] and whole[d:e] in left[2]
    assert len(left[1]) < d - c + 100 and len(left[2]) < e - d + 100
    assert len(left[5]) < 0.2 * len(texts[5])


def test_one_word_repeated_is_a_passage(spark):
    rng = random.Random(10)
    words = ["no", "yes", "word", "again", "seven", "letters", "elevenbytes"]
    texts = [f"{' '.join(_words(rng, 50))} {' '.join([word] * 80)} {' '.join(_words(rng, 50, '='))}" for word in words for _ in range(2)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in chunk_dedup.repeated_passages(table).collect()} == set(range(len(texts)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (3, 99), (99, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {99: 3}
