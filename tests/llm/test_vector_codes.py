"""Vector codes against whole-number arithmetic in plain Python; the vectors are made up."""

from __future__ import annotations

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm import queries, vector_codes


def _plain(vectors, size=256, rounds=4):
    """Code and error per id, and the codebooks, by the definition; ``vectors`` maps ids to lists."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // 4
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(4)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:size]] for p in range(4)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(4):
            members = defaultdict(list)
            for parts in cut.values():
                members[near(parts[p], books[p])[1]].append(parts[p])
            books[p] = [
                tuple(sum(c) // len(members[k]) for c in zip(*members[k], strict=True)) if k in members else e
                for k, e in enumerate(books[p])
            ]
    found = {i: [near(parts[p], books[p]) for p in range(4)] for i, parts in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in x), sum(d for d, _ in x)) for i, x in found.items()}, books


def test_products_are_exact_beyond_float64():
    rng = np.random.default_rng(1)
    for top in (1 << 10, 1 << 29, 1 << 30):
        a, b = (rng.integers(-top, top, (n, 7)) for n in (20, 9))
        assert vector_codes.exact_products(a, b).tolist() == [[sum(x * y for x, y in zip(r, s, strict=True)) for s in b.tolist()] for r in a.tolist()]


@pytest.mark.parametrize("spread", [1.0, 30000.0])
def test_codes_equal_plain_arithmetic(spark, spread):
    rng = np.random.default_rng(2)
    rows = [(i, v, "old") for i, v in enumerate((rng.normal(size=(300, 8)) * spread).tolist())]
    rows += [(1000 + i, rows[0][1], "old") for i in range(200)]
    bad = [(-1, None, ""), (-2, [1.0] * 7 + [None], ""), (-3, [math.nan] * 8, ""), (-4, [-math.inf] * 8, "")]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, code string").repartition(3)
    codes, books = vector_codes.compress(df)
    expected, plain = _plain({r[0]: r[1] for r in rows})
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert books.entries.tolist() == [[list(e) for e in b] for b in plain]
    near = books.decode(expected[0][0])
    assert len(near) == 8


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5, 0.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_codes.compress(one)[0].collect()] == [(1, "00000000", 0)]
    assert vector_codes.compress(one.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress(one.selectExpr("vec_id", "transform(embedding, x -> x + 1e12D) as embedding"))


def test_query_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = queries.read(spark, folder, "embeddings").collect()
    kept = [r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    expected, books = _plain({r["vec_id"]: r["embedding"] for r in kept})
    by_label = defaultdict(int)
    for r in kept:
        by_label[r["label"]] += expected[r["vec_id"]][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = queries.compressed_vectors(spark, folder).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (r["vec_id"], *expected[r["vec_id"]], by_label[r["label"]], digest) for r in kept
    )
