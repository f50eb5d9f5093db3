"""Exact duplicates against a plain comparison of all texts; the texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from tarmac.llm import exact_dedup, queries

SCHEMA = "doc_id long, text string, lang string, row string, keep_id string"
_SPACE = str.maketrans("", "", " \t\n\x0b\x0c\r")


def _expected(rows):
    """Per row: text without space, id that stays, group size."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(_SPACE), []).append((-len(text or ""), doc_id is None, doc_id))
    return sorted(
        (str(doc_id), str(min(groups[key])[2]), len(groups[key]), hashlib.sha256(key.encode()).hexdigest())
        for doc_id, text in rows
        for key in [(text or "").translate(_SPACE)]
    )


def _found(df, digest="digest"):
    return sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r[digest]) for r in df.collect())


def _rows():
    rng = random.Random(5)
    texts = [None, "", " \n", "\x00", "a\x00", "a", "A", " ", "é è", "éè", "x" * 2_000_000, "x " * 2_000_000]
    texts += [" ".join(f"w{rng.randrange(9)}" for _ in range(4)) for _ in range(400)]
    texts += ["the same notice"] * 300 + ["thesame notice ", "the same notice"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 3000])
def test_equal_texts_meet_whatever_fits_in_a_table(spark, table_bytes):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "xx", "clash", "old") for i, t in rows], SCHEMA).repartition(5)
    found = exact_dedup.exact_duplicates(docs, table_bytes=table_bytes)
    assert found.columns == ["doc_id", "lang", "row", "keep_id", "group_size", "kept", "digest"]
    assert _found(found) == _expected(rows)
    assert found.where("kept").count() == found.select("digest").distinct().count()


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (7, "b"), (None, "c"), (None, "c")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _found(found) == _expected(rows)
    assert found.where("kept").count() == 3


def test_no_documents(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_covers_the_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in queries.read(spark, folder, "documents").select("doc_id", "text").collect()]
    assert _found(queries.exact_duplicate_documents(spark, folder), "text_sha256") == _expected(rows)
