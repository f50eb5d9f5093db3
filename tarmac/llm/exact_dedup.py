"""Exact duplicate documents by Grace hashing.

Rows are partitioned by a hash of their text until every partition fits a hash
table in memory. The table is a Python dict: it probes open addresses and
compares whole keys, so different texts never merge, whatever their hashes. The
first pass runs where the rows lie and leaves one row of each text per table, so
a text that fills a third of the corpus crosses the network once per task. Every
pass is written to the shared folder; partitions that overflow their table are
partitioned again, by another hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tarmac.llm.store import column, restored, stored, whole_row

#: Bytes of distinct texts in one hash table.
TABLE_BYTES = 32 << 20

_ENTRY_BYTES = 100
_BATCH_BYTES = 8 << 20
_SPACE = b" \t\n\x0b\x0c\r"

Batches = Iterator[pa.RecordBatch]


def _linked(table_bytes: int, go_on: bool) -> Callable[[Batches], Batches]:
    """A function that links every row of a partition to the first row with its content (``first_id``).

    A full table is emptied before the next text. The texts of such a partition, or of
    all if ``go_on``, follow as rows of their own: they are to be compared further.
    """

    def contents(table: dict[bytes, int], schema: pa.Schema) -> Batches:
        ids: list[int] = []
        texts: list[bytes] = []
        room = 0

        def batch() -> pa.RecordBatch:
            known = {"row_id": pa.array(ids, pa.int64()), "first_id": pa.array(ids, pa.int64()), "content": pa.array(texts, pa.binary())}
            return pa.record_batch([known.get(f.name, pa.nulls(len(ids), f.type)) for f in schema], schema=schema)

        for content, row in table.items():
            ids.append(row)
            texts.append(content)
            room += len(content)
            if room >= _BATCH_BYTES:
                yield batch()
                ids, texts, room = [], [], 0
        if ids:
            yield batch()

    def link(batches: Batches) -> Batches:
        table: dict[bytes, int] = {}
        size, open_end, schema = 0, go_on, None
        for batch in batches:
            firsts = []
            schema = pa.schema([*(f.with_nullable(True) for f in batch.schema), pa.field("first_id", pa.int64())])
            for row, text in zip(batch.column("row_id").to_pylist(), batch.column("content"), strict=True):
                content = (text.as_py() or b"").translate(None, _SPACE)
                first = table.get(content)
                if first is None:
                    if size >= table_bytes:
                        open_end = True
                        yield from contents(table, schema)
                        table, size = {}, 0
                    first = table[content] = row
                    size += len(content) + _ENTRY_BYTES
                firsts.append(first)
            columns = [pa.nulls(len(firsts), f.type) if f.name == "content" else batch.column(f.name) for f in batch.schema]
            yield pa.record_batch([*columns, pa.array(firsts, pa.int64())], schema=schema)
        if open_end and table:
            yield from contents(table, schema)

    return link


def _compared(rows: DataFrame, table_bytes: int, go_on: bool) -> DataFrame:
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema]).add("first_id", LongType())
    return stored(rows.mapInArrow(_linked(table_bytes, go_on), schema), "equal-texts")


def _roots(texts: DataFrame, table_bytes: int) -> DataFrame:
    """For each row of ``texts`` (``row_id``, ``content``) the one that stands for its content (``root``)."""
    spark = texts.sparkSession
    roots, depth = None, 0
    while True:
        size = texts.agg(F.sum(F.octet_length("content") + _ENTRY_BYTES)).first()[0] or 0
        # Tables are half full on average, which leaves room for uneven partitions.
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + 2 * size // table_bytes)
        found = _compared(texts.repartition(parts, F.xxhash64(F.lit(depth), "content")), table_bytes, go_on=False)
        links = found.where(F.col("content").isNull()).select("row_id", F.col("first_id").alias("root"))
        if roots is None:
            roots = links
        else:
            later = links.select(F.col("row_id").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select("row_id", F.coalesce("next", "root").alias("root"))
        texts, depth = found.where(F.col("content").isNotNull()).select("row_id", "content"), depth + 1
        if texts.isEmpty():
            return roots


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``digest`` in place of the text.

    Texts are equal if they are identical without ASCII white space; ``digest`` is
    the SHA-256 of what remains, in hex. Of equal texts, the row with the most code
    points stays; ties go to the smallest ``id``, a null one last. A null text is
    empty. Rows that repeat another, id included, count as rows of their own, and
    one of them stays. Input columns named like a result give way to it. An empty
    table gives no rows.
    """
    others = [c for c in docs.columns if c.lower() != text.lower()]
    body = column(text)
    rows = docs.select(
        whole_row(docs.select(*[column(c) for c in others])),
        column(id).alias("id"),
        F.char_length(F.coalesce(body, F.lit(""))).alias("length"),
        F.monotonically_increasing_id().alias("row_id"),
        body.cast(BinaryType()).alias("content"),
    )
    found = _compared(rows, table_bytes, go_on=True)
    members = found.where(F.col("content").isNull()).drop("content")
    texts = found.where(F.col("content").isNotNull()).select("row_id", "content")
    place = F.struct(-F.col("length"), F.col("id").isNull(), "id", "row_id")
    tables = members.groupBy("first_id").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("best"))
    roots = stored(_roots(texts, table_bytes).withColumnRenamed("row_id", "first_id").join(tables, "first_id"), "text-groups")
    groups = roots.groupBy("root").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"))
    digests = texts.select(F.col("row_id").alias("root"), F.sha2("content", 256).alias("digest"))
    groups = groups.join(digests, "root").select("root", "group_size", "digest", F.col("best.id").alias("keep_id"), F.col("best.row_id").alias("keep_row"))
    decided = roots.select("first_id", "root").join(groups, "root").drop("root")
    results = {
        "keep_id": F.col("keep_id"),
        "group_size": F.col("group_size"),
        "kept": F.col("row_id") == F.col("keep_row"),
        "digest": F.col("digest"),
    }
    return members.join(decided, "first_id").select(*restored(others, results))
