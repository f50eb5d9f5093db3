"""The operators applied to the tables of a folder, with one compact row per document or vector.

Each function takes a Spark session and the folder and covers the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    chunk_dedup,
    decontamination,
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    minhash,
    mixing,
    sharding,
    suffix_dedup,
    token_counts,
    vector_codes,
)
from tarmac.llm.store import read

SHARDS = 24


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts and equal source mixture."""
    text = F.coalesce("text", F.lit(""))
    narrow = read(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.stratified_shards(narrow, SHARDS, identity=("doc_id", "text_crc32")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because ten documents or more hold them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture with source weights 1, 2, 3, ... takes from every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    size = mixing.count_words(F.col("text"))
    return mixing.mixture(docs).select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in 13-word passages of benchmark items."""
    found = decontamination.benchmark_matches(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    items = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def token_lengths(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096.

    ``model_path`` is a SentencePiece model; by default the 32,000-piece BPE
    vocabulary in the folder that the environment variable TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, tables_dir, "documents")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_counts.token_count(spark, F.col("text"), model_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from training."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = language_id.train(docs.where(~held_out))
    found = language_id.language(network, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages found elsewhere too, with the bytes that removing copies would save.

    Documents without such passages are not listed. What occurs for the first
    time, by document id, is repeated but not removable.
    """
    found = chunk_dedup.repeated_passages(read(spark, tables_dir, "documents"))
    size = F.col("last") - F.col("first") + 1
    removed = F.aggregate("copies", F.lit(0), lambda total, x: total + x["last"] - x["first"] + 1)
    return found.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_passages"),
        F.sum(size).alias("n_repeated"),
        F.sum(removed).alias("n_removed"),
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"),
    )


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs, width=400)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.9 or more."""
    return embedding_dedup.similar_vectors(read(spark, tables_dir, "embeddings"), similarity=0.9)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors, and the summed error of each label."""
    codes, books = vector_codes.compress(read(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
