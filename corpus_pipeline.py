"""From raw documents to training shards.

Five stages, each a function of (session, documents, tables folder). All but
the last return documents with their original columns, so stages can be left
out or repeated. ``run`` writes every stage's result to the shared work folder
and reads it again, so a lost executor never takes a run back by more than a
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, language_id, minhash, mixing, sharding
from tarmac.llm.store import column, read, stored

#: Shards written for training.
SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters; a missing ``lang`` is filled in.

    The classifier learns from the documents that state their language. If none
    does, a missing ``lang`` becomes ``und``. Its predictions only fill in ``lang``;
    which documents stay depends on letters alone.
    """
    found = language_id.language(language_id.train(docs), F.col("text"))
    labelled = docs.where(language_id.has_letters(F.col("text"))).withColumn("found", found)
    return labelled.withColumn("lang", F.coalesce("lang", "found.lang")).select(*[column(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    matched = decontamination.benchmark_matches(docs, read(spark, tables_dir, "benchmark"), slack=0)
    return matched.where(~decontamination.contaminated()).select(*[column(c) for c in docs.columns])


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of words."""
    return mixing.repeated(mixing.mixture(docs)).select(*[column(c) for c in docs.columns])


def training_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``; every shard has the same mixture of sources."""
    return sharding.stratified_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated),
    ("source_mix", weighted_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
