"""From raw documents to balanced training shards.

Rejects low-quality documents, keeps one of each group of near duplicates,
removes documents that hold benchmark passages, mixes the sources to their
target weights and divides the result into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read, stored
from rollbook.llm.decontamination import without_benchmark
from rollbook.llm.mixing import mixed_documents
from rollbook.llm.near_duplicates import one_of_each_group
from rollbook.llm.quality_rules import good_documents
from rollbook.llm.sharding import with_shards


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_benchmark(docs, read(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_shards(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
