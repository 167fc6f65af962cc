"""An index of every word in the record tables, to find records without reading the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.quality import fold_name
from rollbook.session import scratch_path
from rollbook.sources.tables import read_records
from rollbook.specs import ALL_SPECS, TableSpec

# Runs of letters, combining marks and numbers.
TERM = r"[\p{L}\p{M}\p{N}]+"
ASCII = r"^[\x00-\x7F]*\z"


def terms(folded: Column) -> Column:
    return F.regexp_extract_all(folded, F.lit(TERM), F.lit(0))


def table_terms(records: DataFrame, spec: TableSpec) -> DataFrame:
    """(term, table_name, key_value, occurrences) over all text cells of one table, keys included.

    Case and the encoding of accents don't matter to a term. Rows that share a
    key, or have none, count together.
    """
    # A line break belongs to no term, so a row's cells can be read as one text.
    texts = records.select(F.lit(spec.stored).alias("table_name"), F.col(spec.key).alias("key_value"), F.concat_ws("\n", *spec.text_columns).alias("text"))
    # Only text beyond ASCII needs Unicode folding, which runs in Python.
    plain = texts.where(F.col("text").rlike(ASCII)).withColumn("text", F.lower("text"))
    other = texts.where(~F.col("text").rlike(ASCII)).withColumn("text", fold_name("text"))
    found = plain.union(other).select(F.explode(terms(F.col("text"))).alias("term"), "table_name", "key_value")
    return found.groupBy("term", "table_name", "key_value").agg(F.count("*").alias("occurrences"))


def write_search_index(tables: dict[str, DataFrame], path: str) -> None:
    """Write the index of all tables, sorted by term: a look-up skips every file and block whose range of terms leaves the word out."""
    order = ["term", "table_name", "key_value"]
    index = reduce(DataFrame.union, [table_terms(tables[spec.name], spec) for spec in ALL_SPECS])
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


def find_records(index: DataFrame, words: str) -> DataFrame:
    """(table_name, key_value, occurrences) of the records that hold every word of ``words``; none without a word."""
    folded = index.sparkSession.range(1).select(fold_name(F.lit(words)).alias("text"))
    wanted = folded.select(F.array_distinct(terms(F.col("text")))).first()[0]
    hits = index.where(F.col("term").isin(wanted)).groupBy("table_name", "key_value")
    return hits.agg(F.count("*").alias("found"), F.sum("occurrences").alias("occurrences")).where(F.col("found") == len(wanted)).drop("found")


def record_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index to a new folder and return it."""
    path = f"{scratch_path(spark, 'search-index')}/terms"
    write_search_index({spec.name: read_records(spark, tables_dir, spec) for spec in ALL_SPECS}, path)
    return spark.read.parquet(path)
