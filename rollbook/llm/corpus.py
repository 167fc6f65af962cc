"""Shared steps of the corpus jobs: reading tables, writing intermediate tables, stable summaries of spans."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import checkpoint_dir
from rollbook.sources.tables import table_path

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The copy outlives lost executors, is computed once however often it is
    used, and has a known size, so Spark broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def keep_rows(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids`` (``left_semi``) or isn't (``left_anti``).

    The ids form the hash table, so the texts are never sorted.
    """
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", how).select(docs.columns)


def joined_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` for an array of (kind, start, end), by start, then in the order of ``kinds``."""
    place = lambda s: F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(keyed), text), ",")


def span_summary(rows: DataFrame, base: tuple[str, ...], kinds: tuple[str, ...], *more: str) -> DataFrame:
    """(doc_id, n_<kind> for each base kind, base_sha256, spans, and the columns ``more``) of rows with ``spans`` and ``base_spans``."""
    count = lambda k: F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    digest = F.sha2(joined_spans(F.col("base_spans"), kinds), 256).alias("base_sha256")
    return rows.select("doc_id", *[count(k) for k in base], digest, joined_spans(F.col("spans"), kinds).alias("spans"), *more)
