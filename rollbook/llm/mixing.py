"""Mixing sources to target weights, by capped water-filling.

A mix asks for so many words from each source, in proportion to its weight.
No source is repeated more than a given number of epochs: one whose share
would go beyond that is clamped there, and its excess goes to the others by
weight, until no share is too large. Documents are then taken whole: as often
as the target covers the whole source, and once more in a seeded order until
the rest of the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import WORD, read, stored

SHARE = 1.5
EPOCHS = 2
WEIGHTS = (3, 1, 2)
SEED = 17
BUCKET_BITS = 12  # a source's seeded order is searched in two steps, over 4096 buckets and inside one of them


def seeded() -> Column:
    """A document's place in the seeded order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col("doc_id").cast("long")), 1)


def word_count() -> Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code point order and null last, the listed weights over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)])


def targets(sources: DataFrame, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """Add ``target`` to a row per source with ``source_size`` and ``weight``.

    Sources are clamped in the order in which a rising water level reaches
    their caps. What is left when a source's turn comes, spread over the
    weights still open, is its level; the first source that this level doesn't
    fill sets the level of all that stay open.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    turn = Window.orderBy((F.col("cap") / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    earlier, every = turn.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = sources.withColumn("cap", cap).withColumn("level", left / open_weight)
    level = level.withColumn("level", F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(every))
    return level.withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))).drop("cap", "level")


def mixing_plan(sized: DataFrame) -> DataFrame:
    """A row per source: its size and target, and which documents it gives how often.

    ``whole`` copies go to every document, and one more to those whose place in
    the seeded order is ``last`` or earlier.
    """
    sources = cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = targets(sources).withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = stored(plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    bucket = F.shiftright("place", 63 - BUCKET_BITS)
    words = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    edge = stored(
        words.join(plan, same(words, plan)).where("before <= rest and rest < before + words").select(words["source"], "bucket", "before", "rest"), "edges")

    inside = Window.partitionBy(sized["source"]).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    near = sized.join(edge, same(sized, edge) & (bucket == edge["bucket"]))
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    last = near.select(sized["source"], "bucket", F.when(middle <= F.col("rest"), F.col("place")).alias("place")).groupBy("source").agg(
        F.coalesce(F.max("place"), F.shiftleft(F.first("bucket"), 63 - BUCKET_BITS) - 1).alias("last"))
    return stored(plan.join(last, same(plan, last), "left").select(
        plan["source"], "source_size", "target", "whole", F.coalesce("last", F.lit(-1).cast("long")).alias("last")), "plan")


def sized_documents(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
    return stored(rows.withColumn("place", seeded()), "sizes")


def copies() -> Column:
    return (F.col("whole") + (F.col("place") <= F.col("last")).cast("long")).cast("int")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """A row per document: its ``size`` in words, its source's size and target, and the words ``taken``.

    A null text has no words. Documents without a source form a source of their
    own. Repeated rows are separate documents that are taken alike. An empty
    table gives an empty result.
    """
    sized = sized_documents(docs)
    plan = mixing_plan(sized)
    return sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    plan = mixing_plan(sized_documents(docs)).select(F.struct(F.col("source").alias("name"), "whole", "last").alias("_plan"))
    taken = F.col("_plan.whole") + (seeded() <= F.col("_plan.last")).cast("long")
    mix = docs.join(plan, F.col("source").cast("string").eqNullSafe(F.col("_plan.name")))
    return mix.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), taken))).where("_copy > 0").select(*docs.columns)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to 150% of their words, no source repeated more than twice."""
    return mixed_sizes(read(spark, tables_dir, "documents"))
