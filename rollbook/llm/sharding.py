"""Balanced shards of a corpus, cut at equal shares of its bytes.

Documents are ordered by text and id and dealt to range partitions. The
partitions' byte totals give every partition its place in the corpus, running
sums inside a partition give every document its own, and the corpus is cut
where a share of all bytes is reached. Shards are contiguous in that order, so
equal texts lie side by side: a cut moves to the edge of their group when that
shifts it by no more than a small part of a shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import read, stored

SHARDS = 8
SLACK = 0.01  # part of a shard by which a cut may move to keep equal texts together


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


@dataclass(frozen=True)
class Cut:
    """Where a shard starts: its first document in the order, and how many rows come before it."""

    text_key: int
    doc_id: int
    row: int


def positions(docs: DataFrame) -> DataFrame:
    """Each document's ``size``, and the bytes (``start``) and rows (``row``) before it in the corpus."""
    rows = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text()) + 1).cast("long").alias("size"),
                    F.crc32(text()).alias("text_crc32"), F.xxhash64(text()).alias("text_key")), "sizes")
    # Written before it is used twice: a second range shuffle would sample other bounds.
    ranged = stored(rows.repartitionByRange("text_key", "doc_id").withColumn("part", F.spark_partition_id()), "ranged")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")
    )
    inside = Window.partitionBy("part").orderBy("text_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(stored(totals, "totals"), "part").select(
        "doc_id", "size", "text_crc32", "text_key",
        (F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")).alias("start"),
        (F.col("rows_before") + F.count("*").over(inside) - 1).alias("row"),
    )


def cuts(placed: DataFrame, shards: int) -> list[Cut]:
    """The first document of every shard but the first; the result is as long as the number of shards."""
    total = placed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    share = total / shards
    number = F.floor(F.col("start") * shards / F.lit(total))
    firsts = placed.groupBy(number.alias("shard")).agg(F.min(F.struct("row", "start", "text_key", "doc_id")).alias("at")).where("shard > 0").select("shard", "at.*").collect()
    same = placed.where(F.col("text_key").isin([c.text_key for c in firsts])).groupBy("text_key")
    edges = {g.text_key: g for g in same.agg(
        F.min(F.struct("row", "start", "doc_id")).alias("low"), F.max(F.struct("row", (F.col("start") + F.col("size")).alias("end"), "doc_id")).alias("high")).collect()}
    out = []
    for c in sorted(firsts, key=lambda c: c.shard):
        low, high = edges[c.text_key].low, edges[c.text_key].high
        goal = c.shard * share
        choices = [(abs(low.start - goal), Cut(c.text_key, low.doc_id, low.row)), (abs(high.end - goal), Cut(c.text_key, high.doc_id + 1, high.row + 1))]
        distance, edge = min(choices, key=lambda x: x[0])
        out.append(edge if distance <= SLACK * share or low.row == c.row else Cut(c.text_key, c.doc_id, c.row))
    return out


def count_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [c.cast("int") for c in conditions], F.lit(0))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and its place (``slot``) there.

    The size is the text's UTF-8 bytes and 1 for its end. A null text counts as
    an empty one. Repeated rows each take a slot. Shards can stay empty when
    there are few documents; an empty table gives an empty result.
    """
    placed = stored(positions(docs), "positions")
    first = cuts(placed, shards)
    shard = count_of([F.col("row") >= c.row for c in first])
    starts = F.array(*[F.lit(r).cast("long") for r in [0, *(c.row for c in first)]])
    return placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("row") - starts[shard]).alias("slot"))


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with a column ``shard``, which replaces one of that name.

    The shards are those of :func:`assign_shards`. Documents are compared with
    the few cuts where they are, so texts aren't moved. Rows that repeat an id
    and its text go to one shard.
    """
    key = F.xxhash64(text())
    after = [(key > c.text_key) | ((key == c.text_key) & (F.col("doc_id") >= c.doc_id)) for c in cuts(stored(positions(docs), "positions"), shards)]
    return docs.withColumn("shard", count_of(after))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return assign_shards(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
