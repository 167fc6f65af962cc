"""Finding benchmark passages in training documents.

A window of the benchmark item's own size slides over every document. Windows
and items get 64-bit SimHash fingerprints of their word shingles. The item
fingerprints are indexed in five blocks, each under all values that differ in
up to three bits: two fingerprints with at most 19 different bits agree that
closely in at least one block, so the lookup finds every pair within this
radius. The pairs found are then compared exactly, as bags of shingles.

A window can only be similar enough if most of its shingles occur in items of
its size. Those are counted first, which leaves a few windows around each
passage, and windows of equal words are fingerprinted once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import WORD, keep_rows, let, read, stored

WIDTH = 5
PERCENT = 80
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and number of bits
BLOCK_BITS = 3  # differing bits that the index bridges in a block
RADIUS = len(BLOCKS) * (BLOCK_BITS + 1) - 1


def shingles(text: Column, width: int) -> Column:
    """Hashes of the text's word shingles in order; null under ``width`` words."""
    gram = lambda words, i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    every = lambda words: F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: gram(words, i)))
    return let(F.regexp_extract_all(F.lower(text.cast("string")), F.lit(WORD), F.lit(0)), every)


def fingerprints(bags: DataFrame, key: str) -> DataFrame:
    """SimHash of each bag of ``grams``: a bit is set where it is set in most of the hashes."""
    each = bags.select(key, F.explode("grams").alias("gram"))
    counts = each.groupBy(key).agg(F.count("*").alias("n"), *[F.sum(F.shiftright("gram", b).bitwiseAND(1)).alias(f"b{b}") for b in range(64)])
    bit = lambda b: F.when(2 * F.col(f"b{b}") > F.col("n"), F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(0).cast("long")
    return counts.select(key, reduce(Column.bitwiseOR, [bit(b) for b in range(64)]).alias("print"))


def blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks: their number and their value."""
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, at).bitwiseAND((1 << n) - 1).alias("value")) for i, (at, n) in enumerate(BLOCKS)])


def close_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """(window, item_id) wherever the fingerprints differ in at most ``RADIUS`` bits."""
    flips = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << max(n for _, n in BLOCKS)) - 1).cast("long")), lambda x: F.bit_count(x) <= BLOCK_BITS)
    index = items.select("item_id", F.col("print").alias("item_print"), F.explode(blocks("print")).alias("at")).select(
        "item_id", "item_print", "at.block", F.col("at.value").alias("own"), F.explode(flips).alias("flip"))
    index = index.select("item_id", "item_print", "block", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
    asked = windows.select("window", "print", F.explode(blocks("print")).alias("at")).select("window", "print", "at.*")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return asked.join(index, ["block", "value"]).where(near).select("window", "item_id").distinct()


def leading_windows(docs: DataFrame, items: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, first, size, grams): windows that begin with an item's shingle and hold enough of such shingles.

    Moving a window's start to the next shingle of the item never makes it less similar, so no other start is needed.
    """
    known = stored(items.select(F.explode("grams").alias("gram"), F.size("grams").alias("size")).distinct(), "item-shingles")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = texts.select("doc_id", F.posexplode_outer(shingles(F.col("text"), width)).alias("first", "gram")).join(known, "gram")
    spots = met.groupBy("doc_id", "size").agg(F.array_sort(F.collect_set("first")).alias("at"))
    needed = F.ceil(F.col("size") * percent / 100).cast("int")
    starts = F.filter("at", lambda p, i: F.get("at", i + needed - 1) < p + F.col("size"))
    starts = stored(spots.select("doc_id", "size", starts.alias("starts")).where(F.size("starts") > 0), "starts")
    again = texts.join(starts.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    grams = again.select("doc_id", shingles(F.col("text"), width).alias("grams"))
    return grams.join(starts, "doc_id").select("doc_id", "size", "grams", F.explode("starts").alias("first")).select(
        "doc_id", "size", "first", F.slice("grams", F.col("first") + 1, F.col("size")).alias("grams"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Passages of ``docs`` that repeat an item of ``benchmark`` (``item_id``, ``text``).

    Returns a row for each document and item found there: ``doc_id``,
    ``item_id``, ``first_word`` and ``n_words`` of the most similar passage, and
    its ``similarity``, the weighted Jaccard similarity of the shingle bags.
    Clean documents have no row. Words are compared in lower case. Texts and
    items that are null or shorter than ``width`` words match nothing; an empty
    table gives an empty result. Rows that repeat an id count as one.
    """
    items = stored(benchmark.select("item_id", shingles(F.col("text"), width).alias("grams")), "items").where("grams is not null")
    windows = stored(leading_windows(docs, items, width, percent).withColumn("window", F.xxhash64("grams")), "windows")
    bags = windows.groupBy("window").agg(F.first("grams").alias("grams"))
    close = close_items(fingerprints(bags, "window"), fingerprints(items, "item_id"))

    counted = lambda rows, key: rows.select(key, F.explode("grams").alias("gram")).groupBy(key, "gram").agg(F.count("*").alias("n"))
    ours, theirs = counted(bags, "window"), counted(items, "item_id").withColumnRenamed("n", "m")
    common = close.join(ours, "window").join(theirs, ["item_id", "gram"]).groupBy("window", "item_id").agg(F.sum(F.least("n", "m")).alias("common"))
    length = items.groupBy("item_id").agg(F.max(F.size("grams")).alias("item_size"))
    of_items = common.join(length, "item_id")
    every = F.size("grams") + F.col("item_size") - F.col("common")
    found = windows.join(of_items, "window").where(100 * F.col("common") >= percent * every).withColumn("similarity", F.col("common") / every)
    best = F.max(F.struct("similarity", (-F.col("first")).alias("back"), F.size("grams").alias("n"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), (F.col("best.n") + width - 1).alias("n_words"), "best.similarity")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return keep_rows(docs, benchmark_passages(docs, benchmark, width, percent), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
