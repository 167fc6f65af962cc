"""A manifest of a corpus as a hash tree, with a proof for every document.

Every document is a leaf. The leaves of a source, in the order of their ids,
are hashed in runs of 16 up to the source's root, and the sources' roots in the
same way up to the root of the corpus. A document can then be tested with the
hashes beside its way to the root alone.

A leaf's place is a rank query, so documents aren't sorted: each source keeps
the ids it holds as 64-bit words, one bit an id, and only words with a
document in them. A running count over the words is the directory; the bits
below a document's own complete its rank. A run is then a group of equal
(source, place / 16), and every level is one such grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import stored
from rollbook.operators.ids import sequence_numbers
from rollbook.operators.scan import running

RUN = 16  # nodes hashed together
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def field(value: Column) -> Column:
    """Length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(text: str) -> Column:
    """The hash of a document whose text stands in the column ``text``."""
    return F.sha2(F.concat(*[field(F.col(text if f == "text" else f)) for f in FIELDS]), 256)


def joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, doc_id, ...) with each one's ``slot`` in its tree and the tree's ``size``.

    Null ids come first. Rows that repeat an id stand side by side, ordered by their hashes.
    """
    none = -(1 << 57) - 1  # below the word of the least possible id
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(none)))
    leaves = leaves.withColumn("bit", F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int"))
    words = leaves.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count("*").alias("n"))
    directory = stored(running(words, ["tree", "word"], {"before": ("sum", "n", False)}), "directory")
    trees = directory.groupBy("tree").agg(F.min("before").alias("start"), F.sum("n").alias("size"))
    directory = directory.join(trees, "tree").select("tree", "word", "bits", "size", (F.col("before") - F.col("start")).alias("before"), (F.col("n") > F.bit_count("bits")).alias("repeats"))
    rows = leaves.join(directory, ["tree", "word"])
    columns = [*[c for c in leaves.columns if c not in ("word", "bit")], "size"]
    ranked = rows.where("not repeats").select(*columns, F.expr("before + bit_count(bits & ~shiftleft(-1L, bit))").alias("slot"))
    if directory.where("repeats").isEmpty():
        return ranked
    # One bit can't hold several rows, so the few words that repeat an id number theirs one by one.
    order = ["tree", "word", F.col("doc_id").asc_nulls_first(), "leaf", "received_leaf", "row"]
    numbered = stored(sequence_numbers(rows.where("repeats").withColumn("row", F.monotonically_increasing_id()), order), "repeated-ids")
    first = numbered.groupBy("tree", "word").agg(F.min("seq").alias("first"))
    return ranked.union(numbered.join(first, ["tree", "word"]).select(*columns, (F.col("before") + F.col("seq") - F.col("first")).alias("slot")))


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and the root of each tree.

    ``nodes`` has ``tree``, ``slot``, ``size`` (nodes in the tree), ``digest``
    and ``item``, which is kept with the lowest level. A tree that is down to
    one node passes through the levels that others still need.
    """
    levels = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("slot", "digest", "item")))
        runs = stored(nodes.groupBy("tree", F.expr(f"slot div {RUN}").alias("run"), "size").agg(members.alias("nodes")), "runs")
        levels.append(runs)
        above = F.when(F.col("size") == 1, F.col("nodes")[0]["digest"]).otherwise(F.sha2(joined(F.col("nodes")), 256))
        size = F.expr(f"(size + {RUN - 1}) div {RUN}")
        nodes = runs.select("tree", F.col("run").alias("slot"), size.alias("size"), above.alias("digest"), F.lit(None).cast("string").alias("item"))
        if runs.where(F.col("size") > RUN).isEmpty():
            return levels, nodes


def descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Each lowest node's ``digest`` and ``item``, with its way to the root: the hashes left and right of it on every level.

    ``roots`` has ``tree``, ``subroot`` and ``path``, the way on from the tree's root.
    """
    above = roots.select("tree", F.lit(0).cast("long").alias("run"), "subroot", "path")
    for runs in reversed(levels):
        beside = F.struct(joined(F.slice("nodes", F.lit(1), F.col("i"))).alias("left"), joined(F.slice("nodes", F.col("i") + 2, F.lit(RUN))).alias("right"))
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(beside), F.col("path")))
        nodes = runs.join(above, ["tree", "run"]).select("*", F.posexplode("nodes").alias("i", "node"))
        above = nodes.select("tree", F.col("node.slot").alias("run"), "subroot", path.alias("path"), F.col("node.digest").alias("digest"), F.col("node.item").alias("item"))
    return above


def verified_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """A row per document: its hashes in the tree of ``docs``, and whether the text it arrived with is the recorded one.

    ``received`` names the column with the text to test. Returns ``doc_id``,
    ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (a hash of
    all hashes beside its way to the root), ``folded_root`` (the root that the
    received text leads to) and ``verified``.

    Nulls in any column are values of their own, null sources form a source
    that comes first, and repeated rows are leaves of their own. Extra columns
    are ignored. An empty table gives no rows.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(docs.select(source.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf("text").alias("leaf"),
                                (leaf(received) if received != "text" else F.lit(None).cast("string")).alias("received_leaf")), "leaves")
    item = F.struct("doc_id", "received_leaf")
    levels, subroots = climb(placed(leaves).select("tree", "slot", "size", F.col("leaf").alias("digest"), item.alias("item")))
    subroots = stored(subroots, "subroots")
    nodes = sequence_numbers(subroots.select(F.col("tree").alias("source"), F.col("digest").alias("subroot")), ["source"])
    top, roots = climb(nodes.select(F.lit("").alias("tree"), (F.col("seq") - 1).alias("slot"), F.lit(subroots.count()).cast("long").alias("size"),
                                    F.col("subroot").alias("digest"), F.struct("source", "subroot").alias("item")))
    root = roots.first()
    start = roots.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<struct<left string, right string>>").alias("path"))
    sources = descend(top, start).select(F.col("item.source").alias("tree"), F.col("item.subroot").alias("subroot"), "path")
    received_leaf = F.coalesce("item.received_leaf", "digest")
    folded = F.aggregate("path", received_leaf, lambda below, p: F.sha2(F.concat(p["left"], below, p["right"]), 256))
    proof = F.sha2(F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), ""), 256)
    rows = descend(levels, sources).select(
        F.col("item.doc_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"), proof.alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
