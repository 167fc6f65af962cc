"""Near-duplicate documents by a chosen-path set similarity join.

Documents whose word-shingle sets have at least the wanted Jaccard similarity
are linked, and linked documents form groups.

1. Each text becomes a set of word shingles, reduced to minwise tokens (for
   the search) and a byte sketch (to estimate similarity). Equal sets are
   collapsed to the least document id before anything is compared.
2. Every tree deals the documents to nodes by one minwise token. Nodes that
   are too large for one task branch again by further tokens; a quarter of
   them branch twice, so that similar documents stay together somewhere. Two
   documents of similarity s share a first node with probability s in each
   tree, so eight trees miss a pair at 0.8 about three times in a million.
3. Nodes small enough for one task are compared exhaustively by sketch, with
   a generous threshold. Documents that may belong together are then compared
   on the full shingle sets of their whole texts, and only confirmed links
   count. Inside a group a document already reached is not compared again, so
   a thousand near copies give a thousand links, not half a million.

Large nodes often consist of near copies, which differ from what most of them
share (their core) in few places. Further tokens would hardly divide them. Two linked copies whose
differences have nothing in common are both linked to the copy nearest to the
core, because that one differs less than either. So all copies are dealt to
tasks that also hold the nearest one. Copies whose differences overlap branch by
minwise tokens of their differences alone, which divides them well. Both ways
take a fixed number of rows for each copy, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.components import components
from rollbook.llm.corpus import keep_rows, read, stored
from rollbook.llm.shingles import shingle_sets, slices

TREES = 8
LEVELS = 4
COPY_LEVELS = 1  # branchings by differences after the last token
DIFFERENCES = 4  # tokens of a copy's differences, in each tree
COORDINATES = 128
NODE_DOCS = 1_000  # a node with more documents, or more shingles, than this branches again
NODE_SHINGLES = 2_000_000
COPY, SURE_COPY = 0.4, 0.6  # shares of a node's core from which a document may be, or surely is, a near copy of it
# Estimated from 128 sketch bytes, a true similarity of 0.8 falls below 0.65 once in 50,000 pairs.
SLACK = 0.15

SKETCH = "doc_id long, n_shingles long, set_key binary, tokens array<int>, sketch binary"
LINKS = "u long, v long"

_SEEDS = np.random.default_rng(7).integers(1, 2**32, (COORDINATES, 2), dtype=np.uint32)
MULTIPLIERS, SHIFTS = _SEEDS[:, 0] | np.uint32(1), _SEEDS[:, 1]


def minwise(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minwise values per set, which must not be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * m + s, starts) for m, s in zip(MULTIPLIERS, SHIFTS)], axis=1)


def sketcher(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                full = np.flatnonzero([len(s) for s in sets])
                tokens: list = [None] * len(sets)
                sketch: list = [None] * len(sets)
                if len(full):
                    least = minwise([sets[i] for i in full])
                    chosen, low = least[:, : TREES * LEVELS].view(np.int32), least.astype(np.uint8)
                    for k, i in enumerate(full):
                        tokens[i], sketch[i] = chosen[k], low[k].tobytes()
                keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(tokens, pa.list_(pa.int32())), pa.array(sketch, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "tokens", "sketch"],
                )

    return run


def connected(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[int]]:
    """The groups of ``n`` members that ``similar`` connects."""
    left = np.arange(n)
    while len(left):
        group, left = [int(left[0])], left[1:]
        for p in group:  # the group grows meanwhile
            if not len(left):
                break
            near = similar(p, left)
            group += left[near].tolist()
            left = left[~near]
        yield group


def grouped_links(compare: Callable[[pa.StructArray], Callable[[int, np.ndarray], np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows that hold ``members``: links from every member to the least one that it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, low, high = batch.column("members"), [], []
            for k in range(len(groups)):
                members = groups[k].values
                ids = members.field("doc_id").to_numpy()
                for group in connected(len(ids), compare(members)):
                    least, *others = sorted(ids[group].tolist())
                    low += [least] * len(others)
                    high += others
            yield pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["u", "v"])

    return run


def by_sketch(similarity: float) -> Callable:
    equal = COORDINATES * (similarity - SLACK)

    def compare(members: pa.StructArray) -> Callable[[int, np.ndarray], np.ndarray]:
        rows = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        return lambda p, others: (rows[others] == rows[p]).sum(axis=1) >= equal

    return compare


def by_shingles(width: int, percent: int) -> Callable:
    def compare(members: pa.StructArray) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = shingle_sets(members.field("text"), width)
        sizes = np.array([len(s) for s in sets])

        def similar(p: int, others: np.ndarray) -> np.ndarray:
            out = np.zeros(len(others), bool)
            small, large = np.minimum(sizes[others], sizes[p]), np.maximum(sizes[others], sizes[p])
            near = np.flatnonzero((100 * small >= percent * large) & (small > 0))
            if len(near):
                them = np.concatenate([sets[i] for i in others[near]])
                at = np.minimum(np.searchsorted(sets[p], them), sizes[p] - 1)
                common = np.add.reduceat(sets[p][at] == them, np.cumsum([0, *sizes[others[near]][:-1]]), dtype=np.int64)
                out[near] = 100 * common >= percent * (sizes[p] + sizes[others[near]] - common)
            return out

        return similar

    return compare


def fits() -> Column:
    """Whether a node or group can be compared in one task; two documents always can."""
    return ((F.col("docs") <= NODE_DOCS) & (F.col("shingles") <= NODE_SHINGLES)) | (F.col("docs") == 2)


def token(tree: Column, level: int) -> Column:
    return F.col("tokens")[tree * LEVELS + level]


def hubs(copies: DataFrame) -> DataFrame:
    """(node, docs, shingles, doc_id): each node's document nearest to its core."""
    nearest = F.max_by("doc_id", F.struct("near", -F.col("doc_id"))).alias("doc_id")
    return copies.groupBy("node").agg(F.first("docs").alias("docs"), F.first("shingles").alias("shingles"), nearest)


def dealt(copies: DataFrame) -> DataFrame:
    """(node, doc_id): the ``copies`` of large nodes, dealt to tasks that all hold the node's hub as well."""
    tasks = F.greatest(F.ceil(2 * F.col("docs") / NODE_DOCS), F.ceil(2 * F.col("shingles") / NODE_SHINGLES))
    own = F.pmod(F.xxhash64("doc_id", "node"), tasks)
    shared = hubs(copies).select("node", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)).alias("part"))
    parts = copies.select("node", "doc_id", own.alias("part")).union(shared.where("part <> own").select("node", "doc_id", "part"))
    return parts.select(F.xxhash64("node", "part").alias("node"), "doc_id")


def sketches_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def local_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent value at every place of the sketches, for each node in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, of = np.unique(batch.column("node").to_numpy(), return_inverse=True)
        rows = sketches_of(batch.column("sketch"))
        cores = [np.array([np.bincount(c, minlength=256).argmax() for c in rows[of == k].T], np.uint8).tobytes() for k in range(len(nodes))]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(cores, pa.binary()), pa.array(np.bincount(of))], ["node", "core", "docs"])


COPIES = ["tree", "node", "alike", "doc_id", "n_shingles", "docs", "shingles"]


def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, how much of its node's core it has, and minwise tokens of where it differs."""
    places = np.arange(COORDINATES, dtype=np.uint32) * np.uint32(256)
    for batch in batches:
        rows, core = sketches_of(batch.column("sketch")), sketches_of(batch.column("core"))
        tree, other = batch.column("tree").to_numpy(), rows != core
        least = []
        for k in range(DIFFERENCES):
            seed = tree * DIFFERENCES + k
            values = (places + rows) * MULTIPLIERS[seed, None] + SHIFTS[seed, None]
            values = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            least.append(np.where(other, values, np.uint32(2**32 - 1)).min(axis=1))
        found = [sorted(set(row)) if some else [] for row, some in zip(np.stack(least, axis=1).tolist(), other.any(axis=1).tolist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in COPIES), pa.array(COORDINATES - other.sum(axis=1)), pa.array(found, pa.list_(pa.int64()))], [*COPIES, "near", "differences"])


def with_differences(copies: DataFrame, sets: DataFrame) -> DataFrame:
    """``copies`` with how ``near`` they are to their node's core, and the tokens of their ``differences`` from it."""
    sketched = stored(copies.join(sets.select("doc_id", "sketch"), "doc_id").select(*COPIES, "sketch"), "copies")
    # Nearly every part of a large node of copies has the same core; the largest part decides.
    cores = sketched.select("node", "sketch").mapInArrow(local_cores, "node long, core binary, docs long").groupBy("node").agg(F.max_by("core", "docs").alias("core"))
    types = "tree int, node long, alike boolean, doc_id long, n_shingles long, docs long, shingles long, near long, differences array<long>"
    return stored(sketched.join(stored(cores, "cores"), "node").mapInArrow(differences, types), "differences")


def leaves(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, doc_id) of the small nodes of all trees, and of the parts that nodes of near copies were dealt to."""
    first = [F.struct(F.lit(t).alias("tree"), F.xxhash64(F.lit(t), token(F.lit(t), 0)).alias("node")) for t in range(TREES)]
    nodes = sets.select("doc_id", "n_shingles", F.explode(F.array(*first)).alias("at")).select("doc_id", "n_shingles", "at.*")
    nodes = nodes.withColumn("alike", F.lit(False))
    small, parts = [], [sets.select(F.lit(0).cast("long").alias("node"), "doc_id").limit(0)]
    for level in range(1, LEVELS + COPY_LEVELS + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
        placed = stored(nodes.join(sizes.where("docs > 1"), "node"), "nodes")
        small.append(placed.where(fits()).select("node", "doc_id"))
        large = placed.where(~fits())
        if large.isEmpty():
            break
        found = with_differences(large, sets)
        parts.append(dealt(found.where("alike")))  # one branching by differences is enough
        compared = found.where("not alike")
        # Near copies of what a node has in common branch by their differences, other documents by a further token, and those in between do both.
        copies = compared.where((F.col("near") >= COPY * COORDINATES) | F.lit(level >= LEVELS))
        parts.append(dealt(copies))
        nodes = copies.select("doc_id", "n_shingles", "tree", "node", F.explode("differences").alias("difference")).select(
            "doc_id", "n_shingles", "tree", F.xxhash64("node", "difference").alias("node"), F.lit(True).alias("alike"))
        if level < LEVELS:
            own, other = token(F.col("tree"), level), token((F.col("tree") + 1) % TREES, level)
            branch = F.when(F.pmod("node", F.lit(4)) == 0, F.array(F.xxhash64("node", F.lit(0), own), F.xxhash64("node", F.lit(1), other)))
            again = compared.where(F.col("near") < SURE_COPY * COORDINATES).select("doc_id", "n_shingles", "tree", "node")
            nodes = nodes.unionByName(again.join(sets.select("doc_id", "tokens"), "doc_id").select(
                "doc_id", "n_shingles", "tree", F.explode(branch.otherwise(F.array(F.xxhash64("node", F.lit(0), own)))).alias("node"), F.lit(False).alias("alike")))
    return reduce(DataFrame.union, small), reduce(DataFrame.union, parts)


def node_members(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, members): the documents of each node with their sketches.

    A near copy can be in dozens of nodes; its sketch is looked up once for all of them.
    """
    of_doc = nodes.groupBy("doc_id").agg(F.collect_list("node").alias("nodes")).join(sets.select("doc_id", "sketch"), "doc_id")
    return of_doc.select(F.explode("nodes").alias("node"), "doc_id", "sketch").groupBy("node").agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))


def confirmed_links(parts: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of the same part (part, doc_id), by the shingles of their whole texts."""
    members = texts.join(parts.hint("shuffle_hash"), "doc_id").groupBy("part").agg(F.collect_list(F.struct("doc_id", "text")).alias("members"))
    return stored(members.select("members").mapInArrow(grouped_links(by_shingles(width, percent)), LINKS), "confirmed-links")


def large_group_links(large: DataFrame, sets: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links inside likely groups that are too large for a task: first with the document nearest to the group's core, then, for those still apart from it, in their nodes."""
    placed = with_differences(large.select("*", F.lit(0).alias("tree"), F.lit(True).alias("alike")).withColumnRenamed("likely", "node"), sets)
    links = confirmed_links(dealt(placed).withColumnRenamed("node", "part"), texts, width, percent)
    found = stored(components(links), "large-components")
    of_hub = hubs(placed).select("node", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id").select("node", F.col("component").alias("main"))
    state = placed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(of_hub, "node", "left")
    apart = F.coalesce(F.col("component") != F.col("main"), F.lit(True)).alias("apart")
    members = stored(nodes.join(state.select("doc_id", apart), "doc_id"), "members")
    # Trees often find the same node; one of each kind is compared.
    alike = members.groupBy("node").agg(F.max("apart").alias("apart"), F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
    chosen = alike.where("apart and n > 1").groupBy("n", "who").agg(F.min("node").alias("node")).select("node")
    again = members.join(chosen, "node").select(F.col("node").alias("part"), "doc_id")
    return found.union(confirmed_links(again, texts, width, percent))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Returns a row per document: ``doc_id``, ``n_shingles`` (the size
    of its set), ``component_id`` (the least id reachable over links, itself
    included) and ``kept`` (whether that is the document itself).

    A null or blank text has no shingles and no links. A text with fewer words
    than ``width`` is one shingle. Rows that repeat a ``doc_id`` count as one
    document with several texts. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(sketcher(width), SKETCH), "sketches")
    one = [F.first(c).alias(c) for c in ("n_shingles", "tokens", "sketch")]
    sets = stored(sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), *one), "sets")

    nodes, parts = leaves(sets)
    maybe = components(node_members(nodes.union(parts), sets).select("members").mapInArrow(grouped_links(by_sketch(percent / 100)), LINKS))

    likely = stored(maybe.select(F.col("node").alias("doc_id"), F.col("component").alias("likely")).join(sets.select("doc_id", "n_shingles"), "doc_id"), "likely")
    sizes = likely.groupBy("likely").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    sized = stored(likely.join(sizes, "likely"), "likely-groups")
    links_of_groups = confirmed_links(sized.where(fits()).select("doc_id", F.col("likely").alias("part")), texts, width, percent)
    large = sized.where(~fits())
    if not large.isEmpty():
        links_of_groups = links_of_groups.union(large_group_links(large, sets, nodes, texts, width, percent))
    groups = components(links_of_groups)

    of_set = sets.select("set_key", F.col("doc_id").alias("same")).join(groups.withColumnRenamed("node", "same"), "same", "left")
    of_set = of_set.select("set_key", F.coalesce("component", "same").alias("group"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"), F.coalesce(F.col("group") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that :func:`similar_groups` doesn't keep."""
    return keep_rows(docs, similar_groups(docs, width, percent).where("not kept"), "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles and a similarity of 0.8."""
    return similar_groups(read(spark, tables_dir, "documents"), width=4, percent=80)
