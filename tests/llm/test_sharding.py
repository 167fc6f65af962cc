"""Shards against their definition: whole corpus, near-equal bytes, gapless slots, equal texts together."""

import zlib
from collections import defaultdict

from rollbook.llm.sharding import assign_shards, with_shards


def check(docs, shards=8):
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    rows = assign_shards(docs, shards).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows, texts, sizes


def test_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows, texts, sizes = check(docs)
    share = sum(sizes.values()) / 8
    assert len(sizes) == 8 and max(abs(s - share) for s in sizes.values()) <= max(r.size for r in rows) + 0.02 * share
    placed = {r.doc_id: r.shard for r in with_shards(docs).collect()}
    assert placed == {r.doc_id: r.shard for r in rows}


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 6), (3, "é" * 50_000, 7), (4, "same", 8), (5, "same", 9), (6, "same", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    check(docs, 3)
    assert with_shards(docs, 3).columns == ["doc_id", "text", "shard"]


def test_repeated_rows_take_a_slot_each(spark):
    check(spark.createDataFrame([(1, "a b")] * 50 + [(2, "c")] * 50, "doc_id long, text string"), 4)


def test_hot_text_is_divided(spark):
    _, _, sizes = check(spark.createDataFrame([(i, "the same text" if i % 3 else f"text {i}") for i in range(3000)], "doc_id long, text string"))
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(empty).collect() == [] and with_shards(empty).collect() == []
