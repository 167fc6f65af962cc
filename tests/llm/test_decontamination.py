"""Benchmark passages against a comparison of every item-sized window."""

import random
from collections import Counter

from rollbook.llm.decontamination import benchmark_passages, without_benchmark


def bag(words, width=5):
    return Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def expected(docs, items, percent=80):
    out = set()
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, passage in items:
            want = bag((passage or "").lower().split())
            size = sum(want.values())
            for at in range(len(words) - 4) if size else ():
                have = bag(words[at : at + size + 4])
                if 100 * sum((want & have).values()) >= percent * sum((want | have).values()):
                    out.add((doc, item))
                    break
    return out


def found(spark, docs, items):
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in benchmark_passages(*frames).collect()}


def test_passages_in_made_up_documents(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    items = [words(rng.randrange(12, 60)) for _ in range(25)] + [["again", "and"] * 12]
    docs = []
    for k in range(120):
        passage = list(items[k % len(items)])
        if k % 3 == 1:
            passage[-1] = "Changed"
        if k % 3 == 2:
            passage[len(passage) // 2] = "changed"
        docs.append((k, " ".join(words(k % 40) + passage + words(k % 17)).upper()))
    docs += [(500, None), (501, ""), (502, "too short"), (503, "clean " * 20_000)]
    items = [(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "only four words here")]
    assert found(spark, docs, items) == expected(docs, items)


def test_documents_lose_only_contaminated_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    leaks = expected([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()])
    left = without_benchmark(docs, items)
    assert leaks and left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in leaks}


def test_empty_tables(spark):
    text = "one two three four five six seven"
    assert found(spark, [], [(1, text)]) == set() and found(spark, [(1, text)], []) == set()
