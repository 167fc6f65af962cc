"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.llm.components import components
from rollbook.llm import near_duplicates
from rollbook.llm.near_duplicates import one_of_each_group, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    by_shingle = defaultdict(set)
    for i, s in sets.items():
        for g in s:
            by_shingle[g].add(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in set().union(*(by_shingle[g] for g in s)) if s else ():
            if j > i and 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def groups(spark, rows, width=4, percent=80, schema="doc_id long, text string"):
    return {tuple(r) for r in similar_groups(spark.createDataFrame(rows, schema), width, percent).collect()}


def made_up(seed=3, families=12, copies=9, words=120):
    """Families of texts that drift apart word by word, around the threshold."""
    rng, rows = random.Random(seed), []
    for _ in range(families):
        base = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                text[rng.randrange(words)] = f"x{rng.randrange(5000)}"
            rows.append((len(rows), " ".join(text)))
    return rows


def test_groups_match_all_pairs_on_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert {tuple(r) for r in similar_groups(docs, 4, 80).collect()} == expected(rows, 4, 80)


def test_odd_rows(spark):
    rows = [(9, None), (8, ""), (7, " \n\t"), (6, "one two"), (5, "ONE\ttwo"), (4, "one two three"), (3, "é " * 30_000), (2, "é " * 20_000),
            (1, "a b c d e f g h"), (0, "a b c d e f g h"), (10, "x" * 100_000)]
    assert groups(spark, rows) == expected(rows, 4, 80)


def test_divided_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCS", 20)
    rows = made_up(families=4, copies=40)
    got = groups(spark, rows)
    want = expected(rows, 4, 80)
    same = sum(a == b for a, b in zip(sorted(got), sorted(want)))
    assert same >= 0.98 * len(rows), same


def test_copies_that_only_their_original_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCS", 40)
    rng, base = random.Random(5), [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        text = list(base)
        for k in rng.sample(range(0, 150, 5), 0 if i == 200 else 4):
            text[k] = f"x{i}y{k}"
        rows.append((i, " ".join(text)))
    want = expected(rows, 4, 80)
    assert sum(kept for *_, kept in want) == 1
    assert groups(spark, rows) == want


def test_every_task_of_a_large_node_holds_its_hub(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_DOCS", 20)
    rows = [(node, i, 100 - (i - 7) ** 2, docs, docs) for node, docs in [(1, 100), (2, 200)] for i in range(docs)]
    copies = spark.createDataFrame(rows, "node long, doc_id long, near long, docs long, shingles long")
    dealt = near_duplicates.dealt(copies)
    parts = [sorted(r.ids) for r in dealt.groupBy("node").agg(F.collect_list("doc_id").alias("ids")).collect()]
    assert len(parts) == 10 + 20 and all(ids.count(7) == 1 for ids in parts)
    assert sorted(i for ids in parts for i in ids if i != 7) == sorted(i for _, i, *_ in rows if i != 7)
    # The hub is added to the tasks, not looked up for every copy.
    assert "Join" not in dealt._jdf.queryExecution().optimizedPlan().toString()


def test_a_sketch_is_looked_up_once_for_all_nodes_of_a_document(spark):
    sets = spark.createDataFrame([(i, bytes([i])) for i in range(6)], "doc_id long, sketch binary")
    nodes = spark.createDataFrame([(n, i) for n in range(40) for i in range(5)], "node long, doc_id long")
    members = near_duplicates.node_members(nodes, sets)
    got = {r.node: sorted((m.doc_id, bytes(m.sketch)) for m in r.members) for r in members.collect()}
    assert got == {n: [(i, bytes([i])) for i in range(5)] for n in range(40)}
    # The nodes are only listed once the documents have their sketches.
    plan = members._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(nodes") < plan.index("Join Inner")


def test_families_around_the_threshold(spark):
    rows = made_up()
    assert groups(spark, rows) == expected(rows, 4, 80)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = "the same ten words stand in both of these texts"
    rows = [(2, text, "a", 1, True), (1, text, "b", 2, False), (3, "something else", "c", 3, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_shingles int, kept boolean")
    out = one_of_each_group(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [rows[1], rows[2]]


def test_empty_table(spark):
    assert groups(spark, []) == set()


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_chains_and_stars(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(40)] + [(200 + rng.randrange(50), 200 + rng.randrange(50)) for _ in range(40)]
    rng.shuffle(links)
    links = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in links]
    root = {x: x for ab in links for x in ab if ab[0] != ab[1]}
    for _ in range(200):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert {tuple(r) for r in components(spark.createDataFrame(links, "u long, v long")).collect()} == set(root.items())
