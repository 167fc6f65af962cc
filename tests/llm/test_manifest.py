"""The hash tree against a plain sequential version. The documents are made up for the tests."""

import hashlib
import random

import pytest

from rollbook.llm.manifest import verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, size string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, text):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*doc[:4], text)])


def climb(nodes):
    """(root, siblings of each node level by level, with the node's place among them)."""
    ways = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, up_under = [], []
        for s in range(0, len(nodes), 16):
            run = nodes[s:s + 16]
            for k, members in enumerate(under[s:s + 16]):
                for m in members:
                    ways[m].append((run[:k], run[k + 1:]))
            up.append(sha(*run))
            up_under.append([m for members in under[s:s + 16] for m in members])
        nodes, under = up, up_under
    return nodes[0], ways


def expected(docs):
    sources = {}
    for d in docs:
        sources.setdefault(d[1], []).append((leaf(d, d[4]), leaf(d, d[5]), d[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        rows = sorted(sources[name], key=lambda r: (r[2] is not None, r[2] or 0, r[0], r[1]))
        trees.append((rows, *climb([r[0] for r in rows])))
    root, tops = climb([t[1] for t in trees])
    out = []
    for (rows, subroot, ways), top in zip(trees, tops):
        for (leaf_, received, doc_id), way in zip(rows, ways):
            node = received
            for left, right in way + top:
                node = sha(*left, node, *right)
            proof = sha(*[h for left, right in way + top for h in left + right])
            out.append((doc_id, leaf_, subroot, root, proof, node, node == root))
    return out


def rows_of(spark, docs):
    return sorted(map(tuple, verified_documents(spark.createDataFrame(docs, SCHEMA), "received").collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_the_sequential_one(spark, seed):
    rng = random.Random(seed)
    docs = []
    for i in rng.sample(range(-300, 3000), 900):
        source = rng.choice(["a", "a", "a", "b", "é", "", None, f"s{i % 40}"])
        text = rng.choice(["", None, "Text é ☃", "x" * 5000, f"T{i}"])
        docs.append((i, source, rng.choice(["en", None]), rng.choice([None, i]), text, text if i % 3 else "other", "clash", "clash"))
    # Repeated ids, repeated rows and ids that are null.
    docs += docs[:20] + [(*d[:4], "again", "again", None, None) for d in docs[:30]] + [(None, "a", None, None, t, t, None, None) for t in ("p", "q", "p")]
    got = rows_of(spark, docs)
    assert got == sorted(expected(docs), key=str)
    assert any(not r[6] for r in got) and any(r[6] for r in got)


def test_one_document_and_none(spark):
    one = [(5, "a", "en", 1, "x", "x", "", "")]
    assert rows_of(spark, one) == expected(one)
    assert rows_of(spark, []) == []


def test_received_defaults_to_the_text(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, str(i), "", "", "") for i in range(40)], SCHEMA)
    assert all(r.verified for r in verified_documents(docs).collect())
