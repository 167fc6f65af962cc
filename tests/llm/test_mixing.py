"""Target weights against repeated clamping, and the mix against its targets."""

import random
import re
from collections import Counter, defaultdict

import pytest

from rollbook.llm.mixing import mixed_documents, mixed_sizes, targets


def clamped(sizes, weights, share=1.5, epochs=2):
    """Clamp, share the excess again by weight, and so on until none is above its cap."""
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        rest = total - sum(fixed.values())
        goal = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: float(epochs * sizes[s]) for s in free if goal[s] > epochs * sizes[s]}
        if not over:
            return fixed | goal
        fixed |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i:02}": rng.choice([0, 5, 40, 900, 20_000]) + rng.randrange(50) for i in range(12)}
    weights = {s: float(rng.choice([1, 2, 3])) for s in sizes}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r.source: r.target for r in targets(rows).collect()}
    assert got == pytest.approx(clamped(sizes, weights))


def test_documents_reach_their_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    rows = {r.doc_id: r for r in mixed_sizes(docs).collect()}
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    assert rows.keys() == source.keys()
    size, taken, longest = Counter(), Counter(), defaultdict(int)
    for i, r in rows.items():
        size[source[i]] += r.size
        taken[source[i]] += r.taken
        longest[source[i]] = max(longest[source[i]], r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    order = sorted(size, key=lambda s: (s is None, s))
    want = clamped(size, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)})
    for i, r in rows.items():
        assert (r.source_size, r.target) == (size[source[i]], pytest.approx(want[source[i]]))
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in size)
    assert {i: r.taken for i, r in rows.items()} == {r.doc_id: r.taken for r in mixed_sizes(docs.repartition(7)).collect()}


def test_mix_repeats_whole_documents(spark):
    rows = [(i, f"word {i} " * (i % 7), None if i % 5 == 0 else f"s{i % 3}", i) for i in range(200)] + [(900, None, "s1", 0), (901, "", "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = {r.doc_id: (r.size, r.taken) for r in mixed_sizes(docs).collect()}
    assert all(taken[i][0] == len(re.findall(r"\S+", t or "")) for i, t, _, _ in rows)
    mix = mixed_documents(docs)
    copies = Counter(r.doc_id for r in mix.collect())
    assert mix.columns == docs.columns
    assert all(n * copies[i] == words for i, (n, words) in taken.items())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_sizes(empty).collect() == [] and mixed_documents(empty).collect() == []
