"""Counts against plain Python, and verdicts against labels."""

import re
from collections import Counter

from rollbook.llm.quality_rules import good_documents, judged

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated)


def check(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    rows = judged(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    return rows


def test_counts_on_documents(spark, data_root):
    check(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_odd_rows(spark):
    texts = [None, "", " \n ", "a b c", "a b c a b c", "a a a a", "x\n\n x\nx\r\nx", "Ab ab Ab ab AB", "é|ü # \x1c\x85 \xa0", "w " * 70_000, "q" * 100_000]
    rows = [(i, t, None, "s", True) for i, t in enumerate(texts)]
    check(spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, kept boolean"))


def test_verdicts_follow_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = [r for r in judged(docs).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in rows if labels[r.doc_id]]
    bad = [r.kept for r in rows if not labels[r.doc_id]]
    assert sum(good) >= 0.995 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_rejected_documents_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    kept = {r.doc_id for r in judged(docs).collect() if r.kept}
    out = good_documents(docs)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} == kept


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
