"""Recurring lines in made-up documents, and exact recurrence in the documents table."""

import random
import re
from collections import defaultdict

from rollbook.llm import line_templates
from rollbook.llm.line_templates import without_recurring_lines


def cleaned(spark, rows):
    return {r.doc_id: (r.text, r.n_dropped) for r in without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, n_dropped int")).collect()}


def test_variable_fields(spark):
    rows = [(i, f"One line number {'x' * (i + 1)} of this text\nPage {i} of 90 printed by user{i}\nWritten by the author {'abcdefgh'[i]}{i} in great haste today\nOk {'abcdefgh'[i]}", 1) for i in range(8)]
    rows += [(20, None, None), (21, "", 0), (22, "\n\n a b c \n", 0), (23, "Page 7 of 9 written elsewhere here", 0), (24, "word " * 50_000, 0)]
    got = cleaned(spark, rows)
    assert all(got[i] == (f"Ok {'abcdefgh'[i]}", 3) for i in range(8))
    assert all(got[i] == (t, 0) for i, t, _ in rows[8:])


def test_large_leaves_are_divided(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "LEAF_LINES", 10)
    rows = [(i, f"This very common line was sent to {chr(97 + i % 26)}{chr(97 + i // 26)}\nshort", 0) for i in range(300)]
    assert set(cleaned(spark, rows).values()) == {("", 2)}


def test_rare_template_in_a_large_leaf(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "LEAF_LINES", 10)
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    often = [(i, f"Dear reader of the news from {name(i)} we greet you", 0) for i in range(100)]
    rare = [(100 + i, f"Dear reader of this shop your parcel {name(i)} has left", 0) for i in range(6)]
    assert set(cleaned(spark, often + rare).values()) == {("", 1)}


def test_templates_do_not_depend_on_how_a_leaf_is_divided(spark, monkeypatch):
    rng = random.Random(4)
    often = [(i, f"Dear reader of this {rng.choice('abcd')} your parcel number {rng.choice('efgh')}{i % 7} has {rng.choice('ijkl')} left the house", 0) for i in range(40)]
    others = [(100 + i, "Dear reader of " + " ".join(rng.choice(["this", "your", "has", "left", f"w{rng.choice('mnopqrst')}", f"v{chr(97 + i % 26)}"]) for _ in range(11)), 0) for i in range(160)]
    whole = cleaned(spark, often + others)
    assert all(whole[i] == ("", 1) for i, *_ in often)
    monkeypatch.setattr(line_templates, "LEAF_LINES", 50)
    assert cleaned(spark, often + others) == whole


def test_template_text_of_a_divided_leaf(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "LEAF_LINES", 10)
    rows = [(i, f"This very common line was sent to {chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(100)]
    found = line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.template, r.docs) for r in found} == {("This very common line was sent to *", 100)} and len(found) == 100


def test_recurring_lines_of_documents_go_and_others_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[line].add(i)
    often = {x for x, ids in holders.items() if len(ids) >= 5 and re.search(r"[^\x20\x09-\x0D]", x)}
    rows = without_recurring_lines(docs).collect()
    assert often and {r.doc_id for r in rows} == texts.keys()
    assert not any(often & set((r.text or "").split("\n")) for r in rows)
    dropped, lines = sum(r.n_dropped for r in rows), sum((t or "").count("\n") + 1 for t in texts.values())
    exact = sum(line in often for t in texts.values() for line in (t or "").split("\n"))
    assert exact <= dropped <= exact + 0.02 * lines


def test_short_lines(spark):
    rows = [(i, f"All rights reserved.\nPage {i}\n版权所有不得转载\n\n{i}\n{2000 + i} 7", 0) for i in range(5)]
    assert cleaned(spark, rows) == {i: (f"\n{i}\n{2000 + i} 7", 3) for i in range(5)}


def test_empty_table(spark):
    assert cleaned(spark, []) == {}
