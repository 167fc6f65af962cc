"""Documents, messages, the search index and erasure against plain-Python versions."""

import datetime as dt
import json
import re
import unicodedata

import pytest
from helpers import collect
from rollbook.plans import erasure, families, search_index
from rollbook.specs import ASSESSMENT, PARENT, STUDENT


def order(value):
    """NULL first, NaN last."""
    return (value is not None, value != value, 0 if value != value else value) if value is not None else (False, False, 0)


def ordered(rows, first=None):
    return sorted(rows, key=lambda r: ([order(r[first])] if first else []) + [order(v) for v in r])


def test_accents_in_the_index(spark):
    row = ("P1", "ÉMILE-Ann Straße ≠ x", None, "", "́a")
    found = {r.term for r in search_index.table_terms(spark.createDataFrame([row], PARENT.schema), PARENT).collect()}
    assert found == {"p1", "émile", "ann", "strasse", "x", "́a"}


def test_messages_reach_only_the_one_guardian(spark, tmp_path):
    """Made-up families: only children with one undisputed address are written about."""
    child = lambda key, parent: (key, "Ann", "Lee", None, "F", "", parent, "T1")
    students = [child("S1", "P1"), child("S1", "P1"), child("S2", "P2"), child("S3", "P1"), child("S3", "P4"), child("S4", None), child("S5", "P3"), child("S6", "P5"), child("S7", "P6")]
    parent = lambda key, email: (key, "", "", email, "")
    parents = [parent("P1", " Kim@Home.example "), parent("P1", "kim@home.example"), parent("P2", "kim@home.example"), parent("P3", "a b@c"),
               parent("P4", "x@y"), parent("P5", "one@home.example"), parent("P5", None), parent("P6", "a@b@c")]
    tests = [("A", f"S{i}", "Quiz", dt.date(2024, 1, day), 50.0, None) for i in range(1, 9) for day in (2, 3)] + [("A", "S2", "Quiz", dt.date(2024, 1, 9), 7.0, None)]
    frames = [spark.createDataFrame(rows, spec.schema) for rows, spec in ((tests, ASSESSMENT), (students, STUDENT), (parents, PARENT))]
    result = families.guardian_messages(*frames, dt.datetime(2024, 5, 6))
    rows = {(r.recipient, r.week_start): r for r in result.table.collect()}
    assert {k: (r.student_ids, r.assessments) for k, r in rows.items()} == {
        ("kim@home.example", dt.date(2024, 1, 1)): (["S1", "S2"], 4), ("kim@home.example", dt.date(2024, 1, 8)): (["S2"], 1)}
    body = rows["kim@home.example", dt.date(2024, 1, 1)].body
    assert re.findall(r"^S\d", body, re.M) == ["S1", "S2"]
    assert {r[0] for r in result.reports["without_recipient"].collect()} == {"S3", "S4", "S5", "S6", "S7", "S8"}
    families.write_messages(result.table, str(tmp_path / "text"), dt.datetime(2024, 5, 6))
    written = "".join(p.read_text() for p in (tmp_path / "text").glob("*.txt"))
    assert body in written and written.count("To: kim@home.example\nDate: 2024-05-06T00:00:00Z\n") == 2
