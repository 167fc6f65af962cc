"""Queries without SQL checks: cell readers, JSON export, approximate aggregates,
probable duplicates, key renumbering and attention flags, each against a
plain-Python version or an exact round trip."""

import bisect
import json
import math
import re
import unicodedata

import pytest
from helpers import assert_same, collect
from rollbook.plans import analytics, quality


def fold(s):
    return unicodedata.normalize("NFC", s.strip()).casefold()


def test_probable_duplicates_fold_case_and_accents(spark):
    # Made-up students entered twice with different case, spacing and composed accents.
    import datetime as dt

    from rollbook.specs import STUDENT

    d = dt.date(2012, 1, 2)
    rows = [("S1", "ÉMILE ", "Dupré", d, "M", "", "", ""), ("S2", "émile", "DUPRÉ", d, "M", "", "", ""),
            ("S3", "Straße", "x", d, "F", "", "", ""), ("S4", "STRASSE", "X", d, "F", "", "", ""), ("S5", " ", "x", d, "F", "", "", "")]
    got = collect(quality.probable_duplicate_students(spark.createDataFrame(rows, STUDENT.schema)))
    assert_same(got, [("émile", "dupré", d, ("S1", "S2"), 2), ("strasse", "x", d, ("S3", "S4"), 2)])


def test_every_attention_rule_and_its_action(spark):
    # Made-up students: one for each rule, one that needs nothing and one without usable scores.
    import datetime as dt

    from rollbook.specs import ASSESSMENT, STUDENT

    weekly = {"low": [45, 45, 45, 45], "falling": [90, 80, 70, 60], "latest": [90, 95, 99, 30, 95, 99, 39], "fine": [70, 71, 72, 73], "none": [None, math.nan]}
    day = lambda week: dt.date(2024, 1, 1) + dt.timedelta(weeks=week)
    weeks = lambda name, k: 0 if name == "latest" and k < 6 else k
    rows = [(f"A{k}", name, "Quiz", day(weeks(name, k)), None if x is None else float(x), "") for name, scores in weekly.items() for k, x in enumerate(scores)]
    students = spark.createDataFrame([("low", "L", "One", None, "", "", "", "")], STUDENT.schema)
    found = analytics.students_needing_attention(spark.createDataFrame(rows, ASSESSMENT.schema), students)
    assert {r.student_id: (r.flags, r.action, r.first_name) for r in found.collect()} == {
        "low": (["low_average"], "arrange extra support and a parent meeting", "L"),
        "falling": (["falling_trend"], "review recent work with the student", None),
        "latest": (["low_latest_score"], "check the latest assessment", None),
    }
