"""Tracking, merging and audit jobs against plain-Python versions."""

import datetime as dt
import random
import unicodedata
from collections import Counter

import pytest
from helpers import assert_same, collect
from rollbook.plans import  tracking
from rollbook.sources.tables import read_input, read_records
from rollbook.specs import ASSESSMENT, STUDENT

WEEK = dt.timedelta(days=7)


def weeks_of(rows):
    found = {}
    for _, student, _, date, score, _ in rows:
        if student is not None and date is not None:
            found.setdefault((student, date - dt.timedelta(days=date.weekday())), []).append(score)
    return found


def test_weekly_report_files(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    made_up = spark.createDataFrame([("A1", "S\n1", "Quiz", dt.date(2024, 1, 3), 50.0, None), ("A2", "S\n1", "Quiz", dt.date(2024, 1, 7), None, None)], ASSESSMENT.schema)
    assessments = read_records(spark, base, ASSESSMENT).union(made_up)
    out = str(tmp_path / "weeks")
    rows = tracking.export_weekly_reports(assessments, read_records(spark, base, STUDENT), out, dt.datetime(2024, 5, 6)).collect()
    want = []
    for (student, week), scores in weeks_of(assessments.collect()).items():
        s = [x for x in scores if x is not None and x == x]
        want.append((student, week, len(scores), *((sum(s) / len(s), min(s), max(s)) if s else (None,) * 3)))
    assert_same([tuple(r)[:6] for r in rows], want, "figures")
    files = Counter((p.parent.name, line) for p in (tmp_path / "weeks").glob("*/*.txt") for line in p.read_text().split("\n")[:-1])
    assert files == Counter((f"week_start={r.week_start}", r.report_line) for r in rows)
    line = next(r.report_line for r in rows if r.student_id == "S\n1")
    assert line == "S 1, week of 2024-01-01: 2 assessments, average 50.0, from 50.0 to 50.0 (exported 2024-05-06T00:00:00Z)"


def merged(students):
    child = {}
    for key, first, last, born, *_ in students:
        if key is not None:
            fold = lambda v: unicodedata.normalize("NFC", (v or "").strip()).casefold()
            child.setdefault(key, set()).add((fold(first), fold(last), born))
    alike = {}
    for key, found in child.items():
        first, last, born = next(iter(found))
        if len(found) == 1 and first and last and born:
            alike.setdefault((first, last, born), []).append(key)
    return {k: min(keys) for keys in alike.values() for k in keys if k != min(keys)}


def test_performance_allows_for_hard_tests(spark):
    rng = random.Random(2)
    ability = {f"S{i}": rng.uniform(-15, 15) for i in range(60)}
    hard = {f"Test {t}": (-20 if t < 5 else 20) for t in range(10)}
    rows = []
    for i, (student, a) in enumerate(ability.items()):
        # Made-up results: every third student takes mostly hard tests, the others mostly easy ones.
        tests = rng.choices(list(hard), weights=[1] * 5 + [6] * 5 if i % 3 == 0 else [6] * 5 + [1] * 5, k=25)
        rows += [(None, student, rng.choice([t, f" {t.upper()}"]), dt.date(2024, 1, 2), 50 + a - hard[t] + rng.uniform(-2, 2), None) for t in tests]
    rows += [("A", "S1", "Test 1", None, s, None) for s in (None, float("nan"), 1000.0, -5.0)] + [("A", None, "Test 1", None, 5.0, None)]
    found = tracking.student_performance_scores(spark.createDataFrame(rows, ASSESSMENT.schema))
    got = {r.student_id: r for r in found.table.collect()}
    order = lambda value: [s for s in sorted(ability, key=value)]
    rank = {s: i for i, s in enumerate(order(lambda s: ability[s]))}
    misplaced = lambda value: sum(abs(rank[s] - i) for i, s in enumerate(order(value)))
    assert misplaced(lambda s: got[s].performance) < 0.2 * misplaced(lambda s: got[s].score_avg)
    assert got["S1"].results == 25 and found.reports["tests"].count() == 10
    assert tracking.student_performance_scores(spark.createDataFrame([], ASSESSMENT.schema)).table.isEmpty()
