"""Week-by-week tracking of students: missed weeks, report files for home, and one comparable score for each."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.values import usable_score
from rollbook.plans.analytics import student_names, week_start
from rollbook.plans.results import ChangeResult
from rollbook.session import checkpoint_dir, scratch_path
from rollbook.sources.tables import read_records
from rollbook.specs import ASSESSMENT, STUDENT

DATED = "student_id is not null and assessment_date is not null"


def weekly_tracking_gaps(assessments: DataFrame) -> DataFrame:
    """The longest runs of weeks without an assessment of a student, from the student's first week to the latest of all."""
    weeks = assessments.where(DATED).select("student_id", week_start("assessment_date").alias("week")).distinct()
    latest = weeks.agg(F.max("week").alias("latest"))  # one row
    following = F.lead("week").over(Window.partitionBy("student_id").orderBy("week"))
    ends = weeks.crossJoin(F.broadcast(latest)).withColumn("next", F.coalesce(following, F.date_add("latest", 7)))
    return ends.where(F.datediff("next", "week") > 7).select(
        "student_id", F.date_add("week", 7).alias("gap_start"), F.date_sub("next", 7).alias("gap_end"),
        F.expr("datediff(next, week) div 7 - 1").alias("weeks_missed"))


WEEKLY_TRACKING_GAPS_SQL = """
WITH weeks AS (SELECT DISTINCT student_id, CAST(date_trunc('week', assessment_date) AS DATE) AS week
               FROM assessments WHERE student_id IS NOT NULL AND assessment_date IS NOT NULL),
ends AS (SELECT student_id, week, coalesce(lead(week) OVER (PARTITION BY student_id ORDER BY week), (SELECT max(week) FROM weeks) + 7) AS next FROM weeks)
SELECT student_id, week + 7 AS gap_start, next - 7 AS gap_end, date_diff('day', week, next) // 7 - 1 AS weeks_missed
FROM ends WHERE next > week + 7
"""


def weekly_report_lines(assessments: DataFrame, students: DataFrame, exported_at: dt.datetime) -> DataFrame:
    """The figures of every student and week, and the line that goes home."""
    score = usable_score("assessment_score")
    weekly = assessments.where(DATED).groupBy("student_id", week_start("assessment_date").alias("week_start")).agg(
        F.count("*").alias("assessments"), F.avg(score).alias("score_avg"), F.min(score).alias("score_min"), F.max(score).alias("score_max"))
    named = weekly.join(student_names(students), "student_id", "left")
    name = F.nullif(F.trim(F.concat_ws(" ", "first_name", "last_name")), F.lit(""))
    scores = F.coalesce(F.format_string("average %.1f, from %.1f to %.1f", "score_avg", "score_min", "score_max"), F.lit(""))
    scores = F.when(F.col("score_avg").isNull(), "no scores yet").otherwise(scores)
    count = F.concat(F.col("assessments").cast("string"), F.when(F.col("assessments") == 1, " assessment").otherwise(" assessments"))
    line = F.concat(F.concat_ws(" ", "student_id", name), F.lit(", week of "), F.col("week_start").cast("string"), F.lit(": "), count, F.lit(", "), scores,
                    F.lit(f" (exported {exported_at:%Y-%m-%dT%H:%M:%SZ})"))
    return named.select("student_id", "week_start", "assessments", "score_avg", "score_min", "score_max", F.regexp_replace(line, r"\R", " ").alias("report_line"))


def export_weekly_reports(assessments: DataFrame, students: DataFrame, out_dir: str, exported_at: dt.datetime | None = None) -> DataFrame:
    """Write the report lines as text files, in a folder per week (``week_start=<Monday>``), and return them with their figures."""
    checkpoint_dir(assessments.sparkSession)
    rows = weekly_report_lines(assessments, students, exported_at or dt.datetime.now(dt.timezone.utc)).checkpoint()
    rows.select("week_start", "report_line").hint("rebalance", "week_start").write.partitionBy("week_start").text(out_dir)
    return rows


PASSES = 30
SETTLED = 0.01  # points by which no test's difficulty moves any more
PRIOR = 3.0  # results of an average student, or on an average test, that stand in for missing evidence
SCORES = (0, 100)  # other scores are typing errors


def student_performance_scores(assessments: DataFrame) -> ChangeResult:
    """One score per student that doesn't depend on which tests they took.

    A result is taken as the general mean, plus the student's ability, less the
    test's difficulty. Both are fitted in turns until they settle, so a student
    with hard tests isn't marked down. ``performance`` is the result to expect
    on an average test; with few results it stays near the mean. A test is an
    assessment name, whatever its case and outer spaces, in one month.

    Results are first added up by student and test and laid together by student,
    so a turn reads them once and only each test's sums are shuffled. One number
    a test is held by the driver and the tasks. ``tests`` reports the difficulties.
    """
    spark = assessments.sparkSession
    checkpoint_dir(spark)
    score = F.col("assessment_score")
    name = F.lower(F.trim(F.coalesce("assessment_name", F.lit(""))))
    test = F.struct(name.alias("assessment_name"), F.trunc("assessment_date", "month").alias("month"))
    used = assessments.where(F.col("student_id").isNotNull() & score.between(*SCORES)).select("student_id", test.alias("test"), score.alias("score"))
    cells = used.groupBy("student_id", "test").agg(F.count("*").alias("n"), F.sum("score").alias("total")).checkpoint()
    tests = cells.groupBy("test").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("test").collect()
    taken = np.array([t.n for t in tests], float)
    mean = sum(t.total for t in tests) / max(taken.sum(), 1)
    numbers = spark.createDataFrame([(i, t.test) for i, t in enumerate(tests)], "no int, test struct<assessment_name string, month date>")
    numbered = cells.join(numbers, cells["test"].eqNullSafe(numbers["test"])).select("student_id", "no", F.col("n").cast("double").alias("n"), "total")
    students = numbered.groupBy("student_id").agg(F.collect_list(F.struct("no", "n", "total")).alias("results")).checkpoint()
    difficulty = np.zeros(len(tests))

    def parts(batch: pa.RecordBatch, hard: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each result's test, count, total and student, and the students' abilities."""
        results = batch.column("results")
        no, n, total = (results.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        student = np.repeat(np.arange(len(results)), np.diff(results.offsets.to_numpy()))
        above = np.bincount(student, total - n * (mean - hard[no]), len(results))
        return no, n, total, student, above / (np.bincount(student, n, len(results)) + PRIOR)

    for _ in range(PASSES if len(tests) else 0):
        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            below = np.zeros(len(difficulty))
            for batch in batches:
                no, n, total, student, ability = parts(batch, difficulty)
                below += np.bincount(no, n * (mean + ability[student]) - total, len(below))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(below), dtype=np.int32)), pa.array(below)], ["no", "below"])

        found = students.mapInArrow(sums, "no int, below double").groupBy("no").agg(F.sum("below").alias("below")).toPandas().sort_values("no")
        new = found["below"].to_numpy() / (taken + PRIOR)
        moved, difficulty = np.abs(new - difficulty).max(), new
        if moved < SETTLED:
            break

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, n, total, student, ability = parts(batch, difficulty)
            results = np.bincount(student, n, len(ability))
            columns = [batch.column("student_id"), pa.array(results.astype(np.int64)), pa.array(np.bincount(student, total, len(ability)) / results), pa.array(mean + ability)]
            yield pa.RecordBatch.from_arrays(columns, ["student_id", "results", "score_avg", "performance"])

    rated = spark.createDataFrame([(*t.test, t.n, float(d)) for t, d in zip(tests, difficulty)], "assessment_name string, month date, results long, difficulty double")
    return ChangeResult(students.mapInArrow(scores, "student_id string, results long, score_avg double, performance double"), {"tests": rated})


def weekly_tracking_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_tracking_gaps(read_records(spark, tables_dir, ASSESSMENT))


def student_weekly_report_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{scratch_path(spark, 'weekly-reports')}/weeks"
    return export_weekly_reports(read_records(spark, tables_dir, ASSESSMENT), read_records(spark, tables_dir, STUDENT), out)


def student_performance_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_performance_scores(read_records(spark, tables_dir, ASSESSMENT)).table
