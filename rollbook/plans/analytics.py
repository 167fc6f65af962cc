"""Score analytics over the assessment table: totals, weekly tracking, trends,
rosters and the joined views the grid shows.

All jobs aggregate with partial (map-side) aggregation before any shuffle, so a
student or key holding a large share of the rows never lands whole in one
task. Joins go through adaptive execution, which broadcasts a small side once
its real size is known and splits skewed partitions of the large side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.values import usable_score
from rollbook.sources.tables import read_records
from rollbook.specs import ASSESSMENT, CLASS, PARENT, STUDENT, TEACHER

# Monday used as week zero for trend slopes.
WEEK_ZERO = "1970-01-05"


def student_score_summary(assessments: DataFrame) -> DataFrame:
    """Per student: row count, usable-score count, sum, mean, min and max."""
    s = usable_score("assessment_score")
    return (
        assessments.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("assessments"),
            F.count(s).alias("scored"),
            F.sum(s).alias("score_sum"),
            F.avg(s).alias("score_avg"),
            F.min(s).alias("score_min"),
            F.max(s).alias("score_max"),
        )
    )


STUDENT_SCORE_SUMMARY_SQL = """
SELECT student_id, count(*) AS assessments,
       count(s) AS scored, sum(s) AS score_sum, avg(s) AS score_avg,
       min(s) AS score_min, max(s) AS score_max
FROM (SELECT student_id, CASE WHEN isnan(assessment_score) THEN NULL ELSE assessment_score END AS s
      FROM assessments WHERE student_id IS NOT NULL)
GROUP BY student_id
"""


def week_start(date_col: str) -> F.Column:
    """The Monday on or before the date."""
    return F.trunc(F.col(date_col), "week")


def weekly_student_scores(assessments: DataFrame) -> DataFrame:
    """Assessment count and mean usable score per student and week."""
    return (
        assessments.where(F.col("student_id").isNotNull() & F.col("assessment_date").isNotNull())
        .groupBy("student_id", week_start("assessment_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("assessments"), F.avg(usable_score("assessment_score")).alias("score_avg"))
    )


WEEKLY_STUDENT_SCORES_SQL = """
SELECT student_id, CAST(date_trunc('week', assessment_date) AS DATE) AS week_start,
       count(*) AS assessments,
       avg(CASE WHEN isnan(assessment_score) THEN NULL ELSE assessment_score END) AS score_avg
FROM assessments
WHERE student_id IS NOT NULL AND assessment_date IS NOT NULL
GROUP BY ALL
"""


def weekly_score_changes(assessments: DataFrame) -> DataFrame:
    """Change of each student's weekly mean since the previous week with scores.

    The window is partitioned by student over weekly rows, so a partition
    holds at most one row per week of that student's history.
    """
    weekly = weekly_student_scores(assessments).where(F.col("score_avg").isNotNull())
    w = Window.partitionBy("student_id").orderBy("week_start")
    return (
        weekly.withColumn("prev_week_start", F.lag("week_start").over(w))
        .withColumn("prev_avg", F.lag("score_avg").over(w))
        .select(
            "student_id",
            "week_start",
            "score_avg",
            "prev_week_start",
            "prev_avg",
            (F.col("score_avg") - F.col("prev_avg")).alias("score_change"),
        )
    )


WEEKLY_SCORE_CHANGES_SQL = f"""
WITH weekly AS ({WEEKLY_STUDENT_SCORES_SQL}),
kept AS (SELECT * FROM weekly WHERE score_avg IS NOT NULL)
SELECT student_id, week_start, score_avg,
       lag(week_start) OVER w AS prev_week_start,
       lag(score_avg) OVER w AS prev_avg,
       score_avg - lag(score_avg) OVER w AS score_change
FROM kept
WINDOW w AS (PARTITION BY student_id ORDER BY week_start)
"""


def student_score_trend(assessments: DataFrame) -> DataFrame:
    """Least-squares slope of weekly mean score per week, for students with two or more weeks."""
    weekly = weekly_student_scores(assessments).where(F.col("score_avg").isNotNull())
    x = (F.datediff(F.col("week_start"), F.lit(WEEK_ZERO).cast("date")) / 7).cast("double")
    return (
        weekly.groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            F.regr_slope(F.col("score_avg"), x).alias("slope"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
        )
        .where(F.col("weeks") >= 2)
    )


STUDENT_SCORE_TREND_SQL = f"""
WITH weekly AS ({WEEKLY_STUDENT_SCORES_SQL}),
pts AS (SELECT student_id, week_start, score_avg AS y,
               CAST(date_diff('day', DATE '{WEEK_ZERO}', week_start) AS DOUBLE) / 7 AS x
        FROM weekly WHERE score_avg IS NOT NULL)
SELECT student_id, count(*) AS weeks, regr_slope(y, x) AS slope,
       min(week_start) AS first_week, max(week_start) AS last_week
FROM pts GROUP BY student_id HAVING count(*) >= 2
"""


def student_names(students: DataFrame) -> DataFrame:
    """One deterministic name per student key (the key may repeat in a bag)."""
    picked = F.min(F.struct(F.col("last_name"), F.col("first_name")))
    return (
        students.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(picked.alias("n"))
        .select("student_id", F.col("n.first_name").alias("first_name"), F.col("n.last_name").alias("last_name"))
    )


# Thresholds for attention flags: a low overall mean, a falling weekly trend,
# and a low most recent score.
LOW_AVERAGE = 50.0
FALLING_SLOPE = -1.0
MIN_TREND_WEEKS = 4
LOW_LATEST = 40.0


def students_needing_attention(assessments: DataFrame, students: DataFrame) -> DataFrame:
    """Students whose mean is low, whose weekly trend falls, or whose latest score is low.

    ``flags`` names every rule that fired; ``action`` suggests a next step for
    the strongest one.
    """
    summary = student_score_summary(assessments)
    trend = student_score_trend(assessments).select("student_id", "weeks", "slope")
    latest = latest_assessment_per_student(assessments).select(
        "student_id", F.col("assessment_date").alias("latest_date"), usable_score("assessment_score").alias("latest_score")
    )
    joined = summary.join(trend, "student_id", "left").join(latest, "student_id", "left")
    flags = F.array_compact(
        F.array(
            F.when(F.col("score_avg") < LOW_AVERAGE, F.lit("low_average")),
            F.when((F.col("weeks") >= MIN_TREND_WEEKS) & (F.col("slope") < FALLING_SLOPE), F.lit("falling_trend")),
            F.when(F.col("latest_score") < LOW_LATEST, F.lit("low_latest_score")),
        )
    )
    action = (
        F.when(F.array_contains(flags, "low_average"), F.lit("arrange extra support and a parent meeting"))
        .when(F.array_contains(flags, "falling_trend"), F.lit("review recent work with the student"))
        .otherwise(F.lit("check the latest assessment"))
    )
    out = joined.withColumn("flags", flags).where(F.size("flags") > 0).withColumn("action", action)
    return out.join(student_names(students), "student_id", "left").select(
        "student_id", "first_name", "last_name", "assessments", "score_avg", "slope", "latest_date", "latest_score", "flags", "action"
    )


def student_report_lines(assessments: DataFrame, students: DataFrame, generated_at: _dt.datetime | None = None) -> DataFrame:
    """One timestamped plain-text progress line per assessed student."""
    stamp = generated_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    summary = student_score_summary(assessments)
    trend = student_score_trend(assessments).select("student_id", "slope")
    names = student_names(students)
    j = summary.join(trend, "student_id", "left").join(names, "student_id", "left")
    name = F.trim(F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))))
    avg = F.when(F.col("score_avg").isNull(), F.lit("no usable scores")).otherwise(
        F.format_string("average %.1f (lowest %.1f, highest %.1f)", "score_avg", "score_min", "score_max")
    )
    trend_txt = F.when(F.col("slope").isNull(), F.lit("no trend yet")).otherwise(
        F.format_string("trend %+.2f points per week", "slope")
    )
    line = F.format_string(
        "[%s] %s %s: %d assessments, %s, %s",
        F.lit(stamp.strftime("%Y-%m-%dT%H:%M:%SZ")),
        F.col("student_id"),
        F.when(name == "", F.lit("(unknown name)")).otherwise(name),
        F.col("assessments"),
        avg,
        trend_txt,
    )
    return j.select("student_id", F.lit(stamp).cast("timestamp").alias("generated_at"), line.alias("line"))


def teacher_roster_summary(students: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per teacher: paired students, their assessment rows and mean usable score.

    Assessments are first reduced to one row per student, so a heavily
    assessed student paired with many teachers never multiplies raw rows.
    """
    pairs = (
        students.where(F.col("teacher_id").isNotNull() & F.col("student_id").isNotNull() & (F.col("teacher_id") != ""))
        .select("teacher_id", "student_id")
        .distinct()
    )
    s = usable_score("assessment_score")
    per_student = assessments.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(s).alias("n_scored"), F.sum(s).alias("s_sum")
    )
    return (
        pairs.join(per_student, "student_id", "left")
        .groupBy("teacher_id")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("assessments"),
            F.try_divide(F.sum("s_sum"), F.sum("n_scored")).alias("score_avg"),
        )
    )


TEACHER_ROSTER_SUMMARY_SQL = """
WITH pairs AS (SELECT DISTINCT teacher_id, student_id FROM students
               WHERE teacher_id IS NOT NULL AND student_id IS NOT NULL AND teacher_id <> ''),
a AS (SELECT student_id, CASE WHEN isnan(assessment_score) THEN NULL ELSE assessment_score END AS s FROM assessments)
SELECT p.teacher_id,
       count(DISTINCT p.student_id) AS students,
       count(a.student_id) AS assessments,
       avg(a.s) AS score_avg
FROM pairs p LEFT JOIN a ON a.student_id = p.student_id
GROUP BY p.teacher_id
"""


def student_guardian_contacts(students: DataFrame, parents: DataFrame) -> DataFrame:
    """Each student with the contact details of every parent row its parent_id names."""
    p = parents.where(F.col("parent_id").isNotNull() & (F.col("parent_id") != "")).select(
        F.col("parent_id").alias("p_id"), F.col("name").alias("parent_name"), "phone_number", "email"
    )
    s = students.where(F.col("student_id").isNotNull()).select("student_id", "first_name", "last_name", "parent_id")
    return s.join(p, s["parent_id"] == p["p_id"], "left").select(
        "student_id", "first_name", "last_name", "parent_id", "parent_name", "phone_number", "email"
    )


STUDENT_GUARDIAN_CONTACTS_SQL = """
SELECT s.student_id, s.first_name, s.last_name, s.parent_id,
       p.name AS parent_name, p.phone_number, p.email
FROM students s LEFT JOIN parents p ON p.parent_id = s.parent_id AND p.parent_id <> ''
WHERE s.student_id IS NOT NULL
"""


def latest_assessment_per_student(assessments: DataFrame) -> DataFrame:
    """Each student's latest assessment row, ties broken by key, score, name, notes.

    A single max over a struct: NULL sorts lowest, NaN above every number and
    text by code point, and the aggregate is combined map-side.
    """
    order = F.struct("assessment_date", "assessment_id", "assessment_score", "assessment_name", "assessment_notes")
    return (
        assessments.where(F.col("student_id").isNotNull() & F.col("assessment_date").isNotNull())
        .groupBy("student_id")
        .agg(F.max(F.struct(order.alias("o"), F.struct(*ASSESSMENT.names).alias("r"))).alias("m"))
        .select(*[F.col(f"m.r.{c}").alias(c) for c in ASSESSMENT.names])
    )


LATEST_ASSESSMENT_PER_STUDENT_SQL = """
SELECT assessment_id, student_id, assessment_name, assessment_date, assessment_score, assessment_notes
FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY
          assessment_date DESC, assessment_id DESC NULLS LAST,
          CASE WHEN isnan(assessment_score) THEN 1 ELSE 0 END DESC, assessment_score DESC NULLS LAST,
          assessment_name DESC NULLS LAST, assessment_notes DESC NULLS LAST) AS rn
      FROM assessments WHERE student_id IS NOT NULL AND assessment_date IS NOT NULL)
WHERE rn = 1
"""


def students_without_assessments(students: DataFrame, assessments: DataFrame) -> DataFrame:
    """Student rows whose key no assessment names."""
    assessed = assessments.where(F.col("student_id").isNotNull()).select("student_id").distinct()
    return students.where(F.col("student_id").isNotNull()).join(assessed, "student_id", "left_anti").select(*STUDENT.names)


STUDENTS_WITHOUT_ASSESSMENTS_SQL = """
SELECT * FROM students s
WHERE s.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM assessments a WHERE a.student_id = s.student_id)
"""

# Rank accuracy of the approximate quantiles: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_score_quantiles(assessments: DataFrame) -> DataFrame:
    """Approximate quartiles of usable scores per assessment name, in one pass with map-side summaries."""
    usable = assessments.where(F.col("assessment_score").isNotNull() & ~F.isnan("assessment_score"))
    q = F.percentile_approx("assessment_score", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        usable.groupBy("assessment_name")
        .agg(F.count(F.lit(1)).alias("scored"), q.alias("q"))
        .select("assessment_name", "scored", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


SCORE_QUARTILES_SQL = """
WITH h AS (SELECT assessment_name, assessment_score AS s, count(*) AS c FROM assessments
           WHERE assessment_score IS NOT NULL AND NOT isnan(assessment_score) GROUP BY ALL),
r AS (SELECT assessment_name, s,
             sum(c) OVER (PARTITION BY assessment_name ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(c) OVER (PARTITION BY assessment_name) AS n
      FROM h)
SELECT assessment_name, CAST(max(n) AS BIGINT) AS scored,
       min(s) FILTER (WHERE cum >= n * 0.25) AS p25,
       min(s) FILTER (WHERE cum >= n * 0.5) AS p50,
       min(s) FILTER (WHERE cum >= n * 0.75) AS p75
FROM r GROUP BY assessment_name
"""

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct_students_monthly(assessments: DataFrame) -> DataFrame:
    """Approximate distinct students assessed per calendar month (HyperLogLog++)."""
    return (
        assessments.where(F.col("student_id").isNotNull() & F.col("assessment_date").isNotNull())
        .groupBy(F.trunc("assessment_date", "month").alias("month_start"))
        .agg(F.approx_count_distinct("student_id", DISTINCT_RSD).alias("students_estimate"))
    )


def student_directory(students: DataFrame, teachers: DataFrame, classes: DataFrame) -> DataFrame:
    """Students with their teachers' names and those teachers' classes."""
    t = teachers.where(F.col("teacher_id").isNotNull() & (F.col("teacher_id") != "")).select(
        F.col("teacher_id").alias("t_id"), F.col("name").alias("teacher_name"), F.col("class_id").alias("class_id")
    )
    c = classes.where(F.col("class_id").isNotNull() & (F.col("class_id") != "")).select(
        F.col("class_id").alias("c_id"), "class_name", "grade_level"
    )
    s = students.where(F.col("student_id").isNotNull()).select("student_id", "first_name", "last_name", "teacher_id")
    return (
        s.join(t, s["teacher_id"] == t["t_id"], "left")
        .join(c, F.col("class_id") == c["c_id"], "left")
        .select("student_id", "first_name", "last_name", "teacher_id", "teacher_name", "class_id", "class_name", "grade_level")
    )


STUDENT_DIRECTORY_SQL = """
SELECT s.student_id, s.first_name, s.last_name, s.teacher_id,
       t.name AS teacher_name, t.class_id, c.class_name, c.grade_level
FROM students s
LEFT JOIN teachers t ON t.teacher_id = s.teacher_id AND t.teacher_id <> ''
LEFT JOIN class_sections c ON c.class_id = t.class_id AND c.class_id <> ''
WHERE s.student_id IS NOT NULL
"""


def teacher_class_schedule(classes: DataFrame, teachers: DataFrame) -> DataFrame:
    """Every class with its teacher's name, room and schedule, following class_sections.teacher_id.

    ``teacher_lists_class`` tells whether that teacher row's own class_id
    names the class back; the two links are never checked when records are
    entered, so disagreements show where to clean up. Classes whose
    teacher_id is NULL or "" are left out; an unknown teacher gives NULLs.
    """
    t = teachers.where(F.col("teacher_id").isNotNull() & (F.col("teacher_id") != "")).select(
        F.col("teacher_id").alias("t_id"), F.col("name").alias("teacher_name"), F.col("class_id").alias("t_class")
    )
    c = classes.where(F.col("teacher_id").isNotNull() & (F.col("teacher_id") != ""))
    return c.join(t, c["teacher_id"] == t["t_id"], "left").select(
        "teacher_id",
        "teacher_name",
        "class_id",
        "class_name",
        "grade_level",
        "room_number",
        "schedule",
        F.when(F.col("t_id").isNotNull(), F.coalesce(F.col("t_class") == F.col("class_id"), F.lit(False))).alias(
            "teacher_lists_class"
        ),
    )


TEACHER_CLASS_SCHEDULE_SQL = """
SELECT c.teacher_id, t.name AS teacher_name, c.class_id, c.class_name, c.grade_level, c.room_number, c.schedule,
       CASE WHEN t.teacher_id IS NULL THEN NULL ELSE coalesce(t.class_id = c.class_id, false) END AS teacher_lists_class
FROM class_sections c
LEFT JOIN teachers t ON t.teacher_id = c.teacher_id AND t.teacher_id <> ''
WHERE c.teacher_id IS NOT NULL AND c.teacher_id <> ''
"""


# Jobs over a folder of tables.

def teacher_class_schedule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teacher_class_schedule(read_records(spark, tables_dir, CLASS), read_records(spark, tables_dir, TEACHER))


def student_score_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_score_summary(read_records(spark, tables_dir, ASSESSMENT))


def weekly_student_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_student_scores(read_records(spark, tables_dir, ASSESSMENT))


def weekly_score_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_score_changes(read_records(spark, tables_dir, ASSESSMENT))


def student_score_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_score_trend(read_records(spark, tables_dir, ASSESSMENT))


def students_needing_attention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_needing_attention(read_records(spark, tables_dir, ASSESSMENT), read_records(spark, tables_dir, STUDENT))


def student_report_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_report_lines(read_records(spark, tables_dir, ASSESSMENT), read_records(spark, tables_dir, STUDENT))


def teacher_roster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teacher_roster_summary(read_records(spark, tables_dir, STUDENT), read_records(spark, tables_dir, ASSESSMENT))


def student_guardian_contacts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_guardian_contacts(read_records(spark, tables_dir, STUDENT), read_records(spark, tables_dir, PARENT))


def latest_assessment_per_student_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_assessment_per_student(read_records(spark, tables_dir, ASSESSMENT))


def students_without_assessments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_without_assessments(read_records(spark, tables_dir, STUDENT), read_records(spark, tables_dir, ASSESSMENT))


def approx_score_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_score_quantiles(read_records(spark, tables_dir, ASSESSMENT))


def approx_distinct_students_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_students_monthly(read_records(spark, tables_dir, ASSESSMENT))


def student_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_directory(
        read_records(spark, tables_dir, STUDENT), read_records(spark, tables_dir, TEACHER), read_records(spark, tables_dir, CLASS)
    )
