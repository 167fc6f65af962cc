"""Grid jobs: search, literal search, column filters, a sorted first page,
the blank template row and JSON export."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.operators.search import first_page, search_literal, search_rows
from rollbook.sources.tables import read_records
from rollbook.specs import ASSESSMENT, CLASS, PARENT, STUDENT, TEACHER, TableSpec

# Default searches of the registered jobs: a regular expression over student
# and assessment cells, and a literal text with a regex metacharacter for
# parents (damaged phone numbers such as "+999 ...").
STUDENT_QUERY = "^ann|road$"
ASSESSMENT_QUERY = "quiz|^9[0-9]\\.5$"
PARENT_TEXT = "+999"

SEARCH_STUDENTS_SQL = """
SELECT * FROM students
WHERE coalesce(regexp_matches(student_id, '^ann|road$', 'i'), false)
   OR coalesce(regexp_matches(first_name, '^ann|road$', 'i'), false)
   OR coalesce(regexp_matches(last_name, '^ann|road$', 'i'), false)
   OR coalesce(regexp_matches(strftime(date_of_birth, '%Y-%m-%d'), '^ann|road$', 'i'), false)
   OR coalesce(regexp_matches(gender, '^ann|road$', 'i'), false)
   OR coalesce(regexp_matches(address, '^ann|road$', 'i'), false)
   OR coalesce(regexp_matches(parent_id, '^ann|road$', 'i'), false)
   OR coalesce(regexp_matches(teacher_id, '^ann|road$', 'i'), false)
"""

SEARCH_ASSESSMENTS_SQL = """
SELECT * FROM assessments
WHERE coalesce(regexp_matches(assessment_id, 'quiz|^9[0-9]\\.5$', 'i'), false)
   OR coalesce(regexp_matches(student_id, 'quiz|^9[0-9]\\.5$', 'i'), false)
   OR coalesce(regexp_matches(assessment_name, 'quiz|^9[0-9]\\.5$', 'i'), false)
   OR coalesce(regexp_matches(strftime(assessment_date, '%Y-%m-%d'), 'quiz|^9[0-9]\\.5$', 'i'), false)
   OR coalesce(regexp_matches(CASE WHEN isnan(assessment_score) THEN 'NaN'
                                   ELSE CAST(assessment_score AS VARCHAR) END, 'quiz|^9[0-9]\\.5$', 'i'), false)
   OR coalesce(regexp_matches(assessment_notes, 'quiz|^9[0-9]\\.5$', 'i'), false)
"""

LITERAL_SEARCH_PARENTS_SQL = """
SELECT * FROM parents
WHERE coalesce(contains(lower(parent_id), '+999'), false)
   OR coalesce(contains(lower(name), '+999'), false)
   OR coalesce(contains(lower(phone_number), '+999'), false)
   OR coalesce(contains(lower(email), '+999'), false)
   OR coalesce(contains(lower(address), '+999'), false)
"""


def filter_assessments(
    assessments: DataFrame,
    name: str = "Quiz",
    date_from: _dt.date = _dt.date(2025, 1, 1),
    date_to: _dt.date = _dt.date(2025, 6, 30),
    min_score: float = 50.0,
) -> DataFrame:
    """Rows with this exact name, a date in the inclusive range and a score of at least ``min_score``.

    NaN sorts above every number in Spark, so it is excluded explicitly.
    """
    s = F.col("assessment_score")
    return assessments.where(
        (F.col("assessment_name") == F.lit(name))
        & F.col("assessment_date").between(F.lit(date_from), F.lit(date_to))
        & ~F.isnan(s)
        & (s >= F.lit(min_score))
    )


FILTER_ASSESSMENTS_SQL = """
SELECT * FROM assessments
WHERE assessment_name = 'Quiz'
  AND assessment_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  AND NOT isnan(assessment_score) AND assessment_score >= 50
"""

# Grid order: last name up, first name down, key up, the rest up in table order.
STUDENT_GRID_ORDER = [
    ("last_name", True),
    ("first_name", False),
    ("student_id", True),
    ("date_of_birth", True),
    ("gender", True),
    ("address", True),
    ("parent_id", True),
    ("teacher_id", True),
]
PAGE_SIZE = 100


def sort_students_page(students: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    return first_page(students, STUDENT_GRID_ORDER, size).withColumn("position", F.col("position").cast("int"))


SORT_STUDENTS_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_name ASC NULLS LAST, first_name DESC NULLS LAST,
            student_id ASC NULLS LAST, date_of_birth ASC NULLS LAST, gender ASC NULLS LAST,
            address ASC NULLS LAST, parent_id ASC NULLS LAST, teacher_id ASC NULLS LAST) AS INTEGER) AS position,
       *
FROM students
ORDER BY position
LIMIT 100
"""


def template_row(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """One blank row: NULL in every ``*_id`` column and every date or number, "" in other text."""
    values = []
    for c, t in spec.columns:
        if c.endswith("_id") or t != "string":
            values.append(F.lit(None).cast(t).alias(c))
        else:
            values.append(F.lit("").alias(c))
    return spark.range(1).select(*values)


def append_template_row(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with one blank template row added."""
    return records.unionByName(template_row(records.sparkSession, spec))


APPEND_TEMPLATE_ROW_SQL = """
SELECT * FROM students
UNION ALL
SELECT NULL, '', '', NULL, '', '', NULL, NULL
"""


def json_records(records: DataFrame) -> DataFrame:
    """One JSON object per row with every column, NULL as null, NaN as null, dates ``yyyy-MM-dd``."""
    cols = []
    for f in records.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return records.select(
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("record")
    )


# Jobs over a folder of tables.

def search_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_rows(read_records(spark, tables_dir, STUDENT), STUDENT_QUERY)


def search_assessments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_rows(read_records(spark, tables_dir, ASSESSMENT), ASSESSMENT_QUERY)


def literal_search_parents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_literal(read_records(spark, tables_dir, PARENT), PARENT_TEXT)


def filter_assessments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_assessments(read_records(spark, tables_dir, ASSESSMENT))


def sort_students_page_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_students_page(read_records(spark, tables_dir, STUDENT))


def append_template_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return append_template_row(read_records(spark, tables_dir, STUDENT), STUDENT)


def export_assessments_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_records(read_records(spark, tables_dir, ASSESSMENT))


def export_students_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_records(read_records(spark, tables_dir, STUDENT))


def export_parents_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_records(read_records(spark, tables_dir, PARENT))


def export_teachers_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_records(read_records(spark, tables_dir, TEACHER))


def export_classes_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_records(read_records(spark, tables_dir, CLASS))
