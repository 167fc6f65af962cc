"""Merging students that were entered more than once, in both tables that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.changes import delete_keys, matched_rows
from rollbook.operators.joins import sized
from rollbook.plans.quality import fold_name
from rollbook.plans.results import ChangeResult
from rollbook.session import scratch_path
from rollbook.sinks import write_result
from rollbook.sources.tables import read_records
from rollbook.specs import ASSESSMENT, STUDENT


def merged_keys(students: DataFrame) -> DataFrame:
    """(student_id, kept_student_id) for every key that gives way to a lesser one of the same child.

    Children are the same when both names, folded, and the birth date agree. A
    key whose own rows disagree, or lack one of the three, belongs to several
    children or to none, and stays.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = students.where("student_id is not null").select("student_id", "date_of_birth", fold_name(text("first_name")).alias("first"), fold_name(text("last_name")).alias("last"))
    child = F.struct("first", "last", "date_of_birth")
    whole = (F.col("first") != "") & (F.col("last") != "") & F.col("date_of_birth").isNotNull()
    keys = rows.groupBy("student_id").agg(F.min(child).alias("child"), F.max(child).alias("other"), F.min(whole).alias("whole"))
    keys = keys.where("whole and child = other").select("student_id", "child")
    kept = keys.groupBy("child").agg(F.min("student_id").alias("kept_student_id"), F.count("*").alias("n")).where("n > 1")
    return keys.join(kept, "child").where("student_id <> kept_student_id").select("student_id", "kept_student_id")


def merge_duplicate_students(students: DataFrame, assessments: DataFrame) -> ChangeResult:
    """One key per child: the rows of the others go, and their assessments move to the kept key.

    ``table`` reports every merged key with the number of assessments moved;
    ``students`` and ``assessments`` are the new tables. Merging again changes nothing.
    """
    merged = sized(merged_keys(students))
    report = matched_rows(merged, "student_id", assessments, "student_id").select("student_id", "kept_student_id", F.col("_rows").cast("bigint").alias("assessments_moved"))
    moved = assessments.join(merged.withColumnRenamed("student_id", "old"), F.col("student_id") == F.col("old"), "left")
    moved = moved.withColumn("student_id", F.coalesce("kept_student_id", "student_id")).select(*assessments.columns)
    return ChangeResult(report, {"students": delete_keys(students, merged, "student_id"), "assessments": moved})


def merge_duplicate_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both new tables and the report to a new folder; returns the report."""
    out = scratch_path(spark, "merged-students")
    write_result(merge_duplicate_students(read_records(spark, tables_dir, STUDENT), read_records(spark, tables_dir, ASSESSMENT)), out)
    return spark.read.parquet(f"{out}/table")
