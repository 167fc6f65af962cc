"""What families receive: the whole record of a student, and weekly messages about their children."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.results import ChangeResult
from rollbook.plans.tracking import weekly_report_lines
from rollbook.session import checkpoint_dir, scratch_path
from rollbook.sinks import write_json_lines, write_text
from rollbook.sources.tables import read_records
from rollbook.specs import ASSESSMENT, PARENT, STUDENT, TEACHER, TableSpec

DOCUMENT_LISTS = ("student_rows", "parents", "teachers", "assessments")


def student_documents(students: DataFrame, parents: DataFrame, teachers: DataFrame, assessments: DataFrame) -> DataFrame:
    """One row per student with all stored rows about them, each list sorted by its columns, assessments by date first.

    The four kinds of rows are laid under each other and gathered by one
    aggregate, so the tables are shuffled once and never joined to each other's
    repeats. A student named only by assessments has a document too.
    """
    row = lambda spec: F.struct(*spec.names)

    def referred(rows: DataFrame, spec: TableSpec, name: str) -> DataFrame:
        links = students.where(F.col("student_id").isNotNull() & (F.col(spec.key) != "")).select("student_id", F.col(spec.key).alias("_key")).distinct()
        return links.join(rows.select(F.col(spec.key).alias("_key"), row(spec).alias(name)), "_key").select("student_id", name)

    parts = [
        students.select("student_id", row(STUDENT).alias("student_rows")),
        referred(parents, PARENT, "parents"),
        referred(teachers, TEACHER, "teachers"),
        assessments.select("student_id", F.struct("assessment_date", row(ASSESSMENT).alias("row")).alias("assessments")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    lists = [F.sort_array(F.collect_list(c)).alias(c) for c in DOCUMENT_LISTS]
    gathered = rows.where("student_id is not null").groupBy("student_id").agg(*lists)
    return gathered.withColumn("assessments", F.transform("assessments", lambda a: a["row"]))


WHITE_SPACE = r"[\s\x1C-\x1F]"


def email_address(email: Column) -> Column:
    """``email`` without outer white space and in lower case; NULL unless one '@' stands between two texts without white space."""
    trimmed = F.lower(F.regexp_replace(email, f"(?U)^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", ""))
    return F.when(trimmed.rlike(r"(?U)^[^@\s\x1C-\x1F]+@[^@\s\x1C-\x1F]+\z"), trimmed)


def only_value(value: Column) -> Column:
    """The value that all rows of a group hold; NULL when they differ or one has none."""
    return F.when((F.min(value) == F.max(value)) & (F.count(value) == F.count("*")), F.min(value))


def recipients(students: DataFrame, parents: DataFrame) -> DataFrame:
    """(student_id, recipient): the one address that may receive a student's scores.

    Rows that disagree about a student's parent, or about the parent's address,
    leave the student without a recipient, so no family gets another child's scores.
    """
    parent = only_value(F.nullif("parent_id", F.lit("")))
    of_student = students.where("student_id is not null").groupBy("student_id").agg(parent.alias("parent_id")).where("parent_id is not null")
    of_parent = parents.where("parent_id <> ''").groupBy("parent_id").agg(only_value(email_address(F.col("email"))).alias("recipient"))
    return of_student.join(of_parent.where("recipient is not null"), "parent_id").select("student_id", "recipient")


def guardian_messages(assessments: DataFrame, students: DataFrame, parents: DataFrame, written_at: dt.datetime | None = None) -> ChangeResult:
    """One message per guardian and week with the report lines of all their children.

    ``without_recipient`` lists the students who have report lines but nobody
    to send them to.
    """
    checkpoint_dir(assessments.sparkSession)
    lines = weekly_report_lines(assessments, students, written_at or dt.datetime.now(dt.timezone.utc))
    addressed = lines.select("student_id", "week_start", "assessments", "report_line").join(recipients(students, parents), "student_id", "left").checkpoint()
    messages = addressed.where("recipient is not null").groupBy("recipient", "week_start").agg(
        F.sort_array(F.collect_list(F.struct("student_id", "report_line"))).alias("lines"), F.sum("assessments").alias("assessments"))
    greeting = F.concat(F.lit("Dear parent or guardian,\n\nthese are the results of the week of "), F.col("week_start").cast("string"), F.lit(":\n\n"))
    body = F.concat(greeting, F.array_join(F.col("lines.report_line"), "\n"), F.lit("\n"))
    table = messages.select("recipient", "week_start", F.col("lines.student_id").alias("student_ids"), "assessments", body.alias("body"))
    return ChangeResult(table, {"without_recipient": addressed.where("recipient is null").select("student_id").distinct()})


def write_messages(messages: DataFrame, path: str, written_at: dt.datetime) -> None:
    """Write messages as text with their recipient and time above them; nothing is sent."""
    head = F.concat(F.lit("To: "), "recipient", F.lit(f"\nDate: {written_at:%Y-%m-%dT%H:%M:%SZ}\n\n"))
    write_text(messages.select(F.concat(head, "body").alias("message")), "message", path)


def student_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents to a new folder, as a table and as one line of JSON per student; returns them."""
    out = scratch_path(spark, "student-documents")
    student_documents(*(read_records(spark, tables_dir, spec) for spec in (STUDENT, PARENT, TEACHER, ASSESSMENT))).write.parquet(f"{out}/table")
    documents = spark.read.parquet(f"{out}/table")
    write_json_lines(documents, f"{out}/json")
    return documents


def guardian_weekly_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages and the students without a recipient to a new folder; returns the messages."""
    out, now = scratch_path(spark, "guardian-messages"), dt.datetime.now(dt.timezone.utc)
    result = guardian_messages(*(read_records(spark, tables_dir, spec) for spec in (ASSESSMENT, STUDENT, PARENT)), now)
    result.table.write.parquet(f"{out}/table")
    messages = spark.read.parquet(f"{out}/table")
    write_messages(messages, f"{out}/text", now)
    result.reports["without_recipient"].write.parquet(f"{out}/without-recipient")
    return messages
