"""Erasing what is left of deleted students wherever their key still stands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import sized
from rollbook.plans.results import ChangeResult
from rollbook.session import checkpoint_dir, scratch_path
from rollbook.sinks import write_result
from rollbook.sources.requests import explode_records, parse_json_object, parse_request_bodies
from rollbook.sources.tables import read_input, read_records
from rollbook.sources.uploads import route_uploads, upload_cells
from rollbook.specs import ASSESSMENT, STUDENT

KEY = "student_id"
NAMES_STUDENTS = "target_table in ('student', 'assessment')"


def json_key(text: str) -> Column:
    """The student key in a JSON object of a student or an assessment; NULL for other tables and other text."""
    fields, values = parse_json_object(text)
    return F.when(F.expr(NAMES_STUDENTS) & values.isNotNull(), F.try_element_at(fields, F.lit(KEY)))


def erase_deleted_students(tables: dict[str, DataFrame]) -> ChangeResult:
    """Remove every record of a student that a request deleted.

    ``tables`` holds the stored tables and raw inputs by name. The result's
    ``table`` counts the records found per key and table; ``students``,
    ``assessments``, ``feed_rows`` and ``grid_snapshots`` are the tables without
    them. Requests and upload files are kept as they came; ``requests_left`` and
    ``uploads_left`` list those that still hold such records.
    """
    requests = tables["api_requests"]
    checkpoint_dir(requests.sparkSession)
    deletes = requests.where("route = 'delete' and target_table = 'student' and path_key <> ''")
    erased = sized(deletes.select(F.col("path_key").alias("_key")).distinct())

    keys = {"students": F.col(KEY), "assessments": F.col(KEY), "feed_rows": json_key("record"), "grid_snapshots": json_key("row_json")}
    found, kept = [], {}
    for name, key in keys.items():
        keyed = tables[name].withColumn("_key", key)
        found.append(keyed.join(erased, "_key", "left_semi").select(F.col("_key").alias(KEY), F.lit(name).alias("table_name")))
        kept[name] = keyed.join(erased, "_key", "left_anti").select(tables[name].columns)

    # A student key in an 'add' or 'insert' request means nothing: the record gets a new one.
    named = requests.where(NAMES_STUDENTS).where("route in ('add', 'update', 'create', 'insert') and not (target_table = 'student' and route in ('add', 'insert'))")
    records = explode_records(parse_request_bodies(named), ["request_id"]).select("request_id", F.try_element_at("text", F.lit(KEY)).alias("_key"))
    in_requests = records.join(erased, "_key", "left_semi").checkpoint()
    files = route_uploads(tables["upload_files"]).where(NAMES_STUDENTS).where("accepted")
    cells = upload_cells(files).where(F.col("column_name") == KEY).select("file_id", "row_no", F.col("cell").alias("_key"))
    in_uploads = cells.join(erased, "_key", "left_semi").distinct().checkpoint()
    found += [rows.select(F.col("_key").alias(KEY), F.lit(name).alias("table_name")) for rows, name in ((in_requests, "api_requests"), (in_uploads, "upload_files"))]

    report = reduce(DataFrame.union, found).groupBy(KEY, "table_name").agg(F.count("*").alias("records"))
    left = {"requests_left": in_requests.select("request_id", F.col("_key").alias(KEY)).distinct(), "uploads_left": in_uploads.select("file_id", F.col("_key").alias(KEY)).distinct()}
    return ChangeResult(report, {**kept, **left})


def erase_deleted_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleared tables and the lists to a new folder; returns the counts."""
    tables = {spec.stored: read_records(spark, tables_dir, spec) for spec in (STUDENT, ASSESSMENT)}
    tables |= {name: read_input(spark, tables_dir, name) for name in ("api_requests", "feed_rows", "grid_snapshots", "upload_files")}
    out = scratch_path(spark, "erased-students")
    write_result(erase_deleted_students(tables), out)
    return spark.read.parquet(f"{out}/table")
