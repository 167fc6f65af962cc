"""Which update request changed which recorded score, and what it was before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import rows_for_keys, sized
from rollbook.operators.scan import running
from rollbook.plans.requests import update_records_with_status
from rollbook.session import checkpoint_dir
from rollbook.sources.requests import update_values
from rollbook.sources.tables import read_input, read_records
from rollbook.specs import ASSESSMENT

RECORD = ["request_id", "item_no"]


def grade_changes(assessments: DataFrame, requests: DataFrame) -> DataFrame:
    """A row per update record and distinct score that it replaced by another, with the number of table rows.

    The first record of a key meets the stored scores; each later one meets the
    score of the record before it. That record is found by a running maximum in
    the order of keys and records, so one key with very many updates still
    spreads over tasks.
    """
    checkpoint_dir(assessments.sparkSession)
    records, per_request = update_records_with_status(requests, ASSESSMENT)
    valid = records.join(per_request.where("valid").select("request_id"), "request_id", "left_semi")
    values = valid.select(*RECORD, *update_values(ASSESSMENT)).select(*RECORD, "assessment_id", F.col("assessment_score").alias("new_score"))
    values = values.join(requests.select("request_id", "received_at"), "request_id").where("assessment_id is not null").checkpoint()
    stored = rows_for_keys(assessments.select("assessment_id", "assessment_score"), "assessment_id", values, "assessment_id")
    stored = sized(stored.groupBy("assessment_id", F.col("assessment_score").alias("old_score")).agg(F.count("*").alias("row_count")))

    order = ["assessment_id", *RECORD]
    ordered = running(values.withColumn("self", F.struct(*order, "new_score")), order, {"before": ("max", "self", False)}).drop("self")
    later = F.coalesce(F.col("before.assessment_id") == F.col("assessment_id"), F.lit(False))
    rows = stored.groupBy("assessment_id").agg(F.sum("row_count").alias("row_count"))
    first = ordered.where(~later).join(stored, "assessment_id")
    again = ordered.where(later).withColumn("old_score", F.col("before.new_score")).join(rows, "assessment_id")
    columns = ["request_id", "received_at", "item_no", "assessment_id", "old_score", "new_score", "row_count"]
    return first.select(columns).union(again.select(columns)).where(~F.col("old_score").eqNullSafe(F.col("new_score")))


def grade_change_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grade_changes(read_records(spark, tables_dir, ASSESSMENT), read_input(spark, tables_dir, "api_requests"))
