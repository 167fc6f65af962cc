"""Jobs over the API request log: parse and validate bodies, apply updates,
deletes, adds, single inserts and keyed creates, and count what each request
touched.

Each job turns a whole batch of requests into one plan: the requests become
rows, validity becomes columns, the order of requests becomes a sort key, and
the effect on the table is one aggregate and one join. The number of Spark
jobs does not grow with the number of requests or records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.changes import delete_keys, last_per_key, matched_rows, replace_values
from rollbook.operators.ids import assign_new_keys, top_key_number
from rollbook.operators.joins import keys_present
from rollbook.plans.results import ChangeResult, union_per_table
from rollbook.sources.requests import (
    explode_records,
    field_text,
    loose_score_ok,
    loose_values,
    parse_request_bodies,
    update_field_errors,
    update_values,
)
from rollbook.sources.tables import read_input, read_records
from rollbook.specs import ALL_SPECS, ASSESSMENT, CLASS, PARENT, STUDENT, TEACHER, TableSpec

REQ_COLS = ["request_id", "route", "target_table"]


def _requests_for(requests: DataFrame, route: str | tuple[str, ...], spec: TableSpec | None) -> DataFrame:
    routes = (route,) if isinstance(route, str) else route
    r = requests.where(F.col("route").isin(*routes))
    if spec is not None:
        r = r.where(F.col("target_table") == spec.name)
    return r


def _parsed_for(requests: DataFrame, route: str | tuple[str, ...], spec: TableSpec | None) -> DataFrame:
    """Requests of the given route(s) and table with parsed bodies; already parsed input is only filtered.

    Callers that run several request jobs over one log parse it once with
    :func:`rollbook.sources.requests.parse_request_bodies` and pass that in.
    """
    r = _requests_for(requests, route, spec)
    return r if "body_ok" in r.columns else parse_request_bodies(r)


def parse_request_records(requests: DataFrame) -> ChangeResult:
    """One row per record and present field of add, update, create and insert bodies.

    ``value`` is a string decoded, the JSON text of a number or boolean, NULL
    for null. Bodies that do not parse to the expected shape give no rows and
    are listed in the ``unparseable`` report.
    """
    parsed = _parsed_for(requests, ("add", "update", "create", "insert"), None)
    recs = explode_records(parsed, REQ_COLS)
    fields = recs.select(*REQ_COLS, "item_no", "text", F.explode(F.map_keys("kinds")).alias("field"))
    out = fields.select(
        *REQ_COLS,
        "item_no",
        "field",
        F.try_element_at("text", "field").alias("value"),
    )
    bad = parsed.where(~F.col("body_ok")).select(*REQ_COLS, "body")
    return ChangeResult(out, {"unparseable": bad})


def validate_update_requests(requests: DataFrame) -> DataFrame:
    """Update-schema errors per record of update, create and insert requests.

    For ``insert`` the key may be absent. A body that does not parse gives one
    row with item_no 0 and the error ``body: invalid json``.
    """
    parsed = _parsed_for(requests, ("update", "create", "insert"), None)
    recs = explode_records(parsed, REQ_COLS)
    errors = F.array().cast("array<string>")
    for spec in ALL_SPECS:
        own = F.when(F.col("route") == "insert", update_field_errors(spec, key_optional=True)).otherwise(update_field_errors(spec))
        errors = F.when(F.col("target_table") == spec.name, own).otherwise(errors)
    good = recs.where(F.col("target_table").isin([s.name for s in ALL_SPECS])).select(*REQ_COLS, "item_no", errors.alias("errors"))
    bad = parsed.where(~F.col("body_ok")).select(
        *REQ_COLS, F.lit(0).cast("int").alias("item_no"), F.array(F.lit("body: invalid json")).alias("errors")
    )
    return good.unionByName(bad).withColumn("valid", F.size("errors") == 0)


def update_records_with_status(requests: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(records with errors, per-request validity) of update requests for one table."""
    parsed = _parsed_for(requests, "update", spec)
    recs = explode_records(parsed, REQ_COLS).withColumn("errors", update_field_errors(spec))
    per_req = (
        parsed.select("request_id", "body_ok")
        .join(
            recs.groupBy("request_id").agg(F.max(F.size("errors") > 0).alias("has_bad")),
            "request_id",
            "left",
        )
        .select("request_id", (F.col("body_ok") & ~F.coalesce("has_bad", F.lit(False))).alias("valid"))
    )
    return recs, per_req


def update_table(target: DataFrame, requests: DataFrame, spec: TableSpec, in_order: bool = False) -> ChangeResult:
    """Apply update requests in request order; each valid record replaces the
    non-key values of every row with its key.

    A request with any invalid record is rejected. Unless ``in_order``, a
    request that names one existing key twice fails whole. Updates never
    change the set of keys, so "existing" means present in ``target``.
    Applying N requests in order equals keeping, per key, the record with the
    greatest (request_id, item_no), which is one map-side aggregate.
    """
    recs, per_req = update_records_with_status(requests, spec)
    valid = recs.join(per_req.where("valid").select("request_id"), "request_id", "left_semi")
    keyed = valid.select("request_id", "item_no", *update_values(spec))
    status = per_req.select("request_id", F.when(F.col("valid"), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"))
    if not in_order:
        repeated = (
            keyed.where(F.col(spec.key).isNotNull())
            .groupBy("request_id", spec.key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2)
        )
        existing = keys_present(target, spec.key, repeated, spec.key, "_ek")
        failed = repeated.join(existing, repeated[spec.key] == existing["_ek"], "left_semi").select("request_id").distinct()
        keyed = keyed.join(failed, "request_id", "left_anti")
        status = status.join(failed.withColumn("_failed", F.lit(True)), "request_id", "left").select(
            "request_id", F.when(F.col("_failed"), F.lit("failed")).otherwise(F.col("status")).alias("status")
        )
    updates = last_per_key(keyed, spec, ["request_id", "item_no"])
    return ChangeResult(replace_values(target, updates, spec), {"request_status": status})


def delete_requests(target: DataFrame, requests: DataFrame, spec: TableSpec) -> ChangeResult:
    """Remove every row whose key equals the path key of a delete request.

    Keys match exactly as text; NULL-keyed rows always stay. The report
    counts the rows each request removed.
    """
    dels = _requests_for(requests, "delete", spec).select("request_id", "path_key")
    remaining = delete_keys(target, dels, spec.key, "path_key")
    removed = matched_rows(dels, "path_key", target, spec.key).withColumnRenamed("_rows", "rows_removed")
    return ChangeResult(remaining, {"rows_removed": removed})


def add_request_records(requests: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(accepted records with typed values, per-request status) of add requests."""
    parsed = _parsed_for(requests, "add", spec)
    recs = explode_records(parsed, REQ_COLS).withColumn("_score_ok", loose_score_ok(spec))
    bad_score = recs.where(~F.col("_score_ok")).select("request_id").distinct().withColumn("_bad", F.lit(True))
    status = parsed.select("request_id", "body_ok").join(bad_score, "request_id", "left").select(
        "request_id",
        F.when(~F.col("body_ok"), F.lit("skipped"))
        .when(F.col("_bad"), F.lit("rejected"))
        .otherwise(F.lit("applied"))
        .alias("status"),
    )
    accepted = recs.join(bad_score, "request_id", "left_anti").select(
        "request_id", "item_no", *loose_values(spec)
    )
    return accepted, status


def add_records(target: DataFrame, requests: DataFrame, spec: TableSpec, start_after: int | None = None) -> ChangeResult:
    """Records of add requests under new sequential keys, in (request_id, item_no) order.

    A given key and unknown fields are dropped; absent or null text becomes
    "", a missing score 0.0, dates follow the date rule. Only the new rows
    are returned; ``request_status`` reports skipped and rejected requests.
    """
    accepted, status = add_request_records(requests, spec)
    base = top_key_number(target, spec) if start_after is None else start_after
    keyed = assign_new_keys(accepted.drop(spec.key), base, spec, ["request_id", "item_no"])
    return ChangeResult(keyed.select(*spec.names), {"request_status": status})


def insert_request_records(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = _parsed_for(requests, "insert", STUDENT)
    recs = explode_records(parsed, REQ_COLS)
    checks = update_field_errors(STUDENT)
    errs = F.filter(checks, lambda e: ~e.startswith(f"{STUDENT.key}:"))
    recs = recs.withColumn("errors", errs)
    status = parsed.select("request_id", "body_ok").join(recs.select("request_id", "errors"), "request_id", "left").select(
        "request_id",
        F.when(~F.col("body_ok"), F.lit("rejected"))
        .when(F.size("errors") > 0, F.lit("rejected"))
        .otherwise(F.lit("applied"))
        .alias("status"),
        "errors",
    )
    valid = recs.where(F.size("errors") == 0).select("request_id", *update_values(STUDENT))
    return valid, status


def insert_student_returning(target: DataFrame, requests: DataFrame, start_after: int | None = None) -> ChangeResult:
    """Valid single-student inserts under new sequential keys, in request order.

    Returns request_id, the new student_id and the stored values; the given
    key is ignored.
    """
    valid, status = insert_request_records(requests)
    base = top_key_number(target, STUDENT) if start_after is None else start_after
    keyed = assign_new_keys(valid.drop(STUDENT.key), base, STUDENT, ["request_id"])
    return ChangeResult(keyed.select("request_id", *STUDENT.names), {"request_status": status})


def create_classes(requests: DataFrame) -> ChangeResult:
    """Records of valid create requests, keys as given, with no uniqueness check.

    One invalid record, or a body that is not an array, rejects the request.
    """
    parsed = _parsed_for(requests, "create", None)
    recs = explode_records(parsed, REQ_COLS).withColumn("errors", update_field_errors(CLASS))
    bad = recs.where(F.size("errors") > 0).select("request_id").distinct()
    ok_reqs = parsed.where("body_ok").select("request_id").join(bad, "request_id", "left_anti")
    rows = recs.join(ok_reqs, "request_id", "left_semi").select("request_id", "item_no", *update_values(CLASS))
    status = parsed.select("request_id").join(ok_reqs.withColumn("_ok", F.lit(True)), "request_id", "left").select(
        "request_id", F.when(F.col("_ok"), F.lit("applied")).otherwise(F.lit("rejected")).alias("status")
    )
    return ChangeResult(rows, {"request_status": status})


def request_change_counts(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per update or delete request: records submitted and stored rows their keys match.

    Validity is not checked. Stored keys are counted once per table (map-side
    combined), so a key held by many rows costs one row in the join.
    """

    def build(spec: TableSpec) -> DataFrame:
        reqs = _requests_for(requests, ("update", "delete"), spec)
        parsed = parse_request_bodies(reqs.where(F.col("route") == "update"))
        submitted_upd = parsed.select(
            *REQ_COLS, F.when(F.col("body_ok"), F.size("records")).otherwise(F.lit(0)).cast("bigint").alias("submitted")
        )
        keys_upd = explode_records(parsed, ["request_id"]).select("request_id", field_text(spec.key).alias("_k"))
        dels = reqs.where(F.col("route") == "delete")
        submitted_del = dels.select(*REQ_COLS, F.lit(1).cast("bigint").alias("submitted"))
        keys_del = dels.select("request_id", F.col("path_key").alias("_k"))
        keys = keys_upd.unionByName(keys_del)
        matched = (
            matched_rows(keys, "_k", tables[spec.name], spec.key)
            .groupBy("request_id")
            .agg(F.sum("_rows").cast("bigint").alias("matched"))
        )
        return (
            submitted_upd.unionByName(submitted_del)
            .join(matched, "request_id", "left")
            .select(*REQ_COLS, "submitted", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))
        )

    return union_per_table(build, ALL_SPECS)


# Jobs over a folder of tables.

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "api_requests")


def parse_request_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_request_records(_requests(spark, tables_dir)).table


def validate_update_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_update_requests(_requests(spark, tables_dir))


def _update_job(spec: TableSpec, in_order: bool = False):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return update_table(read_records(spark, tables_dir, spec), _requests(spark, tables_dir), spec, in_order).table

    job.__name__ = f"update_{spec.stored}_job"
    job.__doc__ = f"Apply every update request for the {spec.name} table in request order."
    return job


update_students_job = _update_job(STUDENT)
update_parents_job = _update_job(PARENT)
update_teachers_job = _update_job(TEACHER)
update_classes_job = _update_job(CLASS)
update_assessments_in_order_job = _update_job(ASSESSMENT, in_order=True)


def _delete_job(spec: TableSpec):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return delete_requests(read_records(spark, tables_dir, spec), _requests(spark, tables_dir), spec).table

    job.__name__ = f"apply_{spec.name}_deletes_job"
    job.__doc__ = f"Apply every delete request for the {spec.name} table."
    return job


apply_student_deletes_job = _delete_job(STUDENT)
apply_assessment_deletes_job = _delete_job(ASSESSMENT)
apply_class_deletes_job = _delete_job(CLASS)
apply_parent_deletes_job = _delete_job(PARENT)
apply_teacher_deletes_job = _delete_job(TEACHER)


def _add_job(spec: TableSpec):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return add_records(read_records(spark, tables_dir, spec), _requests(spark, tables_dir), spec).table

    job.__name__ = f"add_{spec.name}_records_job"
    job.__doc__ = f"Append the records of every add request for the {spec.name} table under new keys."
    return job


add_student_records_job = _add_job(STUDENT)
add_parent_records_job = _add_job(PARENT)
add_teacher_records_job = _add_job(TEACHER)
add_class_records_job = _add_job(CLASS)
add_assessment_records_job = _add_job(ASSESSMENT)


def insert_student_returning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insert_student_returning(read_records(spark, tables_dir, STUDENT), _requests(spark, tables_dir)).table


def create_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return create_classes(_requests(spark, tables_dir)).table.select(*CLASS.names)


def request_change_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {s.name: read_records(spark, tables_dir, s) for s in ALL_SPECS}
    return request_change_counts(_requests(spark, tables_dir), tables)


APPLY_DELETES_SQL = """
SELECT t.* FROM {stored} t
WHERE NOT EXISTS (SELECT 1 FROM api_requests r
                  WHERE r.route = 'delete' AND r.target_table = '{name}' AND r.path_key = t.{key})
"""

APPLY_STUDENT_DELETES_SQL = APPLY_DELETES_SQL.format(stored="students", name="student", key="student_id")
APPLY_ASSESSMENT_DELETES_SQL = APPLY_DELETES_SQL.format(stored="assessments", name="assessment", key="assessment_id")
APPLY_CLASS_DELETES_SQL = APPLY_DELETES_SQL.format(stored="class_sections", name="class", key="class_id")
APPLY_PARENT_DELETES_SQL = APPLY_DELETES_SQL.format(stored="parents", name="parent", key="parent_id")
APPLY_TEACHER_DELETES_SQL = APPLY_DELETES_SQL.format(stored="teachers", name="teacher", key="teacher_id")
