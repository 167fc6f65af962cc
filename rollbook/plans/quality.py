"""Data-quality reports over the five record tables: validation against the
update schema, repeated and malformed keys, dangling references, probable
duplicate students, exact repeats, phone damage, key numbering and top keys.

Per-key reports aggregate with map-side combining, so the re-issued hot key
(a tenth of all assessment rows) is reduced inside each task before it is
shuffled.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.values import format_key, is_well_formed_key, key_number, repaired_phone
from rollbook.operators.ids import next_key, sequence_numbers, string_top_key
from rollbook.sources.tables import read_records
from rollbook.specs import ALL_SPECS, ASSESSMENT, PARENT, STUDENT, TEACHER, TableSpec


def validate_stored(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows that would fail the update schema, with the failing columns.

    Every field must be non-NULL ("" is valid text); a double also fails when NaN.
    """
    checks = []
    for c, t in spec.columns:
        bad = F.col(c).isNull()
        if t == "double":
            bad = bad | F.isnan(F.col(c))
        checks.append(F.when(bad, F.lit(c)))
    return records.withColumn("errors", F.array_compact(F.array(*checks))).where(F.size("errors") > 0)


VALIDATE_STORED_STUDENTS_SQL = """
SELECT *, list_filter([
    CASE WHEN student_id IS NULL THEN 'student_id' END,
    CASE WHEN first_name IS NULL THEN 'first_name' END,
    CASE WHEN last_name IS NULL THEN 'last_name' END,
    CASE WHEN date_of_birth IS NULL THEN 'date_of_birth' END,
    CASE WHEN gender IS NULL THEN 'gender' END,
    CASE WHEN address IS NULL THEN 'address' END,
    CASE WHEN parent_id IS NULL THEN 'parent_id' END,
    CASE WHEN teacher_id IS NULL THEN 'teacher_id' END], lambda x: x IS NOT NULL) AS errors
FROM students
WHERE student_id IS NULL OR first_name IS NULL OR last_name IS NULL OR date_of_birth IS NULL
   OR gender IS NULL OR address IS NULL OR parent_id IS NULL OR teacher_id IS NULL
"""

VALIDATE_STORED_ASSESSMENTS_SQL = """
SELECT *, list_filter([
    CASE WHEN assessment_id IS NULL THEN 'assessment_id' END,
    CASE WHEN student_id IS NULL THEN 'student_id' END,
    CASE WHEN assessment_name IS NULL THEN 'assessment_name' END,
    CASE WHEN assessment_date IS NULL THEN 'assessment_date' END,
    CASE WHEN assessment_score IS NULL OR isnan(assessment_score) THEN 'assessment_score' END,
    CASE WHEN assessment_notes IS NULL THEN 'assessment_notes' END], lambda x: x IS NOT NULL) AS errors
FROM assessments
WHERE assessment_id IS NULL OR student_id IS NULL OR assessment_name IS NULL OR assessment_date IS NULL
   OR assessment_score IS NULL OR isnan(assessment_score) OR assessment_notes IS NULL
"""


def duplicate_keys(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct whole rows among them.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    whole = F.struct(*spec.names)
    return (
        records.where(F.col(spec.key).isNotNull())
        .groupBy(F.col(spec.key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole).alias("versions"))
        .where(F.col("row_count") >= 2)
        .select(F.lit(spec.stored).alias("table_name"), "key_value", "row_count", "versions")
    )


def duplicate_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_keys(tables[s.name], s) for s in ALL_SPECS])


def _per_table_sql(template: str) -> str:
    parts = []
    for s in ALL_SPECS:
        parts.append(
            template.format(stored=s.stored, key=s.key, prefix=s.prefix, cols=", ".join(s.names), name=s.name)
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEYS_REPORT_SQL = _per_table_sql(
    "SELECT '{stored}' AS table_name, key_value, count(*) AS row_count, count(DISTINCT r) AS versions "
    "FROM (SELECT {key} AS key_value, row({cols}) AS r FROM {stored} WHERE {key} IS NOT NULL) "
    "GROUP BY key_value HAVING count(*) >= 2"
)


def malformed_keys(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values that are not the upper-case prefix followed only by digits; NULL is one group."""
    return (
        records.where(~is_well_formed_key(spec.key, spec.prefix))
        .groupBy(F.col(spec.key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.stored).alias("table_name"), "key_value", "row_count")
    )


def malformed_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [malformed_keys(tables[s.name], s) for s in ALL_SPECS])


MALFORMED_KEYS_REPORT_SQL = _per_table_sql(
    "SELECT '{stored}' AS table_name, {key} AS key_value, count(*) AS row_count FROM {stored} "
    "WHERE NOT coalesce(regexp_full_match({key}, '{prefix}[0-9]+'), false) GROUP BY {key}"
)

# The links that column names imply: (source table, column, target table).
LINKS = (
    ("student", "parent_id", "parent"),
    ("student", "teacher_id", "teacher"),
    ("teacher", "class_id", "class"),
    ("class", "teacher_id", "teacher"),
    ("assessment", "student_id", "student"),
)


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Reference values that name no row of the linked table, per link, with row counts."""
    from rollbook.specs import SPECS

    parts = []
    for src, col, dst in LINKS:
        s_spec, d_spec = SPECS[src], SPECS[dst]
        targets = tables[dst].where(F.col(d_spec.key).isNotNull()).select(F.col(d_spec.key).alias("ref_value")).distinct()
        refs = (
            tables[src]
            .where(F.col(col).isNotNull() & (F.col(col) != ""))
            .groupBy(F.col(col).alias("ref_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parts.append(
            refs.join(targets, "ref_value", "left_anti").select(
                F.lit(f"{s_spec.stored}.{col}").alias("link"), "ref_value", "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _dangling_sql() -> str:
    from rollbook.specs import SPECS

    parts = []
    for src, col, dst in LINKS:
        s, d = SPECS[src], SPECS[dst]
        parts.append(
            f"SELECT '{s.stored}.{col}' AS link, {col} AS ref_value, count(*) AS row_count FROM {s.stored} x "
            f"WHERE {col} IS NOT NULL AND {col} <> '' "
            f"AND NOT EXISTS (SELECT 1 FROM {d.stored} y WHERE y.{d.key} = x.{col}) GROUP BY {col}"
        )
    return "\nUNION ALL\n".join(parts)


DANGLING_REFERENCES_SQL = _dangling_sql()


@F.pandas_udf(T.StringType())
def fold_name(s: pd.Series) -> pd.Series:
    """Trim white space, apply Unicode NFC and full case folding (``'ÉMILE '`` -> ``'émile'``).

    Spark has no Unicode normalization or full case folding built in, so this
    one small step runs as a vectorized pandas function on name columns only.
    """
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).casefold())


def probable_duplicate_students(students: DataFrame) -> DataFrame:
    """Groups of equal folded names and birth date that hold two or more distinct keys."""
    base = students.where(
        F.col("student_id").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
        & F.col("date_of_birth").isNotNull()
    ).select("student_id", "first_name", "last_name", "date_of_birth")
    folded = base.select(
        fold_name("first_name").alias("first_name_norm"),
        fold_name("last_name").alias("last_name_norm"),
        "date_of_birth",
        "student_id",
    ).where((F.col("first_name_norm") != "") & (F.col("last_name_norm") != ""))
    return (
        folded.distinct()
        .groupBy("first_name_norm", "last_name_norm", "date_of_birth")
        .agg(F.array_sort(F.collect_list("student_id")).alias("student_ids"), F.count(F.lit(1)).alias("id_count"))
        .where(F.col("id_count") >= 2)
    )


def drop_exact_duplicates(records: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equals NULL, NaN equals NaN)."""
    return records.dropDuplicates()


DROP_EXACT_DUPLICATE_ASSESSMENTS_SQL = "SELECT DISTINCT * FROM assessments"


def phone_repairs(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose phone number the repair changes, with the value before and after."""
    after = repaired_phone("phone_number")
    return records.where(~F.col("phone_number").eqNullSafe(after)).select(
        F.lit(spec.stored).alias("table_name"),
        F.col(spec.key).alias("key_value"),
        F.col("phone_number").alias("phone_before"),
        after.alias("phone_after"),
    )


REPAIR_PHONE_NUMBERS_SQL = """
WITH p AS (SELECT 'parents' AS table_name, parent_id AS key_value, phone_number FROM parents
           UNION ALL SELECT 'teachers', teacher_id, phone_number FROM teachers),
r AS (SELECT table_name, key_value, phone_number AS phone_before,
             CASE WHEN phone_number IS NULL THEN NULL
                  WHEN phone_number IN ('nan', 'NaN', 'None') OR regexp_full_match(phone_number, '\\s*') THEN NULL
                  WHEN regexp_full_match(phone_number, '[0-9]+\\.0') THEN left(phone_number, length(phone_number) - 2)
                  ELSE phone_number END AS phone_after
      FROM p)
SELECT * FROM r WHERE phone_before IS DISTINCT FROM phone_after
"""


def key_renumbering(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Fresh keys for distinct rows that wrongly share a key, keeping one holder per key.

    Among the distinct versions of a repeated key, the least (in column
    order) keeps the key; each other version takes a new key after the
    table's greatest key number, numbered in (key, version) order. Exact
    repeats of a version are one record and share its key. Result: one row
    per version that moves, with the old and new key and its row count.
    """
    k = spec.key
    whole = F.struct(*spec.names)
    versions = (
        records.where(F.col(k).isNotNull())
        .groupBy(F.col(k).alias("old_key"), whole.alias("row"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    holders = versions.groupBy("old_key").agg(F.min("row").alias("holder"), F.count(F.lit(1)).alias("n_versions"))
    movers = versions.join(holders.where(F.col("n_versions") >= 2), "old_key").where(F.col("row") != F.col("holder"))
    top = records.agg(F.coalesce(F.max(key_number(k, spec.prefix)), F.lit(0)).alias("m")).first()["m"]
    numbered = sequence_numbers(movers.select("old_key", "row", "rows"), ["old_key", "row"], "_seq")
    return numbered.select(
        F.lit(spec.stored).alias("table_name"),
        "old_key",
        format_key(spec.prefix, F.lit(str(top)).cast("decimal(38,0)") + F.col("_seq")).alias("new_key"),
        "rows",
        "row",
    )


def renumber_repeated_ids(assessments: DataFrame, students: DataFrame) -> DataFrame:
    """Key renumbering plans for assessments and students, one row per moved version."""
    a = key_renumbering(assessments, ASSESSMENT).select("table_name", "old_key", "new_key", "rows")
    s = key_renumbering(students, STUDENT).select("table_name", "old_key", "new_key", "rows")
    return a.unionByName(s)


def apply_renumbering(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with each moved version under its new key."""
    plan = key_renumbering(records, spec).select(F.col("row").alias("_row"), "new_key")
    whole = F.struct(*spec.names)
    joined = records.withColumn("_row", whole).join(plan, "_row", "left")
    return joined.select(
        *[(F.coalesce("new_key", F.col(c)) if c == spec.key else F.col(c)).alias(c) for c in spec.names]
    )


NEXT_IDS_SQL = _per_table_sql(
    "SELECT '{name}' AS table_name, "
    "'{prefix}' || lpad(CAST(coalesce(max(TRY_CAST(NULLIF(regexp_extract({key}, '^{prefix}([0-9]+)', 1), '') AS HUGEINT)), 0) + 1 AS VARCHAR), "
    "CAST(greatest(3, length(CAST(coalesce(max(TRY_CAST(NULLIF(regexp_extract({key}, '^{prefix}([0-9]+)', 1), '') AS HUGEINT)), 0) + 1 AS VARCHAR))) AS INTEGER), '0') AS next_id "
    "FROM {stored}"
)

STRING_TOP_KEYS_SQL = _per_table_sql(
    "SELECT '{name}' AS table_name, max({key}) FILTER (WHERE starts_with({key}, '{prefix}')) AS top_key FROM {stored}"
)


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Upload files whose bytes equal an earlier file's for the same table.

    One row per repeated file with the first file holding the same content
    and the content's MD5. The first file per content is found by a
    map-side combinable ``min``, so a file uploaded many times never gathers
    its copies in one task.
    """
    hashed = uploads.select("file_id", "file_name", "target_table", F.md5("content").alias("content_md5"))
    first = hashed.groupBy("target_table", "content_md5").agg(F.min("file_id").alias("first_file_id"))
    return hashed.join(first, ["target_table", "content_md5"]).where(F.col("file_id") > F.col("first_file_id")).select(
        "file_id", "file_name", "target_table", "first_file_id", "content_md5"
    )


DUPLICATE_UPLOADS_SQL = """
WITH h AS (SELECT file_id, file_name, target_table, md5(content) AS content_md5 FROM upload_files),
f AS (SELECT target_table, content_md5, min(file_id) AS first_file_id FROM h GROUP BY ALL)
SELECT h.file_id, h.file_name, h.target_table, f.first_file_id, h.content_md5
FROM h JOIN f USING (target_table, content_md5)
WHERE h.file_id > f.first_file_id
"""


def assessment_name_variants(assessments: DataFrame) -> DataFrame:
    """Assessment names grouped after trimming and lower-casing, with their stored spellings.

    ``variants`` lists the distinct stored spellings (code-point order), so
    "Quiz", "quiz" and "Quiz " show up as one name to clean.
    """
    norm = F.lower(F.trim(F.col("assessment_name")))
    s = F.col("assessment_score")
    spellings = assessments.where(F.col("assessment_name").isNotNull()).groupBy(
        norm.alias("name_norm"), F.col("assessment_name")
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(~F.isnan(s), s)).alias("_scored"),
        F.sum(F.when(~F.isnan(s), s)).alias("_sum"),
    )
    return spellings.groupBy("name_norm").agg(
        F.array_sort(F.collect_list("assessment_name")).alias("variants"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("score_avg"),
    )


ASSESSMENT_NAME_VARIANTS_SQL = """
SELECT lower(trim(assessment_name, ' ')) AS name_norm,
       list_sort(list(DISTINCT assessment_name)) AS variants,
       count(*) AS rows,
       avg(CASE WHEN isnan(assessment_score) THEN NULL ELSE assessment_score END) AS score_avg
FROM assessments WHERE assessment_name IS NOT NULL
GROUP BY 1
"""


# Jobs over a folder of tables.

def duplicate_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rollbook.sources.tables import read_input

    return duplicate_uploads(read_input(spark, tables_dir, "upload_files"))


def assessment_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assessment_name_variants(read_records(spark, tables_dir, ASSESSMENT))


def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_records(spark, tables_dir, s) for s in ALL_SPECS}


def validate_stored_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_stored(read_records(spark, tables_dir, STUDENT), STUDENT)


def validate_stored_assessments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_stored(read_records(spark, tables_dir, ASSESSMENT), ASSESSMENT)


def duplicate_keys_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys_report(_all_tables(spark, tables_dir))


def malformed_keys_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_keys_report(_all_tables(spark, tables_dir))


def dangling_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_references(_all_tables(spark, tables_dir))


def probable_duplicate_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return probable_duplicate_students(read_records(spark, tables_dir, STUDENT))


def drop_exact_duplicate_assessments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(read_records(spark, tables_dir, ASSESSMENT))


def repair_phone_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phone_repairs(read_records(spark, tables_dir, PARENT), PARENT).unionByName(
        phone_repairs(read_records(spark, tables_dir, TEACHER), TEACHER)
    )


def renumber_repeated_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renumber_repeated_ids(read_records(spark, tables_dir, ASSESSMENT), read_records(spark, tables_dir, STUDENT))


def next_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _all_tables(spark, tables_dir)
    return reduce(DataFrame.unionByName, [next_key(t[s.name], s) for s in ALL_SPECS])


def string_top_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _all_tables(spark, tables_dir)
    return reduce(DataFrame.unionByName, [string_top_key(t[s.name], s) for s in ALL_SPECS])
