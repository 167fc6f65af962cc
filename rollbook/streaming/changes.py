"""Streaming versions of the ordered change jobs: assessment update requests
and upload files applied as they arrive.

The table is kept current by parts (:mod:`rollbook.streaming.keyed`): a batch
rewrites only the parts whose keys it changes, and disk use doesn't grow with
the number of batches. Every row remembers which change gave it its values, so
an earlier change that arrives later is ignored. Reports are written under the
batch's number. A batch that runs again after a stop overwrites its own output,
so a restart from the checkpoint applies nothing twice, whatever the batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.joins import sized
from rollbook.plans.requests import update_records_with_status
from rollbook.plans.uploads import upload_changes
from rollbook.session import checkpoint_dir, scratch_path
from rollbook.sources.requests import update_values
from rollbook.sources.tables import INPUT_COLUMNS, read_records
from rollbook.specs import ASSESSMENT, TableSpec
from rollbook.streaming.feed import file_glob
from rollbook.streaming.keyed import PARTS, KeyedTable

# The place of a change in the order of all changes: request and record, or file and row.
ORDER = {"change_no": "bigint", "record_no": "int"}


def current(spark: SparkSession, out_dir: str, spec: TableSpec, parts: int = PARTS) -> KeyedTable:
    order = ", ".join(f"{c} {t}" for c, t in ORDER.items())
    return KeyedTable(spark, f"{out_dir}/table", f"{spec.ddl}, {order}", (spec.key,), parts)


def unchanged(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that no change has touched yet."""
    return rows.select(*spec.names, *[F.lit(None).cast(t).alias(c) for c, t in ORDER.items()])


def apply_changes(table: KeyedTable, spec: TableSpec, changes: DataFrame, inserted: DataFrame | None, batch_id: int) -> None:
    """Give rows the values of the last of ``changes`` (the spec's columns and the order) for their key, and add ``inserted``."""
    values = F.struct(*spec.value_names, *ORDER)
    last = changes.where(F.col(spec.key).isNotNull()).groupBy(F.col(spec.key).alias("_k")).agg(F.max_by(values, F.struct(*ORDER)).alias("_new"))
    last = sized(last)
    touched = last.select(F.col("_k").alias(spec.key))
    if inserted is not None:
        inserted = inserted.checkpoint()
        touched = touched.union(inserted.select(spec.key))
    parts = table.parts_of(touched)
    rows = table.read(batch_id, parts)
    joined = rows.join(last, rows[spec.key] == last["_k"], "left")
    old, new = F.struct(*ORDER), F.struct(*[F.col(f"_new.{c}") for c in ORDER])
    newer = F.col("_k").isNotNull() & (F.col("change_no").isNull() | (new > old))
    rows = joined.select(spec.key, *[F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in [*spec.value_names, *ORDER]]).select(*rows.columns)
    table.write(rows if inserted is None else rows.unionByName(unchanged(inserted, spec)), batch_id, parts, inserted)


def written_table(spark: SparkSession, out_dir: str, spec: TableSpec, parts: int = PARTS) -> DataFrame:
    """The table as the stream's last batch left it."""
    return current(spark, out_dir, spec, parts).read().select(*spec.names)


def start_update_stream(requests: DataFrame, base: DataFrame, out_dir: str, checkpoint: str, spec: TableSpec = ASSESSMENT, parts: int = PARTS) -> StreamingQuery:
    """Apply update requests for ``spec`` as they arrive, the last record per key winning.

    Rejected requests are listed under ``rejected/batch_id=<n>``.
    """
    table = current(base.sparkSession, out_dir, spec, parts)
    table.start(unchanged(base, spec), base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(base.sparkSession)
        recs, per_req = update_records_with_status(batch, spec)
        per_req = per_req.checkpoint()
        valid = recs.join(per_req.where("valid").select("request_id"), "request_id", "left_semi")
        changes = valid.select(*update_values(spec), F.col("request_id").alias("change_no"), F.col("item_no").alias("record_no"))
        apply_changes(table, spec, changes, None, batch_id)
        per_req.where(~F.col("valid")).select("request_id").write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id={batch_id}")

    src = requests.where((F.col("route") == "update") & (F.col("target_table") == spec.name))
    return src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_upload_stream(uploads: DataFrame, base: DataFrame, out_dir: str, checkpoint: str, spec: TableSpec = ASSESSMENT, parts: int = PARTS) -> StreamingQuery:
    """Merge upload files for ``spec`` as they land, in file_id order; ``outcomes/batch_id=<n>`` tells what became of each file."""
    table = current(base.sparkSession, out_dir, spec, parts)
    table.start(unchanged(base, spec), base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(base.sparkSession)
        ch = upload_changes(table.read(batch_id), batch, spec)
        ch.outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes/batch_id={batch_id}")
        changes = ch.updates.withColumnsRenamed({"file_id": "change_no", "row_no": "record_no"})
        apply_changes(table, spec, changes, ch.inserted, batch_id)

    src = uploads.where(F.col("target_table") == spec.name)
    return src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_apply_assessment_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "assessment-updates")
    base = read_records(spark, tables_dir, ASSESSMENT)
    reqs = spark.readStream.schema(INPUT_COLUMNS["api_requests"]).parquet(file_glob(tables_dir, "api_requests"))
    start_update_stream(reqs, base, out, f"{out}/_checkpoint").awaitTermination()
    return written_table(spark, out, ASSESSMENT)


def stream_ingest_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "assessment-uploads")
    base = read_records(spark, tables_dir, ASSESSMENT)
    ups = spark.readStream.schema(INPUT_COLUMNS["upload_files"]).parquet(file_glob(tables_dir, "upload_files"))
    start_upload_stream(ups, base, out, f"{out}/_checkpoint").awaitTermination()
    return written_table(spark, out, ASSESSMENT)
