"""Stored record tables and raw input tables, read from a folder of Parquet files.

A table folder holds one ``<name>.parquet`` per table. Record tables are read
with their spec's columns and types, so later operators can rely on them; the
scan prunes to the columns a job uses and pushes its filters down.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.specs import TableSpec

INPUT_COLUMNS = {
    "upload_files": "file_id bigint, file_name string, target_table string, uploaded_at timestamp, content binary",
    "api_requests": "request_id bigint, received_at timestamp, route string, target_table string, body string, path_key string",
    "grid_snapshots": "snapshot_id bigint, target_table string, saved_at timestamp, row_no int, row_json string, selected boolean",
    "feed_rows": "file_name string, line_no int, arrived_at timestamp, target_table string, record string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files under ``path``; no rows when nothing has been written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_records(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """A stored record table with its spec's columns, in table order."""
    df = spark.read.parquet(table_path(tables_dir, spec.stored))
    return conform_types(df, spec)


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the spec's types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the raw input tables (uploads, requests, grid rows, feed lines)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = [c.strip().split(" ") for c in INPUT_COLUMNS[name].split(",")]
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def empty_records(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)
