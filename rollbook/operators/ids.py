"""Key numbers, next keys and gap-free sequence numbering.

New keys are the table's greatest key number plus a position. The greatest
number is one aggregate (combined map-side). Positions come from
:func:`sequence_numbers`, which numbers rows in a total order without moving
all rows into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.values import format_key, key_number
from rollbook.operators.scan import running
from rollbook.specs import TableSpec


def max_key_number(records: DataFrame, spec: TableSpec, key_col: str | None = None) -> DataFrame:
    """One row, column ``max_n``: the greatest key number, 0 when there is none."""
    k = key_col or spec.key
    return records.agg(F.coalesce(F.max(key_number(k, spec.prefix)), F.lit(0)).cast("decimal(38,0)").alias("max_n"))


def next_key(records: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: the table name and the next key it would issue."""
    return max_key_number(records, spec).select(
        F.lit(spec.name).alias("table_name"), format_key(spec.prefix, F.col("max_n") + 1).alias("next_id")
    )


def string_top_key(records: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: the greatest key in code-point order among keys starting with the prefix."""
    k = F.col(spec.key)
    return records.agg(F.max(F.when(k.startswith(spec.prefix), k)).alias("top_key")).select(
        F.lit(spec.name).alias("table_name"), "top_key"
    )


def sequence_numbers(df: DataFrame, order: list[Column | str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order``, which must be a total order.

    A running count (:func:`rollbook.operators.scan.running`): rows are
    range-partitioned on the order (Spark samples the bounds, so a value
    range holding many rows is split across partitions), each partition is
    counted, the start of every partition comes from the small table of
    counts, and rows are numbered inside their partition. No step gathers all
    rows in one task.
    """
    counted = running(df.withColumn("_one", F.lit(1)), order, {name: ("sum", "_one", True)}, partitions)
    return counted.withColumn(name, F.col(name).cast("bigint")).drop("_one")


def top_key_number(base: DataFrame, spec: TableSpec, key_col: str | None = None) -> int:
    """The greatest key number of ``base`` as a Python int (0 when none); one small aggregate."""
    return int(max_key_number(base, spec, key_col).first()["max_n"])


def assign_new_keys(rows: DataFrame, start_after: int, spec: TableSpec, order: list[Column | str], key_col: str | None = None) -> DataFrame:
    """Give ``rows`` consecutive new keys numbered after ``start_after``.

    ``order`` fixes which row takes which number; it must be total.
    """
    k = key_col or spec.key
    numbered = sequence_numbers(rows, order, "_seq")
    return numbered.withColumn(k, format_key(spec.prefix, F.lit(str(start_after)).cast("decimal(38,0)") + F.col("_seq"))).drop("_seq")
