"""Keyed changes on bag-shaped record tables: replace values, delete keys,
append rows and pick the last change per key.

Parquet tables have no row-level ``UPDATE`` or ``DELETE``, so every change is
a join or a filter producing the table's new contents. Keys match by exact
text and a NULL key never matches. All rows that share a matched key change
together, and repeated rows are kept.

Scale notes: the change side is first reduced to one row per key with a
map-side combinable aggregate. The table side keeps its natural partitioning
and is joined with a left (or anti) join, for which adaptive execution both
broadcasts a small change set once its size is measured and splits a skewed
key (such as the re-issued hot assessment key) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import keys_present, rows_for_keys, sized
from rollbook.specs import TableSpec


def last_per_key(changes: DataFrame, spec: TableSpec, order: list[str]) -> DataFrame:
    """One row per non-NULL key: the change with the greatest ``order``.

    ``changes`` holds the key, the non-key columns and the order columns.
    """
    vals = F.struct(*spec.value_names)
    by = F.struct(*order)
    return (
        changes.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.max_by(vals, by).alias("_v"))
        .select(spec.key, *[F.col(f"_v.{c}").alias(c) for c in spec.value_names])
    )


def replace_values(target: DataFrame, updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Every target row whose key equals an update's key takes all the update's non-key values.

    ``updates`` must hold at most one row per key. NULL values are written
    too (a matched NULL replaces the stored value), which a ``coalesce``
    would lose.
    """
    u = sized(
        updates.select(
            F.col(spec.key).alias("_k"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_u_{c}") for c in spec.value_names]
        )
    )
    j = target.join(u, target[spec.key] == u["_k"], "left")
    cols = []
    for c in spec.names:
        if c == spec.key:
            cols.append(F.col(c))
        else:
            cols.append(F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*cols)


def delete_keys(target: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None) -> DataFrame:
    """Remove every row whose key equals one of ``keys``; NULL-keyed rows stay.

    An anti join, not ``NOT IN``: ``NOT IN`` would drop NULL-keyed rows and
    does not scale to a large key set.
    """
    kc = keys_col or key
    k = sized(keys.where(F.col(kc).isNotNull()).select(F.col(kc).alias("_dk")).distinct())
    return target.join(k, target[key] == k["_dk"], "left_anti")


def key_row_counts(target: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key, reduced map-side before the shuffle."""
    return target.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))


def matched_rows(items: DataFrame, item_key: str, target: DataFrame, key: str) -> DataFrame:
    """``items`` with ``_rows``: the number of target rows whose key equals the item's key (0 if none).

    Only target rows whose key some item names are counted, so the large
    table is filtered by a broadcast of the item keys before any shuffle.
    """
    relevant = rows_for_keys(target.select(key), key, items, item_key)
    counts = key_row_counts(relevant, key)
    return items.join(counts, F.col(item_key) == counts["_key"], "left").drop("_key").fillna(0, subset=["_rows"])


class AmbiguousMergeError(ValueError):
    """Two source rows name one stored key, so a keyed merge cannot decide."""


def upsert(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """A keyed merge: matched rows take every source value (NULLs too), unmatched source rows are appended.

    Follows SQL ``MERGE`` rules: every target row sharing a matched key is
    updated, unmatched source rows are all inserted (repeats and NULL keys
    included), and two source rows for one stored key are an error, raised
    before anything is computed further.
    """
    src = source.select(*spec.names)
    present = keys_present(target, spec.key, src, spec.key, spec.key)
    twice = (
        src.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        .join(present, spec.key, "left_semi")
    )
    clash = twice.limit(5).collect()
    if clash:
        raise AmbiguousMergeError(f"source rows repeat stored keys: {[r[spec.key] for r in clash]}")
    updated = replace_values(target, src.join(present, spec.key, "left_semi"), spec)
    inserted = src.join(present, src[spec.key] == present[spec.key], "left_anti")
    return updated.unionByName(inserted)


def append_rows(target: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with ``rows`` appended (a bag union, no key check)."""
    return target.unionByName(rows.select(*spec.names))
