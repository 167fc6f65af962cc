"""Join helpers: broadcast a side only behind a measured size, and look up a
large table only for the keys a small input names.

Change inputs (requests, snapshots, upload files, feed lines) are small next
to the stored tables. Joining the stored table against the input's distinct
keys, broadcast when their size is within a bound, scans only the key
column and never shuffles the large table; beyond the bound the same join
runs as a shuffle join and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.session import checkpoint_dir

# Bytes a side may hold to be broadcast; set rollbook.broadcast.maxBytes to change it.
DEFAULT_BROADCAST_BYTES = 64_000_000


def broadcast_bound(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("rollbook.broadcast.maxBytes", None)
    return int(conf) if conf else DEFAULT_BROADCAST_BYTES


def byte_size(df: DataFrame) -> int:
    """Bytes of all values: the length of text, binary and nested values, and 8 for every column."""
    sizes = [F.lit(8 * len(df.columns)).cast("bigint")]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(f.name), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0)))
    return df.agg(F.sum(sum(sizes[1:], sizes[0]))).first()[0] or 0


def sized(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, and marked for broadcast when its bytes are within the bound.

    The side is computed once into the shared checkpoint folder, so measuring
    and joining do not both recompute it, and nothing stays registered in the
    session's cache.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if byte_size(df) <= broadcast_bound(df) else df


def keys_present(target: DataFrame, key: str, candidates: DataFrame, cand_col: str, out_col: str = "_pk") -> DataFrame:
    """The distinct candidate keys that occur as ``key`` in ``target`` (column ``out_col``).

    Only the key column of ``target`` is scanned, filtered by a (size-checked)
    broadcast of the candidates, so the large table is never shuffled whole.
    """
    cand = sized(candidates.where(F.col(cand_col).isNotNull()).select(F.col(cand_col).alias(out_col)).distinct())
    hits = target.select(F.col(key).alias(out_col)).join(cand, out_col, "left_semi")
    return hits.distinct()


def rows_for_keys(target: DataFrame, key: str, candidates: DataFrame, cand_col: str) -> DataFrame:
    """The rows of ``target`` whose key is one of the candidates."""
    cand = sized(candidates.where(F.col(cand_col).isNotNull()).select(F.col(cand_col).alias("_ck")).distinct())
    return target.join(cand, target[key] == cand["_ck"], "left_semi")
