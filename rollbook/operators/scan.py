"""Running sums and maxima in a total order, without a single-partition window.

Rows are range-partitioned on the order, each partition is reduced to one
row, the running values across partitions come from that small table
(broadcast back), and each partition finishes with a window over its own
rows. Spark samples the range bounds, so even one hot order value spread
over many rows is split across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import checkpoint_dir

SCAN_PARTITIONS = 64


def scan_partitions(df: DataFrame) -> int:
    """Range partitions for a scan: the session's shuffle partitions, at least ``SCAN_PARTITIONS``."""
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    return max(SCAN_PARTITIONS, int(conf)) if conf and conf.isdigit() else SCAN_PARTITIONS


def running(df: DataFrame, order: list[Column | str], aggs: dict[str, tuple[str, str, bool]], partitions: int | None = None) -> DataFrame:
    """Add running aggregates: ``{name: (fn, column, inclusive)}`` with fn ``sum`` or ``max``.

    ``inclusive`` counts the current row; otherwise only rows before it. A
    running sum over no rows is 0, a running max over no rows NULL. ``order``
    must be a total order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # The ranged rows are used twice. Written once, both uses see the same
    # partitions; a second range exchange would sample other bounds.
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions or scan_partitions(df), *cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    fns = {"sum": F.sum, "max": F.max}
    per_part = ranged.groupBy("_part").agg(*[fns[fn](c).alias(f"_p_{n}") for n, (fn, c, _) in aggs.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("_part", *[fns[fn](f"_p_{n}").over(before).alias(f"_b_{n}") for n, (fn, _, _) in aggs.items()])
    out = ranged.join(F.broadcast(prefix), "_part")
    for n, (fn, c, inclusive) in aggs.items():
        w = Window.partitionBy("_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        within = fns[fn](c).over(w)
        if fn == "sum":
            val = F.coalesce(F.col(f"_b_{n}"), F.lit(0)) + F.coalesce(within, F.lit(0))
        else:
            val = F.greatest(F.col(f"_b_{n}"), within)
        out = out.withColumn(n, val)
    return out.drop("_part", *[f"_b_{n}" for n in aggs])
