"""Tables that a stream keeps current, on disk space that doesn't grow with the number of batches.

Rows lie in parts by a hash of their key. A batch writes only the parts that
its changes touch, each to the one of the part's two places that holds no
current rows, and then the list of current places. So readers always find a
whole table, a batch that runs again after a stop starts from the same rows,
and the rows of the batch before last are overwritten instead of piling up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.tables import read_written

PARTS = 32
TASK_ROWS = 250_000  # rows that one task sorts and writes
FIRST = -1  # batch number of the rows that a table starts with
LATEST = 1 << 62


@dataclass(frozen=True)
class Version:
    """The state after a batch: for each part its current place (0 or 1) and the batch that wrote it."""

    turn: int
    places: list[int]
    written: list[int]


@dataclass(frozen=True)
class KeyedTable:
    """A table under ``folder`` with the columns of ``schema``, found by ``key``; ``parts`` must stay as it was at the start."""

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    parts: int = PARTS
    known: dict[int, Version] = field(default_factory=dict, compare=False, repr=False)

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``."""
        return [r.part for r in rows.select(self.part().alias("part")).distinct().collect()]

    def version(self, below: int = LATEST) -> Version | None:
        """The state before batch ``below``, or None when nothing has been written."""
        if below in self.known:
            return self.known[below]
        kept = read_written(self.spark, f"{self.folder}/versions", "batch long, places array<int>, written array<long>, turn int")
        last = kept.where(F.col("batch") < below).orderBy(F.desc("batch")).first()
        version = last and Version(last["turn"], last["places"], last["written"])
        if version and below < LATEST:  # a running batch doesn't change what was before it
            self.known.clear()
            self.known[below] = version
        return version

    def read(self, below: int = LATEST, parts: list[int] | None = None) -> DataFrame:
        """The rows as they were before batch ``below``, of all parts or of some."""
        rows = read_written(self.spark, f"{self.folder}/rows", f"{self.schema}, written long, place int")
        version = self.version(below)
        wanted = range(self.parts) if parts is None else parts
        places = [2 * p + version.places[p] for p in wanted] if version else []
        batches = F.array(*[F.lit(b) for b in version.written]) if version else F.array(F.lit(0))
        # A part that a batch left without rows still has older ones in its place; their batch tells them apart.
        current = F.col("place").isin(places) & (F.col("written") == F.get(batches, F.expr("place div 2").cast("int")))
        return rows.where(current).drop("written", "place")

    def dealt(self, rows: DataFrame, counts: dict[int, int]) -> DataFrame:
        """``rows`` in tasks of about ``TASK_ROWS``: several small parts to a task, or several tasks to a large part. ``counts``: about how many rows a part has."""
        first, slices, task, held = [0] * self.parts, [1] * self.parts, 0, 0
        for part, count in sorted(counts.items()):
            if held and held + count > TASK_ROWS:
                task, held = task + 1, 0
            first[part], slices[part] = task, max(1, -(-count // TASK_ROWS))
            task, held = (task + slices[part], 0) if slices[part] > 1 else (task, held + count)
        of_part = lambda values: F.get(F.array(*[F.lit(v) for v in values]), self.part())
        # Equal rows are told apart by the task that they come from, which stays the same when it runs again.
        slice_ = F.pmod(F.xxhash64(*rows.columns) + F.spark_partition_id(), of_part(slices))
        return rows.withColumn("_task", (of_part(first) + slice_).cast("int")).repartitionById(task + 1, F.col("_task")).drop("_task")

    def write(self, rows: DataFrame, batch: int, parts: list[int] | None = None, more: DataFrame | None = None) -> None:
        """Make ``rows`` the whole contents of ``parts`` (or of all) from ``batch`` on. ``more`` has the keys of rows that come to those held now."""
        old = self.version(batch) or Version(1, [1] * self.parts, [FIRST] * self.parts)
        touched = set(range(self.parts) if parts is None else parts)
        places = [1 - c if p in touched else c for p, c in enumerate(old.places)]
        place = self.part() * 2 + F.get(F.array(*[F.lit(c) for c in places]), self.part())
        placed = rows.withColumn("written", F.lit(batch).cast("long")).withColumn("place", place)
        keys = self.read(batch, parts).select(*self.key)
        keys = keys if more is None else keys.union(more.select(*self.key))
        counts = dict(map(tuple, keys.groupBy(self.part()).count().collect()))
        self.dealt(placed, counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place").parquet(f"{self.folder}/rows")
        written = [batch if p in touched else b for p, b in enumerate(old.written)]
        state = self.spark.createDataFrame([(batch, places, written)], "batch long, places array<int>, written array<long>")
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/versions/turn={1 - old.turn}")

    def start(self, rows: DataFrame, keys: DataFrame) -> None:
        """Begin with ``rows``, which have about the ``keys`` of another table, unless this one exists."""
        if self.version() is None:
            self.write(rows, FIRST, more=keys)
