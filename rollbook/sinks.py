"""Writers for job outputs: Parquet tables, JSON lines and plain text.

Overwriting a Parquet folder that the same plan still reads destroys the
input, so every writer refuses a destination that holds any input file of
the DataFrame being written. Write new contents to a new location, then
switch readers over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.plans.results import ChangeResult


def _norm(p: str) -> str:
    p = p[len("file:"):] if p.startswith("file:") else p
    return p.rstrip("/")


def check_not_reading(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is, or contains, a file the plan of ``df`` reads."""
    target = _norm(path)
    for f in df.inputFiles():
        src = _norm(f)
        if src == target or src.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the job reads {f}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partitions: int | None = None) -> None:
    """Write ``df`` as Parquet; ``mode='append'`` adds files without touching old ones."""
    check_not_reading(df, path)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode(mode).parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row with NULL fields written as null."""
    check_not_reading(df, path)
    df.write.mode(mode).option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Plain text, one line per row, from a string column."""
    check_not_reading(df, path)
    df.select(column).write.mode(mode).text(path)


def write_result(result: ChangeResult, path: str) -> None:
    """The new table under ``<path>/table`` and each report under ``<path>/<name>``."""
    write_table(result.table, f"{path.rstrip('/')}/table")
    for name, rep in result.reports.items():
        write_table(rep, f"{path.rstrip('/')}/{name}")
