"""The shape every change job returns: new table contents plus side reports,
and a helper for jobs that run once per record table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame


def union_per_table(build: Callable, specs: Iterable) -> DataFrame:
    """``build(spec)`` for every spec, unioned by name.

    Building a part may run small Spark jobs (size checks); the parts are
    built from one thread each so those jobs run side by side.
    """
    specs = list(specs)
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        parts = list(pool.map(build, specs))
    return reduce(DataFrame.unionByName, parts)


@dataclass
class ChangeResult:
    """``table`` is the table's new contents (or the job's main output);
    ``reports`` holds side outputs such as rejected requests or per-file outcomes."""

    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
