"""Search, column filters and sorting for the record grid, as native predicates.

A search is one ``OR`` of per-cell matches evaluated in the scan's stage, so
it runs as a single pass with no shuffle; NULL cells never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cell_text(df: DataFrame, name: str) -> Column:
    """A cell as the grid shows it: dates ``yyyy-MM-dd``, doubles with a fraction digit."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    return c.cast("string")


def _any_cell(df: DataFrame, test) -> Column:
    tests = [F.coalesce(test(cell_text(df, c)), F.lit(False)) for c in df.columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def search_rows(df: DataFrame, q: str | None) -> DataFrame:
    """Rows where some cell contains a match of the regular expression ``q``.

    ``q`` uses Java syntax and matches case-insensitively with Unicode case
    folding. A blank ``q`` keeps every row; an invalid one raises an error.
    """
    if q is None or q.strip() == "":
        return df
    pattern = "(?iu)" + q
    return df.where(_any_cell(df, lambda c: c.rlike(pattern)))


def quote_regex(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def search_literal(df: DataFrame, q: str | None) -> DataFrame:
    """Rows where some cell contains ``q`` as plain text, ignoring case."""
    if q is None or q.strip() == "":
        return df
    pattern = "(?iu)" + quote_regex(q)
    return df.where(_any_cell(df, lambda c: c.rlike(pattern)))


def column_test(df: DataFrame, column: str, op: str, value=None) -> Column:
    """One grid column filter: ``equals``, ``contains``, ``prefix``, ``suffix``, ``between``
    (value is a (low, high) pair, both inclusive), ``at_least``, ``at_most`` or ``blank``
    (NULL or ""). NULL and NaN fail every test but ``blank``.
    """
    c = F.col(column)
    numeric = isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))
    ok = ~F.isnan(c) if numeric else F.lit(True)
    if op == "blank":
        return c.isNull() | (c.cast("string") == "") | (F.isnan(c) if numeric else F.lit(False))
    tests = {
        "equals": lambda: c == F.lit(value),
        "contains": lambda: c.contains(value),
        "prefix": lambda: c.startswith(value),
        "suffix": lambda: c.endswith(value),
        "between": lambda: c.between(F.lit(value[0]), F.lit(value[1])),
        "at_least": lambda: c >= F.lit(value),
        "at_most": lambda: c <= F.lit(value),
    }
    return F.coalesce(ok & tests[op](), F.lit(False))


def filter_columns(df: DataFrame, filters: list[tuple]) -> DataFrame:
    """Rows passing every ``(column, op, value)`` filter; see :func:`column_test`.

    The conjunction is a plain predicate, so comparisons on stored columns
    reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for f in filters:
        cond = cond & column_test(df, *f)
    return df.where(cond)


def keys_with_prefix(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """The keys that start with ``prefix`` (case counts); the test reaches the scan as a pushed filter."""
    return df.where(F.col(key).startswith(prefix)).select(key)


def sort_rows(df: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Sort by ``(column, ascending)`` pairs, NULLs last in every column."""
    return df.orderBy(*[F.asc_nulls_last(c) if asc else F.desc_nulls_last(c) for c, asc in keys])


def first_page(df: DataFrame, keys: list[tuple[str, bool]], size: int, position: str = "position") -> DataFrame:
    """The first ``size`` rows in sort order, numbered from 1.

    ``orderBy`` followed by ``limit`` plans as a top-k (each partition keeps
    its best ``size`` rows), so only ``size`` rows per partition move.
    """
    order = [F.asc_nulls_last(c) if asc else F.desc_nulls_last(c) for c, asc in keys]
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)
