"""Value functions, key numbering and search on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same, collect
from rollbook.functions import values as V
from rollbook.operators.ids import assign_new_keys, sequence_numbers
from rollbook.operators.search import search_literal, search_rows
from rollbook.specs import STUDENT


def test_date_rule(spark):
    texts = ["2015-03-04", "3/4/2015", "2015/3/4", "2015-03-04 10:00:00", "2015-03-04T10:00:00",
             "2015-02-30", "junk", "", None, "04.03.2015", "2015-3-4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", V.parse_date_text("t").alias("d"))
    got = dict(collect(df))
    d = dt.date(2015, 3, 4)
    assert [got[t] for t in texts] == [d, d, d, d, d, None, None, None, None, None, None]


def test_grid_and_strict_dates(spark):
    df = spark.createDataFrame([("2015-03-04",), ("2015-03-04T00:00:00",), ("2015-03-04T10:00:00",), ("3/4/2015",)], "t string")
    got = [r[0] for r in df.select(V.grid_date("t")).collect()]
    assert got == [dt.date(2015, 3, 4), dt.date(2015, 3, 4), None, None]
    got = [r[0] for r in df.select(V.strict_iso_date("t")).collect()]
    assert got == [dt.date(2015, 3, 4), None, None, None]


def test_key_numbers_and_format(spark):
    keys = ["S007", "S12abc", "SX", "s500", " S5", "P900", None, "S0042", "S1000"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    nums = [r[0] for r in df.select(V.key_number("k", "S")).collect()]
    assert [None if n is None else int(n) for n in nums] == [7, 12, None, None, None, None, None, 42, 1000]
    out = spark.createDataFrame([(1,), (999,), (1000,), (None,)], "n bigint").select(V.format_key("S", "n")).collect()
    assert [r[0] for r in out] == ["S001", "S999", "S1000", None]


def test_plain_decimal_and_phone_repair(spark):
    df = spark.createDataFrame([("85",), ("-3.5",), ("85.",), ("85%",), (" 85",), ("1e5",), ("NaN",)], "t string")
    assert [r[0] for r in df.select(V.is_plain_decimal("t")).collect()] == [True, True, False, False, False, False, False]
    phones = ["880295446.0", "nan", "None", "  ", "0555000001", "+999 1", "12.05", None]
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    assert [r[0] for r in df.select(V.repaired_phone("p")).collect()] == ["880295446", None, None, None, "0555000001", "+999 1", "12.05", None]


def test_sequence_numbers_are_gap_free_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") * 7919 % 5003).alias("b")).repartition(13)
    got = sequence_numbers(df, ["a", "b"], "seq", partitions=7)
    rows = sorted(collect(got.select("a", "b", "seq")))
    assert [r[2] for r in rows] == list(range(1, 5001))


def test_new_keys_continue_past_999(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "request_id bigint, item_no int")
    got = collect(assign_new_keys(rows, 998, STUDENT, ["request_id", "item_no"]).select("request_id", "item_no", "student_id"))
    assert sorted(got) == [(1, 1, "S999"), (1, 2, "S1000"), (2, 1, "S1001")]


def test_search_unicode_regex_and_literal(spark):
    # Made-up names, including a NULL cell and regex metacharacters.
    df = spark.createDataFrame([("Émile", "a"), ("Ann", "b"), (None, "c"), ("x+1 (y)", "d")], "name string, tag string")
    assert [r[0] for r in search_rows(df, "émile").collect()] == ["Émile"]
    assert [r[0] for r in search_rows(df, "^a.n$").collect()] == ["Ann"]
    assert search_rows(df, "none").count() == 0
    assert search_rows(df, " ").count() == 4
    assert [r[0] for r in search_literal(df, "+1 (Y").collect()] == ["x+1 (y)"]
    assert_same(collect(search_literal(df, "")), collect(df))
