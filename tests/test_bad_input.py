"""Input that must not stop a job, lose data or repeat a key. All rows are made up for the tests."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from rollbook.functions.values import excel_serial_to_date, is_plain_decimal, is_well_formed_key
from rollbook.operators.ids import sequence_numbers
from rollbook.plans.browse import json_records
from rollbook.sinks import write_text
from rollbook.sources.requests import parse_request_bodies
from rollbook.sources.tables import read_written


def test_numbers_are_unique_with_extra_columns(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.concat(F.lit("note "), "id").alias("note"), (F.col("id") % 7).alias("g"))
    out = sequence_numbers(rows, ["k"]).agg(F.count("*"), F.countDistinct("seq"), F.min("seq"), F.max("seq"), F.countDistinct("note")).first()
    assert tuple(out) == (200_000, 200_000, 1, 200_000, 200_000)


def test_values(spark):
    df = spark.createDataFrame([("99999999999",), ("45000",), ("85\n",), ("S001\n",), ("S001",)], "v string")
    rows = df.select(excel_serial_to_date("v").cast("string"), is_plain_decimal("v"), is_well_formed_key("v", "S")).collect()
    assert [tuple(r) for r in rows] == [(None, True, False), ("2023-03-15", True, False), (None, False, False), (None, False, False), (None, False, True)]


def test_bodies_that_are_not_json(spark):
    bodies = ['[{"a": 1}]', "[{'a': 1}]", '[{"a": 1}] junk', '[{"a": 1}', None, '[{"a": 1}],"x": 2', '[{"a": 1}]}', '[{"a": 1}],[]', ""]
    df = spark.createDataFrame([(i, "add", b) for i, b in enumerate(bodies)], "request_id long, route string, body string")
    assert [r.body_ok for r in parse_request_bodies(df).orderBy("request_id").collect()] == [True] + [False] * 8


def test_json_lines_read_back_as_rows(spark, tmp_path):
    rows = spark.createDataFrame([("S001", "a\nb"), (None, "é\"")], "student_id string, address string")
    write_text(json_records(rows), "record", f"{tmp_path}/out")
    assert sorted(map(str, spark.read.schema(rows.schema).json(f"{tmp_path}/out").collect())) == sorted(map(str, rows.collect()))


def test_only_a_missing_folder_counts_as_empty(spark, tmp_path):
    assert read_written(spark, f"{tmp_path}/none", "a int").collect() == []
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"damaged")
    with pytest.raises(Exception):
        read_written(spark, f"{tmp_path}/bad", "a int").collect()
