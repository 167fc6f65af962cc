"""Feed and streaming jobs: results against plain-Python versions, and restarts
from the checkpoint that must not apply anything twice."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
import brute_feed
from helpers import assert_same, collect
from rollbook.plans import requests as rq
from rollbook.sources.tables import read_records
from rollbook.specs import ASSESSMENT
from rollbook.streaming import changes as sc


def _split(tables_dir, name, key, parts, folder):
    """Copy a stored table into several files by key order, to arrive as separate batches."""
    t = pq.read_table(f"{tables_dir}/{name}.parquet").sort_by(key)
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f"{folder}/part-{i:03d}.parquet")


def test_update_stream_in_batches_equals_batch_job(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    d = tempfile.mkdtemp(prefix="upd-test-")
    _split(tables_dir, "api_requests", "request_id", 5, f"{d}/in")
    base = read_records(spark, tables_dir, ASSESSMENT)
    from rollbook.sources.tables import INPUT_COLUMNS

    def stream():
        return spark.readStream.schema(INPUT_COLUMNS["api_requests"]).option("maxFilesPerTrigger", 2).parquet(f"{d}/in")

    sc.start_update_stream(stream(), base, f"{d}/out", f"{d}/ck").awaitTermination()
    sc.start_update_stream(stream(), base, f"{d}/out", f"{d}/ck").awaitTermination()
    got = collect(sc.written_table(spark, f"{d}/out", ASSESSMENT))
    want = collect(rq.update_assessments_in_order_job(spark, tables_dir))
    assert_same(got, want, "table after the last batch")
