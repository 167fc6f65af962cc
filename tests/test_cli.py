"""The command line writes a change job's table and reports, and any job's result."""

import os
import tempfile

from conftest import table_dirs
from helpers import assert_same, collect
from rollbook.__main__ import main
from rollbook.plans import requests as rq


def test_change_writes_table_and_reports(spark):
    tables_dir = table_dirs()[0]
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "out")
    main(["change", "updates", "student", "--tables", tables_dir, "--out", out])
    assert sorted(os.listdir(out)) == ["request_status", "table"]
    assert_same(collect(spark.read.parquet(f"{out}/table")), collect(rq.update_students_job(spark, tables_dir)), "cli")


def test_run_writes_json(spark):
    tables_dir = table_dirs()[0]
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "out")
    main(["run", "plans.analytics.student_score_summary_job", "--tables", tables_dir, "--out", out, "--format", "json"])
    assert spark.read.json(out).count() > 0
