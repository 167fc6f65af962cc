"""Run a job over a folder of tables and write its output.

    python -m rollbook run plans.analytics.student_score_summary_job --tables DIR --out DIR [--format parquet|json]
    python -m rollbook change ingest student --tables DIR --out DIR

``run`` takes any function of (spark, tables_dir) in the package and writes
its result. ``change`` applies one kind of change to one record table and
writes the new contents under ``<out>/table`` and every report (rejected
requests, per-file outcomes, snapshot status, ...) under ``<out>/<report>``.
The output folder must not be one the job reads.
"""

from __future__ import annotations

import argparse
import importlib

from rollbook.session import build_session
from rollbook.sinks import write_json_lines, write_result, write_table, write_text


def _change(kind: str, spark, tables_dir: str, table: str):
    from rollbook.plans import edits, replay, requests, uploads
    from rollbook.sources.tables import read_input, read_records
    from rollbook.streaming.feed import merge_feed
    from rollbook.specs import spec_for

    spec = spec_for(table)
    target = read_records(spark, tables_dir, spec)
    def reqs():
        return read_input(spark, tables_dir, "api_requests")

    kinds = {
        "ingest": lambda: uploads.ingest_uploads(target, read_input(spark, tables_dir, "upload_files"), spec),
        "updates": lambda: requests.update_table(target, reqs(), spec, in_order=spec.name == "assessment"),
        "deletes": lambda: requests.delete_requests(target, reqs(), spec),
        "adds": lambda: requests.add_records(target, reqs(), spec),
        "replay": lambda: replay.replay_requests(target, reqs(), spec),
        "save": lambda: edits.save_edits(target, read_input(spark, tables_dir, "grid_snapshots"), spec),
        "feed": lambda: merge_feed(target, read_input(spark, tables_dir, "feed_rows"), spec),
    }
    return kinds[kind]()


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="rollbook")
    sub = ap.add_subparsers(dest="mode", required=True)
    run = sub.add_parser("run", help="run a (spark, tables_dir) job and write its result")
    run.add_argument("job", help="module.function under the rollbook package, e.g. plans.uploads.ingest_student_uploads_job")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    change = sub.add_parser("change", help="apply one kind of change to a table and write it with its reports")
    change.add_argument("kind", choices=["ingest", "updates", "deletes", "adds", "replay", "save", "feed"])
    change.add_argument("table", help="student, parent, teacher, class or assessment")
    for p in (run, change):
        p.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session("rollbook", args.master)
    if args.mode == "change":
        write_result(_change(args.kind, spark, args.tables, args.table), args.out)
        return
    module, func = args.job.rsplit(".", 1)
    df = getattr(importlib.import_module(f"rollbook.{module}"), func)(spark, args.tables)
    if args.format == "json" and df.columns == ["record"]:
        write_text(df, "record", args.out)  # each row is a JSON object already
    elif args.format == "json":
        write_json_lines(df, args.out)
    else:
        write_table(df, args.out)


if __name__ == "__main__":
    main()
