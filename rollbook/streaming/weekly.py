"""Weekly scores of every student, kept current while assessment records arrive.

A record can correct an earlier one: then its assessment leaves the week and
student it counted for. So the stream keeps, by assessment, the feed lines that
have named it, and beside them what the stored rows add to each week. For the
assessments that a batch names, what they added before is taken off the weekly
figures and what they add now is put on. Lines are known by file and number: a
repeated delivery changes something only if it carries an earlier arrival time,
and neither batches nor reading order matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.values import usable_score
from rollbook.operators.joins import sized
from rollbook.plans.analytics import week_start
from rollbook.session import checkpoint_dir, scratch_path
from rollbook.sources.feed import accepted, first_arrivals, judged_lines
from rollbook.sources.tables import read_records
from rollbook.specs import ASSESSMENT
from rollbook.streaming.feed import feed_file, feed_stream
from rollbook.streaming.keyed import FIRST, LATEST, PARTS, KeyedTable

LINE = ["file_name", "line_no"]
VALUES = ["assessment_id", "student_id", "week_start", "score"]
FIGURES = ["assessments", "scored", "total"]
# Sums of decimals can be taken back exactly; scores count with nine decimals and below 10^15.
SCORE = "decimal(24,9)"
FIGURE_TYPES = "assessments long, scored long, total decimal(38,9)"


def tables(spark: SparkSession, out_dir: str, parts: int = PARTS) -> dict[str, KeyedTable]:
    line = "file_name string, line_no int, arrived_at timestamp, record string"
    value = f"assessment_id string, student_id string, week_start date, score {SCORE}"
    week = f"student_id string, week_start date, {FIGURE_TYPES}"
    return {
        "lines": KeyedTable(spark, f"{out_dir}/lines", line, ("file_name", "line_no"), parts),
        "records": KeyedTable(spark, f"{out_dir}/records", f"file_name string, line_no int, arrived_at timestamp, {value}", ("assessment_id",), parts),
        "stored": KeyedTable(spark, f"{out_dir}/stored", f"assessment_id string, {week}", ("assessment_id",), parts),
        "weeks": KeyedTable(spark, f"{out_dir}/weeks", week, ("student_id",), parts),
    }


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(f).cast(t).alias(f) for f, t in zip(FIGURES, ["long", "long", "decimal(38,9)"])])


def score(column: str) -> Column:
    return usable_score(column).try_cast(SCORE).alias("score")


def figures(score_: Column, rows: Column) -> list[Column]:
    """What ``rows`` rows with one score add to a week."""
    total = F.coalesce(score_, F.lit(0).cast(SCORE)) * rows.cast("decimal(13,0)")
    return [rows.cast("long").alias("assessments"), F.when(score_.isNull(), 0).otherwise(rows).cast("long").alias("scored"), total.cast("decimal(38,9)").alias("total")]


def start_tables(state: dict[str, KeyedTable], assessments: DataFrame) -> None:
    """Begin with the stored assessments; a restarted stream goes on with what it has."""
    rows = assessments.select("assessment_id", "student_id", week_start("assessment_date").alias("week_start"), *figures(score("assessment_score"), F.lit(1)))
    state["stored"].start(summed(rows, "assessment_id", "student_id", "week_start"), assessments)
    held = state["stored"].read()
    state["weeks"].start(summed(held.where("student_id is not null and week_start is not null"), "student_id", "week_start"), held)


def added(records: DataFrame, stored: DataFrame, sign: int) -> DataFrame:
    """What each assessment adds to the weeks: its latest record for all its stored rows, or these rows as they are."""
    latest = records.groupBy("assessment_id").agg(F.max_by(F.struct("student_id", "week_start", "score"), F.struct("arrived_at", *LINE)).alias("last"))
    held = stored.groupBy("assessment_id").agg(F.sum("assessments").alias("rows"))
    named = latest.join(held, "assessment_id", "left").select("last.student_id", "last.week_start", *figures(F.col("last.score"), F.coalesce("rows", F.lit(1))))
    others = stored.join(latest, "assessment_id", "left_anti").select("student_id", "week_start", *FIGURES)
    return named.union(others).select("student_id", "week_start", *[(F.col(f) * sign).alias(f) for f in FIGURES])


def apply_lines(state: dict[str, KeyedTable], batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Bring all tables up to date with a batch of feed lines, and list the lines that can't be used."""
    spark = batch.sparkSession
    checkpoint_dir(spark)
    target = F.lit(ASSESSMENT.name).alias("target_table")
    arrived = first_arrivals(batch.where(F.col("target_table") == ASSESSMENT.name)).drop("target_table").checkpoint()
    lines, records, stored, weeks = (state[k] for k in ("lines", "records", "stored", "weeks"))

    parts = lines.parts_of(arrived)
    known = lines.read(batch_id, parts)
    before = known.join(arrived.select(*LINE), LINE, "left_semi").withColumn("now", F.lit(False))
    both = before.unionByName(arrived.withColumn("now", F.lit(True)))
    first = both.groupBy(*LINE).agg(F.min(F.struct("arrived_at", "now", "record")).alias("first")).where("first.now")
    changed = sized(first.select(*LINE, "first.arrived_at", target, "first.record"))
    lines.write(known.join(changed, LINE, "left_anti").unionByName(changed.drop("target_table")), batch_id, parts, changed)
    judged = judged_lines(changed, ASSESSMENT).checkpoint()
    rejects = judged.where("reason is not null").select("file_name", "line_no", "target_table", "reason", "record")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")

    typed = lambda rows: accepted(rows).select(
        *LINE, "arrived_at", "assessment_id", "student_id", week_start("assessment_date").alias("week_start"), score("assessment_score"))
    new = typed(judged)
    # A line whose earlier delivery held another record may have named another assessment.
    replaced = typed(judged_lines(before.join(changed.select(*LINE), LINE, "left_semi").withColumn("target_table", target), ASSESSMENT))
    keys = sized(new.select("assessment_id").union(replaced.select("assessment_id")).distinct())
    parts = records.parts_of(keys)
    held = records.read(batch_id, parts)
    now = held.join(changed.select(*LINE), LINE, "left_anti").unionByName(new)
    of_keys = lambda rows: rows.join(keys, "assessment_id", "left_semi")
    rows = of_keys(stored.read(FIRST + 1, parts)).checkpoint()
    moved = summed(added(of_keys(held), rows, -1).union(added(of_keys(now), rows, 1)), "student_id", "week_start")
    moved = moved.where("student_id is not null and week_start is not null and (assessments <> 0 or scored <> 0 or total <> 0)").checkpoint()
    records.write(now, batch_id, parts, new)

    parts = weeks.parts_of(moved)
    weeks.write(summed(weeks.read(batch_id, parts).unionByName(moved), "student_id", "week_start").where("assessments > 0"), batch_id, parts, moved)


def start_weekly_scores(lines: DataFrame, assessments: DataFrame, out_dir: str, checkpoint: str, parts: int = PARTS) -> StreamingQuery:
    """Keep the weekly scores under ``out_dir`` current with the feed ``lines``; read them with :func:`weekly_scores`.

    Rejected lines go to ``<out_dir>/rejects/batch_id=<n>``.
    """
    state = tables(assessments.sparkSession, out_dir, parts)
    start_tables(state, assessments)
    apply = lambda batch, batch_id: apply_lines(state, batch, batch_id, out_dir)
    return lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def weekly_scores(spark: SparkSession, out_dir: str, below: int = LATEST, parts: int = PARTS) -> DataFrame:
    """student_id, week_start, assessments, score_sum and score_avg after the last batch (or before batch ``below``)."""
    total = F.when(F.col("scored") > 0, F.col("total").cast("double"))
    return tables(spark, out_dir, parts)["weeks"].read(below).select("student_id", "week_start", "assessments", total.alias("score_sum"), (total / F.col("scored")).alias("score_avg"))


def stream_weekly_student_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly scores after all lines of the feed have arrived."""
    out = scratch_path(spark, "weekly-scores")
    lines = feed_stream(spark, feed_file(tables_dir))
    start_weekly_scores(lines, read_records(spark, tables_dir, ASSESSMENT), out, f"{out}/_checkpoint").awaitTermination()
    return weekly_scores(spark, out)
