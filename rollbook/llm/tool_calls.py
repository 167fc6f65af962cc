"""Linking tool calls with their results, for chat training data.

Calls and results meet in a join on their identifier. Calls are ordered by
what they build on: a call comes after every call whose result it names. Long
chains of calls are halved in every round, so a thousand calls in a row take ten
rounds. Arguments are checked against the tool's schema, and each linked call becomes
one line of canonical JSON, with sorted keys and no spare space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import stored

NEVER = 1 << 40  # wave of calls in a circle, or after one

Schemas = dict[str, dict[str, str]]  # tool name to its required arguments and their types

# JSON types of an argument's own value, by the type that a schema names.
TYPES = {"string": "STRING", "int": "BIGINT", "double": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def has_type(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).rlike(f"^({TYPES[kind]})$"), F.lit(False))


def argument_errors(schemas: Schemas) -> Column:
    """Names of missing or wrongly typed arguments; ``arguments`` for text that isn't an object, ``name`` for unknown tools."""
    parsed = F.col("parsed")
    errors = F.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), F.array(F.lit("arguments")))
    for name, fields in schemas.items():
        wrong = [F.when(~has_type(F.try_variant_get(parsed, f"$.{f}", "variant"), kind), F.lit(f)) for f, kind in sorted(fields.items())]
        errors = errors.when(F.col("name") == name, F.array_compact(F.array(*wrong)).cast("array<string>"))
    return errors.otherwise(F.array(F.lit("name")))


def waves(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, wave): 0 for calls that build on no other, else one more than the latest call they build on.

    Calls in a circle, or after one, get no row. Each round does away with the
    needs of calls that are settled, and a need of a call with one need left
    moves on to what that call waits for, with the distance added. Every round
    is written, so plans stay short.
    """
    key = ["conv_id", "call_id"]
    every = calls.select(*key).where("conv_id is not null and call_id is not null").distinct()
    named = calls.select(*key, F.explode("after").alias("needed")).distinct()
    named = named.join(every.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"])  # what isn't a call can't be waited for
    # A row without ``needed`` holds the least wave that a call can have; others add to the wave of the needed call.
    rows = every.select(*key, F.lit(None).cast("string").alias("needed"), F.lit(0).cast("long").alias("wave"))
    rows = stored(rows.unionByName(named.select(*key, "needed", F.lit(1).cast("long").alias("wave"))), "needs")
    longest = every.groupBy("conv_id").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    finished, before = [], None
    while True:
        state = rows.where("needed is not null").agg(F.count("*").alias("needs"), F.sum("wave").alias("ahead")).first()
        if state == before or not state.needs:
            break
        before = state
        waiting = rows.where("needed is not null").select("conv_id").distinct()
        done = rows.join(waiting, "conv_id", "left_anti")
        finished.append(done)
        open_ = rows.join(waiting, "conv_id", "left_semi")
        need = F.when(F.col("needed").isNotNull(), F.struct("needed", "wave"))
        reached = open_.groupBy("conv_id", F.col("call_id").alias("needed")).agg(
            F.max(F.when(F.col("needed").isNull(), F.col("wave"))).alias("least"), F.count("needed").alias("needs"), F.max(need).alias("next"))
        at_least = F.struct(F.lit(None).cast("string").alias("needed"), (F.col("wave") + F.col("least")).alias("wave"))
        further = F.col("wave") + F.col("next.wave")
        moved = (
            F.when(F.col("needs") == 0, F.array(at_least))
            .when(F.col("needs") > 1, F.array(at_least, F.struct("needed", "wave")))
            .when(further > longest, F.array(F.struct(F.lit(None).cast("string").alias("needed"), F.lit(NEVER).alias("wave"))))  # longer than all calls: a circle
            .otherwise(F.array(at_least, F.struct(F.col("next.needed").alias("needed"), further.alias("wave"))))
        )
        steps = open_.where("needed is not null").join(reached, ["conv_id", "needed"]).select(*key, F.explode(moved).alias("to")).select(*key, "to.*")
        rows = stored(open_.where("needed is null").unionByName(steps).groupBy(*key, "needed").agg(F.max("wave").alias("wave")), "needs")
    found = reduce(DataFrame.unionByName, [*finished, rows]).groupBy(*key).agg(F.max("wave").alias("wave"), F.count("needed").alias("needs"))
    return found.where((F.col("needs") == 0) & (F.col("wave") < NEVER)).select(*key, F.col("wave").cast("int").alias("wave"))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """A row for each call and result that belong together.

    ``calls`` has ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON text)
    and ``after`` (the call ids it builds on); ``results`` has ``conv_id``,
    ``call_id`` and ``content``. Returns ``conv_id``, ``wave`` (null for calls
    in a circle), ``call_id``, ``name``, ``status``, ``errors`` and ``json``.

    ``status`` is ``linked``, ``no result``, ``no call`` or ``invalid``. Null
    identifiers link with nothing. Rows that repeat exactly count once; an
    identifier with several different results gives a row for each.
    """
    key = ["conv_id", "call_id"]
    calls = calls.select(*key, "name", "arguments", "after").distinct()
    results = results.select(*key, "content").distinct().withColumn("answered", F.lit(True))
    ordered = calls.join(waves(calls), key, "left").withColumn("called", F.lit(True))
    both = ordered.join(results, key, "full").withColumn("parsed", F.try_parse_json("arguments"))
    both = both.withColumn("errors", F.when(F.col("called"), argument_errors(schemas)).otherwise(F.array().cast("array<string>")))
    status = F.when(F.col("called").isNull(), "no call").when(F.size("errors") > 0, "invalid").when(F.col("answered").isNull(), "no result").otherwise("linked")
    line = F.to_json(F.struct(F.to_json("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return both.withColumn("status", status).select("conv_id", "wave", "call_id", "name", "status", "errors", F.when(F.col("status") == "linked", line).alias("json"))
