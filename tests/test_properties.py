"""Properties of the keyed operators on generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same, collect
from rollbook.operators.changes import replace_values, upsert
from rollbook.operators.ids import sequence_numbers
from rollbook.specs import TableSpec

PAIR = TableSpec("thing", "things", "S", (("thing_id", "string"), ("v", "string")))
KEYS = st.sampled_from(["S001", "S002", "S003", "S010", "S1000", "s001", " S001", ""])
VALS = st.one_of(st.none(), st.text(alphabet="ab é", max_size=3))
FAST = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame(rows, PAIR.schema)


@FAST
@given(target=st.lists(st.tuples(st.one_of(st.none(), KEYS), VALS), max_size=6),
       source=st.dictionaries(KEYS, VALS, max_size=4))
def test_upsert_with_unique_keys_is_idempotent(spark, target, source):
    src = frame(spark, list(source.items()))
    once = upsert(frame(spark, target), src, PAIR)
    twice = upsert(frame(spark, collect(once)), src, PAIR)
    assert_same(collect(twice), collect(once), "idempotent")


@FAST
@given(target=st.lists(st.tuples(st.one_of(st.none(), KEYS), VALS), max_size=6),
       updates=st.dictionaries(KEYS, VALS, max_size=4))
def test_update_keeps_row_count_and_applies_values(spark, target, updates):
    got = collect(replace_values(frame(spark, target), frame(spark, list(updates.items())), PAIR))
    want = [(k, updates[k]) if k is not None and k in updates else (k, v) for k, v in target]
    assert_same(got, want, "update")


@FAST
@given(n=st.integers(min_value=0, max_value=300), parts=st.integers(min_value=1, max_value=9), mod=st.integers(min_value=1, max_value=7))
def test_sequence_is_gap_free(spark, n, parts, mod):
    from pyspark.sql import functions as F

    df = spark.range(n).select((F.col("id") % mod).alias("a"), "id").repartition(parts)
    seqs = sorted(r[0] for r in sequence_numbers(df, ["a", "id"], "seq", partitions=parts).select("seq").collect())
    assert seqs == list(range(1, n + 1))
