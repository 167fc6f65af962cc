"""Quality rules whose thresholds follow the corpus.

What is unusual depends on the language and the source: a table-heavy source
has more marks per word than a novel. For every signal, mergeable KLL sketches
describe its distribution per language and source; sketches of sources with
few documents give way to the merged sketch of their language. A document is
rejected when a signal lies far above the bulk of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import keep_rows, read, stored
from rollbook.llm.shingles import BYTES, EXACT, IS_SPACE, slices, text_bytes, windows, word_hashes

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word runs
GROUP_DOCS = 200  # a source with fewer documents in a language is judged by the language
SPREADS = 12  # a threshold lies so many interquartile ranges above the upper quartile
LEAST_SPREAD = 0.03  # counted as a range where a group is more uniform than this

SYMBOLS = "#*$%&|<>"
SIGNALS = {
    "marks": "n_marks / n_words",
    "capitals": "n_capitals / greatest(n_letters, 1)",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_letters"]

IS_CAPITAL = (BYTES >= 65) & (BYTES <= 90)
IS_LETTER = IS_CAPITAL | ((BYTES >= 97) & (BYTES <= 122))
IS_MARK = (BYTES > 32) & (BYTES < 127) & ~IS_LETTER & ~((BYTES >= 48) & (BYTES <= 57))
IS_SYMBOL = np.isin(BYTES, list(SYMBOLS.encode()))
IS_WORD_CHAR = ~IS_SPACE & ((BYTES & 0xC0) != 0x80)  # the first byte of each character


def lines(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and those among them that equal an earlier line."""
    full = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    return len(full), len(full) - len(set(full))


def repeated_words(runs: np.ndarray) -> int:
    """Words covered by three-word runs that occur twice or more; ``runs`` are the hashes of all runs of a text."""
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.append(np.isin(runs, twice), [False, False])
    return int((hit | np.roll(hit, 1) | np.roll(hit, 2)).sum())


def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text")
            data, edges = text_bytes(texts)
            count = lambda kind: np.diff(np.append(0, np.cumsum(kind[data]))[edges])
            hashes, words = word_hashes(texts, EXACT)
            runs, ends = windows(hashes, 3), np.cumsum(words)
            again = [repeated_words(runs[e - n : e - 2]) if n > 3 else 0 for n, e in zip(words.tolist(), ends.tolist())]
            per_text = np.array([lines(t) for t in texts.to_pylist()]).reshape(-1, 2)
            columns = [words, count(IS_WORD_CHAR), count(IS_SYMBOL), per_text[:, 1], np.array(again), per_text[:, 0],
                       count(IS_MARK), count(IS_CAPITAL), count(IS_LETTER)]
            rest = [part.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*rest, *[pa.array(c.astype(np.int64)) for c in columns]], ["doc_id", "lang", "source", *COUNTS])


def threshold(sketch: Column) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + SPREADS * F.greatest(high - low, F.lit(LEAST_SPREAD))


def thresholds(profiles: DataFrame) -> DataFrame:
    """(lang, source, one threshold per signal), from the documents that pass the base rules."""
    by_source = stored(profiles.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(F.expr(v)).alias(k) for k, v in SIGNALS.items()]), "signals")
    by_language = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(k) for k in SIGNALS])
    own = F.col("s.docs") >= GROUP_DOCS
    joined = by_source.alias("s").join(by_language.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    return joined.select("s.lang", "s.source", *[threshold(F.when(own, F.col(f"s.{k}")).otherwise(F.col(f"l.{k}"))).alias(k) for k in SIGNALS])


def judged(docs: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, counts of its words, lines and marks, ``base_failed``, ``kept`` and ``reasons``.

    ``base_failed`` marks texts with fewer than 50 words or mostly repeated
    ones; ``reasons`` names the signals beyond their thresholds. A null text has
    no words. Documents without a language or source form groups of their own.
    Repeated rows are judged alike. An empty table gives an empty result.
    """
    text = [F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")]
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *text).mapInArrow(profile, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    profiles = stored(counted.withColumn("base_failed", failed), "profiles").alias("p")
    limits = stored(thresholds(profiles), "thresholds").alias("t")
    same = F.col("p.lang").eqNullSafe(F.col("t.lang")) & F.col("p.source").eqNullSafe(F.col("t.source"))
    beyond = [F.when(~F.col("base_failed") & (F.expr(v) > F.col(f"t.{k}")), F.lit(k)) for k, v in SIGNALS.items()]
    reasons = F.array_compact(F.array(*beyond))
    return profiles.join(limits, same, "left").select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.size(reasons) == 0)).alias("kept"), reasons.alias("reasons"))


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`judged` rejects."""
    return keep_rows(docs, judged(docs).where("not kept"), "left_anti")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(read(spark, tables_dir, "documents")).select("doc_id", *counts, "base_failed", "kept", "reasons")
