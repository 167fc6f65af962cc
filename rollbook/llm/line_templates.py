"""Dropping lines that recur across documents, found with a log-template tree.

Lines are parsed to a fixed depth: by their number of words, then by their
leading words, where words with digits count as variable. In a leaf of this
tree, lines are taken in the order of their hashes: each joins the first earlier
line that is alike and has joined none itself, or else starts a template. Words
in which a template's lines differ are variable too. A template found in many
documents is boilerplate, whatever its variable fields hold, and its lines are
dropped.

A large leaf is worked off in rounds. The first lines that are left find the
templates that they start, in one task; all others are compared with these in
many tasks. This gives the templates that one task would find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read, stored
from rollbook.llm.shingles import slices

LEADING = 3
LEAST_DOCS = 5
ALIKE = 0.7  # share of equal words from which lines have one template
LEAF_LINES = 5_000  # about so many lines of a leaf, with so many words at most, are compared in one task
LEAF_WORDS = 250_000
VARIABLE = "*"

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DIGIT = re.compile("[0-9]")


def signed(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def masked(line: str) -> list[str]:
    words = WORD.findall(line)
    if not DIGIT.search(line) or len(words) <= LEADING and all(map(DIGIT.search, words)):
        return words  # a few numbers alone have no template: they recur only as they are
    return [VARIABLE if DIGIT.search(w) else w for w in words]


def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document and different line in it: the line's leaf, its hash and its masked words."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                for words in {" ".join(w): w for w in map(masked, set((text or "").split("\n"))) if w}.items():
                    rows.append((doc, signed(f"{len(words[1])} {' '.join(words[1][:LEADING])}"), signed(words[0]), words[0]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "leaf", "line", "words"])


def numbered(lines: list[str]) -> np.ndarray:
    """A row of word numbers for each line; all lines have equally many words."""
    known: dict[str, int] = {}
    return np.array([[known.setdefault(w, len(known)) for w in line.split(" ")] for line in lines], np.int32)


def joined(lines: list[str], starts: int | None = None) -> np.ndarray:
    """For each line the place of the line whose template it has; -1 if that isn't one of the first ``starts`` lines."""
    rows, place = numbered(lines), np.full(len(lines), -1)
    left = np.arange(len(lines))
    while len(left) and (starts is None or left[0] < starts):
        alike = (rows[left] == rows[left[0]]).sum(axis=1) >= ALIKE * rows.shape[1]
        place[left[alike]] = left[0]
        left = left[~alike]
    return place


def template(lines: list[str]) -> str:
    """The words that all lines share, with the others variable."""
    return " ".join(words[0] if len(set(words)) == 1 else VARIABLE for words in zip(*(line.split(" ") for line in lines)))


def with_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (leaf, starts, members): each member, the line that starts its template (null: none of these) and what the members here share."""
    for batch in batches:
        found = []
        for leaf, starts, members in zip(*(batch.column(c).to_pylist() for c in ("leaf", "starts", "members"))):
            starts, members = (sorted(x or [], key=lambda m: m["line"]) for x in (starts, members))
            every = starts + members
            place = joined([m["words"] for m in every], len(starts) or None)
            groups: dict[int, list[str]] = {}
            for m, k in zip(every, place.tolist()):
                groups.setdefault(k, []).append(m["words"])
            shared = {k: template(words) for k, words in groups.items() if k >= 0}
            found += [(leaf, m["line"], m["words"], every[k]["line"] if k >= 0 else None, shared.get(k)) for m, k in zip(members, place[len(starts) :].tolist())]
        columns = list(zip(*found)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()))], ["leaf", "line", "words", "start", "template"])


def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
            lines = text.split("\n") if drop else []
            kept = [x for x in lines if not (w := masked(x)) or signed(" ".join(w)) not in drop]
            texts.append("\n".join(kept) if drop else text)
            counts.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_dropped"])


PLACED = "leaf long, line long, words string, start long, template string"


def line_templates(different: DataFrame) -> DataFrame:
    """(line, template) for the different lines (leaf, line, words) of all documents."""
    members = lambda name: F.collect_list(F.struct("line", "words")).alias(name)
    left, placed = different, []
    while True:
        sizes = left.groupBy("leaf").agg(F.count("*").alias("n"), F.min("line").alias("least"), F.max(F.size(F.split("words", " "))).alias("width"))
        # Hashes are spread evenly, so a share of their range holds about that share of the lines.
        share = F.least(F.lit(LEAF_LINES), F.lit(LEAF_WORDS) / F.col("width")) / F.col("n")
        reach = (F.col("line").cast("double") - F.col("least")) / (F.lit(2.0**63) - F.col("least"))
        dealt = stored(left.join(sizes, "leaf").select("leaf", "line", "words", (reach <= share).alias("first"), F.ceil(1 / share).alias("tasks")), "dealt-lines")
        first = dealt.where("first").groupBy("leaf").agg(members("members")).withColumn("starts", F.lit(None).cast("array<struct<line: long, words: string>>"))
        first = stored(first.select("leaf", "starts", "members").mapInArrow(with_starts, PLACED), "first-lines")
        placed.append(first)
        others = dealt.where("not first")
        if others.isEmpty():
            break
        starts = first.where("line = start").groupBy("leaf").agg(members("starts"))
        parts = others.groupBy("leaf", F.pmod(F.xxhash64("line"), "tasks").alias("part")).agg(members("members"))
        compared = stored(parts.join(starts, "leaf").select("leaf", "starts", "members").mapInArrow(with_starts, PLACED), "compared-lines")
        placed.append(compared.where("start is not null"))
        left = compared.where("start is null").select("leaf", "line", "words")
    lines = reduce(DataFrame.union, placed)
    both = lambda a, b: F.zip_with(a, b, lambda x, y: F.when(x == y, x).otherwise(VARIABLE))
    found = F.transform(F.collect_set("template"), lambda t: F.split(t, " "))
    names = lines.groupBy("leaf", "start").agg(found.alias("found")).select("leaf", "start", F.array_join(F.reduce("found", F.get("found", F.lit(0)), both), " ").alias("template"))
    return lines.select("leaf", "start", "line").join(names, ["leaf", "start"]).select("line", "template")


def recurring_lines(texts: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(doc_id, line, template, docs): lines whose template occurs in ``least_docs`` documents or more."""
    lines = stored(texts.mapInArrow(parsed, "doc_id long, leaf long, line long, words string"), "lines")
    often = stored(lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least_docs).select("leaf"), "leaves")
    different = stored(lines.join(often, "leaf").groupBy("leaf", "line").agg(F.first("words").alias("words")), "different-lines")
    placed = lines.select("doc_id", "line").join(line_templates(different), "line")
    docs = placed.select("template", "doc_id").distinct().groupBy("template").agg(F.count("*").alias("docs")).where(F.col("docs") >= least_docs)
    # Written first, so that its size is known: a very common template's lines needn't gather in one task.
    return placed.join(stored(docs, "recurring-templates"), "template").select("doc_id", "line", "template", "docs")


def without_recurring_lines(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(doc_id, text, n_dropped): every document without the lines that recur across documents.

    Blank lines always stay. Texts without recurring lines,
    null and empty ones included, are returned unchanged. Rows that repeat a
    ``doc_id`` count as one document. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    drop = recurring_lines(texts, least_docs).groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    return texts.join(drop.hint("shuffle_hash"), "doc_id", "left").mapInArrow(cleaned, "doc_id long, text string, n_dropped long")


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur in five documents or more."""
    return without_recurring_lines(read(spark, tables_dir, "documents"))
