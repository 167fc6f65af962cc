"""Languages of texts, also of texts that mix several.

Every word gets a score for each language, from how often its letter triples
stand in that language's labelled documents. The script of a word rules out
languages that aren't written in it. The best way through a text's words, with
a price for every change of language, then labels its spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read

BUCKETS = 1 << 15  # for hashed letter triples; the model holds this many numbers a language
SMOOTHING = 0.5  # added to every count
SWITCH = 12.0  # price of a change of language, as a logarithm of a probability
SCRIPT_SHARE = 0.01  # least share of a language's words in a script that it is written in
EXCLUDED = -1000.0
CHARACTERS = 4_000_000  # texts of about this length are worked on at once
UNKNOWN = "und"

# First code points of ranges of scripts.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"),
    (0x1380, "other"), (0x1780, "Khmer"), (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x32000, "other"),
]
NAMES = sorted({name for _, name in SCRIPTS})


@cache
def letters() -> np.ndarray:
    """The lower-case form of every letter, 0 for all other code points."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(len(out)):
        if chr(i).isalpha():
            out[i] = ord(chr(i).lower()[0])
    return out


@dataclass(frozen=True)
class Words:
    """The words of some texts: their text, place and script, and the hashed triple around each of their letters."""

    text: np.ndarray
    start: np.ndarray  # in code points, from the start of the text
    end: np.ndarray
    script: np.ndarray
    triples: np.ndarray
    first: np.ndarray  # each word's first triple


def words(texts: list[str]) -> Words:
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    low = letters()[points]
    inside = low > 0
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    at = np.flatnonzero(inside)
    triples = (((low[at - 1] * 0x9E3779B1 ^ low[at]) * 0x85EBCA6B ^ low[at + 1]) * 0xC2B2AE35).astype(np.uint32) >> 17
    lengths = end - start
    text = np.searchsorted(begins, start, "right") - 1
    codes = np.array([NAMES.index(name) for _, name in SCRIPTS])
    script = codes[np.searchsorted([s for s, _ in SCRIPTS], points[start], "right") - 1]
    return Words(text, start - begins[text], end - begins[text], script, triples, np.cumsum(lengths) - lengths)


def pieces(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(place of the first, texts) for parts of the list with about ``CHARACTERS`` characters each."""
    begin, part, size = 0, [], 0
    for i, t in enumerate(texts):
        part.append(t or "")
        size += len(part[-1])
        if size >= CHARACTERS or i + 1 == len(texts):
            yield begin, part
            begin, part, size = i + 1, [], 0


@dataclass(frozen=True)
class Model:
    languages: list[str]
    triples: np.ndarray  # score of each triple, by language
    scripts: np.ndarray  # 0 where a language is written in a script, by script and language


def counted_triples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, n) of letter triples, and of words by script in buckets of their own."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for begin, part in pieces(batch.column("text").to_pylist()):
            w = words(part)
            spoken, of_word = np.unique(langs[begin:begin + len(part)][w.text].astype(str), return_inverse=True)
            lengths = np.diff(np.append(w.first, len(w.triples)))
            for k, lang in enumerate(spoken):
                n = np.bincount(w.triples[np.repeat(of_word == k, lengths)], minlength=BUCKETS)
                n = np.append(n, np.bincount(w.script[of_word == k], minlength=len(NAMES)))
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(n[found], pa.int64())], ["lang", "bucket", "n"])


def learned(docs: DataFrame) -> Model:
    """A model of the languages in ``docs`` (text, lang), from all of their texts; rows without either are left out."""
    rows = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = rows.mapInArrow(counted_triples, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages, place = np.unique(np.array(counts["lang"].to_pylist(), str), return_inverse=True)
    table = np.zeros((len(languages), BUCKETS + len(NAMES)))
    table[place, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    triples, scripts = table[:, :BUCKETS] + SMOOTHING, table[:, BUCKETS:]
    written = scripts >= SCRIPT_SHARE * scripts.sum(1, keepdims=True)
    written |= ~written.any(0)  # a script that no language is written in excludes none
    return Model(languages.tolist(), np.log(triples / triples.sum(1, keepdims=True)).astype(np.float32), np.where(written, 0, EXCLUDED).T.astype(np.float32))


def labels(scores: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The language of every word on the best way through its text.

    ``scores`` has a row per word; a text's words start at ``first``. All texts advance together, word by word.
    """
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts with more words than this
    came = np.zeros(scores.shape, np.int32)
    each = np.arange(scores.shape[1], dtype=np.int32)
    best = scores[first[:active[0]]] if steps else scores[:0]
    for step in range(1, steps):
        k = active[step]
        before, at = best[:k], first[:k] + step
        top = before.argmax(1)
        switched = before[np.arange(k), top][:, None] - np.float32(SWITCH)
        stays = before >= switched
        came[at] = np.where(stays, each, top[:, None])
        best[:k] = np.where(stays, before, switched) + scores[at]
    state, out = best.argmax(1), np.zeros(len(scores), np.int64)
    for step in reversed(range(steps)):
        k = active[step]
        at = first[:k] + step
        out[at] = state[:k]
        state[:k] = came[at, state[:k]]
    return out


def identified(texts: list[str], model: Model) -> Iterator[tuple[str, float, str]]:
    """(language, its share of the letters, spans) of each text; spans are ``language:start:end``, comma-joined."""
    w, count = words(texts), len(model.languages)
    if not len(w.start) or not count:
        yield from [(UNKNOWN, 0.0, "")] * len(texts)
        return
    scores = np.stack([np.add.reduceat(t[w.triples], w.first) for t in model.triples], 1) + model.scripts[w.script]
    lengths = np.bincount(w.text, minlength=len(texts))
    spoken = labels(scores, np.cumsum(lengths) - lengths, lengths)
    shares = np.bincount(w.text * count + spoken, w.end - w.start, len(texts) * count).reshape(-1, count)
    opens = np.flatnonzero(np.append(True, (w.text[1:] != w.text[:-1]) | (spoken[1:] != spoken[:-1])))
    closes = np.append(opens[1:], len(w.text)) - 1
    spans: list[list[str]] = [[] for _ in texts]
    for text, lang, start, end in zip(w.text[opens].tolist(), spoken[opens].tolist(), w.start[opens].tolist(), w.end[closes].tolist()):
        spans[text].append(f"{model.languages[lang]}:{start}:{end}")
    totals, winners = shares.sum(1), shares.argmax(1)
    for i, found in enumerate(spans):
        yield (model.languages[winners[i]], float(shares[i, winners[i]] / totals[i]), ",".join(found)) if found else (UNKNOWN, 0.0, "")


def with_languages(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the language with most letters and ``score`` its share of
    them. Texts that are null or have no letter are ``und`` with score 0, and so
    are all texts when no language was learned. Repeated rows stay, and extra
    columns are ignored.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for _, part in pieces(batch.column("text").to_pylist()) for row in identified(part, model)]
            columns = [pa.array([row[i] for row in found], t) for i, t in enumerate([pa.string(), pa.float64(), pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, spans string")


def documents_with_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the language that a model learned on three quarters of them finds."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = with_languages(docs, learned(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
