"""Language labels: held-out accuracy, the best way against a search of all ways, and odd texts."""

import itertools

import numpy as np

from rollbook.llm import language_id
from rollbook.llm.language_id import SWITCH, documents_with_languages, labels, learned, with_languages

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string"
# Short invented lines in each language.
LINES = {
    "en": "the weather was good and they went out with the other children to think about things",
    "de": "das wetter war schön und sie gingen mit den anderen kindern nach draußen um nachzudenken",
    "fr": "le temps était beau et ils sont sortis avec les autres enfants pour réfléchir à des choses",
    "ru": "погода была хорошая и они вышли с другими детьми подумать о разных вещах",
}


def model(spark):
    rows = [(i, text, lang, None, None) for lang, text in LINES.items() for i in range(3)] + [(9, None, "en", None, None), (9, "qqq", None, None, None)]
    return learned(spark.createDataFrame(rows, SCHEMA))


def test_odd_texts(spark):
    known = model(spark)
    assert known.languages == ["de", "en", "fr", "ru"]
    texts = [LINES["en"], None, "", " 12 ☃ !", LINES["ru"].upper(), "x" * 300_000, LINES["fr"], LINES["fr"], "漢字", "the " * 50_000]
    rows = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in with_languages(rows, known).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 6, 7, 9)] == ["en", "und", "und", "und", "ru", "fr", "fr", "en"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[5].lang_pred in known.languages and got[8].lang_pred in known.languages
    nothing = learned(rows.where("false"))
    assert with_languages(rows, nothing).where("lang_pred <> 'und'").isEmpty() and with_languages(rows.where("false"), known).isEmpty()


def test_mixed_text_has_spans(spark, monkeypatch):
    parts = [LINES["de"], LINES["fr"], LINES["ru"], LINES["de"]]
    text = ". ".join(parts)
    rows = spark.createDataFrame([(1, text, None, None, None)], SCHEMA)
    found = with_languages(rows, model(spark)).first()
    starts = np.cumsum([0] + [len(p) + 2 for p in parts[:-1]])
    assert found.spans == ",".join(f"{k}:{s}:{s + len(p)}" for k, s, p in zip(["de", "fr", "ru", "de"], starts, parts))
    assert found.lang_pred == "de" and 0.4 < found.score < 0.7
    many = [text, "", LINES["en"]] * 5
    whole = list(language_id.identified(many, model(spark)))
    monkeypatch.setattr(language_id, "CHARACTERS", 100)
    assert [r for _, part in language_id.pieces(many) for r in language_id.identified(part, model(spark))] == whole


def test_best_way_equals_a_search_of_all_ways():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 0, 6, 1, 5])
    first = np.cumsum(lengths) - lengths
    scores = rng.normal(0, 15, (lengths.sum(), 3)).astype(np.float32)
    got = labels(scores, first, lengths)
    for f, n in zip(first, lengths):
        value = lambda way: sum(scores[f + i, s] for i, s in enumerate(way)) - SWITCH * sum(a != b for a, b in itertools.pairwise(way))
        ways = list(itertools.product(range(3), repeat=int(n)))
        assert tuple(got[f:f + n]) == max(ways, key=value)


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = documents_with_languages(spark, tables).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100
