"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

All of it is built from Spark's own functions. A text is split at the matches
of a pattern, and the lengths of the pieces give the matches' positions. The
patterns never back up over what they have read, so long runs of digits or
letters cost no more than other text. Phone and account numbers look at the next
characters before they look back, as that rules out most places at less cost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import let, read, span_summary

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    value = lambda number, i: F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
    twice = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
    add = lambda number: lambda total, i: total + F.when(i % 2 == 1, twice(value(number, i))).otherwise(value(number, i))
    return let(digits(match), lambda n: F.aggregate(F.sequence(F.lit(0), F.length(n) - 1), F.lit(0), add(n)) % 10 == 0)


def mod97(match: Column) -> Column:
    """Whether an account number leaves 1 when its letters count from 10 and its first four characters come last."""
    moved = let(F.replace(match, F.lit(" "), F.lit("")), lambda m: F.concat(F.substr(m, F.lit(5)), F.substring(m, 1, 4)))
    step = lambda rest, c: F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1


# Characters of an account number by country, as registered under ISO 13616.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """A pattern with the substring it needs, the check of its matches, its score and the words that raise it."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), 0.7, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.5, "address|host|server|ip"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+", "", lambda m: F.length(digits(m)).between(14, 19) & luhn(m), 0.7, "card|credit|visa|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda m: F.length(digits(m)).between(10, 15), 0.6, "phone|tel|call|mobile"),
    Kind("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", "", mod97, 0.7, "iban|account|bank"),
    Kind("local_phone", r"(?=[0-9(])(?<![0-9+().-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", "", lambda m: F.lit(True), 0.3, "phone|tel|call|mobile"),
)
BASE = ("email", "ip", "card", "phone")


def spans_of(kind: Kind, text: Column) -> Column:
    """The kind's confirmed spans, in code points with the end exclusive.

    Context words count on both sides of a match, beyond other matches too:
    ``tail`` holds the text before it, and ``after`` reaches to the second match behind it.
    """
    none = F.array().cast(SPANS)

    def step(state: Column, pair: Column) -> Column:
        before, match = pair["before"], pair["match"]
        start = state["at"] + F.length(before)
        end = start + F.coalesce(F.length(match), F.lit(0))
        tail = F.right(F.concat(state["tail"], before), F.lit(CONTEXT_CHARS))
        around = F.concat_ws(" \n ", tail, F.left(F.array_join(pair["after"], ""), F.lit(CONTEXT_CHARS)))
        near = F.lower(around).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        new = F.when(match.isNotNull() & kind.valid(match) & (score >= LEAST_SCORE), F.array(span)).otherwise(none)
        past = F.right(F.concat(tail, F.coalesce(match, F.lit(""))), F.lit(CONTEXT_CHARS)).alias("tail")
        return F.struct(end.alias("at"), past, F.concat(state["found"], new).alias("found"))

    def located(matches: Column) -> Column:
        def walked(pieces: Column) -> Column:
            after = lambda i: F.array(*[F.coalesce(c, F.lit("")) for c in (F.get(pieces, i + 1), F.get(matches, i + 1), F.get(pieces, i + 2))])
            pairs = F.transform(pieces, lambda p, i: F.struct(p.alias("before"), F.get(matches, i).alias("match"), after(i).alias("after")))
            start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("found"))
            return F.aggregate(pairs, start, step, lambda s: s["found"])

        return F.when(F.size(matches) > 0, let(F.split(text, kind.pattern, -1), walked)).otherwise(none)

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), located)
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none) if kind.needs else found


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; spans are (kind, start, end, score) and may overlap between kinds.

    A null or empty text has no spans. Repeated rows each get their own result,
    and an empty table an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(*[spans_of(k, text) for k in KINDS]).alias("spans"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the common kinds, and all spans."""
    found = personal_data(read(spark, tables_dir, "documents"))
    base = found.withColumn("base_spans", F.filter("spans", lambda s: s["kind"].isin(*BASE)))
    return span_summary(base, BASE, tuple(k.name for k in KINDS))
