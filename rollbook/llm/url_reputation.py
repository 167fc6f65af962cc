"""Filtering URLs by the reputation of their hosts, estimated by empirical Bayes.

Few pages of a host are labelled, so its share of good pages is shrunk towards
that of its registered domain, which is shrunk towards its public suffix, and
that towards all pages. How strongly a level pulls is estimated from how much
the shares below it really differ. A host is blocked only when its share of
good pages is low even at the upper end of the posterior.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read, stored

RULES = (  # host and path, and the verdict
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
LEAST_GOOD = 0.5  # share of good pages that a host must be able to have
DEVIATIONS = 1.645  # upper end of the posterior: its 95% point
MOST_MARKS = 0.5  # marks per word from which a page's text counts as junk
SECOND_LEVEL = r"(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}"  # suffixes of two parts
LEVELS = ("everything", "suffix", "domain", "host")


def host_of(url: Column) -> Column:
    found = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule that fits the host or a parent domain, and the start of the path."""
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith("/" + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting)


def page_outcomes(pages: DataFrame) -> DataFrame:
    """(url, good): a page with visible text is good unless the text is full of marks; others have no outcome."""
    body = F.regexp_replace(F.col("html").cast("string"), r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*+>|&[a-z]++;", " ")
    counts = pages.select("url", F.regexp_count(body, F.lit(r"\S++")).alias("words"), F.regexp_count(body, F.lit(r"[!-/:-@\[-`{-~]")).alias("marks"))
    return counts.select("url", F.when(F.col("words") > 0, F.col("marks") <= MOST_MARKS * F.col("words")).alias("good"))


def with_parents(hosts: DataFrame) -> DataFrame:
    """``hosts`` with their suffix and registered domain, without ports; a numeric address is both itself."""
    name = F.regexp_replace("host", r":[0-9]*$", "")
    numeric = name.rlike(r"^(?:[0-9]+(?:\.[0-9]+){3}|\[.*)$")
    suffix = F.regexp_extract(name, rf"(?:^|\.)({SECOND_LEVEL}|[^.]*)$", 1)
    parent = F.regexp_extract(name, rf"((?:[^.]*\.)?(?:{SECOND_LEVEL}|[^.]*))$", 1)
    own = lambda part: F.when(numeric, name).otherwise(part)
    return hosts.withColumn("suffix", own(suffix)).withColumn("domain", own(parent)).withColumn("everything", F.lit(""))


def strength(units: DataFrame) -> float:
    """Pages that a parent's share is worth, by the method of moments, for units with ``n``, ``good`` and ``prior``."""
    n, p = F.col("n"), F.col("prior")
    spread = p * (1 - p)
    row = units.where("prior > 0 and prior < 1").agg(
        F.count("*").alias("units"), F.sum(n).alias("pages"), F.sum(n * n).alias("squares"),
        F.sum(n * F.pow(F.col("good") / n - p, 2) / spread).alias("deviation")).first()
    if row.units < 2:
        return 1.0
    room = row.pages - row.squares / row.pages
    alike = (row.deviation - (row.units - 1)) / max(room - (row.units - 1), 1.0)
    return 1 / min(max(alike, 0.001), 0.5) - 1


def reputations(outcomes: DataFrame) -> DataFrame:
    """(host, share, deviation): the posterior share of good pages of every host in ``outcomes`` (url, good).

    A page with a null outcome isn't labelled; a host without labelled pages has its domain's share.
    """
    good = F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good")
    hosts = outcomes.groupBy(host_of(F.col("url")).alias("host")).agg(F.count("good").alias("n"), good)
    hosts = stored(with_parents(hosts), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    above = None
    for parent, level in zip(LEVELS, LEVELS[1:]):
        units = hosts.groupBy(level).agg(F.first(parent).alias(parent), F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            units = units.withColumn("prior", F.lit((total.good + 1) / (total.n + 2) if total.n else 0.5))
        else:
            units = units.join(above.select(parent, F.col("share").alias("prior")), parent)
        units = stored(units, level)
        weight = F.lit(strength(units.where("n > 0")))
        share = (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
        above = units.withColumn("share", share).withColumn("deviation", F.sqrt(share * (1 - share) / (F.col("n") + weight + 1)))
    return above.select("host", "share", "deviation")


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """A row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the host's ``share`` of good pages.

    The longest rule that fits decides; otherwise the host's reputation does.
    Hosts without any outcome are allowed. A null URL or one without ``://``
    has an empty host and path. Repeated rows are judged alike, and an empty
    table gives an empty result.
    """
    url = F.col("url").cast("string")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    known = parts.join(stored(reputations(outcomes), "reputations"), "host", "left").withColumn("by_rule", rule_of(F.col("host"), F.col("path"), rules))
    bad = F.col("share") + DEVIATIONS * F.col("deviation") < LEAST_GOOD
    return known.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "share")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page, with page texts as the labelled outcomes."""
    pages = read(spark, tables_dir, "pages")
    return judged_urls(pages, page_outcomes(pages))
