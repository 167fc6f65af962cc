"""URL parts and rules against plain Python, and reputations on made-up hosts."""

import re

from rollbook.llm.url_reputation import RULES, judged_urls, page_outcomes, reputations, with_parents


def expected(url):
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r, _ in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url", "html")
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?a://b/", "a://b://c/d", "x://com", "x://com/", "x://notcom/", "x://a.net/fr/#/", "x://İ.net/es"]
    pages = pages.union(spark.createDataFrame([(10_000 + i, u, None) for i, u in enumerate(odd)], "page_id long, url string, html string"))
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = judged_urls(pages, page_outcomes(pages)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == expected(urls[r.page_id]), urls[r.page_id]
        assert r.verdict == dict(RULES)[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_few_pages_follow_their_domain(spark):
    rows = [("x://a.bad.org/", False)] * 60 + [("x://b.bad.org/", False)] * 50 + [("x://new.bad.org/", None), ("x://c.fine.org/", False)]
    rows += [(f"x://h{i}.fine.org/", True) for i in range(60) for _ in range(3)]
    share = {r.host: r.share for r in reputations(spark.createDataFrame(rows, "url string, good boolean")).collect()}
    assert share["a.bad.org"] < 0.1 and share["new.bad.org"] < 0.3 and share["c.fine.org"] > 0.5


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judged_urls(pages, page_outcomes(pages)).collect() == []


def test_domains_of_ports_and_addresses(spark):
    want = {"a.example.com:8080": ("com", "example.com"), "192.168.1.5:80": ("192.168.1.5",) * 2, "[::1]:80": ("[::1]",) * 2,
            "a.x.ne.jp": ("ne.jp", "x.ne.jp"), "b.org": ("org", "b.org"), "": ("", "")}
    rows = with_parents(spark.createDataFrame([(h,) for h in want], "host string")).collect()
    assert {r.host: (r.suffix, r.domain) for r in rows} == want
