"""URL verdicts against a plain reading of the rules, and the reach of blocks over aliases."""

from __future__ import annotations

import re

from oncoframe.llm.url_rules import judge_urls

PAGES = "page_id long, url string, html string, host int"


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_fit_hosts_subdomains_and_paths(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "http://example.net/de/", "http://badexample.com/de/1", "https://www.example.com/de/1",
            "https://x.org/fr/", "https://x.org/fr", "http://net", "http://sub.net/", "no scheme", "", None, "a://b.net?q=/en/", "x://u/p://v.net/", "http://example.net/en/1"]
    got = judge_urls(spark.createDataFrame([(i, u, None, 1) for i, u in enumerate(urls * 2)], PAGES)).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        host, path, rule, verdict = plain_verdict(urls[row.page_id % len(urls)])
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict or "allow")


def test_blocks_reach_aliases_but_allows_come_first(spark):
    link = '<html><LINK rel="canonical" href="{}"></html>'.format
    pages = [(1, "http://a.io/1", link("http://bad.net/x")), (2, "https://a.io/1/?utm_source=f#top", ""), (3, "http://bad.net/x", ""),
             (4, "http://b.io/2", '<meta http-equiv="refresh" content="0; url=http://bad.net/y">'), (5, "http://bad.net/y", link("http://x.org/fr/3")),
             (6, "http://x.org/fr/3", ""), (7, "http://c.io/", None), (8, "http://far.io/8", link("http://a.io/1"))]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame([(*p, 0) for p in pages], PAGES)).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "block"}


def test_blocks_reach_relative_aliases(spark):
    link = '<html><link rel="canonical" href="{}"></html>'.format
    named = {"/b/1": "http://good.io/b/1", "2?q=1": "http://good.io/a/2?q=1", "../3": "http://good.io/3", "?q=4": "http://good.io/a/page?q=4", "//other.io/x/./5": "http://other.io/x/./5"}
    for target, alias in named.items():
        pages = [(1, "http://good.io/a/page?old=1", link(target)), (2, alias, ""), (3, "http://bad.net/", link(alias)), (4, "http://good.io/", "")]
        got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame([(*p, 0) for p in pages], PAGES)).collect()}
        assert got == {1: "block", 2: "block", 3: "block", 4: "allow"}, target
    pages = [(1, "http://bad.net/de/a", '<meta http-equiv=refresh content="0; url=/de/b">'), (2, "http://bad.net/c", '<base href="http://c.io/d/"><link rel=canonical href=e>'),
             (3, "http://c.io/d/e", ""), (4, "http://c.io/f", '<link rel="canonical" href="mailto:a@bad.net">'), (5, "http://c.io/g", "")]
    redirects = spark.createDataFrame([("http://c.io/d/e", "/g")], "url string, target string")
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame([(*p, 0) for p in pages], PAGES), links=redirects).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block"}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], PAGES)).count() == 0
