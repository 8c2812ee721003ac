"""Host rules against a plain reading of the URL, and templates on a small made-up site."""

import os

from docmart.llm.urls import HostRule, judge_urls
from docmart.sources.store import TableStore

RULES = [HostRule("allow", "com"), HostRule("block", "example.com", "/en/"), HostRule("allow", "www.example.com", "/en/"),
         HostRule("block", "net", "/es/")]


def plain(url):
    url = url or ""
    if "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name)).name if fits else None


def test_rules_equal_a_plain_reading(spark):
    urls = [None, "", "no url", "http://", "HTTP://WWW.Example.COM/en/1?a#b", "x://example.com", "x://example.com/", "a://b://c/d",
            "http://notexample.com/en/", "http://a.example.com/en/x", "https://É.net/es/1", "https://a.net?x/es/", "h://n.net/es/\nb#",
            "http://example.com/en", "http://www.example.com/en/1"] * 2
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, pages string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, RULES).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_extend_labels(spark):
    # A made-up host: /shop/<id>/ads pages are mostly under a blocking rule, /wiki/<id> pages never.
    rows = [f"http://a.org/shop/{i}/ads/{i % 7}" for i in range(60)] + [f"http://a.org/wiki/{i}" for i in range(60)]
    rules = [HostRule("block", "a.org", f"/shop/{i}/") for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: (r.template, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert {got[i] for i in range(60)} == {("/shop/*/ads/*", "block")}
    assert {got[i] for i in range(60, 120)} == {("/wiki/*", "allow")}


def test_unlabelled_branches_stay_apart_at_any_size(spark):
    # Made-up hosts of 4, 16 and 400 pages: /es/ and /fr/ are blocked, nothing is said about /de/ and /en/.
    rows = [f"http://h{n}.net/{lang}/{i}{end}" for n in (1, 4, 100) for i in range(n) for lang, end in
            (("es", ""), ("fr", "/"), ("de", ".html"), ("en", ""))]
    rules = [HostRule("block", "net", "/es/"), HostRule("block", "net", "/fr/")]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert got == {i: "block" if "/es/" in u or "/fr/" in u else "allow" for i, u in enumerate(rows)}


def test_few_labelled_pages_do_not_block_a_host(spark):
    # A made-up host where two of many titles are blocked by name.
    pages = spark.createDataFrame([(i, f"http://a.org/title-{i}") for i in range(12)], "page_id long, url string")
    rules = [HostRule("block", "a.org", f"/title-{i}") for i in (2, 3)]
    assert {r.page_id for r in judge_urls(pages, rules).collect() if r.verdict == "block"} == {2, 3}


def test_long_paths_take_no_more_rounds_than_they_have_branches(spark, tmp_path):
    # Made-up URLs of 500 segments that part at the third and at the last one.
    deep = "/".join(f"s{i}" for i in range(496))
    rows = [f"http://a.org/x/y/{a}/{deep}/{b}" for a in ("one", "two") for b in range(3)] + [f"http://b.org/{deep}/{deep}", "http://a.org/x/y", "http://a.org/"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    rules = [HostRule("block", "a.org", "/x/y/one/")]
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules, store=TableStore(spark, str(tmp_path))).collect()}
    assert got == {i: "block" if i < 3 else "allow" for i in range(len(rows))}
    assert len([d for d in os.listdir(tmp_path) if d.startswith("branches_")]) <= 4
