"""URL rules against checking every rule for every URL; hosts and rules are invented."""

import random

from batchlens.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("a.b.example.net", "/", "block"), ("example.net", "/es/x", "allow"), ("example.net", "/es/", "allow")]


def verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("#")[0].split("?")[0]
    fitting = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_verdicts_match_brute_force(spark):
    rng = random.Random(4)
    hosts = ["com", "example.com", "EXAMPLE.com", "www.example.com", "m.www.example.com", "notexample.com", "example.com.evil.org",
             "x.a.b.example.net", "b.example.net", "example.net", "example-net", "", "example.net:80", "u@example.com", ".", "a..com"]
    urls = [f"{scheme}{host}{tail}" for scheme in ("http://", "HTTPS://", "//", "") for host in hosts
            for tail in ("", "/", "/en/1", "/es/x?a=/en/", "?q=1", "#/en/", "/es/\n/", "/en")]
    urls += [None, "", "://", "a://b://c/en/", "https://www.example.com/en/" + "x" * 50_000] + ["http://example.com/en/hot"] * 500
    rng.shuffle(urls)
    rows = [(i, url, "extra") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == verdict(r.url), r.url


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://example.com/",)], "url string")
    row = judge_urls(pages, rules, default="block").first()
    assert (row.rule, row.verdict) == (None, "block")
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, rules.schema)).count() == 0
