"""URL rules against a plain loop over the rules."""

import re
from itertools import product

from tillroll.llm.queries import SITE_RULES
from tillroll.llm.url_rules import RULES_SCHEMA, judge_urls


def expected(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else default


def check(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r[0]: tuple(r[1:]) for r in judge_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA)).collect()}
    assert got == {i: expected(u, rules) for i, u in enumerate(urls)}


HOSTS = ["example.com", "WWW.Example.com", "notexample.com", "net", "a.b.c.net", "É.com", "", "x..com"]
PATHS = ["", "/", "/en", "/en/", "/en/1?x=/fr/", "/es/a/b#c", "/EN/", "//en/", "/fr/://x", "?q=1/"]


def test_site_rules(spark):
    urls = [f"{s}://{h}{p}" for s, h, p in product(["http", ""], HOSTS, PATHS)]
    check(spark, [None, "", "no scheme/en/", "http:/x.com/en/", "http://x.com/" + "a/" * 30_000, *urls], SITE_RULES)


def test_rules_inside_a_folder_and_ties(spark):
    rules = [("com", "/en/ab", "block"), ("com", "/en/a", "allow"), ("com", "/en/a", "block"), ("x.com", "", "allow"), ("com", "/1", "block")]
    urls = [f"http://{h}{p}" for h, p in product(["com", "x.com", "y.x.com"], ["", "/en/abc", "/en/ac", "/en", "/12/3", "/1"])]
    check(spark, urls, rules)


def test_odd_tables(spark):
    rules = spark.createDataFrame(SITE_RULES, RULES_SCHEMA)
    pages = spark.createDataFrame([(1, "http://a.net/fr/", "x", "y")] * 3 + [(None, None, None, None)], "page_id long, url string, host string, rule string")
    assert sorted(r["verdict"] for r in judge_urls(pages, rules).collect()) == ["allow", "block", "block", "block"]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["rule"] for r in judge_urls(pages, rules.limit(0)).collect()} == {None}
