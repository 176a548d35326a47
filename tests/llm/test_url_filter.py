"""Verdicts on addresses against trying every rule, with made-up hosts and paths."""

import random
import re

import pytest

from streamtally.llm import url_filter
from streamtally.llm.url_filter import FilterCascade, judge_urls

PAGES, RULES = "page_id long, url string, html string, best int, host string", "host string, path string, verdict string, key int"


def verdict(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), found[1]), found[2]) if found else ("", "")
    fit = [(len(h + p), len(h), v == "block", h + p) for h, p, v in rules if h and p is not None and host and ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, max(fit)[3], "block" if max(fit)[2] else "allow") if fit else (host, path, None, "allow")


def made_up():
    rng = random.Random(1)
    hosts = [".".join(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(200)]
    paths = ["", *("/" + "/".join(rng.choices("xyz", k=rng.randint(0, 3))) for _ in range(30))]
    rules = {(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(120)}
    urls = ["http://" + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?q=/x", "#/x", "/w"]) for _ in range(1500)]
    odd = [None, "", "a.b/x", "://", "http://", "http://A.É.b/X", "x://a.b:80/x", "ftp://a.b\n/x", "http://a.b?u=http://c.d/x", "http://" + "a." * 5000 + "b/" + "x" * 9000]
    return urls + odd + urls[:5], [*rules, (None, "/", "block"), ("a", None, "block"), ("", "", "block")]


@pytest.mark.parametrize("at_once", [1 << 21, 50])
def test_verdicts(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_filter, "KEYS_AT_ONCE", at_once)
    urls, rules = made_up()
    pages = spark.createDataFrame([(i, url, "", 0, "") for i, url in enumerate(urls)], PAGES)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame([(*r, 0) for r in rules], RULES)).collect()}
    assert got == {i: verdict(url, rules) for i, url in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/", "", 0, "")], PAGES)
    rules = spark.createDataFrame([("a.b", "/", "block", 0)], RULES)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0), "block").collect()] == [(1, "a.b", "/", None, "block")]


def test_cascade_is_exact_where_single_filters_err(spark):
    asked = spark.range(20000).selectExpr("cast(id as string) key")
    listed = asked.where("key % 3 = 0")
    cascade = FilterCascade(listed, asked, 20000)
    assert len(cascade.filters) > 2
    assert asked.where(cascade.holds(asked["key"]) != (asked["key"] % 3 == 0)).count() == 0
