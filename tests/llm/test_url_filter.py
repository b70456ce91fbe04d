"""Rules of web addresses against plain string work, and the classifier on sites it has not met."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundcast.llm import url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/es/ok": "allow", "com/de/": "block"}


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(url_filter.labelled_urls(spark))


def taken_apart(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[: min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))]
    path = rest[len(host) :]
    path = path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]
    return host.translate({b: b + 32 for b in range(65, 91)}), path


def rule_of(host, path):
    fitting = [r for r in RULES if (host + ".").endswith(r.split("/")[0] + ".") and path.startswith("/" + r.split("/", 1)[1])
               and (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))]
    return max(fitting, key=len, default=None)


# Made-up addresses.
URLS = [
    None, "", "no address", "http://", "://x.org/", "http://A.Example.ORG/es/OK?x=/a#b", "https://example.org/es/1", "http://example.org",
    "http://notexample.org/es/1", "http://badorg/es/", "http://x.com/de/1", "http://x.com?next=http://y.org/", "http://x.com#/de/",
    "http://É.org/é", "http://x.net/a\nb?c", "http://x.net/" + "long/" * 100_000, "http://x.com/de/1", "HTTP://x.com:80/de/",
]


def test_parts_and_rules(spark, model):
    # Columns of the table may be called like those made on the way.
    pages = spark.createDataFrame([(u, 1, "x", [0.5]) for u in URLS], "url string, host int, grams string, features array<double>")
    found = url_filter.judge(pages, model, RULES).collect()
    assert sorted(str(r["row"]["url"]) for r in found) == sorted(map(str, URLS))
    for r in found:
        host, path = taken_apart(r["row"]["url"])
        rule = rule_of(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (RULES[rule] if rule else "block" if r["score"] >= 0.5 else "allow")


def test_empty_table(spark, model):
    assert url_filter.judge(spark.createDataFrame([], "url string"), model).collect() == []


def test_sites_never_met(spark):
    labelled = url_filter.labelled_urls(spark).withColumn("site", F.regexp_extract("url", r"([\w-]+)\.example", 1))
    apart = F.pmod(F.xxhash64("site"), F.lit(4)) == 0
    found = url_filter.judge(labelled.where(apart), url_filter.fit(labelled.where(~apart))).collect()
    right = [(r["verdict"] == "block") == (r["row"]["blocked"] == 1) for r in found]
    assert len(right) > 80 and sum(right) / len(right) > 0.75
