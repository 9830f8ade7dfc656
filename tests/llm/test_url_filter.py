"""URL rules and lists against testing every entry for every URL. All hosts are made up for the tests."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tablelearn.llm import url_filter
from tablelearn.llm.url_filter import DigestArray, hosts_named, judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("shop.example.org", "", "block")]
LISTED = [("bad.test", ""), ("mixed.test", "/x"), ("EXAMPLE.org", "")]


def judged(spark, urls, rules=RULES, listed=LISTED, **settings):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), spark.createDataFrame(listed, "host string, path string"), **settings)
    return [tuple(r)[2:] for r in found.orderBy("page_id").collect()]


def every_entry(host, path, rules, listed):
    """(rule, listed, verdict) by testing all entries."""
    fits = lambda h, p: (host == h or host.endswith("." + h)) and path.startswith(p)
    rule = max(((len(h + p), len(h), h + p, v) for h, p, v in rules if fits(h, p)), default=None)
    entry = max(((len(h + p), len(h), h + p) for h, p in listed if fits(h, p)), default=None)
    return rule and rule[2], entry and entry[2], rule[3] if rule else "block" if entry else "allow"


def test_urls_one_by_one(spark):
    cases = {
        "http://example.org/es/5": ("example.org", "/es/5", "example.org/es/", "example.org", "block"),
        "https://www.Example.ORG/es": ("www.example.org", "/es", "org/", "example.org", "allow"),
        "http://example.org/en/17.html?a=/es/#x": ("example.org", "/en/17.html", "example.org/en/1", "example.org", "block"),
        "http://example.org": ("example.org", "", None, "example.org", "block"),
        "http://a.shop.example.org?x=1": ("a.shop.example.org", "", "shop.example.org", "example.org", "block"),
        "http://notexample.net/es/": ("notexample.net", "/es/", None, None, "allow"),
        "http://sub.bad.test/a": ("sub.bad.test", "/a", None, "bad.test", "block"),
        "http://notbad.test/a": ("notbad.test", "/a", None, None, "allow"),
        "http://mixed.test/y": ("mixed.test", "/y", None, None, "allow"),
        "http://mixed.test/xy": ("mixed.test", "/xy", None, "mixed.test/x", "block"),
        "see\nhttp://bad.test/http://other.test": ("bad.test", "/http://other.test"[:6], None, "bad.test", "block"),
        "no scheme": ("", "", None, None, "allow"), "": ("", "", None, None, "allow"), None: ("", "", None, None, "allow"),
        "http://ÀB.test/" + "é" * 50_000: ("Àb.test", "/" + "é" * 50_000, None, None, "allow"),
    }
    cases["see\nhttp://bad.test/http://other.test"] = ("bad.test", "/http://other.test", None, "bad.test", "block")
    assert judged(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("at_once", [url_filter.ENTRIES_AT_ONCE, 40])
def test_equals_testing_every_entry(spark, at_once):
    rng = random.Random(at_once)
    host = lambda: ".".join(rng.choice("abc") for _ in range(rng.randrange(1, 4)))
    path = lambda: "/" * rng.randrange(2) + "".join(rng.choice("xy/") for _ in range(rng.randrange(4)))
    path_or_none = lambda: (lambda p: p if p.startswith("/") else "")(path())
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), path_or_none()) for _ in range(60))}.values())
    listed = list({(host(), path_or_none()) for _ in range(60)})
    urls = [(host(), path_or_none()) for _ in range(300)]
    got = judged(spark, [f"http://{h}{p}" for h, p in urls], rules, listed, entries_at_once=at_once)
    assert got == [(h, p, *every_entry(h, p, rules, listed)) for h, p in urls]


def test_equal_digests_are_told_apart(spark, monkeypatch):
    # All entries get one digest, as if all of them collided.
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda data, seed: 7)
    import pyarrow as pa
    rows = pa.RecordBatch.from_pylist([{"digest": 7, "entry": e, "verdict": "block", "listed": False, "lengths": [0]} for e in ("a", "b", "c")])
    known = DigestArray([])
    known.parts = [(rows.column("digest").to_numpy(), rows)]
    assert set(known.find(["c", "d", "a"])) == {"a", "c"}


def test_digests_are_those_of_the_engine(spark):
    for text in ("", "a", "example.org/es/", "é" * 100):
        assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % (1 << 64) == xxhash.xxh64_intdigest(text.encode(), url_filter.SEED)


def test_contradicting_rules_null_parts_and_empty_lists(spark):
    rules = [("a.test", "/x", "allow"), ("a.test", "/x", "block"), ("b.test", None, "block")]
    assert [r[4] for r in judged(spark, ["http://a.test/x", "http://b.test", "http://c.test"], rules, [])] == ["block", "block", "allow"]
    assert [r[4] for r in judged(spark, ["http://a.test/x"], [], [])] == ["allow"]
    assert judged(spark, []) == []


def test_clashing_columns_are_replaced_and_others_stay(spark):
    pages = spark.createDataFrame([(1, "http://bad.test", "old", 5)], "page_id long, url string, verdict string, n int")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), spark.createDataFrame(LISTED, "host string, path string"))
    assert found.columns == ["page_id", "url", "n", "host", "path", "rule", "listed", "verdict"]
    assert found.first()["verdict"] == "block"


def test_hosts_named_by_whole_words(spark):
    pages = spark.createDataFrame([("http://www.big-casino.test/a",), ("http://www.big-casino.test/b",), ("http://casinos.test",), (None,)], "url string")
    assert [tuple(r) for r in hosts_named(pages, ("casino",)).collect()] == [("www.big-casino.test", "")]
