"""Ranked search against scoring every document for every query. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tablelearn.llm import lexical_search
from tablelearn.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall(text.translate(FOLD)) if text else []


def every_score(docs, queries, best):
    """What `rank_documents` returns, by scoring all documents for all queries."""
    held = [(key, Counter(terms(text))) for key, text in docs]
    documents, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    asked = defaultdict(set)
    for i, text in queries:
        asked[i] |= set(terms(text))
    out = []
    for i, wanted in asked.items():
        scored = []
        for key, c in held:
            length = 50 + 50 * sum(c.values()) * documents // total if c else 0
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in wanted & c.keys())
            if score > 0:
                scored.append((-score, key is not None, key))
        out += [(i, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:best])]
    return out


def ranked(spark, docs, queries, best=5, **settings):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    q = spark.createDataFrame(queries, "item_id string, text string")
    return [tuple(r) for r in rank_documents(d, q, best=best, **settings).collect()]


def skewed_text(rng, n):
    """Few words are in most texts, most words in few."""
    return " ".join(f"w{int(1.012 ** rng.randrange(600))}" for _ in range(n))


@pytest.mark.parametrize("stretch,short", [(8192, 64), (7, 4), (40, 10**9), (40, 1)])
def test_equals_scoring_everything(spark, monkeypatch, stretch, short):
    monkeypatch.setattr(lexical_search, "STRETCH", stretch)
    monkeypatch.setattr(lexical_search, "SHORT", short)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 90)
    rng = random.Random(stretch)
    docs = [(i, skewed_text(rng, rng.choice([1, 5, 40, 300]))) for i in range(500)]
    docs += [(1000 + i, docs[i][1]) for i in range(40)]  # equal scores
    queries = [(f"q{i}", skewed_text(rng, 12)) for i in range(12)]
    assert sorted(ranked(spark, docs, queries)) == sorted(every_score(docs, queries, 5))


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "?! ..."), (4, "One two, THREE"), (4, "One two, THREE"), (None, "one"), (5, "één-one"), (6, "two " * 100_000), (7, "İx one")]
    queries = [("a", "one"), ("a", "two"), (None, "three één"), ("b", None), ("c", "--"), ("d", "nowhere"), ("e", "İX")]
    got = ranked(spark, docs, queries)
    key = lambda r: (r[0] is not None, str(r[0]), r[1])
    assert sorted(got, key=key) == sorted(every_score(docs, queries, 5), key=key)
    assert sorted(ranked(spark, docs, queries, queries_at_once=1), key=key) == sorted(got, key=key)


def test_empty_tables(spark):
    assert ranked(spark, [], [("a", "one")]) == []
    assert ranked(spark, [(1, "one")], []) == []


def test_other_columns_do_not_matter(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "x"), (2, "two", 6, "y")], "doc_id long, text string, score int, rank string")
    queries = spark.createDataFrame([(9, "one", 1)], "item_id int, text string, doc int")
    assert [tuple(r)[:3] for r in rank_documents(docs, queries).collect()] == [(9, 1, 1)]
