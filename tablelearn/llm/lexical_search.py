"""Rank documents for many queries at once by the terms they share.

Documents are read once. What is written of each is its length and how often it
holds the queries' terms, which is all that the ranking needs. A task then turns
blocks of documents into posting lists and answers every query on them:

1. The query's short lists are read term by term and summed into accumulators.
2. The accumulators act as one more list, with the largest sum as its bound. All
   lists are then read together, documents in order, one stretch after another.
   Lists whose bounds can't lift a document into the best ones open no candidates;
   they are only searched for the candidates that could still get there.

Only each task's best documents are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.texts import in_small_batches
from tablelearn.sources.workspace import materialize

BEST = 50
SHORT = 64  # a list is short if it holds at most one in so many of a block's documents
STRETCH = 8192  # documents that are read together
BLOCK_DOCS, BLOCK_POSTINGS = 50_000, 5_000_000  # what a worker turns into posting lists at once
QUERIES = 2_000  # queries whose terms are sent to the workers at once
NO_KEY = -(1 << 63)
# Letters beyond ASCII, digits and a-z stay; A-Z become a-z, and all else parts terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


class Postings:
    """The posting lists of a block of documents: for each term its documents in order, and its weighted impacts there."""

    def __init__(self, docs: pd.DataFrame, weights: np.ndarray, documents: int, total: int):
        self.size = len(docs)
        found = [np.frombuffer(x, np.int32) for x in docs["terms"]]
        term, times = np.concatenate(found), np.concatenate([np.frombuffer(x, np.int32) for x in docs["times"]]).astype(np.int64)
        doc = np.repeat(np.arange(self.size), [len(x) for x in found])
        length = np.array([50 + 50 * int(n) * documents // total for n in docs["n"]], dtype=np.int64)
        score = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.score = doc[order], score[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def lists(self, query: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        spans = ((self.starts[t], self.starts[t + 1]) for t in query)
        return [(self.doc[a:b], self.score[a:b]) for a, b in spans if a < b]


def summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list out of several: their documents in order, with the sums of their scores."""
    if not any(len(x[0]) for x in lists):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    doc, score = (np.concatenate(x) for x in zip(*lists, strict=True))
    order = np.argsort(doc, kind="stable")
    doc, score = doc[order], score[order]
    starts = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    return doc[starts], np.add.reduceat(score, starts)


class Best:
    """The highest-scoring documents so far; of equal scores, the smaller keys."""

    def __init__(self, size: int):
        self.size, self.keys, self.scores = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must reach to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        keys, scores = np.concatenate((self.keys, keys)), np.concatenate((self.scores, scores))
        order = np.lexsort((keys, -scores))[:self.size]
        self.keys, self.scores = keys[order], scores[order]


def search(postings: Postings, keys: np.ndarray, query: np.ndarray, best: Best) -> None:
    """Add the block's best documents for a query to `best`."""
    lists = postings.lists(query)
    short = [x for x in lists if len(x[0]) * SHORT <= postings.size]
    lists = [x for x in (summed(short), *(x for x in lists if len(x[0]) * SHORT > postings.size)) if len(x[0])]
    lists.sort(key=lambda x: -int(x[1].max()))
    bounds = np.array([int(x[1].max()) for x in lists], dtype=np.int64)
    below = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what a list and all after it can add
    places = [np.searchsorted(x[0], np.arange(0, postings.size + STRETCH, STRETCH)) for x in lists]
    for i in range(-(-postings.size // STRETCH)):
        least = best.least
        spans = [slice(p[i], p[i + 1]) for p in places]
        # A document that none of the first lists holds can't reach the least score.
        opening = int(np.count_nonzero(below[:-1] >= least))
        doc, score = summed([(d[s], x[s]) for (d, x), s in zip(lists[:opening], spans[:opening], strict=True)])
        for (d, x), s, rest in zip(lists[opening:], spans[opening:], below[opening:-1], strict=True):
            able = score + rest >= least
            doc, score = doc[able], score[able]
            if not len(doc):
                break
            own = d[s]
            if len(own):
                at = np.minimum(np.searchsorted(own, doc), len(own) - 1)
                score = score + np.where(own[at] == doc, x[s][at], 0)
        able = score >= least
        if able.any():
            best.add(keys[doc[able]], score[able])


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches put together, as many documents and postings as a worker should hold."""
    held, docs, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        docs, postings = docs + len(batch), postings + int(batch["terms"].str.len().sum()) // 4
        if docs >= BLOCK_DOCS or postings >= BLOCK_POSTINGS:
            yield pd.concat(held, ignore_index=True)
            held, docs, postings = [], 0, 0
    if docs:
        yield pd.concat(held, ignore_index=True)


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query: str = "item_id",
                   query_text: str = "text", best: int = BEST, queries_at_once: int = QUERIES) -> DataFrame:
    """(query, rank, key, score): each query's `best` documents with a score above 0, the highest first.

    A document's score for a term grows with how often it holds the term, falls
    with its length against the mean, and is weighted by how few documents hold
    the term. All of it is whole numbers, so reruns agree. Equal scores rank by
    key, a null key first. Keys are whole numbers; every row is a document of its
    own, also if it repeats another. Query rows that share an id are one query
    with the terms of all of them. Texts without terms match nothing.
    """
    texts = in_small_batches(docs).select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text"))
    queries = queries.select(F.col(query).alias("id"), F.col(query_text).alias("text")).filter("text IS NOT NULL")
    n_blocks = queries.select("id").distinct().count() // queries_at_once + 1
    kind = queries.schema["id"].dataType.simpleString()
    found = None
    for block in range(n_blocks):
        own = queries.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).collect()
        part = _ranked(texts, own, kind, best)
        if n_blocks > 1:
            part = materialize(part, "ranked-documents")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "doc"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= best)
            .select(F.col("id").alias(query), "rank", F.when(F.col("doc") != NO_KEY, F.col("doc")).alias(key), "score"))


def _ranked(texts: DataFrame, queries: list, kind: str, size: int) -> DataFrame:
    """(id, doc, score): the best documents of every task for a block of queries."""
    numbers: dict[bytes, int] = {}
    wanted: dict[object, set[int]] = {}
    for row in queries:
        wanted.setdefault(row["id"], set()).update(numbers.setdefault(t, len(numbers)) for t in terms(row["text"]))
    asked = [(i, np.array(sorted(t), dtype=np.int64)) for i, t in wanted.items() if t]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, t in zip(batch["doc"], batch["text"], strict=True):
                own = terms(t)
                held = Counter(map(numbers.get, own))
                held.pop(None, None)
                if own:
                    rows.append((doc, len(own), np.fromiter(held, np.int32, len(held)).tobytes(), np.fromiter(held.values(), np.int32, len(held)).tobytes()))
            yield pd.DataFrame(rows, columns=["doc", "n", "terms", "times"])

    counted = materialize(texts.mapInPandas(count, "doc long, n long, terms binary, times binary"), "term-counts")

    def holding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(numbers), dtype=np.int64)
        for batch in batches:
            for x in batch["terms"]:
                total[np.frombuffer(x, np.int32)] += 1
        at = np.flatnonzero(total)
        yield pd.DataFrame({"term": at, "n": total[at]})

    documents, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, n in counted.select("terms").mapInPandas(holding, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Best(size) for _ in asked]
        for docs in blocks(batches):
            postings, keys = Postings(docs, weights, documents, total), docs["doc"].to_numpy()
            for (_, query), best in zip(asked, found, strict=True):
                search(postings, keys, query, best)
        for (i, _), best in zip(asked, found, strict=True):
            if len(best.keys):
                yield pd.DataFrame({"id": [i] * len(best.keys), "doc": best.keys, "score": best.scores})

    return counted.filter("octet_length(terms) > 0").mapInPandas(answer, f"id {kind}, doc long, score long")
