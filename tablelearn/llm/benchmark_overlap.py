"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of 13 words. The windows are broadcast as
hash tables, one bounded block of items after another, and every document's
words are scanned once per block with rolling hashes. Each hit is verified word
by word before it counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import in_small_batches, shielded
from tablelearn.sources.workspace import materialize

WINDOW = 13
# Most benchmark characters in one broadcast, which then takes about 100 MB; larger benchmarks are scanned for in several blocks.
BLOCK_CHARS = 20_000_000
TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
RESULTS = ("n_words", "n_hit", "hit_spans", "items", "_scanned")
BASE = np.uint64(0x9E3779B97F4A7C15)


class WindowTable:
    """The windows of a block of benchmark items, ready to be looked up in documents.

    Words are numbered as the benchmark knows them; 0 stands for any other word,
    and no window holds it. A window is kept as its hash, its place among all
    items' words and its item: some 20 bytes a word.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.numbers: dict[str, int] = {}
        self.items = [item for item, _ in items]
        found = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in TOKEN.findall(text.translate(FOLD))] for _, text in items]
        sizes = np.array([len(f) for f in found], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        self.words = np.fromiter((n for f in found for n in f), dtype=np.uint32, count=int(sizes.sum()))
        # By window length: sorted hashes, with each window's place and item.
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in sorted({min(n, window) for n in sizes.tolist()} - {0}):
            own = np.flatnonzero(np.minimum(sizes, window) == length)
            n = sizes[own] - length + 1
            item = np.repeat(own, n)
            place = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n) + starts[item]
            hashes = rolling(self.words, length)[place]
            order = np.argsort(hashes, kind="stable")
            self.by_length[length] = hashes[order], place[order].astype(np.uint32), item[order].astype(np.uint32)

    def scan(self, text: str | None) -> tuple[int, list[int], set[str | None]]:
        """Number of words, covered word spans as start, end, start, end, ... (end exclusive), and items found."""
        tokens = TOKEN.findall(text.translate(FOLD)) if text else []
        get = self.numbers.get
        ids = np.fromiter((get(t, 0) for t in tokens), dtype=np.uint32, count=len(tokens))
        hit, items, seen = None, set(), {}
        known = np.count_nonzero(ids)
        for length, (hashes, places, owners) in self.by_length.items():
            if known < length:
                continue
            rolled = rolling(ids, length)
            at = np.searchsorted(hashes, rolled)
            at[at == len(hashes)] = 0
            for i in np.flatnonzero(hashes[at] == rolled).tolist():
                own = ids[i:i + length]
                window = own.tobytes()
                if window not in seen:
                    # Equal hashes stand together; each window is compared word by word.
                    end = np.searchsorted(hashes, rolled[i], side="right")
                    same = [k for k in range(at[i], end) if np.array_equal(self.words[places[k]:places[k] + length], own)]
                    items.update(self.items[owners[k]] for k in same)
                    seen[window] = bool(same)
                if seen[window]:
                    hit = np.zeros(len(ids) + 2, dtype=np.int8) if hit is None else hit
                    hit[i + 1:i + length + 1] = 1
        spans = [] if hit is None else np.flatnonzero(np.diff(hit)).tolist()
        return len(tokens), spans, items


def rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` numbers, modulo 2**64."""
    n = len(ids) - length + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(length if n > 0 else 0):
        total = total * BASE + ids[k:k + n]
    return total


def scanner(table: WindowTable) -> Callable[..., Column]:
    """A function of a text's column, and of the spans and items found in it so far, that adds the table's."""

    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans, items in batches:
            found = [table.scan(t) for t in texts]
            yield pd.DataFrame({
                "n_words": [n for n, _, _ in found],
                "hit_spans": [merged(list(old), new) for old, (_, new, _) in zip(spans, found, strict=True)],
                "items": [sorted({*old, *(i for i in new if i is not None)}) for old, (_, _, new) in zip(items, found, strict=True)]})

    return F.pandas_udf(scan, "n_words long, hit_spans array<int>, items array<string>").asNondeterministic()


def find_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                 window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with n_words, n_hit (long), hit_spans (array<int>) and items (array<string>, sorted).

    hit_spans holds the starts and ends, in words, of the passages that the
    benchmark covers. Null texts and items have no words. An item without an id
    covers words but isn't listed. Input columns of these names are replaced.
    """
    known = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    out = in_small_batches(docs).drop(*RESULTS).withColumns({
        "n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = known.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        table = WindowTable([(r["item"], r["text"]) for r in rows], window)  # Spark broadcasts it with the function
        out = out.withColumn("_scanned", scanner(table)(F.col(text), "hit_spans", "items")).withColumns(
            {c: F.col(f"_scanned.{c}") for c in ("n_words", "hit_spans", "items")}).drop("_scanned")
        if block < blocks - 1:
            out = materialize(out, "scanned-documents")  # so that tasks and driver hold one block's table at a time
    n_hit = F.expr("aggregate(transform(hit_spans, (x, i) -> if(i % 2 = 0, -x, x)), 0L, (a, x) -> a + x)")
    return out.withColumn("n_hit", n_hit)


def merged(old: list[int], new: list[int]) -> list[int]:
    """The union of two lists of spans."""
    if not old or not new:
        return [int(x) for x in old or new]
    out: list[int] = []
    for start, end in sorted([*zip(old[::2], old[1::2], strict=True), *zip(new[::2], new[1::2], strict=True)]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], int(end))
        else:
            out += [int(start), int(end)]
    return out


CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings) -> DataFrame:
    """`docs` without the documents of which the benchmark covers a twentieth or more."""
    docs, own = shielded(docs, RESULTS)
    return find_overlap(docs, benchmark, text, **settings).filter(f"NOT ({CONTAMINATED})").select(*own)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings) -> DataFrame:
    """`docs` with the covered words, and what stands between them, cut from the text."""
    docs, own = shielded(docs, RESULTS)
    found, columns = find_overlap(docs, benchmark, text, **settings), docs.columns

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[text] = [without(t, list(s)) for t, s in zip(batch[text], batch["hit_spans"], strict=True)]
            yield batch[columns]

    return found.mapInPandas(cut, docs.schema).select(*own)


def without(text: str | None, spans: list[int]) -> str | None:
    """The text without the given word spans."""
    if not spans:
        return text
    places, out, at = [m.span() for m in TOKEN.finditer(text.translate(FOLD))], [], 0
    for start, end in zip(spans[::2], spans[1::2], strict=True):
        out.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*out, text[at:]])
