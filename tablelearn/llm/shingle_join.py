"""Link documents whose sets of word shingles overlap by a given share (Jaccard similarity), exactly.

Two sets that similar differ in few shingles, and in no more than a number d
that follows from their sizes. So the documents are banded by size, and the hash
range of each band is cut into more than d strips: at least one strip holds the
same shingles in both documents. A tile is one strip's content in one band; only
documents that share a tile are compared. Of k strips, k - d or more are equal,
so a document can leave out its k - d - 1 lightest ones: the heaviest of the equal
strips stays in both. That spares tiles for empty strips and single shingles.

In a tile, each document is first compared with the tile's first one. Documents
that this connects need no comparison with one another. Only tiles that still
hold several components are compared in full, in blocks of bounded size. Each
comparison starts with hashed bitmaps, whose bit counts bound the overlap from
above; pairs within the bound are counted exactly on the sorted arrays.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.grouped import groups
from tablelearn.llm.shingles import ShingleHasher, mixed
from tablelearn.llm.texts import in_small_batches, small
from tablelearn.sources.workspace import materialize

WORDS = 5
SIMILARITY = Fraction(4, 5)
# Largest over smallest size in a band.
BAND = 2
# Documents of one tile that one task compares with one another.
BLOCK = 1000
BITS_PER_SHINGLE = 2
# Sets the tiles of copies apart from those of strips.
COPIES = np.uint64(0xC0B1E5)


class Bands:
    """Size bands, and how many strips each needs for a similarity.

    A document also takes part in the next band if a document there can be
    similar enough.
    """

    def __init__(self, similarity: Fraction):
        self.p, self.q = similarity.numerator, similarity.denominator
        self.starts = [1]
        while self.starts[-1] < 1 << 31:
            s = self.starts[-1]
            self.starts.append(max(s + 1, int(s * BAND), s * self.q // self.p))

    def strips(self, band: int) -> int:
        """A quarter more than two of the band's largest documents can differ in."""
        largest = self.starts[band + 1] - 1
        return 2 * largest * (self.q - self.p) // (self.q + self.p) * 5 // 4 + 1

    def differing(self, size: int) -> int:
        """Shingles by which a similar document can differ at most."""
        return size * (self.q - self.p) // self.p

    def of(self, size: int) -> list[int]:
        own = bisect_right(self.starts, size) - 1
        return [own, own + 1] if size * self.q >= self.p * self.starts[own + 1] else [own]

    def linked(self, a: int, b: int, common: int) -> bool:
        return self.q * common >= self.p * (a + b - common)


def tiles_of(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """The tiles of a document: for each of its bands, hashes of the heaviest strips' contents."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64)))
    out = []
    for band in bands.of(len(shingles)):
        n = bands.strips(band)
        cuts = np.searchsorted(shingles, np.arange(1, n, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // n))
        cuts = np.concatenate(([0], cuts, [len(shingles)]))
        tiles = mixed(np.diff(sums[cuts]) + mixed(np.arange(n, dtype=np.uint64) + np.uint64(band << 32)))
        out.append(tiles[np.lexsort((tiles, -np.diff(cuts)))[:bands.differing(len(shingles)) + 1]])
    return np.concatenate(out).view(np.int64)


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit per shingle, in a map of two to four times as many bits."""
    width = 64 << max(0, (BITS_PER_SHINGLE * len(shingles) - 1).bit_length() - 6)
    bits = np.zeros(width, dtype=np.uint8)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def folded(maps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of equal width: halves of wider ones are laid over each other."""
    width = min(map(len, maps))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(m, np.uint64).reshape(-1, width // 8), axis=0) for m in maps])


def most_common(sizes: np.ndarray, maps: np.ndarray, i: int, others: slice) -> np.ndarray:
    """Upper bounds of the overlaps of document i with others: a bit that one map lacks takes a shingle from the other."""
    own, rest = maps[i], maps[others]
    return np.minimum(sizes[i] - np.bitwise_count(own & ~rest).sum(1, dtype=np.int64),
                      sizes[others] - np.bitwise_count(rest & ~own).sum(1, dtype=np.int64))


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays of distinct numbers."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = WORDS,
                   similarity: Fraction = SIMILARITY) -> DataFrame:
    """(key, n_shingles, component_id), one row per row of `docs`.

    `key` holds whole numbers. component_id is the smallest key that links lead
    to, its own included. Null, empty and blank texts have no shingles and no
    links; a row without a key has no links and a null component. A text shorter
    than a shingle is one shingle. Rows that share a key are one document.
    """
    bands = Bands(similarity)
    docs = in_small_batches(docs).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, first = ShingleHasher(shingle_words), {}
        for batch in batches:
            ids, tiles = [], []
            for i, t in zip(batch["id"], batch["text"], strict=True):
                shingles = hasher.of(t)
                if not len(shingles):
                    continue
                own = tiles_of(shingles, bands)
                earlier = first.setdefault(hash(shingles.tobytes()), i)
                if earlier != i:
                    # A copy of an earlier set has the same links, so it only needs to meet that one.
                    own = mixed(np.array([earlier], dtype=np.int64).view(np.uint64) ^ COPIES).view(np.int64)
                    ids.append([earlier])
                    tiles.append(own)
                ids.append(np.full(len(own), i, dtype=np.int64))
                tiles.append(own)
            if len(first) > 50_000:
                first.clear()
            if ids:
                yield pd.DataFrame({"tile": np.concatenate(tiles), "id": np.concatenate(ids)})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher(shingle_words)
        for batch in batches:
            found = [hasher.of(t) for t in batch["text"]]
            wanted = batch["wanted"].tolist()
            yield pd.DataFrame({
                "id": batch["id"], "n": [len(s) for s in found],
                "shingles": [s.tobytes() if w and len(s) else None for s, w in zip(found, wanted, strict=True)],
                "bits": [bitmap(s) if w and len(s) else None for s, w in zip(found, wanted, strict=True)]})

    together = Window.partitionBy("tile")
    shared = materialize(
        docs.filter("id IS NOT NULL AND text IS NOT NULL").mapInPandas(tile, "tile long, id long")
        .withColumns({"first": F.min("id").over(together), "last": F.max("id").over(together)})
        .filter("first < last").select("tile", "first", "id"), "shared-tiles")
    members = materialize(shared.select("id").distinct(), "tile-members").withColumn("wanted", F.lit(True))
    sizes = materialize(docs.join(small(members), "id", "left").select("id", "text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
                        .mapInPandas(measure, "id long, n long, shingles binary, bits binary"), "shingle-sets")
    sets = sizes.filter("shingles IS NOT NULL")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(batch["x"], batch["y"], strict=True))
            yield batch.loc[np.array([bands.linked(len(x), len(y), common(x, y)) for x, y in sets], dtype=bool), ["a", "b"]]

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        of = lambda name, other: sets.select(F.col("id").alias(name), F.col("shingles").alias(other))
        return pairs.join(of("b", "y"), "b").join(of("a", "x"), "a").mapInPandas(check, "a long, b long")

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch[["n_x", "n_y"]].to_numpy()
            most = np.array([most_common(k, folded([x, y]), 0, slice(1, 2))[0] for k, x, y in zip(n, batch["bits_x"], batch["bits_y"], strict=True)], dtype=np.int64)
            yield batch.loc[bands.q * most >= bands.p * (n.sum(1) - most), ["a", "b"]]

    # The narrow bitmaps rule out most pairs before any array moves.
    maps = lambda name, other: sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{other}"), F.col("bits").alias(f"bits_{other}"))
    # They are written, since two Python steps in one task would need twice the workers, and Spark keeps those.
    first = materialize(
        shared.filter("first <> id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
        .join(maps("b", "y"), "b").join(maps("a", "x"), "a").mapInPandas(near, "a long, b long"), "likely-links")
    links = materialize(linked(first), "first-links")
    parts = materialize(connected_components(links), "first-components")

    # Tiles that hold several components: all their documents are compared, block against block.
    placed = shared.join(parts, "id", "left").withColumn("part", F.coalesce("component", "id"))
    open_tiles = materialize(
        placed.groupBy("tile").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        .filter("p < q").select("tile", "blocks"), "open-tiles")
    blocked = (
        placed.join(open_tiles, "tile").join(sets.select("id", "n", "bits"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("tile", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "part", "n", "bits"))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for group in groups(batches, ["tile", "i", "j"]):
            ids = group["id"].to_numpy()
            if len(seen) > 100_000:
                seen.clear()
            if len(ids) < 2 or ids.tobytes() in seen:
                continue
            seen.add(ids.tobytes())
            part, block, n, maps = group["part"].to_numpy(), group["block"].to_numpy(), group["n"].to_numpy(), folded(list(group["bits"]))
            across = group["i"].iloc[0] != group["j"].iloc[0]
            for k in range(1, len(ids)):
                most = most_common(n, maps, k, slice(0, k))
                near = (part[:k] != part[k]) & (bands.q * most >= bands.p * (n[:k] + n[k] - most))
                near = near & (block[:k] != block[k]) if across else near
                if near.any():
                    yield pd.DataFrame({"a": np.minimum(ids[:k][near], ids[k]), "b": np.maximum(ids[:k][near], ids[k])})

    more = (blocked.repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j", "id")
            .mapInPandas(candidates, "a long, b long").distinct())
    links = materialize(links.union(linked(more)), "all-links")
    found = materialize(connected_components(links), "components")
    return (sizes.join(found, "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """`docs` with one document of each linked group: the one with the smallest key."""
    others = link_documents(docs, key, text, **settings).filter("component_id <> " + f"`{key}`").select(F.col(key).alias("_other")).distinct()
    return docs.join(small(materialize(others, "near-copies")), F.col(key) == F.col("_other"), "left_anti")
