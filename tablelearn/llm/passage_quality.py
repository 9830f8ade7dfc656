"""Score documents for quality with attention over their passages.

A document is a bag of passages of 64 words, of which a few may decide whether
it is any good. Each passage is described by how it is written and by its words,
hashed to a fixed number of buckets. It is encoded, and weighed by gated attention; the weighted mean of the encodings gives the score.
Encoder, attention and classifier are learned together from document labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import in_small_batches, present

PASSAGE_WORDS = 64
# Labelled documents to learn from, at most (on average, by key hash).
MAX_LABELLED = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 16, 12, 64, 0.01

# Kinds of bytes: blank, lower case, upper case, digit, stop or comma, other sign, beyond ASCII.
KINDS = np.full(256, 5)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[ord("a"):ord("z") + 1] = 1
KINDS[ord("A"):ord("Z") + 1] = 2
KINDS[ord("0"):ord("9") + 1] = 3
KINDS[[ord("."), ord(",")]] = 4
KINDS[128:] = 6
STYLE, WORD_BUCKETS = 12, 256
EDGES = b".,;:!?\"'()"
FEATURES = STYLE + WORD_BUCKETS
CACHED = 80_000  # words that a worker remembers


class Buckets(dict):
    """The bucket of each word, kept while a worker meets the word again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED:
            self.clear()
        b = self[word] = zlib.crc32(word.lower().strip(EDGES)) % WORD_BUCKETS
        return b


BUCKETS = Buckets()

def passages(text: str) -> np.ndarray:
    """One row of features per passage; an empty text is one passage of zeros."""
    words = text.encode("utf-8", "surrogatepass").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), dtype=np.float32)
    for i in range(0, len(words), PASSAGE_WORDS):
        own = words[i:i + PASSAGE_WORDS]
        joined = b" ".join(own)
        row = out[i // PASSAGE_WORDS]
        row[:7] = np.bincount(KINDS[np.frombuffer(joined, dtype=np.uint8)], minlength=7) * (4 / len(joined))
        distinct = len(set(own))
        row[7:STYLE] = (1, distinct / len(own), len(own) / PASSAGE_WORDS, np.log(len(joined) / len(own)), distinct == 1)
        row[STYLE:] = np.sqrt(np.bincount([BUCKETS[w] for w in own], minlength=WORD_BUCKETS) / len(own))
    return out


class AttentionModel:
    """Gated attention over passages: encode, weigh, classify."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "weigh": (HIDDEN,), "classify": (HIDDEN,), "bias": (1,)}
        self.w = {k: random.normal(0, 0.3, s) if k != "bias" else np.zeros(s) for k, s in shapes.items()}

    def run(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability per document; `starts` are its documents' first rows in x."""
        w = self.w
        of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        h = np.tanh(x @ w["encode"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
        s = (value * gate) @ w["weigh"]
        e = np.exp(s - np.maximum.reduceat(s, starts)[of])
        attention = e / np.add.reduceat(e, starts)[of]
        z = np.add.reduceat(attention[:, None] * h, starts, axis=0)
        p = 1 / (1 + np.exp(-np.clip(z @ w["classify"] + w["bias"], -30, 30)))
        return p, (of, h, value, gate, attention, z)

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, (of, h, value, gate, attention, z) = self.run(x, starts)
        w, d = self.w, (p - y) / len(y)
        dz = (d[:, None] * w["classify"])[of]
        da = (h * dz).sum(1)
        ds = attention * (da - np.add.reduceat(attention * da, starts)[of])
        dv = ds[:, None] * w["weigh"] * gate * (1 - value**2)
        dg = ds[:, None] * w["weigh"] * value * gate * (1 - gate)
        dh = (attention[:, None] * dz + dv @ w["value"].T + dg @ w["gate"].T) * (1 - h**2)
        return {"encode": x.T @ dh, "value": h.T @ dv, "gate": h.T @ dg, "weigh": (value * gate).T @ ds, "classify": z.T @ d, "bias": d.sum(keepdims=True)}

    def fit(self, docs: list[np.ndarray], y: np.ndarray, seed: int = 5) -> AttentionModel:
        """Adam over shuffled batches; the rate falls to zero. As many steps for few documents as for many."""
        random, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(a) for k, a in self.w.items()} for _ in range(2))
        steps = max(1500, EPOCHS * len(docs) // BATCH) if docs else 0
        while step < steps:
            order = random.permutation(len(docs))
            for i in range(0, len(order), BATCH):
                own = order[i:i + BATCH]
                bags = [docs[k] for k in own]
                g = self.gradients(np.concatenate(bags).astype(np.float32), np.cumsum([0, *map(len, bags[:-1])]), y[own])
                step += 1
                for k in self.w:
                    m[k] += 0.1 * (g[k] - m[k])
                    v[k] += 0.001 * (g[k] ** 2 - v[k])
                    self.w[k] -= RATE * max(0.0, 1 - step / steps) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        bags = [passages(t) for t in texts]
        return self.run(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))[0] if bags else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", label: str = "quality",
                max_labelled: int = MAX_LABELLED) -> AttentionModel:
    """Learn from the whole texts of the labelled documents for which `learn` holds."""
    labelled = labels.filter(learn & F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    n = labelled.count()
    if n > max_labelled:
        labelled = labelled.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1e6 * max_labelled / n))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch[key], "x": [passages(t).astype(np.float16).tobytes() for t in present(batch[text])], "y": batch["_label"].astype(float)})

    rows = docs.select(F.col(key).cast("string").alias(key), text, F.col(key).alias("_id")).join(
        F.broadcast(labelled.withColumnRenamed(key, "_id")), "_id").drop("_id").mapInPandas(describe, "id string, x binary, y double").collect()
    rows.sort(key=lambda r: r["id"])
    return AttentionModel().fit([np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES) for r in rows], np.array([r["y"] for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """`docs` with `score`, 0 to 1. Null texts count as empty, an empty text as one passage without words. Repeated rows score alike."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(present(texts)))

    return in_small_batches(docs).drop("score").withColumn("score", F.pandas_udf(score, "double").asNondeterministic()(F.col(text)))
