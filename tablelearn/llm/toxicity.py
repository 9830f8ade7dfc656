"""Score documents for toxicity after undoing leetspeak, spacing and repetition.

Toxic words get through word lists when they are written as "1d10t", "i d i o t"
or "idiiiot". A noisy-channel model restores such words: each written character
may stand for several letters or for nothing, and the Viterbi path through that
lattice under a character trigram model of the whole corpus is what was meant.

The restored words are then weighed. Evidence for each word and word beginning
is counted over the labelled documents, and a logistic regression on a
document's evidence gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.logistic import fit_logistic
from tablelearn.llm.texts import in_small_batches, present
from tablelearn.sources.workspace import materialize

# Labelled documents that the word evidence and the regression learn from, at most (on average, by key hash).
MAX_LABELLED = 40_000
COMMON = 1e-4  # share of the labelled documents that hold a word, from which on spelled-out text may be split at it
# What a written character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = " .-_*~'"
EDGES = ".,;:!?*$&%#|\"'()[]{}<>«»¿¡~^=/\\-_"
# Four or more letters or look-alikes spelled out, with white space between them.
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+(€£])(?:\s{1,4}(?:[^\W_]|[@$!|+(€£])(?![^\s.,;:?!\"')])){3,}+")
LETTER = re.compile(r"[^\W\d_]")
INNER = re.compile(r"[0-9@$!|+(€£.\-_*~]")  # look-alikes and separators
OUTER = re.compile(r"[0-9@$!|+(]")
REPEATED = re.compile(r"(.)\1\1")
LONG_RUN = re.compile(r"(.)\1{3,}", re.S)
DOUBLED = re.compile(r"([^\W\d_])\1+")
CACHED = 80_000  # words that a worker remembers
HELD_CLUES = 100_000  # counts that a worker gathers before it hands them on
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
LETTERS = {c: i + 1 for i, c in enumerate(ALPHABET)}  # 0: a word's edge, 27: any other letter
SIDE = 28
PREFIXES = (4, 5, 6)


def trigram_counts(texts: Iterator[str]) -> np.ndarray:
    """Counts of letter trigrams, word edges included, over some texts."""
    table = np.full(256, 27, dtype=np.int64)
    table[:128] = 0
    for c, i in LETTERS.items():
        table[ord(c)] = table[ord(c.upper())] = i
    counts = np.zeros(SIDE ** 3, dtype=np.int64)
    for text in texts:
        codes = table[np.frombuffer(f"  {text}  ".encode("latin-1", "replace"), dtype=np.uint8)]
        counts += np.bincount((codes[:-2] * SIDE + codes[1:-1]) * SIDE + codes[2:], minlength=SIDE ** 3)
    return counts


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities [before, last, next] of letters over all documents' texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIDE ** 3, dtype=np.int64)
        for batch in batches:
            total += trigram_counts(present(batch[text]))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"gram": at, "n": total[at]})

    counts = np.zeros(SIDE ** 3)
    for r in docs.select(text).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[r["gram"]] = r["n"]
    counts = counts.reshape(SIDE, SIDE, SIDE)
    pairs = counts.sum(0) + 0.1
    back_off = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * back_off) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, model: np.ndarray, kept: float = -2.0, dropped: float = -1.0) -> str:
    """The likeliest letters behind a distorted word: the Viterbi path through its lattice.

    States are the last two letters. A separator stands for nothing, a letter
    that repeats the one before may stand for nothing, and look-alikes stand
    for one of their letters. `kept` and `dropped` are what it costs to keep a
    repeated letter and to take a character for nothing.
    """
    # What was read so far is a chain of pairs, so that long texts aren't copied at every step.
    states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    last = ""
    for c in LONG_RUN.sub(r"\1\1\1", word):
        options = LOOKALIKES.get(c, c if c.isalpha() else "")
        skip = c in SEPARATORS or not options or c == last
        new: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, out) in states.items():
            for x in options:
                i = LETTERS.get(x, 27)
                s = score + model[a, b, i] + (kept if c == last and out and out[1] == x else 0.0)
                if s > new.get((b, i), (-math.inf,))[0]:
                    new[b, i] = s, (out, x)
            if skip and score + dropped > new.get((a, b), (-math.inf,))[0]:
                new[a, b] = score + dropped, out
        states, last = new, c
    out = max(((s + model[a, b, 0], out) for (a, b), (s, out) in states.items()), key=lambda x: x[0])[1]
    letters = []
    while out:
        out, x = out
        letters.append(x)
    return "".join(reversed(letters))


def clues(word: str) -> list[str]:
    """What of a word can be evidence: the whole word and its beginnings."""
    return [f"{word} ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def distorted(word: str) -> bool:
    """Whether a look-alike or separator stands between letters, or look-alikes stand on both sides of one. Reads the word once."""

    def between(ends: re.Pattern, inner: re.Pattern) -> bool:
        first = ends.search(word)
        if not first:
            return False
        last = next(i for i in range(len(word) - 1, -1, -1) if ends.match(word[i]))
        return inner.search(word, first.end(), last) is not None

    return between(LETTER, INNER) or between(OUTER, LETTER)


class Restorer:
    """Finds the words that a text was meant to hold."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def word(self, written: str) -> str:
        word = written.strip(EDGES)
        if word.isalpha():
            return restore(word, self.model) if REPEATED.search(word) else word
        word = written.rstrip(".,;:?\"'")  # "$" or "!" at an edge may be a letter, too
        return restore(word, self.model) if distorted(word) else word

    def undoubled(self, word: str) -> str:
        """The word without the doubled letters that its language seldom has."""
        return restore(word, self.model, kept=0.0, dropped=-2.0)

    def spelled_out(self, text: str) -> list[str]:
        """What stands in a lower-case text letter by letter, each stretch without its blanks."""
        return [restore(m[0], self.model) for m in SPACED.finditer(text)]


def split_words(letters: str, words: dict[str, float]) -> list[str]:
    """The likeliest words that make up the letters: the Viterbi path over word ends. `words` has log probabilities."""
    rarest, longest = min(words.values(), default=0.0), max(map(len, words), default=1)
    best = [(0.0, 0)]
    for end in range(1, len(letters) + 1):
        best.append(max((best[start][0] + words.get(letters[start:end], rarest - 2.5 * (end - start)), start)
                        for start in range(max(0, end - longest), end)))
    found, end = [], len(letters)
    while end:
        start = best[end][1]
        found.append(letters[start:end])
        end = start
    return found[::-1]


class Evidence(dict):
    """How much each written word tells of toxicity, kept while a worker meets the word again."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], words: dict[str, float]):
        super().__init__()
        self.restorer, self.weights, self.words = restorer, weights, words
        self.single = {DOUBLED.sub(r"\1", c) for c in weights}

    def strongest(self, word: str) -> float:
        """The greatest weight among the word's clues. A beginning longer than the word is the word, which is no further clue."""
        get = self.weights.get
        return max([get(f"{word} ", 0.0), *[get(word[:n], 0.0) for n in PREFIXES]])

    def weight(self, word: str) -> float:
        found = self.strongest(word)
        # Doubled letters are common, so only words that could be evidence without them are looked at again.
        if not found and DOUBLED.search(word) and not self.single.isdisjoint(clues(DOUBLED.sub(r"\1", word))):
            found = self.strongest(self.restorer.undoubled(word))
        return found

    def __missing__(self, written: str) -> float:
        if len(self) > CACHED:
            self.clear()
        e = self[written] = self.weight(self.restorer.word(written))
        return e

    def of(self, text: str) -> list[float]:
        text = text.lower()
        found = [*filter(None, map(self.__getitem__, set(text.split())))]
        spelled_out = {w for letters in self.restorer.spelled_out(text) for w in split_words(letters, self.words)}
        return found + [*filter(None, map(self.weight, spelled_out))]


class ToxicityModel:
    """Scores texts; small enough to be sent to every worker."""

    def __init__(self, letters: np.ndarray, weights: dict[str, float], words: dict[str, float], regression: np.ndarray | None = None):
        self.letters, self.weights, self.words, self.regression = letters, weights, words, regression

    @cached_property
    def evidence(self) -> Evidence:
        return Evidence(Restorer(self.letters), self.weights, self.words)

    def features(self, texts: Iterator[str]) -> np.ndarray:
        """For each text: strongest evidence, total evidence and number of words that are evidence."""
        found = [self.evidence.of(t) for t in texts]
        return np.array([[max(e, default=0.0), math.log1p(sum(e)), math.log1p(len(e))] for e in found]).reshape(-1, 3)

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        x = self.features(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.regression[1:] + self.regression[0], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the labelled documents for which `learn` holds.

    The letter model counts all documents. A clue's weight is its smoothed log
    odds, if it stands out from what chance gives among that many clues.
    """
    letters = character_model(in_small_batches(docs), text)
    labelled = labels.filter(learn & F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    n = labelled.count()
    if n > max_labelled:
        labelled = labelled.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1e6 * max_labelled / n))
    sample = docs.select(key, text).join(F.broadcast(labelled), key)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean, restorer = Counter(), Counter(), Restorer(letters)
        for batch in batches:
            for t, y in zip(present(batch[text]), batch["_label"], strict=True):
                t = t.lower()
                meant = {*map(restorer.word, set(t.split())), *restorer.spelled_out(t)}
                (toxic if y else clean).update({c for w in meant for c in clues(w)})
                toxic[""] += int(y)
                clean[""] += int(not y)
            if len(toxic) + len(clean) > HELD_CLUES:
                yield tallied(toxic, clean)
                toxic.clear(), clean.clear()
        if toxic or clean:
            yield tallied(toxic, clean)

    counts = materialize(sample.mapInPandas(count, "clue string, toxic long, clean long").groupBy("clue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "clues")  # read three times
    # Chance: the share of toxic documents, tried once for each clue seen this often.
    totals = counts.filter("clue = ''").first()
    n_toxic, n_clean = (totals["toxic"], totals["clean"]) if totals else (0, 0)
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    p = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = (F.col("toxic") + F.col("clean")) * (
        p * F.log(p / share) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - share))).otherwise(0))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - math.log((n_toxic + 1) / (n_clean + 1))
    strong = (counts.filter("toxic >= 3 AND clue <> ''").filter(p > share)
              .select("clue", "toxic", surprise.alias("s"), odds.alias("odds"))
              .filter("s > 8.5 AND odds > 2").collect())
    # A beginning counts for itself only if several words share it: "path" isn't evidence because "pathetic" is.
    most: dict[str, int] = {}
    for r in strong:
        if r["clue"].endswith(" "):
            for n in PREFIXES:
                most[r["clue"][:n]] = max(most.get(r["clue"][:n], 0), r["toxic"])
    weights = {r["clue"]: r["odds"] for r in strong if most.get(r["clue"], 0) < 0.8 * r["toxic"] or r["clue"].endswith(" ")}
    seen = F.col("toxic") + F.col("clean")
    common = counts.filter(r"clue RLIKE '^\\p{L}{1,30} $'").select("clue", seen.alias("n")).filter(
        F.col("n") >= max(2.0, COMMON * (n_toxic + n_clean))).collect()
    frequent = {r["clue"].strip(): r["n"] for r in common} | {r["clue"].strip(): r["toxic"] for r in strong if r["clue"].endswith(" ")}
    total = sum(frequent.values())
    model = ToxicityModel(letters, weights, {w: math.log(n / total) for w, n in frequent.items()})

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = model.features(present(batch[text]))
            yield pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": batch["_label"].astype(float)})

    rows = np.array(sample.mapInPandas(weigh, "a double, b double, c double, y double").collect(), dtype=float).reshape(-1, 4)
    model.regression = fit_logistic(rows[:, :3], rows[:, 3])
    return model


def tallied(toxic: Counter, clean: Counter) -> pd.DataFrame:
    seen = list({**toxic, **clean})
    return pd.DataFrame({"clue": seen, "toxic": [toxic[c] for c in seen], "clean": [clean[c] for c in seen]})


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with `score`, 0 to 1. Null and empty texts get the score of a text without evidence, and repeated rows the same score."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(present(texts)))

    return in_small_batches(docs).drop("score").withColumn("score", F.pandas_udf(score, "double").asNondeterministic()(F.col(text)))
