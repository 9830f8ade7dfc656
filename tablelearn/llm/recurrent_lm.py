"""A gated recurrent language model of a corpus, trained where the text is.

Words are counted over all training documents. The most frequent ones (the head)
fall into classes by frequency, all others (the tail) into classes by their last
letters. A recurrent network reads a document word by word and predicts the next
word's class and, for a head class, the word itself. Within a tail class, words
share the probability by their counts.

Every partition trains on its own documents, by backpropagation through windows
of 16 words that hand their state on; the partitions' weights are averaged by
their number of tokens. That happens twice: after a quarter of the documents,
and after the rest, which starts from the first average.

Word counts stay distributed: only the most frequent words are sent to the
workers, and what a document owes to rarer ones is joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import in_small_batches, words
from tablelearn.sources.workspace import materialize

END = b"\n"  # no word holds it
HEAD_CLASSES, CLASS_WORDS, TAIL_CLASSES = 16, 32, 16
HEAD = HEAD_CLASSES * CLASS_WORDS
CLASSES = HEAD_CLASSES + TAIL_CLASSES
LEXICON = 100_000  # words whose counts every worker holds
HELD_WORDS = 300_000  # counts that a worker gathers before it hands them on
STATE, LANES, WINDOW, RATE = 16, 256, 16, 0.01
COUNTED = 0.15  # share of a symbol's probability that follows its count, so that one surprise costs a text little
CHUNK = 2_000_000  # tokens that a worker lays out side by side


def tail_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % TAIL_CLASSES


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(h, word, tail, n): each word of the texts and the ends, with its hash, tail class and count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for t in batch[text]:
                counts.update(words(t))
            counts[END] += len(batch)
            if len(counts) > HELD_WORDS:
                yield table(counts)
                counts.clear()
        if counts:
            yield table(counts)

    def table(counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"h": np.array([xxhash.xxh3_64_intdigest(w) for w in counts], dtype=np.uint64).view(np.int64),
                             "word": list(counts), "n": list(counts.values())})

    return docs.select(text).mapInPandas(count, "h long, word binary, n long").groupBy("h").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def frequent_words(known: DataFrame, most: int = LEXICON) -> DataFrame:
    """(word, n) of the most frequent words, `most` at most: all from a count on, which follows from how many words have each count."""
    step = F.floor(F.log2("n") * 16).cast("int")
    held, least = 0, None
    for r in sorted(known.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n")).collect(), reverse=True):
        held += r["words"]
        if held > most:
            break
        least = r["n"]
    return known.filter(F.col("n") >= least if least is not None else F.lit(False)).select("word", "n")


class Vocabulary(dict):
    """Numbers of the words that workers know: by frequency, the head first."""

    def __init__(self, frequent: list[tuple[bytes, int]], tails: np.ndarray, tokens: int, types: int):
        super().__init__((w, i) for i, (w, _) in enumerate(frequent))
        self.counts = np.array([n for _, n in frequent], dtype=np.float64)
        self.classes = np.array([tail_class(w) for w, _ in frequent], dtype=np.int32)
        self.tokens, self.types = tokens, types
        # Counts and types of each tail class, without the head.
        head = np.stack([np.bincount(self.classes[:HEAD], self.counts[:HEAD], TAIL_CLASSES), np.bincount(self.classes[:HEAD], minlength=TAIL_CLASSES)])
        self.tails = tails - head
        # Probability of each symbol by counts alone.
        usual = np.concatenate([np.pad(self.counts[:HEAD], (0, max(0, HEAD - len(self)))) + 1, self.tails.sum(0)])
        self.usual = (usual / (tokens + types + 1)).astype(np.float32)

    def encode(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Symbols of a text's words and its end (below HEAD: the word, from there: its tail class), numbers, and the rarer words."""
        found = [*words(text), END]
        numbers = np.fromiter(map(self.get, found, repeat(-1)), dtype=np.int32, count=len(found))
        symbols, tail, at = numbers.copy(), numbers >= HEAD, np.flatnonzero(numbers < 0)
        symbols[tail] = HEAD + self.classes[numbers[tail]]
        rare = [found[i] for i in at.tolist()]
        symbols[at] = [HEAD + tail_class(w) for w in rare]
        return symbols, numbers, rare


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def chosen(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log softmax of one column per row, and the whole softmax. Logits stay small, so they need no shift."""
    e = np.exp(x)
    total = e.sum(1)
    return x[np.arange(len(x)), at] - np.log(total), e / total[:, None]


class Network:
    """Gated recurrent unit with a softmax over classes and one within each head class."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 3):
        random = np.random.default_rng(seed)
        head = np.full(HEAD, 0.01)
        head[:min(HEAD, len(vocabulary))] = vocabulary.counts[:HEAD]
        of_class = np.concatenate([head.reshape(HEAD_CLASSES, CLASS_WORDS).sum(1), vocabulary.tails.sum(0) + 1])
        self.w = {
            "input": random.normal(0, 0.1, (HEAD + TAIL_CLASSES, 3 * STATE)),
            "gates": random.normal(0, 0.15, (STATE, 2 * STATE)), "new": random.normal(0, 0.15, (STATE, STATE)),
            "classes": np.zeros((STATE, CLASSES)), "class_bias": np.log(of_class / of_class.sum()),
            "words": np.zeros((HEAD_CLASSES, STATE, CLASS_WORDS)), "word_bias": np.log(head).reshape(HEAD_CLASSES, CLASS_WORDS),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def read(self, symbols: np.ndarray, first: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """States before each of a window's symbols [time, lane], the gates and new values, and the state after. `first` marks document starts."""
        w, alive = self.w, (~first).astype(np.float32)[:, :, None]
        states, gates, new = (np.empty((*symbols.shape, n * STATE), dtype=np.float32) for n in (1, 2, 1))
        x = w["input"][symbols]
        for t in range(len(symbols)):
            states[t] = state = state * alive[t]
            gates[t] = both = sigmoid(x[t, :, :2 * STATE] + state @ w["gates"])
            new[t] = value = np.tanh(x[t, :, 2 * STATE:] + (both[:, :STATE] * state) @ w["new"])
            state = value + both[:, STATE:] * (state - value)
        return states, gates, new, state

    def predict(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Natural log probability of each symbol: its class's, and for head words the word's within the class."""
        w = self.w
        classes = np.where(symbols < HEAD, symbols // CLASS_WORDS, symbols - HEAD + HEAD_CLASSES)
        out, by_class = chosen(states @ w["classes"] + w["class_bias"], classes)
        within = []
        order = np.argsort(classes.astype(np.int8), kind="stable")
        ends = np.searchsorted(classes[order], np.arange(HEAD_CLASSES + 1))
        for c in range(HEAD_CLASSES):
            at = order[ends[c]:ends[c + 1]]
            if len(at):
                logs, by_word = chosen(states[at] @ w["words"][c] + w["word_bias"][c], symbols[at] % CLASS_WORDS)
                out[at] += logs
                within.append((c, at, by_word))
        return out, classes, by_class, within

    def gradients(self, symbols: np.ndarray, first: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the log loss over a window, as a share of a full window's tokens, and the state after it."""
        w, g = self.w, {k: np.zeros_like(v) for k, v in self.w.items()}
        states, gates, new, after = self.read(symbols, first, state)
        at = np.flatnonzero(real.ravel())
        flat, target = states.reshape(-1, STATE)[at], symbols.ravel()[at]
        _, classes, d, within = self.predict(flat, target)
        share = np.float32(1 / (LANES * WINDOW))
        d[np.arange(len(at)), classes] -= 1
        d *= share
        g["classes"], g["class_bias"] = flat.T @ d, d.sum(0)
        back = d @ w["classes"].T
        for c, own, d in within:
            d[np.arange(len(own)), target[own] % CLASS_WORDS] -= 1
            d *= share
            g["words"][c], g["word_bias"][c] = flat[own].T @ d, d.sum(0)
            back[own] += d @ w["words"][c].T
        into = np.zeros((symbols.size, STATE), dtype=np.float32)
        into[at] = back
        into = into.reshape(states.shape)
        # Slopes of all steps at once; the loop only hands the state's gradient back in time.
        reset, keep, alive = gates[:, :, :STATE], gates[:, :, STATE:], (~first).astype(np.float32)[:, :, None]
        to_new, to_reset, to_keep = (1 - keep) * (1 - new * new), states * reset * (1 - reset), (states - new) * keep * (1 - keep)
        dx, ds = np.empty((*symbols.shape, 3 * STATE), dtype=np.float32), np.zeros_like(state)
        gates_back, new_back = np.ascontiguousarray(w["gates"].T), np.ascontiguousarray(w["new"].T)
        for t in range(len(symbols) - 1, -1, -1):
            dx[t, :, 2 * STATE:] = dnew = ds * to_new[t]
            through = dnew @ new_back
            dx[t, :, :STATE] = through * to_reset[t]
            dx[t, :, STATE:2 * STATE] = ds * to_keep[t]
            ds = (ds * keep[t] + through * reset[t] + dx[t, :, :2 * STATE] @ gates_back + into[t]) * alive[t]
        dx = dx.reshape(-1, 3 * STATE)
        g["new"] = (reset * states).reshape(-1, STATE).T @ dx[:, 2 * STATE:]
        g["gates"] = states.reshape(-1, STATE).T @ dx[:, :2 * STATE]
        order = np.argsort(symbols.ravel().astype(np.int16), kind="stable")
        ordered = symbols.ravel()[order]
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        g["input"][ordered[starts]] = np.add.reduceat(dx[order], starts, axis=0)
        return g, after


def windows(docs: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents end to end in lanes, window by window: symbols, starts and document numbers (-1: none), all [time, lane].

    The longest lanes come first, and a lane that has ended is left out of later windows. A lane
    holds eight documents or more, so that few documents still make many windows to learn from.
    """
    lanes = max(1, min(LANES, len(docs) // 8))
    ends, places = np.zeros(lanes, dtype=np.int64), []
    for i in sorted(range(len(docs)), key=lambda i: -len(docs[i])):
        lane = int(ends.argmin())
        places.append((i, lane, int(ends[lane])))
        ends[lane] += len(docs[i])
    rank = np.argsort(np.argsort(-ends, kind="stable"), kind="stable")
    symbols, first, owner = (np.full((int(ends.max()), lanes), v, dtype=t) for v, t in ((0, np.int32), (False, bool), (-1, np.int32)))
    for i, lane, start in places:
        symbols[start:start + len(docs[i]), rank[lane]] = docs[i]
        owner[start:start + len(docs[i]), rank[lane]] = i
        first[start, rank[lane]] = True
    for t in range(0, len(symbols), WINDOW):
        live = int((ends > t).sum())
        yield tuple(x[t:t + WINDOW, :live] for x in (symbols, first, owner))


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches put together until they hold enough text to fill the lanes evenly."""
    held, chars = [], 0
    for batch in batches:
        held.append(batch)
        chars += int(batch["text"].str.len().sum())
        if chars > 6 * CHUNK:
            yield pd.concat(held, ignore_index=True)
            held, chars = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def train(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> Network:
    """The average of what each partition makes of the network with its own documents."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, step, tokens = network.w, 0, 0
        m, v = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
        for chunk in chunks(batches):
            state = np.zeros((LANES, STATE), dtype=np.float32)
            for symbols, first, owner in windows([vocabulary.encode(t)[0] for t in chunk["text"]]):
                real = owner >= 0
                g, state = network.gradients(symbols, first, real, state[:symbols.shape[1]])
                step, tokens = step + 1, tokens + int(real.sum())
                rate = RATE * min(1.0, step / 20) / (1 + step / 1000)
                for k in w:
                    m[k] += 0.1 * (g[k] - m[k])
                    v[k] += 0.01 * (g[k] * g[k] - v[k])
                    w[k] -= rate / (1 - 0.9**step) * m[k] / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
        if tokens:
            yield pd.DataFrame({"tokens": [float(tokens)], **{k: [(a.astype(np.float64) * tokens).tobytes()] for k, a in w.items()}})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for row in batch.to_dict("records"):
                row = {k: np.frombuffer(x) if k != "tokens" else x for k, x in row.items()}
                total = row if total is None else {k: total[k] + x for k, x in row.items()}
        if total:
            yield pd.DataFrame({k: [x if k == "tokens" else x.tobytes()] for k, x in total.items()})

    schema = "tokens double, " + ", ".join(f"{k} binary" for k in network.w)
    learned = materialize(docs.mapInPandas(learn, schema), "network-parts")
    parts = learned.repartition(8).mapInPandas(add, schema).collect()
    tokens = sum(r["tokens"] for r in parts)
    if tokens:
        network.w = {k: (sum(np.frombuffer(r[k]) for r in parts) / tokens).reshape(a.shape).astype(np.float32) for k, a in network.w.items()}
    return network


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under the recurrent model and under word counts.

    Returns key, n_tokens, n_known, train_tokens, base_score, score: one row per
    row of `docs`. Both models learn from the rows for which `learn` holds.
    base_score sums log10((count + 1) / (tokens + types + 1)). A null text counts
    as an empty one, which is its end alone. Rows that share a key and a text
    have the same scores.
    """
    docs = in_small_batches(docs).select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), learn.alias("learn"))
    known = materialize(count_words(docs.filter("learn"), "text"), "word-counts")

    def per_tail(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, TAIL_CLASSES))
        for batch in batches:
            tail = [tail_class(w) for w in batch["word"]]
            total += [np.bincount(tail, batch["n"], TAIL_CLASSES), np.bincount(tail, minlength=TAIL_CLASSES)]
        yield pd.DataFrame({"tail": range(TAIL_CLASSES), "n": total[0].astype(np.int64), "types": total[1].astype(np.int64)})

    tails = np.zeros((2, TAIL_CLASSES))
    for r in known.mapInPandas(per_tail, "tail int, n long, types long").groupBy("tail").agg(F.sum("n"), F.sum("types")).collect():
        tails[:, r[0]] = r[1], r[2]
    tokens, types = int(tails[0].sum()), int(tails[1].sum())
    frequent = sorted(((bytes(r["word"]), r["n"]) for r in frequent_words(known).collect()), key=lambda x: (-x[1], x[0]))
    vocabulary = Vocabulary(frequent, tails, tokens, types)
    early = F.pmod(F.xxhash64("id", "text"), F.lit(4)) == 0
    network = Network(vocabulary)
    for part in (early, ~early):
        network = train(docs.filter(F.col("learn") & part).select("text"), vocabulary, network)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs = np.log10(np.append(vocabulary.counts, 0) + 1)  # the last one is for words that aren't in the lexicon
        share = np.log10(vocabulary.tails.sum(0) + 1)
        for chunk in chunks(batches):
            coded = [vocabulary.encode(t) for t in chunk["text"]]
            sums, state = np.zeros(len(chunk)), np.zeros((LANES, STATE), dtype=np.float32)
            for symbols, first, owner in windows([c[0] for c in coded]):
                states, _, _, state = network.read(symbols, first, state[:symbols.shape[1]])
                own = owner.ravel()
                at = np.flatnonzero(own >= 0)
                seen = symbols.ravel()[at]
                found = np.log((1 - COUNTED) * np.exp(network.predict(states.reshape(-1, STATE)[at], seen)[0]) + COUNTED * vocabulary.usual[seen])
                sums += np.bincount(own[at], found, len(chunk))
            sums /= np.log(10)
            for i, (own, numbers, _) in enumerate(coded):
                tail = own >= HEAD
                sums[i] += logs[numbers[tail]].sum() - share[own[tail] - HEAD].sum()
            rare = [Counter(xxhash.xxh3_64_intdigest(w) for w in c[2]) for c in coded]
            yield pd.DataFrame({
                "id": chunk["id"], "h": chunk["h"], "n_tokens": [len(c[0]) for c in coded], "n_known": [int((c[1] >= 0).sum()) for c in coded],
                "logs": [logs[c[1]].sum() for c in coded], "model": sums,
                "rare": [np.fromiter(c, np.uint64, len(c)).view(np.int64) for c in rare], "times": [list(c.values()) for c in rare]})

    kind = docs.schema["id"].dataType.simpleString()
    scored = materialize(docs.select("id", F.xxhash64("text").alias("h"), "text").mapInPandas(
        score, f"id {kind}, h long, n_tokens long, n_known long, logs double, model double, rare array<long>, times array<long>"), "head-scores")
    # Words beyond the lexicon: one that was never counted adds nothing, so an inner join will do.
    rare = (scored.filter("size(rare) > 0").dropDuplicates(["id", "h"]).select("id", "h", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select(F.col("id").alias("_id"), F.col("h").alias("_text"), F.col("w.rare").alias("h"), F.col("w.times").alias("times"))
            .join(known.select("h", "n"), "h").groupBy("_id", "_text")
            .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("h") == F.col("_text"))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, same, "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"))
