"""Remove passages that repeat across a corpus, by windows of three lines.

Texts are cut into lines, and lines of over 16 words are wrapped after the words
whose hash is the least among their neighbours, where words that end a sentence
or clause have lesser hashes than all others. So the wrapping follows from the
words themselves, and a long passage is cut alike wherever in a line it begins,
with or without punctuation. Every three consecutive lines that aren't blank are
hashed. Of each window the first occurrence (by the document's number, then position)
stays; the lines that later ones cover are merged and removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.texts import in_small_batches, shielded
from tablelearn.sources.workspace import materialize

WINDOW = 3
WHOLE = 16  # lines of up to this many words aren't wrapped
NEAR = 3  # neighbours on each side that a word is compared with; a wrapped line has more words than that
# Share of windows by which frequent ones are found; occurrences of one that a task gets; most windows that are dealt in parts.
SAMPLED, PART_ROWS, MOST_FREQUENT = 0.01, 5000, 10_000
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STOP = np.isin(np.arange(256), [*b".!?,;:"])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's length and its first and last eight bytes, in the lower half for words that end in a stop."""
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=np.concatenate([data, np.zeros(8, dtype=np.uint8)]), strides=(1,))
    size = ends - starts
    unused = (8 * (8 - np.minimum(size, 8))).astype(np.uint64)
    h = (eights[starts] << unused) * np.uint64(0x9E3779B97F4A7C15)
    h ^= (h >> np.uint64(32)) ^ (eights[np.maximum(ends - 8, starts)] << unused) ^ size.astype(np.uint64)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h >> np.uint64(1)) | ((~STOP[data[ends - 1]]).astype(np.uint64) << np.uint64(63))


def line_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where lines start in UTF-8 texts that stand end to end; `texts` has the start of each and the end of the last."""
    breaks = np.union1d(texts, np.flatnonzero(data == 10) + 1)
    solid = ~BLANK[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = texts[(texts > 0) & (texts < len(data))]
    first[inner], last[inner - 1] = solid[inner], solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if len(starts) <= WHOLE:
        return breaks
    h, line = word_hashes(data, starts, ends), np.searchsorted(breaks, starts, side="right")
    # A word in the middle of a long line, and no neighbour's hash is less.
    least = np.bincount(line)[line] > WHOLE
    least[:NEAR] = least[-NEAR - 1:] = False
    least[NEAR:] &= line[NEAR:] == line[:-NEAR]
    least[:-NEAR - 1] &= line[:-NEAR - 1] == line[NEAR + 1:]
    for i in range(1, NEAR + 1):
        least[i:] &= h[i:] <= h[:-i]
        least[:-i] &= h[:-i] <= h[i:]
    # Equal words can be the least side by side. The first one counts, and then the next that is far enough from it.
    wraps, before = [], -NEAR - 1
    for at in np.flatnonzero(least).tolist():
        if at - before > NEAR:
            wraps.append(at)
            before = at
    return np.union1d(breaks, starts[np.array(wraps, dtype=np.int64) + 1])


def cut_lines(texts: pa.Array) -> pa.Array:
    """The lines of each text, which add up to it. They share the texts' memory."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return pa.array([None if t is None else [] for t in texts.to_pylist()], pa.list_(pa.string()))
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = data.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    starts = line_starts(np.frombuffer(data, dtype=np.uint8), offsets)
    lines = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), lines, mask=texts.is_null())


def windows_of(lines: str) -> str:
    """SQL for a text's windows, out of its lines: (window, first, last), with the hash and the span of lines."""
    solid = (f"filter(transform({lines}, (x, i) -> struct(i as at, xxhash64(trim(BOTH ' \t\r\n' FROM x)) as h, "
             "length(trim(BOTH ' \t\r\n' FROM x)) > 0 as full)), x -> x.full)")
    # Three shifted copies of the list stand side by side, so each window is made from one element.
    return f"""
        transform(array({solid}), s -> CASE WHEN size(s) >= {WINDOW} THEN
            transform(filter(arrays_zip(s, slice(s, 2, greatest(size(s) - 1, 0)), slice(s, 3, greatest(size(s) - 2, 0))), x -> x['2'] is not null),
                      x -> struct(xxhash64(x.s.h, x['1'].h, x['2'].h) as window, x.s.at as first, x['2'].at as last))
        WHEN size(s) > 0 THEN
            array(struct(xxhash64('whole', transform(s, x -> x.h)) as window, s[0].at as first, element_at(s, -1).at as last))
        END)[0]"""


def later_occurrences(found: DataFrame) -> DataFrame:
    """Those of the windows (window, doc, hash, first, last) that aren't their first occurrence, nor overlap it in its text.

    Windows are dealt over the tasks by their hash. The few most frequent ones,
    by a sample, would each be too much for one task: they are dealt in parts by
    document, and what comes first in each part is compared once more. Which way a
    window takes changes nothing in the result.
    """
    frequent = (found.select("window").sample(SAMPLED, seed=1).groupBy("window").count().filter(F.col("count") >= PART_ROWS * SAMPLED)
                .orderBy(F.desc("count"), "window").limit(MOST_FREQUENT)
                .select("window", F.ceil(F.col("count") / (PART_ROWS * SAMPLED)).alias("parts")))
    place = F.struct("doc", "hash", "first")

    def later(windows: DataFrame, *by: str) -> DataFrame:
        kept = F.min(place).over(Window.partitionBy(*by))
        own = (F.col("doc") == F.col("kept.doc")) & (F.col("hash") == F.col("kept.hash")) & (F.col("first") < F.col("kept.first") + WINDOW)
        return windows.withColumn("kept", kept).withColumn("later", ~own).drop("kept")

    dealt = found.join(F.broadcast(materialize(frequent, "frequent-windows")), "window", "left").withColumn("part", F.pmod(F.hash("doc"), "parts"))
    parted = materialize(later(dealt, "window", "part").filter("later OR part IS NOT NULL").drop("parts", "part"), "repeated-windows")
    return parted.filter("later").union(later(parted.filter("NOT later"), "window").filter("later")).select("doc", "hash", "first", "last")


def dedupe_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeated passages cut from `text`, and with n_lines and n_removed (long).

    A text of one or two lines is one window, which only a text of the same
    lines repeats. Where a window overlaps its own first occurrence, as in a run
    of equal lines, that first one stays whole. Null texts stay null and empty
    ones empty, with no lines. Keys are whole numbers; a null key comes before
    all others. Rows that repeat a document share its result. Lines are compared
    without the white space around them. Input columns n_lines and n_removed are replaced.
    """
    rows, own = shielded(in_small_batches(docs).drop("n_lines", "n_removed"), ["doc", "hash", "lines", "covered", "n_lines", "n_removed"])
    rows = rows.withColumns({"doc": F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))), "hash": F.hash(text)})
    lines = F.arrow_udf(cut_lines, "array<string>")(F.col(text))
    found = materialize(
        rows.select("doc", "hash", lines.alias("lines")).withColumn("windows", F.expr(windows_of("lines")))
        # Spark would put a filter before a plain explode, and cut every text into lines for that as well.
        .select("doc", "hash", F.explode_outer("windows").alias("w")).filter("w IS NOT NULL").select("doc", "hash", "w.*"), "line-windows")
    covered = materialize(
        later_occurrences(found).groupBy("doc", "hash")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("covered")), "covered-lines")
    # One plan at every size: a list of covered lines grows with the corpus, so it isn't sent to all tasks.
    cut = rows.join(covered.hint("merge"), ["doc", "hash"], "left").withColumn("lines", lines)
    kept = F.expr("transform(array_except(sequence(0, size(lines) - 1), covered), i -> lines[i])")
    cut = cut.withColumns({text: F.when(F.col("covered").isNull(), F.col(text)).otherwise(F.array_join(kept, "")),
                           "n_lines": F.coalesce(F.size("lines"), F.lit(0)).cast("long"),
                           "n_removed": F.coalesce(F.size("covered"), F.lit(0)).cast("long")})
    return cut.select(*own, "n_lines", "n_removed")
