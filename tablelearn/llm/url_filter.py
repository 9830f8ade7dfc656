"""Judge URLs by rules and lists of blocked sites, looked up in a memory-mapped array of digests.

An entry is a host and the beginning of a path, such as `example.org/es/`, and
covers the host's subdomains. The entries' 64-bit digests are sorted and written
with the entries themselves; Spark hands the files to every machine, where all
workers map the same copy into memory. So a list needs disk space there, but no
memory of its own. A batch of URLs is looked up by binary search, and an entry
counts only if its stored string is the one looked for.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import LOWER, UPPER
from tablelearn.sources.workspace import materialize

SEED = 42  # of Spark's xxhash64
ENTRIES_AT_ONCE = 100_000_000  # entries that every machine holds on disk at a time
RESULTS = ("host", "path", "rule", "listed", "verdict")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty where it is null or has no `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def digest_entries(entries: DataFrame) -> DataFrame:
    """(digest, entry, verdict, listed, lengths) out of entries (host, path, verdict, listed), sorted by digest.

    Hosts have rows of their own, with the lengths of their entries' paths, so
    that only these are looked up.
    """
    hosts = entries.groupBy(F.col("host").alias("entry")).agg(F.sort_array(F.collect_set(F.length("path"))).alias("lengths"))
    rows = entries.select(F.concat("host", "path").alias("entry"), "verdict", "listed").unionByName(hosts, allowMissingColumns=True)
    return (rows.groupBy("entry").agg(F.max("verdict").alias("verdict"), F.coalesce(F.max("listed"), F.lit(False)).alias("listed"), F.max("lengths").alias("lengths"))
            .select(F.xxhash64("entry").alias("digest"), "*").orderBy("digest"))


def mapped(path: str) -> pa.Table:
    """A Parquet file's table, mapped into memory from an uncompressed copy beside it."""
    ready = f"{path}.arrow"
    if not os.path.exists(ready):
        table, own = pq.ParquetFile(path).read().combine_chunks(), f"{ready}-{uuid.uuid4().hex}"
        with pa.OSFile(own, "wb") as out, pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table)
        os.replace(own, ready)  # other workers see the whole file or none
    return pa.ipc.open_file(pa.memory_map(ready)).read_all()


class DigestArray:
    """Looks entries up in sorted digests."""

    def __init__(self, files: list[str]):
        self.files = files

    def open(self) -> DigestArray:
        tables = (b for f in self.files for b in mapped(SparkFiles.get(f)).to_batches())
        self.parts = [(b.column("digest").to_numpy(), b) for b in tables if b.num_rows]
        return self

    def find(self, entries: list[str]) -> dict[str, dict]:
        """The rows of those entries that are there."""
        digests = np.array([xxhash.xxh64_intdigest(e.encode("utf-8", "surrogatepass"), SEED) for e in entries], dtype=np.uint64).view(np.int64)
        found = {}
        for known, rows in self.parts:
            at = np.searchsorted(known, digests)
            for i in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == digests).tolist():
                place = int(at[i])
                while place < len(known) and known[place] == digests[i]:
                    if rows.column("entry")[place].as_py() == entries[i]:
                        found[entries[i]] = {c: rows.column(c)[place].as_py() for c in ("verdict", "listed", "lengths")}
                        break
                    place += 1  # another entry with the same digest
        return found


def suffixes(host: str) -> list[str]:
    """A host and the domains it belongs to, the longest first."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def look_up(known: DigestArray, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
    """For each URL the longest rule with its verdict, and the longest listed entry."""
    domains = known.find(list({s for h in set(hosts) for s in suffixes(h)}))
    wanted = [[s + p[:n] for s in suffixes(h) if s in domains for n in domains[s]["lengths"] or () if n <= len(p)] for h, p in zip(hosts, paths, strict=True)]
    found = known.find(list({e for entries in wanted for e in entries}))
    rows = []
    for entries in wanted:
        there = sorted((e for e in entries if e in found), key=len, reverse=True)
        rule = next((e for e in there if found[e]["verdict"]), None)
        rows.append((rule, found[rule]["verdict"] if rule else None, next((e for e in there if found[e]["listed"]), None)))
    return pd.DataFrame(rows, columns=["rule", "verdict", "listed"])


def longer(entry: str, other: str) -> Column:
    """Whether an entry is longer than another one, or as long with a longer host; null is shorter than all."""
    size = lambda e: F.struct(F.coalesce(F.length(e), F.lit(-1)), F.length(F.substring_index(e, "/", 1)))
    return size(entry) > size(other)


def finder(array: DigestArray) -> Callable[..., Column]:
    """`look_up` as a function of columns."""

    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = array.open()
        for hosts, paths in batches:
            yield look_up(known, hosts, paths)

    return F.pandas_udf(find, "rule string, verdict string, listed string")


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url", entries_at_once: int = ENTRIES_AT_ONCE) -> DataFrame:
    """`pages` with host, path, rule, listed (the entries that decide, or null) and verdict (`allow` or `block`).

    rules (host, path, verdict) come first: the longest one that fits decides,
    and of equally long ones that with the longer host. URLs without a rule are
    blocked if an entry of `listed` (host, path) fits, and allowed otherwise. Of
    rules that contradict each other, `block` counts. Null parts of an entry are
    empty, and an empty path fits every URL of its host. Input columns with the
    results' names are replaced.
    """
    part = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    entries = rules.select(part("host"), part("path"), "verdict", F.lit(False).alias("listed")).union(
        listed.select(part("host"), part("path"), F.lit(None).cast("string"), F.lit(True)))
    entries = materialize(entries.withColumn("host", F.translate("host", UPPER, LOWER)), "url-entries")
    blocks = entries.count() // entries_at_once + 1
    host, path = host_and_path(F.col(url))
    out = pages.withColumns({"_host": host, "_path": path, "_rule": F.lit(None).cast("string"), "_verdict": F.lit(None).cast("string"), "_listed": F.lit(None).cast("string")})
    for block in range(blocks):
        digests = materialize(digest_entries(entries.filter(F.pmod(F.xxhash64("host"), F.lit(blocks)) == block)), "url-digests")
        files = digests.inputFiles()
        for f in files:
            pages.sparkSession.sparkContext.addFile(f)
        array = DigestArray([os.path.basename(f) for f in files])
        out = out.withColumn("_found", finder(array)("_host", "_path"))
        better = longer("_found.rule", "_rule")
        out = out.withColumns({
            "_verdict": F.when(better, F.col("_found.verdict")).otherwise(F.col("_verdict")), "_rule": F.when(better, F.col("_found.rule")).otherwise(F.col("_rule")),
            "_listed": F.when(longer("_found.listed", "_listed"), F.col("_found.listed")).otherwise(F.col("_listed"))}).drop("_found")
        if block < blocks - 1:
            out = materialize(out, "judged-urls")  # so that a task maps one block of entries
    verdict = F.coalesce("_verdict", F.when(F.col("_listed").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return out.select(*[F.col(f"`{c}`") for c in pages.columns if c not in RESULTS],
                      F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"), F.col("_listed").alias("listed"), verdict.alias("verdict"))


def hosts_named(pages: DataFrame, words: tuple[str, ...], url: str = "url") -> DataFrame:
    """(host, path): a list of the hosts that have one of the words in their name, as a whole part of it."""
    host, _ = host_and_path(F.col(url))
    return pages.select(host.alias("host")).distinct().filter(F.arrays_overlap(F.split("host", r"[.\-]"), F.array(*map(F.lit, words)))).withColumn("path", F.lit(""))
