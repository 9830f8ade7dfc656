"""Find secrets in texts: known formats, and strings that compression can't explain.

Three formats are matched by pattern: assignments to a sensitive name, access
key ids and long hexadecimal strings. Other strings near a sensitive word are
measured: zstandard, primed with the code around the string and a dictionary of
common identifiers, compresses names and words to little. Other copies of the
string are left out of its surroundings. A string that still
costs about as much as a random one of its length and number of different
characters is new information, as keys and passwords are.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import in_small_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_ASSIGNED = 8
KINDS = ("assign", "access", "hex", "novel")

# Strings worth measuring: long enough for a key, with letters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}+")
TURNS = re.compile(r"(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]")
STRING = re.compile(r"[A-Za-z0-9+/_=-]*+")
SENSITIVE = re.compile(r"auth|bearer|credential|passw|pwd|private|secret|token|signature|api.?key|access.?key", re.I | re.A)
NEAR, AROUND = 60, 2000
LEAST_NOVELTY = 0.9
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
IDENTIFIERS = (
    "abstract access account address application array async auth await boolean buffer bytes cache callback char class client "
    "config connection const context controller count create data database default delete double encode error event exception "
    "export extends factory false field file filter final float format function get global handler hash header host http https id "
    "implements import index init input instance int interface json key length list local log long main manager map message method "
    "model module name new node null number object options output package parameter parse password path port private property "
    "protected provider public query read request response result return schema secret self server service session set size source "
    "static status stream string struct table target test this thread time timestamp token true type undefined update url user util "
    "value var version view void while write www xml yield"
)
# As they stand in names: user_id, and User-Id.
DICTIONARY = (IDENTIFIERS.title().replace(" ", "-") + " " + IDENTIFIERS.replace(" ", "_") + " ").encode()


def added_bytes(string: str, around: str) -> int:
    """Bytes that the string adds when it is compressed after its surroundings."""
    primed = zstandard.ZstdCompressionDict(DICTIONARY + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False).compress
    return len(compress(string.encode())) - len(compress(b""))


@lru_cache(maxsize=20_000)
def random_bytes(length: int, characters: int) -> int:
    """Bytes that a random string of this length over so many characters adds: the least of a few."""
    draw = random.Random(length * 100 + characters)
    return min(added_bytes("".join(draw.choices(draw.sample(CHARACTERS, characters), k=length)), "") for _ in range(6))


def novelty(string: str, around: str) -> float:
    """Bytes that the string adds after its surroundings, as a share of what a random one would add."""
    measured = min(len(string), 4096)  # from there on, the cost grows with the length
    return added_bytes(string, around) / (random_bytes(measured, len({*string})) * len(string) / measured)


def drawn(string: str) -> bool:
    """Whether a string looks drawn rather than written: it has digits, or its letters change case or lack vowels as no words do.

    A short word that is new to its surroundings takes as many bytes as a random string of letters.
    """
    if any(c.isdigit() for c in string):
        return True
    letters = [c for c in string if c.isalpha()]
    if not string.islower() and not string.isupper():
        return len(TURNS.findall(string)) > 0.35 * len(letters)
    return sum(c in "aeiouAEIOU" for c in letters) < 0.28 * len(letters)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then kind; positions in code points, end exclusive."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # Spans by start, with the furthest end so far, tell whether a string overlaps any of them.
    base = sorted((start, end) for _, start, end in found)
    starts, ends = [start for start, _ in base], [*accumulate((end for _, end in base), max)]
    at = 0
    for word in SENSITIVE.finditer(text):
        # Each sensitive word opens a stretch of text that ends with whole strings; stretches that overlap are searched once.
        first = max(at, word.start() - NEAR)
        while first > at and text[first - 1] in CHARACTERS:
            first -= 1
        at = STRING.match(text, max(first, word.end() + NEAR)).end()
        for m in CANDIDATE.finditer(text, first, at):
            start, end = m.span()
            before = bisect_left(starts, end)
            if (before and ends[before - 1] > start) or not drawn(m[0]):
                continue
            # Other copies of the string don't explain it.
            around = f"{text[max(0, start - AROUND):start]} {text[end:end + AROUND]}".replace(m[0], " ")
            if novelty(m[0], around) >= LEAST_NOVELTY:
                found.append(("novel", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_assign, n_access, n_hex, n_novel (long), base_sha256 and spans (string).

    spans joins all secrets as kind:start:end; base_sha256 is the digest of
    those found by pattern. Null texts are scanned as empty ones. Input columns
    of these names are replaced.
    """
    results = {**{f"n_{k}": "long" for k in KINDS}, "base_sha256": "string", "spans": "string"}
    docs = in_small_batches(docs).drop(*results)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(t) for t in batch[text]]
            for k in KINDS:
                batch[f"n_{k}"] = [sum(s[0] == k for s in spans) for spans in found]
            batch["base_sha256"] = [hashlib.sha256(joined([s for s in spans if s[0] != "novel"]).encode()).hexdigest() for spans in found]
            batch["spans"] = [joined(spans) for spans in found]
            yield batch

    return docs.mapInPandas(scan, docs.withColumns({k: F.lit(None).cast(t) for k, t in results.items()}).schema)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in the text replaced."""

    def cut(t: str | None) -> str | None:
        out, at = [], 0
        for _, start, end in find_secrets(t):
            if start >= at:
                out += [t[at:start], mask]
            at = max(at, end)
        return "".join([*out, t[at:]]) if out else t

    def masked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[text] = [cut(t) for t in batch[text]]
            yield batch

    return docs.mapInPandas(masked, docs.schema)
