"""Cases that corpus operators have to get right at any size. All texts, names, numbers and keys are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from tablelearn.llm import benchmark_overlap, line_windows, recurrent_lm, secret_scan, surrogates, toxicity, vector_neighbors

KEY, LETTERS = "Zk8vQ2mXw9LpR4tYb7Nc", "qXzVwMkPlTrBnCjHgFdS"


@pytest.mark.parametrize("copies", [1, 2, 20])
@pytest.mark.parametrize("key", [KEY, LETTERS])
def test_every_copy_of_a_key_is_found(copies, key):
    text = " ".join(f"the secret is {key} today" for _ in range(copies))
    assert [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "novel"] == [key] * copies


def test_long_words_near_sensitive_ones_are_no_secrets():
    for word in ("internationalization", "getUserAccountInformation", "Geschwindigkeitsbegrenzung"):
        assert secret_scan.find_secrets(f"the secret {word} is") == []


def test_base_secrets_equal_a_plain_search():
    plain = {"assign": r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    rng = random.Random(1)
    pieces = ["token=", "Secret: '", "api_key", "password", " ", "\n", "é", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef", "x", "=", "abc12345", "-", '"']
    for _ in range(400):
        text = "".join(rng.choice(pieces) for _ in range(12))
        want = sorted((m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, text) if least[k](m))
        assert sorted((a, k, b) for k, a, b in secret_scan.find_secrets(text) if k != "novel") == want


def restorer():
    return toxicity.Restorer(np.log(np.full((28, 28, 28), 1 / 28)))


@pytest.mark.parametrize("written", ["i d i o t", "i d ! o t", "i  d  i  o  t", "i\nd\ni\no\nt", "i d i o t."])
def test_spelled_out_words_are_restored(written):
    assert restorer().spelled_out(f"you {written} there") == ["idiot"]


def test_distorted_words_equal_a_plain_pattern():
    plain = re.compile(r"[^\W\d_].*[0-9@$!|+(€£.\-_*~].*[^\W\d_]|[0-9@$!|+(].*[^\W\d_].*[0-9@$!|+(]", re.S)
    rng = random.Random(2)
    for _ in range(20_000):
        word = "".join(rng.choice("aé1$.-_#漢€") for _ in range(rng.randrange(8)))
        assert toxicity.distorted(word) == bool(plain.search(word))


def test_a_very_long_word_takes_seconds():
    start = time.monotonic()
    for word in ("漢字" * 500_000 + "1漢", "." * 1_000_000 + "a"):
        restorer().word(word)
    assert time.monotonic() - start < 60


def test_ordinary_words_and_numbers_stay(spark):
    stay = ["at 1700000000000 or 1700000000000000", "section 1.2.3.4 and version 10.0.0.1", "999.1.1.1"]
    texts = ["Mr Smith The court ruled. The end.", "Frau Dr. Anna Lopez came. Lopez left, Anna too.", "host 10.0.0.1", *stay]
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key")
    got = [r["text"] for r in found.orderBy("doc_id").collect()]
    assert got[3:] == stay and got[0].endswith(" The court ruled. The end.") and "Smith" not in got[0]
    assert got[1].startswith("Frau Dr. ") and not re.search("Anna|Lopez", got[1]) and "10.0.0.1" not in got[2]


def test_nouns_after_a_name_stay_and_full_names_are_known_everywhere(spark):
    texts = ["Gestern hat Herr Schmidt Angst bekommen. Angst ist menschlich, sagt Schmidt.", "Viele haben Angst davor.", "Ohne Angst lebt es sich besser.",
             "Mrs Anna Lopez came.", "Later Anna Lopez left, and Lopez slept.", "Lopez and Anna", "Herr Jan Meyer-Voss Angst", "Mit Jan Meyer-Voss reden.", None, "",
             "Er hat keine Angst.", "Aus lauter Angst blieb sie."]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    got = {r["doc_id"]: r["text"] for r in found}
    noun = re.fullmatch(r"Gestern hat Herr (\w+ik) Angst bekommen\. Angst ist menschlich, sagt (\w+)\.", got[0])
    assert noun and noun[1] == noun[2] and len(found) == 13
    assert all(got[i] == texts[i] for i in (1, 2, 5, 8, 9, 10, 11))
    first = re.fullmatch(r"Mrs (\w+na) (\w+ik) came\.", got[3])
    assert first and got[4] == f"Later {first[1]} {first[2]} left, and {first[2]} slept."
    double = re.fullmatch(r"Herr (\w+n) (\w+ik-\w+ik) Angst", got[6])
    assert double and got[7] == f"Mit {double[1]} {double[2]} reden."


def test_a_benchmark_in_blocks_gives_the_same_result(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    items = [(i, words(rng.choice([3, 12, 40]))) for i in range(30)] + [(30, None), (31, "")]
    docs = [(i, " ".join([words(30), rng.choice(items[:30])[1], words(30)])) for i in range(60)] + [(60, None)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (sorted(map(tuple, benchmark_overlap.find_overlap(docs, items, block_chars=n).collect()), key=str) for n in (10**9, 1500))
    assert whole == parts and sum(r[5] > 0 for r in whole) >= 60


def test_most_frequent_words_follow_a_cut_off(spark):
    counts = spark.createDataFrame([(str(i).encode(), 1 + 10_000 // (i + 1)) for i in range(3000)], "word binary, n long")
    for most in (1, 50, 700, 5000):
        kept = sorted((r["n"] for r in recurrent_lm.frequent_words(counts, most).collect()), reverse=True)
        assert len(kept) <= most and len(kept) >= min(most, 3000) * 0.3 - 1
        assert kept == sorted((1 + 10_000 // (i + 1) for i in range(len(kept))), reverse=True)


def test_gradients_of_the_recurrent_network(monkeypatch):
    for name in ("LANES", "WINDOW"):
        monkeypatch.setattr(recurrent_lm, name, 4)
    rng = np.random.default_rng(4)
    vocabulary = recurrent_lm.Vocabulary([(str(i).encode(), 900 - i) for i in range(600)], np.full((2, recurrent_lm.TAIL_CLASSES), 60_000.0), 10**6, 10**4)
    network = recurrent_lm.Network(vocabulary)
    network.w = {k: (v + rng.normal(0, 0.1, v.shape)).astype(np.float64) for k, v in network.w.items()}
    symbols = rng.integers(0, recurrent_lm.HEAD + recurrent_lm.TAIL_CLASSES, (4, 4))
    first, real, state = rng.random((4, 4)) < 0.3, rng.random((4, 4)) < 0.9, rng.normal(0, 0.5, (4, recurrent_lm.STATE))

    def loss():
        states = network.read(symbols, first, state)[0].astype(np.float64).reshape(-1, recurrent_lm.STATE)
        at = np.flatnonzero(real.ravel())
        return -network.predict(states[at], symbols.ravel()[at])[0].sum() / 16

    g, _ = network.gradients(symbols, first, real, state)
    for name, w in network.w.items():
        for at in (np.unravel_index(i, w.shape) for i in np.argsort(-abs(g[name]).ravel())[:4]):
            kept, step = w[at], 1e-2
            w[at] = kept + step
            up = loss()
            w[at] = kept - step
            down = loss()
            w[at] = kept
            assert g[name][at] == pytest.approx((up - down) / (2 * step), rel=0.03, abs=2e-4), name


def test_a_group_of_near_vectors_larger_than_a_block(spark):
    rng = np.random.default_rng(5)
    centre, n = rng.normal(size=24), vector_neighbors.BLOCK + 300
    rows = [(i, (centre + rng.normal(0, 0.03, 24)).tolist(), "a") for i in range(n)] + [(n + i, rng.normal(size=24).tolist(), "a") for i in range(50)]
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(1) - 1
    found = {r["vec_id"]: r for r in vector_neighbors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    assert all(found[i]["n_links"] == links[i] for i in found) and sum(r["component_id"] == 0 for r in found.values()) == n


def test_frequent_windows_are_removed_like_others(spark, monkeypatch):
    monkeypatch.setattr(line_windows, "SAMPLED", 0.5)
    monkeypatch.setattr(line_windows, "PART_ROWS", 20)
    passage = "first line\nsecond line\nthird line\n"
    rows = [(i, f"own {i}\n{passage}end {i}") for i in range(300)] + [(1000, "same\n" * 8)]
    found = {r["doc_id"]: r for r in line_windows.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert found[0]["text"] == rows[0][1] and found[1000]["n_removed"] == 5
    assert all(found[i]["text"] == f"own {i}\nend {i}" for i in range(1, 300))


def test_every_stage_takes_odd_and_empty_documents(spark, sf0001):
    schema = "doc_id long, text string, lang string, source string, n_chars long, hash int, score string, items int"
    odd = [(1, None, None, None, None, 1, "x", 1), (2, "", "en", "a", 0, 1, "x", 1), (3, "one two", "en", "a", 7, 1, "x", 1), (3, "one two", "en", "a", 7, 1, "x", 1),
           (None, "no key here", "en", "b", 11, 1, None, None), (4, "long " * 30_000, "en", "b", 150_000, 1, "x", 1), (5, "one two", "en", None, 7, 1, "x", 1)]
    for rows in (odd, []):
        docs = spark.createDataFrame(rows, schema)
        for name, stage in corpus_pipeline.STAGES:
            left = stage(spark, docs, sf0001)
            assert left.columns[:8] == docs.columns, name
            assert {r["doc_id"] for r in left.collect()} <= {r[0] for r in rows}, name
