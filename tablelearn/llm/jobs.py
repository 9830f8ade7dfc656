"""The corpus jobs over a folder of tables: each applies one operator to a whole table and returns a row per document."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import (
    benchmark_overlap,
    lexical_search,
    line_windows,
    mixing,
    passage_quality,
    recurrent_lm,
    secret_scan,
    shingle_join,
    surrogates,
    toxicity,
    url_filter,
    vector_neighbors,
)
from tablelearn.llm.texts import read_texts, remainder
from tablelearn.sources import files

# The key of the surrogates. A deployment passes its own to `surrogates.replace_personal_data`.
SECRET = "change-me"

# Rules on whole domains and their sections, and words that names of unwanted sites hold.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
UNWANTED_SITES = ("ads", "adult", "bets", "casino", "pills", "spam")


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced (doc_id, text, n_replaced)."""
    return surrogates.replace_personal_data(read_texts(spark, folder, "documents").select("doc_id", "text"), SECRET)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label at a cosine of 0.98 or more (vec_id, n_links, component_id, kept)."""
    return vector_neighbors.link_vectors(files.read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels (doc_id, held_out, score, predicted)."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, files.read_table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_novel)."""
    return secret_scan.scan_secrets(read_texts(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them.

    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    """
    held_out = remainder("doc_id", 7) == 2
    scored = recurrent_lm.score_texts(read_texts(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What of every document the benchmark covers (doc_id, n_words, n_hit, n_items, items_sha256, contaminated)."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlap(docs, files.read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr(benchmark_overlap.CONTAMINATED).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels (doc_id, held_out, score, predicted)."""
    docs = read_texts(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    model = passage_quality.fit_quality(docs, files.read_table(spark, folder, "labels"), ~held_out)
    return passage_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles (doc_id, n_shingles, component_id)."""
    return shingle_join.link_documents(read_texts(spark, folder, "documents"), shingle_words=3, similarity=Fraction(9, 10))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that an earlier document holds (doc_id, text, n_lines, n_removed)."""
    return line_windows.dedupe_lines(read_texts(spark, folder, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the sources takes of every document (doc_id, size, source_size, target, taken, source, copies)."""
    return mixing.mix_sources(read_texts(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item (item_id, rank, doc_id, score)."""
    return lexical_search.rank_documents(read_texts(spark, folder, "documents"), files.read_table(spark, folder, "benchmark"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled (page_id, host, path, rule, verdict, listed).

    Rules decide first, then a list of the sites with unwanted words in their names.
    """
    pages = files.read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, url_filter.hosts_named(pages, UNWANTED_SITES)).select(
        "page_id", "host", "path", "rule", "verdict", "listed")
