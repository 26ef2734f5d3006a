"""Reports over a folder of text tables, one function per report.

Each takes the session and the folder, applies one operator with its production
settings to the whole table, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    byte_bpe,
    chat_format,
    decontaminate,
    exact_search,
    language_id,
    quality,
    repeated_passages,
    secret_scan,
    simhash,
    source_divergence,
    token_counts,
    url_filter,
)
from orderlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUERY_STEP = 20
NEIGHBOURS = 20
URL_RULES = (
    url_filter.Rule("com/", block=False),
    url_filter.Rule("example.com/en/", block=True),
    url_filter.Rule("www.example.com/en/", block=False),
    url_filter.Rule("net/es/", block=True),
    url_filter.Rule("net/fr/", block=True),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text per document."""
    path = tokenizer_file(RANK_FILE)
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), path)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component per document."""
    found = simhash.near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the place and similarity of the best window."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in each document."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), secret_scan.fit(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s.kind != "format")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules per document, with the verdict."""
    judged = quality.judge(read_table(spark, folder, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
                         (~base_failed & (F.size("failed") == 0)).alias("kept"), "failed")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, and how much of it fits into the context length."""
    counted = token_counts.count_prefixes(read_table(spark, folder, "documents"), tokenizer_file(WORD_FILE))
    tokens = token_counts.total_tokens(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > CONTEXT_TOKENS).alias("over_limit"))


def formatted_chats(table: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, both read back from the formatted chats."""
    written = chat_format.format_chats(table)
    read = written.select("conv_id", chat_format.read_turns(F.col("text")).alias("turns"),
                          chat_format.learned_text(F.col("segments")).alias("learned"), F.char_length("text").cast("long").alias("formatted_chars"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed per document because an earlier document holds their passage."""
    cut = repeated_passages.remove_repeats(spark, read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be crawled, by rule or by the look of its URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the highest inner product for every twentieth vector."""
    return exact_search.best_matches(read_table(spark, folder, "embeddings"), QUERY_STEP, NEIGHBOURS)


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and the terms that each one favours."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"))
