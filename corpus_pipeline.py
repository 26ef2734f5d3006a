"""Corpus preparation: from raw documents to token ids, in five written stages.

Every stage reads what the one before it kept.  ``run`` writes each result as
Parquet into a fresh shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, decontaminate, language_id, secret_scan, simhash
from orderlens.llm.queries import RANK_FILE, tokenizer_file
from orderlens.session import fresh_run_folder
from orderlens.sources.tables import read_table


#: Texts are long, so the batches that Spark hands to Python are bounded by their bytes.
BATCH_BYTES = 4 << 20


def bounded_batches(stage):
    """A stage whose Python workers get at most BATCH_BYTES at once, one row at least."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return bounded


@bounded_batches
def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents with text in any language: those that hold a letter."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = model.predict(F.col("text"))
    return docs.select(F.struct("*").alias("row"), found.alias("found")).where(F.col("found.lang") != language_id.UNKNOWN).select("row.*")


@bounded_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest doc_id."""
    return simhash.one_of_each(spark, docs)


@bounded_batches
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


@bounded_batches
def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets inside texts; every document stays."""
    text = secret_scan.mask_secrets(F.col("text"), secret_scan.fit(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))


@bounded_batches
def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (unsigned 32-bit, little-endian) per document, with the digest of the decoded text.

    The ids are written before they are decoded, so that no core runs two Python workers at once.
    """
    path, ids = tokenizer_file(RANK_FILE), fresh_run_folder(spark, "token_ids")
    byte_bpe.encode(docs, path).select("doc_id", "ids").write.parquet(ids)
    return spark.read.parquet(ids).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2(byte_bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_credentials),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    folder = fresh_run_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
