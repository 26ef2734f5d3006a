"""Near-duplicate documents by SimHash fingerprints and a covering code.

A document's 64-bit fingerprint takes the majority of each bit over the XXH64
hashes of its word shingles.  Two fingerprints link when they differ in at most
``max_bits`` bits, and linked documents form components.

Pairs within that distance are found through anchors.  The fingerprint is cut
into two halves; one of them differs in at most half of ``max_bits``.  The
anchors of a half are the codewords of the Hamming code of length 31, which
lie within one bit of every value.  Each fingerprint goes to every anchor within
the covering radius plus the half's share of the distance, so both members of a
pair meet at one anchor at least, and only members of one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import link_components, union_labels
from orderlens.session import fresh_run_folder

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CHUNK = 1 << 16
HALF_BITS = 31
HALF_SHIFTS = (0, 32)
ANCHOR_SCHEMA = "anchor long, fingerprint long"
LINK_SCHEMA = "a long, b long"


def fingerprint_bytes(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one whole text, A-Z lower-cased; zero without words.

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        count = min(CHUNK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for _, s in zip(range(count), shingles)), ">u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed long; null counts as an empty text."""

    @F.arrow_udf("long")
    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.fromiter((fingerprint_bytes(x.as_py() or b"", shingle_words) for x in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return of_texts(text.cast("binary"))


def nearest_codeword(values: np.ndarray) -> np.ndarray:
    """The codeword of the Hamming code of length 31 within one bit of each value."""
    syndrome = np.zeros(len(values), np.uint64)
    for k in range(5):
        mask = np.uint64(sum(1 << i for i in range(HALF_BITS) if (i + 1) >> k & 1))
        syndrome |= (np.bitwise_count(values & mask) & 1).astype(np.uint64) << np.uint64(k)
    flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1)), np.uint64(0))
    return values ^ flip


def anchors_of(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor that a fingerprint must be sent to."""
    rows, anchors = [], []
    share = max_bits // len(HALF_SHIFTS)
    flips = [sum(1 << i for i in chosen) for n in range(share + 1) for chosen in combinations(range(HALF_BITS), n)]
    for half, shift in enumerate(HALF_SHIFTS):
        values = (fingerprints >> np.uint64(shift)) & np.uint64((1 << HALF_BITS) - 1)
        reached = np.sort(np.stack([nearest_codeword(values ^ np.uint64(x)) for x in flips]), axis=0)
        first = np.ones(reached.shape, bool)
        first[1:] = reached[1:] != reached[:-1]
        _, row = np.nonzero(first)
        rows.append(row)
        anchors.append(reached[first] | np.uint64(half << 32))
    return np.concatenate(rows), np.concatenate(anchors)


def close_pairs(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """A label per row of anchor-sorted rows; rows of one anchor that a chain of links joins share it."""
    labels = np.arange(len(anchor))
    left = np.flatnonzero(anchor[1:] == anchor[:-1])
    step = 1
    while len(left):
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        near = near[labels[near] != labels[near + step]]
        labels = union_labels(labels, near, near + step)
        step += 1
        left = left[left + step < len(anchor)]
        left = left[anchor[left] == anchor[left + step]]
    return labels


def fingerprint_components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of (doc_id, fingerprint).

    The component id is the smallest doc_id reachable over links; it is null if no row of
    the component has one.  Links are sought between distinct fingerprints, so a large
    group of copies costs as much as one document.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            row, anchor = anchors_of(values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(values[row].view(np.int64))],
                                             ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield joined(rows[:, :whole])
            held = rows[:, whole:]
        yield joined(held)

    def joined(rows: np.ndarray) -> pa.RecordBatch:
        labels = close_pairs(rows[0], rows[1].view(np.uint64), max_bits)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(rows[1][moved]), pa.array(rows[1][labels[moved]])], ["a", "b"])

    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    links = (groups.select("fingerprint").mapInArrow(send, ANCHOR_SCHEMA)
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, LINK_SCHEMA).distinct())
    roots = link_components(links).withColumnRenamed("node", "fingerprint")
    rooted = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    heads = rooted.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return prints.join(heads, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document.

    Texts without words have fingerprint zero and link like any other.  So do rows
    without a doc_id, which never name a component.
    """
    folder = fresh_run_folder(spark, "fingerprints")
    (docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
     .write.parquet(folder))
    return fingerprint_components(spark.read.parquet(folder), max_bits)


def one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of every near-duplicate component, with the columns of ``docs``.

    The row with the smallest doc_id stays; one without a doc_id only if the whole component has none.
    Rows are told apart by a number of their own, so doc_id may repeat or be null.  The numbered
    rows are written once, because numbers given anew could differ.
    """
    folder = fresh_run_folder(spark, "numbered")
    (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    rank = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    firsts = rows.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    # Copies share a fingerprint, so one row stands for all of them while components are sought.
    components = fingerprint_components(firsts.select(F.col("first.row").alias("doc_id"), "fingerprint"), max_bits)
    kept = (components.select("fingerprint", "component_id").join(firsts, "fingerprint")
            .groupBy("component_id").agg(F.min("first").alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
