"""Find passages of a benchmark inside documents.

A document's windows of as many words as a benchmark item are fingerprinted with
SimHash over their five-word shingles.  A multi-index over blocks of the item
fingerprints finds every item within ``RADIUS`` bits, because two fingerprints
that close agree in one of ``RADIUS + 1`` blocks.  The exact weighted similarity
of the shingles (each weighs its number of occurrences) then decides.

A window can reach the similarity s only if a share 2s / (1 + s) of its
shingles occurs in some item of its length, so other windows are not fingerprinted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import small_batches, split_words, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of texts at this similarity differ in about 10 of 64 bits, with a standard deviation of 3.
RADIUS = 19
ITEMS_AT_ONCE = 20_000
LEAKS = "array<struct<item_id long, start_word int, n_words int, similarity double>>"
#: The first bit of each of the RADIUS + 1 blocks, and the widest block.
BLOCK_EDGES = np.arange(RADIUS + 2) * 64 // (RADIUS + 1)
BLOCK_BITS = int(np.diff(BLOCK_EDGES).max())
WINDOWS_AT_ONCE = 128


def simhash(shingles: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingle hashes: every bit that over half of them set."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int64) > shingles.shape[1], axis=1).view(">u8").ravel().astype(np.uint64)


def block_keys(prints: np.ndarray) -> np.ndarray:
    """The number and value of every block of each fingerprint, as one small integer."""
    masks = (1 << np.diff(BLOCK_EDGES)) - 1
    values = prints[:, None] >> BLOCK_EDGES[:-1].astype(np.uint64) & masks.astype(np.uint64)
    return values.astype(np.int64) + (np.arange(RADIUS + 1) << BLOCK_BITS)


def occur(shingles: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which shingles are among the known ones, a sorted array that isn't empty."""
    return known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles


class BlockIndex:
    """Fingerprints by the value of each block."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        keys = block_keys(prints).ravel()
        self.members = np.argsort(keys, kind="stable") // (RADIUS + 1)
        self.edges = np.searchsorted(np.sort(keys), np.arange((RADIUS + 1 << BLOCK_BITS) + 1))

    def close(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, member) for every pair within RADIUS bits."""
        keys = block_keys(prints).ravel()
        counts = self.edges[keys + 1] - self.edges[keys]
        skipped = self.edges[keys] - np.cumsum(counts) + counts
        member = self.members[np.repeat(skipped, counts) + np.arange(counts.sum())]
        row = np.repeat(np.arange(len(keys)) // (RADIUS + 1), counts)
        near = np.bitwise_count(self.prints[member] ^ prints[row]) <= RADIUS
        return np.divmod(np.unique(row[near] * len(self.prints) + member[near]), len(self.prints))


class ItemIndex:
    """Shingles and fingerprints of a bounded number of benchmark items, by length."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
        prints: dict[int, list[np.ndarray]] = defaultdict(list)
        seen: dict[int, set[int]] = defaultdict(set)
        for item_id, text in items:
            hashes = split_words(pa.array([text]), lower=True).hashes()
            if not len(hashes):
                continue
            size = min(SHINGLE_WORDS, len(hashes))
            shingles = windows(hashes, size)
            seen[len(hashes)].update(shingles.tolist())
            prints[len(hashes)].append(simhash(shingles[None]))
            self.items[len(hashes)].append((item_id, Counter(shingles.tolist())))
        self.near = {length: BlockIndex(np.concatenate(own)) for length, own in prints.items()}
        self.own = {length: np.array(sorted(found), np.uint64) for length, found in seen.items()}
        sizes = {min(SHINGLE_WORDS, length) for length in seen}
        self.shingles = {size: np.unique(np.concatenate([own for length, own in self.own.items() if min(SHINGLE_WORDS, length) == size]))
                         for size in sizes}

    def leaks(self, hashes: np.ndarray) -> list[dict]:
        """The best window of each item that the document holds."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        shingles, hits = {}, {}
        for length, index in self.near.items():
            size = min(SHINGLE_WORDS, length)
            width = length - size + 1
            if len(hashes) < length:
                continue
            if size not in hits:
                shingles[size] = windows(hashes, size)
                hits[size] = np.flatnonzero(occur(shingles[size], self.shingles[size]))
            least = width * 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9
            places = hits[size][occur(shingles[size][hits[size]], self.own[length])]
            if len(places) < least:
                continue
            before = np.searchsorted(places, np.arange(len(shingles[size]) + 1))
            starts = np.flatnonzero(before[width:] - before[:-width] >= least)
            for chunk in np.split(starts, range(WINDOWS_AT_ONCE, len(starts), WINDOWS_AT_ONCE)):
                own = shingles[size][chunk[:, None] + np.arange(width)]
                rows, members = index.close(simhash(own))
                counts = {row: Counter(own[row].tolist()) for row in np.unique(rows).tolist()}
                for row, member in zip(rows.tolist(), members.tolist()):
                    common = (counts[row] & self.items[length][member][1]).total()
                    similarity = common / (2 * width - common)
                    if similarity >= SIMILARITY and similarity > best.get((length, member), (0.0, 0))[0]:
                        best[length, member] = (similarity, int(chunk[row]))
        found = [{"item_id": self.items[length][member][0], "start_word": start, "n_words": length, "similarity": similarity}
                 for (length, member), (similarity, start) in best.items()]
        return sorted(found, key=lambda leak: (leak["item_id"], leak["start_word"]))


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most about ITEMS_AT_ONCE items each, which together hold every item."""
    usable = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    parts = -(-usable.count() // ITEMS_AT_ONCE)
    for part in range(parts):
        chosen = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield ItemIndex(sorted(map(tuple, chosen.collect())))


def leaks_in(text: Column, index: ItemIndex) -> Column:
    """The items of the index found in each text (``LEAKS``), A-Z and a-z being alike."""

    @F.arrow_udf(LEAKS)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = None
        for batch in texts:
            found: list[list[dict]] = []
            for part in small_batches(iter([pa.RecordBatch.from_arrays([batch], ["text"])]), "text"):
                words = split_words(part.column("text"), lower=True)
                hashes = words.hashes()
                hit = np.zeros(len(hashes) + 1, bool)
                for size in index.shingles:
                    member = occur(windows(hashes, size), index.shingles[size])
                    hit[:len(member)] |= member
                counts = np.concatenate([[0], np.cumsum(hit)])[words.splits]
                for start, end, any_hit in zip(words.splits[:-1], words.splits[1:], np.diff(counts)):
                    found.append(index.leaks(hashes[start:end]) if any_hit else [])
            kind = kind or pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int32()), ("n_words", pa.int32()),
                                               ("similarity", pa.float64())]))
            yield pa.array(found, kind)

    return search(text.cast("binary"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity) per document and item found in it.

    Null or empty texts hold nothing and items without words are never found.
    Repeated documents and items each give their own row.
    """
    found = None
    for index in item_indexes(items):
        rows = (docs.select("doc_id", F.explode(leaks_in(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*"))
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return docs.select("doc_id", F.explode(F.lit(None).cast(LEAKS)).alias("leak")).select("doc_id", "leak.*")
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in item_indexes(items):
        docs = (docs.select(F.struct("*").alias("row"), leaks_in(F.col("text"), index).alias("leaks"))
                .where(F.size("leaks") == 0).select("row.*"))
    return docs
