"""Removal of passages that earlier documents hold too, by level-wise doubling.

A passage is a window of consecutive words, and it repeats if a document with a
smaller doc_id holds the same words in a row.  Windows of about half the length
are looked up first, by short hashes.  Only where two of them repeat, so that
together they span twice the length, is the longer window looked up.  The last
level, with full 64-bit hashes and document ids, sees only the survivors.

Documents travel in compressed blocks.  A block sends the hashes of its windows out
by value and gets those back that occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.blocks import packed_blocks, unpack
from orderlens.llm.words import split_words, windows
from orderlens.session import fresh_run_folder

WINDOW_WORDS = 13
SHORTEST = 5
VALUE_SCHEMA = "part int, block string, found binary"
CLAIM_SCHEMA = "part int, block string, starts binary, hashes binary, owners binary"
CUT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def levels(length: int) -> list[int]:
    """Window lengths up to the wanted one, each at most twice the one before."""
    out = [length]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def squeeze(ascending: np.ndarray) -> bytes:
    """Compress ascending unsigned 32-bit integers by their differences."""
    steps = np.diff(ascending.astype(np.uint32), prepend=np.uint32(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.cumsum(planes.T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


class Block:
    """Words of one block and the windows over them."""

    def __init__(self, packed: bytes, parts: int):
        rows = unpack(packed).combine_chunks()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.words = split_words(rows["text"].combine_chunks())
        self.parts = parts
        self.doc = np.repeat(np.arange(len(rows)), np.diff(self.words.splits))
        self.room = self.words.splits[1:][self.doc] - np.arange(len(self.doc))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.words.hashes()

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window that starts at each word, and the part that looks it up."""
        keys = windows(self.hashes, length)
        return keys, keys % np.uint64(self.parts)

    def values(self, length: int) -> np.ndarray:
        """The part and half of the hash of each window, as one number."""
        keys, part = self.keys(length)
        return part << HALF | keys >> HALF

    def starts(self, length: int, before: int | None, replies: pa.Table | None) -> np.ndarray:
        """Where a window may repeat: the two shorter ones that span it do; anywhere on the first level."""
        fits = self.room >= length
        if before is None:
            return np.flatnonzero(fits)
        known = [np.uint64(part) << HALF | expand(found) for part, found in zip(replies["part"].to_pylist(), replies["found"].to_pylist())]
        repeats = np.zeros(len(self.hashes), bool)
        if known:
            values = self.values(before)
            repeats[:len(values)] = among(values, np.sort(np.concatenate(known)))
        starts = np.flatnonzero(repeats & fits)
        return starts[repeats[starts + length - before]]

    def ask(self, name: str, length: int, starts: np.ndarray) -> Iterator[dict]:
        """Short hashes of the windows by part; one that the block holds more than once goes twice."""
        values, counts = np.unique(self.values(length)[starts], return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        edges = np.searchsorted(values, np.arange(self.parts + 1, dtype=np.uint64) << HALF)
        for p in np.flatnonzero(np.diff(edges)).tolist():
            yield {"part": p, "block": name, "found": squeeze(values[edges[p]:edges[p + 1]] & LOW)}

    def claim(self, name: str, length: int, starts: np.ndarray) -> Iterator[dict]:
        """Full hashes of the surviving windows with their documents, by part.

        Rows without a doc_id come after all others.
        """
        keys, part = self.keys(length)
        owners = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[self.doc[starts]]
        order = np.argsort(part[starts], kind="stable")
        edges = np.searchsorted(part[starts][order], np.arange(self.parts + 1, dtype=np.uint64))
        for p in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[p]:edges[p + 1]]
            yield {"part": p, "block": name, "starts": squeeze(starts[own]), "hashes": keys[starts[own]].tobytes(),
                   "owners": zstandard.compress(owners[own].tobytes(), 1)}

    def cut(self, length: int, starts: np.ndarray) -> pa.Table:
        """The rows of the block without the words of the windows at ``starts``."""
        covered = np.zeros(len(self.doc) + 1, np.int64)
        covered[starts] += 1
        covered[starts + length] -= 1
        kept = np.cumsum(covered[:-1]) == 0
        before = np.append(0, np.cumsum(kept))[self.words.splits]
        words = self.words.distinct.cast(pa.binary()).take(pa.array(self.words.codes[kept]))
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), words), b" ")
        n_words = np.diff(self.words.splits)
        return pa.table({"doc_id": self.doc_ids, "n_words": pa.array(n_words), "n_removed": pa.array(n_words - np.diff(before)),
                         "text": texts.cast(pa.string())})


VALUES = pa.schema([("part", pa.int32()), ("block", pa.string()), ("found", pa.binary())])
CLAIMS = pa.schema([("part", pa.int32()), ("block", pa.string()), ("starts", pa.binary()), ("hashes", pa.binary()), ("owners", pa.binary())])


def repeated_values(asked: pa.Table) -> pa.Table:
    """To each block, its hashes that occur more than once in all blocks."""
    found = [expand(values) for values in asked["found"].to_pylist()]
    values = np.sort(np.concatenate(found))
    repeated = values[:-1][values[1:] == values[:-1]]
    # Each block looks its own hashes up, so that the work does not grow with blocks times repeats.
    replies = [squeeze(np.unique(own[among(own, repeated)])) for own in found]
    return pa.table([asked["part"], asked["block"], pa.array(replies, pa.binary())], schema=VALUES)


def later_windows(claims: pa.Table) -> pa.Table:
    """To each block, the starts of its windows that a document with a smaller doc_id holds."""
    hashes = [np.frombuffer(x, np.uint64) for x in claims["hashes"].to_pylist()]
    owners = np.concatenate([np.frombuffer(zstandard.decompress(x), np.int64) for x in claims["owners"].to_pylist()])
    _, group = np.unique(np.concatenate(hashes), return_inverse=True)
    first = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, owners)
    later = np.split(owners > first[group], np.cumsum([len(x) for x in hashes])[:-1])
    replies = [squeeze(expand(starts)[flags]) for starts, flags in zip(claims["starts"].to_pylist(), later)]
    return pa.table([claims["part"], claims["block"], pa.array(replies, pa.binary())], schema=VALUES)


def look_up(length: int, before: int | None, last: bool, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What a block asks on one level, given the replies of the level before."""

    def ask(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        rows = []
        for name, packed in zip(blocks["block"].to_pylist(), blocks["rows"].to_pylist()):
            block = Block(packed, parts)
            rows += (block.claim if last else block.ask)(name, length, block.starts(length, before, replies))
        return pa.Table.from_pylist(rows, CLAIMS if last else VALUES)

    return ask


def remove_repeats(spark: SparkSession, docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per row of (doc_id, text).

    ``text`` holds the kept words, joined by single spaces.  Repeats inside one document
    stay, as do rows that share a doc_id.  Null texts count as empty ones.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_run_folder(spark, "passages")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    packed_blocks(source).write.parquet(f"{folder}/blocks")
    held = spark.read.parquet(f"{folder}/blocks")
    lengths = levels(window_words)
    replies = held.select(F.lit(0).alias("part"), "block", F.lit(b"").alias("found")).limit(0)

    for before, length in zip([None, *lengths], lengths):
        last = length == window_words
        asked = held.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
            look_up(length, before, last, parts), CLAIM_SCHEMA if last else VALUE_SCHEMA)
        answered = asked.groupBy("part").applyInArrow(later_windows if last else repeated_values, VALUE_SCHEMA)
        answered.write.parquet(f"{folder}/{length}")
        replies = spark.read.parquet(f"{folder}/{length}")

    def cut(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        # Blocks with the same rows share a name, so a start may come back more than once.
        starts = np.unique(np.concatenate([np.zeros(0, np.uint32), *map(expand, replies["found"].to_pylist())])).astype(np.int64)
        return pa.concat_tables([Block(packed, parts).cut(window_words, starts) for packed in blocks["rows"].to_pylist()])

    return held.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(cut, CUT_SCHEMA)
