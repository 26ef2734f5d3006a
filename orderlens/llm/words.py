"""Vectorised splitting of text columns into words inside Arrow batches.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D.
Words of a whole batch are split at once and dictionary-encoded, so costly
work (hashing, tokenising) happens once per distinct word of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Words:
    """Words of several texts: text i owns codes[splits[i]:splits[i + 1]]."""

    codes: np.ndarray
    distinct: pa.Array
    splits: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, computed once per distinct word."""
        table = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))
        return table[self.codes]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets where each begins; null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def encode_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary codes and distinct values of the pieces that offsets cut."""
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                   [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    encoded = pieces.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text, with A-Z lower-cased on request."""
    data, offsets = raw_bytes(texts)
    if lower:
        data = LOWER[data]
    kept = ~BLANK[data]
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = kept[edges]
    starts = np.flatnonzero(begins)
    places = np.append((np.cumsum(kept) - kept)[starts], kept.sum())
    codes, distinct = encode_pieces(data[kept], places)
    return Words(codes, distinct, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive hashes."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9) ^ (out >> np.uint64(32))


def small_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 4 MB of text, one row at least."""
    for batch in batches:
        _, offsets = raw_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES)))
            yield batch.slice(start, end - start)
            start = end
