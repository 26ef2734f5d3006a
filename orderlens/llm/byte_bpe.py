"""Byte-level BPE encoding and decoding with a shuffle of distinct words.

Texts are cut into pieces at white space, where the tokenizer's split pattern
always cuts too.  Documents are read in blocks of a few megabytes.  Each block
sends its distinct pieces out by hash, so that every distinct piece of the corpus
is encoded once, in one task.  The ids return to the block, which puts
them together by position.

A block is known by a hash of its rows.  Should a repeated read cut the blocks
otherwise, the pieces of the new block are encoded on the spot.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.blocks import blocks, pack, packed_blocks, unpack
from orderlens.llm.words import BLANK, encode_pieces, raw_bytes

#: How the rank files' tokenizer splits texts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REQUEST_SCHEMA = "part int, block string, pieces binary"
REPLY_SCHEMA = "part int, block string, lengths binary, ids binary"
ENCODED_SCHEMA = "doc_id long, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def cut_pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(codes, distinct pieces, splits by text): each white space run that follows ASCII
    or a two-byte letter begins a piece.

    Longer characters may be white space themselves, so none is cut after them.
    """
    data, offsets = raw_bytes(texts)
    blank = BLANK[data]
    cut = blank.copy()
    before = data[:-1]
    solid = (before < 0x80) & (before > 0x20)
    solid[1:] |= (before[1:] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    cut[1:] &= solid
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    places = np.append(np.flatnonzero(cut), len(data))
    codes, distinct = encode_pieces(data, places)
    return codes, distinct, np.searchsorted(places, offsets)


def piece_parts(distinct: pa.Array, parts: int) -> np.ndarray:
    """The task that encodes each distinct piece."""
    return np.fromiter((xxhash.xxh3_64_intdigest(piece) % parts for piece in distinct.to_pylist()), np.int32, len(distinct))


def encode(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids) for every row of (doc_id, text); ids are little-endian unsigned 32-bit integers.

    The result is what the tokenizer gives for each whole text without special tokens.
    Null and empty texts have no ids.  ``path`` names a rank file that every task can read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in blocks(batches):
            distinct = cut_pieces(rows.column("text"))[1]
            part = piece_parts(distinct, parts)
            for p in np.unique(part):
                pieces = pack(pa.record_batch({"piece": distinct.take(pa.array(np.flatnonzero(part == p)))}))
                yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), "block": [name], "pieces": [pieces]})

    def answer(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        encode_piece = encoder(path).encode_ordinary
        for batch in requests:
            for part, block, request in zip(*(column.to_pylist() for column in batch.columns)):
                pieces = unpack(request)["piece"].to_pylist()
                for piece in pieces:
                    if piece not in known:
                        known[piece] = encode_piece(piece.decode())
                lengths = np.array([len(known[p]) for p in pieces], np.uint32)
                ids = np.array([i for p in pieces for i in known[p]], np.uint32)
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "block": [block],
                                                  "lengths": [zstandard.compress(lengths.tobytes())], "ids": [zstandard.compress(ids.tobytes())]})

    def assemble(held: pa.Table, replies: pa.Table) -> pa.Table:
        answers = {part: (np.frombuffer(zstandard.decompress(lengths), np.uint32), np.frombuffer(zstandard.decompress(ids), np.uint32))
                   for part, lengths, ids in zip(*(replies[c].to_pylist() for c in ("part", "lengths", "ids")))}
        return pa.concat_tables([put_together(unpack(rows.as_py()).combine_chunks().to_batches()[0], answers, parts, path)
                                 for rows in held["rows"]] or [pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})])

    # Each part has a task of its own, which reads its requests one after the other.
    replies = source.mapInArrow(ask, REQUEST_SCHEMA).repartitionById(parts, F.col("part")).mapInArrow(answer, REPLY_SCHEMA)
    return (packed_blocks(source).groupBy("block")
            .cogroup(replies.groupBy("block")).applyInArrow(assemble, ENCODED_SCHEMA))


def put_together(rows: pa.RecordBatch, answers: dict[int, tuple[np.ndarray, np.ndarray]], parts: int, path: str) -> pa.Table:
    """(doc_id, ids) of one block from the ids of its distinct pieces."""
    codes, distinct, splits = cut_pieces(rows.column("text"))
    if not len(codes):
        return pa.table({"doc_id": rows.column("doc_id"), "ids": pa.array([b""] * len(rows), pa.binary())})
    if answers:
        order = np.argsort(piece_parts(distinct, parts), kind="stable")
        lengths = np.concatenate([answers[p][0] for p in sorted(answers)])
        ids = np.concatenate([answers[p][1] for p in sorted(answers)])
    else:
        encoded = list(map(encoder(path).encode_ordinary, map(bytes.decode, distinct.to_pylist())))
        order = np.arange(len(distinct))
        lengths = np.fromiter(map(len, encoded), np.uint32)
        ids = np.fromiter((i for piece in encoded for i in piece), np.uint32)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)).take(pa.array(place[codes]))
    offsets = np.append(0, np.cumsum(lengths[place[codes]], dtype=np.int64))[splits] * 4
    column = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), listed.flatten().buffers()[1]])
    return pa.table({"doc_id": rows.column("doc_id"), "ids": column.cast(pa.binary())})


def decode(ids: Column, path: str) -> Column:
    """The bytes of each document's ids, by a join with the token-byte table.

    Null stays null.  An id outside the vocabulary fails the task.
    """

    @F.arrow_udf("binary")
    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(path)
        for batch in batches:
            yield pa.array([spelled(tokens, ids.as_py()) if ids.is_valid else None for ids in batch], pa.binary())

    return spell(ids)


def spelled(tokens: pa.Array, ids: bytes) -> bytes:
    """The bytes of the tokens in a row, which Arrow lays out without gaps."""
    taken = tokens.take(pa.array(np.frombuffer(ids, np.uint32)))
    if taken.null_count:
        raise ValueError("an id has no token")
    return raw_bytes(taken)[0].tobytes()


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    """The bytes of every id, in order of the ids."""
    ranks = read_ranks(path)
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())
