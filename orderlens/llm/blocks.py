"""Documents in blocks of a few megabytes, for work that exchanges parts of texts.

A block asks other tasks about its distinct words or windows in bulk, and the
replies come back to the block instead of to every single word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame

from orderlens.llm.words import raw_bytes

BLOCK_BYTES = 8 << 20
BLOCK_SCHEMA = "block string, rows binary"


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write(table)
    return zstandard.compress(sink.getvalue(), 1)


def unpack(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(zstandard.ZstdDecompressor().decompressobj().decompress(payload)).read_all()


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """(name, rows) of about BLOCK_BYTES of text, one document at least."""
    for batch in batches:
        _, offsets = raw_bytes(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES)))
            rows = batch.slice(start, end - start)
            name = xxhash.xxh3_128(str(rows.column("doc_id").to_pylist()))
            name.update(raw_bytes(rows.column("text"))[0])
            yield name.hexdigest(), rows
            start = end


def packed_blocks(docs: DataFrame) -> DataFrame:
    """(block, rows) with the compressed rows of each block of (doc_id, text as binary)."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in blocks(batches):
            yield pa.RecordBatch.from_pydict({"block": [name], "rows": [pack(rows)]})

    return docs.mapInArrow(hold, BLOCK_SCHEMA)
