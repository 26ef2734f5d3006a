"""Document reports against plain Python versions that look at one text at a time."""

import base64
import hashlib
import os
import re
from collections import Counter

import tiktoken
import xxhash

from orderlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def rows_by_id(frame):
    rows = [r.asDict() for r in frame.collect()]
    found = {r.pop("doc_id"): r for r in rows}
    assert len(found) == len(rows)
    return found


def picked(found, *columns):
    return {i: tuple(r[c] for c in columns) for i, r in found.items()}


def test_quality_verdicts_follow_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    judged = queries.quality_rules(spark, folder).where("not base_failed").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.1 * counts[0, False]


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
