"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts up to three bytes long, held as counts of
four-byte sequences.  ASCII letters count without case and all other ASCII as a space; bytes
beyond ASCII stay as they are, so accented letters and other scripts keep their detail.
The probability of a byte comes from the longest context that has seen it.  Each shorter
context is reached through an escape, whose probability is the share of distinct bytes in
the context's counts.  The statistics are frozen after fitting, so the code length of every
known sequence is a table entry.  The language that codes a text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
UNKNOWN = "und"
CHUNK = 1 << 18
COUNTED_TOGETHER = 1 << 22
COUNT_SCHEMA = "lang string, gram long, n long"

# Sequences rarer than this share of a language's text are coded by shorter contexts, so a
# language has at most a million of them, however large the corpus.
RAREST = 1e-6

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def grams(text: bytes) -> Iterator[np.ndarray]:
    """The four-byte sequence that ends at each byte, as a number, in bounded chunks."""
    for start in range(0, len(text), CHUNK):
        before = text[max(0, start - ORDER):start].rjust(ORDER)
        symbols = np.frombuffer((before + text[start:start + CHUNK]).translate(LETTERS), np.uint8).astype(np.uint32)
        yield symbols[:-3] << 24 | symbols[1:-2] << 16 | symbols[2:-1] << 8 | symbols[3:]


def count_contexts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each sequence occurs in the texts of each language."""

    def counted(lang: str, held: list[np.ndarray]) -> pa.RecordBatch:
        seen, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int64)),
                                           pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for gram in grams(text.as_py()):
                    held.setdefault(lang, []).append(gram)
                    size += len(gram)
                    if size >= COUNTED_TOGETHER:
                        yield from (counted(*item) for item in held.items())
                        held, size = {}, 0
        yield from (counted(*item) for item in held.items())

    known = docs.where("text is not null and lang is not null")
    counts = (known.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, COUNT_SCHEMA)
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("total"))
    return counts.join(totals, "lang").where(F.col("n") >= F.col("total") * RAREST).select("lang", "gram", "n")


class Level(NamedTuple):
    """Contexts of one length; arrays of two dimensions have a column per language."""

    grams: np.ndarray  # known sequences of context and next byte, sorted
    bits: np.ndarray  # code length of the next byte
    contexts: np.ndarray  # known contexts, sorted
    escapes: np.ndarray  # code length of an escape to the shorter context


def _per_group(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sums of the rows of each group."""
    return np.stack([np.bincount(group, column) for column in values.T], axis=1)


def context_levels(seen: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The tables of each context length, shortest first, from sorted sequences and their counts per language."""
    stages = [(seen, counts, None)]
    for length in range(ORDER, 0, -1):
        shorter, place = np.unique(stages[-1][0] & ((1 << 8 * length) - 1), return_inverse=True)
        stages.append((shorter, _per_group(stages[-1][1], place), place))
    levels: list[Level] = []
    for i in range(ORDER, -1, -1):
        seen, counts, _ = stages[i]
        contexts, context = np.unique(seen >> 8, return_inverse=True)
        distinct = _per_group(counts > 0, context)
        whole = np.maximum(_per_group(counts, context) + distinct, 1)
        escapes = -np.log2(np.where(distinct > 0, distinct / whole, 1))
        shorter = levels[-1].bits[stages[i + 1][2]] if levels else 8
        bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / whole[context]), escapes[context] + shorter)
        levels.append(Level(seen.astype(np.uint32), bits.astype(np.float32), contexts.astype(np.uint32), escapes.astype(np.float32)))
    return levels


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would stand, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def code_lengths(levels: list[Level], gram: np.ndarray) -> np.ndarray:
    """Bits of the last byte of each sequence, per language."""
    level, shorter = levels[-1], levels[:-1]
    at, known = _find(level.grams, gram)
    bits = np.take(level.bits, at, axis=0)
    if not known.all():
        new = gram[~known]
        context, met = _find(level.contexts, new >> 8)
        rest = code_lengths(shorter, new & np.uint32((1 << 8 * len(shorter)) - 1)) if shorter else 8
        bits[~known] = np.where(met[:, None], level.escapes[context], 0) + rest
    return bits


class LanguageModel:
    """Frozen code lengths of all languages, shipped to the tasks once."""

    def __init__(self, counts: DataFrame):
        """Gather the context counts; a language has at most 1 / ``RAREST`` of them."""
        rows = counts.toArrow()
        names = rows["lang"].combine_chunks().dictionary_encode()
        langs = names.dictionary.to_pylist()
        self.languages = sorted(langs)
        levels = []
        if langs:
            column = np.array([self.languages.index(lang) for lang in langs])[names.indices.to_numpy()]
            seen, place = np.unique(rows["gram"].to_numpy(), return_inverse=True)
            table = np.zeros((len(seen), len(langs)))
            table[place, column] = rows["n"].to_numpy()
            levels = context_levels(seen, table)
        self.levels = counts.sparkSession.sparkContext.broadcast(levels)

    def predict(self, text: Column) -> Column:
        """struct(lang, score) per text.

        ``und`` with score 0 stands for a null text, one without letters, or a model
        without languages.  Ties go to the first language by name.  The score is the
        posterior of the language under equal priors.
        """
        languages, shared = self.languages, self.levels

        @F.arrow_udf("struct<lang string, score double>")
        def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            levels = shared.value
            for batch in texts:
                names, scores = [], []
                for text in batch:
                    text = text.as_py()
                    if not languages or not text or not has_letter(text):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    # Summing rows of one language each is several times faster than summing short columns.
                    bits = sum(code_lengths(levels, gram).T.copy().sum(axis=1, dtype=np.float64) for gram in grams(text))
                    best = int(bits.argmin())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
                yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return judge(text.cast("binary"))


def has_letter(text: bytes) -> bool:
    """Whether the text holds a letter of any script."""
    return any(97 <= c <= 122 for c in text[:64].lower()) or any(map(str.isalpha, text.decode()))


def fit(docs: DataFrame) -> LanguageModel:
    """Learn every language named in (text, lang); rows without either are passed over."""
    return LanguageModel(count_contexts(docs))
