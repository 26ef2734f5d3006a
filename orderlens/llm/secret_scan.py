"""Secrets in texts: fixed patterns plus formats learned from labelled credentials.

Three patterns find assignments to secret-looking names, access keys and long
hexadecimal strings.  Their matches are the labelled credentials; all other tokens
that are as long as a labelled value can be are candidates.  One automaton is inferred
from the credentials and one from ordinary candidates.  A candidate anywhere in the
corpus that the credential automaton codes in clearly fewer bits is a secret of kind
``format``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import nsmallest

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.automata import Automaton
from orderlens.llm.words import small_batches
from orderlens.session import fresh_run_folder

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: The alphabet and least length of an assigned value.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
#: Words of one case and plain numbers are ordinary, even if some credential looks like them.
PLAIN = re.compile(r"([A-Z]?[a-z]+|[A-Z]+)[.=-]*|[0-9.-]+")
DIGIT = re.compile(r"[0-9]")
KINDS = ("assign", "access", "hex", "format")
SPANS = "array<struct<kind string, start int, end int, value_start int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]))

SAMPLE_DOCUMENTS = 20_000
EXAMPLES = 3_000
EXAMPLE_CHARS = 128
EXAMPLE_SCHEMA = "label string, place long, token string"
MARGIN_BITS = 16.0
#: What a credential may cost more as one of several labelled formats than as a frequent bare one.
SHARE_BITS = 4.0
REMEMBERED = 400_000
MASK = "[secret]"


def base_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, start of the value) of every fixed pattern."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]


def outside(found: list[re.Match], spans: list[tuple[int, int, int, int]]) -> list[re.Match]:
    """The matches, given in order, that touch no span."""
    if not found or not spans:
        return found
    covered = sorted(spans)
    out, i, reach = [], 0, 0
    for m in found:
        while i < len(covered) and covered[i][0] < m.end():
            reach = max(reach, covered[i][2])
            i += 1
        if reach <= m.start():
            out.append(m)
    return out


class FormatModel:
    """Automata of credentials and of ordinary tokens."""

    def __init__(self, credentials: list[str], candidates: list[str]):
        """Candidates that look like the credentials are bare ones and don't count as ordinary."""
        self.credentials = Automaton(credentials) if credentials else None
        self.ordinary = Automaton(candidates)
        if credentials:
            self.ordinary = Automaton([t for t in candidates if PLAIN.fullmatch(t) or self.saved_bits(t) < -SHARE_BITS])
        self.known: dict[str, bool] = {}

    def saved_bits(self, token: str) -> float:
        """How many bits fewer the credential automaton needs."""
        return self.ordinary.bits(token) - self.credentials.bits(token)

    def is_secret(self, token: str) -> bool:
        if self.credentials is None:
            return False
        verdict = self.known.get(token)
        if verdict is None:
            verdict = self.saved_bits(token) >= MARGIN_BITS
            if len(token) <= EXAMPLE_CHARS:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[token] = verdict
        return verdict


def place(token: str) -> int:
    """Where a token stands in the order that samples are drawn by."""
    return xxhash.xxh64_intdigest(token) >> 1


def first_examples(tokens: Iterable[str]) -> set[str]:
    return set(nsmallest(EXAMPLES, (t for t in tokens if len(t) <= EXAMPLE_CHARS), key=place))


def fit(docs: DataFrame) -> FormatModel:
    """Infer both automata.

    Credentials are sought in all documents, ordinary tokens in about SAMPLE_DOCUMENTS of
    them, chosen by a hash of doc_id.  At most EXAMPLES distinct tokens of each label, of
    EXAMPLE_CHARS at most, are used.  Ordinary tokens with digits and those in capitals
    have labels of their own, as other words would leave few of them in a sample.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[str]] = {"secret": set(), "number": set(), "capitals": set(), "word": set()}
        for batch in small_batches(batches, "text"):
            for text, sampled in zip(batch.column("text"), batch.column("sampled").to_pylist()):
                text = text.as_py() or ""
                spans = base_spans(text)
                kept["secret"].update(text[value:end] for _, _, end, value in spans)
                if sampled:
                    for m in outside([*TOKEN.finditer(text)], spans):
                        kept["number" if DIGIT.search(m[0]) else "capitals" if m[0].isupper() else "word"].add(m[0])
            kept = {label: first_examples(tokens) for label, tokens in kept.items()}
        rows = [(label, place(token), token) for label, tokens in kept.items() for token in tokens]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.string())], ["label", "place", "token"])

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    sampled = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << 30)) < int(share * (1 << 30))
    folder = fresh_run_folder(docs.sparkSession, "secret_examples")
    docs.select("text", sampled.alias("sampled")).mapInArrow(examples, EXAMPLE_SCHEMA).write.parquet(folder)
    found = docs.sparkSession.read.schema(EXAMPLE_SCHEMA).parquet(folder).distinct()
    secret, *ordinary = ([r.token for r in found.where(F.col("label") == label).orderBy("place", "token").limit(EXAMPLES).collect()]
                         for label in ("secret", "number", "capitals", "word"))
    return FormatModel(secret, sum(ordinary, []))


def all_spans(text: str, model: FormatModel) -> list[tuple[int, int, int, int]]:
    """Spans of the fixed patterns and of learned formats, by start, then kind."""
    spans = base_spans(text)
    learned = outside([m for m in TOKEN.finditer(text) if model.is_secret(m[0])], spans)
    return sorted(spans + [(m.start(), 3, m.end(), m.start()) for m in learned])


def find_secrets(text: Column, model: FormatModel) -> Column:
    """Every secret of each text (``SPANS``), by start, then kind; offsets count code points.

    Null and empty texts hold none.  Spans of different kinds may overlap.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([[{"kind": KINDS[kind], "start": start, "end": end, "value_start": value}
                             for start, kind, end, value in all_spans(text.as_py() or "", model)] for text in batch], SPAN_TYPE)

    return scan(text)


def masked(text: str, model: FormatModel) -> str:
    """The text with the value of every secret replaced by a mask."""
    kept, reach = [], 0
    for start, end in sorted((value, end) for _, _, end, value in all_spans(text, model)):
        if start >= reach:
            kept += [text[reach:start], MASK]
        reach = max(reach, end)
    return "".join([*kept, text[reach:]])


def mask_secrets(text: Column, model: FormatModel) -> Column:
    """Each text with its secrets masked; the rest stays as it is, null included."""

    @F.arrow_udf("string")
    def mask(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([masked(text.as_py(), model) if text.is_valid else None for text in batch], pa.string())

    return mask(text)
