"""Exact token counts of every prefix of a text, for a BPE tokenizer with word ends.

In BPE, a text's last token depends only on the text before it: exactly one token
that ends there may follow the last token of what precedes it.  One pass over a
word therefore gives its token count at every prefix, each from a shorter prefix.
The short words of a batch take this pass together, and equal prefixes take it once.
A prefix ends its last word, so the last token is looked up in its word-end form.

Counts are stored per character.  White space has no tokens, so a prefix is named by
its number of other characters in the normalised text.  Truncation to a budget
and the cost of any cut are then array look-ups, without encoding again.

The tokenizer's added tokens, such as an end-of-text mark, are found in the text as it
was written.  Each is one token and ends the word before it.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import cached_property, lru_cache
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.words import small_batches, split_words

WORD_END = "</w>"
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
#: How the tokenizer cuts words; only spaces stand between them.
PIECE = regex.compile("|".join(CONTRACTIONS) + r"|\p{L}+|\p{N}|[^ \p{L}\p{N}]+")
OTHER_BLANK = regex.compile(r"[\x85\xa0  -     　]")
#: Stands on both sides of an added token; normalised text never holds it.
BORDER = "\x85"
COUNT_SCHEMA = "doc_id long, n_bytes long, prefix_tokens array<int>"
#: Prefixes and token pairs kept per task process, and the longest prefix worth keeping.
REMEMBERED = 400_000
SHARED_CHARS = 12
#: Pieces up to this many bytes are counted together, so many at once.
SHORT_BYTES = 48
SHORT_PIECES = 100_000
#: Slots for the latest answers on token pairs, as a power of two.
PAIR_BITS = 20
NEVER = float("inf")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in printable else next(rest)) for b in range(256)}


BYTE_CHARACTER = byte_characters()
BYTE_CODE = np.array([ord(BYTE_CHARACTER[b]) for b in range(256)])
CODE_BITS = 21
COUNTS = pa.large_list(pa.int32())


def normalised(text: str) -> str:
    """NFC, lower case by character, and plain spaces."""
    if text.isascii():
        return text.lower()
    text = OTHER_BLANK.sub(" ", normalize("NFC", text))
    return "".join(map(str.lower, text)) if "Σ" in text or "İ" in text else text.lower()


def newer_capitals() -> regex.Pattern:
    """Capitals that Python's own tables lack, so that ``str.lower`` leaves them as they are."""
    capitals = regex.findall(r"\p{Lu}", "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])))
    return regex.compile("|".join(c for c in capitals if category(c) == "Cn") or "(?!)")


class PrefixCounter:
    """Token counts of word prefixes, from the merges of a tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        self.newer_capitals = newer_capitals()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        added = settings.get("added_tokens") or []
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in added):
            raise ValueError(f"{path}: added tokens must be plain strings without white space")
        longest_first = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if added else None
        self.pairs = [tuple(pair) for pair in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.made = {a + b: rank for rank, (a, b) in reversed(list(enumerate(self.pairs)))}
        # By text: the token inside a word and the one that ends a word, if BPE can make them.
        self.forms: dict[str, tuple[str | None, str | None]] = {}
        for token in model["vocab"]:
            text = token.removesuffix(WORD_END)
            if token in self.made or len(text) == 1:
                inside, final = self.forms.get(text, (None, None))
                self.forms[text] = (inside, token) if text != token else (token, final)
        self.edges: tuple[dict, dict] = ({}, {})
        self.longest = max(map(len, self.forms))
        self.may_follow = lru_cache(maxsize=REMEMBERED)(self.stay_apart)
        self.prefixes: dict[str, tuple[str | None, int, int]] = {}
        self.index_tokens()

    def index_tokens(self) -> None:
        """Number the tokens and put them into a tree by their characters, the last one first."""
        self.names: list[str | None] = [None, ""]
        branches: dict[int, int] = {}
        ends = []
        for text, forms in self.forms.items():
            branch = 0
            for character in reversed(text):
                branch = branches.setdefault(branch << CODE_BITS | ord(character), len(branches) + 1)
            numbers = [0, 0]
            for i, token in enumerate(forms):
                if token:
                    numbers[i] = len(self.names)
                    self.names.append(token)
            ends.append((branch, *numbers))
        keys = np.fromiter(branches, np.int64, len(branches))
        order = np.argsort(keys)
        self.branch_keys, self.branches = keys[order], order + 1
        #: Per branch, the token inside a word and the one that ends a word; 0 is none.
        self.branch_tokens = np.zeros((2, len(branches) + 1), np.int64)
        places, *tokens = np.array(ends).T
        self.branch_tokens[:, places] = tokens
        self.answers = np.full(1 << PAIR_BITS, -1)

    def prepared(self, text: str) -> str:
        """The normalised text, with borders around its added tokens."""
        if not text.isascii():
            text = self.newer_capitals.sub(lambda found: self.library.normalizer.normalize_str(found[0]), text)
        if self.added is None or not self.added.search(text):
            return normalised(text)
        return BORDER.join(part if i % 2 else normalised(part) for i, part in enumerate(self.added.split(text)))

    def stages(self, token: str, side: int) -> list[tuple[str, float]]:
        """Tokens at the left (0) or right (1) edge of a token while it is built, each with
        the rank of the merge that ends it; the smallest first."""
        known = self.edges[side].get(token)
        if known is None:
            known, ends, node = [], NEVER, token
            while node in self.made:
                known.append((node, ends))
                ends = self.made[node]
                node = self.pairs[ends][side]
            known = self.edges[side][token] = [*reversed([*known, (node, ends)])]
        return known

    def stay_apart(self, before: str | None, token: str) -> bool:
        """Whether BPE leaves the two tokens apart; the empty one is the start of a word.

        They are joined if, at some stage, the pair across their border comes before
        the merges that either side still needs.  Of equal merges the leftmost is first.
        """
        if not before:
            return before is not None
        left, right = self.stages(before, 1), self.stages(token, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.ranks.get((a, b), NEVER)
            if rank < a_ends and rank <= b_ends and rank < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def state(self, text: str, states: list[tuple[str | None, int, int]]) -> tuple[str | None, int, int]:
        """(last token, tokens, tokens if the word ends here) of a text, from the states of its prefixes."""
        forms, may_follow = self.forms, self.may_follow
        last, count, closed = None, 0, 0
        for start in range(max(0, len(text) - self.longest), len(text)):
            found = forms.get(text[start:])
            if found is None:
                continue
            inside, final = found
            before, done, _ = states[start]
            if inside and last is None and may_follow(before, inside):
                last, count = inside, done + 1
            if final and not closed and may_follow(before, final):
                closed = done + 1
            if closed and last is not None:
                break
        return last, count, closed

    def piece_counts(self, piece: str) -> list[int]:
        """Token count of each prefix of one piece, by character."""
        data = piece.encode()
        text = data.decode("latin-1").translate(BYTE_CHARACTER)
        states: list[tuple[str | None, int, int]] = [("", 0, 0)]
        for end in range(1, len(text) + 1):
            prefix = text[:end]
            state = self.prefixes.get(prefix)
            if state is None:
                state = self.state(prefix, states)
                if end <= SHARED_CHARS:
                    if len(self.prefixes) >= REMEMBERED:
                        self.prefixes.clear()
                    self.prefixes[prefix] = state
            states.append(state)
        return [state[2] for state, after in zip(states[1:], [*data[1:], 0]) if after & 0xC0 != 0x80]

    def follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """``may_follow`` for arrays of token numbers."""
        pairs = before * len(self.names) + tokens
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        answers = self.answers[slots]
        new = np.flatnonzero(answers >> 1 != pairs)
        if len(new):
            asked, first, places = np.unique(pairs[new], return_index=True, return_inverse=True)
            names = self.names
            found = [pair << 1 | self.may_follow(names[pair // len(names)], names[pair % len(names)]) for pair in asked.tolist()]
            self.answers[slots[new[first]]] = found
            answers[new] = np.array(found)[places]
        return answers & 1 == 1

    def short_counts(self, pieces: pa.Array) -> pa.LargeListArray:
        """``piece_counts`` of many short pieces at once, from the shortest prefixes to the longest.

        The pieces are in order, so that those with an equal prefix are neighbours.  Each distinct prefix
        has a number and is looked at once; 0 is the empty one.
        """
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        width = int(lengths.max(initial=1))
        data = np.array(pieces.cast(pa.large_binary()).to_pylist(), f"S{width}").view(np.uint8).reshape(-1, width).T.copy()
        numbers = np.zeros((width + 1, len(pieces)), np.int32)
        last, count, closed = np.zeros((3, int(lengths.sum()) + 1), np.int32)
        last[0] = 1
        used, rows = 1, np.arange(len(pieces))
        for end in range(1, width + 1):
            rows = rows[lengths[rows] >= end]
            prefixes = numbers[end - 1][rows].astype(np.int64) << 8 | data[end - 1][rows]
            begins = np.diff(prefixes, prepend=-1) != 0
            numbers[end][rows] = used - 1 + np.cumsum(begins)
            live = rows[begins]
            own, branch = np.arange(used, used + len(live)), np.zeros(len(live), np.int64)
            used += len(live)
            # Tokens that end here, from the shortest to the longest.
            for start in range(end - 1, -1, -1):
                keys = branch << CODE_BITS | BYTE_CODE[data[start][live]]
                places = np.minimum(np.searchsorted(self.branch_keys, keys), len(self.branch_keys) - 1)
                known = np.flatnonzero(self.branch_keys[places] == keys)
                if not len(known):
                    break
                live, own, branch = live[known], own[known], self.branches[places[known]]
                before = numbers[start][live]
                for tokens, counts in zip(self.branch_tokens[:, branch], (count, closed)):
                    some = np.flatnonzero(tokens)
                    some = some[self.follow(last[before[some]].astype(np.int64), tokens[some])]
                    counts[own[some]] = count[before[some]] + 1
                    if counts is count:
                        last[own[some]] = tokens[some]
        # A character ends before the next one's first byte.
        following = np.append(data[1:], np.zeros((1, len(pieces)), np.uint8), axis=0)
        ends = ((following & 0xC0 != 0x80) & (np.arange(width)[:, None] < lengths)).T
        return pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(ends.sum(axis=1)))), pa.array(closed[numbers[1:].T[ends]]))

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def takes_as_symbol(self, character: str) -> bool:
        """Whether the tokenizer cuts a character off both letters and digits, but not off symbols."""
        cut = self.library.pre_tokenizer.pre_tokenize_str
        return len(cut("a" + character)) == 2 and len(cut("!" + character)) == 1

    def pieces(self, text: str) -> list[str]:
        """Words with spaces between them, as the tokenizer cuts them.

        The regex module may know letters and digits of a newer Unicode version, which are
        symbols to the tokenizer.
        """
        newer = [] if text.isascii() else [c for c in set(text) if category(c) == "Cn" and self.takes_as_symbol(c)]
        if not newer:
            return PIECE.findall(text)
        seen = text.translate(dict.fromkeys(map(ord, newer), "!"))
        return [text[slice(*match.span())] for match in PIECE.finditer(seen)]

    def plain_counts(self, pieces: list[str]) -> list[int]:
        """Token count of each prefix of a word without added tokens, by character."""
        counts, done = [], 0
        for piece in pieces:
            # The start of a contraction is an apostrophe and a letter, a token each.
            own = [*range(1, len(piece)), 1] if piece in CONTRACTIONS else self.piece_counts(piece)
            counts += [done + n for n in own]
            done = counts[-1]
        return counts

    def counts_around_added(self, word: str) -> list[int]:
        """Token count of each prefix of a word with added tokens, by character; borders don't count."""
        *closed, rest = word.split(BORDER)
        counts, done = [], 0
        for before, added in zip(closed[::2], closed[1::2]):
            # Up to its last character, an added token is text like any other.
            own = self.plain_counts(self.pieces(before + normalised(added[:-1])))
            counts += [done + n for n in own]
            done += 1 + (own[len(before) - 1] if before else 0)
            counts.append(done)
        return counts + [done + n for n in self.plain_counts(self.pieces(rest))]

    def word_counts(self, words: pa.Array) -> pa.LargeListArray:
        """Token count of each prefix of each word, by character; words have no white space."""
        marked = pc.match_substring(words, BORDER.encode()).to_numpy(zero_copy_only=False)
        plain = words.filter(pa.array(~marked))
        pieces = pa.array(self.pieces(b" ".join(plain.to_pylist()).decode()), pa.large_string()).dictionary_encode()
        codes, distinct = pieces.indices.to_numpy(), pieces.dictionary
        order = pc.array_sort_indices(distinct).to_numpy()
        short = pc.less_equal(pc.binary_length(distinct), SHORT_BYTES).to_numpy(zero_copy_only=False)
        short &= ~pc.is_in(distinct, pa.array(CONTRACTIONS, pa.large_string())).to_numpy(zero_copy_only=False)
        order, others = order[short[order]], np.flatnonzero(~short)
        together = [self.short_counts(distinct.take(pa.array(order[i:i + SHORT_PIECES]))) for i in range(0, len(order), SHORT_PIECES)]
        one_by_one = [self.plain_counts([piece]) for piece in distinct.take(pa.array(others)).to_pylist()]
        counts = in_order([*together, pa.array(one_by_one, COUNTS)], np.append(order, others))
        ends = np.cumsum(pc.utf8_length(distinct).to_numpy()[codes])
        word_ends = np.cumsum(pc.utf8_length(plain.cast(pa.large_string())).to_numpy())
        offsets, values = put_together(counts, codes, np.append(0, np.searchsorted(ends, word_ends) + 1))
        around_added = [self.counts_around_added(word.decode()) for word in words.filter(pa.array(marked)).to_pylist()]
        return in_order([pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(around_added, COUNTS)],
                        np.append(np.flatnonzero(~marked), np.flatnonzero(marked)))


def in_order(groups: list[pa.LargeListArray], places: np.ndarray) -> pa.LargeListArray:
    """Groups of counts as one array, each count list at its place."""
    return pa.concat_arrays(groups).take(pa.array(np.argsort(places)))


def put_together(parts: pa.LargeListArray, codes: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and counts of texts that consist of parts: text i of codes[splits[i]:splits[i + 1]]."""
    borders = parts.offsets.to_numpy()
    totals = parts.values.to_numpy()[borders[1:] - 1][codes]
    lengths = np.diff(borders)[codes]
    before = np.append(0, np.cumsum(totals))
    base = before[:-1] - np.repeat(before[splits[:-1]], np.diff(splits))
    values = parts.take(pa.array(codes)).flatten().to_numpy() + np.repeat(base, lengths)
    return np.append(0, np.cumsum(lengths))[splits], values.astype(np.int32)


@lru_cache(maxsize=1)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_prefixes(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, prefix_tokens) for every row of (doc_id, text).

    ``prefix_tokens[i]`` is the number of tokens up to and including the (i + 1)th character
    that isn't white space; no start or end token is put around the text.  Null and empty texts give an
    empty array.  ``path`` names a tokenizer file that every task can read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(path)
        for batch in batches:
            for rows in small_batches(iter([batch]), "text"):
                texts = rows.column("text")
                words = split_words(pa.array([tokens.prepared(t.as_py() or "") for t in texts], pa.string()))
                offsets, counts = put_together(tokens.word_counts(words.distinct), words.codes, words.splits)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len((t.as_py() or "").encode()) for t in texts], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(counts))],
                    ["doc_id", "n_bytes", "prefix_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNT_SCHEMA)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.get(prefix_tokens, F.size(prefix_tokens) - 1), F.lit(0)).cast("long")


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """Characters (white space apart) of the longest prefix that needs at most ``budget`` tokens."""
    return F.coalesce(F.array_max(F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))), F.lit(0))
