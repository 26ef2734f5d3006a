"""Probabilistic automata inferred from example strings.

The examples form a prefix tree whose states count how often each symbol or
the end follows.  States whose frequencies agree within a Hoeffding bound,
children included, are merged, which turns repeated structure into loops.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import log, log2, sqrt

ALPHA = 0.05


def symbol(char: str) -> str:
    """Digits, hex letters and other letters by case form one symbol each."""
    if "0" <= char <= "9":
        return "0"
    if char.isalpha():
        first = "a" if char.islower() else "A"
        return first if char.lower() <= "f" else chr(ord(first) + 6)
    return char


class State:
    __slots__ = ("edges", "ends", "total")

    def __init__(self):
        self.total = 0
        self.ends = 0
        self.edges: dict[str, list] = {}


def _alike(a: State, b: State) -> bool:
    """Whether two states give every continuation about the same frequency."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        bound = sqrt(0.5 * log(2 / ALPHA)) * (1 / sqrt(a.total) + 1 / sqrt(b.total))
        counts = [(a.ends, b.ends)] + [(a.edges.get(s, (0,))[0], b.edges.get(s, (0,))[0]) for s in a.edges.keys() | b.edges.keys()]
        if any(abs(x / a.total - y / b.total) > bound for x, y in counts):
            return False
        pairs += [(a.edges[s][1], b.edges[s][1]) for s in a.edges.keys() & b.edges.keys()]
    return True


def _fold(into: State, tree: State) -> None:
    """Add the counts of a tree to the states that read the same symbols."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.total += b.total
        a.ends += b.ends
        for s, (count, child) in b.edges.items():
            if s in a.edges:
                a.edges[s][0] += count
                pairs.append((a.edges[s][1], child))
            else:
                a.edges[s] = [count, child]


class Automaton:
    """The merged automaton; without examples every string is equally unlikely."""

    def __init__(self, examples: Iterable[str]):
        self.root = State()
        for text in examples:
            state = self.root
            state.total += 1
            for s in map(symbol, text):
                edge = state.edges.setdefault(s, [0, None])
                edge[0] += 1
                edge[1] = state = edge[1] or State()
                state.total += 1
            state.ends += 1
        self._merge()

    def _merge(self) -> None:
        settled = [self.root]
        while True:
            known = set(map(id, settled))
            open_edges = [edge for state in settled for _, edge in sorted(state.edges.items()) if id(edge[1]) not in known]
            if not open_edges:
                return
            edge = max(open_edges, key=lambda e: e[0])
            tree = edge[1]
            twin = next((state for state in settled if _alike(state, tree)), None)
            if twin is None:
                settled.append(tree)
            else:
                edge[1] = twin
                _fold(twin, tree)

    def bits(self, text: str) -> float:
        """Code length of a string, its end included."""
        state, total = self.root, 0.0
        for s in map(symbol, text):
            count, following = state.edges.get(s, (0, self.root))
            total -= log2((count + 0.05) / (state.total + 1))
            state = following
        return total - log2((state.ends + 0.05) / (state.total + 1))
