"""Passages of benchmark items in training texts, found with a suffix automaton.

All items of a block share one automaton over word numbers. Walking a text through it
gives, at each word, the length of the longest run of item words that ends there. Runs
of at least ``window`` words, and whole items that are shorter than that, are hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: A text is contaminated if its hit words are at least one in so many.
COVERAGE = 20
#: Words of items that share an automaton; it bounds what is sent to the executors at once.
BLOCK_WORDS = 500_000
#: What counts as a letter of a word; all other bytes become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_LETTERS).split()


class ItemAutomaton:
    """A generalised suffix automaton of benchmark items, with what each match means."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set] = {}  # by state: the items with this window
        self.short: dict[int, tuple[int, set]] = {}  # by state: length and ids of a short item
        coded = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for item, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in coded:
            state = size = 0
            for word in words:
                state, size = self.next[state][word], size + 1
                if size >= window:
                    state = self.of_length(state, window)
                    self.items.setdefault(state, set()).add(item)
                    size = window
            if size < window:
                self.short.setdefault(self.of_length(state, size), (size, set()))[1].add(item)
        pairs = {a << 32 | b for _, words in coded for a, b in pairwise(words)}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.least = min((min(len(words), window) for _, words in coded), default=window)

    def _extend(self, last: int, word: int) -> int:
        """Add the next word of an item whose words so far end in state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        else:
            self.link[new] = 0
        return new

    def _state(self, moves: dict[int, int], length: int, link: int = 0) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """A state for the shorter runs of ``old``, which now also end elsewhere."""
        copy = self._state(dict(self.next[old]), self.length[last] + 1, self.link[old])
        self.link[old] = copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def of_length(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans (start, end) of hit words, and the items that hit."""
        codes = np.fromiter(map(self.numbers.get, words, [-1] * len(words)), np.int64, len(words))
        spans: list[tuple[int, int]] = []
        found: set = set()
        # A run of item words can only lie where each pair of neighbours occurs in an item.
        pairs = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
        joined = (self.pairs[at] == pairs) & (codes[:-1] >= 0) if len(self.pairs) else np.zeros(len(pairs), bool)
        cuts = np.flatnonzero(~joined) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(words)]])
        for k in np.flatnonzero(ends - starts >= self.least):
            self._walk(codes[starts[k] : ends[k]].tolist(), int(starts[k]), spans, found)
        return spans, found

    def _walk(self, codes: list[int], offset: int, spans: list[tuple[int, int]], found: set) -> None:
        state = size = 0
        for end, code in enumerate(codes, offset + 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.next[state].get(code, 0)
            size = size + 1 if state else 0
            hit = 0
            if size >= self.window:
                hit = size
                found |= self.items.get(self.of_length(state, self.window), set())
            if self.short:
                shorter = state
                while shorter > 0:
                    length, items = self.short.get(shorter, (size + 1, ()))
                    if length <= size:
                        hit = max(hit, length)
                        found.update(items)
                    shorter = self.link[shorter]
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))


def item_blocks(items: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each with about ``block_words`` words at most."""
    block, size = [], 0
    for item, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        words = words_of(text.encode())
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield ItemAutomaton(block, window)


def _hits(shared: Broadcast):
    """A function of a text column that finds the hits of one block of items."""
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    kind = pa.struct({"n_words": pa.int64(), "spans": pa.list_(span), "items": pa.list_(pa.string())})

    @F.arrow_udf("struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>")
    def hits(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_buffer().to_pybytes()) if text.is_valid else []
            spans, own = shared.value.find(words) if words else ([], set())
            rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(map(str, own))})
        return pa.array(rows, kind)

    return hits


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The documents with one more column, ``contamination``, a struct of

    * ``n_words``, ``n_hit``: words of the text, and those inside an item's passage,
    * ``spans``: the merged passages as (start, end) in words, end exclusive,
    * ``items``: the ids of the items as strings, sorted.

    A passage is ``window`` consecutive words of one item, or a whole shorter item.
    Null and empty texts have no words and null items are ignored. Repeated rows and
    items with equal ids stay as they are. The items are read in blocks, each of which
    passes over every text, so their number isn't limited by memory.
    """
    send = docs.sparkSession.sparkContext.broadcast
    blocks = item_blocks(items, item_id, item_text, window, block_words)
    found = [_hits(send(automaton))(F.col(text_col)) for automaton in blocks]
    names = [f"_block_{i}" for i in range(len(found))]
    marked = docs.withColumns(dict(zip(names, found)))
    spans = reduce(F.concat, [F.col(n)["spans"] for n in names])
    own = reduce(F.concat, [F.col(n)["items"] for n in names])
    merged = F.aggregate(F.array_sort(spans), F.lit(None).cast("array<struct<start:int,end:int>>"), _merge) if len(names) > 1 else spans
    result = F.struct(F.col(names[0])["n_words"].alias("n_words"), F.coalesce(merged, F.array().cast("array<struct<start:int,end:int>>")).alias("spans"), F.array_sort(F.array_distinct(own)).alias("items"))
    hit = F.aggregate(F.col("contamination.spans"), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (
        marked.withColumn("contamination", result)
        .drop(*names)
        .withColumn("contamination", F.struct("contamination.n_words", hit.alias("n_hit"), "contamination.spans", "contamination.items"))
    )


def _merge(done, span):
    """Add a span to merged ones that start no later."""
    last = F.element_at(done, -1)
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    kept = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    return (
        F.when(done.isNull(), F.array(span))
        .when(last["end"] >= span["start"], F.concat(kept, F.array(joined)))
        .otherwise(F.concat(done, F.array(span)))
    )


def is_contaminated(coverage: int = COVERAGE):
    """Whether at least one word in ``coverage`` is hit, for a table with ``contamination``."""
    hit = F.col("contamination.n_hit")
    return (hit > 0) & (coverage * hit >= F.col("contamination.n_words"))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without its hit words, as an example of cutting instead of dropping."""
    raw = text.encode()
    letters = np.frombuffer(raw.translate(_LETTERS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters, [False]])))
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : edges[2 * start]])
        at = edges[2 * end - 1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the passages out of the texts of a table with ``contamination``."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([without_spans(t, [(s["start"], s["end"]) for s in own]) if t and own else t for t, own in pairs], pa.string())

    return docs.withColumn(text_col, cut(F.col(text_col), F.col("contamination.spans")))
