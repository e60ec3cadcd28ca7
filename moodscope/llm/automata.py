"""Removing word passages that earlier documents hold, with suffix automata.

Passages that several documents may share are dealt into shards by anchor.  Each
shard's different passages make one suffix automaton, and passages stream through
it for their matching statistics: at each word, the first document that holds the
longest match's last 13 words.  The usual plan, automata of all reference
documents sent to every task, would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm import passages
from moodscope.llm.batches import map_rows
from moodscope.llm.rolling import word_windows

WINDOW = 13
GRAM = 5
#: Words of different passages in one automaton, at least.
SHARD_WORDS = 1 << 15


class SuffixAutomaton:
    """All word sequences of some passages, each with the smallest key it occurs under."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.least = [-1], [0], [1 << 63]

    def _state(self, steps: dict[bytes, int], link: int, length: int, least: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.least.append(least)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The target itself, or a copy of it for the shorter sequences that end here."""
        if self.length[state] + 1 == self.length[target]:
            return target
        copy = self._state(dict(self.steps[target]), self.link[target], self.length[state] + 1, 1 << 63)
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], key: int) -> None:
        last = 0
        for word in words:
            state = last
            if word in self.steps[last]:
                last = self._split(last, word, self.steps[last][word])
                self.least[last] = min(self.least[last], key)
                continue
            last = self._state({}, 0, self.length[last] + 1, key)
            while state >= 0 and word not in self.steps[state]:
                self.steps[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word, self.steps[state][word])

    def settle(self) -> None:
        """Hands each sequence's smallest key on to its suffixes."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if (shorter := self.link[state]) > 0:
                self.least[shorter] = min(self.least[shorter], self.least[state])

    def first_holders(self, words: list[bytes], size: int) -> Iterator[int]:
        """For each window of `size` words of an added passage, the smallest key that holds it."""
        state = 0
        for i, word in enumerate(words):
            state = self.steps[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i + 1 >= size:
                yield self.least[state]


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of the windows of a text."""
    return passages.anchors(word_windows(text.split(), GRAM), WINDOW - GRAM + 1)


def cut(text: bytes, places: list[int]) -> Iterator[bytes]:
    """All words of the windows at each place, joined by spaces."""
    words = text.split()
    for place in places:
        yield b" ".join(words[place >> 16 : (place >> 16) + (place & 255) + WINDOW])


def _repeats(held: list[tuple[bytes, int, list[int]]]) -> Iterator[tuple]:
    automaton = SuffixAutomaton()
    split = [(stretch.split(b" "), key, places) for stretch, key, places in held]
    for words, key, _ in split:
        automaton.add(words, key)
    automaton.settle()
    for words, key, places in split:
        for i, holder in enumerate(automaton.first_holders(words, WINDOW)):
            if holder < key:
                for place in places:
                    yield key, (place >> 16) + i, (place >> 16) + i


def resolve(rows: Iterator[tuple]) -> Iterable[tuple]:
    """Windows held by earlier documents, from stretches sorted by anchor, key and place."""
    shard, size = [], 0
    anchor, seen = None, {}
    for gram, key, place, stretch in rows:
        if gram != anchor:
            if len(seen) > 1:
                shard += seen.values()
                size += sum(s.count(b" ") + 1 for s, *_ in seen.values())
                if size > SHARD_WORDS:
                    yield from _repeats(shard)
                    shard, size = [], 0
            anchor, seen = gram, {}
        _, first, places = seen.setdefault(stretch, (stretch, key, []))
        if first < key:
            yield key, place >> 16, (place >> 16) + (place & 255)
        else:
            places.append(place)
    if len(seen) > 1:
        shard += seen.values()
    if shard:
        yield from _repeats(shard)


def without_held_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words that 13-word windows share with earlier documents.

    Words are split at ASCII white space and compared as they are.  Returns doc_id,
    n_words, n_removed and kept (the remaining words joined by one space), one row
    per input row.  A null text has no words.  Texts with a null id come last;
    rows that share id and text are one document, different texts under one id, or
    without one, are documents of their own.  Other columns are ignored.
    """
    texts = passages.separate_texts(docs, id_col, text_col)
    reps = passages.first_copies(texts)
    spans = passages.repeated_windows(texts, reps, find_anchors, cut, resolve, F.col("first") < F.col("last"))
    marked = texts.join(reps.select(F.col("rep").alias("key"), F.lit(True).alias("original")), "key", "left").join(spans, "key", "left")

    def start():
        def run(rows):
            for _, text, doc_id, original, found in rows:
                words = text.split()
                gone = passages.covered(found, WINDOW, len(words), not original)
                yield doc_id, len(words), int(gone.sum()), b" ".join(words[i] for i in np.flatnonzero(~gone))

        return run

    return map_rows(marked.select("key", "text", "doc_id", "original", "spans"), "doc_id long, n_words long, n_removed long, kept binary", start)
