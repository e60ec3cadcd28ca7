"""Benchmark passages inside documents, by q-gram filtering and banded alignment.

A passage within its edit budget of a benchmark item shares a known number of
q-grams with it, all near one diagonal.  Shared q-grams are counted in
overlapping diagonal bands; only bands that reach that number are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import keyed_texts, map_rows, restored_id

Q = 8
#: Edits allowed, as a share of an item's letters and digits.
EDIT_SHARE = 0.1
#: Shorter items are everyday phrases, not evidence of a leak.
LEAST_CHARS = 24
#: Longer items are sought in overlapping pieces of this size.
PIECE = 512
#: Benchmark text sent to the tasks at a time.
BLOCK_BYTES = 1 << 20

LOWER = bytes(ord(chr(c).lower()) if c < 128 else c for c in range(256))
OTHER = bytes(c for c in range(128) if not chr(c).isalnum())
_KEPT = np.array([c not in OTHER for c in range(256)])


def folded(text: bytes) -> np.ndarray:
    """The letters and digits of a text, A-Z in lower case."""
    return np.frombuffer(text.translate(LOWER, OTHER), np.uint8)


def qgrams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | (grams[width:] << np.uint64(8 * width)) if len(grams) > width else grams[:0]
    return grams


def align(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits between the item and any stretch of text within a band, and where that stretch ends.

    Cell k of row i pairs the item's first i characters with the text up to
    i + low + k.  Past either end of the text stands a character that equals none.
    """
    band = np.full(len(item) + width, 256, np.int16)
    first, last = max(0, low), min(len(text), low + len(band))
    band[first - low : max(first, last) - low] = text[first : max(first, last)]
    exact = band.tobytes().find(item.astype(np.int16).tobytes())
    if exact >= 0 and exact % 2 == 0:
        return 0, low + exact // 2 + len(item)
    steps, costs = np.arange(width), np.zeros(width + 1, np.int64)
    costs[width] = len(item) + 1
    for i, char in enumerate(item):
        paired = costs[:width] + (band[i : i + width] != char)
        reached = np.minimum(paired, costs[1:] + 1) - steps
        costs[:width] = np.minimum.accumulate(reached) + steps
    best = int(np.argmin(costs[:width]))
    return int(costs[best]), min(len(text), max(1, len(item) + low + best))


class PassageFinder:
    """Finds the items of one block of benchmark text in documents."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.pieces, grams, owners, offsets = [], [], [], []
        for item, text in items:
            data = folded(text)
            for at in range(0, max(1, len(data) - PIECE // 2), PIECE // 2) if len(data) >= LEAST_CHARS else ():
                piece = data[at : at + PIECE]
                # at least one q-gram has to be left after the edits
                edits = min(int(len(piece) * EDIT_SHARE), (len(piece) - Q) // Q)
                grams.append(qgrams(piece))
                owners.append(np.full(len(grams[-1]), len(self.pieces)))
                offsets.append(np.arange(len(grams[-1])))
                self.pieces.append((item, piece, edits))
        self.grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(self.grams, kind="stable")
        self.grams = self.grams[order]
        self.owners, self.offsets = (np.concatenate(x)[order] if x else order for x in (owners, offsets))
        self.edits = np.array([e for *_, e in self.pieces], np.int64)
        self.needed = np.array([len(p) - Q + 1 - Q * e for _, p, e in self.pieces], np.int64)
        self.least = self.needed.min(initial=1 << 30)
        self.shift = np.uint64(64 - max(10, (32 * len(order)).bit_length()))
        self.known = np.zeros(1 << (64 - int(self.shift)), bool)
        self.known[self._slot(self.grams)] = True

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def _bands(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(piece, lowest diagonal, width) of each band with enough shared q-grams."""
        grams = qgrams(data)
        at = np.flatnonzero(self.known[self._slot(grams)])
        if len(at) < self.least:
            return
        first = np.searchsorted(self.grams, grams[at], "left")
        counts = np.searchsorted(self.grams, grams[at], "right") - first
        if not counts.any():
            return
        hit = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        piece = self.owners[hit]
        diagonal = np.repeat(at, counts) - self.offsets[hit] + PIECE
        # bands are twice as wide as the budget and overlap by it, so that one holds the whole passage
        step = self.edits[piece] + 1
        band = diagonal // step
        keys = np.concatenate((piece * (len(data) + 2 * PIECE) + band, piece * (len(data) + 2 * PIECE) + band - 1))
        found, n = np.unique(keys, return_counts=True)
        pieces, bands = found // (len(data) + 2 * PIECE), found % (len(data) + 2 * PIECE)
        for p, b in zip(pieces[n >= self.needed[pieces]], bands[n >= self.needed[pieces]], strict=True):
            yield int(p), int(b * (self.edits[p] + 1)) - PIECE, int(2 * (self.edits[p] + 1))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the best passage for each item; byte offsets in the text."""
        data = folded(text)
        at = None
        best: dict[int, tuple[int, int, int]] = {}
        for p, low, width in self._bands(data):
            item, piece, budget = self.pieces[p]
            if item in best and best[item][0] == 0:
                continue
            edits, end = align(piece, data, low - budget, width + 2 * budget)
            if edits <= budget:
                at = np.flatnonzero(_KEPT[np.frombuffer(text, np.uint8)]) if at is None else at
                _, back = align(piece[::-1], data[:end][::-1], -budget, 2 * budget + 1)
                found = (edits, int(at[max(0, end - back)]), int(at[end - 1]) + 1)
                best[item] = min(best.get(item, found), found)
        for item, (edits, start, end) in best.items():
            yield item, start, end, edits


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, or one within its edit budget.

    Case, spaces and punctuation don't count.  Returns doc_id, item_id, start and
    end (characters of the text) and edits, one row per document and item found.
    Null texts hold nothing; null or very short items, and those without an id,
    aren't sought.  The benchmark goes to the tasks in blocks of bounded size.
    Repeated rows are reported each; other columns are ignored.
    """
    items = benchmark.select(benchmark[item_col].cast("long").alias("item"), benchmark[item_text_col].cast("binary").alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    texts = keyed_texts(docs, id_col, text_col)
    schema = "key long, item_id long, start long, end long, edits long"

    def search(block: list[tuple[int, bytes]]) -> DataFrame:
        def start():
            finder = PassageFinder(block)

            def run(rows):
                for key, text in rows:
                    for item, begin, end, edits in finder.find(text):
                        yield key, item, len(text[:begin].decode("utf-8", "replace")), len(text[:end].decode("utf-8", "replace")), edits

            return run

        return map_rows(texts, schema, start)

    found = None
    for i in range(max(1, blocks)):
        block = [(r["item"], bytes(r["text"])) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == i).collect()]
        found = search(block) if found is None else found.union(search(block))
    return found.select(restored_id().alias("doc_id"), "item_id", "start", "end", "edits")
