"""Removing repeated text with a suffix sort that compares by hashes.

Prefix polynomial hashes and binary search give the common extension of two
suffixes, so a mergesort needs a logarithmic number of steps for each comparison.
Suffixes that the hashes call equal are verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm import passages
from moodscope.llm.batches import map_rows
from moodscope.llm.rolling import prefix_hashes, span_hashes

WINDOW = 100
GRAM = 29
#: Bytes of stretches sorted together.
SORT_BYTES = 1 << 19


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of the windows of a text."""
    if len(text) < WINDOW:
        return passages.anchors(np.zeros(0, np.uint64), WINDOW - GRAM + 1)
    data = np.frombuffer(text, np.uint8)
    parts = []
    for at in range(0, len(text) - GRAM + 1, passages.STRETCH):
        sums = prefix_hashes(data[at : at + passages.STRETCH + GRAM - 1])
        starts = np.arange(len(sums) - GRAM)
        parts.append(span_hashes(sums, starts, starts + GRAM))
    return passages.anchors(np.concatenate(parts), WINDOW - GRAM + 1)


def cut(text: bytes, places: list[int]) -> Iterator[bytes]:
    """All bytes of the windows at each place."""
    for place in places:
        yield text[place >> 16 : (place >> 16) + (place & 255) + WINDOW]


def common_extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the windows at a and b, by binary search over hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), WINDOW, np.int64)
    while np.any(open_ := low < high):
        middle = (low + high + 1) // 2
        same = span_hashes(sums, a, a + middle) == span_hashes(sums, b, b + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def sort_suffixes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the windows at `starts` inside each group, equal ones in their given order.

    groups are runs of equal numbers.  Mergesort from the bottom up: each element
    finds its place in the neighbouring run by binary search, all at once.
    """
    n = len(starts)
    index = np.arange(n)
    opens = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.concatenate((opens, [n])))
    begin, end = np.repeat(opens, sizes), np.repeat(opens + sizes, sizes)
    order, width = index.copy(), 1
    while width < sizes.max(initial=0):
        run = (index - begin) // width
        other = begin + (run ^ 1) * width
        moving = np.flatnonzero(other < end)
        low, high = other[moving].copy(), np.minimum(other[moving] + width, end[moving])
        own, left = starts[order[moving]], run[moving] % 2 == 0
        while len(live := np.flatnonzero(low < high)):
            middle = (low[live] + high[live]) // 2
            a, b = own[live], starts[order[middle]]
            same = common_extension(sums, a, b)
            whole = same == WINDOW
            after = data[a + np.where(whole, 0, same)] > data[b + np.where(whole, 0, same)]
            after |= whole & ~left[live]
            low[live], high[live] = np.where(after, middle + 1, low[live]), np.where(after, high[live], middle)
        place = index.copy()
        place[moving] = begin[moving] + (run[moving] // 2) * 2 * width + (index - begin)[moving] % width + low - other[moving]
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, 2 * width
    return order


def _runs(repeated: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of repeated windows with one owner."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return at, at
    breaks = np.flatnonzero((np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]]))
    return at[np.concatenate(([0], breaks + 1))], at[np.concatenate((breaks, [len(at) - 1]))]


def _repeats(held: list[tuple[int, int, int, bytes]]) -> Iterator[tuple]:
    """Repeated runs among stretches (group, key, place, bytes) that come in order of key and place."""
    data = np.frombuffer(b"".join(s for *_, s in held), np.uint8)
    sizes = np.array([len(s) for *_, s in held])
    places = np.array([p for _, _, p, _ in held])
    counts = (places & 255) + 1
    owner = np.repeat(np.arange(len(held)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
    # equal windows hold their anchor at the same distance
    distance = ((places >> 8) & 255)[owner] - offset
    group = np.array([g for g, *_ in held])[owner] * 256 + distance
    by_group = np.argsort(group, kind="stable")
    sums = prefix_hashes(data)
    order = by_group[sort_suffixes(data, sums, starts[by_group], group[by_group])]
    a, b = starts[order[:-1]], starts[order[1:]]
    same = np.flatnonzero((group[order[:-1]] == group[order[1:]]) & (span_hashes(sums, a, a + WINDOW) == span_hashes(sums, b, b + WINDOW)))
    texts = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    repeated = np.zeros(len(owner), bool)
    for at in range(0, len(same), 4096):
        some = same[at : at + 4096]
        repeated[order[some + 1]] = (texts[a[some]] == texts[b[some]]).all(axis=1)
    for first, last in zip(*_runs(repeated, owner), strict=True):
        _, key, place, _ = held[owner[first]]
        yield key, (place >> 16) + int(offset[first]), (place >> 16) + int(offset[last])


def resolve(rows: Iterator[tuple]) -> Iterable[tuple]:
    """Repeated runs of windows from stretches sorted by anchor, key and place.

    A stretch seen before repeats as a whole; only different stretches around one
    anchor are sorted.
    """
    groups, size = [], 0
    anchor, seen = None, {}

    def ready():
        return [(i, *stretch) for i, group in enumerate(groups) for stretch in group]

    for gram, key, place, stretch in rows:
        if gram != anchor:
            if len(seen) > 1:
                groups.append(list(seen.values()))
                size += sum(len(s) for *_, s in groups[-1])
                if size > SORT_BYTES:
                    yield from _repeats(ready())
                    groups, size = [], 0
            anchor, seen = gram, {}
        if seen.setdefault((place & 0xFFFF, stretch), (key, place, stretch)) != (key, place, stretch):
            yield key, place >> 16, (place >> 16) + (place & 255)
    if len(seen) > 1:
        groups.append(list(seen.values()))
    if groups:
        yield from _repeats(ready())


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Every text without the bytes that repeat earlier ones.

    A byte goes if a 100-byte string over it also starts earlier: in a document
    with a smaller id, or further up in the same one.  Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept (the remaining bytes), one row per
    input row.  A null text counts as empty.  Texts with a null id come last; rows
    that share id and text are one document; different texts under one id, or without
    one, are documents of their own.  Columns named in others come along in a struct of
    that name, so that nobody has to join them again; the rest are ignored.
    """
    texts = passages.separate_texts(docs, id_col, text_col, others)
    reps = passages.first_copies(texts)
    spans = passages.repeated_windows(texts, reps, find_anchors, cut, resolve, F.col("n") > 1)
    marked = texts.join(reps.select(F.col("rep").alias("key"), F.lit(True).alias("original")), "key", "left").join(spans, "key", "left")

    def start():
        def run(rows):
            for _, text, doc_id, original, found in rows:
                gone = passages.covered(found, WINDOW, len(text), not original)
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                yield doc_id, len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text

        return run

    counted = "n_bytes long, n_removed long, n_spans long, kept binary"
    found = map_rows(marked.select("key", "text", "doc_id", "original", "spans"), f"own {texts.schema['doc_id'].dataType.simpleString()}, {counted}", start)
    if not others:
        return found.withColumnRenamed("own", "doc_id")
    along = F.struct(*[F.col(f"own._{i}").alias(c) for i, c in enumerate(others)])
    return found.select("own.doc_id", "n_bytes", "n_removed", "n_spans", "kept", along.alias("others"))
