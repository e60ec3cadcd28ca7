"""Finding every repeat of fixed-length windows without sorting the whole corpus.

A window (so many bytes, or words) is represented by its anchor: the gram inside
it with the least hash.  Equal windows have the same anchor at the same place, so
only windows around anchors that occur twice can repeat.  Those stretches alone
are brought together by anchor and compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import keyed_texts, map_arrays, map_rows, numbered

#: Grams looked at together; a longer text is taken in overlapping stretches.
STRETCH = 1 << 21
PLACE_BITS = np.uint64((1 << 22) - 1)


def anchors(grams: np.ndarray, per_window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all windows of `per_window` consecutive grams.

    Returns their gram hashes and their places packed as first window start,
    distance from there to the anchor, and further windows with the same anchor.
    """
    found, packed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(grams) - per_window + 1, STRETCH):
        part = grams[at : at + STRETCH + per_window - 1]
        n, blocks = len(part), -(-len(part) // per_window)
        ranked = np.full(blocks * per_window, ~np.uint64(0))
        ranked[:n] = (part & ~PLACE_BITS) | np.arange(n, dtype=np.uint64)
        table = ranked.reshape(blocks, per_window)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = n - per_window + 1
        chosen = (np.minimum(behind[:windows], ahead[per_window - 1 : n]) & PLACE_BITS).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.concatenate((first[1:], [windows])) - 1
        found.append(part[chosen[first]].view(np.int64))
        packed.append(((first + at) << 16) | ((chosen[first] - first) << 8) | (last - first))
    return np.concatenate(found), np.concatenate(packed)


def separate_texts(docs: DataFrame, id_col: str, text_col: str, others: Sequence[str] = ()) -> DataFrame:
    """Columns key (one for each different text under an id), text and doc_id.

    With others, doc_id is a struct of the id and those columns, by position.
    """
    texts = numbered(docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"), *[docs[c].alias(f"_{i}") for i, c in enumerate(others)]))
    if others:
        texts = texts.withColumn("doc_id", F.struct("doc_id", *[f"_{i}" for i in range(len(others))]))
    return keyed_texts(texts, "_number", "text", "doc_id")


def first_copies(texts: DataFrame) -> DataFrame:
    """rep: the smallest key of each distinct text."""
    return texts.select("key", F.sha2("text", 256).alias("digest")).groupBy("digest").agg(F.min("key").alias("rep")).select("rep")


def repeated_windows(
    texts: DataFrame, reps: DataFrame, find: Callable[[bytes], tuple[np.ndarray, np.ndarray]], cut: Callable[[bytes, list[int]], Iterable[bytes]],
    resolve: Callable[[Iterator[tuple]], Iterable[tuple]], shared: Column,
) -> DataFrame:
    """Runs of windows that repeat an earlier one: key and spans (first start, last start), for texts that aren't copies.

    find gives a text's anchors, cut the stretch around each place, and resolve
    the repeated runs from rows (anchor, key, place, stretch) sorted by anchor,
    key and place.  shared says which anchors count, over first, last (keys) and n.
    """
    unique = texts.join(reps, texts["key"] == reps["rep"]).select("key", "text", "doc_id")

    def start_anchors():
        def run(rows):
            for key, text, _ in rows:
                grams, places = find(text)
                yield grams, np.full(len(grams), key, np.int64), places

        return run

    # both uses below read the same exchange, so they need the same columns and no null filters; so do all uses of texts
    placed = map_arrays(unique, "gram long not null, key long not null, place long not null", start_anchors).repartition("gram")
    common = placed.groupBy("gram").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.max("place").alias("far"), F.count("*").alias("n")).where(shared & (F.col("first") <= F.col("last")) & F.col("far").isNotNull())
    wanted = placed.join(common.select("gram"), "gram").groupBy("key").agg(F.collect_set(F.struct("place", "gram")).alias("places"))

    def start_stretches():
        def run(rows):
            for key, text, _, places in rows:
                at = [p["place"] for p in places]
                for p, stretch in zip(places, cut(text, at), strict=True):
                    yield p["gram"], key, p["place"], stretch

        return run

    around = map_rows(texts.join(wanted, "key").select("key", "text", "doc_id", "places"), "gram long, key long, place long, stretch binary", start_stretches)
    together = around.repartition("gram").sortWithinPartitions("gram", "key", "place")
    return map_rows(together, "key long, first long, last long", lambda: resolve).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def covered(spans: list | None, window: int, size: int, whole: bool) -> np.ndarray:
    """Which of `size` positions lie in a repeated window."""
    if whole:
        return np.full(size, size >= window)
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        change[span["first"]] += 1
        change[span["last"] + window] -= 1
    return np.cumsum(change[:size]) > 0
