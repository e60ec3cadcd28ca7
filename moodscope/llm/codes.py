"""Compressing vectors to short codes by equal-average search.

A vector is cut into parts, and each part is replaced by the index of the nearest
entry in its own codebook.  Entries are kept in order of their component sums: two
parts whose sums differ by g are at least g*g/dimension apart (squared), so the
search starts at a part's own sum and ends once no remaining entry can be closer.
Codebooks are fitted to all vectors by rounds of assigning and averaging.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import map_rows
from moodscope.llm.shared import settled

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are counted in steps of one in this many.
SCALE = 1024
#: Vectors coded together, parts searched together, and entries looked at in one step of a search.
BATCH, GROUP, STEP = 4096, 128, 16
#: Whole numbers below this are exact as doubles.
EXACT = 1 << 53


def whole_components(vectors: list[list[float]]) -> np.ndarray:
    """floor(1024 * x) for every component; Python integers where doubles aren't exact."""
    scaled = np.floor(np.array(vectors, np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) < 1 << 40:
        return scaled.astype(np.int64)
    return np.array([[math.floor(x) * SCALE if abs(x) >= EXACT else math.floor(x * SCALE) for x in v] for v in vectors], object)


class Codebook:
    """The entries of one part, ready to be searched."""

    def __init__(self, entries: np.ndarray) -> None:
        self.order = np.argsort(entries.sum(axis=1), kind="stable")
        self.entries = entries[self.order]
        self.sums = self.entries.sum(axis=1)
        self.largest = int(np.abs(entries).max(initial=0))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry of each part; the lower index among equals."""
        n, width = len(parts), max(1, parts.shape[1])
        bound = 4 * width * max(self.largest, int(np.abs(parts).max(initial=0)), 1) ** 2 * len(self.order)
        kind = np.float64 if bound < EXACT else object  # matrix products of doubles are exact up to there
        parts, entries, sums = parts.astype(kind), self.entries.astype(kind), self.sums.astype(kind)
        norms = (entries * entries).sum(axis=1)
        own = parts.sum(axis=1)
        # a distance and an index in one number, so that the least one settles ties
        best = np.empty(n, kind)
        by_sum = np.argsort(own, kind="stable")
        for at in range(0, n, GROUP):
            group = by_sum[at : at + GROUP]
            some, some_sums = parts[group], own[group]
            squares = (some * some).sum(axis=1)
            found = np.full(len(group), math.inf, kind)

            def look(rows: np.ndarray, first: int, last: int) -> None:
                apart = squares[rows, None] - 2 * (some[rows] @ entries[first:last].T) + norms[first:last]
                found[rows] = np.minimum(found[rows], (apart * len(sums) + self.order[first:last]).min(axis=1))

            left = right = int(np.searchsorted(sums, some_sums[len(group) // 2]))
            while left > 0 or right < len(sums):
                for_left = for_right = ()
                if left > 0:
                    # parts above the next sum are kept from it by the gap between the sums
                    gap = np.maximum(some_sums - sums[left - 1], 0)
                    for_left = np.flatnonzero(gap * gap * len(sums) <= width * found)
                if right < len(sums):
                    gap = np.maximum(sums[right] - some_sums, 0)
                    for_right = np.flatnonzero(gap * gap * len(sums) <= width * found)
                if not len(for_left) and not len(for_right):
                    break
                if len(for_left):
                    look(for_left, max(0, left - STEP), left)
                    left = max(0, left - STEP)
                if len(for_right):
                    look(for_right, right, min(len(sums), right + STEP))
                    right = min(len(sums), right + STEP)
            best[group] = found
        index = best % len(sums)
        return index.astype(np.int64), (best - index) // len(sums)


def part_edges(dimension: int) -> list[int]:
    """Where the parts of a vector begin and end; equally long if the dimension allows it."""
    return [i * dimension // PARTS for i in range(PARTS + 1)]


def _batches(rows):
    """(rows, whole components) of the vectors in groups; the vector is each row's last field."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield held, whole_components([r[-1] for r in held])
            held = []
    if held:
        yield held, whole_components([r[-1] for r in held])


def _averaged(vectors: DataFrame, books: list[np.ndarray], edges: list[int]) -> list[np.ndarray]:
    """The codebooks after one round: each entry is the floored mean of its parts, or stays if it has none."""

    def start():
        ready = [Codebook(b) for b in books]

        def run(rows):
            sums = [np.zeros(b.shape, object) for b in books]
            counts = [np.zeros(len(b), np.int64) for b in books]
            for _, whole in _batches(rows):
                for i, book in enumerate(ready):
                    parts = whole[:, edges[i] : edges[i + 1]]
                    index, _ = book.nearest(parts)
                    order = np.argsort(index, kind="stable")
                    used, first = np.unique(index[order], return_index=True)
                    sums[i][used] += np.add.reduceat(parts[order], first, axis=0)
                    counts[i] += np.bincount(index, minlength=len(counts[i]))
            for i, n in enumerate(counts):
                for entry in np.flatnonzero(n):
                    yield i, int(entry), int(n[entry]), [str(x) for x in sums[i][entry]]

        return run

    sums = map_rows(vectors.select("vector"), "part int, entry int, n long, sums array<string>", start)
    places = max(b - a for a, b in zip(edges, edges[1:], strict=False))
    totals = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(places)]
    after = [b.copy() for b in books]
    # at most PARTS * ENTRIES rows, whatever the number of vectors
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        after[part][entry] = [int(x) // n for x in total[: edges[part + 1] - edges[part]]]
    return after


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Codes of all vectors under codebooks fitted to them.

    Returns vec_id, code (two hex digits for each part), error (squared distance to
    the coded vector, in steps of 1/1024), label_error (error summed over all
    vectors with the same label, nulls together) and codebooks_sha256, one row per
    vector.  Rows without a vector, or with a null or non-finite component, are
    left out.  Codebooks start from the vectors with the smallest ids; rows with a
    null id come last, and repeated ids go by their components.  Repeated rows count
    each.  A vector of another length than the first one can't be coded: its code and
    error are null.  An empty table gives no rows.  Other columns are ignored.
    """
    value = F.transform(table[vector_col], lambda x: x.cast("double"))
    rows = table.select(table[id_col].alias("vec_id"), table[label_col].alias("label"), value.alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector")
    dimension = len((first.first() or [[]])[0])
    alike = rows.where(F.size("vector") == dimension)
    seeds = [r[0] for r in alike.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()]
    edges = part_edges(dimension)
    whole = whole_components(seeds) if seeds else np.zeros((1, 0), np.int64)
    books = [whole[:, a:b] for a, b in zip(edges, edges[1:], strict=False)]
    for _ in range(ROUNDS if seeds else 0):
        books = _averaged(alike, books, edges)
    digest = hashlib.sha256(",".join(str(x) for b in books for entry in b for x in entry).encode()).hexdigest()

    def start():
        ready = [Codebook(b) for b in books]

        def run(rows):
            for held, whole in _batches(rows):
                found = [book.nearest(whole[:, edges[i] : edges[i + 1]]) for i, book in enumerate(ready)]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                errors = sum(apart for _, apart in found)
                for (vec_id, label, _), code, error in zip(held, codes, errors, strict=True):
                    yield vec_id, label, code.tobytes().hex(), int(error)

        return run

    kinds = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    coded = map_rows(alike, f"{kinds}, code string, error long", start)
    other = rows.where(F.size("vector") != dimension).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    coded = settled(coded.unionByName(other))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
