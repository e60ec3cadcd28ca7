"""Vector codes against a plain search over every entry."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from moodscope.llm import codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def apart(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def plain(rows):
    """Codes, errors and codebooks by the definition, one vector at a time."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    edges = codes.part_edges(len(kept[0][1]))
    spans = list(zip(edges, edges[1:], strict=False))
    books = [[v[a:b] for _, v, _ in kept[: codes.ENTRIES]] for a, b in spans]

    def nearest(part, v):
        a, b = spans[part]
        return min((apart(v[a:b], entry), k) for k, entry in enumerate(books[part]))

    for _ in range(codes.ROUNDS):
        after = []
        for part, (a, b) in enumerate(spans):
            near = defaultdict(list)
            for _, v, _ in kept:
                near[nearest(part, v)[1]].append(v[a:b])
            after.append([[sum(c) // len(near[k]) for c in zip(*near[k], strict=True)] if k in near else entry for k, entry in enumerate(books[part])])
        books = after
    coded = [(i, label, [nearest(part, v) for part in range(codes.PARTS)]) for i, v, label in kept]
    lost = Counter()
    for _, label, found in coded:
        lost[label] += sum(d for d, _ in found)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), lost[label], digest) for i, label, found in coded), key=str)


def test_codes_match_a_plain_search(spark):
    r = random.Random(5)
    rows = [(i, [r.choice((-0.5, 0.25, r.gauss(0, 0.2))) for _ in range(10)], r.choice((1, 1, 1, 2, None)), "x") for i in range(400)]
    rows += [(i, v, label, "x") for i, v, label, _ in rows[:40]]  # repeated rows and ids
    rows += [(None, rows[7][1], 2, None), (900, None, 1, None), (901, [0.1] * 9 + [None], 1, None), (902, [math.nan] * 10, 1, None), (903, [math.inf] * 10, 1, None)]
    random.Random(6).shuffle(rows)
    got = codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


@pytest.mark.parametrize("width,step", [(0, 1), (1, 1), (16, 1), (3, 1 << 30)])
def test_search_ends_only_when_nothing_can_be_nearer(width, step):
    r = np.random.default_rng(width)
    kind = object if step > 1 else np.int64  # too large for doubles to be exact
    entries = r.integers(-40, 40, (256, width)).astype(kind) * step
    parts = np.concatenate([r.integers(-60, 60, (300, width)).astype(kind) * step, entries[:50]])
    index, distance = codes.Codebook(entries).nearest(parts)
    want = [min((apart(p, e), k) for k, e in enumerate(entries.tolist())) for p in parts.tolist()]
    assert list(zip(distance, index, strict=True)) == want


def test_empty_tables_and_other_lengths(spark):
    assert codes.compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [0.5] * 8, 1, ""), (2, [0.5] * 3, 1, ""), (3, [1e200] * 8, 2, ""), (4, [], 3, "")]
    got = {r["vec_id"]: r["code"] for r in codes.compress_vectors(spark.createDataFrame(rows[:2] + rows[3:], SCHEMA)).collect()}
    assert got == {1: "00000000", 2: None, 4: None}
