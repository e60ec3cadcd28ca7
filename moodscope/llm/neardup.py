"""Near-duplicate documents by circulant MinHash with exact confirmation.

Two random permutations give the whole signature: the first scatters a
document's shingles, the second, shifted by one place for each coordinate, ranks
them.  Bands of coordinates propose candidates; links are confirmed on the full
shingle sets, and linked documents form components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import NO_ID, keyed_texts, map_rows, restored_id
from moodscope.llm.graph import components
from moodscope.llm.rolling import word_windows
from moodscope.llm.shared import settled

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent.
SIMILAR_PERCENT = 75
#: 32 bands of 4 coordinates miss a pair at that similarity five times in a million.
BANDS, ROWS = 32, 4
UNIVERSE_BITS = 20
SEED = 5
#: Share of equal coordinates below which a pair isn't compared in full: it misses fewer links than the bands do.
LEAST_AGREEMENT = 0.55
#: Members of a bucket compared in one task.
BLOCK = 4096


@lru_cache(maxsize=1)
def _shifted_ranks() -> np.ndarray:
    """Row p holds the ranks of place p under every shift of the second permutation."""
    ranks = np.random.default_rng(SEED).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: BANDS * ROWS]]), BANDS * ROWS)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct 5-word shingles; a shorter text is one shingle."""
    words = text.lower().split()
    return np.unique(word_windows(words, min(SHINGLE_WORDS, len(words)))) if words else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set that isn't empty."""
    places = (shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)  # the hash is the first permutation
    return np.minimum.reduce([_shifted_ranks()[places[at : at + 4096]].min(axis=0) for at in range(0, len(places), 4096)])


def _sketches() -> object:
    def run(rows):
        for key, text in rows:
            shingles = shingle_set(text)
            ranks = signature(shingles) if len(shingles) else np.zeros(0, np.uint32)
            yield key, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), ranks.tobytes()

    return run


def _buckets() -> object:
    def run(rows):
        for rep, ranks in rows:
            for band in range(BANDS):
                part = ranks[band * ROWS * 4 : (band + 1) * ROWS * 4]
                yield rep, int.from_bytes(hashlib.blake2b(part, digest_size=7).digest(), "little") * BANDS + band

    return run


def _shingle_lists() -> object:
    def run(rows):
        for rep, text in rows:
            yield rep, shingle_set(text).view(np.int64).tolist()

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    u, v = sets.select(F.col("rep").alias("u"), F.col("shingles").alias("a")), sets.select(F.col("rep").alias("v"), F.col("shingles").alias("b"))
    common = pairs.join(u, "u").join(v, "v").select("u", "v", F.size(F.array_intersect("a", "b")).alias("common"), (F.size("a") + F.size("b")).alias("total"))
    return common.where(F.lit(100) * F.col("common") >= F.lit(SIMILAR_PERCENT) * (F.col("total") - F.col("common"))).select("u", "v")


def _grouped(rows: Iterator[tuple]) -> Iterator[tuple[int, list[tuple]]]:
    """(bucket, members) of each block, main component first, from rows sorted by bucket and block."""
    for (bucket, _), members in groupby(rows, key=itemgetter(0, 1)):
        yield bucket, sorted((m[2:] for m in members), key=itemgetter(0))


def _near(bucket: int, members: list[tuple]) -> Iterator[tuple[int, np.ndarray]]:
    """Each stray's earlier members of other components whose signatures agree enough.

    Two documents often share several buckets; they count in that of their first common band.
    """
    ranks = np.frombuffer(b"".join(m[3] for m in members), np.uint32).reshape(len(members), BANDS, ROWS)
    parts = np.array([m[2] for m in members])
    for i, (stray, *_) in enumerate(members):
        if stray:
            same = ranks[:i] == ranks[i]
            near = (same.mean(axis=(1, 2)) >= LEAST_AGREEMENT) & (parts[:i] != parts[i])
            yield i, np.flatnonzero(near & (same.all(axis=2).argmax(axis=1) == bucket % BANDS))


def _to_compare() -> object:
    """The members of each block that have to be compared in full."""

    def run(rows):
        for bucket, members in _grouped(rows):
            needed = {int(j) for i, others in _near(bucket, members) if len(others) for j in (i, *others)}
            for i in needed:
                yield bucket, members[i][1]

    return run


def _links_found() -> object:
    """Links between components, each confirmed on the full sets; one for each stray and component is enough."""

    def run(rows):
        for bucket, members in _grouped(rows):
            sets = [frozenset(m[4]) for m in members]
            for i, others in _near(bucket, members):
                linked = set()
                for j in others:
                    if members[j][2] not in linked:
                        common = len(sets[i] & sets[j])
                        if 100 * common >= SIMILAR_PERCENT * (len(sets[i]) + len(sets[j]) - common):
                            linked.add(members[j][2])
                            yield members[i][1], members[j][1]

    return run


def _missed_links(buckets: DataFrame, sketches: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Links between components that share a bucket.

    In each bucket the members outside its largest component are strays.  They
    are compared with all members, which are dealt out in blocks: by signature
    first, and in full where those agree.
    """
    placed = buckets.join(found.withColumnRenamed("node", "rep"), "rep", "left").select("rep", "bucket", F.coalesce("component", "rep").alias("part"))
    sizes = placed.groupBy("bucket", "part").count().groupBy("bucket").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"), F.sum("count").alias("n"))
    mixed = placed.join(sizes.where("parts > 1"), "bucket").join(sketches.select("rep", "ranks"), "rep")
    stray = F.col("part") != F.col("main")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.explode(F.when(stray, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("rep"), blocks).cast("int"))))
    dealt = settled(mixed.select("bucket", block.alias("block"), stray.alias("stray"), "rep", "part", "ranks"))

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block")

    needed = map_rows(together(dealt), "bucket long, rep long", _to_compare).distinct()
    full = dealt.join(needed, ["bucket", "rep"]).join(sets, "rep").select("bucket", "block", "stray", "rep", "part", "ranks", "shingles")
    return map_rows(together(full), "u long, v long", _links_found)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns doc_id, n_shingles, component_id (the smallest id a document reaches
    over links, its own included) and kept (whether that is its own), one row per
    input row.  Words are split at ASCII white space and compared without regard
    to A-Z case.  A null or empty text has no shingles and links to nothing.  Rows
    that share an id count as one document, as do all rows with a null id, which
    come last.  Other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    every = settled(map_rows(texts, "key long, n_shingles long, set_id binary, ranks binary", _sketches))
    # documents with the same set are linked to the first of them, which alone goes on
    firsts = every.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("rep"))
    sketches = every.select(F.col("key").alias("rep"), "set_id", "ranks").join(firsts, ["rep", "set_id"]).dropDuplicates(["rep"])

    members = map_rows(sketches.select("rep", "ranks"), "rep long, bucket long", _buckets)
    hubs = members.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    buckets = settled(members.join(hubs, "bucket").select("rep", "bucket", "hub"))
    candidates = buckets.select("rep").distinct()
    sets = settled(map_rows(texts.join(candidates, texts["key"] == candidates["rep"]).select("rep", "text"), "rep long, shingles array<long>", _shingle_lists))

    pairs = buckets.where("rep <> hub").select(F.col("rep").alias("u"), F.col("hub").alias("v")).distinct()
    links = settled(_confirmed(pairs, sets))
    found = components(links)
    more = _missed_links(buckets, sketches, sets, found)
    found = components(found.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more))

    placed = every.join(firsts, "set_id", "left").join(found.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "key")
    return placed.select(
        restored_id().alias("doc_id"), "n_shingles",
        F.when(component != NO_ID, component).alias("component_id"), (component == F.col("key")).alias("kept"))
