"""How far the sources of a language differ in their words.

Each task folds whole documents into stripes: for a term of a language, the number
of documents that hold it and its count in each source.  Stripes of one term are
merged by key, and the merged ones give the divergences directly.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscope.llm.batches import map_rows
from moodscope.llm.shared import settled

#: Documents of a language that hold a term, at least, for it to be kept.
LEAST_DOCUMENTS = 30
#: Added to every count, so that a missing term has a share too.
PRIOR = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
#: Counts held by a task before its stripes are sent on, and bytes of a text split at a time.
HELD_COUNTS, SPLIT_BYTES = 1 << 20, 1 << 20
#: Stripes sent on at a time.
SENT_STRIPES = 1 << 15
#: Sources compared with all others of their language at a time, and terms taken together.
SOURCE_BLOCK, TERM_BLOCK = 256, 64

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
STRIPE = "lang string, term binary, documents long, sources array<string>, counts array<long>"
STRIPE_COLUMNS = ["lang", "term", "documents", "sources", "counts"]


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """Runs of letters and other characters outside ASCII, A-Z in lower case, some at a time."""
    letters, at = text.translate(LETTERS), 0
    while at < len(letters):
        end = letters.find(b" ", at + SPLIT_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def _stripes(lang: str, documents: Counter[bytes], groups: dict[str, Counter[bytes]]) -> pa.RecordBatch:
    """Stripes of one language, made column by column, as most terms are rare and give a stripe in every task."""
    # terms are numbered in the order of documents, which has them all; the empty one stands
    # for the sources themselves, which may have no term at all
    found = [pa.array([b"", *documents], pa.binary()), *(pa.array([b"", *counts], pa.binary()) for counts in groups.values())]
    numbers = pa.concat_arrays(found).dictionary_encode().indices.to_numpy()[len(found[0]) :]
    order = np.argsort(numbers, kind="stable")
    ends = np.cumsum(np.bincount(numbers, minlength=len(found[0])))
    sources = np.repeat(np.arange(len(groups), dtype=np.int32), [len(counts) + 1 for counts in groups.values()])
    counts = np.fromiter(chain.from_iterable(chain((0,), counts.values()) for counts in groups.values()), np.int64, len(numbers))
    starts = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    columns = [
        pa.repeat(pa.scalar(lang, pa.string()), len(found[0])), found[0], np.fromiter(chain((0,), documents.values()), np.int64, len(found[0])),
        pa.ListArray.from_arrays(starts, pa.array(list(groups), pa.string()).take(pa.array(sources[order]))), pa.ListArray.from_arrays(starts, pa.array(counts[order])),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=STRIPE_COLUMNS)


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes from documents (lang, source, text)."""
    documents: dict[str, Counter[bytes]] = defaultdict(Counter)
    counts: dict[str, dict[str, Counter[bytes]]] = defaultdict(lambda: defaultdict(Counter))

    def stripes() -> Iterator[pa.RecordBatch]:
        for lang, groups in counts.items():
            made = _stripes(lang, documents[lang], groups)
            yield from (made.slice(at, SENT_STRIPES) for at in range(0, made.num_rows, SENT_STRIPES))
        documents.clear()
        counts.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns), strict=True):
                group, seen = counts[lang][source], set()
                for words in _terms(text):
                    group.update(words)
                    seen.update(words)
                documents[lang].update(seen)
            if sum(len(found) for groups in counts.values() for found in groups.values()) > HELD_COUNTS:
                yield from stripes()
    yield from stripes()


def _merged() -> object:
    """One stripe for each term from stripes sorted by language and term."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for (lang, term), stripes in groupby(rows, key=itemgetter(0, 1)):
            documents, counts = 0, Counter()
            for _, _, n, sources, found in stripes:
                documents += n
                for source, count in zip(sources, found, strict=True):
                    counts[source] += count
            yield lang, term, documents, list(counts), list(counts.values())

    return run


def share(count: int, total: int, kept: int) -> int:
    """A term's smoothed share of a group's terms, in billionths."""
    return 1 + UNIT * (count + PRIOR) // (total + PRIOR * kept)


def _divergences(top: int) -> object:
    """Sums of differences for pairs of sources, and each source's leading terms, from stripes sorted by language and block."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for (lang, block), stripes in groupby(rows, key=itemgetter(0, 1)):
            names = None
            for _, _, term, sources, counts, groups, totals, kept in stripes:
                if names is None:
                    names, whole = groups, sum(totals)
                    place = {name: i for i, name in enumerate(names)}
                    own = range(block * SOURCE_BLOCK, min(len(names), (block + 1) * SOURCE_BLOCK))
                    missing = np.array([share(0, n, kept) for n in totals], np.int64)
                    apart = np.zeros((len(own), len(names)), np.int64)
                    leading = [[] for _ in own]
                    held = np.empty((TERM_BLOCK, len(names)), np.int64)
                    filled = 0
                held[filled] = missing
                usual = share(sum(counts), whole, kept)
                for source, count in zip(sources, counts, strict=True):
                    i = place[source]
                    held[filled, i] = p = share(count, totals[i], kept)
                    if count and p > usual and i in own:
                        leading[i - own.start].append((usual - p, term))
                        if len(leading[i - own.start]) > 64 * top:
                            leading[i - own.start] = heapq.nsmallest(top, leading[i - own.start])
                filled += 1
                if filled == TERM_BLOCK:
                    for i in own:
                        apart[i - own.start] += np.abs(held - held[:, i : i + 1]).sum(axis=0)
                    filled = 0
            for i in own:
                apart[i - own.start] += np.abs(held[:filled] - held[:filled, i : i + 1]).sum(axis=0)
                yield from ((lang, names[i], "pair", names[j], int(n)) for j, n in enumerate(apart[i - own.start]) if i != j)
                yield from ((lang, names[i], "term", term.decode("utf-8", "replace"), -n) for n, term in heapq.nsmallest(top, leading[i - own.start]))

    return run


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set each one off.

    Returns lang, source, part, item, value and rank.  Rows of part `pair` compare a
    source with each other source (item) of its language: value sums the differences
    of their smoothed term shares, in billionths, over all terms that `least`
    documents of the language hold.  Rows of part `term` are the `top` terms whose
    share in the source most exceeds that in the whole language.  Ranks go by value,
    then by item in UTF-8 order.  A null text, language or source counts as empty; a
    language with one source has no pairs.  Repeated documents count each.  An empty
    table gives no rows.  Other columns are ignored.
    """
    text = F.coalesce(docs[text_col].cast("binary"), F.lit(b""))
    rows = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))], text.alias("text"))
    stripes = rows.mapInArrow(_folded, STRIPE)
    # most terms are rare and go before they reach Python
    documents = F.sum("documents").over(Window.partitionBy("lang", "term"))
    by_key = stripes.repartition("lang", "term").withColumn("held", documents).where((F.col("held") >= least) | (F.octet_length("term") == 0)).drop("held")
    merged = settled(map_rows(by_key.sortWithinPartitions("lang", "term"), STRIPE, _merged))

    counts = merged.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c")).groupBy("lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("total"))
    kept = merged.groupBy("lang").agg(F.count_if(F.octet_length("term") > 0).alias("kept"))
    groups = counts.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups")).join(kept, "lang")
    groups = settled(groups.select("lang", F.col("groups.source").alias("groups"), F.col("groups.total").alias("totals"), "kept"))

    block = F.explode(F.sequence(F.lit(0), F.floor((F.size("groups") - 1) / SOURCE_BLOCK).cast("int")))
    compared = merged.where(F.octet_length("term") > 0).join(groups, "lang").select("lang", block.alias("block"), "term", "sources", "counts", "groups", "totals", "kept")
    found = map_rows(compared.sortWithinPartitions("lang", "block"), "lang string, source string, part string, item string, value long", lambda: _divergences(top))
    # sources without a kept term to compare are still apart by 0
    each = groups.select("lang", "groups", F.explode("groups").alias("source"))
    none = each.select("lang", "source", F.lit("pair").alias("part"), F.explode(F.array_remove("groups", F.col("source"))).alias("item"), F.lit(0).cast("long").alias("value"))
    values = found.union(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = values.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
