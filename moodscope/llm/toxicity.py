"""Scoring texts for abuse with boosted trees over a few dense features.

Words of abuse are learned from labelled texts, with a test of significance.  Each
text then becomes a handful of rates: how dense those words are, how close they
stand to a word that addresses the reader, how many are disguised, and how much of
the text is capitals or punctuation.  Trees are boosted on these, and an isotonic
curve fitted to other labelled texts turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import map_rows
from moodscope.llm.shared import settled

#: Labelled texts of each class that the model is fitted to, at most; which ones depends on their ids alone.
MOST_TEXTS = 20_000
#: Words of abuse in the model, the most telling ones first, and texts that hold one, at least.
MOST_WORDS, LEAST_TEXTS = 2000, 4
#: One labelled text in this many shapes the isotonic curve instead of the trees.
CURVE_SHARE = 4
TREES, DEPTH, RATE, SEED = 30, 3, 0.2, 3
#: Words between an insult and the reader's pronoun, at most.
NEAR = 5
#: Bytes of a text looked at together.
PIECE = 1 << 20

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine deinen ihr euch
    tu toi te ton ta tes vous votre vos tú ti tus usted ustedes""".split()
#: Characters that stand in for letters, and the letters.
DISGUISES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ01345789@$!|", b"abcdefghijklmnopqrstuvwxyzoieastbgasil")
MARKS = b"\"#%&'()*+,-./:;<=>?[\\]^_`{}~"
PUNCTUATION = b"!$@|" + MARKS
CAPITALS = bytes(range(65, 91))
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
DRAWN_OUT = re.compile(rb"([a-z])\1\1+")


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces that end at white space where there is some."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def bare_words(text: bytes) -> list[bytes]:
    """Words in lower case without their disguise: punctuation goes, digits and signs become the letters they stand for."""
    return DRAWN_OUT.sub(rb"\1", text.translate(DISGUISES, MARKS)).split()


def features(text: bytes, weights: dict[bytes, float]) -> list[float]:
    """The dense features of a text under the weights of words of abuse."""
    words = hits = plain = 0
    total = near = 0.0
    kinds: set[bytes] = set()
    for piece in _pieces(text):
        found = bare_words(piece)
        weighed = np.fromiter(map(weights.get, found, repeat(0.0)), np.float64, len(found))
        words += len(found)
        at = np.flatnonzero(weighed)
        if len(at):
            hits += len(at)
            total += float(weighed[at].sum())
            kinds.update(found[i] for i in at)
            plain += sum(map(weights.__contains__, piece.translate(LETTERS).split()))
            near += float(sum(weighed[i] for i in at if not _READER.isdisjoint(found[max(0, i - NEAR) : i + NEAR + 1])))
    size, count = max(1, len(text)), max(1, words)

    def rate(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / size

    return [
        total / count, hits / count, total, float(len(kinds)), near / count, near, max(0, hits - plain) / count,
        rate(CAPITALS), rate(PUNCTUATION), rate(b"!?"), rate(b"0123456789"), math.log1p(words),
    ]


_READER = frozenset(w.encode() for w in SECOND_PERSON)


def _chosen(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """key and toxic of the labelled texts that the model is fitted to; so few that every task can hold them."""
    known = labels.groupBy(labels[id_col].cast("long").alias("key")).agg(F.max(labels[label_col].cast("int")).alias("toxic")).where("key is not null")
    some = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("key"), "key").limit(MOST_TEXTS) for label in (0, 1)]
    return settled(some[0].union(some[1]).coalesce(1))


def learn_words(labelled: DataFrame) -> dict[bytes, float]:
    """Weights of the words that abusive texts (columns text, toxic) hold far more often than others.

    A word's weight is the logarithm of how much more often.  It counts if chance
    would hardly bring about one such word among all that were seen.
    """

    def start():
        def run(rows):
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in rows:
                counts[toxic].update({w for piece in _pieces(text) for w in bare_words(piece)})
            for word in counts[1]:
                yield word, counts[1][word], counts[0][word]
            for word in counts[0].keys() - counts[1].keys():
                yield word, 0, counts[0][word]

        return run

    n_bad, n_good = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_bad or not n_good:
        return {}
    seen = map_rows(labelled.select("text", "toxic"), "word binary, bad long, good long", start).groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    seen = settled(seen)
    bad, good, share = F.col("bad"), F.col("good"), n_bad / (n_bad + n_good)
    held = bad + good
    # log-likelihood ratio of the word's own share of abusive texts against the usual one
    evidence = 2 * (bad * F.log(bad / held / share) + F.when(good > 0, good * F.log(good / held / (1 - share))).otherwise(0))
    weight = F.log((bad + 0.5) / (n_bad + 1)) - F.log((good + 0.5) / (n_good + 1))
    telling = seen.where(bad >= LEAST_TEXTS).select("word", weight.alias("weight"), evidence.alias("evidence"))
    telling = telling.where((F.col("weight") > 0) & (F.col("evidence") > 2 * math.log(max(1, seen.count())) + 4))
    return {bytes(r["word"]): r["weight"] for r in telling.orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """How likely each text is abusive, as the labels (by document id) mark it.

    Returns doc_id and score (0 to 1), one row per input row.  The model is fitted to
    MOST_TEXTS labelled texts of each class at most; every text is scored whole.  A
    null text counts as empty.  Labels without an id or a value are ignored, and an
    id with several labels counts as abusive if one of them says so.  Without labelled
    texts of both classes the score is the share of abusive ones, or 0.  Other columns
    are ignored.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[id_col].cast("long").alias("key"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"))
    chosen = _chosen(labels, id_col, label_col)
    labelled = texts.join(F.broadcast(chosen), "key").select("key", "text", "toxic")
    weights = learn_words(labelled)

    def start():
        def run(rows):
            for doc_id, key, text in rows:
                yield doc_id, key, features(text, weights)

        return run

    measured = settled(map_rows(texts, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, key long, found array<double>", start))
    measured = measured.select("doc_id", "key", array_to_vector("found").alias("features"))
    known = measured.join(F.broadcast(chosen), "key").select("features", "toxic", (F.pmod(F.xxhash64("key", F.lit(SEED)), F.lit(CURVE_SHARE)) == 0).alias("curve"))
    known = settled(known.coalesce(4))
    counts = {(r["curve"], r["toxic"]): r["count"] for r in known.groupBy("curve", "toxic").count().collect()}
    if not counts.get((False, 0)) or not counts.get((False, 1)):
        bad = sum(n for (_, toxic), n in counts.items() if toxic)
        return measured.select("doc_id", F.lit(bad / max(1, sum(counts.values()))).alias("score"))
    trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=RATE, seed=SEED).fit(known.where("not curve"))
    # with too few texts for a curve of their own, all of them shape it
    apart = known.where("curve") if min(counts.get((True, 0), 0), counts.get((True, 1), 0)) >= LEAST_TEXTS else known
    curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="toxic", predictionCol="score").fit(trees.transform(apart).drop("prediction"))
    return curve.transform(trees.transform(measured)).select("doc_id", "score")
