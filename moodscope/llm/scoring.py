"""Scoring texts with a log-bilinear language model.

The model predicts a word from the one before it: their vectors meet in a matrix,
and the scores over the frequent words are normalised.  It is trained by
noise-contrastive estimation on the pair counts of the whole training text.  Rarer
words share one place in the model and are told apart by their own counts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import NO_ID, map_arrays, map_rows, restored_id
from moodscope.llm.shared import settled

#: Words with a vector of their own; all others share one.
MODEL_WORDS = 1024
#: Words whose counts every task holds; counts of the rest are joined.
HELD_WORDS = 1 << 18
HELD_BYTES = 64
COUNTER_WORDS = 1 << 18
DIMENSIONS, NOISE, PRIOR, STEPS, RATE, SEED = 32, 10, 50, 200, 0.05, 11
#: Ends every text; white space can't be a word.
END = b"\n"


@dataclass
class LanguageModel:
    """Counts of the training tokens and the normalised log10 table of the frequent ones."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    table: np.ndarray

    @property
    def rest(self) -> int:
        """Smoothed count of all tokens without a vector, unseen ones included."""
        frequent = self.counts[:MODEL_WORDS]
        return int(self.tokens - frequent.sum() + self.distinct - len(frequent) + 1)


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*text.lower().split(), END]


def _counted() -> object:
    def run(rows):
        counts: Counter[bytes] = Counter()
        for (text,) in rows:
            counts.update(tokens(text))
            if len(counts) > COUNTER_WORDS:
                yield from counts.items()
                counts = Counter()
        yield from counts.items()

    return run


def train_by_noise(pairs: np.ndarray) -> np.ndarray:
    """Normalised log10 probabilities [word before, word] from pair counts.

    Noise-contrastive estimation with the word frequencies as noise.  As all
    pairs are counted, the noise term is its exact mean instead of a sample.
    """
    n, total = len(pairs), pairs.sum()
    if not total:
        return np.full((n, n), -np.log10(n))
    noise = ((pairs.sum(axis=0) + 1) / (total + n)).astype(np.float32)
    # every word is also followed by this many draws from the frequencies, which counts for rare ones
    seen = ((pairs + PRIOR * noise) / (total + PRIOR * n)).astype(np.float32)
    expected = NOISE * seen.sum(axis=1, keepdims=True) * noise
    random = np.random.default_rng(SEED)
    weights = [random.normal(0, 0.1, (n, DIMENSIONS)), np.eye(DIMENSIONS), random.normal(0, 0.1, (n, DIMENSIONS)), np.log(noise)]
    weights = [w.astype(np.float32) for w in weights]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        before, meet, words, bias = weights
        scores = before @ meet @ words.T + bias
        real = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - scores, -60, 60)))
        slope = seen * (1 - real) - expected * real
        slopes = [slope @ words @ meet.T, before.T @ slope @ words, slope.T @ before @ meet, slope.sum(axis=0)]
        for i, g in enumerate(slopes):
            mean[i] += 0.1 * (g - mean[i])
            square[i] += 0.001 * (g * g - square[i])
            rate = RATE * (1 - step / (STEPS + 1))
            weights[i] = weights[i] + rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-10)
    before, meet, words, bias = weights
    scores = before @ meet @ words.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def learn(docs: DataFrame, text_col: str = "text") -> tuple[LanguageModel, DataFrame]:
    """The model of all texts, and the count of every word (columns word, c).

    A null text counts as empty.  Without any text the model knows no word.
    """
    texts = docs.select(F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"))
    counts = settled(map_rows(texts, "word binary, c long", _counted).groupBy("word").agg(F.sum("c").alias("c")))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    held = counts.where(F.octet_length("word") <= HELD_BYTES).orderBy(F.desc("c"), "word").limit(HELD_WORDS).toArrow()
    words = held["word"].to_pylist()
    index = {w: i for i, w in enumerate(words[:MODEL_WORDS])}
    size = len(index) + 1

    def start():
        def run(rows):
            pairs = np.zeros(size * size, np.int64)
            for (text,) in rows:
                places = np.fromiter(map(index.get, tokens(text), repeat(size - 1)), np.int64)
                codes, n = np.unique(np.concatenate(([index.get(END, size - 1)], places[:-1])) * size + places, return_counts=True)
                pairs[codes] += n
            some = np.flatnonzero(pairs)
            yield some, pairs[some]

        return run

    sums = map_arrays(texts, "pair long, n long", start).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    return LanguageModel(words, held["c"].to_numpy().astype(np.int64), total, distinct, train_by_noise(pairs.reshape(size, size)).astype(np.float32)), counts


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every text under the model, beside that of smoothed word frequencies.

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score and
    score, one row per input row.  A null text is an end alone.  Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    base_total, rest_total = np.log10(model.tokens + model.distinct + 1), np.log10(model.rest)

    def start():
        model = shared.value
        index = {w: i for i, w in enumerate(model.words)}
        own = np.log10(model.counts + 1)
        last = len(model.table) - 1
        first = min(index.get(END, last), last)

        def run(rows):
            for row, key, text in rows:
                found = tokens(text)
                at = np.fromiter(map(index.get, found, repeat(-1)), np.int64, len(found))
                places = np.where((at < 0) | (at > last), last, at)
                held = own[at[at >= 0]]
                score = float(model.table[np.concatenate(([first], places[:-1])), places].sum(dtype=np.float64))
                score += float(own[at[at >= last]].sum()) - rest_total * int((places == last).sum())
                # a row for the text, under a name that is no word, and one for each word that isn't held here
                yield row, key, b"\n%d" % row, 0, len(found), len(held), float(held.sum()) - base_total * len(found), score
                for word, n in Counter(found[i] for i in np.flatnonzero(at < 0)).items():
                    yield row, key, word, n, 0, 0, 0.0, 0.0

        return run

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("key"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"))
    parts = map_rows(numbered, "row long, key long, word binary, n long, n_tokens long, n_known long, base double, score double", start)
    count = F.coalesce("c", F.lit(0))
    own = F.col("n") * F.log10(count + 1)
    return parts.join(counts, "word", "left").groupBy("row").agg(
        F.max("key").alias("key"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + own).alias("base_score"), F.sum(F.col("score") + own).alias("score"),
    ).select(restored_id().alias("doc_id"), "n_tokens", "n_known", "base_score", "score")
