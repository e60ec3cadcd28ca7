"""Quality rules as a ledger of failure bits.

Each rule is evaluated once per document and leaves its measurement and one bit.
Policies are versioned sets of rules applied to those bits, so a changed policy,
or the effect of leaving a rule out, needs no second look at the texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.llm.shared import settled

SYMBOLS = "[#*$%&|<>]"
SPACES = "\t\n\x0b\x0c\r "
#: Words of abuse for use without labelled texts.
INSULTS = ["clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless"]
#: Weight of a word of abuse: how much more often abusive texts hold it than others, as a natural logarithm.
USUAL_WEIGHT = 7
#: A word counts from this weight on, and in so many abusive texts at least.
LEAST_WEIGHT, LEAST_TEXTS = 3, 3
#: Labelled texts of each class that words are learned from, and words kept, at most; which texts depends on their ids alone.
MOST_TEXTS, MOST_WORDS = 20_000, 500


@dataclass(frozen=True)
class Rule:
    """A rule's bit, its name and when it fails, over the measurements."""

    bit: int
    name: str
    fails: str


#: A bit keeps its meaning for good; new rules take new bits.
RULES = [
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > 3 * n_words"),
    Rule(3, "upper_case", "2 * n_upper > word_chars and word_chars > 0"),
    Rule(4, "word_length", "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)"),
    Rule(5, "repeated_lines", "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines"),
    Rule(6, "insults", "20 * insult_weight > n_words"),
]

#: The rules of each policy version.
POLICIES = {
    "base": ["too_few_words", "repeated_words"],
    "v1": ["too_few_words", "repeated_words", "symbols", "upper_case", "word_length", "repeated_lines", "insults"],
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << r.bit for r in RULES if r.name in POLICIES[policy])


def _repeated_words(texts: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside a 5-word window that the text has twice or more.

    Only texts with fewer distinct window digests than windows are looked at
    further.  There the windows are sorted by digest, which makes equal ones
    neighbours; starts of repeated windows then go back in text order, and each
    adds the words up to the next start, five at most.
    """
    hashed = texts.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    shifted = [F.slice("word_hashes", 1 + by, F.greatest(F.size("word_hashes") - 4, F.lit(0))).alias(f"w{by}") for by in range(5)]
    hashed = hashed.withColumn("hashes", F.transform(F.arrays_zip(*shifted), lambda five: F.xxhash64(five)))
    windows = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), windows))
    # transform, as a plain windows.h would be worked out anew for each window
    ordered = ordered.withColumn("sorted", F.transform("windows", lambda w: w["h"]))

    def repeated(window: Column, at: Column) -> Column:
        return F.coalesce(F.get("sorted", at - 1) == window["h"], F.lit(False)) | F.coalesce(F.get("sorted", at + 1) == window["h"], F.lit(False))

    starts = ordered.withColumn("starts", F.sort_array(F.transform(F.filter("windows", repeated), lambda w: w["i"])))
    steps = F.transform("starts", lambda start, at: F.least(F.lit(5), F.coalesce(F.get("starts", at + 1) - start, F.lit(5))))
    covered = F.aggregate(steps, F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("word_hashes", "hashes", "windows", "sorted", "starts")


def _letter_runs(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{M}]+")


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """text and toxic of the labelled documents to learn from.

    Their ids are few enough to be sent to every task, so the texts aren't shuffled.
    """
    known = labels.select(labels[id_col].alias("_id"), labels[label_col].alias("toxic")).dropna()
    one, two = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(MOST_TEXTS) for label in (0, 1))
    return docs.join(F.broadcast(one.union(two)), docs[id_col] == F.col("_id")).select(docs[text_col].alias("text"), "toxic")


def learn_insults(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> dict[str, int]:
    """Weights of the words that set abusive texts (label 1) apart from others (label 0).

    A word counts if chance would hardly bring about one such word among all that
    were seen, so the words don't become more with the texts; of too many, those with
    the best evidence stay.
    """
    texts = labelled.select((labelled[label_col] == 1).alias("bad"), labelled[text_col].alias("text")).where("bad is not null")
    words = texts.select("bad", F.explode(F.array_distinct(_letter_runs(F.col("text")))).alias("word"))
    # every text has the empty word once more, which counts the texts
    words = words.where("word <> ''").union(texts.select("bad", F.lit("")))
    counts = settled(words.groupBy("word").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    total = counts.where("word = ''").first()
    if not total or not total["bad"] or not total["good"]:
        return {}
    n_bad, n_good = total["bad"], total["good"]
    bad, good, share = F.col("bad"), F.col("good"), n_bad / (n_bad + n_good)
    # log-likelihood ratio of the word's own share of abusive texts against the usual one
    evidence = 2 * (bad * F.ln(bad / (bad + good) / share) + F.when(good > 0, good * F.ln(good / (bad + good) / (1 - share))).otherwise(0))
    weight = F.round(F.ln((bad + 0.5) / (n_bad + 1)) - F.ln((good + 0.5) / (n_good + 1))).cast("int")
    telling = counts.where((bad >= LEAST_TEXTS) & (F.col("word") != "")).select("word", weight.alias("weight"), evidence.alias("evidence"))
    telling = telling.where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") > 2 * math.log(counts.count())))
    return {r["word"]: r["weight"] for r in telling.orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).collect()}


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", insults: dict[str, int] | None = None) -> DataFrame:
    """Measurements and failure bits of every text, one row per input row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_upper, n_lines, n_insults, insult_weight and failed (bit i: rule i fails).  A
    null text has no words.  insults are words of abuse and their weights, as from
    learn_insults; without them a short English list serves.  Other columns are ignored.
    """
    weights = dict.fromkeys(INSULTS, USUAL_WEIGHT) if insults is None else insults
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    split = texts.select(
        "doc_id", "text",
        F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0).alias("lines"),
    )
    measured = _repeated_words(split).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        F.filter(_letter_runs(F.col("text")), lambda w: w.isin(list(weights))).alias("insults"),
    )

    def weighing(k: int) -> Column:
        return F.size(F.filter("insults", lambda w: w.isin([x for x in weights if weights[x] == k]))) * k

    by_weight = [weighing(k) for k in sorted(set(weights.values()))]
    measured = measured.withColumns({"n_insults": F.size("insults").cast("long"), "insult_weight": reduce(add, by_weight, F.lit(0)).cast("long")}).drop("insults")
    # filters on a generator's output stay above it, so no condition makes Spark measure a text again
    measured = measured.select("doc_id", F.inline(F.array(F.struct(*[c for c in measured.columns if c != "doc_id"]))))
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)) for r in RULES]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def apply_policy(entries: DataFrame, policy: str) -> DataFrame:
    """Adds kept: whether a ledger entry fails none of the policy's rules."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, n_failed, and n_only (texts that no other rule rejects)."""
    mask = policy_mask(policy)
    by_bits = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = [r for r in RULES if r.name in POLICIES[policy]]
    each = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules]))
    return by_bits.select("bits", "count", each.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only"),
    )
