"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm import automata, bpe, codes, decontamination, divergence, language, licences, neardup, quality, scoring, suffixes, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_spec(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the 50k byte-level BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _bucket(n: int) -> F.Column:
    """A fixed bucket of a document by its id, for holding texts out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def bpe_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return bpe.token_digests(_table(spark, folder, "documents"), tokenizer_spec())


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License texts and notices found in the documents."""
    return licences.scan_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = _table(spark, folder, "documents")
    prototypes = language.learn_languages(docs.where(_bucket(3) != 1))
    found = language.identify_language(docs, prototypes)
    return found.select("doc_id", (_bucket(3) == 1).alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document.

    Words of abuse are learned from the two thirds of the labels that are not held out.
    """
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_bucket(3) != 1)
    insults = quality.learn_insults(quality.labelled_texts(docs, labels))
    entries = quality.apply_policy(quality.ledger(docs, insults=insults), "v1")
    base = F.col("failed").bitwiseAND(F.lit(quality.policy_mask("base"))) != 0
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return entries.select(*first, base.alias("base_failed"), "kept", "n_upper", "n_lines", "n_insults", "failed")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because a 100-byte string repeats, and a digest of the rest."""
    cleaned = suffixes.without_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one has the passage, and a digest of the rest."""
    cleaned = automata.without_held_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model score of every document; one bucket in seven is held out of training."""
    docs = _table(spark, folder, "documents")
    model, counts = scoring.learn(docs.where(_bucket(7) != 2))
    scored = scoring.score_texts(docs, model, counts)
    return scored.select("doc_id", (_bucket(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for every vector of the embeddings, and what it loses."""
    return codes.compress_vectors(_table(spark, folder, "embeddings"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is abusive; one bucket in five is held out of learning."""
    labels = _table(spark, folder, "labels").where(_bucket(5) != 0)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (_bucket(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
