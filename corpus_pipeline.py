"""From raw documents to a tokenized training corpus.

Five stages, each over all that the one before kept: language identification,
near-duplicate removal, repeated-text removal, benchmark decontamination and BPE.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm import jobs
from moodscope.llm.batches import numbered
from moodscope.llm.bpe import encode_documents
from moodscope.llm.decontamination import benchmark_leaks
from moodscope.llm.language import UNDETERMINED, identify_language, learn_languages
from moodscope.llm.neardup import near_duplicates
from moodscope.llm.shared import checkpoint_folder
from moodscope.llm.suffixes import without_repeats


def _same(docs: DataFrame, found: DataFrame) -> F.Column:
    """Joins results to numbered documents, a null number included."""
    return docs["_number"].eqNullSafe(found["_id"])


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills in a missing lang and drops texts that are in no language.

    Without any labelled text there are no languages to tell apart, and all stay.
    """
    prototypes = learn_languages(docs)
    if not prototypes:
        return docs
    each = numbered(docs)
    found = identify_language(each, prototypes, "_number").where(F.col("lang_pred") != UNDETERMINED)
    found = found.groupBy(F.col("doc_id").alias("_id")).agg(F.min("lang_pred").alias("_lang"))
    return each.join(found, _same(each, found)).withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    each = numbered(docs)
    kept = near_duplicates(each, "_number").where("kept").select(F.col("doc_id").alias("_id"))
    return each.join(kept, _same(each, kept), "left_semi").select(docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts text that repeats earlier text; a document with nothing left goes."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    # a cut may leave part of a character behind, which goes too
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = without_repeats(docs, others=others).select(text.alias("text"), *[F.col("others")[c].alias(c) for c in others])
    return cut.where("text <> ''").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    each = numbered(docs)
    leaks = benchmark_leaks(each, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "_number")
    leaks = leaks.select(F.col("doc_id").alias("_id"))
    return each.join(leaks, _same(each, leaks), "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    coded = encode_documents(docs, jobs.tokenizer_spec())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", identify),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("tokenize", tokenize),
]


def _forget(spark: SparkSession, folder: str) -> None:
    """Deletes a stage's copy of the corpus once the next stage is written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder and read again.

    Only the last stage's table stays.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    before = None
    for name, stage in STAGES:
        written = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(written)
        if before:
            _forget(spark, before)
        docs, before = spark.read.parquet(written), written
    return docs
