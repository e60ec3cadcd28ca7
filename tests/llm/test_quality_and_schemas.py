"""Quality measurements against plain Python, and arguments against JSON schemas."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodscope.llm import quality
from moodscope.llm.chat import fits

ODD = [None, "", " \n\t ", "a", "a b c d e f g h i", "x y x y x y x y x y x y", "A\n\nA\n A\nb\x0bc", "é ñ 漢字 so # $%\n# $%\n", "same " * 300, "\x00 nul ퟿"]


def measured(text):
    """Words, their characters, symbols, lines seen before, and words in 5-word windows that occur twice."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measurements_match_plain_python(spark):
    r = random.Random(5)
    texts = ODD + [" ".join(r.choice("abc") for _ in range(r.randint(1, 60))) + r.choice(["", "\nab\nab", " <b>"]) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    entries = quality.apply_policy(quality.ledger(df), "v1")
    rows = entries.collect()
    got = {e["doc_id"]: (e["n_words"], e["word_chars"], e["n_symbols"], e["n_dup_lines"], e["n_repeat_words"]) for e in rows}
    assert got == {i: measured(t) for i, t in enumerate(texts)}
    # a condition on the verdict gives the same rows, and doesn't measure a text once more
    for kept in (True, False):
        chosen = entries.where(F.col("kept") == kept)
        assert {e["doc_id"] for e in chosen.collect()} == {e["doc_id"] for e in rows if e["kept"] == kept}
        plan = chosen._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_count") == entries._jdf.queryExecution().optimizedPlan().toString().count("regexp_count")
    assert quality.ledger(df.limit(0)).count() == 0


def test_without_labels_no_words_are_learned(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, toxic int")
    assert quality.learn_insults(quality.labelled_texts(docs, labels)) == {}
    assert quality.ledger(docs, insults={}).agg(F.sum("n_insults")).first()[0] == 0


@pytest.mark.parametrize(("value", "schema", "right"), [
    ({"x": None}, {"properties": {"x": {"type": ["string", "null"]}}}, True), ({"x": 1}, {"properties": {"x": {"type": ["string", "null"]}}}, False),
    ({"x": None}, {"properties": {"x": {"type": "null"}}}, True), ({"x": 1}, True, True), ({"x": 1}, False, False), ({"x": 1}, None, False), ({"x": 1}, {}, True),
    ({"y": 1}, {"properties": {"x": {}}, "additionalProperties": False}, False), ({"y": 1}, {"properties": {"x": {}}}, True), ({}, {"required": ["x"]}, False),
    ({"x": "c"}, {"properties": {"x": {"enum": ["a", "b"]}}}, False), ({"x": True}, {"properties": {"x": {"enum": [1]}}}, False), ({"x": "a"}, {"properties": {"x": {"const": "a"}}}, True),
    ({"x": [1, "a"]}, {"properties": {"x": {"type": "array", "items": {"type": "integer"}}}}, False), ({"x": [1, 2.0]}, {"properties": {"x": {"type": "array", "items": {"type": "integer"}}}}, True),
    ({"x": True}, {"properties": {"x": {"type": "number"}}}, False), ({"x": 1.5}, {"properties": {"x": {"type": "integer"}}}, False), ({"x": {"$result": "a"}}, {"properties": {"x": {"type": "integer"}}}, True),
    ({"x": {"y": 1}}, {"properties": {"x": {"properties": {"y": {"type": "string"}}}}}, False), ({"x": 1}, {"properties": {"x": {"type": "unheard-of"}}}, False),
    ({"x": 1}, {"required": True}, False), ({"x": 1}, {"properties": ["x"]}, False), ({"x": 1}, {"required": [["x"]]}, False),
])
def test_schemas(value, schema, right):
    assert fits(value, schema) is right
