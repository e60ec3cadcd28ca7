"""Scores of texts that the model has not seen."""

import random

from moodscope.llm import toxicity

# made-up insults in a made-up language
INSULTS = ["zorgli", "brakko", "mupfel"]
WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty you knoll".split()


def prose(seed, insults=0):
    r = random.Random(seed)
    words = [r.choice(WORDS) + str(r.randrange(9)) * r.randrange(2) for _ in range(r.randrange(30, 90))]
    for _ in range(insults):
        words.insert(r.randrange(len(words)), r.choice(INSULTS))
    return " ".join(words) + "."


def test_unseen_abuse_is_told_apart(spark):
    docs = [(i, prose(i, 3 * (i % 4 == 0)), "a", 0.5) for i in range(600)]
    odd = [(1000, None, None, None), (1001, "", None, None), (None, prose(7), None, None), (1002, "You Z0RGLI! br4kko, mupfellll " + prose(8), None, None), (3, docs[3][1], None, None)]
    labels = [(i, int(i % 4 == 0), "x") for i in range(400)] + [(5, None, "x"), (None, 1, "x"), (6, 0, "x"), (9999, 1, "x")]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, score string, features double")
    rows = toxicity.score_toxicity(df, spark.createDataFrame(labels, "doc_id long, toxic int, text string")).collect()
    assert len(rows) == len(docs + odd) and all(0 <= r["score"] <= 1 for r in rows)
    score = {r["doc_id"]: r["score"] for r in rows}
    wrong = [i for i in range(400, 600) if (score[i] >= 0.5) != (i % 4 == 0)]
    assert len(wrong) <= 4 and score[1000] < 0.5 and score[1001] < 0.5 and score[1002] >= 0.5


def test_without_labels_of_both_kinds(spark):
    df = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_toxicity(df, labels).collect()} == {0.0}
    assert toxicity.score_toxicity(df.limit(0), labels.limit(0)).count() == 0


def test_disguises_are_seen_through():
    assert toxicity.bare_words(b"You ID10T, st.u.p1d L@@@zy") == [b"you", b"idiot", b"stupid", b"lazy"]
