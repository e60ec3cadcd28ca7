"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import math
import os
import random
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from moodscope.llm import automata, bpe, decontamination, jobs, language, licences, neardup, quality, scoring, suffixes
from moodscope.llm.chat import link_tool_calls

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl quartz river stone tidal".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(n))


SHARED = prose(99, 40)
BASE = prose(1, 120)
ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace("amber", "AMBER") + " tail"), (4, prose(2, 60) + " " + SHARED + " " + prose(3, 50)),
    (5, SHARED + " é " + prose(4, 30) + SHARED), (6, None), (7, ""), (8, "a" * 3000), (9, "two words"), (9, "two words"), (None, BASE), (10, " \n\t "), (11, prose(5, 9000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    # columns named like the operators' own must not get in the way
    return spark.createDataFrame([(i, t, None, "s", 1, "x", "y") for i, t in ROWS], "doc_id long, text string, lang string, source string, n_chars long, kept string, key string")


def order(i):
    return 1 << 63 if i is None else i


def cover(items, size, earlier):
    seen, out = {}, {}
    for i, units in sorted(items, key=lambda x: order(x[0])):
        gone = [False] * len(units)
        for k in range(len(units) - size + 1):
            w = tuple(units[k : k + size])
            if w in seen and earlier(seen[w], order(i), k):
                gone[k : k + size] = [True] * size
            seen.setdefault(w, (order(i), k))
        out.setdefault((i, len(units)), sum(gone))
    return out


def test_repeated_bytes_match_brute_force(docs):
    got = {(r["doc_id"], r["n_bytes"]): r["n_removed"] for r in suffixes.without_repeats(docs).collect()}
    assert got == cover([(i, (t or "").encode()) for i, t in dict.fromkeys(ROWS)], 100, lambda *_: True)


def test_held_passages_match_brute_force(docs):
    got = {(r["doc_id"], r["n_words"]): r["n_removed"] for r in automata.without_held_passages(docs).collect()}
    assert got == cover([(i, (t or "").encode().split()) for i, t in dict.fromkeys(ROWS)], 13, lambda first, i, _: first[0] < i)


def test_texts_that_share_an_id_stay_apart(spark, scratch):
    texts = [(3, prose(60, 900)), (3, prose(61, 60) + SHARED), (None, prose(62, 700)), (None, SHARED + prose(63, 50)), (None, BASE), (1, BASE)]
    df = spark.createDataFrame(texts * 2, "doc_id long, text string").coalesce(1)
    numbers = sorted(texts, key=lambda r: (order(r[0]), hashlib.sha256(r[1].encode()).hexdigest()))
    for found, units, size, earlier in [
        (suffixes.without_repeats(df), str.encode, 100, lambda *_: True),
        (automata.without_held_passages(df), lambda t: t.encode().split(), 13, lambda first, i, _: first[0] < i),
    ]:
        want = cover([(n, units(t)) for n, (_, t) in enumerate(numbers)], size, earlier)
        assert sorted((order(r[0]), r[1], r["n_removed"]) for r in found.collect()) == sorted((order(numbers[n][0]), length, gone) for (n, length), gone in want.items() for _ in "12")

    spark.createDataFrame([(1, prose(62, 700)[:300])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = df.selectExpr("doc_id", "text", "'en' lang", "'s' source", "length(text) n_chars")
    for stage, gone in [(corpus_pipeline.identify, []), (corpus_pipeline.drop_near_duplicates, [(None, BASE)]), (corpus_pipeline.drop_benchmark_leaks, [texts[2]])]:
        assert {(r["doc_id"], r["text"]) for r in stage(spark, rows, scratch).collect()} == set(texts) - set(gone)
    left = {(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_repeated_text(spark, rows, scratch).collect()}
    assert {texts[0], texts[1], texts[2], texts[5]} <= left and len(left) == 5


def test_suffix_sort_orders_windows():
    data = np.frombuffer(bytes(random.Random(3).choices(b"ab", k=700)) + b"b" * 300, np.uint8)
    starts = np.arange(900)
    group = starts // 300
    from moodscope.llm.rolling import prefix_hashes

    got = suffixes.sort_suffixes(data, prefix_hashes(data), starts, group)
    assert got.tolist() == sorted(range(900), key=lambda i: (group[i], data[i : i + 100].tobytes(), i))


def test_near_duplicates_match_brute_force(docs):
    sets = {i: set(neardup.shingle_set((t or "").encode()).tolist()) for i, t in ROWS if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    rows = neardup.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == root
    assert [(r["component_id"], r["kept"]) for r in rows if r["doc_id"] is None] == [(1, False)]


def test_signatures_miss_fewer_links_than_bands():
    n, similar = neardup.BANDS * neardup.ROWS, neardup.SIMILAR_PERCENT / 100
    missed = sum(math.comb(n, k) * similar**k * (1 - similar) ** (n - k) for k in range(n) if k / n < neardup.LEAST_AGREEMENT)
    assert missed < (1 - similar**neardup.ROWS) ** neardup.BANDS


def test_bpe_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, other = bpe.BytePairEncoder(jobs.tokenizer_spec(path)), Tokenizer.from_file(path)
    r = random.Random(4)
    texts = [t or "" for _, t in ROWS] + ["<|endoftext|> it's  we'll\u0085x", "=-" * 4000, "".join(r.choice("the ing\n é漢😀") for _ in range(5000))]
    for text in texts:
        ids = other.encode(text, add_special_tokens=False).ids
        assert list(array("I", b"".join(own.encode(text)))) == ids
        assert "".join(own.decode(own.encode(text))) == other.decode(ids, skip_special_tokens=False)


def test_decontamination_finds_edited_items(spark, docs):
    item = prose(50, 25)
    edited = item.replace("a", "o", 3)
    rows = spark.createDataFrame([(1, "x " + edited + " y"), (2, prose(51, 200)), (3, None), (4, item.upper())], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "short")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(rows, bench).collect()) == [(1, 7), (4, 7)]
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    tongues = {"en": "the and of thing with", "fr": "le été où çà près", "de": "der über straße und nicht"}
    rows = [(i, " ".join(random.Random(i).choices(tongues[lang].split(), k=12)), lang) for i, lang in enumerate(list(tongues) * 8)]
    df = spark.createDataFrame([*rows, (90, "12 !!", None), (91, None, "en")], "doc_id long, text string, lang string")
    found = language.identify_language(df, language.learn_languages(df.where("doc_id < 12")))
    got = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert got == {i: lang for i, _, lang in rows} | {90: "und", 91: "und"}


def test_quality_rules(spark):
    line = "one two three four five six"
    df = spark.createDataFrame([(1, prose(6, 40)), (2, f"{line}\n{line}\n{line}"), (3, None), (4, prose(7, 30) + " you idiot")], "doc_id long, text string")
    entries = quality.ledger(df)
    got = {r["doc_id"]: r for r in quality.apply_policy(entries, "v1").collect()}
    assert (got[2]["n_dup_lines"], got[2]["n_repeat_words"]) == (2, 18)
    assert [got[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablations(entries, "v1").collect()}["insults"] == (1, 1)


def test_licences(spark):
    df = spark.createDataFrame([(1, "Copyright 2020 X\nReleased under the MIT Licence!"), (2, "text\nLicensed under CC BY-NC 4.0.\nmore"), (3, None)], "doc_id long, text string")
    got = licences.scan_licences(df, licences.known_licences(spark)).collect()
    assert {(r["doc_id"], r["part"], r["licence_id"]) for r in got} == {(1, "document", "MIT"), (1, "line", "MIT"), (2, "line", "CC-BY-NC-4.0")}


def test_insults_are_learned_and_weighed(spark):
    # made-up words of abuse in a made-up language
    rows = [(i, prose(i, 60) + (" Zorgli, brakko!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(100, 260)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    insults = quality.learn_insults(labelled.where("doc_id < 220"))
    assert set(insults) == {"zorgli", "brakko"}
    long = spark.createDataFrame([(1, prose(8, 900) + " brakko"), (2, prose(9, 900) + " trash")], "doc_id long, text string")
    failed = F.col("failed").bitwiseAND(64) != 0
    got = quality.ledger(labelled.where("doc_id >= 220").select("doc_id", "text").union(long), insults=insults).where(failed).collect()
    assert {r["doc_id"] for r in got} == set(range(220, 260, 4))
    assert quality.ledger(long).where(failed).count() == 0


def test_full_licence_texts(spark):
    texts = {name: text for name, text in licences.standard_texts() if len(text) > 500}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(texts)
    mit = next(text for name, text in licences.KNOWN_TEXTS if name == "MIT" and len(text) > 500)
    gpl = next(text for name, text in licences.standard_texts() if name == "GPL-3.0-only" and "How to Apply" in text)
    bsd = next(text for name, text in licences.standard_texts() if name == "BSD-3-Clause" and "copyright holder" in text)
    rows = [
        (1, "MIT License\n\nCopyright (c) 2020 X\n\n" + mit.replace("conditions: ", "conditions:\n\n")), (2, gpl), (3, gpl[: gpl.index("How to Apply")].rstrip()),
        (4, "Copyright (c) 2020, X\nAll rights reserved.\n\n" + bsd), (5, "All rights reserved by the MIT License"),
    ]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).where("part = 'document'").collect()
    assert sorted((r["doc_id"], r["licence_id"]) for r in got) == [(1, "MIT"), (2, "GPL-3.0-only"), (3, "GPL-3.0-only"), (4, "BSD-3-Clause")]


def test_scores_are_normalised(docs):
    pairs = np.random.default_rng(1).integers(0, 9, (12, 12)).astype(float)
    assert np.allclose((10.0 ** scoring.train_by_noise(pairs)).sum(axis=1), 1, atol=1e-4)
    model, counts = scoring.learn(docs)
    rows = scoring.score_texts(docs, model, counts).collect()
    assert len(rows) == len(ROWS) and all(r["score"] <= 0 and r["n_known"] == r["n_tokens"] for r in rows)


def test_chat_links(spark):
    rows = [  # made-up calls: b needs a's result, c has none
        ("k", 1, "assistant", None, "b", "sum", '{"x":{"$result":"a"}}'), ("k", 2, "assistant", None, "a", "sum", '{"x":1}'),
        ("k", 3, "tool", "2", "b", None, None), ("k", 4, "tool", "1", "a", None, None), ("k", 5, "assistant", None, "c", "sum", '{"x":"no"}'), (None, None, "tool", None, None, None, None),
    ]
    tools = spark.createDataFrame([("sum", '{"properties":{"x":{"type":"integer"}},"required":["x"]}')], "tool string, parameters string")
    got = link_tool_calls(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string, call_id string, tool string, arguments string"), tools).collect()
    ordered = sorted((r for r in got if r["conv_id"]), key=lambda r: (r["place"], r["depth"], r["step"], r["turn"]))
    assert [(r["turn"], r["problem"]) for r in ordered] == [(2, None), (4, None), (1, None), (3, None), (5, "no_result")]


def test_pipeline_stages_keep_clean_documents(spark, docs, scratch):
    spark.createDataFrame([(1, SHARED)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {1, 8, 9, 11} <= ids and not ids & {2, 3, 4, None}
    assert docs.where(F.lit(False)).count() == 0
