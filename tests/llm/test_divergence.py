"""Divergence of sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

from moodscope.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, counts string"


def plain(docs, least, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    rows = []
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = [s for of, s in counts if of == lang]
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[r][t]) for t in kept), r.encode(), r) for r in sources if r != s]
            terms = [(whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(rows)


def test_divergences_match_plain_counting(spark):
    r = random.Random(2)
    words = "Amber birch's cedar-delta ember FJORD grève Ünder élan x1y _ 漢字 inlet".split()
    docs = [(i, " ".join(r.choices(words, k=r.randrange(60))), r.choice(("en", "en", "fr", None)), r.choice(("a", "b", "é", None)), "t", "c") for i in range(300)]
    docs += [(900, None, "en", "only", "", ""), (901, "", "xx", "a", "", ""), (902, "\x7f12", "xx", "b", "", ""), (903, "lone", "yy", "a", "", "")]
    docs += docs[:5]
    df = spark.createDataFrame(docs, SCHEMA).repartition(6)
    assert sorted(map(tuple, divergence.source_divergence(df, least=20, top=3).collect())) == plain(docs, 20, 3)


def test_many_sources_and_small_tasks(spark):
    r = random.Random(3)
    docs = [(i, " ".join(r.choices("ash bay cod dew elm fir".split(), k=9)), "en", f"s{i % 300}", "", "") for i in range(900)]
    got = divergence.source_divergence(spark.createDataFrame(docs, SCHEMA), least=2, top=2)
    assert sorted(map(tuple, got.collect())) == plain(docs, 2, 2)


def test_long_texts_are_split_between_terms():
    text = b"Sea Salt " * 300_000
    parts = list(divergence._terms(text))
    assert len(parts) > 1 and Counter(w for p in parts for w in p) == {b"sea": 300_000, b"salt": 300_000}


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
