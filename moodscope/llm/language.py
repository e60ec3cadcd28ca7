"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector binds
(multiplies) its letters' vectors, each rotated by its place; a text's vector
bundles (adds) those of its trigrams.  A language's prototype bundles the texts
labelled with it, and a text takes the language of the closest prototype by cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.llm.batches import keyed_texts, map_rows, restored_id

DIMENSIONS = 1024
#: Code points share this many letter vectors; all Latin letters have their own.
LETTERS = 1 << 10
SEED = 20130325
#: Texts whose vectors are computed together: as many as fit these bytes.
CHUNK_BYTES = 1 << 18
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """Letter vectors rotated by 0, 1 and 2 places, as int8; row 0 stands for a gap between words."""
    plain = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(plain, place, axis=1) for place in range(3)])


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """The vector's row for each code point: 0 unless it is a letter."""
    return np.array([1 + c % (LETTERS - 1) if chr(c).isalpha() else 0 for c in range(0x110000)], np.int64)


def trigrams(text: bytes) -> np.ndarray:
    """Codes of the lower-cased letter trigrams; any run of other characters is one gap. Empty without a letter."""
    points = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([0], _letter_codes()[points], [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    return (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:] if len(codes) > 2 else codes[:0]


def text_vectors(grams: list[np.ndarray]) -> np.ndarray:
    """The bundled trigram vectors of several texts, one row each."""
    sizes = [len(g) for g in grams]
    kinds, at = np.unique(np.concatenate(grams), return_inverse=True)
    counts = np.bincount(np.repeat(np.arange(len(grams)), sizes) * len(kinds) + at, minlength=len(grams) * len(kinds))
    first, second, third = _letter_vectors()
    bound = first[kinds // LETTERS**2] * second[kinds // LETTERS % LETTERS] * third[kinds % LETTERS]
    return counts.reshape(len(grams), len(kinds)).astype(np.float32) @ bound.astype(np.float32)


def _vectors(rows):
    """(other columns, vector or None) for each row whose last column is a text, in small groups."""
    held, size = [], 0

    def flush():
        known = [g for _, g in held if len(g)]
        vectors = iter(text_vectors(known)) if known else iter(())
        for rest, grams in held:
            yield rest, next(vectors) if len(grams) else None

    for *rest, text in rows:
        held.append((rest, trigrams(text)))
        size += len(text)
        if size > CHUNK_BYTES:
            yield from flush()
            held, size = [], 0
    yield from flush()


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A prototype vector for each label, from all texts with a label and a letter.

    Each text counts alike, whatever its length.  Tasks send one sum per
    language; what reaches the driver is DIMENSIONS numbers for each language.
    """

    def start():
        def run(rows):
            sums: dict[str, np.ndarray] = {}
            for (lang,), vector in _vectors(rows):
                if vector is not None:
                    # whole numbers add up to the same sum in any order
                    unit = np.rint(vector * (1e6 / max(1e-9, float(np.linalg.norm(vector))))).astype(np.int64)
                    sums[lang] = sums[lang] + unit if lang in sums else unit
            for lang, total in sums.items():
                yield lang, total.tolist()

        return run

    texts = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull()).select(docs[lang_col].cast("string"), docs[text_col].cast("binary"))
    parts = map_rows(texts, "lang string, sums array<long>", start)
    totals = parts.select("lang", F.posexplode("sums").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, at, value in totals.collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    return {lang: v / max(1e-9, float(np.linalg.norm(v))) for lang, v in sorted(prototypes.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The closest language of every text: doc_id, lang_pred, score (cosine, 0 to 1).

    One row per input row.  A text that is null or has no letter gets `und` and
    score 0, as does every text when there are no prototypes.  Between equally
    close languages the first by name wins.  Other columns are ignored.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] for n in names], axis=1) if names else None

    def start():
        def run(rows):
            for (key,), vector in _vectors(rows):
                if vector is None or matrix is None:
                    yield key, UNDETERMINED, 0.0
                else:
                    cosines = vector @ matrix / max(1e-9, float(np.linalg.norm(vector)))
                    best = int(np.argmax(cosines))
                    yield key, names[best], min(1.0, max(0.0, float(cosines[best])))

        return run

    found = map_rows(keyed_texts(docs, id_col, text_col), "key long, lang_pred string, score double", start)
    return found.select(restored_id().alias("doc_id"), "lang_pred", "score")
