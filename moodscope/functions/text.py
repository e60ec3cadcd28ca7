"""Text helpers: Python-style title case, zero padding and code lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alternating runs of letters and non-letters.
_RUNS = r"(\p{L}+|\P{L}+)"


def title_case(c: Column) -> Column:
    """Capitalise each letter that starts a run of letters, lower-case the rest.

    ``O'BRIEN U.S.`` becomes ``O'Brien U.S.``.  Spark's ``initcap`` only splits
    on spaces, so the text is split into letter and non-letter runs and each
    run is capitalised on its own.
    """
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def pad_code(c: Column, width: int = 2) -> Column:
    """Trim, then left-pad with zeros up to ``width``; longer codes stay whole."""
    t = F.trim(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def lookup(c: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map a text code through a literal dictionary, with ``default`` for misses and nulls."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    m = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(m, c), F.lit(default))
