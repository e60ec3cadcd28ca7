"""Pseudonyms for participant IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(uid: Column | str, salt: str) -> Column:
    """First 16 hex digits of SHA-256 over ``salt:uid``; null for a null ID.

    ``concat`` propagates null, unlike ``concat_ws``, so a missing ID never
    receives the hash of the bare salt.
    """
    u = F.col(uid) if isinstance(uid, str) else uid
    return F.substring(F.sha2(F.concat(F.lit(salt + ":"), u), 256), 1, 16)
