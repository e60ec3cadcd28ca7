"""Row-level cleaning: pseudonyms, roster, numeric coercion, local days and filters.

Each function is lazy and keeps the plan declarative, so Catalyst can push
filters toward the scan and prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import haversine_km, pseudonym
from moodscope.functions.dates import epoch_range
from moodscope.functions.numbers import decimal_or_int, is_number


def pseudonymize(df: DataFrame, salt: str, col: str = "uid", out: str = "hashed_uid") -> DataFrame:
    """Replace the raw ID column by its salted pseudonym, placed first."""
    rest = [c for c in df.columns if c != col]
    return df.select(pseudonym(col, salt).alias(out), *rest)


def restrict_to_roster(df: DataFrame, roster: DataFrame, col: str = "uid") -> DataFrame:
    """Keep rows whose ID is on the roster (exact, case-sensitive match).

    A left semi join: the roster is small, so Spark broadcasts it when its
    size estimate is under the broadcast threshold and otherwise shuffles;
    either way the reading table is never duplicated.
    """
    ids = roster.select(F.col("uid").alias(col)).where(F.col(col).isNotNull())
    return df.join(ids, col, "left_semi")


def in_local_window(
    df: DataFrame, epoch_col: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ
) -> DataFrame:
    """Keep rows whose epoch falls on a local day of the window (an exact epoch range)."""
    lo, hi = epoch_range(start, end, tz)
    e = F.col(epoch_col)
    return df.where((e >= lo) & (e < hi))


def text_epoch_in_window(
    df: DataFrame, text_col: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ,
    out: str = "epoch", also_numbers: tuple[str, ...] = (),
) -> DataFrame:
    """Rows whose text epoch reads as a number inside the window, with ``out`` the truncated epoch.

    The cheap cast and range test run first, and the exact text check (a
    regular expression) only on the few rows that pass it; ``also_numbers``
    names further text columns that must read as numbers.
    """
    lo, hi = epoch_range(start, end, tz)
    e = F.trim(F.col(text_col)).try_cast("double").try_cast("bigint")
    ok = e.between(lo, hi - 1) & is_number(text_col)
    for c in also_numbers:
        ok = ok & is_number(c)
    return df.where(ok).withColumn(out, e)


def clean_affect_responses(df: DataFrame) -> DataFrame:
    """Affect answers with a time and a readable picture index, as ``(uid, resp_time, picture_idx int)``.

    Decimal indexes are truncated toward zero; there is no 1-16 range check.
    """
    return (
        df.select("uid", F.col("resp_time").cast("bigint").alias("resp_time"), decimal_or_int("picture_idx").alias("picture_idx"))
        .where(F.col("resp_time").isNotNull() & F.col("picture_idx").isNotNull())
    )


def accurate_fixes(df: DataFrame, max_accuracy: float = C.MAX_GPS_ACCURACY) -> DataFrame:
    """GPS fixes with time and position (NaN counts as missing) and accuracy ``<= max_accuracy``.

    Null accuracy fails the comparison and drops the fix.  Without an
    ``accuracy`` column only the presence rule applies.
    """
    ok = F.col("time").isNotNull()
    for c in ("latitude", "longitude"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    if "accuracy" in df.columns:
        ok = ok & (F.col("accuracy") <= F.lit(float(max_accuracy)))
    return df.where(ok)


def distance_from_anchor(
    df: DataFrame,
    lat: float = C.ANCHOR_LAT,
    lon: float = C.ANCHOR_LON,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Add ``km_from_campus`` (haversine from the anchor) and drop the coordinates."""
    km = haversine_km(F.lit(lat), F.lit(lon), F.col(lat_col), F.col(lon_col), C.EARTH_RADIUS_KM)
    return df.withColumn("km_from_campus", km).drop(lat_col, lon_col)
