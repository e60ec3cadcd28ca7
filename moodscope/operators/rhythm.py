"""Weekly rhythm and delayed-response views over participant-day tables.

These operators take the daily feature tables (one row per participant and
day, so their size is bounded by participants x days, not by raw readings)
and regroup them by weekday, by term week or by a lag against the daily
public mood index.  Families are stacked with ``unionByName`` and reduced in
one grouped aggregate instead of being joined first: one shuffle, partial
aggregation before it, and no row multiplication when a key repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators.stats import pearson


def iso_weekday(c: str = "date") -> Column:
    """ISO weekday of a date: 1 Monday .. 7 Sunday."""
    return (F.weekday(F.col(c)) + 1).cast("int")


def term_week(c: str = "date", term_start: str = C.TERM_START) -> Column:
    """Term week of a date, 1 for the seven days from ``term_start``."""
    return (F.floor(F.datediff(F.col(c), F.lit(C.to_date(term_start))) / 7) + 1).cast("int")


def _stack(parts: Sequence[tuple[DataFrame, dict[str, Column]]], keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Stack families on ``keys``; each family fills its own columns and leaves the rest null."""
    frames = []
    for df, values in parts:
        sel = [F.col(k) for k in keys]
        for c in columns:
            sel.append(values[c].alias(c) if c in values else F.lit(None).cast("double").alias(c))
        frames.append(df.select(*sel))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def weekday_activity_profile(activity: DataFrame, dark: DataFrame) -> DataFrame:
    """Per participant and ISO weekday: mean stationary share and mean dark hours.

    ``n_activity_days`` and ``n_dark_days`` count the participant-days that
    carry each measure; a weekday seen by only one family has a null mean
    and a zero count for the other.
    """
    both = _stack(
        [
            (activity, {"frac_stationary": F.col("frac_stationary").cast("double")}),
            (dark, {"dark_hours": F.col("dark_hours").cast("double")}),
        ],
        ["hashed_uid", "date"],
        ["frac_stationary", "dark_hours"],
    )
    return both.groupBy("hashed_uid", iso_weekday().alias("weekday")).agg(
        F.count("frac_stationary").alias("n_activity_days"),
        F.avg("frac_stationary").alias("mean_frac_stationary"),
        F.count("dark_hours").alias("n_dark_days"),
        F.avg("dark_hours").alias("mean_dark_hours"),
    )


def deadline_week_load(deadlines: DataFrame, mood: DataFrame, term_start: str = C.TERM_START) -> DataFrame:
    """Per participant and term week: deadlines due next to that week's mean mood score.

    ``n_deadlines`` sums the counted deadlines (blank cells add nothing),
    ``deadline_days`` counts days with at least one, ``n_mood_days`` and
    ``mean_mood_score`` summarise the week's daily mood scores.  Deadline rows
    of unlisted participants (no pseudonym) are left out.
    """
    both = _stack(
        [
            (
                deadlines.where(F.col("hashed_uid").isNotNull()),
                {"n_deadlines": F.col("n_deadlines").cast("double"), "has_deadline": F.col("has_deadline").cast("double")},
            ),
            (mood, {"mood_score": F.col("mood_score").cast("double")}),
        ],
        ["hashed_uid", "date"],
        ["n_deadlines", "has_deadline", "mood_score"],
    )
    return both.groupBy("hashed_uid", term_week("date", term_start).alias("week_num")).agg(
        F.coalesce(F.sum("n_deadlines"), F.lit(0.0)).cast("bigint").alias("n_deadlines"),
        F.coalesce(F.sum("has_deadline"), F.lit(0.0)).cast("bigint").alias("deadline_days"),
        F.count("mood_score").alias("n_mood_days"),
        F.avg("mood_score").alias("mean_mood_score"),
    )


def lagged_mood_response(mood: DataFrame, index: DataFrame, lags: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """Participants' daily mood score against the public index ``lag`` days earlier.

    Each participant-day is expanded to one row per lag (an ``explode``, no
    join fan-out) and matched to the index day ``date - lag``.  The index has
    one row per calendar day of its window, so its size is bounded by the
    window length whatever the data volume, and the join may broadcast it.
    Pairs whose index day lies outside the window are not counted.  The
    correlation is null with fewer than two pairs or a constant side.
    """
    x = mood.select(
        F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("lag_days"),
        F.col("mood_score").cast("double").alias("mood_score"),
        "date",
    ).withColumn("index_date", F.date_sub(F.col("date"), F.col("lag_days")))
    idx = index.select(F.col("date").alias("index_date"), F.col("compound_mood").cast("double").alias("compound_mood"))
    # One row per day of the index window: a size fixed by the calendar, not the data.
    pairs = x.join(F.broadcast(idx), "index_date", "inner")
    m, c = F.col("mood_score"), F.col("compound_mood")
    agg = pairs.groupBy("lag_days").agg(
        F.count("*").alias("n_pairs"),
        F.avg(m).alias("mean_mood_score"),
        F.avg(c).alias("mean_compound_mood"),
        pearson("mood_score", "compound_mood").alias("_r"),
        (F.min(m) == F.max(m)).alias("_fm"),
        (F.min(c) == F.max(c)).alias("_fc"),
    )
    flat = (F.col("n_pairs") < 2) | F.col("_fm") | F.col("_fc")
    return agg.select(
        F.col("lag_days").cast("int").alias("lag_days"),
        "n_pairs",
        "mean_mood_score",
        "mean_compound_mood",
        F.when(flat, F.lit(None).cast("double")).otherwise(F.col("_r")).alias("pearson_r"),
    )
