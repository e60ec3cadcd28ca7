"""Survey totals, forward filling and the joined analysis panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import pseudonym
from moodscope.operators.cleaning import restrict_to_roster
from moodscope.operators.context import calendar_features, period_flags
from moodscope.operators.sensing import KEY
from moodscope.operators.stats import pearson

PANEL_COLUMNS = [
    "hashed_uid", "date", "mood_score", "happy_raw", "sad_raw", "frac_stationary", "n_activity_readings",
    "phonelock_hours", "conversation_hours", "stress_level", "sleep_hours", "sleep_quality", "phq9_pre",
    "is_weekend", "week_num", "is_midterm_period", "is_preexam_break", "is_finals_period", "is_memorial_day",
    "is_boston_bombing", "temp_c", "precip_mm", "is_rainy",
]

FILLED_COLUMNS = ("frac_stationary", "phonelock_hours", "conversation_hours")


def survey_scores(surveys: DataFrame, roster: DataFrame, salt: str) -> DataFrame:
    """Highest total per matched participant and wave, as ``(hashed_uid, pre, post)``.

    IDs must match the roster exactly; null IDs and case or spacing variants
    match nothing.
    """
    s = restrict_to_roster(surveys.where(F.col("uid").isNotNull()), roster)
    agg = s.groupBy("uid").agg(
        F.max(F.when(F.col("wave") == "pre", F.col("phq9_score"))).cast("int").alias("phq9_pre"),
        F.max(F.when(F.col("wave") == "post", F.col("phq9_score"))).cast("int").alias("phq9_post"),
    )
    return agg.select(pseudonym("uid", salt).alias("hashed_uid"), "phq9_pre", "phq9_post")


def survey_baseline(surveys: DataFrame, roster: DataFrame, salt: str) -> DataFrame:
    """Each matched participant's baseline (``pre``) depression score."""
    return survey_scores(surveys, roster, salt).where(F.col("phq9_pre").isNotNull()).select("hashed_uid", "phq9_pre")


def phq9_change(surveys: DataFrame, roster: DataFrame, salt: str) -> DataFrame:
    """Per matched participant: pre and post scores and their difference."""
    s = survey_scores(surveys, roster, salt).where(F.col("phq9_pre").isNotNull() | F.col("phq9_post").isNotNull())
    return s.select("hashed_uid", "phq9_pre", "phq9_post", (F.col("phq9_post") - F.col("phq9_pre")).cast("int").alias("change"))


def forward_fill(df: DataFrame, cols: Sequence[str], by: str = "hashed_uid", order: str = "date") -> DataFrame:
    """Fill nulls with the latest earlier non-null value per ``by`` in ``order``; leading nulls stay."""
    w = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        df = df.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return df


def side_by_side(families: Sequence[tuple[DataFrame, Sequence[str]]], key: Sequence[str] = KEY) -> DataFrame:
    """Outer-combine daily tables that each hold one row per key, in one shuffle.

    Rather than a chain of full outer joins (one shuffle each), the families
    are stacked with their own columns and null elsewhere, then grouped by
    key; ``max`` of a column picks its family's single value.  ``_has_<i>``
    tells whether family ``i`` had a row for the key.
    """
    all_cols: list[str] = []
    for _, cols in families:
        all_cols += [c for c in cols if c not in all_cols]
    parts = []
    types = {}
    for df, cols in families:
        for c in cols:
            types[c] = df.schema[c].dataType
    for i, (df, cols) in enumerate(families):
        sel = [F.col(k) for k in key]
        for c in all_cols:
            sel.append(F.col(c) if c in cols else F.lit(None).cast(types[c]).alias(c))
        sel += [F.lit(j == i).alias(f"_has_{j}") for j in range(len(families))]
        parts.append(df.select(*sel))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    aggs = [F.max(c).alias(c) for c in all_cols] + [F.max(f"_has_{j}").alias(f"_has_{j}") for j in range(len(families))]
    return stacked.groupBy(*key).agg(*aggs)


def analysis_panel(
    reports: DataFrame,
    activity: DataFrame,
    intervals: DataFrame,
    baseline: DataFrame,
    site_weather: DataFrame,
    periods: DataFrame,
    term_start=C.TERM_START,
) -> DataFrame:
    """The 23-column panel: mood-report participant-days joined to behaviour and context.

    Per-day families are combined in one grouped shuffle keyed by
    participant-day, then forward-filled per participant.  ``intervals``
    holds phone-lock and conversation hours of one pass over the interval
    logs (null where a day has no period of that sensor), ``reports`` the
    mood, stress and sleep answers of one pass over the self-reports; the
    panel keeps the participant-days with a mood answer.  Survey and site
    weather tables are one row per participant or per day and join by
    broadcast when small; so do the days of ``periods``.
    """
    wide = side_by_side(
        [
            (reports, ["mood_score", "happy_raw", "sad_raw", "stress_level", "sleep_hours", "sleep_quality", "has_mood"]),
            (activity, ["frac_stationary", "n_activity_readings"]),
            (intervals, ["phonelock_hours", "conversation_hours"]),
        ]
    ).where(F.coalesce(F.col("has_mood"), F.lit(False)))
    filled = forward_fill(wide, FILLED_COLUMNS)
    out = filled.join(baseline, "hashed_uid", "left").join(site_weather, "date", "left")
    out = period_flags(calendar_features(out, term_start), periods)
    return out.select(*PANEL_COLUMNS)


def by_period(days: DataFrame, periods: DataFrame, start, end) -> DataFrame:
    """Rows and mean inside and outside each period, from daily counts ``n`` and sums ``total``.

    Every period is spread over the days of the window, each marked as inside or
    not, and meets the day-level table by date.
    """
    inside = F.coalesce(F.col("date").between(F.col("first_day"), F.col("last_day")), F.lit(False)).cast("int")
    window = F.sequence(F.lit(C.to_date(start)), F.lit(C.to_date(end)))
    marked = periods.withColumn("date", F.explode(window)).select("period", "date", inside.alias("inside"))
    return marked.join(days, "date").groupBy("period", "inside").agg(
        F.sum("n").alias("n_participant_days"), (F.sum("total") / F.sum("n")).alias("mean_affect"))


# Phone signals and 0/1 context columns of the panel compared by signal_mood_by_context.
CONTEXT_SIGNALS = ("frac_stationary", "phonelock_hours", "conversation_hours")
CONTEXT_FLAGS = ("is_weekend", "is_rainy", "is_midterm_period", "is_finals_period")


def signal_mood_by_context(
    panel: DataFrame, signals: Sequence[str] = CONTEXT_SIGNALS, contexts: Sequence[str] = CONTEXT_FLAGS
) -> DataFrame:
    """Correlation of each phone signal with the mood score inside each level of each context.

    A model-free view of whether context changes the signal-mood link: one
    row per ``(context, level, signal)`` with the pairs present, their means
    and Pearson r (null with fewer than two pairs or a constant side).  Panel
    rows are expanded by a fixed factor (contexts x signals) with two
    ``explode`` steps and reduced in one grouped aggregate.
    """
    by_context = panel.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("context"), F.col(c).cast("int").alias("level")) for c in contexts])).alias("k"),
        F.col("mood_score").cast("double").alias("mood_score"),
        *[F.col(c).cast("double").alias(c) for c in signals],
    )
    long = by_context.select(
        F.col("k.context").alias("context"),
        F.col("k.level").alias("level"),
        "mood_score",
        F.explode(F.array(*[F.struct(F.lit(c).alias("signal"), F.col(c).alias("value")) for c in signals])).alias("s"),
    ).select("context", "level", "mood_score", F.col("s.signal").alias("signal"), F.col("s.value").alias("value"))
    pairs = long.where(F.col("level").isNotNull() & F.col("value").isNotNull() & F.col("mood_score").isNotNull())
    v, m = F.col("value"), F.col("mood_score")
    agg = pairs.groupBy("context", "level", "signal").agg(
        F.count("*").alias("n_pairs"),
        F.avg(v).alias("mean_signal"),
        F.avg(m).alias("mean_mood_score"),
        pearson("value", "mood_score").alias("_r"),
        (F.min(v) == F.max(v)).alias("_fv"),
        (F.min(m) == F.max(m)).alias("_fm"),
    )
    flat = (F.col("n_pairs") < 2) | F.col("_fv") | F.col("_fm")
    return agg.select(
        "context", "level", "signal", "n_pairs", "mean_signal", "mean_mood_score",
        F.when(flat, F.lit(None).cast("double")).otherwise(F.col("_r")).alias("pearson_r"),
    )
