"""Analysis jobs: the panel, survey scores and affect against context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators import context as X
from moodscope.operators import effects as E
from moodscope.operators import panel as P
from moodscope.operators import rhythm as R
from moodscope.operators import sensing as S
from moodscope.operators import within as M
from moodscope.operators.signals import calendar
from moodscope.operators.prediction import predict_unseen
from moodscope.operators.stats import pearson
from moodscope.operators.sweep import settings_sweep
from moodscope.plans.common import resolve_salt, tables, write_output
from moodscope.plans.context import participant_weather
from moodscope.plans.index import mood_index, search_batch_merge, staged_events


def survey_baseline(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Each matched participant's pre-term depression score."""
    t = tables(spark, base_dir)
    return P.survey_baseline(t.phq9_surveys, t.participants, resolve_salt(spark, salt))


def phq9_change(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per matched participant, change in depression score from pre to post."""
    t = tables(spark, base_dir)
    return P.phq9_change(t.phq9_surveys, t.participants, resolve_salt(spark, salt))


def build_panel(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    roster = t.participants
    return P.analysis_panel(
        reports=S.daily_report_families(t.self_reports, roster, s),
        activity=S.daily_activity(t.activity_readings, roster, s),
        intervals=S.daily_interval_families(
            t.interval_logs, roster, s, {"phonelock": "phonelock_hours", "conversation": "conversation_hours"}
        ),
        baseline=P.survey_baseline(t.phq9_surveys, roster, s),
        site_weather=X.site_weather_daily(spark, t.site_weather),
        periods=t.period_bounds,
    )


def analysis_panel(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """The 23-column analysis panel; writes the panel table."""
    return write_output(spark, base_dir, "analysis_panel", build_panel(spark, base_dir, salt))


def _affect(spark: SparkSession, base_dir: str, salt: str | None) -> DataFrame:
    t = tables(spark, base_dir)
    return S.daily_affect(t.affect_responses, t.participants, resolve_salt(spark, salt))


def affect_vs_mood_index(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per study day: participants' mean affect next to the public mood index."""
    a = _affect(spark, base_dir, salt).groupBy("date").agg(
        F.count("*").alias("n_participants"), F.avg("pam_score_mean").alias("mean_affect")
    )
    idx = mood_index(spark, base_dir).select("date", "compound_mood", "mood_label")
    j = calendar(spark, C.STUDY_START, C.STUDY_END).join(a, "date", "left").join(idx, "date", "left")
    return j.select("date", F.coalesce("n_participants", F.lit(0)).cast("bigint").alias("n_participants"), "mean_affect", "compound_mood", "mood_label")


def affect_mood_correlation(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Pearson correlation of daily mean affect and compound mood over days with affect."""
    d = affect_vs_mood_index(spark, base_dir, salt).where(F.col("mean_affect").isNotNull())
    x, y = F.col("mean_affect"), F.col("compound_mood")
    agg = d.agg(
        F.count("*").alias("n_days"),
        pearson("mean_affect", "compound_mood").alias("_r"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        (F.min(x) == F.max(x)).alias("_fx"),
        (F.min(y) == F.max(y)).alias("_fy"),
    )
    flat = (F.col("n_days") < 2) | F.coalesce(F.col("_fx"), F.lit(True)) | F.coalesce(F.col("_fy"), F.lit(True))
    return agg.select("n_days", F.when(flat, F.lit(None).cast("double")).otherwise(F.col("_r")).alias("pearson_r"))


def affect_by_weekpart(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Mean daily affect on weekdays against weekends."""
    a = X.calendar_features(_affect(spark, base_dir, salt))
    return a.groupBy("is_weekend").agg(
        F.count("*").alias("n_participant_days"),
        F.avg("pam_score_mean").alias("mean_affect"),
        F.sum("pam_n_responses").cast("bigint").alias("n_responses"),
    )


def affect_by_period(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Mean daily affect inside each period of the period table against the rest of the term."""
    days = _affect(spark, base_dir, salt).groupBy("date").agg(F.count("*").alias("n"), F.sum("pam_score_mean").alias("total"))
    return P.by_period(days, tables(spark, base_dir).period_bounds, C.STUDY_START, C.STUDY_END)


def affect_on_deadline_days(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Mean daily affect on days with and without a course deadline."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    a = S.daily_affect(t.affect_responses, t.participants, s)
    dl = S.daily_deadlines(t.deadline_matrix, t.participants, s).where(F.col("hashed_uid").isNotNull())
    j = a.join(dl.select("hashed_uid", "date", "has_deadline"), ["hashed_uid", "date"], "left")
    return j.groupBy("has_deadline").agg(F.count("*").alias("n_participant_days"), F.avg("pam_score_mean").alias("mean_affect"))


def sleep_report_vs_dark(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Self-reported sleep next to sensed dark hours on the same participant-day."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    sleep = S.daily_self_reports(t.self_reports, t.participants, s).where(F.col("sleep_hours").isNotNull())
    dark = S.daily_dark_hours(t.interval_logs, t.participants, s)
    return sleep.join(dark, ["hashed_uid", "date"], "left").select("hashed_uid", "date", "sleep_hours", "sleep_quality", "dark_hours")


def weekday_activity_profile(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per participant and ISO weekday: mean stationary share and mean dark hours.

    Separates a participant's weekly rhythm from context effects before the
    panel compares days.
    """
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    return R.weekday_activity_profile(
        S.daily_activity(t.activity_readings, t.participants, s),
        S.daily_dark_hours(t.interval_logs, t.participants, s),
    )


def lagged_mood_response(spark: SparkSession, base_dir: str, salt: str | None = None, lags=(0, 1, 2, 3)) -> DataFrame:
    """Participants' mood score against the public mood index of the same and the previous one to three days."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    mood = S.daily_mood_score(t.self_reports, t.participants, s)
    return R.lagged_mood_response(mood, mood_index(spark, base_dir), lags)


def deadline_week_load(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per participant and term week: deadlines due and the week's mean mood score."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    return R.deadline_week_load(
        S.daily_deadlines(t.deadline_matrix, t.participants, s),
        S.daily_mood_score(t.self_reports, t.participants, s),
    )


def signal_mood_correlation_by_context(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per context level (weekend, rainy day, midterm, finals) and phone signal: Pearson r with the mood score.

    Reads the analysis panel's participant-days; asks whether the link
    between phone behaviour and self-reported mood differs across contexts.
    """
    return P.signal_mood_by_context(build_panel(spark, base_dir, salt))


def _signal_days(spark: SparkSession, base_dir: str, salt: str | None, intervals: dict[str, str], mobility: bool = True) -> DataFrame:
    """Phone signals per participant-day: stationary share, hours by sensor, and distance from campus."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    families = [
        (S.daily_activity(t.activity_readings, t.participants, s), ["frac_stationary"]),
        (S.daily_interval_families(t.interval_logs, t.participants, s, intervals), list(intervals.values())),
    ]
    if mobility:
        families.append((S.daily_mobility(t.gps_fixes, t.participants, s), ["km_from_campus"]))
    return P.side_by_side(families)


def stress_vs_sensing(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Which passive signal tracks a participant's reported stress: correlation over their days, per signal."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    hours = {"dark": "dark_hours", "conversation": "conversation_hours"}
    days = _signal_days(spark, base_dir, salt, hours, mobility=False)
    return E.stress_vs_signals(S.daily_self_reports(t.self_reports, t.participants, s), days, ["frac_stationary", *hours.values()])


def depression_vs_behaviour(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Whether depression scores before and after the term go with sensed behaviour, signal by signal."""
    hours = {"dark": "dark_hours", "conversation": "conversation_hours"}
    days = _signal_days(spark, base_dir, salt, hours)
    return E.depression_vs_signals(phq9_change(spark, base_dir, salt), days, ["frac_stationary", *hours.values(), "km_from_campus"])


def affect_around_public_events(spark: SparkSession, base_dir: str, salt: str | None = None, days: int = 3) -> DataFrame:
    """The same participants' affect just before and just after each annotated public event."""
    return E.around_events(_affect(spark, base_dir, salt), [date for date, *_ in C.KNOWN_EVENTS], days)


#: Sensors whose hours are signals, every phone signal, and the context values of a day.
SIGNAL_HOURS = {"dark": "dark_hours", "phonelock": "phonelock_hours", "conversation": "conversation_hours"}
PHONE_SIGNALS = ["frac_stationary", *SIGNAL_HOURS.values(), "km_from_campus"]
CONTEXT_VALUES = ["weekend", "has_deadline", "temperature_2m_mean", "precipitation_sum", "compound_mood"]


def _affect_in_context(spark: SparkSession, base_dir: str, salt: str | None) -> DataFrame:
    """Participant-days with affect, their phone signals and their context values."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    deadlines = S.daily_deadlines(t.deadline_matrix, t.participants, s).where(F.col("hashed_uid").isNotNull())
    families = [
        (_affect(spark, base_dir, salt), ["pam_score_mean"]), (_signal_days(spark, base_dir, salt, SIGNAL_HOURS), PHONE_SIGNALS),
        (deadlines, ["has_deadline"]), (participant_weather(spark, base_dir, salt), ["temperature_2m_mean", "precipitation_sum"]),
    ]
    index = mood_index(spark, base_dir).select("date", "compound_mood")
    return P.side_by_side(families).where("pam_score_mean is not null").join(index, "date").withColumn("weekend", (F.weekday("date") >= 5).cast("int"))


def confound_adjusted_signal_effects(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Whether the link between each phone signal and mood changes once context is taken into account."""
    return E.adjusted_effects(_affect_in_context(spark, base_dir, salt), "pam_score_mean", PHONE_SIGNALS, CONTEXT_VALUES)


def context_moderation_test(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Whether context changes the link between each phone signal and mood, each participant compared with themselves.

    The days are written first, as the fit reads them twice.
    """
    days = write_output(spark, base_dir, "affect_in_context", _affect_in_context(spark, base_dir, salt))
    return M.moderated_effects(days, "pam_score_mean", PHONE_SIGNALS, CONTEXT_VALUES)


def mood_prediction_context(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Each participant's daily mood as predicted from other participants' days, with and without context."""
    days = write_output(spark, base_dir, "affect_in_context", _affect_in_context(spark, base_dir, salt)).withColumnRenamed("pam_score_mean", "mood")
    return predict_unseen(days, "mood", {"from_signals": PHONE_SIGNALS, "with_context": [*PHONE_SIGNALS, *CONTEXT_VALUES]})


def index_settings_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the public mood index depends on its hand-picked settings, and which go best with participants' affect."""
    t = tables(spark, base_dir)
    # the mean over participants doesn't depend on pseudonyms
    affect = S.daily_affect(t.affect_responses, t.participants, "").groupBy("date").agg(F.avg("pam_score_mean").alias("mean_affect"))
    return settings_sweep(staged_events(spark, base_dir), search_batch_merge(spark, base_dir), affect)


def missing_report_bias(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Whether participants behave differently on days without an affect report."""
    families = [(_affect(spark, base_dir, salt), ["pam_score_mean"]), (_signal_days(spark, base_dir, salt, SIGNAL_HOURS), PHONE_SIGNALS)]
    return M.missing_report_differences(P.side_by_side(families), "pam_score_mean", PHONE_SIGNALS)


def routine_departures(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Participant-days on which sensed behaviour leaves the participant's own recent range."""
    return M.routine_departures(_signal_days(spark, base_dir, salt, SIGNAL_HOURS), PHONE_SIGNALS)
