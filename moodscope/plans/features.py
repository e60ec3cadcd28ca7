"""Participant-day feature jobs.

Each daily job pseudonymises before writing: the written tables hold
``hashed_uid`` only, never a raw ID or a coordinate.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import pseudonym
from moodscope.operators import sensing as S
from moodscope.operators.cleaning import restrict_to_roster
from moodscope.operators.panel import side_by_side
from moodscope.operators.rest import nightly_sleep
from moodscope.operators.rhythm import term_week
from moodscope.plans.common import new_output, resolve_salt, tables, write_output
from moodscope.sources.files import csv_round_trip
from moodscope.sources.store import write_tables
from moodscope.sources.tables import Tables

FEATURE_TABLES = ("affect", "activity", "dark", "conversation", "gps", "deadlines")
WIDE_COLUMNS = [
    "pam_score_mean", "pam_n_responses", "frac_stationary", "n_activity_readings", "dark_hours", "conversation_hours",
    "n_gps_readings", "mean_accuracy", "km_from_campus", "n_deadlines", "has_deadline",
]


def build_features(spark: SparkSession, base_dir: str, salt: str | None = None) -> dict[str, DataFrame]:
    """The six daily feature tables as lazy DataFrames, keyed by table name."""
    return features_of(tables(spark, base_dir), resolve_salt(spark, salt))


def features_of(t: Tables | SimpleNamespace, s: str) -> dict[str, DataFrame]:
    """The six daily feature tables of raw tables, which are attributes of t."""
    roster = t.participants
    return {
        "affect": S.daily_affect(t.affect_responses, roster, s),
        "activity": S.daily_activity(t.activity_readings, roster, s),
        "dark": S.daily_dark_hours(t.interval_logs, roster, s),
        "conversation": S.daily_conversation_hours(t.interval_logs, roster, s),
        "gps": S.daily_mobility(t.gps_fixes, roster, s),
        "deadlines": S.daily_deadlines(t.deadline_matrix, roster, s),
    }


def daily_affect(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Mean affect index and response count per participant-day; writes the affect table."""
    t = tables(spark, base_dir)
    df = S.daily_affect(t.affect_responses, t.participants, resolve_salt(spark, salt))
    return write_output(spark, base_dir, "daily_affect", df)


def daily_activity(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Stationary share and reading count per participant-day; writes the activity table."""
    t = tables(spark, base_dir)
    df = S.daily_activity(t.activity_readings, t.participants, resolve_salt(spark, salt))
    return write_output(spark, base_dir, "daily_activity", df)


def daily_dark_hours(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Screen-dark hours (periods of an hour or more) per participant-day; writes the dark table."""
    t = tables(spark, base_dir)
    df = S.daily_dark_hours(t.interval_logs, t.participants, resolve_salt(spark, salt))
    return write_output(spark, base_dir, "daily_dark_hours", df)


def daily_conversation_hours(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Conversation hours per participant-day; writes the conversation table."""
    t = tables(spark, base_dir)
    df = S.daily_conversation_hours(t.interval_logs, t.participants, resolve_salt(spark, salt))
    return write_output(spark, base_dir, "daily_conversation_hours", df)


def daily_phonelock_hours(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Phone-locked hours per participant-day."""
    t = tables(spark, base_dir)
    return S.daily_phonelock_hours(t.interval_logs, t.participants, resolve_salt(spark, salt))


def nightly_sleep_estimate(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Longest time each night that a participant's phone lay dark and locked."""
    t = tables(spark, base_dir)
    return nightly_sleep(t.interval_logs, t.participants, resolve_salt(spark, salt))


def daily_mobility(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Fix count, mean accuracy and distance from campus per participant-day; writes the mobility table."""
    t = tables(spark, base_dir)
    df = S.daily_mobility(t.gps_fixes, t.participants, resolve_salt(spark, salt))
    return write_output(spark, base_dir, "daily_mobility", df)


def daily_deadlines(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Deadline counts per row of the deadline file; writes the deadline table."""
    t = tables(spark, base_dir)
    df = S.daily_deadlines(t.deadline_matrix, t.participants, resolve_salt(spark, salt))
    return write_output(spark, base_dir, "daily_deadlines", df)


def daily_mood_score(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Mood score of the latest mood answer per participant-day."""
    t = tables(spark, base_dir)
    return S.daily_mood_score(t.self_reports, t.participants, resolve_salt(spark, salt))


def daily_self_reports(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Latest stress and sleep answers per participant-day."""
    t = tables(spark, base_dir)
    return S.daily_self_reports(t.self_reports, t.participants, resolve_salt(spark, salt))


def pseudonym_map(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Each roster uid with its salted pseudonym (an intermediate; never written with features)."""
    t = tables(spark, base_dir)
    return t.participants.select("uid", pseudonym("uid", resolve_salt(spark, salt)).alias("hashed_uid"))


def write_feature_tables(spark: SparkSession, base_dir: str, built: dict[str, DataFrame], salt: str | None = None) -> dict[str, DataFrame]:
    """Write the six feature tables; returns a scan of each by name.

    Dark and conversation hours come from one staged aggregate of the
    interval logs, written alongside the other families; the two tables are
    then cut from it, so the build reads the raw logs once.
    """
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    intervals = S.daily_interval_families(t.interval_logs, t.participants, s, {"dark": "dark_hours", "conversation": "conversation_hours"})
    direct = {n: (df, new_output(spark, base_dir, "features", n)) for n, df in built.items() if n not in ("dark", "conversation")}
    direct["_intervals"] = (intervals, new_output(spark, base_dir, "staging", "interval_hours"))
    written = write_tables(direct)
    staged = written.pop("_intervals")
    cut = {
        name: (staged.where(F.col(col).isNotNull()).select("hashed_uid", "date", col), new_output(spark, base_dir, "features", name))
        for name, col in (("dark", "dark_hours"), ("conversation", "conversation_hours"))
    }
    written.update(write_tables(cut))
    return written


def participant_feature_build(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Build and write the six feature tables; one summary row per table.

    ``n_participants`` counts distinct non-null pseudonyms; ``n_deadline_days``
    sums ``has_deadline`` for the deadline table only.
    """
    built = build_features(spark, base_dir, salt)
    written_tables = write_feature_tables(spark, base_dir, built, salt)
    summaries = None
    for name in FEATURE_TABLES:
        written = written_tables[name]
        deadline_days = F.sum("has_deadline").cast("bigint") if name == "deadlines" else F.lit(None).cast("bigint")
        row = written.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct("hashed_uid").alias("n_participants"),
            deadline_days.alias("n_deadline_days"),
        )
        summaries = row if summaries is None else summaries.unionByName(row)
    return summaries


def feature_csv_roundtrip(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Export the six feature tables as headed CSV folders and check they read back unchanged."""
    built = build_features(spark, base_dir, salt)
    sources = write_feature_tables(spark, base_dir, built, salt)
    out = None
    for name in FEATURE_TABLES:
        source = sources[name]
        row = csv_round_trip(spark, name, source, new_output(spark, base_dir, "csv", name))
        out = row if out is None else out.unionByName(row)
    return out


def wide_features(f: dict[str, DataFrame], intervals: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Daily feature tables side by side; dark and conversation hours come from ``intervals``."""
    wide = side_by_side(
        [
            (f["affect"], ["pam_score_mean", "pam_n_responses"]),
            (f["activity"], ["frac_stationary", "n_activity_readings"]),
            *intervals,
            (f["gps"], ["n_gps_readings", "mean_accuracy", "km_from_campus"]),
            (f["deadlines"].where(F.col("hashed_uid").isNotNull()), ["n_deadlines", "has_deadline"]),
        ]
    )
    return wide.select("hashed_uid", "date", *WIDE_COLUMNS)


def participant_day_wide(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """All six feature families side by side, one row per participant-day seen in any of them."""
    t = tables(spark, base_dir)
    # Dark and conversation hours come from one pass over the interval logs.
    intervals = S.daily_interval_families(
        t.interval_logs, t.participants, resolve_salt(spark, salt), {"dark": "dark_hours", "conversation": "conversation_hours"}
    )
    return wide_features(build_features(spark, base_dir, salt), [(intervals, ["dark_hours", "conversation_hours"])])


def participant_week_summary(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per participant and term week: days seen and the mean of every daily feature, days counting alike."""
    days = participant_day_wide(spark, base_dir, salt)
    return days.groupBy("hashed_uid", term_week().alias("week_num")).agg(F.count("*").alias("n_days"), *[F.avg(c).alias(c) for c in WIDE_COLUMNS])


def participant_compliance(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per roster participant: study days covered by affect, activity, GPS and mood reports."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    roster = t.participants
    fams = {
        "affect_days": S.daily_affect(t.affect_responses, roster, s),
        "activity_days": S.daily_activity(t.activity_readings, roster, s),
        "gps_days": S.daily_mobility(t.gps_fixes, roster, s),
        "mood_days": S.daily_mood_score(t.self_reports, roster, s),
    }
    stacked = None
    for name, df in fams.items():
        p = df.select("hashed_uid", F.lit(name).alias("_f"))
        stacked = p if stacked is None else stacked.unionByName(p)
    counts = stacked.groupBy("hashed_uid").agg(*[F.count_if(F.col("_f") == n).alias(n) for n in fams])
    people = roster.select(pseudonym("uid", s).alias("hashed_uid"))
    j = people.join(counts, "hashed_uid", "left")
    return j.select("hashed_uid", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in fams])


def approx_daily_location(spark: SparkSession, base_dir: str, salt: str | None = None, accuracy: int = 10000) -> DataFrame:
    """Daily mobility with approximate median positions (rank error at most n / accuracy).

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    participant-day of any size aggregates in fixed memory.
    """
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    g = S.counted_fixes(t.gps_fixes, None, C.STUDY_START, C.STUDY_END, C.STUDY_TZ)
    loc = g.groupBy("uid", "date").agg(
        F.percentile_approx("latitude", 0.5, accuracy).alias("latitude"),
        F.percentile_approx("longitude", 0.5, accuracy).alias("longitude"),
        F.count("*").alias("n_gps_readings"),
        F.avg("accuracy").alias("mean_accuracy"),
    )
    return S.mobility_features(restrict_to_roster(loc, t.participants), s)


def approx_daily_active_participants(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct roster participants with any counted sensor reading per study day.

    HyperLogLog++ sketches merge across tasks; ``rsd=0.01`` keeps the error
    far inside 5%.
    """
    t = tables(spark, base_dir)
    roster = t.participants
    start, end, tz = C.STUDY_START, C.STUDY_END, C.STUDY_TZ
    act = S.activity_in_window(t.activity_readings, None, start, end, tz).select("uid", "date")
    gps = S.counted_fixes(t.gps_fixes, None, start, end, tz).select("uid", "date")
    iv = S.interval_starts_in_window(t.interval_logs, None, None, start, end, tz).select("uid", "date")
    # the roster joins participant-days, not readings
    both = restrict_to_roster(act.unionByName(gps).unionByName(iv).distinct(), roster)
    return both.groupBy("date").agg(F.approx_count_distinct("uid", rsd).alias("approx_active"))
