"""Participant-day features from phone sensing and self-reports.

Every family follows the same shape: parse the raw rows, cut them to the
study window's exact epoch range, compute the local study day, aggregate by
``(uid, date)``, keep roster participants and only then hash the ID.
Aggregations are partial before the shuffle, so a participant owning a large
share of the rows still sends at most one partial row per task and day, and
the roster join sees participant-days rather than raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import pseudonym, within
from moodscope.functions.dates import window_local_date
from moodscope.operators.cleaning import (
    accurate_fixes,
    clean_affect_responses,
    distance_from_anchor,
    in_local_window,
    text_epoch_in_window,
    pseudonymize,
    restrict_to_roster,
)

KEY = ["hashed_uid", "date"]


def localise(df: DataFrame, roster: DataFrame | None, epoch_col: str, start, end, tz: str) -> DataFrame:
    df = in_local_window(df, epoch_col, start, end, tz)
    if roster is not None:
        df = restrict_to_roster(df, roster)
    return df.withColumn("date", window_local_date(F.col(epoch_col).cast("bigint"), start, end, tz))


def daily_affect(
    affect: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ
) -> DataFrame:
    """Mean photographic affect index and response count per participant-day."""
    a = localise(clean_affect_responses(affect), None, "resp_time", start, end, tz)
    agg = a.groupBy("uid", "date").agg(
        F.avg(F.col("picture_idx").cast("double")).alias("pam_score_mean"),
        F.count("*").alias("pam_n_responses"),
    )
    agg = restrict_to_roster(agg, roster)
    return pseudonymize(agg, salt).select(*KEY, "pam_score_mean", "pam_n_responses")


def activity_in_window(readings: DataFrame, roster: DataFrame | None, start, end, tz: str) -> DataFrame:
    """Counted roster readings of the window as ``(uid, epoch, activity, date)``."""
    r = readings.select("uid", "timestamp", F.col("activity").cast("int").alias("activity"))
    r = text_epoch_in_window(r, "timestamp", start, end, tz).select("uid", "epoch", "activity")
    return localise(r, roster, "epoch", start, end, tz)


def activity_counts(readings: DataFrame, roster: DataFrame, start, end, tz: str) -> DataFrame:
    """Stationary and total reading counts per ``(uid, date)``, before hashing."""
    r = activity_in_window(readings, None, start, end, tz)
    agg = r.groupBy("uid", "date").agg(
        F.count_if(F.col("activity") == C.ACTIVITY_STATIONARY).alias("n_stationary"),
        F.count("*").alias("n_activity_readings"),
    )
    return restrict_to_roster(agg, roster)


def daily_activity(
    readings: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ
) -> DataFrame:
    """Share of stationary inferences and reading count per participant-day.

    Unknown and null codes stay in the denominator.
    """
    agg = activity_counts(readings, roster, start, end, tz)
    return activity_features(pseudonymize(agg, salt))


def activity_features(counts: DataFrame) -> DataFrame:
    """``frac_stationary`` from hashed per-day counts."""
    return counts.select(
        *KEY,
        (F.col("n_stationary") / F.col("n_activity_readings")).alias("frac_stationary"),
        F.col("n_activity_readings").cast("bigint").alias("n_activity_readings"),
    )


# Sensor families of the interval logs and the shortest period each counts, in hours.
INTERVAL_MINIMUMS = {"dark": C.MIN_DARK_HOURS, "conversation": None, "phonelock": None}


def daily_interval_families(
    logs: DataFrame,
    roster: DataFrame,
    salt: str,
    families: dict[str, str],
    minimums: dict[str, float | None] | None = None,
    start=C.STUDY_START,
    end=C.STUDY_END,
    tz: str = C.STUDY_TZ,
) -> DataFrame:
    """Hours of several sensor families side by side, ``families`` mapping sensor to output column.

    One pass over the logs: a single ``groupBy(uid, date)`` with a
    conditional sum and count per family, so a job that needs several
    families reads and shuffles the logs once instead of once per family.
    A family's column is null on days without a counted period of it; a
    participant-day appears when any of the families has one.
    """
    mins = {**INTERVAL_MINIMUMS, **(minimums or {})}
    p = interval_starts_in_window(logs, None, None, start, end, tz).where(F.col("sensor").isin(*families))
    secs = F.col("seconds")
    aggs = []
    for sensor in families:
        keep = F.col("sensor") == sensor
        if mins.get(sensor) is not None:
            keep = keep & (secs / F.lit(3600.0) >= F.lit(float(mins[sensor])))
        aggs += [F.sum(F.when(keep, secs)).alias(f"_{sensor}_seconds"), F.count_if(keep).alias(f"_{sensor}_periods")]
    agg = restrict_to_roster(p.groupBy("uid", "date").agg(*aggs), roster)
    seen = None
    for sensor in families:
        has = F.col(f"_{sensor}_periods") > 0
        seen = has if seen is None else seen | has
    out = agg.where(seen).select(
        "uid", "date",
        *[F.when(F.col(f"_{sensor}_periods") > 0, F.col(f"_{sensor}_seconds") / F.lit(3600.0)).alias(col) for sensor, col in families.items()],
    )
    return pseudonymize(out, salt).select(*KEY, *families.values())


def daily_interval_hours(
    logs: DataFrame,
    roster: DataFrame,
    salt: str,
    sensor: str,
    out_col: str,
    min_hours: float | None = None,
    start=C.STUDY_START,
    end=C.STUDY_END,
    tz: str = C.STUDY_TZ,
) -> DataFrame:
    """Hours of a sensor's periods, each credited whole to the local day it starts.

    Overlaps are not merged and repeated lines count each time.  Seconds are
    summed first and divided once, which keeps the sum exact for whole-second
    bounds and independent of partitioning.  A participant-day appears when
    it has at least one counted period of the sensor.
    """
    return daily_interval_families(logs, roster, salt, {sensor: out_col}, {sensor: min_hours}, start, end, tz)


def interval_starts_in_window(
    logs: DataFrame, roster: DataFrame | None, sensor: str | None, start, end, tz: str
) -> DataFrame:
    """Roster periods with readable bounds whose start day is in the window.

    Gives ``(uid, sensor, start_epoch, seconds, date)``; ``sensor=None`` keeps every sensor.
    """
    if sensor is not None:
        logs = logs.where(F.col("sensor") == sensor)
    p = logs.select("uid", "sensor", "start_ts", "end_ts")
    p = text_epoch_in_window(p, "start_ts", start, end, tz, out="start_epoch", also_numbers=("end_ts",))
    secs = F.trim(F.col("end_ts")).try_cast("double") - F.trim(F.col("start_ts")).try_cast("double")
    p = p.select("uid", "sensor", "start_epoch", secs.alias("seconds"))
    return localise(p, roster, "start_epoch", start, end, tz)


def daily_dark_hours(logs, roster, salt, start=C.STUDY_START, end=C.STUDY_END, tz=C.STUDY_TZ, min_hours=C.MIN_DARK_HOURS):
    """Hours of screen-dark periods of at least ``min_hours``, by start day."""
    return daily_interval_hours(logs, roster, salt, "dark", "dark_hours", min_hours, start, end, tz)


def daily_conversation_hours(logs, roster, salt, start=C.STUDY_START, end=C.STUDY_END, tz=C.STUDY_TZ):
    """Hours of detected conversation by start day; reversed periods subtract."""
    return daily_interval_hours(logs, roster, salt, "conversation", "conversation_hours", None, start, end, tz)


def daily_phonelock_hours(logs, roster, salt, start=C.STUDY_START, end=C.STUDY_END, tz=C.STUDY_TZ):
    """Hours the phone was locked by start day; reversed periods subtract."""
    return daily_interval_hours(logs, roster, salt, "phonelock", "phonelock_hours", None, start, end, tz)


def counted_fixes(gps: DataFrame, roster: DataFrame | None, start, end, tz: str, max_accuracy: float = C.MAX_GPS_ACCURACY) -> DataFrame:
    """Accurate roster fixes inside the window, with their local ``date``."""
    g = gps.select("uid", "time", "latitude", "longitude", "accuracy")
    g = in_local_window(g, "time", start, end, tz)
    g = accurate_fixes(g, max_accuracy)
    if roster is not None:
        g = restrict_to_roster(g, roster)
    return g.withColumn("date", window_local_date(F.col("time"), start, end, tz))


def daily_location(
    gps: DataFrame, roster: DataFrame, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ,
    max_accuracy: float = C.MAX_GPS_ACCURACY,
) -> DataFrame:
    """Per ``(uid, date)``: exact median latitude and longitude, fix count and mean accuracy.

    ``median`` keeps a value-to-count map per group and merges partial maps
    across tasks, so its state grows with the distinct (quantised)
    coordinates of a day, not with its fixes.  Even counts take the mean of
    the two middle values.  The result still carries raw IDs and
    coordinates; it is an intermediate, never an output.
    """
    g = counted_fixes(gps, None, start, end, tz, max_accuracy)
    agg = g.groupBy("uid", "date").agg(
        F.median("latitude").alias("latitude"),
        F.median("longitude").alias("longitude"),
        F.count("*").alias("n_gps_readings"),
        F.avg("accuracy").alias("mean_accuracy"),
    )
    return restrict_to_roster(agg, roster)


def mobility_features(location: DataFrame, salt: str) -> DataFrame:
    """Hash a daily location table and replace its position by the distance from campus."""
    return pseudonymize(distance_from_anchor(location), salt).select(*KEY, "n_gps_readings", "mean_accuracy", "km_from_campus")


def daily_mobility(gps, roster, salt, start=C.STUDY_START, end=C.STUDY_END, tz=C.STUDY_TZ):
    """Accurate fix count, mean accuracy and median-position distance from campus per participant-day."""
    return mobility_features(daily_location(gps, roster, start, end, tz), salt)


def daily_deadlines(deadlines: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END) -> DataFrame:
    """Deadline counts per row of the deadline file inside the window.

    Rows of IDs missing from the roster are kept with a null pseudonym; blank
    cells keep their row with a null count and flag 0.
    """
    d = deadlines.where(within("day", start, end))
    listed = roster.select("uid", F.lit(True).alias("_listed"))
    d = d.join(listed, "uid", "left")
    n = F.col("deadlines").cast("int")
    return d.select(
        F.when(F.col("_listed"), pseudonym("uid", salt)).alias("hashed_uid"),
        F.col("day").alias("date"),
        n.alias("n_deadlines"),
        F.when(n > 0, 1).otherwise(0).alias("has_deadline"),
    )


def daily_report_families(
    reports: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ
) -> DataFrame:
    """Latest mood, stress and sleep answer per participant-day, in one grouped aggregate.

    Each kind keeps the maximum of ``struct(resp_time, values...)`` over its
    own valid rows, so the latest answer wins and same-time answers are
    broken by the larger values.  ``mood_score = happy_raw - sad_raw + 4``.
    A participant-day appears when any kind has an answer; the other kinds'
    columns are then null.  Jobs needing one kind select it, and the
    optimizer drops the other kinds' aggregates.
    """
    r = reports.where(F.col("resp_time").isNotNull()).select(
        "uid", "resp_time", "kind", "happy_raw", "sad_raw", "stress_level", "sleep_hours", "sleep_quality"
    )
    r = localise(r, None, "resp_time", start, end, tz)
    is_mood = (F.col("kind") == "mood") & F.col("happy_raw").isNotNull() & F.col("sad_raw").isNotNull()
    is_stress = (F.col("kind") == "stress") & F.col("stress_level").isNotNull()
    is_sleep = (F.col("kind") == "sleep") & (F.col("sleep_hours").isNotNull() | F.col("sleep_quality").isNotNull())
    agg = r.groupBy("uid", "date").agg(
        F.max(F.when(is_mood, F.struct("resp_time", "happy_raw", "sad_raw"))).alias("mood"),
        F.max(F.when(is_stress, F.struct("resp_time", "stress_level"))).alias("stress"),
        F.max(F.when(is_sleep, F.struct("resp_time", "sleep_hours", "sleep_quality"))).alias("sleep"),
    )
    agg = restrict_to_roster(agg, roster)
    return pseudonymize(agg, salt).select(
        *KEY,
        (F.col("mood.happy_raw") - F.col("mood.sad_raw") + 4).cast("int").alias("mood_score"),
        F.col("mood.happy_raw").cast("int").alias("happy_raw"),
        F.col("mood.sad_raw").cast("int").alias("sad_raw"),
        F.col("stress.stress_level").cast("int").alias("stress_level"),
        F.col("sleep.sleep_hours").cast("int").alias("sleep_hours"),
        F.col("sleep.sleep_quality").cast("int").alias("sleep_quality"),
        F.col("mood").isNotNull().alias("has_mood"),
        (F.col("stress").isNotNull() | F.col("sleep").isNotNull()).alias("has_stress_or_sleep"),
    )


def daily_mood_score(
    reports: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ
) -> DataFrame:
    """One mood score per participant-day: ``happy_raw - sad_raw + 4`` of the latest answer."""
    f = daily_report_families(reports.where(F.col("kind") == "mood"), roster, salt, start, end, tz)
    return f.where(F.col("has_mood")).select(*KEY, "mood_score", "happy_raw", "sad_raw")


def daily_self_reports(
    reports: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ
) -> DataFrame:
    """Latest stress level and latest sleep answer per participant-day."""
    f = daily_report_families(reports.where(F.col("kind").isin("stress", "sleep")), roster, salt, start, end, tz)
    return f.where(F.col("has_stress_or_sleep")).select(*KEY, "stress_level", "sleep_hours", "sleep_quality")
