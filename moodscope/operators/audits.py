"""Data-quality audits: quarantined lines, drop reasons, repeats and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import local_date, within
from moodscope.functions.numbers import decimal_or_int, is_number, parse_number
from moodscope.operators.news import event_type, quadclass_label
from moodscope.operators.cleaning import restrict_to_roster


def activity_quarantine(readings: DataFrame) -> DataFrame:
    """Activity lines whose timestamp does not read as a number, copied unchanged."""
    return readings.where(~is_number("timestamp")).select("uid", "timestamp", F.col("activity").cast("int"))


def interval_quarantine(logs: DataFrame) -> DataFrame:
    """Sensor periods with an unreadable bound (``bad_bound``) or end before start (``reversed``)."""
    s, e = parse_number("start_ts"), parse_number("end_ts")
    reason = F.when(s.isNull() | e.isNull(), F.lit("bad_bound")).when(e < s, F.lit("reversed"))
    return logs.select("uid", "sensor", "start_ts", "end_ts", reason.alias("reason")).where(F.col("reason").isNotNull())


def affect_quarantine(affect: DataFrame) -> DataFrame:
    """Affect answers rejected before scoring, with the first failing reason."""
    reason = (
        F.when(F.col("resp_time").isNull(), F.lit("missing_time"))
        .when(F.col("picture_idx").isNull(), F.lit("missing_index"))
        .when(decimal_or_int("picture_idx").isNull(), F.lit("bad_index"))
    )
    return affect.select("uid", F.col("resp_time").cast("bigint"), "picture_idx", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def gps_fix_audit(gps: DataFrame, max_accuracy: float = C.MAX_GPS_ACCURACY) -> DataFrame:
    """Per uid: fixes, fixes missing time or position, inaccurate fixes and kept fixes."""
    missing = F.col("time").isNull()
    for c in ("latitude", "longitude"):
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
    inaccurate = ~missing & (F.col("accuracy").isNull() | ~(F.col("accuracy") <= max_accuracy))
    kept = ~missing & (F.col("accuracy") <= max_accuracy)
    return gps.groupBy("uid").agg(
        F.count("*").alias("n_fixes"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(inaccurate).alias("n_inaccurate"),
        F.count_if(kept).alias("n_kept"),
    )


def repeated_lines(name: str, df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows (all columns, nulls equal) and repeats of a table.

    Grouping by every column is partially aggregated, so repeats collapse
    before the shuffle.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count("*").alias("n_distinct"),
    ).select("table_name", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))


def unlisted_participants(roster: DataFrame, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """IDs found in the given tables but not on the roster, with row and table counts.

    Each table is reduced to per-ID counts first, so only one row per ID and
    table reaches the final grouping.
    """
    parts = None
    for name, df in tables:
        p = df.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.count("*").alias("_n")).withColumn("_t", F.lit(name))
        parts = p if parts is None else parts.unionByName(p)
    listed = roster.select("uid")
    out = parts.join(listed, "uid", "left_anti").groupBy("uid").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count_distinct("_t").cast("int").alias("n_tables")
    )
    return out


def news_late_events(archive: DataFrame) -> DataFrame:
    """Per archive day: lines, lines dated before the archive, largest delay and bad ``Day`` values."""
    day = F.try_to_date(F.col("Day"), "yyyyMMdd")
    strict = F.when(F.trim(F.col("Day")).rlike(r"^[0-9]{8}$"), day)
    a = archive.select("file_date", strict.alias("_day"))
    late = F.col("_day") < F.col("file_date")
    return a.groupBy("file_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.datediff(F.col("file_date"), F.col("_day")))).cast("int").alias("max_lag_days"),
        F.count_if(F.col("_day").isNull()).alias("n_bad_day"),
    )


def event_code_audit(archive: DataFrame, start=C.INDEX_START, end=C.INDEX_END) -> DataFrame:
    """Raw root and quad class code pairs of the window with their labels and line counts."""
    a = archive.where(within("file_date", start, end))
    return (
        a.groupBy("EventRootCode", "QuadClass")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "EventRootCode", "QuadClass",
            event_type(F.col("EventRootCode")).alias("event_type"),
            quadclass_label(F.col("QuadClass")).alias("quadclass_label"),
            "n_rows",
        )
    )


def salient_event_type_daily(salient: DataFrame) -> DataFrame:
    """Per day and event type: count, mentions, mean tone and share of the day's salient events."""
    from pyspark.sql import Window

    g = salient.groupBy("date", "event_type").agg(
        F.count("*").alias("n_events"), F.sum("NumMentions").cast("bigint").alias("total_mentions"), F.avg("AvgTone").alias("avg_tone")
    )
    day_total = F.sum("n_events").over(Window.partitionBy("date"))
    return g.withColumn("share", F.col("n_events") / day_total)


def response_coverage(affect: DataFrame, roster: DataFrame, tz: str = C.STUDY_TZ) -> DataFrame:
    """First day, last day and distinct local days of roster affect answers (no window)."""
    a = restrict_to_roster(affect.where(F.col("resp_time").isNotNull() & (F.col("resp_time") != 0)), roster)
    a = a.select(local_date(F.col("resp_time").cast("bigint"), tz).alias("d"))
    return a.agg(F.min("d").alias("first_day"), F.max("d").alias("last_day"), F.count_distinct("d").alias("n_days"))
