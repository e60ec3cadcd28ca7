"""Data-quality jobs over the raw delivery tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodscope.operators import audits as A
from moodscope.plans.common import tables, write_output

RAW_TABLES = ("activity_readings", "interval_logs", "affect_responses", "gps_fixes", "self_reports", "news_events")


def activity_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity lines with an unreadable timestamp; writes the quarantine table."""
    return write_output(spark, base_dir, "quarantine/activity", A.activity_quarantine(tables(spark, base_dir).activity_readings))


def interval_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor periods with unreadable or reversed bounds; writes the quarantine table."""
    return write_output(spark, base_dir, "quarantine/intervals", A.interval_quarantine(tables(spark, base_dir).interval_logs))


def affect_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affect answers rejected before scoring; writes the quarantine table."""
    return write_output(spark, base_dir, "quarantine/affect", A.affect_quarantine(tables(spark, base_dir).affect_responses))


def gps_fix_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uid: GPS fixes kept and dropped by reason."""
    return A.gps_fix_audit(tables(spark, base_dir).gps_fixes)


def repeated_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly repeated rows in each raw delivery table."""
    t = tables(spark, base_dir)
    out = None
    for name in RAW_TABLES:
        r = A.repeated_lines(name, t.read(name))
        out = r if out is None else out.unionByName(r)
    return out


def unlisted_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """IDs in sensor or survey data missing from the roster, with their row counts."""
    t = tables(spark, base_dir)
    names = ("activity_readings", "interval_logs", "affect_responses", "gps_fixes", "deadline_matrix", "self_reports")
    return A.unlisted_participants(t.participants, [(n, t.read(n)) for n in names])


def response_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day, last day and distinct local days of roster affect answers."""
    t = tables(spark, base_dir)
    return A.response_coverage(t.affect_responses, t.participants)
