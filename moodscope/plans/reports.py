"""Report jobs over the daily index and its top events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodscope.operators import reports as R
from moodscope.plans.index import mood_index, top_events


def best_and_worst_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five lowest and five highest compound mood days."""
    return R.best_and_worst_days(mood_index(spark, base_dir))


def extreme_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six index days with the largest absolute compound mood."""
    return R.extreme_days(mood_index(spark, base_dir))


def events_on_extreme_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to twenty top events of the extreme days, earliest days first."""
    return R.events_on_extreme_days(top_events(spark, base_dir), R.extreme_days(mood_index(spark, base_dir)))


def event_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text form of the extreme-day events."""
    return R.event_report_rows(events_on_extreme_days(spark, base_dir))


def known_event_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound mood on the index day nearest each annotated public event."""
    return R.annotate_nearest_day(R.known_events_frame(spark), mood_index(spark, base_dir))


def daily_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-ordered daily report of the index."""
    return R.daily_summary(mood_index(spark, base_dir))


def mood_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index days per mood label."""
    return R.mood_distribution(mood_index(spark, base_dir))


def mood_index_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly summary of the index."""
    return R.mood_index_weekly(mood_index(spark, base_dir))
