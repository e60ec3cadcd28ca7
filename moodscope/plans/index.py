"""Public mood index jobs: news staging, salience, signals and the daily index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators import audits as A
from moodscope.operators import news as N
from moodscope.operators import signals as G
from moodscope.plans.common import new_output, tables, write_output
from moodscope.functions import whole_or_zero
from moodscope.sources.files import csv_round_trip, unpack_event_archives


def staged_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed archive lines of the index window (lazy)."""
    return N.stage_events(tables(spark, base_dir).news_events, C.INDEX_START, C.INDEX_END)


def salient(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.salient_events(staged_events(spark, base_dir))


def news_archive_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the window's archive lines into a typed table partitioned by archive day."""
    df = staged_events(spark, base_dir)
    return write_output(spark, base_dir, "news_staging", df, partition_by="date").select(*df.columns)


def event_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load delivered daily archives into staging, each whole or not at all, and report on each.

    Every archive is unpacked once; staging and the report read what was unpacked.
    """
    files = spark.read.parquet(tables(spark, base_dir).path("raw_files"))
    lines = write_output(spark, base_dir, "archive_lines", unpack_event_archives(files, C.INDEX_START, C.INDEX_END))
    staged = N.stage_events(lines.where("loaded = 1").drop("path", "loaded"), C.INDEX_START, C.INDEX_END)
    write_output(spark, base_dir, "archive_staging", staged, partition_by="date")
    domestic = (F.col("loaded") == 1) & F.col("ActionGeo_CountryCode").eqNullSafe(C.NEWS_COUNTRY)
    salient = domestic & (whole_or_zero("NumSources") >= C.MIN_SOURCES) & (whole_or_zero("NumMentions") >= C.MIN_MENTIONS)
    return lines.groupBy("path", F.col("file_date").alias("date")).agg(
        F.max("loaded").alias("loaded"), F.count_if(F.col("loaded") == 1).alias("n_lines"),
        F.count_if(domestic).alias("n_in_country"), F.count_if(salient).alias("n_salient"))


def salient_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salient in-country events with labels, description and salience score."""
    return salient(spark, base_dir).select(*N.SALIENT_EVENT_COLUMNS)


def event_prominence_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per salient event: its day's median mentions, prominence multiplier, weight and event mood."""
    w = N.prominence_weights(N.event_mood(salient(spark, base_dir)))
    return w.select("date", "GlobalEventID", "NumMentions", "day_median", "prominence_mult", "effective_weight", "event_mood")


def news_mood_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily news mood signal and news statistics for each day with salient events."""
    return N.news_mood(salient(spark, base_dir))


def search_batch_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search interest batches aligned on date, each keyword from its first batch."""
    return G.merge_search_batches(tables(spark, base_dir).search_interest)


def search_mood_daily(spark: SparkSession, base_dir: str, lag: int = C.SEARCH_LAG) -> DataFrame:
    """Daily search anxiety signal with the row lag of the original scoring."""
    return G.search_mood(search_batch_merge(spark, base_dir), lag)


def search_mood_documented_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search anxiety signal where each day takes the next day's searches."""
    return G.search_mood(search_batch_merge(spark, base_dir), -1)


def mood_index(spark: SparkSession, base_dir: str, events: DataFrame | None = None) -> DataFrame:
    """The 72-day index as a lazy DataFrame (not written), from given salient events or the archive's."""
    news = news_mood_daily(spark, base_dir) if events is None else N.news_mood(events)
    return G.societal_mood_index(spark, news, search_mood_daily(spark, base_dir))


def top_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.top_events_per_day(salient(spark, base_dir))


def write_index(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the daily index and top events tables, both from one scan of the archive."""
    columns = {"date", "GlobalEventID", *N.TOP_EVENT_COLUMNS}
    events = write_output(spark, base_dir, "salient_events", salient(spark, base_dir).select(*sorted(columns)))
    index = write_output(spark, base_dir, "mood_index", mood_index(spark, base_dir, events))
    return index, write_output(spark, base_dir, "top_events", N.top_events_per_day(events))


def societal_mood_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and overwrite the daily index and top events tables; returns the index."""
    return write_index(spark, base_dir)[0]


def top_events_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most salient events of each day in report columns."""
    return top_events(spark, base_dir)


def salience_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive day, in-country lines before and after the salience filter."""
    return N.salience_funnel(staged_events(spark, base_dir))


def salient_event_type_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and event type: count, mentions, mean tone and share of salient events."""
    return A.salient_event_type_daily(salient(spark, base_dir))


def event_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw root and quad class codes of the window with their labels."""
    return A.event_code_audit(tables(spark, base_dir).news_events)


def news_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive day: lines reporting earlier events and how late they are."""
    return A.news_late_events(tables(spark, base_dir).news_events)


def index_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the index and top events as headed CSV folders and check the read-back."""
    index, top = write_index(spark, base_dir)
    a = csv_round_trip(spark, "mood_index", index, new_output(spark, base_dir, "csv", "mood_index"))
    b = csv_round_trip(spark, "top_events", top, new_output(spark, base_dir, "csv", "top_events"))
    return a.unionByName(b)
