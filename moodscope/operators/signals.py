"""Search interest and the compound public mood index.

Search interest arrives in keyword batches.  The batches are aligned on
date into one long ``(date, keyword, interest)`` table, averaged per day,
lagged, z-scored and combined with the news signal on a gap-free calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import round_half_even
from moodscope.operators.stats import clipped_zscore, lag_with_fallback

NEWS_FILL_COLUMNS = (
    "gdelt_mood", "gdelt_avg_tone", "gdelt_avg_goldstein", "gdelt_total_mentions",
    "gdelt_total_sources", "gdelt_salient_events",
)
SEARCH_FILL_COLUMNS = ("trends_avg", "trends_zscore", "trends_mood")

INDEX_COLUMNS = [
    "date", "gdelt_mood", "gdelt_avg_tone", "gdelt_avg_goldstein", "gdelt_total_mentions",
    "gdelt_total_sources", "gdelt_salient_events", "gdelt_dominant_event", "trends_avg",
    "trends_zscore", "trends_mood", "compound_mood", "mood_label",
]


def merge_search_batches(interest: DataFrame) -> DataFrame:
    """Align keyword batches on date; each keyword keeps the values of its first batch.

    One row per (date, keyword) for every date of any batch and every keyword,
    compared as they are written.  Each keyword gets the set of all dates, one
    array of calendar days, and then its own values.
    """
    source = interest.groupBy("keyword").agg(F.min("batch").alias("batch"))
    values = interest.join(source, ["keyword", "batch"], "left_semi").groupBy("date", "keyword").agg(F.max("interest").cast("int").alias("interest"))
    dates = interest.agg(F.collect_set("date")).scalar()
    grid = source.select("keyword", dates.alias("dates")).select(F.explode("dates").alias("date"), "keyword")
    return grid.join(values, ["date", "keyword"], "left").select("date", "keyword", "interest")


def daily_search_average(merged: DataFrame) -> DataFrame:
    """``trends_avg``: mean non-null interest over keywords per date (null if none)."""
    return merged.groupBy("date").agg(F.avg("interest").alias("trends_avg"))


def search_mood(merged: DataFrame, lag: int = C.SEARCH_LAG, clip: float = C.ZSCORE_CLIP) -> DataFrame:
    """Daily search anxiety: unlagged mean, lagged clipped z-score and negated mood score.

    The lag counts rows in date order, not calendar days; ``lag=-1`` takes
    the next row instead.
    """
    avg = daily_search_average(merged)
    lagged = lag_with_fallback(avg, "trends_avg", lag, out="_lagged")
    z = clipped_zscore(lagged, "_lagged", clip)
    mood = -round_half_even(F.col("_z") / F.lit(clip) * F.lit(100.0), 1) + F.lit(0.0)
    return z.select("date", "trends_avg", F.col("_z").alias("trends_zscore"), mood.alias("trends_mood"))


def calendar(spark: SparkSession, start=C.INDEX_START, end=C.INDEX_END) -> DataFrame:
    """One row per day of the inclusive window, as ``date``."""
    s, e = C.check_window(start, end)
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date"))


def align_to_calendar(days: DataFrame, news: DataFrame, search: DataFrame) -> DataFrame:
    """Left-join both daily signals to the calendar and fill gaps with 0 (dominant event with '')."""
    out = days.join(news, "date", "left").join(search, "date", "left")
    fills = {c: 0 for c in NEWS_FILL_COLUMNS + SEARCH_FILL_COLUMNS}
    fills["gdelt_dominant_event"] = ""
    return out.fillna(fills)


def compound_mood(df: DataFrame, news_weight: float = C.NEWS_WEIGHT, search_weight: float = C.SEARCH_WEIGHT) -> DataFrame:
    """``compound_mood``: weighted sum of the rounded news and search moods, at 1 decimal.

    Weights are not rescaled when one signal is missing (it counts as 0).
    """
    v = F.lit(float(news_weight)) * F.col("gdelt_mood") + F.lit(float(search_weight)) * F.col("trends_mood")
    return df.withColumn("compound_mood", round_half_even(v, 1))


def mood_label(df: DataFrame, col: str = "compound_mood") -> DataFrame:
    """Label the compound score; the first threshold met wins."""
    x = F.col(col)
    expr = None
    for cut, name in C.MOOD_LABELS:
        expr = F.when(x >= cut, F.lit(name)) if expr is None else expr.when(x >= cut, F.lit(name))
    return df.withColumn("mood_label", expr.otherwise(F.lit(C.MOOD_LABEL_FLOOR)))


def societal_mood_index(
    spark: SparkSession, news: DataFrame, search: DataFrame, start=C.INDEX_START, end=C.INDEX_END,
    news_weight: float = C.NEWS_WEIGHT, search_weight: float = C.SEARCH_WEIGHT,
) -> DataFrame:
    """The daily public mood index on a gap-free calendar (13 columns)."""
    days = calendar(spark, start, end)
    out = mood_label(compound_mood(align_to_calendar(days, news, search), news_weight, search_weight))
    out = out.select(*INDEX_COLUMNS)
    return out.withColumn("gdelt_total_mentions", F.col("gdelt_total_mentions").cast("bigint")).withColumn(
        "gdelt_total_sources", F.col("gdelt_total_sources").cast("bigint")
    ).withColumn("gdelt_salient_events", F.col("gdelt_salient_events").cast("bigint"))
