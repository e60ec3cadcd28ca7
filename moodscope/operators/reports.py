"""Reports over the daily index and the top events.

The inputs here are day-level tables (one row per index day) or the top
events (at most a handful per day), so global orderings and windows over
them are bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import round_half_even
from moodscope.operators.context import calendar_features


def best_and_worst_days(index: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest (side ``worst``) and ``n`` highest (``best``) compound mood days.

    Rank 1 is the most extreme; equal scores rank the earlier date first.
    """
    cols = ["date", "compound_mood", "mood_label", "gdelt_dominant_event"]
    worst = index.orderBy(F.col("compound_mood").asc(), F.col("date").asc()).limit(n).select(*cols)
    best = index.orderBy(F.col("compound_mood").desc(), F.col("date").asc()).limit(n).select(*cols)
    w_worst = Window.orderBy(F.col("compound_mood").asc(), F.col("date").asc())
    w_best = Window.orderBy(F.col("compound_mood").desc(), F.col("date").asc())
    return worst.select(F.lit("worst").alias("side"), F.row_number().over(w_worst).alias("rank"), *cols).unionByName(
        best.select(F.lit("best").alias("side"), F.row_number().over(w_best).alias("rank"), *cols)
    )


def extreme_days(index: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` days with the largest absolute compound mood (earlier date on ties)."""
    return index.orderBy(F.abs("compound_mood").desc(), F.col("date").asc()).limit(n).select("date", "compound_mood")


def events_on_extreme_days(top_events: DataFrame, days: DataFrame, limit: int = 20) -> DataFrame:
    """Top events of the given days, by date then salience, cut to ``limit`` (earliest days first)."""
    rest = [F.col(c).asc() for c in top_events.columns if c not in ("date", "salience_score")]
    return (
        top_events.join(days.select("date"), "date", "left_semi")
        .orderBy(F.col("date").asc(), F.col("salience_score").desc(), *rest)
        .limit(limit)
    )


def _day_label(c: str = "date"):
    return F.date_format(F.col(c), "MMM dd")


def _signed(c: str):
    v = round_half_even(F.col(c), 1)
    return F.format_string("%+.1f", v)


def _klass(c: str, cut: float = 3.0):
    x = F.col(c)
    return F.when(x < -cut, "negative").when(x > cut, "positive").otherwise("neutral")


def event_report_rows(events: DataFrame) -> DataFrame:
    """Text form of events for a report table: short labels, signed measures, separators."""
    return events.select(
        _day_label().alias("day_label"),
        F.substring("event_description", 1, 36).alias("event"),
        F.substring("event_type", 1, 14).alias("type"),
        F.substring("quadclass_label", 1, 12).alias("quad"),
        _signed("AvgTone").alias("tone"),
        _klass("AvgTone").alias("tone_class"),
        _signed("GoldsteinScale").alias("goldstein"),
        _klass("GoldsteinScale").alias("goldstein_class"),
        F.format_number(F.col("NumMentions"), 0).alias("mentions"),
        F.format_number(F.col("NumSources"), 0).alias("sources"),
    )


def known_events_frame(spark: SparkSession, events: Sequence[tuple[str, str, str]] = C.KNOWN_EVENTS) -> DataFrame:
    """The annotated public events as ``(date, category, polarity)``."""
    rows = [(C.to_date(d), category, polarity) for d, category, polarity in events]
    return spark.createDataFrame(rows, "date date, category string, polarity string")


def annotate_nearest_day(known: DataFrame, index: DataFrame, start=C.INDEX_START, end=C.INDEX_END) -> DataFrame:
    """Compound mood on the index day nearest each known event in the window (0 if none).

    An as-of lookup in both directions: events and index days are stacked in
    date order, and each event takes the last index day at or before it and
    the first one after it; the nearer wins, the earlier on equal distance.
    """
    s, e = C.check_window(start, end)
    ev = known.where(F.col("date").between(F.lit(s), F.lit(e)))
    idx = index.select("date", "compound_mood")
    stacked = idx.select(
        "date", F.lit(0).alias("_kind"), F.col("date").alias("_idx_date"), "compound_mood",
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("polarity"),
    ).unionByName(
        ev.select(
            "date", F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_idx_date"),
            F.lit(None).cast("double").alias("compound_mood"), "category", "polarity",
        )
    )
    order = Window.orderBy("date", "_kind")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    j = stacked.select(
        "*",
        F.last(F.when(F.col("_kind") == 0, F.struct("_idx_date", "compound_mood")), ignorenulls=True).over(before).alias("_prev"),
        F.first(F.when(F.col("_kind") == 0, F.struct("_idx_date", "compound_mood")), ignorenulls=True).over(after).alias("_next"),
    ).where(F.col("_kind") == 1)
    dp = F.datediff(F.col("date"), F.col("_prev._idx_date"))
    dn = F.datediff(F.col("_next._idx_date"), F.col("date"))
    pick = (
        F.when(F.col("_prev").isNull(), F.col("_next.compound_mood"))
        .when(F.col("_next").isNull(), F.col("_prev.compound_mood"))
        .when(dp <= dn, F.col("_prev.compound_mood"))
        .otherwise(F.col("_next.compound_mood"))
    )
    return j.select("date", "category", "polarity", F.coalesce(pick, F.lit(0.0)).alias("compound_mood"))


def daily_summary(index: DataFrame) -> DataFrame:
    """Date-ordered daily report at 2 decimals."""
    return index.orderBy("date").select(
        "date",
        _day_label().alias("day_label"),
        round_half_even(F.col("gdelt_avg_tone"), 2).alias("avg_tone"),
        round_half_even(F.col("gdelt_avg_goldstein"), 2).alias("goldstein"),
        F.col("gdelt_salient_events").alias("salient_events"),
        round_half_even(F.col("trends_zscore"), 2).alias("anxiety_z"),
        F.col("compound_mood").alias("mood"),
        F.col("mood_label").alias("label"),
    )


def mood_distribution(index: DataFrame) -> DataFrame:
    """Days per mood label, most frequent first."""
    return index.groupBy("mood_label").agg(F.count("*").alias("n_days")).orderBy(F.col("n_days").desc(), "mood_label")


def mood_index_weekly(index: DataFrame, term_start=C.TERM_START) -> DataFrame:
    """Weekly summary of the index over term weeks."""
    negative = F.col("mood_label").isin("Mildly negative", "Negative")
    return (
        calendar_features(index, term_start)
        .groupBy("week_num")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("compound_mood").alias("mean_compound"),
            F.min("compound_mood").alias("min_compound"),
            F.max("compound_mood").alias("max_compound"),
            F.count_if(negative).alias("n_negative_days"),
        )
    )
