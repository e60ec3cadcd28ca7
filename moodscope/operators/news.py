"""News events: staging, salience, labels, event mood and the daily news signal.

Archive rows arrive as 58 text columns.  Staging types the five measures and
keys each row by its archive day; every later step works on the salient
in-country subset, which is a small fraction of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import lookup, number_or_zero, pad_code, round_half_even, title_case, whole_or_zero, within
from moodscope.operators.stats import clipped_zscore
from moodscope.sources.tables import ARCHIVE_COLUMNS

REAL_MEASURES = ("GoldsteinScale", "AvgTone")
WHOLE_MEASURES = ("NumMentions", "NumSources", "NumArticles")

# Report columns of the top events table.
TOP_EVENT_COLUMNS = [
    "date", "event_description", "event_type", "quadclass_label", "AvgTone", "GoldsteinScale",
    "NumMentions", "NumSources", "NumArticles", "salience_score",
    "Actor1Name", "Actor2Name", "ActionGeo_FullName", "EventCode", "SOURCEURL",
]


def typed_measures(archive: DataFrame) -> list:
    """Select list of the archive columns with the five measures typed (bad text as 0)."""
    out = []
    for c in ARCHIVE_COLUMNS:
        if c in REAL_MEASURES:
            out.append(number_or_zero(c).alias(c))
        elif c in WHOLE_MEASURES:
            out.append(whole_or_zero(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def stage_events(archive: DataFrame, start=C.INDEX_START, end=C.INDEX_END, date_col: str = "file_date") -> DataFrame:
    """Archive lines of the window, keyed by their archive day, measures typed.

    ``date`` is the day of the archive a line came in, not its ``Day`` field.
    Repeated lines are kept.  The window filter is on the archive day, so a
    table partitioned by that day is pruned at the scan.
    """
    return archive.where(within(date_col, start, end)).select(F.col(date_col).alias("date"), *typed_measures(archive))


def event_type(root_code) -> "F.Column":
    """Root code trimmed and zero-padded to two characters, named; ``Other`` otherwise."""
    return lookup(pad_code(root_code), C.ROOT_EVENT_NAMES, "Other")


def quadclass_label(quad) -> "F.Column":
    """Untrimmed quad class 1-4 named; ``Unknown`` otherwise."""
    return lookup(quad, C.QUAD_CLASS_NAMES, "Unknown")


def label_event_codes(df: DataFrame) -> DataFrame:
    """Add ``event_type`` and ``quadclass_label``."""
    return df.withColumn("event_type", event_type(F.col("EventRootCode"))).withColumn(
        "quadclass_label", quadclass_label(F.col("QuadClass"))
    )


def describe_events(df: DataFrame) -> DataFrame:
    """Add ``event_description``: ``Actor1 -> Actor2 (event_type)``, names title-cased, missing as Unknown."""
    a1 = F.coalesce(title_case(F.col("Actor1Name")), F.lit("Unknown"))
    a2 = F.coalesce(title_case(F.col("Actor2Name")), F.lit("Unknown"))
    return df.withColumn("event_description", F.concat(a1, F.lit(" -> "), a2, F.lit(" ("), F.col("event_type"), F.lit(")")))


def is_salient(country: str = C.NEWS_COUNTRY, min_sources: int = C.MIN_SOURCES, min_mentions: int = C.MIN_MENTIONS):
    """Predicate on staged rows: in-country and widely covered."""
    return (
        (F.col("ActionGeo_CountryCode") == country)
        & (F.col("NumSources") >= min_sources)
        & (F.col("NumMentions") >= min_mentions)
    )


def salient_events(
    staged: DataFrame,
    country: str = C.NEWS_COUNTRY,
    min_sources: int = C.MIN_SOURCES,
    min_mentions: int = C.MIN_MENTIONS,
) -> DataFrame:
    """Salient in-country events with labels, description and ``salience_score``.

    Keeps every staged column and adds the derived ones.
    """
    s = staged.where(is_salient(country, min_sources, min_mentions))
    s = describe_events(label_event_codes(s))
    return s.withColumn("salience_score", (F.col("NumMentions") * F.col("NumSources")).cast("bigint"))


SALIENT_EVENT_COLUMNS = [
    "date", "GlobalEventID", "event_type", "quadclass_label", "event_description", "salience_score",
    "GoldsteinScale", "AvgTone", "NumMentions", "NumSources", "NumArticles",
]


def event_mood(df: DataFrame, goldstein_weight: float = C.GOLDSTEIN_WEIGHT) -> DataFrame:
    """Add ``event_mood = AvgTone * (1 - w) + GoldsteinScale * 10 * w``."""
    w = float(goldstein_weight)
    tone_share = round(1.0 - w, 12)
    return df.withColumn("event_mood", F.col("AvgTone") * F.lit(tone_share) + (F.col("GoldsteinScale") * 10) * F.lit(w))


def prominence_weights(
    events: DataFrame, threshold: float = C.PROMINENCE_THRESHOLD, boost: float = C.PROMINENCE_BOOST
) -> DataFrame:
    """Add ``day_median``, ``prominence_mult`` and ``effective_weight`` to salient events.

    The per-day median of mentions is a grouped exact median (one row per
    day) joined back on date; the day table is tiny, so the join is a
    broadcast and the events are not shuffled for it.
    """
    med = events.groupBy("date").agg(F.median(F.col("NumMentions").cast("double")).alias("day_median"))
    e = events.join(F.broadcast(med), "date", "left")
    mult = F.when(F.col("NumMentions") > F.lit(float(threshold)) * F.col("day_median"), F.lit(float(boost))).otherwise(F.lit(1.0))
    return e.withColumn("prominence_mult", mult).withColumn(
        "effective_weight", F.col("NumMentions").cast("double") * F.col("prominence_mult")
    )


def daily_news_raw(
    salient: DataFrame,
    goldstein_weight: float = C.GOLDSTEIN_WEIGHT,
    threshold: float = C.PROMINENCE_THRESHOLD,
    boost: float = C.PROMINENCE_BOOST,
) -> DataFrame:
    """Per day: weighted event mood (0 when weights sum to 0) and plain news statistics, before scoring.

    An event's weight depends only on its day and its mentions, so events are
    first summed by both; the day's median comes from those counts, and the
    events are read once.  The dominant event is the description of the
    heaviest event, ties broken by the lowest numeric event ID.
    """
    order = -F.coalesce(F.col("GlobalEventID").try_cast("bigint"), F.lit(0))
    alike = event_mood(salient, goldstein_weight).groupBy("date", "NumMentions").agg(
        F.count("*").alias("n"), F.count("GlobalEventID").alias("n_ids"), F.sum("event_mood").alias("mood"), F.sum("AvgTone").alias("tone"),
        F.sum("GoldsteinScale").alias("goldstein"), F.sum("NumSources").alias("sources"),
        F.max_by(F.struct("Actor1Name", "Actor2Name", "event_type"), order).alias("described"), F.max(order).alias("order"))
    median = F.expr("percentile(NumMentions, 0.5D, n)").over(Window.partitionBy("date"))
    boosted = F.when(F.col("NumMentions") > F.lit(float(threshold)) * median, F.lit(float(boost))).otherwise(F.lit(1.0))
    w, n = F.col("w"), F.sum("n")
    daily = alike.withColumn("w", F.col("NumMentions").cast("double") * boosted).groupBy("date").agg(
        (F.sum("tone") / n).alias("gdelt_avg_tone"),
        (F.sum("goldstein") / n).alias("gdelt_avg_goldstein"),
        F.sum(F.col("NumMentions") * F.col("n")).cast("bigint").alias("gdelt_total_mentions"),
        F.sum("sources").cast("bigint").alias("gdelt_total_sources"),
        F.sum("n_ids").cast("bigint").alias("gdelt_salient_events"),
        F.max_by("described", F.struct(w, "order")).alias("dominant"),
        F.coalesce(F.try_divide(F.sum(F.col("mood") * w), F.sum(w * F.col("n"))), F.lit(0.0)).alias("gdelt_mood_raw"),
    )
    # only the events that dominate a day are put into words
    described = describe_events(daily.select("*", "dominant.*"))
    return described.withColumnRenamed("event_description", "gdelt_dominant_event").drop("dominant", "Actor1Name", "Actor2Name", "event_type")


def score_news(daily: DataFrame, clip: float = C.ZSCORE_CLIP) -> DataFrame:
    """Daily news mood: the weighted event mood as a clipped z-score scaled to +-100.

    The z-score runs over the day-level table (one row per day with salient
    events), which is bounded by the calendar, not by the archive size.
    """
    z = clipped_zscore(daily, "gdelt_mood_raw", clip)
    mood = round_half_even(F.col("_z") / F.lit(clip) * F.lit(100.0), 1)
    return z.select(
        "date",
        mood.alias("gdelt_mood"),
        "gdelt_avg_tone",
        "gdelt_avg_goldstein",
        "gdelt_total_mentions",
        "gdelt_total_sources",
        "gdelt_salient_events",
        "gdelt_dominant_event",
    )


def news_mood(
    salient: DataFrame,
    goldstein_weight: float = C.GOLDSTEIN_WEIGHT,
    threshold: float = C.PROMINENCE_THRESHOLD,
    boost: float = C.PROMINENCE_BOOST,
    clip: float = C.ZSCORE_CLIP,
) -> DataFrame:
    """Daily news mood from salient events (per-day signal, then scoring across days)."""
    return score_news(daily_news_raw(salient, goldstein_weight, threshold, boost), clip)


def top_events_per_day(salient: DataFrame, n: int = C.TOP_EVENTS) -> DataFrame:
    """The ``n`` most salient events of each day in report columns.

    ``row_number() <= n`` over a per-day window plans as a group limit that
    also runs before the shuffle, so even a very heavy news day sends only
    ``n`` rows per task.  Ties are broken by the lowest numeric event ID.
    """
    w = Window.partitionBy("date").orderBy(F.col("salience_score").desc(), F.col("GlobalEventID").try_cast("bigint").asc())
    top = salient.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.select(
        "date",
        "event_description",
        "event_type",
        "quadclass_label",
        round_half_even(F.col("AvgTone"), 2).alias("AvgTone"),
        round_half_even(F.col("GoldsteinScale"), 2).alias("GoldsteinScale"),
        "NumMentions",
        "NumSources",
        "NumArticles",
        "salience_score",
        "Actor1Name",
        "Actor2Name",
        "ActionGeo_FullName",
        "EventCode",
        "SOURCEURL",
    )


def salience_funnel(staged: DataFrame, country: str = C.NEWS_COUNTRY, min_sources=C.MIN_SOURCES, min_mentions=C.MIN_MENTIONS) -> DataFrame:
    """Per archive day: in-country lines before and after the salience filter."""
    in_country = F.col("ActionGeo_CountryCode") == country
    return staged.groupBy("date").agg(
        F.count_if(in_country).alias("n_in_country"),
        F.count_if(is_salient(country, min_sources, min_mentions)).alias("n_salient"),
    )
