"""The public mood index under many settings at once.

News events are read once.  Those alike in day, mentions and source limits met are
summed first, and only these few rows are spread over the settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import round_half_even
from moodscope.operators.effects import correlations
from moodscope.operators.news import event_mood, is_salient
from moodscope.operators.signals import calendar, search_mood
from moodscope.operators.stats import clipped_zscore

SETTINGS = ["min_sources", "min_mentions", "prominence_boost", "search_lag", "news_weight"]
#: The index's own settings.
OWN = (C.MIN_SOURCES, C.MIN_MENTIONS, int(C.PROMINENCE_BOOST), C.SEARCH_LAG, C.NEWS_WEIGHT)


def _each(values: Sequence) -> Column:
    return F.explode(F.array(*[F.lit(v) for v in values]))


def news_moods(staged: DataFrame, sources: Sequence[int], mentions: Sequence[int], boosts: Sequence[int]) -> DataFrame:
    """The daily news mood for each pair of salience limits and each prominence boost."""
    events = event_mood(staged.where(is_salient(min_sources=min(sources), min_mentions=min(mentions))))
    limits = F.filter(F.array(*[F.lit(s) for s in sources]), lambda s: s <= F.col("NumSources"))
    alike = events.groupBy("date", "NumMentions", limits.alias("met")).agg(F.count("*").alias("n"), F.sum("event_mood").alias("mood"))
    spread = alike.select("*", F.explode("met").alias("min_sources")).select("*", _each(mentions).alias("min_mentions")).where("NumMentions >= min_mentions")
    median = F.expr("percentile(NumMentions, 0.5D, n)").over(Window.partitionBy("min_sources", "min_mentions", "date"))
    boosted = spread.withColumn("median", median).withColumn("prominence_boost", _each(boosts))
    prominent = F.col("NumMentions") > C.PROMINENCE_THRESHOLD * F.col("median")
    w = F.col("NumMentions") * F.when(prominent, F.col("prominence_boost")).otherwise(1)
    daily = boosted.withColumn("w", w.cast("double")).groupBy(*SETTINGS[:3], "date").agg(
        F.coalesce(F.try_divide(F.sum(F.col("mood") * F.col("w")), F.sum(F.col("w") * F.col("n"))), F.lit(0.0)).alias("raw"))
    scored = clipped_zscore(daily, "raw", C.ZSCORE_CLIP, by=SETTINGS[:3])
    return scored.select(*SETTINGS[:3], "date", round_half_even(F.col("_z") / C.ZSCORE_CLIP * 100.0, 1).alias("news"))


def settings_sweep(
    staged: DataFrame, merged_search: DataFrame, affect: DataFrame, sources: Sequence[int] = (2, 5, 10), mentions: Sequence[int] = (10, 20, 40),
    boosts: Sequence[int] = (1, 5), lags: Sequence[int] = (1, -1), weights: Sequence[float] = (0.2, 0.4, 0.6),
) -> DataFrame:
    """Per combination of settings: how far the compound mood moves from the index's own, and its correlation with affect.

    affect has date and mean_affect.  The index's own settings have to be among the
    values.  A day without a signal counts as 0 for it, as in the index.
    """
    combinations = [F.struct(*[F.lit(v).alias(name) for name, v in zip(SETTINGS, values, strict=True)]) for values in product(sources, mentions, boosts, lags, weights)]
    if OWN not in set(product(sources, mentions, boosts, lags, weights)):
        raise ValueError(f"the index's own settings {OWN} aren't among the values")
    days = calendar(staged.sparkSession).select("date", F.explode(F.array(*combinations)).alias("s")).select("date", "s.*")
    searches = None
    for lag in lags:
        one = search_mood(merged_search, lag).select("date", F.lit(lag).alias("search_lag"), F.col("trends_mood").alias("search"))
        searches = one if searches is None else searches.unionByName(one)
    joined = days.join(news_moods(staged, sources, mentions, boosts), [*SETTINGS[:3], "date"], "left").join(searches, ["date", "search_lag"], "left").fillna(0, ["news", "search"])
    compound = joined.withColumn("mood", F.col("news_weight") * F.col("news") + (1 - F.col("news_weight")) * F.col("search"))
    is_own = F.struct(*SETTINGS) == F.struct(*[F.lit(v).alias(name) for name, v in zip(SETTINGS, OWN, strict=True)])
    own = F.max(F.when(is_own, F.col("mood"))).over(Window.partitionBy("date"))
    moods = compound.withColumn("own", own).join(affect.select("date", "mean_affect"), "date", "left")
    shifts = moods.groupBy(*SETTINGS).agg(F.round(F.avg(F.abs(F.col("mood") - F.col("own"))), 6).alias("mean_shift"))
    links = correlations(moods, SETTINGS, "mood", "mean_affect", "n").withColumnRenamed("pearson_r", "affect_r")
    return shifts.join(links, SETTINGS).select(*SETTINGS, "mean_shift", "affect_r")
