"""Context for participant-days: weather at the daily position, calendar and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators.signals import calendar
from moodscope.sources.weather import MEASURE_NAMES, WEATHER_KEY, daily_values, measures_of
from moodscope.functions import pseudonym


def weather_request_keys(location: DataFrame) -> DataFrame:
    """Distinct ``(date, latitude, longitude)`` of daily median positions."""
    return location.select(*WEATHER_KEY).distinct()


def latest_weather(responses: DataFrame) -> DataFrame:
    """The measures of each request key, from its response with the highest ``request_id``.

    Bodies are parsed before the shuffle, which then moves seven numbers a response
    instead of its text.
    """
    latest = responses.groupBy(*WEATHER_KEY).agg(F.max_by(F.struct(daily_values().alias("daily")), "request_id").alias("latest"))
    return latest.select(*WEATHER_KEY, *measures_of(F.col("latest.daily")))


def attach_weather(location: DataFrame, responses: DataFrame, salt: str) -> DataFrame:
    """Weather for each participant-day at its exact median position.

    Left join on the exact key; coordinates are dropped after the join.
    ``has_response`` tells a failed lookup (response but null measures) from
    a missing one.
    """
    weather = latest_weather(responses).withColumn("has_response", F.lit(True))
    j = location.select("uid", *WEATHER_KEY).join(weather, WEATHER_KEY, "left")
    return j.select(
        pseudonym("uid", salt).alias("hashed_uid"),
        "date",
        *MEASURE_NAMES,
        F.coalesce(F.col("has_response"), F.lit(False)).alias("has_response"),
    )


def calendar_features(df: DataFrame, term_start=C.TERM_START, date_col: str = "date") -> DataFrame:
    """Add ``is_weekend`` (Saturday or Sunday) and ``week_num`` (1 from the term start)."""
    d = F.col(date_col)
    start = C.to_date(term_start)
    return df.withColumn("is_weekend", F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0)).withColumn(
        "week_num", (F.floor(F.datediff(d, F.lit(start)) / 7) + 1).cast("int")
    )


def period_flags(df: DataFrame, periods: DataFrame, date_col: str = "date", columns: dict[str, str] | None = None) -> DataFrame:
    """Add a 0/1 column for each period in ``columns``: whether the day lies in it.

    ``periods`` holds period, first_day and last_day, both days included.  Its
    ranges are spread over their days, so days are joined by equality.  A period
    may have several ranges; one without bounds, or missing, covers no day.
    """
    columns = columns or C.PERIOD_COLUMNS
    days = periods.where(F.col("first_day") <= F.col("last_day")).select("period", F.explode(F.sequence("first_day", "last_day")).alias("_day"))
    flags = days.groupBy("_day").agg(*[F.max((F.col("period") == name).cast("int")).alias(f"_{name}") for name in columns])
    joined = df.join(flags, df[date_col] == flags["_day"], "left")
    return joined.withColumns({col: F.coalesce(f"_{name}", F.lit(0)) for name, col in columns.items()}).drop("_day", *[f"_{name}" for name in columns])


def site_weather_daily(spark: SparkSession, site: DataFrame, start=C.STUDY_START, end=C.STUDY_END, rain_mm: float = C.RAIN_MM) -> DataFrame:
    """Site temperature and precipitation for every study day, with ``is_rainy``."""
    days = calendar(spark, start, end)
    j = days.join(site.select("date", "temp_c", "precip_mm"), "date", "left")
    p = F.col("precip_mm")
    return j.select(
        "date", "temp_c", "precip_mm",
        F.when(p > rain_mm, 1).when(p <= rain_mm, 0).alias("is_rainy"),
    )
