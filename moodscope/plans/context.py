"""Weather jobs: request keys, response parsing and weather per participant-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import haversine_km
from moodscope.operators import context as X
from moodscope.operators import sensing as S
from moodscope.plans.common import resolve_salt, tables, write_output
from moodscope.sources.weather import MEASURE_NAMES, WEATHER_KEY, parse_weather_responses


def _location(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return S.daily_location(t.gps_fixes, t.participants)


def weather_request_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (day, median latitude, median longitude) keys to look weather up for."""
    return X.weather_request_keys(_location(spark, base_dir))


def weather_response_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven daily measures of each stored weather response, keyed by its request."""
    return parse_weather_responses(tables(spark, base_dir).weather_responses)


def participant_weather_detail(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Weather per participant-day with ``has_response`` (lazy)."""
    t = tables(spark, base_dir)
    return X.attach_weather(_location(spark, base_dir), t.weather_responses, resolve_salt(spark, salt))


def participant_weather(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Daily weather at each participant's median position; writes the table without coordinates."""
    df = participant_weather_detail(spark, base_dir, salt).select("hashed_uid", "date", *MEASURE_NAMES)
    return write_output(spark, base_dir, "participant_weather", df)


def weather_coverage(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Per study day: participant-days whose weather was found, failed or never looked up."""
    d = participant_weather_detail(spark, base_dir, salt)
    found = F.col("has_response") & F.col("temperature_2m_mean").isNotNull()
    failed = F.col("has_response") & F.col("temperature_2m_mean").isNull()
    return d.groupBy("date").agg(
        F.count("*").alias("n_participant_days"),
        F.count_if(found).alias("n_found"),
        F.count_if(failed).alias("n_failed"),
        F.count_if(~F.col("has_response")).alias("n_missing"),
    )


def mobility_by_weather(spark: SparkSession, base_dir: str, salt: str | None = None, rain_mm: float = C.RAIN_MM) -> DataFrame:
    """Mean distance from campus and fix count on wet against dry participant-days."""
    t = tables(spark, base_dir)
    loc = _location(spark, base_dir)
    weather = X.latest_weather(t.weather_responses)
    j = loc.join(weather, WEATHER_KEY, "left")
    km = haversine_km(F.lit(C.ANCHOR_LAT), F.lit(C.ANCHOR_LON), F.col("latitude"), F.col("longitude"), C.EARTH_RADIUS_KM)
    p = F.col("precipitation_sum")
    wet = F.when(p > rain_mm, 1).when(p <= rain_mm, 0)
    return j.select(wet.alias("wet"), km.alias("km"), "n_gps_readings").groupBy("wet").agg(
        F.count("*").alias("n_participant_days"), F.avg("km").alias("mean_km"), F.avg("n_gps_readings").alias("mean_fixes")
    )


def site_weather_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site temperature, precipitation and rainy flag for every study day."""
    return X.site_weather_daily(spark, tables(spark, base_dir).site_weather)
