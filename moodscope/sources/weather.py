"""Stored answers of a daily weather archive service.

Each response is one JSON body for a request key ``(date, latitude,
longitude)``.  A good body holds ``daily`` with one-element arrays; failed
requests, error objects, non-JSON text, empty arrays and null elements all
give null measures while keeping the request's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven measures: name and type of element 0 of each ``daily`` array.
WEATHER_MEASURES = (
    ("weather_code", T.IntegerType()),
    ("temperature_2m_mean", T.DoubleType()),
    ("temperature_2m_max", T.DoubleType()),
    ("temperature_2m_min", T.DoubleType()),
    ("precipitation_sum", T.DoubleType()),
    ("snowfall_sum", T.DoubleType()),
    ("wind_speed_10m_max", T.DoubleType()),
)

WEATHER_KEY = ["date", "latitude", "longitude"]

_BODY_SCHEMA = T.StructType(
    [T.StructField("daily", T.StructType([T.StructField(n, T.ArrayType(t)) for n, t in WEATHER_MEASURES]))]
)


def daily_values() -> Column:
    """The daily arrays of a response's body; null if the request failed or the text is no JSON object."""
    return F.when(F.col("status") == 200, F.from_json("body", _BODY_SCHEMA)["daily"])


def measures_of(daily: Column) -> list[Column]:
    """The seven measures; ``get`` gives null for an empty array instead of failing under ANSI mode."""
    return [F.get(daily[n], 0).cast(t).alias(n) for n, t in WEATHER_MEASURES]


def parse_weather_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per response: its request key (never the body's coordinates) and the seven measures."""
    return responses.select(*WEATHER_KEY, *keep, *measures_of(daily_values()))


MEASURE_NAMES = [n for n, _ in WEATHER_MEASURES]
