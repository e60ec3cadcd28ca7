"""Access to the study's Parquet tables.

A study lives in one folder holding one Parquet dataset per table
(``participants.parquet``, ``activity_readings.parquet``, ...).  Scans are
lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "participants",
    "activity_readings",
    "interval_logs",
    "affect_responses",
    "gps_fixes",
    "weather_responses",
    "deadline_matrix",
    "self_reports",
    "phq9_surveys",
    "news_events",
    "search_interest",
    "site_weather",
    "period_bounds",
)


# The daily event archive's 58 columns in file order.
ARCHIVE_COLUMNS = [
    "GlobalEventID", "Day", "MonthYear", "Year", "FractionDate", "Actor1Code", "Actor1Name",
    "Actor1CountryCode", "Actor1KnownGroupCode", "Actor1EthnicCode", "Actor1Religion1Code",
    "Actor1Religion2Code", "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code", "Actor2Code",
    "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode", "Actor2EthnicCode", "Actor2Religion1Code",
    "Actor2Religion2Code", "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code", "IsRootEvent",
    "EventCode", "EventBaseCode", "EventRootCode", "QuadClass", "GoldsteinScale", "NumMentions", "NumSources",
    "NumArticles", "AvgTone", "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode",
    "Actor1Geo_ADM1Code", "Actor1Geo_Lat", "Actor1Geo_Long", "Actor1Geo_FeatureID", "Actor2Geo_Type",
    "Actor2Geo_FullName", "Actor2Geo_CountryCode", "Actor2Geo_ADM1Code", "Actor2Geo_Lat", "Actor2Geo_Long",
    "Actor2Geo_FeatureID", "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "ActionGeo_ADM1Code", "ActionGeo_Lat", "ActionGeo_Long", "ActionGeo_FeatureID", "DATEADDED", "SOURCEURL",
]

# Declared schemas of the study tables.  Reading with a schema skips Parquet
# schema inference (a Spark job per read) and fails loudly on a changed input.
SCHEMAS = {
    "participants": "uid string, device_os string, cohort string, enrolled_on date",
    "activity_readings": "uid string, timestamp string, activity int",
    "interval_logs": "uid string, sensor string, start_ts string, end_ts string",
    "affect_responses": "uid string, resp_time bigint, picture_idx string, location string",
    "gps_fixes": (
        "uid string, time bigint, provider string, network_type string, accuracy double, latitude double, "
        "longitude double, altitude double, bearing double, speed double, travelstate string"
    ),
    "weather_responses": "request_id bigint, date date, latitude double, longitude double, status int, body string",
    "deadline_matrix": "uid string, day date, deadlines int",
    "self_reports": (
        "uid string, resp_time bigint, kind string, happy_raw int, sad_raw int, stress_level int, "
        "sleep_hours int, sleep_quality int"
    ),
    "phq9_surveys": "response_id bigint, uid string, wave string, phq9_score int",
    "news_events": ", ".join(f"`{c}` string" for c in ARCHIVE_COLUMNS) + ", file_date date",
    "search_interest": "batch int, date date, keyword string, interest int, is_partial boolean",
    "site_weather": "date date, temp_c double, precip_mm double",
    "period_bounds": "period string, first_day date, last_day date",
}


class Tables:
    """Lazy readers for the study tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(f"unknown study table {name!r}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
