"""Late deliveries of phone files, merged into a study whose features are already built.

Only participants whose files arrive are worked out anew, from the study's raw
tables and all that was delivered since; the others' rows are taken over.  Each
merge writes a version of its own, and a log then names it as the valid one.  A
merge that stops before leaves the study as it was, and a delivery that the log
names is never merged again.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import pseudonym
from moodscope.operators import sensing as S
from moodscope.operators.cleaning import clean_affect_responses, pseudonymize, restrict_to_roster
from moodscope.plans.common import new_output, resolve_salt, tables
from moodscope.plans.features import features_of, wide_features
from moodscope.sources.phone import FILE_NAME, phone_records, study_tables
from moodscope.sources.store import write_tables
from moodscope.sources.tables import Tables

READINGS = ("affect_responses", "activity_readings", "interval_logs", "gps_fixes")
LOG_SCHEMA = "version string, merged_at timestamp_ntz"
START = "start"


def _commit(spark: SparkSession, folder: str, version: str, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    written = write_tables({name: (df, f"{folder}/features/{version}/{name}") for name, df in built.items()})
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version, now)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return written


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """All merged versions, the latest last."""
    return [r["version"] for r in spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log").orderBy("merged_at").collect()]


def delivered_counts(late: SimpleNamespace, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ) -> DataFrame:
    """Per participant-day: delivered answers, readings, periods and fixes that its values rest on."""
    periods = S.interval_starts_in_window(late.interval_logs, None, None, start, end, tz)
    counted = (F.col("sensor") != "dark") | (F.col("seconds") / 3600.0 >= C.MIN_DARK_HOURS)
    parts = [
        S.localise(clean_affect_responses(late.affect_responses), None, "resp_time", start, end, tz),
        S.activity_in_window(late.activity_readings, None, start, end, tz), periods.where(counted), S.counted_fixes(late.gps_fixes, None, start, end, tz),
    ]
    rows = parts[0].select("uid", "date")
    for part in parts[1:]:
        rows = rows.unionAll(part.select("uid", "date"))
    counts = rows.groupBy("uid", "date").agg(F.count("*").alias("n_delivered"))
    return pseudonymize(restrict_to_roster(counts, late.participants), salt)


def start_study(spark: SparkSession, folder: str, raw: Tables, salt: str) -> dict[str, DataFrame]:
    """Write the feature tables of a study into a new folder, before any delivery."""
    none = spark.createDataFrame([], "hashed_uid string, date date, n_delivered long")
    return _commit(spark, folder, START, features_of(raw, salt) | {"delivered": none})


def merge_delivery(spark: SparkSession, folder: str, raw: Tables, files: DataFrame, salt: str) -> dict[str, DataFrame]:
    """Bring a study's feature tables up to date with files (path, content); returns them by name.

    Readings add to those of the study, repeated lines included.  Delivered deadline
    files replace the deadlines whole.  The same files again change nothing.
    """
    phone = files.where(F.col("path").rlike(FILE_NAME))
    named = phone.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "content").cast("decimal(38,0)")).alias("digest"), F.count_if(F.regexp_extract("path", FILE_NAME, 5) != "").alias("deadlines")).first()
    merged = _versions(spark, folder)
    version = f"delivery_{named['n']}_{named['digest'] or 0}"
    current = {name: spark.read.parquet(f"{folder}/features/{merged[-1]}/{name}") for name in ("affect", "activity", "dark", "conversation", "gps", "deadlines", "delivered")}
    if version in merged or not named["n"]:
        return current
    store = f"{folder}/records"
    phone_records(phone).write.mode("overwrite").parquet(f"{store}/{version}")

    def delivered(versions: list[str]) -> DataFrame:
        parts = [spark.read.schema("uid string, fields array<string>, kind string").parquet(f"{store}/{v}") for v in versions]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    new = delivered([version])
    people = new.where("kind <> 'deadlines'").select("uid").distinct()
    late = {name: restrict_to_roster(df, people) for name, df in study_tables(delivered([v for v in merged if v != START] + [version])).items() if name in READINGS}
    both = {name: restrict_to_roster(getattr(raw, name), people).select(df.columns).unionByName(df) for name, df in late.items()}
    deadlines = study_tables(new)["deadline_matrix"]
    rebuilt = features_of(SimpleNamespace(participants=raw.participants, deadline_matrix=deadlines, **both), salt)
    rebuilt["delivered"] = delivered_counts(SimpleNamespace(participants=raw.participants, **late), salt)
    hashed = people.select(pseudonym("uid", salt).alias("hashed_uid"))
    built = {name: df.unionByName(current[name].join(hashed, "hashed_uid", "left_anti")) for name, df in rebuilt.items() if name != "deadlines"}
    built["deadlines"] = rebuilt["deadlines"] if named["deadlines"] else current["deadlines"]
    return _commit(spark, folder, version, built)


def complete_days(features: dict[str, DataFrame]) -> DataFrame:
    """All features side by side, with the number of delivered rows behind each participant-day."""
    wide = wide_features(features, [(features["dark"], ["dark_hours"]), (features["conversation"], ["conversation_hours"])])
    return wide.join(features["delivered"], ["hashed_uid", "date"], "left").fillna(0, ["n_delivered"])


def late_delivery_merge(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Build the study's features, then merge the delivered phone files into them."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    folder = new_output(spark, base_dir, "late_study")
    start_study(spark, folder, t, s)
    return complete_days(merge_delivery(spark, folder, t, spark.read.parquet(t.path("raw_files")), s))
