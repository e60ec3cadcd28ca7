"""Study tables from raw phone files.

Files arrive whole, one per participant and sensor, in any folder.  One pass
turns every file into records of its kind; the study tables are then cut from
those records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.numbers import decimal_or_int, parse_number, truncated_long

FILE_NAME = r"(?:^|/)(?:(PAM)_([^/]+)\.json|(activity|dark|conversation|gps)_([^/]+)\.csv|(deadlines)\.csv)$"
GPS_COLUMNS = ["time", "provider", "network_type", "accuracy", "latitude", "longitude", "altitude", "bearing", "speed", "travelstate"]
GPS_NUMBERS = ["accuracy", "latitude", "longitude", "altitude", "bearing", "speed"]


def read_phone_folder(spark: SparkSession, folder: str) -> DataFrame:
    """path and content of every JSON and CSV file below a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.{json,csv}").load(folder)
    return files.select("path", "content")


def _fields(line: Column) -> Column:
    """Trimmed fields of a line; blank ones are null."""
    return F.transform(F.split(line, ","), lambda x: F.nullif(F.trim(x), F.lit("")))


def phone_records(files: DataFrame) -> DataFrame:
    """kind, uid and fields of every answer and line of the phone files; other files are ignored.

    fields holds text by position: resp_time, picture_idx and location of an
    answer, GPS_COLUMNS of a fix, day and count of a deadline cell, and the
    columns as they come otherwise.  A file that isn't UTF-8 or JSON where it
    should be gives no usable record; repeated lines count.
    """
    part = {i: F.nullif(F.regexp_extract("path", FILE_NAME, i), F.lit("")) for i in range(1, 6)}
    named = files.select(F.coalesce(part[1], part[3], part[5]).alias("kind"), F.coalesce(part[2], part[4]).alias("uid"), F.col("content").cast("string").alias("text"))
    named = named.where("kind is not null")
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: F.trim(line) != "")
    split = named.withColumn("lines", F.when(F.col("kind") != "PAM", lines)).withColumn("header", _fields(F.get("lines", F.lit(0))))

    answers = F.from_json("text", "array<struct<resp_time string, picture_idx string, location string>>")
    body = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))

    def record(uid: Column, fields: Column) -> Column:
        return F.struct(uid.alias("uid"), fields.alias("fields"))

    def fix(line: Column) -> Column:
        places = F.array(*[F.array_position("header", F.lit(c)).cast("int") - 1 for c in GPS_COLUMNS])
        return F.transform(places, lambda at: F.when(at >= 0, F.get(_fields(line), at)))

    def deadlines(line: Column) -> Column:
        cells = F.transform("header", lambda day, i: record(F.get(_fields(line), F.lit(0)), F.array(day, F.get(_fields(line), i))))
        return F.filter(cells, lambda cell: F.get(cell["fields"], F.lit(0)).try_cast("date").isNotNull())

    kind, uid = F.col("kind"), F.col("uid")
    records = (
        F.when(kind == "PAM", F.transform(answers, lambda a: record(uid, F.array(a["resp_time"], a["picture_idx"], a["location"]))))
        .when(kind == "gps", F.transform(body, lambda line: record(uid, fix(line))))
        .when(kind == "deadlines", F.flatten(F.transform(body, deadlines)))
        .otherwise(F.transform(body, lambda line: record(uid, _fields(line))))
    )
    return split.select("kind", F.explode(records).alias("r")).select("kind", "r.uid", "r.fields")


def study_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The raw study tables that phone records make up, by table name."""

    def of(*kinds: str) -> DataFrame:
        return records.where(F.col("kind").isin(*kinds))

    def at(i: int) -> Column:
        return F.get("fields", F.lit(i))

    fixes = [truncated_long(at(0)).alias("time"), *[(parse_number(at(i)) if c in GPS_NUMBERS else at(i)).alias(c) for i, c in enumerate(GPS_COLUMNS) if i]]
    return {
        "affect_responses": of("PAM").select("uid", truncated_long(at(0)).alias("resp_time"), at(1).alias("picture_idx"), at(2).alias("location")),
        "activity_readings": of("activity").select("uid", at(0).alias("timestamp"), decimal_or_int(at(1)).alias("activity")),
        "interval_logs": of("dark", "conversation").select("uid", F.col("kind").alias("sensor"), at(0).alias("start_ts"), at(1).alias("end_ts")),
        "gps_fixes": of("gps").select("uid", *fixes),
        "deadline_matrix": of("deadlines").select("uid", at(0).try_cast("date").alias("day"), decimal_or_int(at(1)).alias("deadlines")),
    }
