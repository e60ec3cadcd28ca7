"""A weather lookup table keyed by request, merged from newly stored responses.

The lookup is partitioned by request date.  A merge reads only the dates its
batch touches, groups current and new rows by key with the highest
``request_id`` winning, and replaces just those date partitions (dynamic
partition overwrite), so a key is updated and never duplicated, the cost of
a merge follows the batch rather than the table, and merging the same batch
again changes nothing.  A failed merge leaves the previous partitions in
place; rerunning it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.plans.common import output_path, tables
from moodscope.sources.store import table_exists
from moodscope.sources.weather import MEASURE_NAMES, WEATHER_KEY, parse_weather_responses

LOOKUP_COLUMNS = [*WEATHER_KEY, "request_id", *MEASURE_NAMES]


def read_lookup(spark: SparkSession, path: str) -> DataFrame | None:
    """The lookup table in its column order, or None before the first merge."""
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).select(*LOOKUP_COLUMNS)


def merge_weather_responses(spark: SparkSession, path: str, responses: DataFrame) -> DataFrame:
    """Merge stored responses into the lookup table at ``path``; returns the table."""
    new = parse_weather_responses(responses, keep=("request_id",)).select(*LOOKUP_COLUMNS)
    touched = [r["date"] for r in new.select("date").distinct().collect()]
    current = read_lookup(spark, path)
    combined = new
    if current is not None and touched:
        combined = current.where(F.col("date").isin(touched)).unionByName(new)
    fields = [c for c in LOOKUP_COLUMNS if c not in WEATHER_KEY]
    winners = combined.groupBy(*WEATHER_KEY).agg(F.max_by(F.struct(*fields), F.col("request_id")).alias("w"))
    merged = winners.select(*WEATHER_KEY, *[F.col(f"w.{c}").alias(c) for c in fields])
    if touched:
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return read_lookup(spark, path)


def weather_lookup_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the stored weather responses into the lookup table; a rerun changes nothing."""
    return merge_weather_responses(spark, output_path(spark, base_dir, "weather_lookup"), tables(spark, base_dir).weather_responses)
