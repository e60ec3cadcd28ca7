"""Daily activity features maintained from a stream of activity readings.

Readings may arrive in any order and long after their day, so no watermark
drops them: the per-(uid, day) counts are kept in Spark's state store (two
longs per participant-day, bounded by participants x days).  Each
micro-batch restates the complete table of counts; the checkpoint makes a
restart resume after the last committed batch without counting any batch
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators.cleaning import pseudonymize, restrict_to_roster
from moodscope.operators.sensing import activity_features, activity_in_window
from moodscope.plans.common import output_path, resolve_salt, tables
from moodscope.streaming.sources import read_table_stream


def activity_count_stream(readings: DataFrame, start=C.STUDY_START, end=C.STUDY_END, tz=C.STUDY_TZ) -> DataFrame:
    """Streaming reading counts per (uid, date) of everyone, on the roster or not."""
    return activity_in_window(readings, None, start, end, tz).groupBy("uid", "date").agg(
        F.count_if(F.col("activity") == C.ACTIVITY_STATIONARY).alias("n_stationary"),
        F.count("*").alias("n_activity_readings"),
    )


def run_activity_stream(
    spark: SparkSession,
    readings_path: str,
    roster: DataFrame,
    salt: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count every reading available now and return the features under today's roster and salt.

    The counts are kept for everyone, so a participant who enrols later brings
    along earlier readings.
    """
    stream = read_table_stream(spark, readings_path, max_files_per_trigger)
    counts = activity_count_stream(stream)

    def restate(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(restate)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return activity_features(pseudonymize(restrict_to_roster(spark.read.parquet(table_path), roster), salt))


def activity_stream_daily(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Daily activity features kept current from the activity readings read as a stream."""
    t = tables(spark, base_dir)
    return run_activity_stream(
        spark,
        t.path("activity_readings"),
        t.participants,
        resolve_salt(spark, salt),
        output_path(spark, base_dir, "stream", "activity_daily"),
        output_path(spark, base_dir, "stream", "activity_daily_checkpoint"),
    )
