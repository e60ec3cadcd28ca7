"""The public mood index kept current while archive days arrive as a stream.

Each micro-batch:

1. stores its archive lines under ``batch_id=<n>/file_date=<day>`` (a
   replayed batch overwrites its own folder, so nothing is doubled);
2. recomputes the per-day news signal only for the archive days the batch
   touched, reading just those days' stored lines (partition pruning), and
   replaces those days in a day-level table;

After the last batch the whole index is restated from the day-level table: every
new day changes the z-scores of all days, but that table has one row per day.

The work per batch grows with the days it touches, not with the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators import news as N
from moodscope.operators import signals as G
from moodscope.plans.common import output_path, tables
from moodscope.sources.store import table_exists
from moodscope.streaming.sources import read_table_stream


def run_index_stream(
    spark: SparkSession,
    archive_path: str,
    interest: DataFrame,
    store_path: str,
    index_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    start=C.INDEX_START,
    end=C.INDEX_END,
) -> DataFrame:
    """Consume every archive file available now, then restate the index."""
    stream = read_table_stream(spark, archive_path, max_files_per_trigger)
    columns = stream.columns
    lines_path, days_path = f"{store_path}/lines", f"{store_path}/days"
    s, e = C.check_window(start, end)
    search = G.search_mood(G.merge_search_batches(interest))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stored = f"{lines_path}/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("file_date").parquet(stored)
        # the stored lines are kept by day, so their days are known without reading the batch again
        touched = [r["file_date"] for r in spark.read.schema(batch.schema).parquet(stored).select("file_date").distinct().collect()]
        touched = [d for d in touched if d is not None and s <= d <= e]
        if touched:
            lines = spark.read.parquet(lines_path).where(F.col("file_date").isin(touched)).select(*columns)
            daily = N.daily_news_raw(N.salient_events(N.stage_events(lines, start, end)))
            daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(days_path)

    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    q.awaitTermination()
    # restated on every call, as search interest may have changed without news
    if table_exists(spark, days_path):
        days = spark.read.parquet(days_path)
    else:
        none = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)).withColumn("file_date", F.lit(None).cast("date"))
        days = N.daily_news_raw(N.salient_events(N.stage_events(none, start, end)))
    G.societal_mood_index(spark, N.score_news(days), search, start, end).write.mode("overwrite").parquet(index_path)
    return spark.read.parquet(index_path)


def mood_index_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The public mood index, restated as news archive lines stream in."""
    t = tables(spark, base_dir)
    return run_index_stream(
        spark,
        t.path("news_events"),
        t.search_interest,
        output_path(spark, base_dir, "stream", "news_store"),
        output_path(spark, base_dir, "stream", "mood_index"),
        output_path(spark, base_dir, "stream", "mood_index_checkpoint"),
    )
