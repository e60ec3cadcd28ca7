"""Staging of news archives by day, with commits that name the valid lines.

A run writes all pending archive days in one pass over the archive, into a folder
of its own (``run=<id>/date=<day>``).  Only then does the commit log name that run
for each of its days.  A run that stops before leaves everything as it was: the
next one stages the same days again, and a committed day that was being replaced
stays readable.  Readers see each day's lines of its last committed run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators.news import stage_events
from moodscope.plans.common import output_path, tables
from moodscope.sources.store import table_exists

COMMIT_SCHEMA = "date date, run string, committed_at timestamp_ntz"


def commits(spark: SparkSession, log_path: str) -> DataFrame:
    """date and run of every committed day; the last commit of a day counts."""
    log = spark.read.schema(COMMIT_SCHEMA).parquet(log_path) if table_exists(spark, log_path) else spark.createDataFrame([], COMMIT_SCHEMA)
    return log.groupBy("date").agg(F.max_by("run", F.struct("committed_at", "run")).alias("run"))


def write_days(staged: DataFrame, table_path: str, run: str) -> None:
    """Write the lines of some days into a run's own folder; a heavy day is spread over several tasks."""
    staged.hint("rebalance", "date").write.partitionBy("date").parquet(f"{table_path.rstrip('/')}/run={run}")


def stage_archive_days(
    spark: SparkSession,
    archive: DataFrame,
    table_path: str,
    log_path: str,
    start=C.INDEX_START,
    end=C.INDEX_END,
    max_days: int | None = None,
    again: Iterable[dt.date] = (),
) -> int:
    """Stage the uncommitted archive days of the window; returns the number staged.

    ``max_days`` stops after that many days, earliest first, as a scheduler's time
    slice would.  Days in ``again`` are staged anew though they are committed, as
    after a corrected delivery; their old lines serve until the new ones are
    committed.  Lines of replaced days stay on disk, for a retention job to remove.
    """
    s, e = C.check_window(start, end)
    days = sorted(r["file_date"] for r in archive.where(F.col("file_date").between(F.lit(s), F.lit(e))).select("file_date").distinct().collect())
    done = {r["date"] for r in commits(spark, log_path).select("date").collect()} - set(again)
    todo = [d for d in days if d not in done][:max_days]
    if todo:
        run = uuid.uuid4().hex
        write_days(stage_events(archive.where(F.col("file_date").isin(todo)), s, e), table_path, run)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(day, run, now) for day in todo], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return len(todo)


def committed_table(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The staged lines of committed days, each from its last committed run."""
    staged = spark.read.parquet(table_path)
    valid = commits(spark, log_path)
    return staged.withColumn("date", F.col("date").cast("date")).join(valid, ["date", "run"], "left_semi").drop("run")


def news_archive_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the archive days not staged yet, resuming after a stop; report staged lines per day."""
    t = tables(spark, base_dir)
    table_path = output_path(spark, base_dir, "incremental", "news_staging")
    log_path = output_path(spark, base_dir, "incremental", "news_staging_commits")
    stage_archive_days(spark, t.news_events, table_path, log_path)
    return committed_table(spark, table_path, log_path).groupBy("date").agg(F.count("*").alias("n_rows"))
