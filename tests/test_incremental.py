"""Streams, per-day staging and the weather lookup: batching, stops and reruns."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodscope.operators import sensing as S
from moodscope.plans.index import mood_index
from moodscope.streaming.activity import run_activity_stream
from moodscope.streaming.index import run_index_stream
from moodscope.streaming.lookup import merge_weather_responses, read_lookup
from moodscope.streaming.staging import committed_table, stage_archive_days, write_days
from moodscope.operators.news import stage_events
from tests.helpers import assert_frames_close, rows_of_spark


def _split(src_path: str, folder: str, parts: int) -> list[str]:
    """Write a table as ``parts`` Parquet files of shuffled rows, keeping its schema; return their paths."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src_path)
    order = np.random.default_rng(7).permutation(table.num_rows)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(order[i::parts]), p)
        paths.append(p)
    return paths


def test_activity_stream_restart_matches_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    staging, landing = os.path.join(scratch, "all"), os.path.join(scratch, "landing")
    paths = _split(os.path.join(base, "activity_readings.parquet"), staging, 6)
    os.makedirs(landing)
    roster = spark.read.parquet(os.path.join(base, "participants.parquet"))
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run_activity_stream(spark, landing, roster, "s", table, cp, max_files_per_trigger=1)
    # Restart from the checkpoint after more files (late readings among them) arrive.
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run_activity_stream(spark, landing, roster, "s", table, cp, max_files_per_trigger=2)
    # A rerun with nothing new must not count anything twice.
    got = run_activity_stream(spark, landing, roster, "s", table, cp)
    want = S.daily_activity(spark.read.parquet(os.path.join(base, "activity_readings.parquet")), roster, "s")
    assert_frames_close(got, want)


def test_index_stream_restates_whole_index(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    paths = _split(os.path.join(base, "news_events.parquet"), os.path.join(scratch, "all"), 4)
    os.makedirs(landing)
    interest = spark.read.parquet(os.path.join(base, "search_interest.parquet"))
    args = (os.path.join(scratch, "store"), os.path.join(scratch, "index"), os.path.join(scratch, "cp"))
    os.link(paths[0], os.path.join(landing, "a.parquet"))
    first = run_index_stream(spark, landing, interest, *args).count()
    assert first == 72
    for i, p in enumerate(paths[1:]):
        os.link(p, os.path.join(landing, f"b{i}.parquet"))
    got = run_index_stream(spark, landing, interest, *args, max_files_per_trigger=1)
    assert_frames_close(got, mood_index(spark, base))


def test_staging_resumes_and_reruns_replace(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    archive = spark.read.parquet(os.path.join(base, "news_events.parquet"))
    table, log = os.path.join(scratch, "t"), os.path.join(scratch, "log")
    assert stage_archive_days(spark, archive, table, log, max_days=3) == 3
    # Lines of a run that stopped before its commit don't count.
    write_days(stage_events(archive), table, "stopped")
    stage_archive_days(spark, archive, table, log, max_days=10)
    stage_archive_days(spark, archive, table, log)
    assert stage_archive_days(spark, archive, table, log) == 0
    got = committed_table(spark, table, log).groupBy("date").count()
    want = stage_events(archive).groupBy("date").count()
    assert sorted(rows_of_spark(got)[1]) == sorted(rows_of_spark(want)[1])


def test_a_failed_restage_keeps_the_committed_day(spark, data_root, scratch):
    archive = spark.read.parquet(os.path.join(data_root, "odd", "news_events.parquet"))
    table, log = os.path.join(scratch, "t"), os.path.join(scratch, "log")
    stage_archive_days(spark, archive, table, log, max_days=2)
    before = dict(rows_of_spark(committed_table(spark, table, log).groupBy("date").count())[1])
    day = min(before)
    fewer = archive.where((F.col("file_date") != day) | (F.col("GlobalEventID") % 2 == 0))
    # the corrected delivery breaks while it is read
    broken = fewer.withColumn("NumMentions", F.when(F.rand(1) < 2, F.raise_error(F.lit("made up for the test"))).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        stage_archive_days(spark, broken, table, log, max_days=1, again=[day])
    assert dict(rows_of_spark(committed_table(spark, table, log).groupBy("date").count())[1]) == before
    assert stage_archive_days(spark, fewer, table, log, max_days=1, again=[day]) == 1
    after = dict(rows_of_spark(committed_table(spark, table, log).groupBy("date").count())[1])
    assert after == before | {day: fewer.where(F.col("file_date") == day).count()} and after != before


def test_weather_lookup_any_order_and_rerun(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    responses = spark.read.parquet(os.path.join(base, "weather_responses.parquet"))
    # Give some keys a second, newer response (made up for the test) to force updates.
    newer = responses.limit(20).withColumn("request_id", F.col("request_id") + 1_000_000).withColumn("status", F.lit(502))
    batches = [responses.where(F.col("request_id") % 3 == i) for i in range(3)] + [newer]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for part in batches:
        merge_weather_responses(spark, a, part)
    for part in reversed(batches):
        merge_weather_responses(spark, b, part)
    ra, rb = rows_of_spark(read_lookup(spark, a))[1], rows_of_spark(read_lookup(spark, b))[1]
    assert sorted(ra, key=str) == sorted(rb, key=str)
    keys = responses.select("date", "latitude", "longitude").distinct().count()
    assert len(ra) == keys
    merge_weather_responses(spark, a, batches[1])
    assert sorted(rows_of_spark(read_lookup(spark, a))[1], key=str) == sorted(ra, key=str)
    updated = read_lookup(spark, a).where(F.col("request_id") >= 1_000_000)
    assert read_lookup(spark, a).columns == ["date", "latitude", "longitude", "request_id", "weather_code", "temperature_2m_mean",
                                            "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "snowfall_sum", "wind_speed_10m_max"]
    assert updated.count() == newer.select("date", "latitude", "longitude").distinct().count()
    assert updated.where(F.col("temperature_2m_mean").isNotNull()).count() == 0
