"""Archives, search batches, exports and times as they are really delivered; all rows are made up."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from moodscope.functions.dates import local_date
from moodscope.operators.signals import merge_search_batches
from moodscope.plans.common import output_path
from moodscope.sources.files import csv_round_trip, unpack_event_archives
from moodscope.sources.tables import ARCHIVE_COLUMNS


def _zip(text: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("events", text)
    return out.getvalue()


def test_an_archive_loads_whole_or_not_at_all(spark):
    line = b"\t".join(b"%d" % i for i in range(58)) + b"\n"
    good = _zip(line * 30)
    damaged = bytearray(_zip(b"".join(line.replace(b"7", b"%d" % i) for i in range(400))))
    damaged[len(damaged) // 2] ^= 255
    files = {
        "20130401": good, "20130402": bytes(damaged), "20130403": _zip(line * 200 + b"\xff\n"), "20130404": good[: len(good) // 2],
        "20130405": _zip(line + line.strip() + b"\textra\n"), "20130406": _zip(b""), "20130407": _zip(b"1\t2\n"), "20120101": good,
    }
    rows = spark.createDataFrame([(f"in/{d}.export.CSV.zip", bytearray(c)) for d, c in files.items()], "path string, content binary")
    got = unpack_event_archives(rows, "2013-03-25", "2013-06-04").groupBy("file_date").agg(F.max("loaded"), F.count("GlobalEventID")).collect()
    assert {r[0].day: (r[1], r[2]) for r in got} == {1: (1, 30), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (1, 1)}
    assert len(ARCHIVE_COLUMNS) == len(set(ARCHIVE_COLUMNS)) == 58


def test_search_keywords_compare_as_written(spark):
    d1, d2 = dt.date(2013, 4, 1), dt.date(2013, 4, 2)
    rows = [(1, d1, "anxiety", 5), (1, d1, "Anxiety", 7), (2, d2, "date", 9), (2, d1, "anxiety", 80)]
    got = merge_search_batches(spark.createDataFrame(rows, "batch int, date date, keyword string, interest int")).collect()
    assert {(r["date"], r["keyword"]): r["interest"] for r in got} == {
        (d1, "anxiety"): 5, (d2, "anxiety"): None, (d1, "Anxiety"): 7, (d2, "Anxiety"): None, (d1, "date"): None, (d2, "date"): 9}


def test_csv_export_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([(" a ", 1), ("", 2), (None, 3), (" a ", 1)], "t string, n int")
    assert csv_round_trip(spark, "x", df, scratch + "/x").collect() == [("x", 4, 4, True)]


def test_far_times_have_days(spark):
    year_6000 = int(dt.datetime(6000, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp())
    got = spark.createDataFrame([(year_6000,), (1_364_800_000_000,)], "t long").select(local_date("t", "America/New_York")).collect()
    assert [r[0] for r in got] == [dt.date(6000, 1, 1), None]


def test_outputs_of_a_remote_study_stay_in_place(spark, monkeypatch, scratch):
    before = output_path(spark, "hdfs:///studies/one", "t")
    monkeypatch.chdir(scratch)
    assert output_path(spark, "hdfs:///studies/one", "t") == before
