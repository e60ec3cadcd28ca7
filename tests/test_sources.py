"""Raw file readers and CSV exports, checked by exact round trips.

Each test writes rows derived from a study table in the raw delivery format
to a fresh folder, reads them back with the reader and compares multisets.
"""

import io
import json
import os
import zipfile

import pandas as pd

from moodscope.operators.news import ARCHIVE_COLUMNS
from moodscope.sources.files import csv_round_trip, read_event_archives
from moodscope.sources.phone import phone_records, read_phone_folder, study_tables


def _multiset(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_participant_json_round_trip(spark, data_root, scratch):
    src = pd.read_parquet(os.path.join(data_root, "odd", "affect_responses.parquet"))
    for uid, part in src.groupby("uid"):
        answers = []
        for r in part.itertuples():
            a = {}
            if pd.notna(r.resp_time):
                a["resp_time"] = int(r.resp_time)
            if r.picture_idx is not None:
                a["picture_idx"] = r.picture_idx
            answers.append(a)
        with open(os.path.join(scratch, f"PAM_{uid}.json"), "w") as fh:
            json.dump(answers, fh)
    got = study_tables(phone_records(read_phone_folder(spark, scratch)))["affect_responses"].select("uid", "resp_time", "picture_idx")
    want = src[["uid", "resp_time", "picture_idx"]].astype(object).where(src[["uid", "resp_time", "picture_idx"]].notna(), None)
    want_rows = [(u, None if t is None else int(t), p) for u, t, p in want.itertuples(index=False)]
    assert _multiset(got.collect()) == _multiset(want_rows)


def test_sensor_csv_round_trip(spark, data_root, scratch):
    src = pd.read_parquet(os.path.join(data_root, "sf0.001", "activity_readings.parquet"))
    for uid, part in src.groupby("uid"):
        part = part.assign(activity=part["activity"].astype("Int64"))
        part[["timestamp", "activity"]].to_csv(os.path.join(scratch, f"activity_{uid}.csv"), index=False, header=["time", "activity inference"])
    got = study_tables(phone_records(read_phone_folder(spark, scratch)))["activity_readings"]
    want = [(u, t.strip() or None, None if pd.isna(a) else int(a)) for u, t, a in src[["uid", "timestamp", "activity"]].itertuples(index=False)]
    assert _multiset(got.collect()) == _multiset(want)


def test_reordered_headers_and_blank_deadlines(spark, scratch):
    pd.DataFrame({"time": [1], "latitude": [2.0], "longitude": [5.0]}).to_csv(os.path.join(scratch, "gps_a.csv"), index=False)
    pd.DataFrame({"latitude": [3.0], "longitude": [6.0], "time": [4]}).to_csv(os.path.join(scratch, "gps_b.csv"), index=False)
    pd.DataFrame({"uid": ["u1"], "2013-04-01": ["2"], "2013-04-02": ["0"], "2013-04-03": [None]}).to_csv(os.path.join(scratch, "deadlines.csv"), index=False)
    found = study_tables(phone_records(read_phone_folder(spark, scratch)))
    assert sorted((r.uid, r.time, r.latitude, r.longitude) for r in found["gps_fixes"].collect()) == [("a", 1, 2.0, 5.0), ("b", 4, 3.0, 6.0)]
    days = found["deadline_matrix"].orderBy("day").collect()
    assert [(r.uid, r.day.day, r.deadlines) for r in days] == [("u1", 1, 2), ("u1", 2, 0), ("u1", 3, None)]


def test_repeated_lines_count_and_no_files_give_no_rows(spark, scratch):
    files = spark.createDataFrame([("x/dark_u.csv", bytearray(b"a,b\n1,2\n1,2\n"))] * 2, "path string, content binary")
    assert study_tables(phone_records(files))["interval_logs"].count() == 4
    assert study_tables(phone_records(files.limit(0)))["interval_logs"].count() == 0


def test_event_archives_round_trip_and_skip_bad_days(spark, data_root, scratch):
    src = pd.read_parquet(os.path.join(data_root, "odd", "news_events.parquet"))
    days = sorted(src["file_date"].unique())[:5]
    for d in days:
        part = src[src["file_date"] == d][ARCHIVE_COLUMNS]
        text = part.to_csv(sep="\t", header=False, index=False, na_rep="", quoting=3, escapechar="\\")
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"{d:%Y%m%d}.export.CSV", text)
        with open(os.path.join(scratch, f"{d:%Y%m%d}.export.CSV.zip"), "wb") as fh:
            fh.write(buf.getvalue())
    # A damaged archive (made up for the test) must be skipped, not fail the read.
    with open(os.path.join(scratch, "20130601.export.CSV.zip"), "wb") as fh:
        fh.write(b"not a zip file")
    got = read_event_archives(spark, scratch)
    assert got.columns == ARCHIVE_COLUMNS + ["file_date"]
    want = src[src["file_date"].isin(days)][ARCHIVE_COLUMNS + ["file_date"]]
    clean = want.astype(object).where(want.notna(), None)
    assert got.count() == len(clean)
    key = ["GlobalEventID", "NumMentions", "AvgTone", "file_date"]
    assert _multiset(got.select(*key).collect()) == _multiset(clean[key].itertuples(index=False))
    window = read_event_archives(spark, scratch, days[1], days[2]).select("file_date").distinct().collect()
    assert sorted(r.file_date for r in window) == [days[1], days[2]]


def test_csv_round_trip_keeps_empty_text_null_and_doubles(spark, scratch):
    # Text with commas, quotes and line breaks, made up for the test.
    rows = [("a,b", 0.1 + 0.2, None), ('say "hi"\nthere', 1e-300, ""), (None, None, "x")]
    df = spark.createDataFrame(rows, "s string, d double, t string")
    out = csv_round_trip(spark, "t", df, os.path.join(scratch, "csv")).collect()[0]
    assert (out.n_written, out.n_read, out.equal) == (3, 3, True)
