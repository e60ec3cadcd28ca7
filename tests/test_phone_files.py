"""From raw phone files to features, with values worked out by hand. All files are made up for the test."""

import datetime as dt
import os

import pandas as pd

from moodscope.plans.ingest import ingest_phone_files, study_from_raw_files
from moodscope.sources.phone import phone_records, read_phone_folder, study_tables

NOON = 1366041600 + 3600  # 2013-04-15, 13:00 in New York
FILES = {
    "d/PAM_u1.json": f'[{{"resp_time": {NOON}, "picture_idx": 4}}, {{"resp_time": "{NOON}", "picture_idx": "7"}}, {{"picture_idx": 9}}]',
    "d/activity_u1.csv": f"time, what\n{NOON},0\n{NOON},0\n{NOON + 1},2\n,1\n",
    "d/dark_u1.csv": f"start,end\n{NOON},{NOON + 7200}\n",
    "x/conversation_u1.csv": f"a,b\r\n{NOON},{NOON + 1800}\r\n",
    "x/gps_u1.csv": f"latitude,time,longitude,accuracy\n43.7044,{NOON},-72.2887,10,\n1,{NOON},2,,\n",
    "deadlines.csv": "uid,2013-04-15,2013-04-16\nu1,2,\n",
    "x/notes_u1.csv": "a\n1\n", "x/PAM_u2.json": "not json", "x/gps_u2.csv": "", "x/dark_u2.csv": None,
}


def test_study_from_raw_files(spark, scratch):
    files = spark.createDataFrame([(p, None if c is None else bytearray(c.encode())) for p, c in FILES.items()], "path string, content binary")
    files.write.parquet(f"{scratch}/raw_files.parquet")
    spark.createDataFrame([("u1", "ios", "a", None), ("u2", "ios", "a", None)], "uid string, device_os string, cohort string, enrolled_on date").write.parquet(f"{scratch}/participants.parquet")
    for _ in range(2):  # a rerun overwrites
        rows = sorted(study_from_raw_files(spark, scratch, "salt").collect(), key=lambda r: r["date"])
        assert [r["date"] for r in rows] == [dt.date(2013, 4, 15), dt.date(2013, 4, 16)]
        r = rows[0].asDict()
        assert (r["pam_score_mean"], r["pam_n_responses"], r["frac_stationary"], r["n_activity_readings"]) == (5.5, 2, 2 / 3, 3)
        assert (r["dark_hours"], r["conversation_hours"], r["n_gps_readings"], r["mean_accuracy"]) == (2.0, 0.5, 1, 10.0)
        assert abs(r["km_from_campus"]) < 1e-6 and (r["n_deadlines"], r["has_deadline"]) == (2, 1)


def test_folder_of_phone_files(spark, scratch):
    os.makedirs(f"{scratch}/a/b")
    pd.DataFrame({"start": [1], "end": [2]}).to_csv(f"{scratch}/a/b/dark_u9.csv", index=False)
    found = study_tables(phone_records(read_phone_folder(spark, scratch)))
    assert [tuple(r) for r in found["interval_logs"].collect()] == [("u9", "dark", "1", "2")]


def test_records_are_written_without_sorting(spark, scratch, monkeypatch):
    files = spark.createDataFrame([("dark_u1.csv", bytearray(b"start,end\n1,2\n")), ("activity_u1.csv", bytearray(b"time,what\n1,0\n"))], "path string, content binary")
    monkeypatch.setattr("moodscope.plans.ingest.write_tables", lambda jobs: found.update(jobs))
    found = {}
    ingest_phone_files(spark, files, spark.createDataFrame([("u1",)], "uid string"), scratch)
    records = found["interval_logs"][0].inputFiles()
    # a folder for each kind would need each task's records sorted by it
    assert records and not any("kind=" in f for f in records)
    assert [tuple(r) for r in found["interval_logs"][0].collect()] == [("u1", "dark", "1", "2")]
