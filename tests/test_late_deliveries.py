"""Merging late phone files gives what a study built from everything at once would have."""

from moodscope.plans.common import tables
from moodscope.plans.features import participant_day_wide
from moodscope.sources.phone import phone_records, study_tables
from moodscope.streaming.deliveries import READINGS, complete_days, merge_delivery, start_study
from tests.helpers import assert_frames_close, data_dir


def test_merge_equals_one_build(spark, scratch):
    t = tables(spark, data_dir("sf0.001"))
    files = spark.read.parquet(t.path("raw_files"))
    late = study_tables(phone_records(files))
    for name in READINGS:
        getattr(t, name).select(late[name].columns).unionByName(late[name]).write.parquet(f"{scratch}/all/{name}.parquet")
    t.participants.write.parquet(f"{scratch}/all/participants.parquet")
    late["deadline_matrix"].write.parquet(f"{scratch}/all/deadline_matrix.parquet")
    want = participant_day_wide(spark, f"{scratch}/all", "s")

    study = f"{scratch}/study"
    before = start_study(spark, study, t, "s")
    assert complete_days(before).agg({"n_delivered": "sum"}).first()[0] == 0
    # one part of the files comes first, the rest later, and then the first part again
    early = files.where("path like '%PAM%' or path like '%activity%'")
    rest = files.where("not (path like '%PAM%' or path like '%activity%')")
    merge_delivery(spark, study, t, early, "s")
    done = complete_days(merge_delivery(spark, study, t, rest, "s"))
    again = complete_days(merge_delivery(spark, study, t, early, "s"))
    assert_frames_close(done.drop("n_delivered"), want)
    assert_frames_close(again, done)
    assert_frames_close(complete_days(merge_delivery(spark, study, t, files.limit(0), "s")), done)

    start_study(spark, f"{scratch}/other", t, "s")
    assert_frames_close(complete_days(merge_delivery(spark, f"{scratch}/other", t, files, "s")), done)


def test_counts_what_enters_the_values(spark, scratch):
    noon = 1366045200  # 2013-04-15, 13:00 in New York; all files are made up for the test
    contents = {
        "x/PAM_u1.json": f'[{{"resp_time": {noon}, "picture_idx": 4}}, {{"resp_time": {noon}, "picture_idx": "x"}}]',
        "x/activity_u1.csv": f"time,what\n{noon},0\n{noon},0\n5,0\n", "x/dark_u1.csv": f"a,b\n{noon},{noon + 60}\n{noon},{noon + 7200}\n",
        "x/conversation_u1.csv": f"a,b\n{noon},{noon + 60}\n", "x/gps_u1.csv": f"time,latitude,longitude,accuracy\n{noon},43,-72,5\n{noon},43,-72,500\n",
        "x/activity_nobody.csv": f"time,what\n{noon},0\n",
    }
    for name, columns in {"affect_responses": "uid string, resp_time long, picture_idx string, location string", "activity_readings": "uid string, timestamp string, activity int",
                          "interval_logs": "uid string, sensor string, start_ts string, end_ts string", "deadline_matrix": "uid string, day date, deadlines int"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    tables(spark, data_dir("sf0.001")).gps_fixes.limit(0).write.parquet(f"{scratch}/gps_fixes.parquet")
    spark.createDataFrame([("u1",)], "uid string").write.parquet(f"{scratch}/participants.parquet")
    files = spark.createDataFrame([(p, bytearray(c.encode())) for p, c in contents.items()], "path string, content binary")
    start_study(spark, f"{scratch}/study", tables(spark, scratch), "s")
    (row,) = complete_days(merge_delivery(spark, f"{scratch}/study", tables(spark, scratch), files, "s")).collect()
    assert (row["n_delivered"], row["n_activity_readings"], row["dark_hours"], row["n_deadlines"]) == (1 + 2 + 1 + 1 + 1, 2, 2.0, None)
