"""Several interval families from one pass equal each family computed alone.

All rows below are made up for the tests.
"""

from moodscope.operators import sensing as S
from tests.helpers import assert_frames_close

NOON = 1366041600  # 2013-04-15 12:00 EDT


def test_one_pass_families_match_single_families(spark):
    logs = spark.createDataFrame(
        [
            ("a", "dark", str(NOON), str(NOON + 2 * 3600)),
            ("a", "dark", str(NOON), str(NOON + 1800)),  # under an hour: not counted as dark
            ("a", "conversation", str(NOON), str(NOON + 600)),
            ("a", "conversation", str(NOON), str(NOON + 600)),  # repeated line counts twice
            ("b", "dark", str(NOON), str(NOON + 1200)),  # b's only dark period is short
            ("b", "phonelock", str(NOON + 86400), str(NOON + 86400 - 60)),  # reversed: subtracts
            ("b", "conversation", "x", str(NOON)),  # unreadable start
            ("a", "wifi", str(NOON), str(NOON + 99)),  # not a sensor family
            ("z", "dark", str(NOON), str(NOON + 7200)),  # not on the roster
        ],
        "uid string, sensor string, start_ts string, end_ts string",
    )
    roster = spark.createDataFrame([("a",), ("b",)], "uid string")
    both = S.daily_interval_families(logs, roster, "salt", {"dark": "dark_hours", "conversation": "conversation_hours"})
    dark = S.daily_dark_hours(logs, roster, "salt")
    conv = S.daily_conversation_hours(logs, roster, "salt")
    assert_frames_close(both.where("dark_hours IS NOT NULL").select("hashed_uid", "date", "dark_hours"), dark)
    assert_frames_close(both.where("conversation_hours IS NOT NULL").select("hashed_uid", "date", "conversation_hours"), conv)
    keys = {(r.hashed_uid, r.date) for r in dark.union(conv.withColumnRenamed("conversation_hours", "dark_hours")).collect()}
    assert {(r.hashed_uid, r.date) for r in both.collect()} == keys
    rows = {r.hashed_uid: r for r in dark.collect()}
    assert len(rows) == 1 and abs(next(iter(rows.values())).dark_hours - 2.0) < 1e-12
    lock = S.daily_phonelock_hours(logs, roster, "salt").collect()
    assert len(lock) == 1 and abs(lock[0].phonelock_hours + 60 / 3600) < 1e-12
