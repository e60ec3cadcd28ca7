"""Edge cases of single operators on small inputs built here.

All rows below are made up for the tests.
"""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import local_date, pseudonym, title_case
from moodscope.operators import context as X
from moodscope.operators import news as N
from moodscope.operators import panel as P
from moodscope.operators import reports as R
from moodscope.operators import sensing as S
from moodscope.operators import signals as G
from moodscope.operators.cleaning import distance_from_anchor
from moodscope.operators.stats import clipped_zscore, lag_with_fallback
from moodscope.sources.weather import parse_weather_responses

D = dt.date
NOON = 1366041600  # 2013-04-15 12:00 EDT


def roster(spark, *uids):
    return spark.createDataFrame([(u,) for u in uids], "uid string")


def test_weather_parse_edge_bodies(spark):
    bodies = [
        json.dumps({"daily": {"temperature_2m_mean": [1.5, 2]}}),
        json.dumps({"daily": {"temperature_2m_mean": [0]}}),
        json.dumps({"daily": {"temperature_2m_mean": []}}),
        "{}",
        "oops",
    ]
    rows = [(D(2013, 4, i + 1), 43.0, -72.0, 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "date date, latitude double, longitude double, status int, body string")
    got = [r.temperature_2m_mean for r in parse_weather_responses(df).orderBy("date").collect()]
    assert got == [1.5, 0.0, None, None, None]


def test_weather_parse_failed_status_keeps_row(spark):
    body = json.dumps({"daily": {"weather_code": [3], "temperature_2m_mean": [4.0]}})
    df = spark.createDataFrame([(D(2013, 4, 1), 1.0, 2.0, 502, body)], "date date, latitude double, longitude double, status int, body string")
    r = parse_weather_responses(df).collect()
    assert len(r) == 1 and r[0].weather_code is None and r[0].temperature_2m_mean is None


def test_pseudonym_known_value_and_null(spark):
    df = spark.createDataFrame([("u00",), (None,)], "uid string")
    got = [r.h for r in df.select(pseudonym("uid", "s").alias("h")).collect()]
    assert got[0] == hashlib.sha256(b"s:u00").hexdigest()[:16] == "8fbe0116b31346be"
    assert got[1] is None


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_day_boundaries_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1364183999,), (1364184000,), (1370318399,), (1370318400,)], "e long")
        got = [r.d for r in df.select(local_date("e", C.STUDY_TZ).alias("d")).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == [D(2013, 3, 24), D(2013, 3, 25), D(2013, 6, 3), D(2013, 6, 4)]


def test_daily_affect_indexes(spark):
    rows = [("u1", NOON, "3"), ("u1", NOON + 1, " 4"), ("u1", NOON + 2, "17"), ("u1", NOON + 3, "x"), ("u1", NOON + 4, None), ("u1", None, "5")]
    df = spark.createDataFrame(rows, "uid string, resp_time long, picture_idx string")
    r = S.daily_affect(df, roster(spark, "u1"), "s").collect()
    assert len(r) == 1 and r[0].pam_score_mean == 8.0 and r[0].pam_n_responses == 3


def test_daily_affect_window_and_roster(spark):
    rows = [("u1", 1364183999, "1"), ("u1", 1364184000, "2"), ("u2", 1364184000, "3"), ("u1", 1370318400, "4")]
    df = spark.createDataFrame(rows, "uid string, resp_time long, picture_idx string")
    r = S.daily_affect(df, roster(spark, "u1"), "s").collect()
    assert [(x.date, x.pam_score_mean) for x in r] == [(D(2013, 3, 25), 2.0)]


def test_daily_activity_denominator(spark):
    rows = [("u1", str(NOON), 0), ("u1", str(NOON), 0), ("u1", f" {NOON} ", 3), ("u1", "1.3659e9", None), ("u1", "NaN", 0), ("u1", "-", 0), ("u1", "", 0)]
    df = spark.createDataFrame(rows, "uid string, timestamp string, activity int")
    r = S.daily_activity(df, roster(spark, "u1"), "s").collect()
    # 1.3659e9 is 2013-04-14 00:40 UTC, i.e. 2013-04-13 in New York: its own day.
    by_day = {x.date: (x.frac_stationary, x.n_activity_readings) for x in r}
    assert by_day[D(2013, 4, 15)] == (2 / 3, 3)
    assert by_day[D(2013, 4, 13)] == (0.0, 1)


def test_dark_hours_floor_and_start_day(spark):
    start = 1366081200  # 2013-04-15 23:00 EDT
    rows = [
        ("u1", "dark", str(start), str(start + 3599)),
        ("u1", "dark", str(start), str(start + 3600)),
        ("u1", "dark", str(start), str(start + 26 * 3600)),
    ]
    df = spark.createDataFrame(rows, "uid string, sensor string, start_ts string, end_ts string")
    r = S.daily_dark_hours(df, roster(spark, "u1"), "s").collect()
    assert [(x.date, x.dark_hours) for x in r] == [(D(2013, 4, 15), 27.0)]


def test_conversation_negative_periods(spark):
    rows = [("u1", "conversation", str(NOON), str(NOON + 1800)), ("u1", "conversation", str(NOON), str(NOON - 900))]
    df = spark.createDataFrame(rows, "uid string, sensor string, start_ts string, end_ts string")
    r = S.daily_conversation_hours(df, roster(spark, "u1"), "s").collect()
    assert r[0].conversation_hours == 0.25


def gps(spark, rows):
    return spark.createDataFrame(rows, "uid string, time long, latitude double, longitude double, accuracy double")


def test_accuracy_filter_and_median(spark):
    rows = [("u1", NOON, 1.0, -72.0, 100.0), ("u1", NOON, 5.0, -72.0, 100.1), ("u1", NOON, 6.0, -72.0, None)]
    loc = S.daily_location(gps(spark, rows), roster(spark, "u1")).collect()
    assert loc[0].n_gps_readings == 1 and loc[0].latitude == 1.0
    rows = [("u1", NOON, v, -72.0, 10.0) for v in (1.0, 2.0, 3.0, 10.0)]
    loc = S.daily_location(gps(spark, rows), roster(spark, "u1")).collect()
    assert loc[0].latitude == 2.5


def test_distance_from_anchor(spark):
    df = spark.createDataFrame([(C.ANCHOR_LAT, C.ANCHOR_LON), (C.ANCHOR_LAT + 1, C.ANCHOR_LON)], "latitude double, longitude double")
    got = [r.km_from_campus for r in distance_from_anchor(df).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-9)
    assert got[1] == pytest.approx(111.194927, abs=1e-6)
    assert distance_from_anchor(df).columns == ["km_from_campus"]


def test_deadlines_blank_cells_and_unlisted(spark):
    rows = [("u1", D(2013, 4, 1), 2), ("u1", D(2013, 4, 2), 0), ("u1", D(2013, 4, 3), None), ("zz", D(2013, 4, 3), 1)]
    df = spark.createDataFrame(rows, "uid string, day date, deadlines int")
    r = S.daily_deadlines(df, roster(spark, "u1"), "s").orderBy("hashed_uid", "date").collect()
    assert [x.has_deadline for x in r if x.hashed_uid] == [1, 0, 0]
    assert [x.n_deadlines for x in r if x.hashed_uid] == [2, 0, None]
    assert [(x.hashed_uid, x.n_deadlines) for x in r if x.hashed_uid is None] == [(None, 1)]


def archive(spark, rows):
    """Archive lines from (id, root, quad, sources, mentions, tone, goldstein, actor1, actor2, country)."""
    cols = N.ARCHIVE_COLUMNS
    out = []
    for eid, root, quad, src, men, tone, gold, a1, a2, ctry in rows:
        rec = {c: None for c in cols}
        rec.update(GlobalEventID=str(eid), Day="20130415", EventRootCode=root, QuadClass=quad, NumSources=src, NumMentions=men,
                   AvgTone=tone, GoldsteinScale=gold, NumArticles="1", Actor1Name=a1, Actor2Name=a2, ActionGeo_CountryCode=ctry)
        out.append(tuple(rec[c] for c in cols) + (D(2013, 4, 15),))
    schema = ", ".join(f"`{c}` string" for c in cols) + ", file_date date"
    return spark.createDataFrame(out, schema)


def test_salience_filter(spark):
    rows = [(1, "01", "1", "5", "20", "0", "0", "A", "B", "US"), (2, "01", "1", "4", "20", "0", "0", "A", "B", "US"),
            (3, "01", "1", "5", "19", "0", "0", "A", "B", "US"), (4, "01", "1", "x", "99", "0", "0", "A", "B", "US"),
            (5, "01", "1", "5", "20", "0", "0", "A", "B", "CA")]
    s = N.salient_events(N.stage_events(archive(spark, rows))).collect()
    assert [(r.GlobalEventID, r.salience_score) for r in s] == [("1", 100)]


def test_event_labels_and_description(spark):
    rows = [(1, " 1", "1", "5", "20", "0", "0", "O'BRIEN U.S.", None, "US"), (2, "20", " 3", "5", "20", "0", "0", None, None, "US"),
            (3, "123", "4", "5", "20", "0", "0", None, None, "US"), (4, None, None, "5", "20", "0", "0", None, None, "US"),
            (5, "2", "2", "5", "20", "0", "0", "O'BRIEN U.S.", None, "US")]
    s = {r.GlobalEventID: r for r in N.salient_events(N.stage_events(archive(spark, rows))).collect()}
    assert [s[k].event_type for k in "1234"] == ["Make statement", "Mass violence", "Other", "Other"]
    assert [s[k].quadclass_label for k in "1234"] == ["Verbal cooperation", "Unknown", "Material conflict", "Unknown"]
    assert s["5"].event_description == "O'Brien U.S. -> Unknown (Appeal)"


def test_title_case_runs(spark):
    df = spark.createDataFrame([("ŁUKASZ KOWALEWSKI-DRAY",), ("3RD mccain",)], "s string")
    got = [r.t for r in df.select(title_case(F.col("s")).alias("t")).collect()]
    assert got == ["Łukasz Kowalewski-Dray", "3Rd Mccain"]


def test_event_mood(spark):
    rows = [(1, "01", "1", "5", "20", "-10", "-10", None, None, "US")]
    e = N.event_mood(N.salient_events(N.stage_events(archive(spark, rows)))).collect()
    assert e[0].event_mood == pytest.approx(-37.0)


def test_prominence_boost(spark):
    def top(mentions):
        rows = [(i, "01", "1", "5", str(m), "0", "0", None, None, "US") for i, m in enumerate(mentions)]
        w = N.prominence_weights(N.salient_events(N.stage_events(archive(spark, rows)))).collect()
        return max(r.effective_weight for r in w)

    assert top([20, 20, 200]) == 200.0
    assert top([20, 20, 201]) == 1005.0


def test_weighted_news_mood(spark):
    # moods 7, -3 and -37; the third has over ten times the day's median mentions
    rows = [(i, "01", "1", "5", str(m), str(mood / 0.7), "0", None, None, "US") for i, (mood, m) in enumerate([(7, 20), (-3, 20), (-37, 201)])]
    events = N.salient_events(N.stage_events(archive(spark, rows)))
    r = N.daily_news_raw(events).collect()
    assert r[0].gdelt_mood_raw == pytest.approx(-35.507177, abs=1e-6)
    assert (r[0].gdelt_salient_events, r[0].gdelt_total_mentions) == (3, 241)


def test_lag_both_directions(spark):
    df = spark.createDataFrame([(D(2013, 4, d), float(v)) for d, v in [(1, 10), (2, 20), (3, 30), (4, 40)]], "date date, x double")
    back = [r.y for r in lag_with_fallback(df, "x", 1, out="y").orderBy("date").collect()]
    fwd = [r.y for r in lag_with_fallback(df, "x", -1, out="y").orderBy("date").collect()]
    assert back == [10, 10, 20, 30] and fwd == [20, 30, 40, 40]


def test_zscore_degenerate_and_clip(spark):
    one = spark.createDataFrame([(D(2013, 4, 1), 5.0)], "date date, x double")
    assert [r._z for r in clipped_zscore(one, "x", 3.0).collect()] == [0.0]
    same = spark.createDataFrame([(D(2013, 4, d), 5.0) for d in (1, 2, 3)], "date date, x double")
    assert [r._z for r in clipped_zscore(same, "x", 3.0).collect()] == [0.0, 0.0, 0.0]
    two = spark.createDataFrame([(D(2013, 4, 1), 1.0), (D(2013, 4, 2), 3.0)], "date date, x double")
    z = sorted(r._z for r in clipped_zscore(two, "x", 3.0).collect())
    assert [round(v / 3 * 100, 1) for v in z] == [-23.6, 23.6]


def test_search_mood_from_daily_averages(spark):
    rows = [(D(2013, 4, d), "k", v) for d, v in [(1, 10), (2, 20), (3, 30), (4, 40)]]
    merged = spark.createDataFrame(rows, "date date, keyword string, interest int")
    got = [r.trends_mood for r in G.search_mood(merged).orderBy("date").collect()]
    assert got == [26.1, 26.1, -8.7, -43.5]


def test_index_with_one_signal_and_with_none(spark):
    news = spark.createDataFrame([(D(2013, 4, 1), 50.0)], "date date, gdelt_mood double")
    for c, t in [("gdelt_avg_tone", "double"), ("gdelt_avg_goldstein", "double"), ("gdelt_total_mentions", "bigint"),
                 ("gdelt_total_sources", "bigint"), ("gdelt_salient_events", "bigint"), ("gdelt_dominant_event", "string")]:
        news = news.withColumn(c, F.lit(None).cast(t))
    search = spark.createDataFrame([], "date date, trends_avg double, trends_zscore double, trends_mood double")
    idx = G.societal_mood_index(spark, news, search, "2013-04-01", "2013-04-03").orderBy("date").collect()
    assert [r.compound_mood for r in idx] == [20.0, 0.0, 0.0]
    assert [r.gdelt_dominant_event for r in idx] == ["", "", ""]
    empty = G.societal_mood_index(spark, news.where(F.lit(False)), search, "2013-04-01", "2013-04-03").collect()
    assert len(empty) == 3 and all(r.compound_mood == 0.0 and r.mood_label == "Neutral" for r in empty)


def test_reversed_window_is_rejected(spark):
    with pytest.raises(ValueError):
        G.calendar(spark, "2013-04-03", "2013-04-01")


def test_mood_labels(spark):
    df = spark.createDataFrame([(v,) for v in (40.0, 10.0, -10.0, -40.0, -40.1)], "compound_mood double")
    got = [r.mood_label for r in G.mood_label(df).collect()]
    assert got == ["Positive", "Mildly positive", "Neutral", "Mildly negative", "Negative"]


def test_events_on_extreme_days_favour_earliest(spark):
    days = spark.createDataFrame([(D(2013, 4, d),) for d in range(1, 7)], "date date")
    rows = [(D(2013, 4, d), f"e{d}{i}", 100 - i, 1) for d in range(1, 7) for i in range(5)]
    top = spark.createDataFrame(rows, "date date, event_description string, salience_score long, NumMentions long")
    got = R.events_on_extreme_days(top, days).collect()
    assert len(got) == 20 and {r.date for r in got} == {D(2013, 4, d) for d in range(1, 5)}


def test_calendar_features(spark):
    df = spark.createDataFrame([(D(2013, 3, 31),), (D(2013, 4, 1),)], "date date")
    got = [(r.is_weekend, r.week_num) for r in X.calendar_features(df).collect()]
    assert got == [(1, 1), (0, 2)]


def test_forward_fill(spark):
    rows = [("a", D(2013, 4, 1), None), ("a", D(2013, 4, 2), 2.0), ("a", D(2013, 4, 3), None), ("b", D(2013, 4, 1), None)]
    df = spark.createDataFrame(rows, "hashed_uid string, date date, x double")
    got = [(r.hashed_uid, r.x) for r in P.forward_fill(df, ["x"]).orderBy("hashed_uid", "date").collect()]
    assert got == [("a", None), ("a", 2.0), ("a", 2.0), ("b", None)]


def test_nearest_day_prefers_earlier_on_ties(spark):
    idx = spark.createDataFrame([(D(2013, 4, 14), 1.0), (D(2013, 4, 16), 2.0), (D(2013, 4, 20), 3.0)], "date date, compound_mood double")
    known = R.known_events_frame(spark, [("2013-04-15", "c", "p"), ("2013-04-19", "c", "p"), ("2013-04-10", "c", "p")])
    got = {r.date: r.compound_mood for r in R.annotate_nearest_day(known, idx).collect()}
    assert got == {D(2013, 4, 15): 1.0, D(2013, 4, 19): 3.0, D(2013, 4, 10): 1.0}
    empty = R.annotate_nearest_day(known, idx.where(F.lit(False))).collect()
    assert all(r.compound_mood == 0.0 for r in empty)


def test_report_text_forms(spark):
    rows = [(D(2013, 4, 5), "x" * 40, "Engage diplomatically", "Verbal cooperation", 1.25, -0.04, 12345, 7)]
    df = spark.createDataFrame(rows, "date date, event_description string, event_type string, quadclass_label string, AvgTone double, GoldsteinScale double, NumMentions long, NumSources long")
    r = R.event_report_rows(df).collect()[0]
    assert r.day_label == "Apr 05" and len(r.event) == 36 and r.type == "Engage diplom" + "a"
    assert (r.tone, r.goldstein, r.mentions, r.tone_class) == ("+1.2", "+0.0", "12,345", "neutral")


@pytest.mark.parametrize("tz,start,end", [("America/New_York", "2013-03-01", "2013-11-30"), ("Australia/Lord_Howe", "2013-01-01", "2013-12-31")])
def test_window_day_equals_zone_conversion(spark, tz, start, end):
    from moodscope.functions.dates import epoch_range, window_local_date

    lo, hi = epoch_range(start, end, tz)
    step = 1799  # every half hour or so, crossing every offset change
    df = spark.range(lo - 7200, hi + 7200, step).select(F.col("id").alias("e"))
    got = df.select((window_local_date("e", start, end, tz).eqNullSafe(F.when((F.col("e") >= lo) & (F.col("e") < hi), local_date("e", tz)))).alias("ok"))
    assert got.where(~F.col("ok")).count() == 0
