"""Weekday profile, weekly deadline load and lagged mood response on rows built here.

All rows below are made up for the tests.  Each result is compared with a
plain-Python computation over the same rows.
"""

import datetime as dt
import math

from moodscope.operators import rhythm as R

D = dt.date


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_weekday_profile_keeps_days_seen_by_one_family(spark):
    activity = spark.createDataFrame(
        [("a", D(2013, 4, 1), 0.5), ("a", D(2013, 4, 8), 1.0), ("b", D(2013, 4, 2), 0.25)],
        "hashed_uid string, date date, frac_stationary double",
    )
    dark = spark.createDataFrame(
        [("a", D(2013, 4, 1), 8.0), ("a", D(2013, 4, 7), 30.0), ("c", D(2013, 4, 3), 2.0)],
        "hashed_uid string, date date, dark_hours double",
    )
    got = _rows(R.weekday_activity_profile(activity, dark), "hashed_uid", "weekday")
    assert got == [
        ("a", 1, 2, 0.75, 1, 8.0),  # two Mondays of activity, one of dark
        ("a", 7, 0, None, 1, 30.0),  # a Sunday with dark hours only
        ("b", 2, 1, 0.25, 0, None),
        ("c", 3, 0, None, 1, 2.0),
    ]


def test_deadline_week_load_sums_counts_and_skips_unlisted(spark):
    deadlines = spark.createDataFrame(
        [
            ("a", D(2013, 3, 25), 2, 1),
            ("a", D(2013, 3, 31), None, 0),  # blank cell: no count, no deadline day
            ("a", D(2013, 4, 1), 0, 0),
            (None, D(2013, 3, 26), 5, 1),  # participant not on the roster
        ],
        "hashed_uid string, date date, n_deadlines int, has_deadline int",
    )
    mood = spark.createDataFrame(
        [("a", D(2013, 3, 26), 4), ("a", D(2013, 3, 27), 7), ("b", D(2013, 4, 9), 1)],
        "hashed_uid string, date date, mood_score int",
    )
    got = _rows(R.deadline_week_load(deadlines, mood), "hashed_uid", "week_num")
    assert got == [
        ("a", 1, 2, 1, 2, 5.5),
        ("a", 2, 0, 0, 0, None),
        ("b", 3, 0, 0, 1, 1.0),
    ]


def _pearson(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs))
    sy = math.sqrt(sum((y - my) ** 2 for y in ys))
    return sxy / (sx * sy)


def test_lagged_mood_response_matches_brute_force(spark):
    index_rows = [(D(2013, 4, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate([10, -20, 5, 40, -3, 0, 12])]
    mood_rows = [
        ("a", D(2013, 4, 1), 3),
        ("a", D(2013, 4, 3), 6),
        ("a", D(2013, 4, 5), 2),
        ("b", D(2013, 4, 4), 5),
        ("b", D(2013, 4, 7), 7),
        ("b", D(2013, 4, 7), 1),  # a repeated participant-day counts twice, as given
    ]
    index = spark.createDataFrame(index_rows, "date date, compound_mood double")
    mood = spark.createDataFrame(mood_rows, "hashed_uid string, date date, mood_score int")
    got = {r["lag_days"]: r for r in R.lagged_mood_response(mood, index, (0, 1, 3, 9)).collect()}
    by_day = dict(index_rows)
    for lag in (0, 1, 3):
        pairs = [(m, by_day[d - dt.timedelta(days=lag)]) for _, d, m in mood_rows if d - dt.timedelta(days=lag) in by_day]
        xs, ys = [float(p[0]) for p in pairs], [p[1] for p in pairs]
        r = got[lag]
        assert r["n_pairs"] == len(pairs)
        assert math.isclose(r["mean_mood_score"], sum(xs) / len(xs))
        assert math.isclose(r["mean_compound_mood"], sum(ys) / len(ys))
        if len(pairs) >= 2:
            assert math.isclose(r["pearson_r"], _pearson(xs, ys), rel_tol=1e-9)
    assert 9 not in got  # every index day nine days back lies outside the window


def test_lagged_mood_response_constant_side_gives_null(spark):
    index = spark.createDataFrame([(D(2013, 4, 1), 5.0), (D(2013, 4, 2), 5.0)], "date date, compound_mood double")
    mood = spark.createDataFrame([("a", D(2013, 4, 1), 3), ("a", D(2013, 4, 2), 6)], "hashed_uid string, date date, mood_score int")
    r = R.lagged_mood_response(mood, index, (0,)).collect()[0]
    assert r["n_pairs"] == 2 and r["pearson_r"] is None
