"""Signals against reports and context, checked by brute force on made-up rows."""

import datetime as dt
import random
from itertools import groupby

import numpy as np
import pytest

from moodscope.functions import pseudonym
from moodscope.operators import effects as E
from moodscope.operators.rest import nightly_sleep

DAY = dt.date(2013, 4, 15)


def test_adjusted_effects_match_least_squares(spark):
    r = np.random.default_rng(2)
    a, b, c = r.normal(size=40), r.integers(0, 2, 40).astype(float), np.full(40, 3.0)
    x = a + r.normal(size=40)
    y = 2 * x - a + b + r.normal(size=40)
    rows = [(float(v), float(w), 1.0, float(2 * p), float(p), float(q), float(s), None if i < 35 else 1.0) for i, (v, w, p, q, s) in enumerate(zip(y, x, a, b, c))]
    df = spark.createDataFrame(rows, "y double, x double, flat double, copy double, a double, b double, c double, rare double")
    got = {g["signal"]: g for g in E.adjusted_effects(df, "y", ["x", "flat", "copy", "rare"], ["a", "b", "c"]).collect()}
    one = np.ones(40)
    assert got["x"]["slope_alone"] == pytest.approx(np.linalg.lstsq(np.c_[x, one], y, rcond=None)[0][0])
    assert got["x"]["slope_adjusted"] == pytest.approx(np.linalg.lstsq(np.c_[x, a, b, one], y, rcond=None)[0][0])
    assert tuple(got["flat"])[1:] == (40, None, None) and tuple(got["rare"])[1:] == (5, None, None)
    assert got["copy"]["slope_alone"] is not None and got["copy"]["slope_adjusted"] is None


def test_correlations(spark):
    days = spark.createDataFrame([("u", DAY + dt.timedelta(i), float(v), 1.0) for i, v in enumerate([1, 2, 4])], "hashed_uid string, date date, s double, t double")
    reports = spark.createDataFrame([("u", DAY + dt.timedelta(i), v) for i, v in enumerate([3, 2, 1, 5])] + [("w", DAY, None)], "hashed_uid string, date date, stress_level int")
    got = {tuple(r) for r in E.stress_vs_signals(reports, days, ["s", "t"]).collect()}
    assert got == {("u", "s", 3, round(float(np.corrcoef([1, 2, 4], [3, 2, 1])[0, 1]), 6)), ("u", "t", 3, None)}
    scores = spark.createDataFrame([("u", 5, None), ("v", 1, 1)], "hashed_uid string, phq9_pre int, phq9_post int")
    got = {tuple(r) for r in E.depression_vs_signals(scores, days, ["s", "t"]).collect()}
    assert got == {("pre", "s", 1, None), ("pre", "t", 1, None), ("post", "s", 0, None), ("post", "t", 0, None)}


def test_affect_around_events(spark):
    rows = [("u", -3, 2.0), ("u", -1, 4.0), ("u", 0, 5.0), ("u", 3, 99.0), ("v", -4, 99.0), ("v", 2, 8.0), ("w", -2, 1.0), ("w", 2, 2.0)]
    affect = spark.createDataFrame([(u, DAY + dt.timedelta(d), v) for u, d, v in rows], "hashed_uid string, date date, pam_score_mean double")
    got = sorted(tuple(r) for r in E.around_events(affect, ["2013-04-15", "2013-05-20"]).collect())
    assert got == [(DAY, 2, 2.0, 3.5), (dt.date(2013, 5, 20), 0, None, None)]


def test_nightly_sleep_matches_brute_force(spark):
    r, noon = random.Random(5), 1366041600  # noon of 2013-04-15 in New York
    periods = []
    for uid in ("u", "v"):
        for sensor in ("dark", "phonelock"):
            for _ in range(12):
                s = noon + r.randrange(0, 3 * 86400, 600)
                periods.append((uid, sensor, s, s + r.randrange(-600, 30000, 600)))
    rows = [(u, k, str(s), str(e)) for u, k, s, e in periods + periods[:5]] + [("u", "dark", str(noon), str(noon + 90000)), ("u", "dark", "x", None), ("z", "dark", "1", "2")]
    want = set()
    for uid in ("u", "v"):
        on = {k: {t for u, j, s, e in periods if (u, j) == (uid, k) for t in range(s, e, 600)} for k in ("dark", "phonelock")}
        for night in range(5):
            first = noon + night * 86400
            times = [(t, t in on["dark"] and t in on["phonelock"]) for t in range(first, first + 86400, 600)]
            runs = [[t for t, _ in run] for rests, run in groupby(times, key=lambda x: x[1]) if rests]
            if runs:
                best = max(runs, key=lambda run: (len(run), -run[0]))
                want.add((uid, DAY + dt.timedelta(night), best[0], best[-1] + 600))
    people = spark.createDataFrame([("u",), ("v",)], "uid string")
    names = {h: u for u, h in people.select("uid", pseudonym("uid", "s")).collect()}
    found = nightly_sleep(spark.createDataFrame(rows, "uid string, sensor string, start_ts string, end_ts string"), people, "s").collect()
    assert {(names[f["hashed_uid"]], f["date"], f["sleep_start"], f["sleep_end"]) for f in found} == want
