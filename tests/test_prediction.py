"""Predictions for unseen participants, on made-up rows."""

import datetime as dt

import numpy as np
import pytest

from moodscope.operators.prediction import predict_unseen

DAY = dt.date(2013, 4, 1)
COLUMNS = {"plain": ["a", "b"], "more": ["a", "b", "c"]}


def rows_of(seed, people, days, mood):
    r = np.random.default_rng(seed)
    rows = []
    for p in range(people):
        trait = r.normal(0, 2)
        for d in range(days):
            a, b, c = r.normal(50, 5), r.exponential(3) ** 2, float(r.integers(0, 2))
            values = [None if r.random() < 0.15 else float(v) for v in (a, b, c)]
            rows.append((f"p{p}", DAY + dt.timedelta(days=d), float(mood(values, trait, r)), *values))
    return rows


def predicted(spark, rows):
    df = spark.createDataFrame(rows, "hashed_uid string, date date, mood double, a double, b double, c double").repartition(4)
    return predict_unseen(df, "mood", COLUMNS).toPandas().set_index(["hashed_uid", "date"]).sort_index()


def error(found, column):
    return float(np.sqrt(((found[column] - found["mood"]) ** 2).mean()))


def test_no_worse_than_the_mean_and_good_where_it_can_be(spark):
    noise = predicted(spark, rows_of(1, 10, 100, lambda v, trait, r: 8 + trait + r.normal(0, 3)))
    linear = predicted(spark, rows_of(2, 12, 90, lambda v, trait, r: 5.0 if v[2] is None else 3 + 9 * v[2]))
    for found, column in ((noise, "plain"), (noise, "more"), (linear, "plain")):
        assert error(found, column) <= 1.05 * found["mood"].std(ddof=0)
    assert error(linear, "more") < 0.1 * linear["mood"].std(ddof=0)


def test_own_moods_change_nothing(spark):
    rows = rows_of(3, 6, 30, lambda v, trait, r: 4 + trait + (v[2] or 0) * 3 + r.normal())
    changed = [(p, d, m * 40 - 900 if p == "p2" else m, *v) for p, d, m, *v in rows]
    a, b = predicted(spark, rows), predicted(spark, changed)
    for column in COLUMNS:
        assert a.loc["p2", column].to_numpy(float) == pytest.approx(b.loc["p2", column].to_numpy(float), abs=1e-5)
        assert not np.allclose(a.loc["p1", column].to_numpy(float), b.loc["p1", column].to_numpy(float))


def test_few_participants(spark):
    alone = predicted(spark, [("p", DAY, 3.0, 1.0, None, None)])
    assert alone["plain"].isna().all() and alone["more"].isna().all()
    two = predicted(spark, [("p", DAY, 3.0, 1.0, None, None), ("q", DAY, 7.0, None, None, None)])
    assert dict(zip(two.index.get_level_values(0), two["more"], strict=True)) == {"p": 7.0, "q": 3.0}
    assert len(predicted(spark, [])) == 0
