"""Signal-mood correlation by context against a plain-Python computation.

All rows below are made up for the tests.
"""

import math

from moodscope.operators.panel import signal_mood_by_context


def _pearson(xs, ys):
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    return sxy / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))


def test_by_context_matches_brute_force(spark):
    rows = [
        (5, 0.2, 1.0, 0, 1),
        (3, 0.9, 2.0, 0, 1),
        (6, 0.1, None, 0, 0),  # no phone-lock hours that day
        (2, 0.8, 4.0, 1, None),  # no site weather that day
        (4, 0.5, 3.0, 1, 0),
        (4, 0.5, 3.0, 1, 0),  # a repeated row counts twice
        (7, None, 1.0, 1, 0),
    ]
    panel = spark.createDataFrame(rows, "mood_score int, frac_stationary double, phonelock_hours double, is_weekend int, is_rainy int")
    signals, contexts = ("frac_stationary", "phonelock_hours"), ("is_weekend", "is_rainy")
    got = {(r.context, r.level, r.signal): r for r in signal_mood_by_context(panel, signals, contexts).collect()}
    want = {}
    for ci, c in enumerate(contexts):
        for si, s in enumerate(signals):
            for row in rows:
                level, value = row[3 + ci], row[1 + si]
                if level is not None and value is not None:
                    want.setdefault((c, level, s), []).append((value, float(row[0])))
    assert set(got) == set(want)
    for k, pairs in want.items():
        r = got[k]
        xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
        assert r.n_pairs == len(pairs)
        assert math.isclose(r.mean_signal, sum(xs) / len(xs)) and math.isclose(r.mean_mood_score, sum(ys) / len(ys))
        if len(pairs) < 2 or len(set(xs)) == 1 or len(set(ys)) == 1:
            assert r.pearson_r is None
        else:
            assert math.isclose(r.pearson_r, _pearson(xs, ys), rel_tol=1e-9)
