"""Effects within participants, against least squares with an intercept for each, on made-up rows."""

import numpy as np
import pytest

from moodscope.operators.within import moderated_effects

CONTEXT = ["a", "b", "c", "d"]


def least_squares(people, x, context, y):
    """Slopes and errors of the products, each participant having an intercept of their own."""
    products = [x * c for c in context]
    columns = np.c_[tuple((people == p).astype(float) for p in np.unique(people)) + (x, *context, *products)]
    slopes, _, rank, _ = np.linalg.lstsq(columns, y, rcond=1e-10)
    variance = ((y - columns @ slopes) ** 2).sum() / (len(y) - rank)
    errors = np.sqrt(variance * np.diag(np.linalg.pinv(columns.T @ columns, rcond=1e-12)))
    return list(zip(slopes[-len(context) :], errors[-len(context) :], strict=True))


def test_moderation_matches_least_squares(spark):
    r = np.random.default_rng(4)
    n = 160
    people = r.integers(0, 6, n)
    x, a, b = r.normal(40, 3, n), r.integers(0, 2, n).astype(float), r.normal(900, 5, n)
    flat, twin = np.full(n, 7.0), 2 * a + 1
    y = 0.3 * x - a + 0.2 * x * a + people + r.normal(size=n)
    # the twin can't be told from a, so neither product is determined where both are there
    rows = [(f"p{p}", *map(float, v), 1.0, None) for p, *v in zip(people, y, x, a, b, flat, twin, strict=True)]
    df = spark.createDataFrame(rows, "hashed_uid string, y double, x double, a double, b double, c double, d double, still double, gone double")

    got = {(g["signal"], g["context"]): g for g in moderated_effects(df, "y", ["x", "still", "gone"], ["a", "b", "c"]).collect()}
    want = least_squares(people, x - x.mean(), [a, b - b.mean()], y)
    for name, (slope, error) in zip("ab", want, strict=True):
        assert got["x", name]["slope_change"] == pytest.approx(slope, rel=1e-6) and got["x", name]["std_error"] == pytest.approx(error, rel=1e-6)
    assert tuple(got["x", "c"])[2:] == (n, None, None) and tuple(got["still", "a"])[2:] == (n, None, None) and tuple(got["gone", "a"])[2:] == (0, None, None)

    shifted = df.withColumn("y", df["y"] + (df["hashed_uid"] == "p1").cast("double") * 50)
    again = {(g["signal"], g["context"]): g["slope_change"] for g in moderated_effects(shifted, "y", ["x"], ["a", "b"]).collect()}
    assert again["x", "a"] == pytest.approx(want[0][0], rel=1e-6)

    both = {g["context"]: g["slope_change"] for g in moderated_effects(df, "y", ["x"], ["a", "b", "d"]).collect()}
    assert both["a"] is None and both["d"] is None and both["b"] == pytest.approx(want[1][0], rel=1e-6)


def test_no_spare_days_no_error(spark):
    r = np.random.default_rng(5)
    df = spark.createDataFrame([("p", *map(float, r.normal(size=3))) for _ in range(4)], "hashed_uid string, y double, x double, a double")
    (found,) = moderated_effects(df, "y", ["x"], ["a"]).collect()
    assert found["n_days"] == 4 and found["slope_change"] is not None and found["std_error"] is None
    assert [tuple(g) for g in moderated_effects(df.limit(0), "y", ["x"], ["a"]).collect()] == [("x", "a", 0, None, None)]
