"""Predicting an outcome for participants a model has never seen.

A linear model needs only sums of products, so leaving a participant out means
taking their own sums from those of all.  How strongly slopes are held back is
chosen by testing on groups of the other participants, again from sums alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 8
#: How strongly slopes are held back, as a share of an input's variance; the last choice is the plain mean.
PENALTIES = np.array([0.001, 0.03, 0.3, 3.0, np.inf])
#: Days' worth of doubt about what a missing input means.
MISSING_DOUBT = 10
LEAST_VARIANCE = 1e-9


def _terms(rows: pd.DataFrame, outcome: str, inputs: Sequence[str], mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Columns 1, each input (0 where missing), whether each is missing, and the outcome."""
    values = (rows[list(inputs)].to_numpy(float) - mean) / scale
    missing = np.isnan(values)
    return np.c_[np.ones(len(rows)), np.where(missing, 0, values), missing, rows[outcome].to_numpy(float)]


def _fits(sums: np.ndarray, used: np.ndarray, n_inputs: int) -> np.ndarray:
    """Coefficients over all terms but the outcome, one row for each penalty."""
    n = sums[0, 0]
    mean = sums[0] / n
    spread = sums / n - np.outer(mean, mean)
    out = np.zeros((len(PENALTIES), len(sums) - 1))
    used = used[np.diag(spread)[used] > LEAST_VARIANCE]
    if len(used):
        scale = np.sqrt(np.diag(spread)[used])
        unit = spread[np.ix_(used, used)] / np.outer(scale, scale) + np.diag((used > n_inputs) * MISSING_DOUBT / (n * scale**2))
        size, axes = np.linalg.eigh(unit)
        held = (axes.T @ (spread[used, -1] / scale)) / (np.maximum(size, 0) + PENALTIES[:, None])
        out[:, used] = held @ axes.T / scale
    out[:, 0] = mean[-1] - out[:, 1:] @ mean[1:-1]
    return out


def _left_out(groups: np.ndarray, own: np.ndarray, group: int, used: np.ndarray, n_inputs: int) -> np.ndarray | None:
    """Coefficients learned from everybody but one participant; None if there is nobody else."""
    others = groups.copy()
    others[group] -= own
    total = others.sum(axis=0)
    if total[0, 0] < 0.5:
        return None
    errors = np.zeros(len(PENALTIES))
    for test in others:
        if test[0, 0] > 0.5 and total[0, 0] - test[0, 0] > 0.5:
            signed = np.c_[_fits(total - test, used, n_inputs), np.full(len(PENALTIES), -1.0)]
            errors += ((signed @ test) * signed).sum(axis=1)
    best = int(np.argmin(errors)) if errors.any() else len(PENALTIES) - 1
    return _fits(total, used, n_inputs)[best]


def predict_unseen(days: DataFrame, outcome: str, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per participant-day: the outcome and, for each column, its prediction from that column's inputs.

    A participant's predictions come from other participants' days only, and stay
    inside the range of their outcomes; they are null if there are no others.  A
    missing input drops no row.  days is read several times, so it should be stored.
    """
    inputs = list(dict.fromkeys(name for names in columns.values() for name in names))
    typical = days.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in inputs for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    mean = np.array([typical[f"mean_{c}"] or 0.0 for c in inputs])
    scale = np.array([typical[f"std_{c}"] or 1.0 for c in inputs])
    width, n_inputs = 2 * len(inputs) + 2, len(inputs)
    grouped = days.select("hashed_uid", "date", F.col(outcome).cast("double").alias("_outcome"), F.pmod(F.xxhash64("hashed_uid"), F.lit(GROUPS)).cast("int").alias("_group"), *[F.col(c).cast("double").alias(c) for c in inputs])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((GROUPS, width, width))
        for rows in batches:
            terms = _terms(rows, "_outcome", inputs, mean, scale)
            for g in range(GROUPS):
                own = terms[rows["_group"].to_numpy() == g]
                sums[g] += own.T @ own
        yield pd.DataFrame({"place": np.arange(sums.size), "value": sums.ravel()})

    # a fixed few thousand numbers, however many days there are
    found = grouped.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    groups = np.zeros(GROUPS * width * width)
    for r in found:
        groups[r["place"]] = r["value"]
    groups = groups.reshape(GROUPS, width, width)
    people = grouped.groupBy("hashed_uid").agg(F.min("_outcome").alias("low"), F.max("_outcome").alias("high"))
    lows = [(r["hashed_uid"], r["low"]) for r in people.orderBy("low", "hashed_uid").limit(2).collect()]
    highs = [(r["hashed_uid"], r["high"]) for r in people.orderBy(F.desc("high"), "hashed_uid").limit(2).collect()]
    used = {name: np.array([i for at, c in enumerate(inputs) if c in names for i in (1 + at, 1 + n_inputs + at)]) for name, names in columns.items()}

    return grouped.groupBy("hashed_uid").applyInPandas(
        _predictor(groups, used, lows, highs, inputs, mean, scale), f"hashed_uid string, date date, {outcome} double, " + ", ".join(f"{c} double" for c in columns))


def _predictor(groups: np.ndarray, used: Mapping[str, np.ndarray], lows: list, highs: list, inputs: list[str], mean: np.ndarray, scale: np.ndarray) -> Callable:
    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        terms = _terms(rows, "_outcome", inputs, mean, scale)
        uid, group = rows["hashed_uid"].iloc[0], int(rows["_group"].iloc[0])
        out = rows[["hashed_uid", "date", "_outcome"]].copy()
        for name, places in used.items():
            slopes = _left_out(groups, terms.T @ terms, group, places, len(inputs))
            out[name] = None
            if slopes is not None:
                low, high = (next(v for who, v in ends if who != uid) for ends in (lows, highs))
                out[name] = np.round(np.clip(terms[:, :-1] @ slopes, low, high), 6)
        return out.set_axis(range(out.shape[1]), axis=1)

    return predict
