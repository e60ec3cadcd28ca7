"""How phone signals go with what participants report, over participant-day tables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.operators.stats import pearson

#: Share of a signal's variance that has to be its own for its effect to be determined.
LEAST_OWN_VARIANCE = 1e-9


def signal_values(values: dict[str, Column]) -> Column:
    """A row for each signal, as a struct ``s`` of signal and value."""
    return F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), v.cast("double").alias("value")) for s, v in values.items()])).alias("s")


def _signals(names: Sequence[str]) -> Column:
    return signal_values({s: F.col(s) for s in names})


def correlations(pairs: DataFrame, keys: Sequence[str], x: str, y: str, count: str) -> DataFrame:
    """Per key: pairs with both values and their Pearson r, null for fewer than two pairs or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x)).alias("_x"), F.when(both, F.col(y)).alias("_y")
    spread = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    return pairs.select(*keys, a, b).groupBy(*keys).agg(F.count("_x").alias(count), F.when(spread, F.round(pearson("_x", "_y"), 6)).alias("pearson_r"))


def stress_vs_signals(reports: DataFrame, days: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Per participant and signal: days with both a stress level and the signal, and their correlation."""
    level = reports.where("stress_level is not null").select("hashed_uid", "date", F.col("stress_level").cast("double").alias("stress"))
    long = level.join(days, ["hashed_uid", "date"]).select("hashed_uid", "stress", _signals(signals))
    pairs = long.select("hashed_uid", "s.signal", "stress", "s.value").where("value is not null")
    return correlations(pairs, ["hashed_uid", "signal"], "stress", "value", "n_days")


def depression_vs_signals(scores: DataFrame, days: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Per survey wave and signal: participants with both, and the correlation of score and mean signal.

    Every wave and signal has a row, though no participant may count.
    """
    means = days.groupBy("hashed_uid").agg(*[F.avg(s).alias(s) for s in signals])
    known = scores.join(means, "hashed_uid").select("phq9_pre", "phq9_post", *signals)
    nobody = scores.sparkSession.range(1).select(F.lit(None).cast("int").alias("phq9_pre"), F.lit(None).cast("int").alias("phq9_post"), *[F.lit(None).cast("double").alias(s) for s in signals])
    waves = F.explode(F.array(*[F.struct(F.lit(w).alias("wave"), F.col(f"phq9_{w}").cast("double").alias("score")) for w in ("pre", "post")])).alias("w")
    long = known.unionByName(nobody).select("*", waves).select("w.wave", "w.score", _signals(signals))
    return correlations(long.select("wave", "score", "s.signal", "s.value"), ["wave", "signal"], "score", "value", "n_participants")


def around_events(affect: DataFrame, events: Sequence, days: int = 3) -> DataFrame:
    """Per event date: participants with affect in the days before and from the event on, and their mean affect in both.

    A participant's values are plain means over their days, and each counts once.
    """
    date = F.col("date")

    def side(event) -> Column:
        day = F.lit(C.to_date(event))
        return F.struct(
            day.alias("event"), F.when(date.between(F.date_sub(day, days), F.date_sub(day, 1)), F.col("pam_score_mean")).alias("before"),
            F.when(date.between(day, F.date_add(day, days - 1)), F.col("pam_score_mean")).alias("after"))

    long = affect.select("hashed_uid", F.explode(F.array(*[side(e) for e in events])).alias("e")).select("hashed_uid", "e.*")
    people = long.groupBy("event", "hashed_uid").agg(F.avg("before").alias("before"), F.avg("after").alias("after")).where("before is not null and after is not null")
    found = people.groupBy("event").agg(F.count("*").alias("n"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"))
    every = affect.sparkSession.createDataFrame([(C.to_date(e),) for e in events], "date date")
    return every.join(found, every["date"] == found["event"], "left").select("date", F.coalesce("n", F.lit(0)).cast("long").alias("n_participants"), "mean_before", "mean_after")


def _slope(cov: np.ndarray) -> float | None:
    """Least-squares slope of the first variable on the second, given the others; null if not determined."""
    scale = np.sqrt(np.diag(cov))
    if scale[1] == 0:
        return None
    varying = [i for i in range(2, len(cov)) if scale[i] > 0]
    unit = cov / np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
    shared = unit[1, varying] @ np.linalg.pinv(unit[np.ix_(varying, varying)], rcond=1e-9, hermitian=True) if varying else np.zeros(0)
    own = 1 - shared @ unit[varying, 1]
    return float((unit[0, 1] - shared @ unit[varying, 0]) / own * scale[0] / scale[1]) if own > LEAST_OWN_VARIANCE else None


def adjusted_effects(days: DataFrame, outcome: str, signals: Sequence[str], context: Sequence[str], least_days: int = 8) -> DataFrame:
    """Per signal: its slope on the outcome alone, and with the context values as further terms.

    Spark reduces the days to covariances; only those of each signal are solved
    outside.  Days without the signal or any context value don't count.
    """
    long = days.select(F.col(outcome).cast("double").alias("_0"), *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(context, 2)], _signals(signals))
    names = [f"_{i}" for i in range(len(context) + 2)]
    full = long.select("s.signal", F.col("s.value").alias("_1"), *[n for n in names if n != "_1"]).dropna()
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    flat = [F.when(F.min(n) == F.max(n), True).otherwise(False).alias(f"flat{n}") for n in names]
    found = {r["signal"]: r for r in full.groupBy("signal").agg(F.count("*").alias("n"), *flat, *[F.covar_pop(a, b).alias(a + b) for a, b in pairs]).collect()}
    rows = []
    for signal in signals:
        r = found.get(signal)
        if r is None or r["n"] < least_days:
            rows.append((signal, r["n"] if r else 0, None, None))
            continue
        cov = np.array([[0.0 if r[f"flat{a}"] or r[f"flat{b}"] else r[min(a, b) + max(a, b)] for b in names] for a in names])
        rows.append((signal, r["n"], _slope(cov[:2, :2]), _slope(cov)))
    return days.sparkSession.createDataFrame(rows, "signal string, n_days long, slope_alone double, slope_adjusted double")
