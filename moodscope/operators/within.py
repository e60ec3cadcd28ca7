"""Comparing participants with themselves: moderated effects, missing reports and departures from routine."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscope.operators.effects import signal_values

#: Share of a combination of terms' variance below which they count as one and the same.
LEAST_VARIANCE = 1e-10
#: Decimals of a signal that count when it is compared with earlier days.
DECIMALS = 6


def _within_fit(moments: np.ndarray, residual_days: int, terms: int) -> list[tuple[float | None, float | None]]:
    """Coefficient and standard error of the last ``terms`` variables, from sums of products within participants.

    The first variable is the outcome.  Terms that can't be told apart from others
    have neither; without spare days nothing has an error.
    """
    scale = np.sqrt(np.maximum(np.diag(moments), 0))
    used = [i for i in range(1, len(moments)) if scale[i] > 0]
    unit = moments[np.ix_(used, used)] / np.outer(scale[used], scale[used])
    size, axes = np.linalg.eigh(unit)
    firm = size > LEAST_VARIANCE
    inverse = (axes[:, firm] / size[firm]) @ axes[:, firm].T
    slopes = inverse @ (moments[used, 0] / scale[used])
    left = residual_days - int(firm.sum())
    variance = max(0.0, moments[0, 0] - float(slopes @ (moments[used, 0] / scale[used]))) / left if left > 0 else None
    unclear = (np.abs(axes[:, ~firm]) > 1e-5).any(axis=1)
    found = []
    for i in range(len(moments) - terms, len(moments)):
        at = used.index(i) if i in used else None
        if at is None or unclear[at]:
            found.append((None, None))
        else:
            found.append((float(slopes[at] / scale[i]), None if variance is None else float(np.sqrt(variance * inverse[at, at]) / scale[i])))
    return found


def moderated_effects(days: DataFrame, outcome: str, signals: Sequence[str], context: Sequence[str]) -> DataFrame:
    """Per signal and context value: how much the signal's slope on the outcome changes with that context.

    Each signal is fitted with an intercept for every participant, the context values
    and their products with the signal.  Spark reduces each participant's days to
    covariances, and those to one small matrix for each signal; only that is solved
    outside.  Days without the signal or any context value don't count.
    """
    # values are taken from a typical one, which changes no product's slope but keeps the terms apart
    typical = days.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in (*signals, *context)]).first()
    near = days.select("hashed_uid", F.col(outcome).cast("double").alias("v0"), *[(F.col(c) - typical[c]).alias(f"v{i}") for i, c in enumerate(context, 2)],
                       signal_values({s: F.col(s) - typical[s] for s in signals})).select("*", F.col("s.signal"), F.col("s.value").alias("v1")).drop("s").dropna()
    n_context = len(context)
    terms = near.withColumns({f"v{i + n_context}": F.col("v1") * F.col(f"v{i}") for i in range(2, n_context + 2)})
    names = [f"v{i}" for i in range(2 + 2 * n_context)]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    flat = [(F.min(n) == F.max(n)).alias(f"flat_{n}") for n in names]
    people = terms.groupBy("signal", "hashed_uid").agg(F.count("*").alias("n"), *flat, *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs])
    sums = [F.sum(F.when(F.col(f"flat_{a}") | F.col(f"flat_{b}"), 0.0).otherwise(F.col("n") * F.col(f"{a}_{b}"))).alias(f"{a}_{b}") for a, b in pairs]
    found = {r["signal"]: r for r in people.groupBy("signal").agg(F.sum("n").alias("n"), F.count("*").alias("people"), *sums).collect()}
    rows = []
    for signal in signals:
        r = found.get(signal)
        fit = [(None, None)] * n_context
        if r:
            moments = np.zeros((len(names), len(names)))
            for i, a in enumerate(names):
                for j, b in enumerate(names[i:], i):
                    moments[i, j] = moments[j, i] = r[f"{a}_{b}"]
            fit = _within_fit(moments, r["n"] - r["people"], n_context)
        rows += [(signal, c, r["n"] if r else 0, *f) for c, f in zip(context, fit, strict=True)]
    return days.sparkSession.createDataFrame(rows, "signal string, context string, n_days long, slope_change double, std_error double")


def missing_report_differences(days: DataFrame, report: str, signals: Sequence[str]) -> DataFrame:
    """Per signal: how participants' days with a report differ from their own days without one.

    A participant with both kinds of day gives one difference of means.  Every signal
    has a row, though no participant may count.
    """
    long = days.select("hashed_uid", F.col(report).isNotNull().alias("reported"), signal_values({s: F.col(s) for s in signals})).select("hashed_uid", "reported", "s.*")
    sides = long.groupBy("signal", "hashed_uid").agg(F.avg(F.when(F.col("reported"), F.col("value"))).alias("with"), F.avg(F.when(~F.col("reported"), F.col("value"))).alias("without"))
    apart = sides.select("signal", (F.col("with") - F.col("without")).alias("d")).where("d is not null")
    found = apart.groupBy("signal").agg(F.count("*").alias("n"), F.avg("d").alias("mean_difference"), F.when(F.count("*") > 1, F.stddev_samp("d") / F.sqrt(F.count("*"))).alias("std_error"))
    every = days.sparkSession.createDataFrame([(s,) for s in signals], "signal string")
    return every.join(found, "signal", "left").select("signal", F.coalesce("n", F.lit(0)).cast("long").alias("n_participants"), "mean_difference", "std_error")


def routine_departures(days: DataFrame, signals: Sequence[str], span: int = 14, least: int = 7) -> DataFrame:
    """Per participant-day: signals above or below all of the participant's values of the last ``span`` days.

    A signal counts on a day if it has a value then and ``least`` earlier ones in the
    span.  All signals share one window, so a participant's days are sorted once.
    """
    rounded = days.select("hashed_uid", "date", *[F.round(F.col(s).cast("double"), DECIMALS).alias(s) for s in signals])
    before = Window.partitionBy("hashed_uid").orderBy(F.unix_date("date")).rangeBetween(-span, -1)
    ranged = rounded.select("*", *[f(s).over(before).alias(f"{name}_{s}") for s in signals for name, f in (("n", F.count), ("low", F.min), ("high", F.max))])

    def total(fails) -> F.Column:
        return sum((F.when((F.col(f"n_{s}") >= least) & F.col(s).isNotNull() & fails(s), 1).otherwise(0) for s in signals), F.lit(0)).cast("int")

    counts = ranged.select("hashed_uid", "date", total(lambda s: F.lit(True)).alias("n_signals"), total(lambda s: F.col(s) > F.col(f"high_{s}")).alias("n_high"), total(lambda s: F.col(s) < F.col(f"low_{s}")).alias("n_low"))
    return counts.where("n_signals > 0")
