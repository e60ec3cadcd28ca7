"""Day-level statistics: clipped z-scores and row lags.

These run over daily tables (one row per calendar day), whose size is
bounded by the calendar rather than by the raw data, so a window over the
whole table is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.functions import clip as clip_expr


def clipped_zscore(df: DataFrame, col: str, clip: float, out: str = "_z", by: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: ``(x - mean) / sample std`` over the rows present (of the same ``by``), clipped to +-clip.

    The score is 0 on every row when the deviation is undefined or zero (all
    values equal); it stays null where ``x`` is null.
    """
    everything = Window.partitionBy(*by)
    x = F.col(col)
    mean = F.avg(x).over(everything)
    std = F.stddev_samp(x).over(everything)
    flat = std.isNull() | (std == 0) | (F.min(x).over(everything) == F.max(x).over(everything))
    z = F.when(x.isNull(), F.lit(None).cast("double")).when(flat, F.lit(0.0)).otherwise((x - mean) / std)
    return df.withColumn(out, clip_expr(z, float(clip)))


def lag_with_fallback(df: DataFrame, col: str, lag: int = 1, order_col: str = "date", out: str | None = None) -> DataFrame:
    """The value ``lag`` rows earlier (``lag < 0``: later) in date order, else the row's own value."""
    w = Window.orderBy(order_col)
    shifted = F.lag(col, lag).over(w) if lag >= 0 else F.lead(col, -lag).over(w)
    return df.withColumn(out or f"{col}_lagged", F.coalesce(shifted, F.col(col)))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation of two columns as an aggregate; null when a side has no spread.

    Written from population moments with ``try_divide`` because the built-in
    ``corr`` raises a division by zero under ANSI mode when one side is
    constant within the group.
    """
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
