"""Nightly sleep from the time the phone lay dark and locked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions.dates import within
from moodscope.functions.numbers import truncated_long
from moodscope.operators.cleaning import pseudonymize, restrict_to_roster

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
LONGEST_PERIOD = 24 * 3600


def night_of(epoch: Column, tz: str) -> Column:
    """The day on which a second's night began; nights run from noon to noon."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_add("SECOND", epoch, F.expr(EPOCH)))
    return F.timestamp_add("HOUR", F.lit(-12), local).cast("date")


def noon(day: Column, tz: str) -> Column:
    """Epoch seconds of a day's local noon."""
    local = F.timestamp_add("HOUR", F.lit(12), day.cast("timestamp_ntz"))
    return F.timestamp_diff("SECOND", F.expr(EPOCH), F.convert_timezone(F.lit(tz), F.lit("UTC"), local))


def nightly_sleep(logs: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ) -> DataFrame:
    """Per participant and night: the longest unbroken time in both a dark and a phonelock period.

    Periods are cut at noon, so a participant's many nights are worked on apart,
    and summed by second before they are put in order.  Equally long times go to
    the earliest.  Periods with an unreadable bound, no length or over a day are left out.
    """
    periods = logs.where(F.col("sensor").isin("dark", "phonelock")).select("uid", "sensor", truncated_long("start_ts").alias("s"), truncated_long("end_ts").alias("e"))
    # a bound past the year 9999 has no date
    periods = periods.where((F.col("e") > F.col("s")) & (F.col("e") - F.col("s") <= LONGEST_PERIOD) & F.col("s").between(0, 253_402_000_000))
    nights = periods.withColumn("date", F.explode(F.sequence(night_of(F.col("s"), tz), night_of(F.col("e") - 1, tz)))).where(within("date", start, end))
    cut = nights.select("uid", "date", "sensor", F.greatest("s", noon(F.col("date"), tz)).alias("s"), F.least("e", noon(F.date_add("date", 1), tz)).alias("e")).distinct()

    bounds = cut.select("uid", "date", "sensor", F.explode(F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("step")), F.struct(F.col("e").alias("at"), F.lit(-1).alias("step")))).alias("b"))
    steps = bounds.groupBy("uid", "date", "b.at").agg(*[F.sum(F.when(F.col("sensor") == s, F.col("b.step")).otherwise(0)).alias(s) for s in ("dark", "phonelock")])
    night = Window.partitionBy("uid", "date").orderBy("at")
    resting = steps.withColumn("rests", (F.sum("dark").over(night) > 0) & (F.sum("phonelock").over(night) > 0))
    changes = resting.withColumn("before", F.lag("rests", 1, False).over(night)).where("rests <> before")
    times = changes.withColumn("until", F.lead("at").over(night)).where("rests")
    longest = times.groupBy("uid", "date").agg(F.max_by(F.struct("at", "until"), F.struct(F.col("until") - F.col("at"), -F.col("at"))).alias("t"))
    found = restrict_to_roster(longest, roster).select("uid", "date", F.col("t.at").alias("sleep_start"), F.col("t.until").alias("sleep_end"), ((F.col("t.until") - F.col("t.at")) / 3600.0).cast("double").alias("sleep_hours"))
    return pseudonymize(found, salt)
