"""Does context change the link between phone behaviour and self-reported mood?

A linear model of the daily mood score on time spent stationary, three
context signals (a rainy day at the site, a course deadline that day, the
public compound mood) and the interaction of behaviour with each context.
An interaction coefficient far from zero says that context moderates the
behaviour-mood link.  Spark ML fits it with the normal-equation solver,
which aggregates the sufficient statistics across the cluster, so the
participant-day table is never gathered on one machine.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.errors.exceptions.captured import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators import sensing as S
from moodscope.plans.analysis import build_panel
from moodscope.plans.common import resolve_salt, tables, write_output
from moodscope.plans.index import mood_index

BEHAVIOUR = "frac_stationary"
CONTEXTS = ("is_rainy", "has_deadline", "compound_mood")
TERMS = [BEHAVIOUR, *CONTEXTS, *[f"{BEHAVIOUR}_x_{c}" for c in CONTEXTS]]


def model_frame(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Participant-days with a mood report and every model input present."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    panel = build_panel(spark, base_dir, s).select("hashed_uid", "date", "mood_score", BEHAVIOUR, "is_rainy")
    deadlines = S.daily_deadlines(t.deadline_matrix, t.participants, s).where(F.col("hashed_uid").isNotNull())
    index = mood_index(spark, base_dir).select("date", "compound_mood")
    df = panel.join(deadlines.select("hashed_uid", "date", "has_deadline"), ["hashed_uid", "date"], "left").join(index, "date", "left")
    for c in CONTEXTS:
        df = df.withColumn(f"{BEHAVIOUR}_x_{c}", F.col(BEHAVIOUR) * F.col(c))
    return df.select("mood_score", *[F.col(c).cast("double").alias(c) for c in TERMS]).dropna()


def fit_mood_context_model(frame: DataFrame) -> DataFrame:
    """Ordinary least squares with intercept; one row per term with its estimate and standard error."""
    spark = frame.sparkSession
    data = VectorAssembler(inputCols=TERMS, outputCol="features").transform(frame)
    n = data.count()
    schema = "term string, coefficient double, std_error double, t_value double, p_value double, n_obs bigint"
    if n <= len(TERMS) + 1:
        rows = [(term, None, None, None, None, n) for term in ["intercept", *TERMS]]
        return spark.createDataFrame(rows, schema)
    lr = LinearRegression(featuresCol="features", labelCol="mood_score", solver="normal", fitIntercept=True, standardization=False)
    model = lr.fit(data)
    coefs = [float(model.intercept), *[float(c) for c in model.coefficients]]
    try:
        summ = model.summary
        se, tv, pv = summ.coefficientStandardErrors, summ.tValues, summ.pValues
        # Spark lists the intercept last; reorder to put it first.
        se, tv, pv = [se[-1], *se[:-1]], [tv[-1], *tv[:-1]], [pv[-1], *pv[:-1]]
    except UnsupportedOperationException:
        # collinear terms: Spark falls back to a solver without standard errors
        se = tv = pv = [None] * len(coefs)
    rows = [
        (term, coefs[i], None if se[i] is None else float(se[i]), None if tv[i] is None else float(tv[i]),
         None if pv[i] is None else float(pv[i]), n)
        for i, term in enumerate(["intercept", *TERMS])
    ]
    return spark.createDataFrame(rows, schema)


def mood_context_model(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Fit the moderation model over all participant-days with a mood report.

    The fit makes several passes over its input, so the model frame is first
    written as a table in the shared output folder; the passes then read that
    table instead of recomputing the panel from raw readings each time.
    """
    frame = write_output(spark, base_dir, "model_frame", model_frame(spark, base_dir, salt))
    return fit_mood_context_model(frame)
