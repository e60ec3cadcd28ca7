"""Invariants that must hold at any scale, and checks on the physical plans."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from moodscope.plans import analysis, context, features, index
from moodscope.plans.model import TERMS, model_frame, mood_context_model
from tests.helpers import rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning_or_zone(spark, data_root):
    base = os.path.join(data_root, "odd")
    runs = []
    for parts, zone in [("3", "UTC"), ("16", "Asia/Tokyo")]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            runs.append(sorted(rows_of_spark(analysis.build_panel(spark, base))[1], key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.session.timeZone")
    assert len(runs[0]) == len(runs[1])
    for a, b in zip(runs[0], runs[1]):
        assert all((x == y) or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-12)) for x, y in zip(a, b))


@pytest.mark.parametrize("job", [features.daily_affect, features.daily_activity, features.daily_mobility, analysis.analysis_panel])
def test_daily_keys_unique_and_no_raw_ids(spark, data_root, job):
    base = os.path.join(data_root, "odd")
    df = job(spark, base)
    assert df.groupBy("hashed_uid", "date").count().where("count > 1").count() == 0
    uids = {r.uid for r in spark.read.parquet(os.path.join(base, "participants.parquet")).collect()}
    assert not uids & {r.hashed_uid for r in df.select("hashed_uid").distinct().collect()}
    assert not {"uid", "latitude", "longitude"} & set(df.columns)


def test_scores_stay_within_bounds(spark, data_root):
    idx = index.mood_index(spark, os.path.join(data_root, "sf0.01"))
    agg = idx.agg(*[F.max(F.abs(c)).alias(c) for c in ("gdelt_mood", "trends_mood", "compound_mood")]).first()
    assert all(v <= 100.0 for v in agg)
    assert idx.count() == 72


def test_no_python_evaluation_in_batch_plans(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for df in [analysis.build_panel(spark, base), index.mood_index(spark, base), features.participant_day_wide(spark, base)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    from moodscope.operators import sensing as S
    from moodscope.sources.tables import Tables

    t = Tables(spark, base)
    plan = _plan(S.daily_mobility(t.gps_fixes, t.participants, "s"))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan or "GreaterThanOrEqual(time" in plan
    assert "altitude" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_events_limit_runs_before_the_shuffle(spark, data_root):
    plan = _plan(index.top_events(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_approx_location_within_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    approx = {(r.hashed_uid, r.date): r for r in features.approx_daily_location(spark, base).collect()}
    exact = {(r.hashed_uid, r.date): r for r in features.daily_mobility(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.n_gps_readings, a.mean_accuracy) == (e.n_gps_readings, e.mean_accuracy)
    # Distances from approximate medians stay near the exact ones (positions are within a few fixes).
    close = sum(1 for k in exact if abs(approx[k].km_from_campus - exact[k].km_from_campus) < 1.0)
    assert close >= 0.95 * len(exact)


def test_approx_active_participants_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    approx = {r.date: r.approx_active for r in features.approx_daily_active_participants(spark, base).collect()}
    from moodscope.plans.reference_sql import ACTIVITY_CTE, LOCATION_CTE
    from tests.helpers import duck

    con = duck(base)
    exact = dict(con.execute(f"""WITH {ACTIVITY_CTE}, {LOCATION_CTE},
      iv AS (SELECT uid, CAST(to_timestamp(TRY_CAST(trunc(TRY_CAST(trim(start_ts) AS DOUBLE)) AS BIGINT)) AT TIME ZONE 'America/New_York' AS DATE) AS date
             FROM interval_logs WHERE uid IN (SELECT uid FROM participants)
               AND regexp_full_match(trim(start_ts), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND regexp_full_match(trim(end_ts), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
      SELECT date, count(DISTINCT uid) FROM (
        SELECT uid, date FROM activity_day UNION ALL SELECT uid, date FROM fixes_in UNION ALL SELECT uid, date FROM iv)
      WHERE date BETWEEN DATE '2013-03-25' AND DATE '2013-06-03' GROUP BY date""").fetchall())
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_context_model_matches_least_squares(spark, data_root):
    import numpy as np

    base = os.path.join(data_root, "sf0.01")
    got = {r.term: r for r in mood_context_model(spark, base).collect()}
    pdf = model_frame(spark, base).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in TERMS])
    beta, *_ = np.linalg.lstsq(x, pdf["mood_score"].to_numpy(float), rcond=None)
    resid = pdf["mood_score"].to_numpy(float) - x @ beta
    sigma2 = resid @ resid / (len(pdf) - x.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    for i, term in enumerate(["intercept", *TERMS]):
        assert got[term].coefficient == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-6)
        assert got[term].n_obs == len(pdf)


def test_weather_keys_match_stored_responses(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    cov = context.weather_coverage(spark, base).agg(F.sum("n_found"), F.sum("n_participant_days")).first()
    assert cov[0] > 0.9 * cov[1]


def test_panel_and_wide_table_scan_each_raw_table_once(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for df, shared in [
        (analysis.build_panel(spark, base), ("interval_logs", "self_reports", "activity_readings")),
        (features.participant_day_wide(spark, base), ("interval_logs", "activity_readings", "gps_fixes")),
    ]:
        scanned = re.findall(r"/(\w+)\.parquet", _plan(df))
        for table in shared:
            assert scanned.count(table) == 1, (table, scanned)
