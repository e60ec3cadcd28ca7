"""Outputs of separate runs, the pseudonym salt, and periods that move."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodscope.plans import analysis, features
from moodscope.plans.common import current_output, resolve_salt
from moodscope.plans.reference_sql import AFFECT_BY_PERIOD_SQL, ANALYSIS_PANEL_SQL
from tests.helpers import assert_same, duck


def test_a_second_run_leaves_the_first_result_readable(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    one = features.daily_affect(spark, base, "one")
    before = sorted(map(tuple, one.collect()), key=str)
    two = features.daily_affect(spark, base, "two")
    assert sorted(map(tuple, one.collect()), key=str) == before
    assert {r.hashed_uid for r in two.collect()}.isdisjoint(r[0] for r in before)
    latest = spark.read.parquet(current_output(spark, base, "daily_affect"))
    assert sorted(map(tuple, latest.collect()), key=str) == sorted(map(tuple, two.collect()), key=str)
    assert current_output(spark, base, "never_written") is None


def test_a_salt_is_required(spark, monkeypatch):
    monkeypatch.delenv("MOODSCOPE_SALT", raising=False)
    kept = spark.conf.get("spark.moodscope.salt")
    spark.conf.unset("spark.moodscope.salt")
    try:
        with pytest.raises(ValueError, match="salt"):
            resolve_salt(spark)
        monkeypatch.setenv("MOODSCOPE_SALT", "from outside")
        assert resolve_salt(spark) == "from outside" and resolve_salt(spark, "own") == "own"
    finally:
        spark.conf.set("spark.moodscope.salt", kept)


def test_results_follow_periods_that_move(spark, data_root, scratch):
    study = os.path.join(scratch, "study")
    shutil.copytree(os.path.join(data_root, "odd"), study)
    day = dt.date
    # made-up periods: one moved, one in two parts, one of a single day, one past the study, one the panel doesn't know
    rows = [("finals", day(2013, 4, 1), day(2013, 4, 9)), ("midterm", day(2013, 4, 3), day(2013, 4, 20)),
            ("memorial_day", day(2013, 5, 1), day(2013, 5, 1)), ("boston_bombing", day(2013, 6, 1), day(2014, 1, 1)), ("trip", day(2013, 5, 2), day(2013, 5, 6))]
    path = os.path.join(study, "period_bounds.parquet")
    moved = pa.table({n: [r[i] for r in rows] for i, n in enumerate(("period", "first_day", "last_day"))})
    os.chmod(study, 0o755)
    os.chmod(path, 0o644)
    pq.write_table(moved, path)
    assert_same(analysis.affect_by_period(spark, study), duck(study), AFFECT_BY_PERIOD_SQL)
    panel = analysis.analysis_panel(spark, study)
    assert_same(panel, duck(study), ANALYSIS_PANEL_SQL)
    assert {r.date for r in panel.where("is_finals_period = 1").collect()} <= {day(2013, 4, d) for d in range(1, 10)}
