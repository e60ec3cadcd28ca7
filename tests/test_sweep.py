"""The settings sweep against the index worked out one combination at a time."""

import numpy as np
import pytest

from moodscope.operators import news as N
from moodscope.operators import signals as G
from moodscope.operators.sweep import settings_sweep
from moodscope.plans.analysis import affect_vs_mood_index, index_settings_sweep
from moodscope.plans.index import search_batch_merge, staged_events
from tests.helpers import data_dir


def one_mood(spark, folder, sources, mentions, boost, lag, weight):
    events = N.salient_events(staged_events(spark, folder), min_sources=sources, min_mentions=mentions)
    search = G.search_mood(search_batch_merge(spark, folder), lag)
    days = G.align_to_calendar(G.calendar(spark), N.news_mood(events, boost=boost), search).toPandas().sort_values("date")
    return (weight * days["gdelt_mood"] + (1 - weight) * days["trends_mood"]).to_numpy()


def test_sweep_matches_single_runs(spark):
    folder = data_dir("sf0.01")
    got = {tuple(r)[:5]: (r["mean_shift"], r["affect_r"]) for r in index_settings_sweep(spark, folder).collect()}
    assert len(got) == 108 and got[5, 20, 5, 1, 0.4][0] == 0
    days = affect_vs_mood_index(spark, folder).toPandas().set_index("date")["mean_affect"]
    affect = days.reindex(G.calendar(spark).toPandas().sort_values("date")["date"]).to_numpy(float)
    own, known = one_mood(spark, folder, 5, 20, 5, 1, 0.4), ~np.isnan(affect)
    for setting in [(2, 40, 1, -1, 0.6), (10, 10, 5, 1, 0.2), (5, 20, 5, 1, 0.4)]:
        mood = one_mood(spark, folder, *setting)
        assert got[setting] == pytest.approx((np.abs(mood - own).mean(), np.corrcoef(mood[known], affect[known])[0, 1]), abs=2e-6), setting


def test_no_news_and_no_affect(spark):
    folder = data_dir("sf0.001")
    nobody = spark.createDataFrame([], "date date, mean_affect double")
    rows = settings_sweep(staged_events(spark, folder).limit(0), search_batch_merge(spark, folder), nobody).collect()
    assert len(rows) == 108 and all(r["affect_r"] is None and r["mean_shift"] is not None for r in rows)
    with pytest.raises(ValueError):
        settings_sweep(staged_events(spark, folder), search_batch_merge(spark, folder), nobody, sources=(2,))
