"""Every exact job against its reference SQL, run in DuckDB over the same tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is a small
regular study folder.
"""

import os

import pytest

from moodscope.plans import analysis, audits, context, features, index, reports
from moodscope.plans.reference_sql import all_queries
from moodscope.streaming import activity, lookup, staging
from moodscope.streaming import index as index_stream
from tests.helpers import assert_same, duck

JOBS = {
    "daily_affect": features.daily_affect,
    "daily_activity": features.daily_activity,
    "daily_dark_hours": features.daily_dark_hours,
    "daily_conversation_hours": features.daily_conversation_hours,
    "daily_phonelock_hours": features.daily_phonelock_hours,
    "daily_mobility": features.daily_mobility,
    "daily_deadlines": features.daily_deadlines,
    "daily_mood_score": features.daily_mood_score,
    "daily_self_reports": features.daily_self_reports,
    "pseudonym_map": features.pseudonym_map,
    "participant_feature_build": features.participant_feature_build,
    "feature_csv_roundtrip": features.feature_csv_roundtrip,
    "participant_day_wide": features.participant_day_wide,
    "participant_compliance": features.participant_compliance,
    "weather_request_keys": context.weather_request_keys,
    "weather_response_parse": context.weather_response_parse,
    "participant_weather": context.participant_weather,
    "weather_coverage": context.weather_coverage,
    "mobility_by_weather": context.mobility_by_weather,
    "site_weather_daily": context.site_weather_daily,
    "news_archive_staging": index.news_archive_staging,
    "salient_events": index.salient_events,
    "event_prominence_weights": index.event_prominence_weights,
    "news_mood_daily": index.news_mood_daily,
    "search_batch_merge": index.search_batch_merge,
    "search_mood_daily": index.search_mood_daily,
    "search_mood_documented_lag": index.search_mood_documented_lag,
    "societal_mood_index": index.societal_mood_index,
    "top_events_per_day": index.top_events_per_day,
    "salience_funnel": index.salience_funnel,
    "salient_event_type_daily": index.salient_event_type_daily,
    "event_code_audit": index.event_code_audit,
    "news_late_events": index.news_late_events,
    "index_csv_export": index.index_csv_export,
    "best_and_worst_days": reports.best_and_worst_days,
    "extreme_days": reports.extreme_days,
    "events_on_extreme_days": reports.events_on_extreme_days,
    "event_report_rows": reports.event_report_rows,
    "known_event_annotations": reports.known_event_annotations,
    "daily_summary_report": reports.daily_summary_report,
    "mood_distribution": reports.mood_distribution,
    "mood_index_weekly": reports.mood_index_weekly,
    "survey_baseline": analysis.survey_baseline,
    "phq9_change": analysis.phq9_change,
    "analysis_panel": analysis.analysis_panel,
    "affect_vs_mood_index": analysis.affect_vs_mood_index,
    "affect_mood_correlation": analysis.affect_mood_correlation,
    "affect_by_weekpart": analysis.affect_by_weekpart,
    "affect_by_period": analysis.affect_by_period,
    "affect_on_deadline_days": analysis.affect_on_deadline_days,
    "sleep_report_vs_dark": analysis.sleep_report_vs_dark,
    "weekday_activity_profile": analysis.weekday_activity_profile,
    "lagged_mood_response": analysis.lagged_mood_response,
    "deadline_week_load": analysis.deadline_week_load,
    "signal_mood_correlation_by_context": analysis.signal_mood_correlation_by_context,
    "missing_report_bias": analysis.missing_report_bias,
    "routine_departures": analysis.routine_departures,
    "activity_quarantine": audits.activity_quarantine,
    "interval_quarantine": audits.interval_quarantine,
    "affect_quarantine": audits.affect_quarantine,
    "gps_fix_audit": audits.gps_fix_audit,
    "repeated_line_audit": audits.repeated_line_audit,
    "unlisted_participants": audits.unlisted_participants,
    "response_coverage": audits.response_coverage,
    "activity_stream_daily": activity.activity_stream_daily,
    "mood_index_stream": index_stream.mood_index_stream,
    "news_archive_incremental": staging.news_archive_incremental,
    "weather_lookup_upsert": lookup.weather_lookup_upsert,
}

SQL = all_queries()
CASES = [(folder, name) for folder in ("odd", "sf0.001") for name in JOBS]


def test_every_reference_query_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("folder,name", CASES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    assert_same(JOBS[name](spark, base), duck(base), SQL[name])
