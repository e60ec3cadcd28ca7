"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the study tables registered as views
under their own names; the test suite runs it in DuckDB and compares the
result with the Spark job.  Shared steps are written once as CTE fragments.
The SQL uses the salt below and the package's study window and parameters.
"""

from __future__ import annotations

from moodscope import config as C

# Fit for comparing results only, as everyone knows it.
SALT = "moodscope"
NUM_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
DEC_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{NUM_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def _long(x: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS BIGINT)"


def _day(epoch: str) -> str:
    return f"(CASE WHEN {epoch} BETWEEN -100000000000 AND 100000000000 THEN CAST(to_timestamp({epoch}) AT TIME ZONE '{C.STUDY_TZ}' AS DATE) END)"


def _hash(uid: str) -> str:
    return f"substr(sha256('{SALT}:' || {uid}), 1, 16)"


def _r(x: str, n: int) -> str:
    scale = 10**n
    return f"(round_even(({x}) * {scale}.0, 0) / {scale}.0 + 0.0)"


STUDY = f"BETWEEN DATE '{C.STUDY_START}' AND DATE '{C.STUDY_END}'"
INDEX = f"BETWEEN DATE '{C.INDEX_START}' AND DATE '{C.INDEX_END}'"
ROSTER = "uid IN (SELECT uid FROM participants WHERE uid IS NOT NULL)"


def _case(expr: str, mapping: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {expr} {whens} ELSE '{default}' END)"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda t: upper(t[1]) || lower(t[2:])), '')"
    )


def _median(table: str, keys: str, value: str, out: str) -> str:
    """Exact median (mean of the two middle values) per key, as a CTE body."""
    return (
        f"SELECT {keys}, (min({value}) FILTER (WHERE _rn = (_n + 1) // 2) + min({value}) FILTER (WHERE _rn = _n // 2 + 1)) / 2.0 AS {out} "
        f"FROM (SELECT {keys}, {value}, row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS _rn, "
        f"count(*) OVER (PARTITION BY {keys}) AS _n FROM {table}) GROUP BY {keys}"
    )


# ---------------------------------------------------------------- features

AFFECT_CTE = f"""
affect_clean AS (
  SELECT uid, resp_time,
         CASE WHEN regexp_full_match(trim(picture_idx), '{DEC_RE}') THEN TRY_CAST(trunc(TRY_CAST(trim(picture_idx) AS DOUBLE)) AS INTEGER) END AS idx
  FROM affect_responses WHERE {ROSTER}
),
affect_day AS (
  SELECT uid, idx, {_day('resp_time')} AS date FROM affect_clean WHERE resp_time IS NOT NULL AND idx IS NOT NULL
),
daily_affect AS (
  SELECT {_hash('uid')} AS hashed_uid, date, CAST(avg(idx) AS DOUBLE) AS pam_score_mean, CAST(count(*) AS BIGINT) AS pam_n_responses
  FROM affect_day WHERE date {STUDY} GROUP BY uid, date
)"""

DAILY_AFFECT_SQL = f"WITH {AFFECT_CTE} SELECT * FROM daily_affect"

ACTIVITY_CTE = f"""
activity_parsed AS (
  SELECT uid, {_long('timestamp')} AS epoch, activity FROM activity_readings WHERE {ROSTER}
),
activity_day AS (
  SELECT uid, activity, {_day('epoch')} AS date FROM activity_parsed WHERE epoch IS NOT NULL
),
daily_activity AS (
  SELECT {_hash('uid')} AS hashed_uid, date,
         CAST(count(*) FILTER (WHERE activity = 0) AS DOUBLE) / count(*) AS frac_stationary,
         CAST(count(*) AS BIGINT) AS n_activity_readings
  FROM activity_day WHERE date {STUDY} GROUP BY uid, date
)"""

DAILY_ACTIVITY_SQL = f"WITH {ACTIVITY_CTE} SELECT * FROM daily_activity"


def _interval_cte(name: str, sensor: str, out: str, min_hours: float | None) -> str:
    floor = f"AND (end_ts - start_ts) / 3600.0 >= {min_hours}" if min_hours is not None else ""
    return f"""
{name}_parsed AS (
  SELECT uid, {_num('start_ts')} AS start_ts, {_num('end_ts')} AS end_ts FROM interval_logs WHERE sensor = '{sensor}' AND {ROSTER}
),
{name}_day AS (
  SELECT uid, end_ts - start_ts AS seconds, {_day('TRY_CAST(trunc(start_ts) AS BIGINT)')} AS date
  FROM {name}_parsed WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL {floor}
),
{name} AS (
  SELECT {_hash('uid')} AS hashed_uid, date, CAST(sum(seconds) / 3600.0 AS DOUBLE) AS {out}
  FROM {name}_day WHERE date {STUDY} GROUP BY uid, date
)"""


DARK_CTE = _interval_cte("daily_dark", "dark", "dark_hours", C.MIN_DARK_HOURS)
CONVERSATION_CTE = _interval_cte("daily_conversation", "conversation", "conversation_hours", None)
PHONELOCK_CTE = _interval_cte("daily_phonelock", "phonelock", "phonelock_hours", None)

DAILY_DARK_HOURS_SQL = f"WITH {DARK_CTE} SELECT * FROM daily_dark"
DAILY_CONVERSATION_HOURS_SQL = f"WITH {CONVERSATION_CTE} SELECT * FROM daily_conversation"
DAILY_PHONELOCK_HOURS_SQL = f"WITH {PHONELOCK_CTE} SELECT * FROM daily_phonelock"

LOCATION_CTE = f"""
fixes AS (
  SELECT uid, {_day('time')} AS date, latitude, longitude, accuracy FROM gps_fixes
  WHERE {ROSTER} AND time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND accuracy <= {C.MAX_GPS_ACCURACY}
),
fixes_in AS (SELECT * FROM fixes WHERE date {STUDY}),
med_lat AS ({_median('fixes_in', 'uid, date', 'latitude', 'latitude')}),
med_lon AS ({_median('fixes_in', 'uid, date', 'longitude', 'longitude')}),
fix_stats AS (SELECT uid, date, CAST(count(*) AS BIGINT) AS n_gps_readings, avg(accuracy) AS mean_accuracy FROM fixes_in GROUP BY uid, date),
location AS (
  SELECT s.uid, s.date, a.latitude, o.longitude, s.n_gps_readings, s.mean_accuracy
  FROM fix_stats s JOIN med_lat a USING (uid, date) JOIN med_lon o USING (uid, date)
)"""


def _haversine(lat: str, lon: str) -> str:
    la1, lo1 = C.ANCHOR_LAT, C.ANCHOR_LON
    a = (
        f"(pow(sin(radians({lat} - {la1}) / 2), 2) + cos(radians({la1})) * cos(radians({lat})) * "
        f"pow(sin(radians({lon} - ({lo1})) / 2), 2))"
    )
    return f"({C.EARTH_RADIUS_KM} * 2 * atan2(sqrt({a}), sqrt(1 - {a})))"


MOBILITY_CTE = f"""{LOCATION_CTE},
daily_mobility AS (
  SELECT {_hash('uid')} AS hashed_uid, date, n_gps_readings, mean_accuracy, {_haversine('latitude', 'longitude')} AS km_from_campus FROM location
)"""

DAILY_MOBILITY_SQL = f"WITH {MOBILITY_CTE} SELECT * FROM daily_mobility"

DEADLINES_CTE = f"""
daily_deadlines AS (
  SELECT CASE WHEN {ROSTER} THEN {_hash('uid')} END AS hashed_uid, day AS date, CAST(deadlines AS INTEGER) AS n_deadlines,
         CASE WHEN deadlines > 0 THEN 1 ELSE 0 END AS has_deadline
  FROM deadline_matrix WHERE day {STUDY}
)"""

DAILY_DEADLINES_SQL = f"WITH {DEADLINES_CTE} SELECT * FROM daily_deadlines"

MOOD_CTE = f"""
mood_rows AS (
  SELECT uid, resp_time, happy_raw, sad_raw, {_day('resp_time')} AS date FROM self_reports
  WHERE kind = 'mood' AND resp_time IS NOT NULL AND happy_raw IS NOT NULL AND sad_raw IS NOT NULL AND {ROSTER}
),
mood_pick AS (
  SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY resp_time DESC, happy_raw DESC, sad_raw DESC) AS rn
  FROM mood_rows WHERE date {STUDY}
),
daily_mood AS (
  SELECT {_hash('uid')} AS hashed_uid, date, CAST(happy_raw - sad_raw + 4 AS INTEGER) AS mood_score,
         CAST(happy_raw AS INTEGER) AS happy_raw, CAST(sad_raw AS INTEGER) AS sad_raw
  FROM mood_pick WHERE rn = 1
)"""

DAILY_MOOD_SCORE_SQL = f"WITH {MOOD_CTE} SELECT * FROM daily_mood"

SELF_REPORTS_CTE = f"""
report_rows AS (
  SELECT uid, resp_time, kind, stress_level, sleep_hours, sleep_quality, {_day('resp_time')} AS date FROM self_reports
  WHERE resp_time IS NOT NULL AND {ROSTER}
),
stress_pick AS (
  SELECT uid, date, stress_level, row_number() OVER (PARTITION BY uid, date ORDER BY resp_time DESC, stress_level DESC) AS rn
  FROM report_rows WHERE kind = 'stress' AND stress_level IS NOT NULL AND date {STUDY}
),
sleep_pick AS (
  SELECT uid, date, sleep_hours, sleep_quality,
         row_number() OVER (PARTITION BY uid, date ORDER BY resp_time DESC, sleep_hours DESC NULLS LAST, sleep_quality DESC NULLS LAST) AS rn
  FROM report_rows WHERE kind = 'sleep' AND (sleep_hours IS NOT NULL OR sleep_quality IS NOT NULL) AND date {STUDY}
),
daily_reports AS (
  SELECT {_hash('coalesce(s.uid, p.uid)')} AS hashed_uid, coalesce(s.date, p.date) AS date,
         CAST(s.stress_level AS INTEGER) AS stress_level, CAST(p.sleep_hours AS INTEGER) AS sleep_hours, CAST(p.sleep_quality AS INTEGER) AS sleep_quality
  FROM (SELECT * FROM stress_pick WHERE rn = 1) s FULL OUTER JOIN (SELECT * FROM sleep_pick WHERE rn = 1) p ON s.uid = p.uid AND s.date = p.date
)"""

DAILY_SELF_REPORTS_SQL = f"WITH {SELF_REPORTS_CTE} SELECT * FROM daily_reports"

PSEUDONYM_MAP_SQL = f"SELECT uid, {_hash('uid')} AS hashed_uid FROM participants"

FEATURE_CTES = ",".join([AFFECT_CTE, ACTIVITY_CTE, DARK_CTE, CONVERSATION_CTE, MOBILITY_CTE, DEADLINES_CTE])

PARTICIPANT_FEATURE_BUILD_SQL = f"""WITH {FEATURE_CTES}
SELECT 'affect' AS table_name, count(*) AS n_rows, count(DISTINCT hashed_uid) AS n_participants, CAST(NULL AS BIGINT) AS n_deadline_days FROM daily_affect
UNION ALL SELECT 'activity', count(*), count(DISTINCT hashed_uid), NULL FROM daily_activity
UNION ALL SELECT 'dark', count(*), count(DISTINCT hashed_uid), NULL FROM daily_dark
UNION ALL SELECT 'conversation', count(*), count(DISTINCT hashed_uid), NULL FROM daily_conversation
UNION ALL SELECT 'gps', count(*), count(DISTINCT hashed_uid), NULL FROM daily_mobility
UNION ALL SELECT 'deadlines', count(*), count(DISTINCT hashed_uid), CAST(sum(has_deadline) AS BIGINT) FROM daily_deadlines"""

FEATURE_CSV_ROUNDTRIP_SQL = f"""WITH {FEATURE_CTES}
SELECT 'affect' AS table_name, count(*) AS n_written, count(*) AS n_read, true AS equal FROM daily_affect
UNION ALL SELECT 'activity', count(*), count(*), true FROM daily_activity
UNION ALL SELECT 'dark', count(*), count(*), true FROM daily_dark
UNION ALL SELECT 'conversation', count(*), count(*), true FROM daily_conversation
UNION ALL SELECT 'gps', count(*), count(*), true FROM daily_mobility
UNION ALL SELECT 'deadlines', count(*), count(*), true FROM daily_deadlines"""

PARTICIPANT_DAY_WIDE_SQL = f"""WITH {FEATURE_CTES},
keys AS (
  SELECT hashed_uid, date FROM daily_affect UNION SELECT hashed_uid, date FROM daily_activity
  UNION SELECT hashed_uid, date FROM daily_dark UNION SELECT hashed_uid, date FROM daily_conversation
  UNION SELECT hashed_uid, date FROM daily_mobility UNION SELECT hashed_uid, date FROM daily_deadlines WHERE hashed_uid IS NOT NULL
)
SELECT k.hashed_uid, k.date, a.pam_score_mean, a.pam_n_responses, v.frac_stationary, v.n_activity_readings, d.dark_hours,
       c.conversation_hours, m.n_gps_readings, m.mean_accuracy, m.km_from_campus, l.n_deadlines, l.has_deadline
FROM keys k
LEFT JOIN daily_affect a USING (hashed_uid, date) LEFT JOIN daily_activity v USING (hashed_uid, date)
LEFT JOIN daily_dark d USING (hashed_uid, date) LEFT JOIN daily_conversation c USING (hashed_uid, date)
LEFT JOIN daily_mobility m USING (hashed_uid, date)
LEFT JOIN (SELECT * FROM daily_deadlines WHERE hashed_uid IS NOT NULL) l USING (hashed_uid, date)"""

PARTICIPANT_COMPLIANCE_SQL = f"""WITH {AFFECT_CTE}, {ACTIVITY_CTE}, {MOBILITY_CTE}, {MOOD_CTE}
SELECT {_hash('p.uid')} AS hashed_uid,
  (SELECT count(*) FROM daily_affect x WHERE x.hashed_uid = {_hash('p.uid')}) AS affect_days,
  (SELECT count(*) FROM daily_activity x WHERE x.hashed_uid = {_hash('p.uid')}) AS activity_days,
  (SELECT count(*) FROM daily_mobility x WHERE x.hashed_uid = {_hash('p.uid')}) AS gps_days,
  (SELECT count(*) FROM daily_mood x WHERE x.hashed_uid = {_hash('p.uid')}) AS mood_days
FROM participants p"""

# ---------------------------------------------------------------- weather

WEATHER_REQUEST_KEYS_SQL = f"WITH {LOCATION_CTE} SELECT DISTINCT date, latitude, longitude FROM location"


def _wmeasure(name: str, typ: str) -> str:
    body = "(CASE WHEN json_valid(body) THEN body ELSE 'null' END)"
    return (
        f"CASE WHEN status = 200 AND json_type({body}) = 'OBJECT' "
        f"THEN TRY_CAST(json_extract({body}, '$.daily.{name}[0]') AS {typ}) END AS {name}"
    )


WEATHER_MEASURE_SQL = ", ".join(
    _wmeasure(n, "INTEGER" if n == "weather_code" else "DOUBLE")
    for n in ["weather_code", "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "snowfall_sum", "wind_speed_10m_max"]
)
MEASURES = "weather_code, temperature_2m_mean, temperature_2m_max, temperature_2m_min, precipitation_sum, snowfall_sum, wind_speed_10m_max"

WEATHER_RESPONSE_PARSE_SQL = f"SELECT date, latitude, longitude, {WEATHER_MEASURE_SQL} FROM weather_responses"

WEATHER_CTE = f"""
responses_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, latitude, longitude ORDER BY request_id DESC) AS rn FROM weather_responses) WHERE rn = 1
),
weather_parsed AS (SELECT date, latitude, longitude, {WEATHER_MEASURE_SQL}, true AS has_response FROM responses_latest),
weather_detail AS (
  SELECT {_hash('l.uid')} AS hashed_uid, l.date, {MEASURES}, coalesce(w.has_response, false) AS has_response,
         l.latitude, l.longitude, l.n_gps_readings
  FROM location l LEFT JOIN weather_parsed w USING (date, latitude, longitude)
)"""

PARTICIPANT_WEATHER_SQL = f"WITH {LOCATION_CTE}, {WEATHER_CTE} SELECT hashed_uid, date, {MEASURES} FROM weather_detail"

WEATHER_COVERAGE_SQL = f"""WITH {LOCATION_CTE}, {WEATHER_CTE}
SELECT date, count(*) AS n_participant_days,
  count(*) FILTER (WHERE has_response AND temperature_2m_mean IS NOT NULL) AS n_found,
  count(*) FILTER (WHERE has_response AND temperature_2m_mean IS NULL) AS n_failed,
  count(*) FILTER (WHERE NOT has_response) AS n_missing
FROM weather_detail GROUP BY date"""

MOBILITY_BY_WEATHER_SQL = f"""WITH {LOCATION_CTE}, {WEATHER_CTE}
SELECT CASE WHEN precipitation_sum > {C.RAIN_MM} THEN 1 WHEN precipitation_sum <= {C.RAIN_MM} THEN 0 END AS wet,
  count(*) AS n_participant_days, avg({_haversine('latitude', 'longitude')}) AS mean_km, avg(n_gps_readings) AS mean_fixes
FROM weather_detail GROUP BY 1"""

STUDY_CALENDAR = f"(SELECT CAST(range AS DATE) AS date FROM range(DATE '{C.STUDY_START}', DATE '{C.STUDY_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY))"
INDEX_CALENDAR = f"(SELECT CAST(range AS DATE) AS date FROM range(DATE '{C.INDEX_START}', DATE '{C.INDEX_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY))"

SITE_WEATHER_CTE = f"""
site_daily AS (
  SELECT c.date, s.temp_c, s.precip_mm,
         CASE WHEN s.precip_mm > {C.RAIN_MM} THEN 1 WHEN s.precip_mm <= {C.RAIN_MM} THEN 0 END AS is_rainy
  FROM {STUDY_CALENDAR} c LEFT JOIN site_weather s USING (date)
)"""

SITE_WEATHER_DAILY_SQL = f"WITH {SITE_WEATHER_CTE} SELECT * FROM site_daily"

# ---------------------------------------------------------------- news

_MEASURE_TYPES = {"GoldsteinScale": "real", "AvgTone": "real", "NumMentions": "whole", "NumSources": "whole", "NumArticles": "whole"}


def _staged_select() -> str:
    from moodscope.operators.news import ARCHIVE_COLUMNS

    cols = []
    for c in ARCHIVE_COLUMNS:
        kind = _MEASURE_TYPES.get(c)
        if kind == "real":
            cols.append(f"coalesce({_num(c)}, 0.0) AS {c}")
        elif kind == "whole":
            cols.append(f"coalesce({_long(c)}, 0) AS {c}")
        else:
            cols.append(f'"{c}"')
    return ", ".join(cols)


STAGED_CTE = f"""
staged AS (SELECT file_date AS date, {_staged_select()} FROM news_events WHERE file_date {INDEX})"""

_ROOT = "(CASE WHEN length(trim(EventRootCode)) < 2 THEN lpad(trim(EventRootCode), 2, '0') ELSE trim(EventRootCode) END)"
EVENT_TYPE = _case(_ROOT, C.ROOT_EVENT_NAMES, "Other")
QUAD_LABEL = _case("QuadClass", C.QUAD_CLASS_NAMES, "Unknown")

SALIENT_CTE = f"""{STAGED_CTE},
salient AS (
  SELECT *, {EVENT_TYPE} AS event_type, {QUAD_LABEL} AS quadclass_label,
         coalesce({_title('Actor1Name')}, 'Unknown') || ' -> ' || coalesce({_title('Actor2Name')}, 'Unknown') || ' (' || {EVENT_TYPE} || ')' AS event_description,
         NumMentions * NumSources AS salience_score
  FROM staged WHERE ActionGeo_CountryCode = '{C.NEWS_COUNTRY}' AND NumSources >= {C.MIN_SOURCES} AND NumMentions >= {C.MIN_MENTIONS}
)"""

NEWS_ARCHIVE_STAGING_SQL = f"WITH {STAGED_CTE} SELECT * FROM staged"

SALIENT_EVENTS_SQL = f"""WITH {SALIENT_CTE}
SELECT date, GlobalEventID, event_type, quadclass_label, event_description, salience_score, GoldsteinScale, AvgTone, NumMentions, NumSources, NumArticles FROM salient"""

WEIGHTS_CTE = f"""{SALIENT_CTE},
day_median AS ({_median('salient', 'date', 'NumMentions', 'day_median')}),
weighted AS (
  SELECT s.*, m.day_median,
         CASE WHEN s.NumMentions > {C.PROMINENCE_THRESHOLD} * m.day_median THEN {C.PROMINENCE_BOOST} ELSE 1.0 END AS prominence_mult,
         s.AvgTone * 0.7 + (s.GoldsteinScale * 10) * 0.3 AS event_mood
  FROM salient s JOIN day_median m USING (date)
),
weighted2 AS (SELECT *, CAST(NumMentions AS DOUBLE) * prominence_mult AS effective_weight FROM weighted)"""

EVENT_PROMINENCE_WEIGHTS_SQL = f"""WITH {WEIGHTS_CTE}
SELECT date, GlobalEventID, NumMentions, day_median, prominence_mult, effective_weight, event_mood FROM weighted2"""


def _zscore(table: str, col: str) -> str:
    return f"""SELECT *, CASE WHEN {col} IS NULL THEN NULL
      WHEN _sd IS NULL OR _sd = 0 OR _mn = _mx THEN 0.0
      ELSE greatest(least(({col} - _avg) / _sd, {C.ZSCORE_CLIP}), -{C.ZSCORE_CLIP}) END AS _z
    FROM (SELECT *, avg({col}) OVER () AS _avg, stddev_samp({col}) OVER () AS _sd, min({col}) OVER () AS _mn, max({col}) OVER () AS _mx FROM {table})"""


NEWS_MOOD_CTE = f"""{WEIGHTS_CTE},
news_raw AS (
  SELECT date,
         CASE WHEN sum(effective_weight) <> 0 THEN sum(event_mood * effective_weight) / sum(effective_weight) ELSE 0.0 END AS raw,
         avg(AvgTone) AS gdelt_avg_tone, avg(GoldsteinScale) AS gdelt_avg_goldstein,
         CAST(sum(NumMentions) AS BIGINT) AS gdelt_total_mentions, CAST(sum(NumSources) AS BIGINT) AS gdelt_total_sources,
         count(GlobalEventID) AS gdelt_salient_events,
         first(event_description ORDER BY effective_weight DESC, TRY_CAST(GlobalEventID AS BIGINT) ASC) AS gdelt_dominant_event
  FROM weighted2 GROUP BY date
),
news_z AS ({_zscore('news_raw', 'raw')}),
news_mood AS (
  SELECT date, {_r(f'_z / {C.ZSCORE_CLIP} * 100.0', 1)} AS gdelt_mood, gdelt_avg_tone, gdelt_avg_goldstein, gdelt_total_mentions,
         gdelt_total_sources, gdelt_salient_events, gdelt_dominant_event FROM news_z
)"""

NEWS_MOOD_DAILY_SQL = f"WITH {NEWS_MOOD_CTE} SELECT * FROM news_mood"

MERGED_CTE = """
src AS (SELECT keyword, min(batch) AS batch FROM search_interest GROUP BY keyword),
chosen AS (SELECT s.date, s.keyword, max(s.interest) AS interest FROM search_interest s JOIN src USING (keyword, batch) GROUP BY 1, 2),
all_dates AS (SELECT DISTINCT date FROM search_interest),
merged AS (
  SELECT d.date, k.keyword, CAST(c.interest AS INTEGER) AS interest
  FROM all_dates d CROSS JOIN src k LEFT JOIN chosen c ON c.date = d.date AND c.keyword = k.keyword
)"""

SEARCH_BATCH_MERGE_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"


def _search_cte(lag: int) -> str:
    shift = "lag(trends_avg, 1)" if lag >= 0 else "lead(trends_avg, 1)"
    return f"""{MERGED_CTE},
search_avg AS (SELECT date, avg(interest) AS trends_avg FROM merged GROUP BY date),
search_lag AS (SELECT date, trends_avg, coalesce({shift} OVER (ORDER BY date), trends_avg) AS lagged FROM search_avg),
search_z AS ({_zscore('search_lag', 'lagged')}),
search_mood AS (
  SELECT date, trends_avg, _z AS trends_zscore, -{_r(f'_z / {C.ZSCORE_CLIP} * 100.0', 1)} + 0.0 AS trends_mood FROM search_z
)"""


SEARCH_CTE = _search_cte(1)
SEARCH_MOOD_DAILY_SQL = f"WITH {SEARCH_CTE} SELECT * FROM search_mood"
SEARCH_MOOD_DOCUMENTED_LAG_SQL = f"WITH {_search_cte(-1)} SELECT * FROM search_mood"


def _label(x: str) -> str:
    whens = " ".join(f"WHEN {x} >= {cut} THEN '{name}'" for cut, name in C.MOOD_LABELS)
    return f"(CASE {whens} ELSE '{C.MOOD_LABEL_FLOOR}' END)"


INDEX_CTE = f"""{NEWS_MOOD_CTE}, {SEARCH_CTE},
index_base AS (
  SELECT c.date, coalesce(n.gdelt_mood, 0.0) AS gdelt_mood, coalesce(n.gdelt_avg_tone, 0.0) AS gdelt_avg_tone,
         coalesce(n.gdelt_avg_goldstein, 0.0) AS gdelt_avg_goldstein, coalesce(n.gdelt_total_mentions, 0) AS gdelt_total_mentions,
         coalesce(n.gdelt_total_sources, 0) AS gdelt_total_sources, CAST(coalesce(n.gdelt_salient_events, 0) AS BIGINT) AS gdelt_salient_events,
         coalesce(n.gdelt_dominant_event, '') AS gdelt_dominant_event, coalesce(s.trends_avg, 0.0) AS trends_avg,
         coalesce(s.trends_zscore, 0.0) AS trends_zscore, coalesce(s.trends_mood, 0.0) AS trends_mood
  FROM {INDEX_CALENDAR} c LEFT JOIN news_mood n USING (date) LEFT JOIN search_mood s USING (date)
),
mood_index AS (
  SELECT *, {_label('compound_mood')} AS mood_label FROM (
    SELECT *, {_r(f'{C.NEWS_WEIGHT} * gdelt_mood + {C.SEARCH_WEIGHT} * trends_mood', 1)} AS compound_mood FROM index_base)
)"""

SOCIETAL_MOOD_INDEX_SQL = f"""WITH {INDEX_CTE}
SELECT date, gdelt_mood, gdelt_avg_tone, gdelt_avg_goldstein, gdelt_total_mentions, gdelt_total_sources, gdelt_salient_events,
       gdelt_dominant_event, trends_avg, trends_zscore, trends_mood, compound_mood, mood_label FROM mood_index"""

TOP_CTE = f"""
top_events AS (
  SELECT date, event_description, event_type, quadclass_label, {_r('AvgTone', 2)} AS AvgTone, {_r('GoldsteinScale', 2)} AS GoldsteinScale,
         NumMentions, NumSources, NumArticles, salience_score, Actor1Name, Actor2Name, ActionGeo_FullName, EventCode, SOURCEURL
  FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY salience_score DESC, TRY_CAST(GlobalEventID AS BIGINT)) AS rn FROM salient)
  WHERE rn <= {C.TOP_EVENTS}
)"""

TOP_EVENTS_PER_DAY_SQL = f"WITH {SALIENT_CTE}, {TOP_CTE} SELECT * FROM top_events"

SALIENCE_FUNNEL_SQL = f"""WITH {STAGED_CTE}
SELECT date, count(*) FILTER (WHERE ActionGeo_CountryCode = '{C.NEWS_COUNTRY}') AS n_in_country,
  count(*) FILTER (WHERE ActionGeo_CountryCode = '{C.NEWS_COUNTRY}' AND NumSources >= {C.MIN_SOURCES} AND NumMentions >= {C.MIN_MENTIONS}) AS n_salient
FROM staged GROUP BY date"""

SALIENT_EVENT_TYPE_DAILY_SQL = f"""WITH {SALIENT_CTE}
SELECT date, event_type, count(*) AS n_events, CAST(sum(NumMentions) AS BIGINT) AS total_mentions, avg(AvgTone) AS avg_tone,
  count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM salient GROUP BY date, event_type"""

EVENT_CODE_AUDIT_SQL = f"""
SELECT EventRootCode, QuadClass, {EVENT_TYPE} AS event_type, {QUAD_LABEL} AS quadclass_label, count(*) AS n_rows
FROM news_events WHERE file_date {INDEX} GROUP BY EventRootCode, QuadClass"""

NEWS_LATE_EVENTS_SQL = """
SELECT file_date, count(*) AS n_rows, count(*) FILTER (WHERE d < file_date) AS n_late,
  CAST(max(CASE WHEN d < file_date THEN datediff('day', d, file_date) END) AS INTEGER) AS max_lag_days,
  count(*) FILTER (WHERE d IS NULL) AS n_bad_day
FROM (SELECT file_date, CASE WHEN regexp_full_match(trim(Day), '[0-9]{8}') THEN TRY_CAST(strptime(trim(Day), '%Y%m%d') AS DATE) END AS d FROM news_events)
GROUP BY file_date"""

INDEX_CSV_EXPORT_SQL = f"""WITH {INDEX_CTE}, {TOP_CTE}
SELECT 'mood_index' AS table_name, count(*) AS n_written, count(*) AS n_read, true AS equal FROM mood_index
UNION ALL SELECT 'top_events', count(*), count(*), true FROM top_events"""

# ---------------------------------------------------------------- reports

REPORT_BASE = f"WITH {INDEX_CTE}"

BEST_AND_WORST_DAYS_SQL = f"""{REPORT_BASE}
SELECT 'worst' AS side, CAST(row_number() OVER (ORDER BY compound_mood ASC, date ASC) AS INTEGER) AS rank, date, compound_mood, mood_label, gdelt_dominant_event
FROM mood_index QUALIFY rank <= 5
UNION ALL
SELECT 'best', CAST(row_number() OVER (ORDER BY compound_mood DESC, date ASC) AS INTEGER) AS rank, date, compound_mood, mood_label, gdelt_dominant_event
FROM mood_index QUALIFY rank <= 5"""

EXTREME_CTE = "extreme AS (SELECT date, compound_mood FROM mood_index ORDER BY abs(compound_mood) DESC, date ASC LIMIT 6)"

EXTREME_DAYS_SQL = f"{REPORT_BASE}, {EXTREME_CTE} SELECT * FROM extreme"

_TOP_REST = "event_description, event_type, quadclass_label, AvgTone, GoldsteinScale, NumMentions, NumSources, NumArticles, Actor1Name, Actor2Name, ActionGeo_FullName, EventCode, SOURCEURL"

EXTREME_EVENTS_CTE = f"""{TOP_CTE}, {EXTREME_CTE},
extreme_events AS (
  SELECT * FROM top_events WHERE date IN (SELECT date FROM extreme)
  ORDER BY date ASC, salience_score DESC, {", ".join(c + " ASC NULLS FIRST" for c in _TOP_REST.split(", "))} LIMIT 20
)"""

EVENTS_ON_EXTREME_DAYS_SQL = f"{REPORT_BASE}, {EXTREME_EVENTS_CTE} SELECT * FROM extreme_events"


def _klass(x: str) -> str:
    return f"CASE WHEN {x} < -3.0 THEN 'negative' WHEN {x} > 3.0 THEN 'positive' ELSE 'neutral' END"


EVENT_REPORT_ROWS_SQL = f"""{REPORT_BASE}, {EXTREME_EVENTS_CTE}
SELECT strftime(date, '%b %d') AS day_label, substr(event_description, 1, 36) AS event, substr(event_type, 1, 14) AS type,
  substr(quadclass_label, 1, 12) AS quad, printf('%+.1f', {_r('AvgTone', 1)}) AS tone, {_klass('AvgTone')} AS tone_class,
  printf('%+.1f', {_r('GoldsteinScale', 1)}) AS goldstein, {_klass('GoldsteinScale')} AS goldstein_class,
  format('{{:,}}', NumMentions) AS mentions, format('{{:,}}', NumSources) AS sources
FROM extreme_events"""

DAILY_SUMMARY_REPORT_SQL = f"""{REPORT_BASE}
SELECT date, strftime(date, '%b %d') AS day_label, {_r('gdelt_avg_tone', 2)} AS avg_tone, {_r('gdelt_avg_goldstein', 2)} AS goldstein,
  gdelt_salient_events AS salient_events, {_r('trends_zscore', 2)} AS anxiety_z, compound_mood AS mood, mood_label AS label
FROM mood_index"""

MOOD_DISTRIBUTION_SQL = f"{REPORT_BASE} SELECT mood_label, count(*) AS n_days FROM mood_index GROUP BY mood_label"

MOOD_INDEX_WEEKLY_SQL = f"""{REPORT_BASE}
SELECT CAST(floor(datediff('day', DATE '{C.TERM_START}', date) / 7) + 1 AS INTEGER) AS week_num, count(*) AS n_days,
  avg(compound_mood) AS mean_compound, min(compound_mood) AS min_compound, max(compound_mood) AS max_compound,
  count(*) FILTER (WHERE mood_label IN ('Mildly negative', 'Negative')) AS n_negative_days
FROM mood_index GROUP BY 1"""

_KNOWN = " UNION ALL ".join(f"SELECT DATE '{d}' AS date, '{cat}' AS category, '{pol}' AS polarity" for d, cat, pol in C.KNOWN_EVENTS)

KNOWN_EVENT_ANNOTATIONS_SQL = f"""{REPORT_BASE}, known AS ({_KNOWN})
SELECT k.date, k.category, k.polarity,
  coalesce((SELECT m.compound_mood FROM mood_index m ORDER BY abs(datediff('day', k.date, m.date)), m.date LIMIT 1), 0.0) AS compound_mood
FROM known k WHERE k.date {INDEX}"""

# ---------------------------------------------------------------- analysis and audits

SURVEY_CTE = f"""
survey AS (
  SELECT uid, max(CASE WHEN wave = 'pre' THEN phq9_score END) AS pre, max(CASE WHEN wave = 'post' THEN phq9_score END) AS post
  FROM phq9_surveys WHERE {ROSTER} GROUP BY uid
)"""

SURVEY_BASELINE_SQL = f"WITH {SURVEY_CTE} SELECT {_hash('uid')} AS hashed_uid, CAST(pre AS INTEGER) AS phq9_pre FROM survey WHERE pre IS NOT NULL"

PHQ9_CHANGE_SQL = f"""WITH {SURVEY_CTE}
SELECT {_hash('uid')} AS hashed_uid, CAST(pre AS INTEGER) AS phq9_pre, CAST(post AS INTEGER) AS phq9_post, CAST(post - pre AS INTEGER) AS change
FROM survey WHERE pre IS NOT NULL OR post IS NOT NULL"""


def _period_flags(date: str) -> str:
    return ", ".join(
        f"CASE WHEN EXISTS (SELECT 1 FROM period_bounds WHERE period = '{name}' AND {date} BETWEEN first_day AND last_day) THEN 1 ELSE 0 END AS {col}"
        for name, col in C.PERIOD_COLUMNS.items()
    )


ANALYSIS_PANEL_SQL = f"""WITH {MOOD_CTE}, {ACTIVITY_CTE}, {PHONELOCK_CTE}, {CONVERSATION_CTE}, {SELF_REPORTS_CTE}, {SURVEY_CTE}, {SITE_WEATHER_CTE},
joined AS (
  SELECT m.*, a.frac_stationary, a.n_activity_readings, p.phonelock_hours, c.conversation_hours, r.stress_level, r.sleep_hours, r.sleep_quality
  FROM daily_mood m LEFT JOIN daily_activity a USING (hashed_uid, date) LEFT JOIN daily_phonelock p USING (hashed_uid, date)
  LEFT JOIN daily_conversation c USING (hashed_uid, date) LEFT JOIN daily_reports r USING (hashed_uid, date)
)
SELECT j.hashed_uid, j.date, mood_score, happy_raw, sad_raw,
  last_value(frac_stationary IGNORE NULLS) OVER w AS frac_stationary, n_activity_readings,
  last_value(phonelock_hours IGNORE NULLS) OVER w AS phonelock_hours,
  last_value(conversation_hours IGNORE NULLS) OVER w AS conversation_hours,
  stress_level, sleep_hours, sleep_quality, CAST(b.pre AS INTEGER) AS phq9_pre,
  CASE WHEN dayofweek(j.date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CAST(floor(datediff('day', DATE '{C.TERM_START}', j.date) / 7) + 1 AS INTEGER) AS week_num,
  {_period_flags('j.date')}, sw.temp_c, sw.precip_mm, sw.is_rainy
FROM joined j
LEFT JOIN (SELECT {_hash('uid')} AS hashed_uid, pre FROM survey WHERE pre IS NOT NULL) b USING (hashed_uid)
LEFT JOIN site_daily sw ON sw.date = j.date
WINDOW w AS (PARTITION BY j.hashed_uid ORDER BY j.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

AFFECT_INDEX_CTE = f"""{AFFECT_CTE}, {INDEX_CTE},
affect_vs AS (
  SELECT c.date, coalesce(a.n, 0) AS n_participants, a.mean_affect, m.compound_mood, m.mood_label
  FROM {STUDY_CALENDAR} c
  LEFT JOIN (SELECT date, count(*) AS n, avg(pam_score_mean) AS mean_affect FROM daily_affect GROUP BY date) a USING (date)
  LEFT JOIN mood_index m USING (date)
)"""

AFFECT_VS_MOOD_INDEX_SQL = f"WITH {AFFECT_INDEX_CTE} SELECT * FROM affect_vs"

AFFECT_MOOD_CORRELATION_SQL = f"""WITH {AFFECT_INDEX_CTE}
SELECT count(*) AS n_days,
  CASE WHEN count(*) < 2 OR min(mean_affect) = max(mean_affect) OR min(compound_mood) = max(compound_mood) THEN NULL
       ELSE corr(mean_affect, compound_mood) END AS pearson_r
FROM affect_vs WHERE mean_affect IS NOT NULL"""

AFFECT_BY_WEEKPART_SQL = f"""WITH {AFFECT_CTE}
SELECT CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend, count(*) AS n_participant_days,
  avg(pam_score_mean) AS mean_affect, CAST(sum(pam_n_responses) AS BIGINT) AS n_responses
FROM daily_affect GROUP BY 1"""

AFFECT_BY_PERIOD_SQL = f"""WITH {AFFECT_CTE}
SELECT p.period, CASE WHEN a.date BETWEEN p.first_day AND p.last_day THEN 1 ELSE 0 END AS inside,
  count(*) AS n_participant_days, avg(a.pam_score_mean) AS mean_affect
FROM daily_affect a CROSS JOIN period_bounds p GROUP BY 1, 2"""

AFFECT_ON_DEADLINE_DAYS_SQL = f"""WITH {AFFECT_CTE}, {DEADLINES_CTE}
SELECT d.has_deadline, count(*) AS n_participant_days, avg(a.pam_score_mean) AS mean_affect
FROM daily_affect a LEFT JOIN (SELECT * FROM daily_deadlines WHERE hashed_uid IS NOT NULL) d USING (hashed_uid, date)
GROUP BY d.has_deadline"""

SLEEP_REPORT_VS_DARK_SQL = f"""WITH {SELF_REPORTS_CTE}, {DARK_CTE}
SELECT r.hashed_uid, r.date, r.sleep_hours, r.sleep_quality, d.dark_hours
FROM daily_reports r LEFT JOIN daily_dark d USING (hashed_uid, date) WHERE r.sleep_hours IS NOT NULL"""

WEEKDAY_ACTIVITY_PROFILE_SQL = f"""WITH {ACTIVITY_CTE}, {DARK_CTE},
stacked AS (
  SELECT hashed_uid, date, frac_stationary, CAST(NULL AS DOUBLE) AS dark_hours FROM daily_activity
  UNION ALL SELECT hashed_uid, date, NULL, dark_hours FROM daily_dark
)
SELECT hashed_uid, CAST(isodow(date) AS INTEGER) AS weekday, count(frac_stationary) AS n_activity_days,
  avg(frac_stationary) AS mean_frac_stationary, count(dark_hours) AS n_dark_days, avg(dark_hours) AS mean_dark_hours
FROM stacked GROUP BY 1, 2"""

DEADLINE_WEEK_LOAD_SQL = f"""WITH {DEADLINES_CTE}, {MOOD_CTE},
stacked AS (
  SELECT hashed_uid, date, n_deadlines, has_deadline, CAST(NULL AS INTEGER) AS mood_score FROM daily_deadlines WHERE hashed_uid IS NOT NULL
  UNION ALL SELECT hashed_uid, date, NULL, NULL, mood_score FROM daily_mood
)
SELECT hashed_uid, CAST(floor((date - DATE '{C.TERM_START}') / 7.0) AS INTEGER) + 1 AS week_num,
  CAST(coalesce(sum(n_deadlines), 0) AS BIGINT) AS n_deadlines, CAST(coalesce(sum(has_deadline), 0) AS BIGINT) AS deadline_days,
  count(mood_score) AS n_mood_days, avg(mood_score) AS mean_mood_score
FROM stacked GROUP BY 1, 2"""

LAGGED_MOOD_RESPONSE_SQL = f"""WITH {MOOD_CTE}, {INDEX_CTE},
lags AS (SELECT unnest([0, 1, 2, 3]) AS lag_days),
pairs AS (
  SELECT l.lag_days, CAST(m.mood_score AS DOUBLE) AS mood_score, CAST(i.compound_mood AS DOUBLE) AS compound_mood
  FROM daily_mood m CROSS JOIN lags l JOIN mood_index i ON i.date = m.date - CAST(l.lag_days AS INTEGER)
)
SELECT CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n_pairs, avg(mood_score) AS mean_mood_score,
  avg(compound_mood) AS mean_compound_mood,
  CASE WHEN count(*) < 2 OR min(mood_score) = max(mood_score) OR min(compound_mood) = max(compound_mood) THEN NULL
       ELSE corr(mood_score, compound_mood) END AS pearson_r
FROM pairs GROUP BY lag_days"""

_SIGNAL_CONTEXT_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS context, {c} AS level, '{v}' AS signal, CAST({v} AS DOUBLE) AS value, CAST(mood_score AS DOUBLE) AS mood_score FROM panel"
    for c in ("is_weekend", "is_rainy", "is_midterm_period", "is_finals_period")
    for v in ("frac_stationary", "phonelock_hours", "conversation_hours")
)

SIGNAL_MOOD_CORRELATION_BY_CONTEXT_SQL = f"""WITH panel AS ({ANALYSIS_PANEL_SQL}),
long AS ({_SIGNAL_CONTEXT_ROWS})
SELECT context, CAST(level AS INTEGER) AS level, signal, count(*) AS n_pairs, avg(value) AS mean_signal, avg(mood_score) AS mean_mood_score,
  CASE WHEN count(*) < 2 OR min(value) = max(value) OR min(mood_score) = max(mood_score) THEN NULL
       ELSE corr(value, mood_score) END AS pearson_r
FROM long WHERE level IS NOT NULL AND value IS NOT NULL AND mood_score IS NOT NULL GROUP BY 1, 2, 3"""

ACTIVITY_QUARANTINE_SQL = f"""
SELECT uid, timestamp, activity FROM activity_readings
WHERE NOT coalesce(regexp_full_match(trim(timestamp), '{NUM_RE}'), false)"""

INTERVAL_QUARANTINE_SQL = f"""
SELECT uid, sensor, start_ts, end_ts,
  CASE WHEN {_num('start_ts')} IS NULL OR {_num('end_ts')} IS NULL THEN 'bad_bound' ELSE 'reversed' END AS reason
FROM interval_logs
WHERE {_num('start_ts')} IS NULL OR {_num('end_ts')} IS NULL OR {_num('end_ts')} < {_num('start_ts')}"""

AFFECT_QUARANTINE_SQL = f"""
SELECT uid, resp_time, picture_idx,
  CASE WHEN resp_time IS NULL THEN 'missing_time' WHEN picture_idx IS NULL THEN 'missing_index' ELSE 'bad_index' END AS reason
FROM affect_responses
WHERE resp_time IS NULL OR picture_idx IS NULL OR NOT regexp_full_match(trim(picture_idx), '{DEC_RE}')"""

GPS_FIX_AUDIT_SQL = f"""
SELECT uid, count(*) AS n_fixes, count(*) FILTER (WHERE m) AS n_missing,
  count(*) FILTER (WHERE NOT m AND (accuracy IS NULL OR NOT accuracy <= {C.MAX_GPS_ACCURACY})) AS n_inaccurate,
  count(*) FILTER (WHERE NOT m AND accuracy <= {C.MAX_GPS_ACCURACY}) AS n_kept
FROM (SELECT *, (time IS NULL OR latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) AS m FROM gps_fixes)
GROUP BY uid"""

REPEATED_LINE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated"
    for t in ("activity_readings", "interval_logs", "affect_responses", "gps_fixes", "self_reports", "news_events")
)

_UID_TABLES = ("activity_readings", "interval_logs", "affect_responses", "gps_fixes", "deadline_matrix", "self_reports")

UNLISTED_PARTICIPANTS_SQL = (
    "SELECT uid, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(DISTINCT t) AS INTEGER) AS n_tables FROM ("
    + " UNION ALL ".join(f"SELECT uid, '{t}' AS t, count(*) AS n FROM {t} WHERE uid IS NOT NULL GROUP BY uid" for t in _UID_TABLES)
    + ") WHERE uid NOT IN (SELECT uid FROM participants WHERE uid IS NOT NULL) GROUP BY uid"
)

RESPONSE_COVERAGE_SQL = f"""
SELECT min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS n_days
FROM (SELECT {_day('resp_time')} AS d FROM affect_responses WHERE {ROSTER} AND resp_time IS NOT NULL AND resp_time <> 0)"""

PHONE_SIGNALS = ("frac_stationary", "dark_hours", "phonelock_hours", "conversation_hours", "km_from_campus")
SIGNALS_CTE = f"""{ACTIVITY_CTE}, {DARK_CTE}, {PHONELOCK_CTE}, {CONVERSATION_CTE}, {MOBILITY_CTE},
signals AS (
  SELECT hashed_uid, date, 'frac_stationary' AS signal, frac_stationary AS value FROM daily_activity
  UNION ALL SELECT hashed_uid, date, 'dark_hours', dark_hours FROM daily_dark
  UNION ALL SELECT hashed_uid, date, 'phonelock_hours', phonelock_hours FROM daily_phonelock
  UNION ALL SELECT hashed_uid, date, 'conversation_hours', conversation_hours FROM daily_conversation
  UNION ALL SELECT hashed_uid, date, 'km_from_campus', km_from_campus FROM daily_mobility
)"""

MISSING_REPORT_BIAS_SQL = f"""WITH {AFFECT_CTE}, {SIGNALS_CTE},
marked AS (SELECT s.*, a.date IS NOT NULL AS reported FROM signals s LEFT JOIN daily_affect a USING (hashed_uid, date)),
people AS (
  SELECT signal, avg(value) FILTER (reported) - avg(value) FILTER (NOT reported) AS d FROM marked GROUP BY signal, hashed_uid
)
SELECT n.signal, count(d) AS n_participants, avg(d) AS mean_difference, stddev_samp(d) / sqrt(count(d)) AS std_error
FROM (SELECT unnest({list(PHONE_SIGNALS)}) AS signal) n LEFT JOIN people p ON p.signal = n.signal AND d IS NOT NULL GROUP BY n.signal"""

ROUTINE_DEPARTURES_SQL = f"""WITH {SIGNALS_CTE},
rounded AS (SELECT hashed_uid, date, signal, round(value, 6) AS value FROM signals WHERE value IS NOT NULL),
ranged AS (
  SELECT r.hashed_uid, r.date, r.signal, r.value, max(b.value) AS high, min(b.value) AS low FROM rounded r
  JOIN rounded b ON b.hashed_uid = r.hashed_uid AND b.signal = r.signal AND b.date BETWEEN r.date - 14 AND r.date - 1
  GROUP BY ALL HAVING count(*) >= 7
)
SELECT hashed_uid, date, CAST(count(*) AS INTEGER) AS n_signals, CAST(count(*) FILTER (value > high) AS INTEGER) AS n_high,
  CAST(count(*) FILTER (value < low) AS INTEGER) AS n_low FROM ranged GROUP BY hashed_uid, date"""

# The approximate and streaming jobs return what their exact counterparts return.
ACTIVITY_STREAM_DAILY_SQL = DAILY_ACTIVITY_SQL
MOOD_INDEX_STREAM_SQL = SOCIETAL_MOOD_INDEX_SQL
NEWS_ARCHIVE_INCREMENTAL_SQL = f"WITH {STAGED_CTE} SELECT date, count(*) AS n_rows FROM staged GROUP BY date"
WEATHER_LOOKUP_UPSERT_SQL = f"""WITH {WEATHER_CTE.split('weather_detail AS')[0].rstrip().rstrip(',')}
SELECT w.date, w.latitude, w.longitude, r.request_id, {MEASURES}
FROM weather_parsed w JOIN responses_latest r USING (date, latitude, longitude)"""


def all_queries() -> dict[str, str]:
    """Every reference query, keyed by job name."""
    out = {}
    for k, v in globals().items():
        if k.endswith("_SQL") and isinstance(v, str) and k not in ("WEATHER_MEASURE_SQL",):
            out[k[: -len("_SQL")].lower()] = v
    return out
