"""Study parameters and their defaults.

Every constant here is a keyword default of some operator; callers override
them per call.  Dates are ISO strings so they can be used both as Spark
literals and as Python values.
"""

from __future__ import annotations

import datetime as _dt

# Participant study window (local days, both ends included) and its time zone.
STUDY_START = "2013-03-25"
STUDY_END = "2013-06-03"
STUDY_TZ = "America/New_York"

# Public mood index window (calendar days, both ends included).
INDEX_START = "2013-03-25"
INDEX_END = "2013-06-04"

# Term start used for week numbers (week 1 starts here).
TERM_START = "2013-03-25"

# Where the secret pseudonym salt is looked for when a job isn't given one.
SALT_CONF = "spark.moodscope.salt"
SALT_VARIABLE = "MOODSCOPE_SALT"

# Activity classifier codes.
ACTIVITY_STATIONARY = 0

# Shortest screen-dark period counted as rest, in hours.
MIN_DARK_HOURS = 1.0

# Worst GPS accuracy kept, in metres.
MAX_GPS_ACCURACY = 100.0

# Campus anchor point (latitude, longitude) and Earth radius in km.
ANCHOR_LAT = 43.7044
ANCHOR_LON = -72.2887
EARTH_RADIUS_KM = 6371.0

# News salience filter.
NEWS_COUNTRY = "US"
MIN_SOURCES = 5
MIN_MENTIONS = 20

# Mood index weights: news against search, and Goldstein share of event mood.
NEWS_WEIGHT = 0.40
SEARCH_WEIGHT = 0.60
GOLDSTEIN_WEIGHT = 0.30

# Prominence boost: events above THRESHOLD x the day's median mentions get BOOST.
PROMINENCE_THRESHOLD = 10.0
PROMINENCE_BOOST = 5.0

# Z-score clip, search lag in rows, top events kept per day.
ZSCORE_CLIP = 3.0
SEARCH_LAG = 1
TOP_EVENTS = 5

# Annotated public events: (date, category, polarity).
KNOWN_EVENTS = (
    ("2013-04-15", "violence", "negative"),
    ("2013-04-17", "political", "negative"),
    ("2013-04-19", "political", "mixed"),
    ("2013-05-03", "economic", "positive"),
    ("2013-05-10", "political", "negative"),
    ("2013-05-13", "political", "negative"),
    ("2013-05-20", "violence", "negative"),
)

# Panel column for each period flag.
PERIOD_COLUMNS = {
    "midterm": "is_midterm_period",
    "preexam_break": "is_preexam_break",
    "finals": "is_finals_period",
    "memorial_day": "is_memorial_day",
    "boston_bombing": "is_boston_bombing",
}

# Daily precipitation above which a day counts as rainy, in mm.
RAIN_MM = 5.0

# CAMEO root event codes 01-20 and their names.
ROOT_EVENT_NAMES = {
    "01": "Make statement",
    "02": "Appeal",
    "03": "Express intent",
    "04": "Consult",
    "05": "Engage diplomatically",
    "06": "Cooperate",
    "07": "Aid",
    "08": "Yield",
    "09": "Investigate",
    "10": "Demand",
    "11": "Disapprove",
    "12": "Reject",
    "13": "Threaten",
    "14": "Protest",
    "15": "Exhibit force",
    "16": "Reduce relations",
    "17": "Coerce",
    "18": "Assault",
    "19": "Fight",
    "20": "Mass violence",
}

# Event quad classes 1-4 and their names.
QUAD_CLASS_NAMES = {
    "1": "Verbal cooperation",
    "2": "Material cooperation",
    "3": "Verbal conflict",
    "4": "Material conflict",
}

# Mood label thresholds on the compound score, first match wins.
MOOD_LABELS = (
    (40.0, "Positive"),
    (10.0, "Mildly positive"),
    (-10.0, "Neutral"),
    (-40.0, "Mildly negative"),
)
MOOD_LABEL_FLOOR = "Negative"


def to_date(value: str | _dt.date) -> _dt.date:
    """Accept an ISO string or a date and return a date."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def check_window(start: str | _dt.date, end: str | _dt.date) -> tuple[_dt.date, _dt.date]:
    """Validate an inclusive date window; a reversed window is an error."""
    s, e = to_date(start), to_date(end)
    if s > e:
        raise ValueError(f"window start {s} is after its end {e}")
    return s, e
