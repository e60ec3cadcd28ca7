"""Where participants stay, and whom they meet, from their GPS fixes.

Phones round positions to a few metres, so fixes are first counted by position;
only positions are compared, and only with those in the same stretch of space.
Tables of positions take little room when written but much in memory, and more with
a row for each stretch in reach, so their joins ask for a merge: left to the size
of the files, Spark would send whole tables through the driver to every executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope import config as C
from moodscope.functions import cube_of, cubes_near, haversine_km, local_hour
from moodscope.operators.cleaning import pseudonymize, restrict_to_roster
from moodscope.operators.sensing import counted_fixes

POSITION = ["latitude", "longitude"]

#: Sides of the cubes that positions meet in, as a multiple of the reach.  Smaller ones
#: mean many more rows for each position, larger ones more positions to compare.
CUBE_REACHES = 4
#: Spans of time taken together when participants meet, for the same reason.
SPANS = 4


def _cubes(size_m: float, reach_m: float = 0.0) -> Column:
    """The cube of a position, or a row for each cube within reach."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.explode(cubes_near(lat, lon, size_m, reach_m, C.EARTH_RADIUS_KM)) if reach_m else cube_of(lat, lon, size_m, C.EARTH_RADIUS_KM)


def _near(metres: float) -> Column:
    """Whether a pair's positions, the second as lat2 and lon2, lie within so many metres."""
    # most pairs of a cube already lie too far apart from north to south, which is quick to tell
    degrees = math.degrees(metres / 1000 / C.EARTH_RADIUS_KM) + 1e-9
    apart = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"), C.EARTH_RADIUS_KM) * 1000
    return (F.abs(F.col("latitude") - F.col("lat2")) <= degrees) & (apart <= metres)


def daily_positions(gps: DataFrame, roster: DataFrame, salt: str, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ, night_until: int = 6) -> DataFrame:
    """Per participant, day and position: fixes, those at night (from midnight on) and the time of the first."""
    fixes = counted_fixes(gps, None, start, end, tz).groupBy("uid", "date", *POSITION).agg(
        F.count("*").alias("n"), F.count_if(local_hour("time", tz) < night_until).alias("n_night"), F.min("time").alias("first"))
    return pseudonymize(restrict_to_roster(fixes, roster), salt)


def settled_positions(positions: DataFrame, metres: float, least: int) -> DataFrame:
    """Positions with enough fixes within reach, and the small cube that each lies in.

    All positions in one small cube are within reach of each other.  Where a cube has
    enough fixes nothing needs comparing; other cubes hold few positions, and only
    those are compared with what lies around them.
    """
    own = ["hashed_uid", *POSITION]
    each = positions.groupBy(*own).agg(F.sum("n").alias("n")).withColumn("cell", _cubes(metres / 1.74))
    each = each.withColumn("n_cell", F.sum("n").over(Window.partitionBy("hashed_uid", "cell")))
    sparse = each.where(F.col("n_cell") < least).withColumn("cube", _cubes(CUBE_REACHES * metres))
    around = each.select("hashed_uid", F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), F.col("n").alias("n2"), _cubes(CUBE_REACHES * metres, metres).alias("cube"))
    busy = sparse.join(around.hint("merge"), ["hashed_uid", "cube"]).where(_near(metres)).groupBy(*own, "cell").agg(F.sum("n2").alias("n")).where(F.col("n") >= least)
    return each.where(F.col("n_cell") >= least).select(*own, "cell").unionByName(busy.select(*own, "cell"))


def _joined_cells(links: pd.DataFrame) -> pd.DataFrame:
    """The smallest cube of the chain that each cube of one participant belongs to."""
    parent = {cell: cell for cell in links["cell"]}

    def top(cell: int) -> int:
        while parent[cell] != cell:
            parent[cell] = cell = parent[parent[cell]]
        return cell

    for a, b in zip(links["cell"], links["cell2"], strict=True):
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return pd.DataFrame({"hashed_uid": links["hashed_uid"].iloc[0], "cell": list(parent), "place": [top(c) for c in parent]})


def stay_places(settled: DataFrame, metres: float) -> DataFrame:
    """The place of each small cube with settled positions: cubes joined by chains of near positions.

    What a task gets of a participant is cubes where they settled and links between
    these, which grow with the ground they cover, not with their fixes.
    """
    here = settled.withColumn("cube", _cubes(CUBE_REACHES * metres))
    there = settled.select("hashed_uid", F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), F.col("cell").alias("cell2"), _cubes(CUBE_REACHES * metres, metres).alias("cube"))
    # each cube is also linked with itself, so that lone ones are places too
    links = here.join(there.hint("merge"), ["hashed_uid", "cube"]).where((F.col("cell") >= F.col("cell2")) & _near(metres)).select("hashed_uid", "cell", "cell2").distinct()
    return links.groupBy("hashed_uid").applyInPandas(_joined_cells, "hashed_uid string, cell long, place long")


def daily_places(positions: DataFrame, settled: DataFrame, metres: float = 50) -> DataFrame:
    """Per participant-day: places visited and the share of fixes at home.

    positions comes from daily_positions and settled, which is read several times, from
    settled_positions with the same metres.  Home is the place with most settled fixes at
    night, then at any hour, then the one settled first; without any place the share is
    null.
    """
    placed = settled.join(stay_places(settled, metres).hint("merge"), ["hashed_uid", "cell"]).drop("cell")
    days = positions.join(placed.hint("merge"), ["hashed_uid", *POSITION], "left")
    places = days.where("place is not null").groupBy("hashed_uid", "place").agg(F.sum("n_night").alias("night"), F.sum("n").alias("all"), F.min("first").alias("first"))
    homes = places.groupBy("hashed_uid").agg(F.max_by("place", F.struct("night", "all", -F.col("first"), -F.col("place"))).alias("home"))
    at_home = F.sum(F.when(F.col("place") == F.col("home"), F.col("n")).otherwise(0))
    return days.join(homes, "hashed_uid", "left").groupBy("hashed_uid", "date").agg(
        F.count_distinct("place").alias("n_places"), F.when(F.max("home").isNotNull(), at_home / F.sum("n")).alias("home_share"))


def presences(gps: DataFrame, roster: DataFrame, salt: str, seconds: int, start=C.STUDY_START, end=C.STUDY_END, tz: str = C.STUDY_TZ) -> DataFrame:
    """Per participant, day, span of so many seconds and position: the first and last time there.

    Fixes in one span are close in time anyway, and for those in the next only the
    nearest matters, so no meeting is lost by leaving out what lies between.
    """
    fixes = counted_fixes(gps, None, start, end, tz)
    seen = fixes.groupBy("uid", "date", F.floor(F.col("time") / seconds).alias("span"), *POSITION).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    return pseudonymize(restrict_to_roster(seen, roster), salt)


def _whom_to_meet(seen: DataFrame, metres: float) -> DataFrame:
    """The second side of a meeting: presences with a row for each cube and group of spans in reach."""
    spans = F.sequence(F.floor((F.col("span") - 1) / SPANS), F.floor((F.col("span") + 1) / SPANS))
    each = seen.select(
        F.col("hashed_uid").alias("hashed_b"), "date", F.explode(spans).alias("spans"), F.col("latitude").alias("lat2"),
        F.col("longitude").alias("lon2"), F.col("first").alias("first2"), F.col("last").alias("last2"))
    return each.select("*", F.explode(cubes_near(F.col("lat2"), F.col("lon2"), CUBE_REACHES * metres, metres, C.EARTH_RADIUS_KM)).alias("cube"))


def participant_contacts(seen: DataFrame, affect: DataFrame, metres: float = 100, seconds: int = 1800) -> DataFrame:
    """Per pair that meets: days met, and how far apart their affect is on those days and on others.

    seen comes from presences with the same seconds.  Positions meet by day, a few
    spans and stretch of space; adaptive execution splits a crowded one over several tasks.
    """
    here = seen.select(F.col("hashed_uid").alias("hashed_a"), "date", F.floor(F.col("span") / SPANS).alias("spans"), *POSITION, "first", "last", _cubes(CUBE_REACHES * metres).alias("cube"))
    there = _whom_to_meet(seen, metres)
    together = (F.col("first") - F.col("last2") <= seconds) & (F.col("first2") - F.col("last") <= seconds)
    met = here.join(there.hint("merge"), ["date", "spans", "cube"]).where((F.col("hashed_a") < F.col("hashed_b")) & together & _near(metres)).select("hashed_a", "hashed_b", "date")

    # a participant's days are few, so each pair meets both participants' moods in one row
    pairs = met.groupBy("hashed_a", "hashed_b").agg(F.collect_set("date").alias("days"))
    moods = affect.groupBy("hashed_uid").agg(F.map_from_entries(F.collect_list(F.struct("date", "pam_score_mean"))).alias("moods"))
    for side in "ab":
        pairs = pairs.join(moods.select(F.col("hashed_uid").alias(f"hashed_{side}"), F.col("moods").alias(f"moods_{side}")), f"hashed_{side}", "left")

    def mean_gap(wanted: Callable[[Column], Column]) -> Column:
        dates = F.filter(F.map_keys("moods_a"), lambda d: F.map_contains_key("moods_b", d) & wanted(F.array_contains("days", d)))
        gaps = F.transform(dates, lambda d: F.abs(F.element_at("moods_a", d) - F.element_at("moods_b", d)))
        return F.try_divide(F.aggregate(gaps, F.lit(0.0), lambda x, y: x + y), F.size(gaps))

    return pairs.select("hashed_a", "hashed_b", F.size("days").cast("long").alias("days_met"), mean_gap(lambda met: met).alias("gap_met"), mean_gap(lambda met: ~met).alias("gap_apart"))
