"""Jobs on where participants stay and whom they meet.

Positions by day are written first, under pseudonyms, as both jobs read them more
than once; no coordinate reaches a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodscope.operators import places as P
from moodscope.operators import sensing as S
from moodscope.plans.common import resolve_salt, tables, write_output


def daily_places(spark: SparkSession, base_dir: str, salt: str | None = None, metres: float = 50, least: int = 10) -> DataFrame:
    """Places visited and share of fixes at home, per participant-day.

    A participant stays where ``least`` of their fixes lie within ``metres`` of one.
    """
    t = tables(spark, base_dir)
    positions = write_output(spark, base_dir, "staging/daily_positions", P.daily_positions(t.gps_fixes, t.participants, resolve_salt(spark, salt)))
    settled = write_output(spark, base_dir, "staging/settled_positions", P.settled_positions(positions, metres, least))
    return P.daily_places(positions, settled, metres)


def participant_contacts(spark: SparkSession, base_dir: str, salt: str | None = None, minutes: int = 30) -> DataFrame:
    """Pairs of participants who meet, and whether their affect is closer on the days they do."""
    t, s = tables(spark, base_dir), resolve_salt(spark, salt)
    seen = write_output(spark, base_dir, "staging/presences", P.presences(t.gps_fixes, t.participants, s, minutes * 60))
    return P.participant_contacts(seen, S.daily_affect(t.affect_responses, t.participants, s), seconds=minutes * 60)
