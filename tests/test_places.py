"""Places and meetings, compared fix by fix on made-up rows."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from moodscope.operators.places import _whom_to_meet, daily_places, daily_positions, participant_contacts, presences, settled_positions, stay_places

MIDNIGHT = 1366084800  # 2013-04-16, 00:00 in New York
FIXES = "uid string, time long, latitude double, longitude double, accuracy double"


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def walks(seed, people, n, spread):
    r = np.random.default_rng(seed)
    spots = r.normal(0, spread, (7, 2))
    rows = []
    for u in range(people):
        for _ in range(n):
            x, y = spots[r.integers(0, 7)] + r.normal(0, spread / 8, 2)
            rows.append((f"u{u}", MIDNIGHT + int(r.integers(0, 3 * 86400)), round(43.7 + float(x), 4), round(-72.3 + float(y), 4), 10.0))
    return rows + rows[:20]


def by_hand(fixes, least=10):
    """Places by comparing every fix with every other."""
    settled = [i for i, a in enumerate(fixes) if sum(metres(a[2:4], b[2:4]) <= 50 for b in fixes) >= least]
    place = {i: i for i in settled}
    for _ in settled:
        for i in settled:
            place[i] = min(place[j] for j in settled if metres(fixes[i][2:4], fixes[j][2:4]) <= 50)
        if all(place[i] == place[j] for i in settled for j in settled if metres(fixes[i][2:4], fixes[j][2:4]) <= 50):
            break
    rank = {p: (sum((fixes[i][1] - MIDNIGHT) % 86400 < 6 * 3600 for i in settled if place[i] == p), sum(place[i] == p for i in settled), -min(fixes[i][1] for i in settled if place[i] == p)) for p in set(place.values())}
    home = max(rank, key=rank.get, default=None)
    days = defaultdict(list)
    for i, f in enumerate(fixes):
        days[dt.date(2013, 4, 16) + dt.timedelta(days=(f[1] - MIDNIGHT) // 86400)].append(place.get(i))
    return {d: (len(set(p) - {None}), None if home is None else p.count(home) / len(p)) for d, p in days.items()}


def test_places_match_comparing_all_fixes(spark):
    rows = walks(1, 3, 90, 0.0012) + [("lone", MIDNIGHT + i * 9000, 43.0 + i, 10.0, 5.0) for i in range(4)]
    roster = spark.createDataFrame([("u0",), ("u1",), ("u2",), ("lone",)], "uid string")
    odd = [("stranger", MIDNIGHT, 43.7, -72.3, 5.0), (None, MIDNIGHT, 43.7, -72.3, 5.0), ("u0", None, 43.7, -72.3, 5.0), ("u0", MIDNIGHT, None, -72.3, 5.0)]
    positions = daily_positions(spark.createDataFrame(rows + odd, FIXES), roster, "s")
    names = {r["h"]: r["uid"] for r in roster.selectExpr("uid", "substring(sha2(concat('s:', uid), 256), 1, 16) h").collect()}
    got = defaultdict(dict)
    for r in daily_places(positions, settled_positions(positions, 50, 10)).collect():
        got[names[r["hashed_uid"]]][r["date"]] = (r["n_places"], r["home_share"])
    for uid in names.values():
        assert got[uid] == by_hand([r for r in rows if r[0] == uid]), uid
    assert all(share is None for _, share in got["lone"].values()) and sum(n for n, _ in got["u0"].values()) > 3


def test_contacts_match_comparing_all_fixes(spark):
    rows = walks(2, 6, 40, 0.004)
    roster = spark.createDataFrame([(f"u{i}",) for i in range(6)], "uid string")
    names = {r["uid"]: r["h"] for r in roster.selectExpr("uid", "substring(sha2(concat('s:', uid), 256), 1, 16) h").collect()}
    moods = {(names[f"u{u}"], dt.date(2013, 4, 16 + d)): float(u * d + u) for u in range(5) for d in range(3)}
    affect = spark.createDataFrame([(*k, m) for k, m in moods.items()], "hashed_uid string, date date, pam_score_mean double")
    met = defaultdict(set)
    for a in rows:
        for b in rows:
            day = (a[1] - MIDNIGHT) // 86400
            if names[a[0]] < names[b[0]] and day == (b[1] - MIDNIGHT) // 86400 and abs(a[1] - b[1]) <= 1800 and metres(a[2:4], b[2:4]) <= 100:
                met[names[a[0]], names[b[0]]].add(dt.date(2013, 4, 16 + day))

    def mean(values):
        return sum(values) / len(values) if values else None

    want = {}
    for (a, b), days in met.items():
        gaps = {d: abs(moods[a, d] - moods[b, d]) for (who, d) in moods if who == a and (b, d) in moods}
        want[a, b] = (len(days), mean([g for d, g in gaps.items() if d in days]), mean([g for d, g in gaps.items() if d not in days]))
    seen = presences(spark.createDataFrame(rows, FIXES), roster, "s", 1800)
    got = {(r["hashed_a"], r["hashed_b"]): tuple(r)[2:] for r in participant_contacts(seen, affect).collect()}
    assert len(want) > 3 and got == want
    assert participant_contacts(seen.limit(0), affect).count() == 0


def test_positions_are_not_sent_whole_to_every_task(spark, scratch, capsys):
    rows = walks(3, 2, 60, 0.0012)
    roster = spark.createDataFrame([("u0",), ("u1",)], "uid string")
    fixes = spark.createDataFrame(rows, FIXES)
    for name, df in (("positions", daily_positions(fixes, roster, "s")), ("seen", presences(fixes, roster, "s", 1800))):
        df.write.parquet(f"{scratch}/{name}")
    settled_positions(spark.read.parquet(f"{scratch}/positions"), 50, 10).write.parquet(f"{scratch}/settled")
    settled_positions(spark.read.parquet(f"{scratch}/positions"), 50, 10).explain()
    stay_places(spark.read.parquet(f"{scratch}/settled"), 50).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_a_presence_becomes_few_rows_before_it_meets_others(spark):
    roster = spark.createDataFrame([(f"u{i}",) for i in range(6)], "uid string")
    seen = presences(spark.createDataFrame(walks(4, 6, 200, 0.05), FIXES), roster, "s", 1800)
    assert _whom_to_meet(seen, 100).count() < 7 * seen.count()
