"""Close approaches and missed connections against all pairs, on made-up rows."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest

from skyledger.operators.approaches import close_approaches

START = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, map(float, p)) for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("full_cell, few_cells", [(2000, 1000), (3, 1000), (3, 0)])
def test_close_approaches_equal_all_pairs(spark, full_cell, few_cells):
    rng = random.Random(3)
    centres = [(0, 180), (0, -180), (89.99, 20), (89.99, -160), (-90, 0), (50, 8), (50, 8)]
    rows = []
    for k in range(500):
        lat, lon = rng.choice(centres)
        lat, lon = max(-90, min(90, lat + rng.uniform(-.05, .05))), lon + rng.uniform(-.05, .05)
        lon = lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon
        rows.append((f"A{rng.randint(0, 12)}", START + dt.timedelta(seconds=rng.randint(0, 600)), Decimal(f"{lat:.6f}"),
                     Decimal(f"{lon:.6f}"), rng.choice([None, 100, 900]), rng.random() < .1))
    rows += [("A1", START, Decimal(91), Decimal(0), 1, False), ("A2", START, Decimal(91), Decimal(0), 1, False), ("A2", START, None, None, 1, False)]
    expected = {}
    flying = [r for r in rows if not r[5] and r[2] is not None and r[2] <= 90]
    for a, b in itertools.permutations(flying, 2):
        if a[0] < b[0] and abs((a[1] - b[1]).total_seconds()) <= 60 and _km(a[2:4], b[2:4]) <= 5:
            expected.setdefault((a[0], b[0]), []).append((_km(a[2:4], b[2:4]), min(a[1], b[1]), max(a[1], b[1]), a[4], b[4]))
    found = close_approaches(spark.createDataFrame(
        rows, "aircraft_id string, last_update timestamp, latitude decimal(9,6), longitude decimal(9,6), altitude int, onground boolean"),
        full_cell=full_cell, few_cells=few_cells).collect()
    assert len(found) == len(expected) > 50
    for r in found:
        pairs = expected[r["aircraft_id"], r["other_id"]]
        assert r["meetings"] == len(pairs) and r["closest_km"] == pytest.approx(min(p[0] for p in pairs), abs=1e-6)
        assert r["first_at"] == min(p[1] for p in pairs).replace(tzinfo=None)
        assert r["last_at"] == max(p[2] for p in pairs).replace(tzinfo=None)
        assert r["altitude_gap"] == min((abs(p[3] - p[4]) for p in pairs if None not in p[3:]), default=None)


def test_close_approaches_shuffle_positions_once_by_cell(spark):
    rows = [(a, START, Decimal(lat), Decimal(8), 100, False) for a, lat in (("A1", 50), ("A2", 50), ("A2", 50), ("A3", 51), (None, 50))]
    positions = spark.createDataFrame(
        rows, "aircraft_id string, last_update timestamp, latitude decimal(9,6), longitude decimal(9,6), altitude int, onground boolean")
    found = close_approaches(positions.distinct())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3  # both sides of the pairs, and the pairs by aircraft
    assert [(r.aircraft_id, r.other_id, r.meetings, r.closest_km) for r in found.collect()] == [("A1", "A2", 1, 0.0)]
