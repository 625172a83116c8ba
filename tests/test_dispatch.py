"""Nearest free walkers, and the plan made of them, against a comparison of all pairs.  All rows are made up."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from tailwag import schemas
from tailwag.operators import dispatch

START = datetime.datetime(2024, 3, 1)


def kilometres(a, b):
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(1, h))), 3)


@pytest.mark.parametrize("first", [32, 2])
def test_candidates_equal_brute_force(spark, monkeypatch, first):
    monkeypatch.setattr(dispatch, "ROUNDS", tuple((cells, take and min(take, first * cells // 16)) if first == 2 and cells < 8192 else (cells, take and first)
                                                  for cells, take in dispatch.ROUNDS))
    draw = random.Random(first)
    cell = 360 / 8192
    towns = [(40.0, -90.0), (40.0, -90.0 + cell), (40.0 - 1e-9, -90.0 - 1e-9), (40.3, -90.2), (10.0, 179.999), (10.0, -179.999), (89.9, 0.0), (89.9, 180.0), (-35.0, 20.0)]
    walkers = [(f"W{i:03d}", "n", None, "walker", None, *draw.choice(towns), START, None, None) for i in range(70)]
    walkers += [(f"V{i}", "n", None, "walker", None, None, 1.0, START, None, None) for i in range(3)]
    bookings = []
    for i in range(700):
        walker = None if i % 7 == 0 else draw.choice(walkers)[0]
        lat, lng = draw.choice(towns) if i % 70 else (None, None)
        minutes = draw.choice([30, 60, 720])
        bookings.append((f"B{i:04d}", "C1", walker, None, "walk_30", START + datetime.timedelta(minutes=15 * draw.randrange(250)), minutes, None, lat, lng,
                         None, None, None, draw.choice(["completed", "no_show", "cancelled"]), 1, 1, 1, 0, 0))
    table = spark.createDataFrame(bookings, schemas.BOOKINGS)
    got = dispatch.nearest_free_walkers(table.union(table.limit(50)).dropDuplicates(["booking_id"]), spark.createDataFrame(walkers, schemas.WALKERS)).collect()
    visits = [(b[2], b[5], b[5] + datetime.timedelta(minutes=b[6])) for b in bookings if b[13] != "cancelled" and b[2]]
    want = []
    for b in bookings:
        if b[2] is None and b[13] != "cancelled" and b[8] is not None:
            end = b[5] + datetime.timedelta(minutes=b[6])
            busy = {w for w, s, e in visits if s < end and b[5] < e}
            near = sorted((kilometres(b[8:10], w[5:7]), w[0]) for w in walkers if w[0] not in busy and w[5] is not None)
            want += [(b[0], n, w, d) for n, (d, w) in enumerate(near[:3], 1)]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("choices", [3])
def test_plan_books_nobody_twice_and_nobody_nearer_is_free(spark, choices):
    draw = random.Random(choices)
    towns = [(40.0, -90.0), (40.01, -90.0), (40.3, -90.2), (10.0, 179.999)]
    places = {f"W{i:02d}": towns[i % 4] for i in range(14)}
    walkers = [(w, "n", None, "walker", None, *at, START, None, None) for w, at in places.items()] + [("V", "n", None, "walker", None, None, 1.0, START, None, None)]
    bookings = []
    for i in range(90):
        lat, lng = draw.choice(towns) if i % 40 else (None, None)
        bookings.append((f"B{i:04d}", "C1", None if i % 2 == 0 else draw.choice(list(places)), None, "walk_30", START + datetime.timedelta(minutes=15 * draw.randrange(16)),
                         draw.choice([30, 60, 240]), None, lat, lng, None, None, None, draw.choice(["completed", "completed", "cancelled"]), 1, 1, 1, 0, 0))
    tables = spark.createDataFrame(bookings, schemas.BOOKINGS), spark.createDataFrame(walkers, schemas.WALKERS)
    got = {r.booking_id: r for r in dispatch.plan_walkers(*tables, choices).collect()}
    assert got == {r.booking_id: r for r in dispatch.plan_walkers(tables[0].repartition(5), tables[1], choices).collect()}
    live = {b[0]: b for b in bookings if b[13] != "cancelled"}
    assert set(got) == {k for k, b in live.items() if b[2] is None and b[8] is not None}
    span = lambda b: (b[5], b[5] + datetime.timedelta(minutes=b[6]))
    visits = [(k, b[2] or (got[k].user_id if k in got else None), *span(b)) for k, b in live.items()]
    for k, row in got.items():
        start, end = span(live[k])
        busy = {w for other, w, s, e in visits if other != k and s < end and start < e}
        free = {w: kilometres(live[k][8:10], at) for w, at in places.items() if w not in busy}
        assert (row.user_id is None) == (not free)
        assert row.user_id is None or (row.user_id in free and row.distance_km == free[row.user_id] == min(free.values()))
    assert any(r.user_id is None for r in got.values()) and any(r.user_id for r in got.values())
    assert dispatch.plan_walkers(tables[0].limit(0), tables[1]).count() == 0
