"""Rolling price quantiles from daily sketches against the values themselves."""

from __future__ import annotations

import datetime as dt
import random

from tailwag.operators import quantiles
from tests.rows import booking, bookings_df


def test_quantiles_are_within_one_percent_in_rank(spark):
    draw, start = random.Random(1), dt.datetime(2024, 1, 1, 9)
    rows = [booking(f"B{i}", str(start + dt.timedelta(days=int(draw.triangular(0, 12, 2)) % 12)), draw.choice(["completed"] * 9 + ["no_show"]),
                    "walk_30" if i % 50 else "overnight", surge=f"{draw.uniform(0.85, 1.35):.4f}") for i in range(6000)]
    sketches = quantiles.daily_price_sketches(bookings_df(spark, rows)).cache()
    got = quantiles.rolling_price_quantiles(sketches, days=4).collect()
    done = [r for r in rows if r[13] == "completed"]
    latest, seen = max(r[5].date() for r in done), set()
    for r in got:
        values = [float(b[12] if r.measure == "final_price" else b[11]) for b in done
                  if b[4] == r.service_type and r.date - dt.timedelta(days=3) <= b[5].date() <= r.date]
        n = len(values)
        assert r.n == n > 0 and r.date <= latest and r.q25 <= r.q50 <= r.q75 <= r.q90
        for q, p in ((r.q25, .25), (r.q50, .5), (r.q75, .75), (r.q90, .9)):
            assert q in values and sum(v < q for v in values) <= (p + .01) * n and sum(v <= q for v in values) >= (p - .01) * n
        seen.add((r.service_type, r.date, r.measure))
    wanted = {(b[4], b[5].date() + dt.timedelta(days=d), m) for b in done for d in range(4) for m in ("final_price", "surge_multiplier")}
    assert seen == {w for w in wanted if w[1] <= latest} and len(got) == len(seen)
    spell = quantiles.price_quantiles(sketches, "2024-01-02", "2024-01-03").collect()
    assert {(r.service_type, r.n) for r in spell} == {(s, sum(b[4] == s and b[5].day in (2, 3) for b in done)) for s in ("walk_30", "overnight")}
    assert quantiles.rolling_price_quantiles(quantiles.daily_price_sketches(bookings_df(spark, []))).count() == 0
