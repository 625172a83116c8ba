"""Queries without a closed SQL form, checked against brute force over the whole tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tailwag.plans import profiles, reports


def test_approx_quantiles_rank_error(spark, sf001):
    out = reports.approx_price_quantiles(spark, sf001).toPandas()
    b = pd.read_parquet(f"{sf001}/bookings.parquet").drop_duplicates("booking_id")
    c = b[b.status == "completed"]
    assert len(out) == 2 * c.service_type.nunique()
    for _, r in out.iterrows():
        vals = np.sort(c[c.service_type == r.service_type][r.measure].astype(float).to_numpy())
        n = len(vals)
        assert r.n == n
        qs = [r.q25, r.q50, r.q75, r.q90]
        assert qs == sorted(qs) and vals[0] <= qs[0] and qs[-1] <= vals[-1]
        for p, q in zip((0.25, 0.5, 0.75, 0.9), qs):
            # Tie-aware rank error: some rank of the value q lies within p * n +- 1% of n.
            below = np.searchsorted(vals, q, side="left")
            at_or_below = np.searchsorted(vals, q, side="right")
            assert below <= p * n + 0.01 * n + 1 and at_or_below >= p * n - 0.01 * n - 1


def test_assigned_walkers_come_from_the_right_pool(spark, sf001):
    out = profiles.assign_walkers(spark, sf001).toPandas()
    b = pd.read_parquet(f"{sf001}/bookings.parquet").drop_duplicates("booking_id")
    w = pd.read_parquet(f"{sf001}/walkers.parquet")
    assert len(out) == len(b) and out.booking_id.is_unique
    pools = w.dropna(subset=["zip"]).groupby("zip").user_id.apply(set).to_dict()
    everyone = set(w.user_id)
    for r in out.itertuples():
        pool = pools.get(r.zip) if isinstance(r.zip, str) else None
        if pool:
            assert r.same_area and r.assigned_walker_id in pool
        else:
            assert not r.same_area and r.assigned_walker_id in everyone


def test_party_names_against_pandas(spark, sf001):
    out = profiles.reviews_with_party_names(spark, sf001).toPandas().set_index("review_id")
    r = pd.read_parquet(f"{sf001}/reviews.parquet").drop_duplicates("review_id")
    b = pd.read_parquet(f"{sf001}/bookings.parquet").drop_duplicates("booking_id").set_index("booking_id")
    w = pd.read_parquet(f"{sf001}/walkers.parquet").set_index("user_id")
    p = pd.read_parquet(f"{sf001}/pets.parquet").set_index("pet_id")
    assert len(out) == len(r)
    for row in r.itertuples():
        name = w.name.get(row.walker_id) if isinstance(row.walker_id, str) else None
        parts = name.split() if isinstance(name, str) else []
        assert out.loc[row.review_id, "walker_first_name"] == (parts[0] if parts else "your walker")
        pet_id = b.pet_id.get(row.booking_id)
        pet = p.name.get(pet_id) if isinstance(pet_id, str) else None
        assert out.loc[row.review_id, "pet_name"] == (pet if isinstance(pet, str) else "your dog")
