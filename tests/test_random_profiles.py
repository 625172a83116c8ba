"""Property test: random walkers, owners and pets joined to random bookings match the reference SQL.

Walkers, owners and pets keep their promises (one row per id; name, role
and the id filled) and otherwise vary: missing ratings, walk totals, zips
and energy levels, pets of unknown owners, bookings of unknown walkers and
pets.  All names, ids and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import duckdb
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tailwag import schemas
from tailwag.plans import profiles, reports
from tests.helpers import assert_same
from tests.rows import booking, bookings_df, services_df
from tests.test_random_bookings import one_booking

REQUESTS = re.compile(r"\b(demand_requests|price_requests)\b")
DIMENSIONS = re.compile(r"\b(walkers|owners|pets|services)\b")


def _dimension_queries() -> list[tuple[object, str]]:
    out = []
    for module in (reports, profiles):
        for name in sorted(dir(module)):
            if name.endswith("_SQL"):
                sql = getattr(module, name)
                if DIMENSIONS.search(sql) and not REQUESTS.search(sql):
                    out.append((module, name[:-4].lower()))
    return out


QUERIES = _dimension_queries()
JOINED = dt.datetime(2022, 6, 1)

one_walker = st.fixed_dictionaries({
    "zip": st.sampled_from(["01234", "07104", None]),
    "rating": st.sampled_from([4.2, 4.5, 4.8, 4.9, None]),
    "total_walks": st.sampled_from([0, 12, 40, None]),
})
one_pet = st.fixed_dictionaries({
    "owner": st.sampled_from(["C1", "C2", "C3", "C9"]),
    "energy": st.sampled_from(["low", "medium", "high", None]),
})


def test_dimension_reports_are_checked():
    names = {q for _, q in QUERIES}
    assert {"walker_performance", "owner_pet_coverage", "pet_energy_mix", "walker_leaderboard"} <= names


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(one_booking, min_size=1, max_size=12),
       st.dictionaries(st.sampled_from(["W1", "W2", "W3"]), one_walker, max_size=3),
       st.sets(st.sampled_from(["C1", "C2", "C3", "C4"]), max_size=4),
       st.dictionaries(st.sampled_from(["P1", "P2", "P3"]), one_pet, max_size=3))
def test_random_dimensions_match_reference_sql(spark, data, walkers, owners, pets):
    rows = []
    for i, b in enumerate(data):
        copies = b.pop("copies")
        rows += [booking(f"B{i:02d}", **b)] * copies
    walker_rows = [(w, f"Walker{w[1:]} Test", f"{w.lower()}@example.test", "walker", v["zip"], None, None,
                    JOINED, v["rating"], v["total_walks"]) for w, v in sorted(walkers.items())]
    owner_rows = [(c, f"Owner{c[1:]} Test", f"{c.lower()}@example.test", "client", "01234", None, None, JOINED)
                  for c in sorted(owners)]
    pet_rows = [(p, v["owner"], f"Pet{p[1:]}", "mixed", 20, v["energy"], 3.0) for p, v in sorted(pets.items())]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "bookings": bookings_df(spark, rows).repartition(3),
        "reviews": spark.createDataFrame([], schemas.REVIEWS),
        "walkers": spark.createDataFrame(walker_rows, schemas.WALKERS),
        "owners": spark.createDataFrame(owner_rows, schemas.OWNERS),
        "pets": spark.createDataFrame(pet_rows, schemas.PETS),
        "services": services_df(spark),
    }
    con = duckdb.connect()
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    for module, q in QUERIES:
        try:
            assert_same(getattr(module, q)(spark, folder), con, getattr(module, q.upper() + "_SQL"))
        except AssertionError as e:
            raise AssertionError(f"{q}: {e}") from e
