"""Property test: random scoring requests are validated like the reference SQL.

Requests carry out-of-range hours, weekdays and months, misspelt or empty
service names, demand outside its bounds and missing values.  All values
are made up for the test.
"""

from __future__ import annotations

import os
import re
import tempfile

import duckdb
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tailwag import schemas
from tailwag.plans import profiles
from tests.helpers import assert_same
from tests.rows import services_df

QUERIES = sorted(name[:-4].lower() for name in dir(profiles)
                 if name.endswith("_SQL") and re.search(r"\b(demand_requests|price_requests)\b", getattr(profiles, name)))

hours = st.sampled_from([-2, -1, 0, 6, 12, 23, 24, 30, None])
days = st.sampled_from([-1, 0, 3, 6, 7, 9, None])
months = st.sampled_from([0, 1, 6, 12, 13, None])
demand_request = st.tuples(hours, days, months, st.sampled_from([2025, 2026, None]))
price_request = st.tuples(hours, days, months,
                          st.sampled_from(["walk_30", "walk_60", "drop_in", "overnight", "walk-30", "", "WALK_30", None]),
                          st.sampled_from([-3, 0, 1, 5, 20, 21, None]))


def test_request_queries_are_checked():
    assert {"validate_demand_requests", "validate_price_requests", "price_requests_with_catalog"} <= set(QUERIES)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(demand_request, max_size=12), st.lists(price_request, max_size=12))
def test_random_requests_match_reference_sql(spark, demand, price):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "demand_requests": spark.createDataFrame([(i + 1, *r) for i, r in enumerate(demand)], schemas.DEMAND_REQUESTS),
        "price_requests": spark.createDataFrame([(i + 1, *r) for i, r in enumerate(price)], schemas.PRICE_REQUESTS),
        "services": services_df(spark),
    }
    con = duckdb.connect()
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    for q in QUERIES:
        try:
            assert_same(getattr(profiles, q)(spark, folder), con, getattr(profiles, q.upper() + "_SQL"))
        except AssertionError as e:
            raise AssertionError(f"{q}: {e}") from e
