"""Property test: random booking and review tables give the same reports as the reference SQL.

The tables keep the promises of the export (rows sharing a booking_id or
review_id are identical copies; walker, pet and zip may be missing; a
review may lack rating or label and may name an unknown booking) and
otherwise vary freely: repeated copies, tied times, days on both sides of
a 30-day window, surges at both caps, a single status or service.  All ids
and texts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import duckdb
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tailwag.plans import reports
from tests.helpers import assert_same
from tailwag import schemas
from tests.rows import booking, bookings_df

OTHER_TABLES = re.compile(r"\b(walkers|owners|pets|services|demand_requests|price_requests)\b")


def _bookings_and_reviews_only() -> list[str]:
    return sorted(name[:-4].lower() for name in dir(reports)
                  if name.endswith("_SQL") and not OTHER_TABLES.search(getattr(reports, name)))


QUERIES = _bookings_and_reviews_only()
DAYS = ["2024-01-31", "2024-02-29", "2024-03-01", "2024-03-30", "2024-03-31", "2024-04-01", "2024-04-15"]
TIMES = ["00:00", "06:00", "08:15", "12:00", "12:00:01", "19:45", "20:59", "23:30"]

one_booking = st.fixed_dictionaries({
    "when": st.builds(lambda d, t: f"{d} {t}", st.sampled_from(DAYS), st.sampled_from(TIMES)),
    "status": st.sampled_from(["completed", "completed", "cancelled", "no_show"]),
    "service": st.sampled_from(["walk_30", "walk_60", "drop_in", "overnight"]),
    "zip_code": st.sampled_from(["01234", "07104", None]),
    "walker": st.sampled_from(["W1", "W2", None]),
    "surge": st.sampled_from(["0.8500", "1.0000", "1.1873", "1.3500"]),
    "pet": st.sampled_from(["P1", "P2", None]),
    "client": st.sampled_from(["C1", "C2", "C3"]),
    "copies": st.integers(1, 3),
})


one_review = st.fixed_dictionaries({
    "booking": st.integers(0, 16),
    "rating": st.sampled_from([1, 2, 3, 4, 5, 5, None]),
    "label": st.sampled_from(["positive", "neutral", "negative", None]),
    "walker": st.sampled_from(["W1", "W2", None]),
    "hours_later": st.sampled_from([1, 24, 72, 73, 500]),
    "copies": st.integers(1, 2),
})


def test_every_bookings_report_is_checked():
    assert {"booking_summary", "repeat_booking_rate", "walker_utilisation", "correlation_matrix",
            "review_kpis", "review_posting_delay"} <= set(QUERIES)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(one_booking, min_size=1, max_size=14), st.lists(one_review, max_size=8))
def test_random_bookings_match_reference_sql(spark, data, review_data):
    rows = []
    for i, b in enumerate(data):
        copies = b.pop("copies")
        rows += [booking(f"B{i:02d}", **b)] * copies
    visit = {r[0]: r[5] for r in rows}
    reviews = []
    for j, r in enumerate(review_data):
        bid = f"B{r['booking']:02d}"
        posted = visit.get(bid, dt.datetime(2024, 3, 1, 12)) + dt.timedelta(hours=r["hours_later"])
        reviews += [(f"R{j:02d}", bid, "C1", r["walker"], r["rating"], "made-up review text",
                     r["label"], posted)] * r["copies"]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bookings_df(spark, rows).repartition(3).write.parquet(os.path.join(folder, "bookings.parquet"))
    spark.createDataFrame(reviews, schemas.REVIEWS).repartition(2).write.parquet(os.path.join(folder, "reviews.parquet"))
    con = duckdb.connect()
    for t in ("bookings", "reviews"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet', union_by_name=true)")
    for q in QUERIES:
        try:
            assert_same(getattr(reports, q)(spark, folder), con, getattr(reports, q.upper() + "_SQL"))
        except AssertionError as e:
            raise AssertionError(f"{q}: {e}") from e
