"""Every report with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tailwag.plans import ingest, profiles, reports, slots, visits
from tests.helpers import assert_same, duck

CASES = []
for module in (reports, profiles, slots, visits, ingest):
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(module, name[:-4].lower()) and name != "LOAD_CSV_EXPORTS_SQL":  # reads other files
            CASES.append((module, name[:-4].lower()))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_matches_reference_sql(spark, sf001, con, module, query):
    df = getattr(module, query)(spark, sf001)
    assert_same(df, con, getattr(module, query.upper() + "_SQL"))


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_matches_on_odd_tables(spark, odd_dir, odd_con, module, query):
    """Nulls, repeated rows and repeated keys give the same result as the reference SQL."""
    df = getattr(module, query)(spark, odd_dir)
    assert_same(df, odd_con, getattr(module, query.upper() + "_SQL"))


@pytest.mark.parametrize("job,sql", [("slot_counts_stream", slots.HOURLY_SLOT_COUNTS_SQL),
                                     ("booking_summary_stream", reports.BOOKING_SUMMARY_SQL)])
def test_streams_match_batch_reference_sql(spark, sf001, con, job, sql):
    """A stream over the exported files ends with the batch report's result."""
    from tailwag.plans import streams
    assert_same(getattr(streams, job)(spark, sf001), con, sql)
