"""Jobs give the same results over the curated folder (no de-duplication) as over the raw export."""

from __future__ import annotations

from tailwag.plans import ingest, inputs, profiles, reports
from tests.helpers import normalise


def test_curated_folder_reads_like_the_export(spark, sf0001):
    ingest.ingest_bookings(spark, sf0001)
    ingest.ingest_reviews(spark, sf0001)
    ingest.ingest_profiles(spark, sf0001)
    curated = ingest.curated_dir(spark, sf0001)
    assert inputs.is_curated(spark, curated) and not inputs.is_curated(spark, sf0001)
    for job in (reports.booking_summary, reports.table_overview, reports.review_kpis, profiles.walker_performance):
        assert normalise(job(spark, curated).collect()) == normalise(job(spark, sf0001).collect())


def test_ingest_output_is_distinct_and_complete(spark, odd_dir):
    out = ingest.ingest_bookings(spark, odd_dir)
    raw = inputs.raw(spark, odd_dir, "bookings")
    assert out.count() == out.select("booking_id").distinct().count() == raw.select("booking_id").distinct().count()
    first = normalise(out.collect())
    again = ingest.ingest_bookings(spark, odd_dir)
    assert normalise(again.collect()) == first
