"""Location traces, schedules and cohorts against answers worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tailwag import schemas
from tailwag.operators.schedules import client_cohort_retention, walker_schedule_conflicts
from tailwag.operators.traces import walk_route_summary, walk_trace_audit
from tailwag.operators.bookings import trackable_walks
from tailwag.plans import pricing, scoring
from tailwag.sources.ingest import curate_gps_traces

from tests.rows import booking, bookings_df


def ping(gps_id: str, booking_id: str, index: int, lat=40.0, lng=0.0, speed=3.0, heading=90.0, minute=None) -> tuple:
    at = dt.datetime(2024, 12, 1, 8) + dt.timedelta(minutes=2 * index if minute is None else minute)
    return (gps_id, booking_id, "W01", lat, lng, speed, heading, at, index)


def pings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.GPS_TRACES)


def test_audit_finds_missing_pings_and_longest_gap(spark):
    walks = trackable_walks(bookings_df(spark, [booking(b, "2024-12-01 08:00") for b in ("B1", "B2", "B3")]))
    sent = [ping(f"G{i}", "B1", i) for i in (0, 1, 5, 6, 14, 15, 99)]  # 15 pings are due, numbered from 0
    sent += [ping("G0", "B1", 0), ping("G77", "B1", 5)]  # a repeated row, and a ping sent again
    sent += [ping(f"H{i}", "B2", i) for i in range(15)]
    found = {r.booking_id: tuple(r)[4:] for r in walk_trace_audit(walks, pings_df(spark, sent)).collect()}
    assert found["B1"] == (5, 10, 7, pytest.approx(100 / 3), "partial")
    assert found["B2"] == (15, 0, 0, 100.0, "complete")
    assert found["B3"] == (0, 15, 15, 0.0, "none")


def test_route_skips_points_without_a_position(spark):
    nan = float("nan")
    sent = [ping("G1", "B1", 0), ping("G2", "B1", 1, lat=999.0), ping("G3", "B1", 2, lat=41.0, speed=-1.0),
            ping("G4", "B1", 2, lat=50.0), ping("G5", "B1", 3, lat=None, lng=None), ping("G6", "B1", 4, lat=nan),
            ping("G7", "B2", 7, speed=None), ping("G8", "B3", 1, lat=999.0)]
    found = {r.booking_id: tuple(r)[1:] for r in walk_route_summary(pings_df(spark, sent)).collect()}
    assert found == {"B1": (2, pytest.approx(111.1949, abs=1e-3), 4.0, 3.0), "B2": (1, 0.0, 0.0, None)}


def test_faulty_pings_are_kept_apart_with_a_reason(spark):
    nan = float("nan")
    sent = [ping("G1", "B1", 0), ping("G1", "B1", 0), ping("G2", "B1", 1, lat=999.0, lng=999.0), ping("G3", "B1", 2, speed=nan),
            ping("G4", "B1", 3, heading=360.0), ping("G5", "B1", -1), ping("G6", "B1", 4, lat=None, lng=None, speed=None, heading=None)]
    valid, faulty = curate_gps_traces(pings_df(spark, sent))
    assert sorted(r.gps_id for r in valid.collect()) == ["G1", "G6"]
    assert {r.gps_id: r.reject_reason for r in faulty.collect()} == {
        "G2": "lat", "G3": "speed_mph", "G4": "heading_deg", "G5": "ping_index"}


def test_conflicts_count_every_meeting_once(spark):
    rows = [booking("B1", "2024-01-01 08:00", service="walk_60"), booking("B2", "2024-01-01 08:30"), booking("B3", "2024-01-01 09:00"),
            booking("B4", "2024-01-01 20:00", service="overnight"), booking("B5", "2024-01-01 22:00", service="overnight"),
            booking("B6", "2024-01-02 07:30"), booking("B7", "2024-01-02 09:45", status="no_show"),
            booking("B8", "2024-01-01 08:00", status="cancelled"), booking("B9", "2024-01-01 08:00", walker=None),
            booking("C1", "2024-01-01 08:00", walker="W02")]
    found = {r.booking_id: r.conflicts for r in walker_schedule_conflicts(bookings_df(spark, rows)).collect()}
    # B2 ends as B3 starts; the nights meet before and after midnight but count once.
    assert found == {"B1": 1, "B2": 1, "B4": 2, "B5": 3, "B6": 2, "B7": 1}


def test_conflicts_of_a_busy_walker_equal_all_pairs(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [booking(f"B{i:03d}", str(start + dt.timedelta(minutes=15 * (i * 37 % 300))),
                    service=("walk_30", "overnight", "walk_60", "drop_in")[i % 4]) for i in range(240)]
    spans = {r[0]: (r[5], r[5] + dt.timedelta(minutes=r[6])) for r in rows}
    want = {a: n for a, (s, e) in spans.items() if (n := sum(s < f and t < e for b, (t, f) in spans.items() if a != b))}
    assert {r.booking_id: r.conflicts for r in walker_schedule_conflicts(bookings_df(spark, rows)).collect()} == want


def test_cohorts_fill_months_without_activity(spark):
    rows = [booking("B1", "2023-11-05 08:00", client="C1"), booking("B2", "2023-11-06 08:00", client="C2"),
            booking("B3", "2024-01-05 08:00", client="C1"), booking("B4", "2024-01-06 08:00", client="C1"),
            booking("B5", "2024-01-07 08:00", client="C3"), booking("B6", "2023-10-01 08:00", client="C3", status="cancelled")]
    found = sorted(map(tuple, client_cohort_retention(bookings_df(spark, rows)).collect()))
    assert found == [("2023-11", 0, 2, 2, 100.0, 32.0), ("2023-11", 1, 2, 0, 0.0, 0.0), ("2023-11", 2, 2, 1, 50.0, 32.0),
                     ("2024-01", 0, 1, 1, 100.0, 16.0)]


def test_saved_surge_model_prices_bookings_and_only_valid_requests(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made = [booking(f"B{i:03d}", f"2024-{1 + i % 9:02d}-{1 + i % 27:02d} {6 + i % 14:02d}:15", surge=f"1.{i * 7 % 35:02d}00",
                    service=("walk_30", "walk_60", "drop_in")[i % 3]) for i in range(90)]
    bookings_df(spark, made).write.parquet(f"{folder}/bookings.parquet")
    spark.createDataFrame([("walk_30", 16, 30, "Walk")], "service_type string, base_price int, duration_min int, label string").selectExpr(
        "service_type", "cast(base_price as decimal(12,2)) base_price", "duration_min", "label").write.parquet(f"{folder}/services.parquet")
    spark.createDataFrame([(1, 8, 0, 4, "walk_30", 2), (2, 99, 0, 4, "walk_30", 2), (3, None, 0, 4, None, None)],
                          schemas.PRICE_REQUESTS).write.parquet(f"{folder}/price_requests.parquet")
    features = pricing.pricing_feature_table(spark, folder)
    assert "rangepartitioning" not in features._jdf.queryExecution().toString()
    pricing.train_pricing_model(spark, folder)
    priced = scoring.reprice_bookings(spark, folder).collect()
    assert len(priced) == 90
    for r in priced:
        assert 0.85 <= r.model_surge <= 1.35 and abs(r.model_price - r.base_price * r.model_surge) < 0.00501
        assert r.price_change == pytest.approx(r.model_price - r.charged_price, abs=1e-9)
    asked = {r.request_id: r for r in scoring.score_price_requests(spark, folder).collect()}
    assert asked[1].final_price and [asked[i].final_price for i in (2, 3)] == [None, None] and not asked[2].valid
