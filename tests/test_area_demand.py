"""The weekly forecast of each area, on bookings made up for the test."""

from __future__ import annotations

import datetime

from tailwag.models import areas

MONDAY = datetime.date(2024, 1, 1)
SCHEMA = "zip string, scheduled_at timestamp_ntz"


def _hours(spark, rows):
    at = lambda day, hour: datetime.datetime.combine(MONDAY + datetime.timedelta(day), datetime.time(hour, 30))
    return areas.area_hours(spark.createDataFrame([(z, at(d, h)) for z, d, h in rows], SCHEMA))


def _forecast(hours, first):
    return {(r.zip, (r.date - first).days, r.hour_of_day): r.predicted for r in areas.predict_area_demand(*areas.fit_area_demand(hours, first), first).collect()}


def test_level_times_profile(spark):
    # Ten days, two Mondays to Wednesdays among them.  Area A has three times as many bookings as area B.
    past = [("A", 0, 8), ("A", 7, 8), ("A", 3, 20), ("B", 0, 8), (None, 1, 9), ("A", 1, 5), ("B", 1, 21)]
    first = MONDAY + datetime.timedelta(10)
    got = _forecast(_hours(spark, past), first)
    assert len(got) == 2 * 7 * 15
    monday, thursday = 4, 0  # days after first, a Thursday
    total = 4 / 150
    assert abs(got["A", monday, 8] - 3 / 150 * (3 / 2) / total) < 1e-12
    assert abs(got["A", thursday, 20] - 3 / 150 * (1 / 1) / total) < 1e-12
    assert abs(got["A", monday, 8] - 3 * got["B", monday, 8]) < 1e-12
    assert got["B", 1, 8] == 0 and min(got.values()) == 0
    later = past + [("A", 10, 8), ("C", 12, 9), ("B", 30, 9)]
    assert _forecast(_hours(spark, later), first) == got


def test_no_bookings_before(spark):
    assert _forecast(_hours(spark, [("A", 3, 8)]), MONDAY) == {}
    assert _forecast(_hours(spark, [(None, 3, 8)]), MONDAY) == {}
