"""The monthly bookings table: only changed months are rewritten, and a range of months opens only its own files."""

from __future__ import annotations

from tailwag.plans import monthly
from tests.rows import booking, bookings_df


def test_updates_rewrite_changed_months_only(spark, tmp_path):
    path = str(tmp_path / "bookings")
    first = [booking("B1", "2024-01-05 08:00"), booking("B2", "2024-02-05 08:00"), booking("B3", "2024-03-05 08:00", zip_code=None), booking("B4", "2024-04-01 08:00")]
    assert monthly.read_bookings(spark, path).count() == 0
    assert monthly.update_bookings(spark, path, bookings_df(spark, first)) == ["2024-01", "2024-02", "2024-03", "2024-04"]
    before = monthly.month_folders(spark, path)

    # B2 changes, B4 moves to May and leaves its month empty, B5 is new, B3 is delivered as it was.
    second = [booking("B2", "2024-02-05 08:00", "no_show"), booking("B4", "2024-05-01 08:00"), booking("B5", "2024-05-02 08:00"), first[2]]
    assert monthly.update_bookings(spark, path, bookings_df(spark, second)) == ["2024-02", "2024-04", "2024-05"]
    after = monthly.month_folders(spark, path)
    assert after["2024-01"] == before["2024-01"] and after["2024-03"] == before["2024-03"] and "2024-04" not in after
    assert sorted(map(tuple, monthly.read_bookings(spark, path).collect()), key=str) == sorted([first[0], *second], key=str)
    assert monthly.update_bookings(spark, path, bookings_df(spark, second)) == [] and monthly.month_folders(spark, path) == after

    some = monthly.read_bookings(spark, path, "2024-02", "2024-03")
    assert {r.booking_id for r in some.collect()} == {"B2", "B3"} and all("2024-02" in f or "2024-03" in f for f in some.inputFiles())
    report = {r.year_month: (r.bookings, r.revenue, r.rewritten) for r in monthly.month_report(spark, path, ["2024-02"]).collect()}
    assert report == {"2024-01": (1, 16.0, False), "2024-02": (1, 0.0, True), "2024-03": (1, 16.0, False), "2024-05": (2, 32.0, False)}
