"""Report edge cases: empty inputs, constants, histogram edges, walkers without bookings."""

from __future__ import annotations

from tailwag.operators import reports as rp
from tailwag.operators import stats as st
from tailwag.operators import walkers as wk
from tailwag.operators.enrich import list_bookings
from tests.rows import booking, bookings_df, walkers_df


def test_summary_of_empty_table_is_nulls(spark):
    row = rp.booking_summary(bookings_df(spark, [])).first()
    assert row["total_bookings"] == 0 and row["completion_rate_pct"] is None
    assert row["avg_surge"] is None and row["monthly_revenue"] is None


def test_summary_without_completed_rows_has_no_month_map(spark):
    row = rp.booking_summary(bookings_df(spark, [booking("B1", "2024-03-01 10:00", status="cancelled")])).first()
    assert row["total_bookings"] == 1 and row["completed_bookings"] == 0 and row["monthly_revenue"] is None


def test_summary_without_peak_rows(spark):
    rows = [booking("B1", "2024-03-01 12:00", surge="1.1000"), booking("B2", "2024-03-02 12:00", surge="1.2000")]
    row = rp.booking_summary(bookings_df(spark, rows)).first()
    assert row["peak_avg_price"] is None and row["offpeak_avg_price"] == 18.4
    assert row["avg_surge"] == 1.15 and row["revenue_lift_vs_flat_pct"] == 15.0
    assert row["monthly_revenue"] == {"2024-03": 36.8}


def test_recent_months_keep_the_latest_six(spark):
    rows = [booking(f"B{m}", f"2024-{m:02d}-01 08:00") for m in range(1, 10)]
    row = rp.booking_summary(bookings_df(spark, rows)).first()
    assert sorted(row["monthly_revenue"]) == [f"2024-{m:02d}" for m in range(4, 10)]


def test_constant_measure_correlation_is_null(spark):
    rows = [booking(f"B{i}", f"2024-03-0{i} 12:00", surge=f"1.{i}000") for i in range(1, 5)]
    out = {(r[0], r[1]): r[2] for r in st.correlation_matrix(bookings_df(spark, rows)).collect()}
    assert out[("hour_of_day", "surge_multiplier")] is None
    assert out[("surge_multiplier", "surge_multiplier")] == 1.0
    assert out[("hour_of_day", "hour_of_day")] is None


def test_histogram_edges(spark):
    # 0.8500 .. 1.1500: width 0.0100; 0.8600 is an inner edge and goes to bin 1.
    surges = ["0.8500", "0.8600", "0.8599", "1.1500"]
    rows = [booking(f"B{i}", "2024-03-01 12:00", surge=s) for i, s in enumerate(surges)]
    out = {r["bin"]: r["bookings"] for r in st.surge_histogram(bookings_df(spark, rows)).collect()}
    assert len(out) == 30 and out[0] == 2 and out[1] == 1 and out[29] == 1


def test_histogram_of_one_value(spark):
    rows = [booking("B1", "2024-03-01 12:00", surge="1.0000")]
    out = st.surge_histogram(bookings_df(spark, rows)).orderBy("bin").collect()
    assert out[0]["lower"] == 0.5 and out[-1]["upper"] == 1.5 and sum(r["bookings"] for r in out) == 1


def test_walker_without_bookings(spark):
    b = bookings_df(spark, [booking("B1", "2024-03-01 12:00", walker="W01"),
                            booking("B2", "2024-03-01 12:00", walker=None)])
    w = walkers_df(spark, [("W01", "Ana Ruiz", "01234", 4.4, 10), ("W02", "Bo Li", "01234", None, 3)])
    perf = {r["walker_id"]: r for r in wk.walker_performance(b, w).collect()}
    assert list(perf) == ["W01"] and perf["W01"]["low_rating"] is True
    totals = {r["user_id"]: r["total_walks"] for r in wk.walker_total_walks(b, w).collect()}
    assert totals == {"W01": 1, "W02": 0}


def test_leaderboard_nulls_last(spark):
    w = walkers_df(spark, [("W01", " Ana Ruiz", "01234", 4.8, None), ("W02", "Bo Li", "01234", None, 5),
                           ("W03", "Cy", "01234", 4.9, 5), ("W04", "Di", "01234", 4.1, 0)])
    out = {r["user_id"]: r for r in wk.walker_leaderboard(w).collect()}
    assert [out[u]["position"] for u in ("W02", "W03", "W04", "W01")] == [1, 2, 3, 4]
    assert out["W01"]["pct_of_leader"] is None and out["W01"]["high_rating"] is True
    assert out["W01"]["first_name"] == "Ana" and out["W02"]["high_rating"] is False
    assert out["W04"]["pct_of_leader"] == 0.0


def test_list_bookings_limit_rules(spark):
    rows = [booking(f"B{i}", "2024-03-01 12:00") for i in range(5)] + [booking("B9", "2024-03-02 12:00", "cancelled")]
    b = bookings_df(spark, rows)
    out = list_bookings(b, None, 3).collect()
    assert [r["booking_id"] for r in out] == ["B9", "B0", "B1"] and {r["returned"] for r in out} == {3}
    assert list_bookings(b, "cancelled", 50).count() == 1
    assert list_bookings(b, "", 50).count() == 6
    assert list_bookings(b, None, 0).count() == 0 and list_bookings(b, None, 501).count() == 0


def test_assign_walkers_pools(spark):
    b = bookings_df(spark, [booking(f"B{i}", "2024-03-01 12:00", zip_code=z)
                            for i, z in enumerate(["01234", "01234", "09999", None, "01234"])])
    w = walkers_df(spark, [("W01", "A", "01234", 4.5, 1), ("W02", "B", "01234", 4.5, 1),
                           ("W03", "C", "05555", 4.5, 1), ("W04", "D", None, 4.5, 1)])
    out = {r["booking_id"]: r for r in wk.assign_walkers(b, w).collect()}
    for i in (0, 1, 4):
        assert out[f"B{i}"]["same_area"] is True and out[f"B{i}"]["assigned_walker_id"] in ("W01", "W02")
    for i in (2, 3):
        assert out[f"B{i}"]["same_area"] is False and out[f"B{i}"]["assigned_walker_id"] is not None
    again = {r["booking_id"]: r["assigned_walker_id"] for r in wk.assign_walkers(b.repartition(3), w).collect()}
    assert again == {k: v["assigned_walker_id"] for k, v in out.items()}


def test_histogram_of_nothing_has_no_rows(spark):
    assert st.surge_histogram(bookings_df(spark, [booking("B1", "2024-03-01 12:00", status="cancelled")])).count() == 0


def test_describe_of_nothing(spark):
    out = st.describe(bookings_df(spark, []), {"final_price": 2}).first()
    assert out["count"] == 0 and out["mean"] is None and out["median"] is None and out["std"] is None


def test_repeat_window_bounds(spark):
    rows = [
        # C01: first completed at noon; the only other booking is 30 days later to the second (counts).
        booking("B01", "2024-03-01 12:00", client="C01"),
        booking("B02", "2024-03-31 12:00", status="cancelled", client="C01"),
        # C02: the other booking is one second past 30 days (does not count).
        booking("B03", "2024-03-01 12:00", client="C02", service="walk_60"),
        booking("B04", "2024-03-31 12:00:01", client="C02"),
        # C03: an earlier cancelled booking does not count; a second booking at the same time as the first does.
        booking("B05", "2024-02-01 09:00", status="cancelled", client="C03"),
        booking("B06", "2024-03-01 09:00", client="C03"),
        booking("B07", "2024-03-01 09:00", client="C03", service="drop_in"),
        # C04: never completed, so not counted.
        booking("B08", "2024-03-01 09:00", status="no_show", client="C04"),
    ]
    got = {r["first_service"]: (r["clients"], r["repeat_clients"], r["repeat_pct"])
           for r in rp.repeat_booking_rate(bookings_df(spark, rows)).collect()}
    # C03's first completed booking is B06 (same time as B07, lower id), a 30-minute walk.
    assert got == {"walk_30": (2, 2, 100.0), "walk_60": (1, 0, 0.0)}


def test_walker_utilisation_days(spark):
    rows = [booking(f"B{i:02d}", f"2024-03-01 {8 + i:02d}:00", service="walk_60") for i in range(8)]
    rows += [
        booking("B20", "2024-03-01 18:00", service="drop_in"),
        booking("B21", "2024-03-01 19:00", status="cancelled", service="walk_60"),
        booking("B22", "2024-03-01 20:00", service="overnight"),
        booking("B23", "2024-03-02 20:00", service="overnight", status="no_show"),
        booking("B24", "2024-03-02 10:00", walker=None),
    ]
    got = {(r["walker_id"], str(r["date"])): tuple(r)[2:]
           for r in rp.walker_utilisation(bookings_df(spark, rows)).collect()}
    assert got == {("W01", "2024-03-01"): (9, 500, 1, 104.2, True),
                   ("W01", "2024-03-02"): (0, 0, 1, 0.0, False)}


def test_pet_energy_mix_unknown_pets(spark):
    from tailwag import schemas
    pets = spark.createDataFrame([("P01", "O01", "Rex", "mixed", 30, "high", 3.0),
                                  ("P02", "O01", "Ivy", "mixed", 12, None, 5.0)], schemas.PETS)
    rows = [booking("B01", "2024-03-01 10:00", pet="P01", surge="1.2000"),
            booking("B02", "2024-03-01 11:00", pet="P01", surge="1.3000"),
            booking("B03", "2024-03-01 12:00", pet="P02"),
            booking("B04", "2024-03-01 13:00", pet=None),
            booking("B05", "2024-03-01 14:00", pet="P99", service="walk_60"),
            booking("B06", "2024-03-01 15:00", pet="P01", status="cancelled")]
    got = {(r["energy"], r["service_type"]): (r["bookings"], r["share_pct"], r["avg_surge"], r["avg_price"])
           for r in rp.pet_energy_mix(bookings_df(spark, rows), pets).collect()}
    assert got == {("high", "walk_30"): (2, 100.0, 1.25, 20.0),
                   (None, "walk_30"): (2, 66.7, 1.0, 16.0),
                   (None, "walk_60"): (1, 33.3, 1.0, 24.0)}


def test_surge_tier_bounds(spark):
    rows = [booking("B1", "2024-03-01 10:00", surge="1.2500"), booking("B2", "2024-03-01 11:00", surge="1.2499"),
            booking("B3", "2024-03-01 12:00", surge="1.1000"), booking("B4", "2024-03-01 13:00", surge="1.0999"),
            booking("B5", "2024-03-01 14:00", surge="1.3500", status="cancelled")]
    got = {r["tier"]: (r["bookings"], r["revenue"]) for r in rp.surge_tier_revenue(bookings_df(spark, rows)).collect()}
    # walk_30 at 16.00: 20.00, 20.00 (19.9984), 17.60, 17.60 (17.5984).
    assert got == {"high": (1, 20.0), "medium": (2, 37.6), "standard": (1, 17.6)}
