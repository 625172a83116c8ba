"""Jobs over exports that change, come as folders or CSV, or hold hardly any rows.  All rows are made up."""

from __future__ import annotations

import tempfile

import pytest

from tailwag.models import demand as dm
from tailwag.operators.reports import booking_summary, repeat_booking_rate, review_posting_delay
from tailwag.operators.slots import hourly_slot_counts
from tailwag.operators.stats import correlation_matrix
from tailwag.plans import artifacts, pricing, reports, streams
from tailwag.sources.tables import FORMAT_SETTING

from tests.rows import booking, bookings_df


def _rows(start: int, count: int) -> list[tuple]:
    return [booking(f"B{i:04d}", f"2024-{1 + i % 9:02d}-{1 + i % 27:02d} {6 + i % 14:02d}:15", surge=f"1.{i * 7 % 35:02d}00",
                    service=("walk_30", "walk_60", "drop_in")[i % 3], status="completed" if i % 5 else "cancelled")
            for i in range(start, start + count)]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(got, want) -> bool:
    return sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_streams_follow_folders_added_and_replaced_files(spark, folder):
    table = f"{folder}/bookings.parquet"
    first, second, other = _rows(0, 30), _rows(20, 30), _rows(100, 12)
    bookings_df(spark, first).write.parquet(table)
    assert _same(streams.slot_counts_stream(spark, folder), hourly_slot_counts(bookings_df(spark, first)))
    bookings_df(spark, second).write.mode("append").parquet(table)
    both = bookings_df(spark, first + second).dropDuplicates(["booking_id"])
    assert _same(streams.slot_counts_stream(spark, folder), hourly_slot_counts(both))
    assert _same(streams.slot_counts_stream(spark, folder), hourly_slot_counts(both))
    bookings_df(spark, other).write.mode("overwrite").parquet(table)
    assert _same(streams.slot_counts_stream(spark, folder), hourly_slot_counts(bookings_df(spark, other)))
    assert _same(streams.booking_summary_stream(spark, folder), booking_summary(bookings_df(spark, other)))


def test_models_follow_a_changed_export(spark, folder):
    table = f"{folder}/bookings.parquet"
    bookings_df(spark, _rows(0, 120)).write.parquet(table)
    before = pricing.train_pricing_model(spark, folder).first()
    old = pricing.ridge_surge_coefficients(spark, folder).collect()
    bookings_df(spark, _rows(300, 60)).write.mode("overwrite").parquet(table)
    assert artifacts.saved_model(spark, folder, "pricing") is not None  # scoring keeps the saved model
    assert artifacts.saved_model(spark, folder, "pricing", current=True) is None
    assert pricing.ridge_surge_coefficients(spark, folder).collect() != old
    after = pricing.train_pricing_model(spark, folder).first()
    assert (before.train_rows, after.train_rows) == (76, 38)
    assert pricing.pricing_row_split(spark, folder, frac=0.5).where("split = 'train'").count() == 24


def test_no_training_rows_give_nulls(spark, folder):
    bookings_df(spark, _rows(1, 1)).write.parquet(f"{folder}/bookings.parquet")
    row = pricing.train_pricing_model(spark, folder).first()
    assert row.train_rows == 0 and row.test_rows == 1 and row.mae is None and row.baseline_mae is None


def test_csv_export_gives_the_same_report(spark, folder):
    rows = bookings_df(spark, _rows(0, 40)).coalesce(1)
    rows.write.parquet(f"{folder}/bookings.parquet")
    rows.write.option("header", True).csv(f"{folder}/bookings.csv")
    want = reports.zip_demand_share(spark, folder).collect()
    spark.conf.set(FORMAT_SETTING, "csv")
    try:
        got = reports.zip_demand_share(spark, folder).collect()
    finally:
        spark.conf.unset(FORMAT_SETTING)
    assert got == want and got[0]["zip"] == "01234"


def test_demand_model_does_not_depend_on_partitioning(spark):
    from tailwag import config

    rows = [tuple([i % 9, *(float((i * (k + 3)) % 11) for k in range(len(config.DEMAND_FEATURES)))]) for i in range(300)]
    table = spark.createDataFrame(rows, [dm.LABEL, *config.DEMAND_FEATURES])
    trees = {dm.fit_demand(t, trees=3).stages[-1].toDebugString.split("\n", 1)[1] for t in (table.repartition(7), table.coalesce(1))}
    assert len(trees) == 1


def test_correlations_stay_within_one(spark):
    found = correlation_matrix(bookings_df(spark, _rows(0, 200))).where("corr is not null").collect()
    assert found and all(-1 <= r["corr"] <= 1 for r in found)


def test_busy_client_books_again(spark):
    made = [booking("B1", "2024-01-01 08:00"), booking("B2", "2024-01-01 08:00", status="cancelled"), booking("B3", "2024-01-01 09:00", client="C2"),
            booking("B4", "2024-03-01 09:00", client="C2")]
    row = repeat_booking_rate(bookings_df(spark, made)).first()
    assert (row.clients, row.repeat_clients) == (2, 1)


def test_review_delay_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = "select 'R1' review_id, 'B1' booking_id, timestamp_ntz'2024-03-11 10:30:00' posted_at"
        visit = "select 'B1' booking_id, 'walk_30' service_type, timestamp_ntz'2024-03-08 10:00:00' scheduled_at"
        row = review_posting_delay(spark.sql(times), spark.sql(visit)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.avg_delay_hours == pytest.approx(72.5) and row.late == 1
