"""Slots, priors, positions, splits and folds on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tailwag.operators.features import pricing_feature_table, pricing_groups
from tailwag.operators.positions import with_row_index
from tailwag.operators.slots import dense_demand_slots, demand_prior, zip_hour_demand
from tailwag.operators.splits import comes_before, demand_date_split, fold_bounds, fold_of, keys_at, rows_by_date
from tests.rows import booking, bookings_df


def test_dense_slots_drop_off_hours_and_fill_empty_days(spark):
    rows = [booking("B1", "2024-01-01 05:00"), booking("B2", "2024-01-03 21:00"),
            booking("B3", "2024-01-01 08:15"), booking("B4", "2024-01-01 08:30"),
            booking("B5", "2024-01-02 09:00", status="cancelled")]
    slots = dense_demand_slots(bookings_df(spark, rows))
    got = {(r["date"], r["hour_of_day"]): r["booking_count"] for r in slots.collect()}
    assert len(got) == 3 * 15
    assert sum(got.values()) == 2
    assert got[(dt.date(2024, 1, 1), 8)] == 2
    assert all(v == 0 for (d, _), v in got.items() if d == dt.date(2024, 1, 2))


def test_dense_slots_read_the_bookings_once(spark):
    rows = [booking("B1", "2024-01-01 05:00"), booking("B2", "2024-02-03 07:00"), booking("B3", "2024-02-03 07:45")]
    slots = dense_demand_slots(bookings_df(spark, rows))
    assert slots._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert slots.count() == 34 * 15
    assert [tuple(r) for r in slots.where("booking_count > 0").collect()] == [(dt.date(2024, 2, 3), 7, 2)]
    assert dense_demand_slots(bookings_df(spark, rows).limit(0)).isEmpty()


def test_prior_weights_back_to_in_hours_count(spark):
    rows = [booking(f"B{i}", f"2024-01-{1 + i % 9:02d} {6 + i % 15:02d}:00") for i in range(60)]
    slots = dense_demand_slots(bookings_df(spark, rows))
    prior = demand_prior(slots)
    per = slots.groupBy("hour_of_day", F.weekday("date").alias("day_of_week")).count()
    total = prior.join(per, ["hour_of_day", "day_of_week"]).agg(
        F.sum(F.col("hist_avg_bookings") * F.col("count"))).first()[0]
    assert round(total, 9) == 60


def test_zip_hour_demand_counts_itself_and_null_zip_is_one(spark):
    rows = [booking("B1", "2024-01-01 08:00", zip_code="01234"), booking("B2", "2024-01-01 08:45", zip_code="01234"),
            booking("B3", "2024-01-01 08:00", zip_code=None), booking("B4", "2024-01-01 08:30", zip_code=None),
            booking("B5", "2024-01-01 08:00", zip_code="1234")]
    got = {r["booking_id"]: r["zip_hour_demand"] for r in zip_hour_demand(bookings_df(spark, rows)).collect()}
    assert got == {"B1": 2, "B2": 2, "B3": 1, "B4": 1, "B5": 1}


def test_row_index_is_exact_and_partition_independent(spark):
    rows = [(f"B{i:03d}", dt.datetime(2024, 1, 1 + (i % 3), 8, 0)) for i in range(50)]
    df = spark.createDataFrame(rows, "booking_id string, scheduled_at timestamp_ntz")
    order = [F.col("scheduled_at"), F.col("booking_id")]
    expect = {b: i for i, (b, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 3, 7):
        got = {r["booking_id"]: r["row_index"] for r in with_row_index(df.repartition(parts), order,
                                                                        partitions=parts).collect()}
        assert got == expect


def test_date_split_cut_index(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), h, 0) for i in range(10) for h in range(6, 21)]
    slots = spark.createDataFrame(rows, "date date, hour_of_day int, booking_count bigint")
    out = demand_date_split(slots)
    assert out.select("cut_date").distinct().first()[0] == dt.date(2024, 1, 9)
    assert out.where("split = 'train'").count() == 8 * 15


def test_folds_of_twenty_rows(spark):
    assert [s for _, s, _ in fold_bounds(20)] == [5, 8, 11, 14, 17]
    df = spark.range(20).withColumn("f", fold_of(F.col("id"), 20))
    got = [r["f"] for r in df.orderBy("id").collect()]
    assert got == [None] * 5 + [0] * 3 + [1] * 3 + [2] * 3 + [3] * 3 + [4] * 3


def test_first_test_booking_splits_as_positions_do(spark):
    """Many bookings share a time and a date, so the cut lies between equal times."""
    rows = [booking(f"B{i:02d}", f"2024-01-0{1 + i % 3} 08:00") for i in range(40)]
    df = bookings_df(spark, rows).select("booking_id", "scheduled_at")
    by_date = rows_by_date(df)
    order = [r["booking_id"] for r in sorted(df.collect(), key=lambda r: (r["scheduled_at"], r["booking_id"]))]
    keys = keys_at(df.where, by_date, {0, 13, 14, 32, 40})
    assert sorted(keys) == [0, 13, 14, 32]
    for i in (0, 13, 14, 32, 40):
        assert sorted(r["booking_id"] for r in df.where(comes_before(keys.get(i))).collect()) == sorted(order[:i])


def test_grouped_bookings_keep_features_counts_and_surge(spark):
    rows = [booking(f"B{i:02d}", f"2024-01-0{1 + i % 2} {8 + i % 3:02d}:00", zip_code=None if i % 5 == 0 else "01234") for i in range(30)]
    df = bookings_df(spark, rows)
    groups = pricing_groups(df, F.lit("train"))
    features = ["zip_hour_demand", "hour_of_day", "day_of_week"]
    expect = pricing_feature_table(df).groupBy(*features).agg(F.count("*").alias("n"), F.round(F.sum("surge_multiplier"), 4).alias("total"))
    got = groups.groupBy(*features).agg(F.sum("n").alias("n"), F.sum("total").cast("double").alias("total"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
    assert groups.count() < len(rows)
