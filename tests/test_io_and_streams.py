"""Sources, sinks, ingest and the streaming jobs on hand-made rows."""

from __future__ import annotations

import os
import tempfile


from tailwag import schemas
from tailwag.operators.reports import booking_summary
from tailwag.operators.slots import hourly_slot_counts
from tailwag.sources.ingest import curate_bookings, curate_reviews
from tailwag.sources.sinks import load_prior, save_prior, write_csv
from tailwag.sources.tables import read_csv
from tailwag.streaming import bookings as sb
from tests.rows import booking, bookings_df


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_zip_zeros(spark):
    b = bookings_df(spark, [booking("B1", "2024-03-01 12:00", zip_code="07104"),
                            booking("B2", "2024-03-01 12:00", zip_code=None)])
    out = os.path.join(_scratch(), "b")
    assert write_csv(b, out)
    back = {r["booking_id"]: r["zip"] for r in read_csv(spark, out, schemas.BOOKINGS).collect()}
    assert back == {"B1": "07104", "B2": None}


def test_empty_table_writes_nothing(spark):
    out = os.path.join(_scratch(), "empty")
    assert not write_csv(bookings_df(spark, []), out)
    assert not os.path.exists(out)


def test_prior_round_trip(spark):
    prior = spark.createDataFrame([(8, 0, 1.5), (9, 6, 0.25)], schemas.SURGE_PRIOR)
    out = os.path.join(_scratch(), "prior")
    save_prior(prior, out)
    assert sorted(tuple(r) for r in load_prior(spark, out, schemas.SURGE_PRIOR).collect()) == \
        [(8, 0, 1.5), (9, 6, 0.25)]


def test_ingest_bookings_rejects_and_copies(spark):
    rows = [booking("B1", "2024-03-01 12:00"), booking("B1", "2024-03-01 12:00"),
            booking("B2", "2024-03-01 12:00", status="Completed"),
            booking("B3", "2024-03-01 12:00", service="walk-30"), booking("B4", "2024-03-01 12:00", zip_code=None)]
    valid, rejects = curate_bookings(bookings_df(spark, rows))
    assert sorted(r["booking_id"] for r in valid.collect()) == ["B1", "B4"]
    assert {r["booking_id"]: r["reject_reason"] for r in rejects.collect()} == {"B2": "status", "B3": "service_type"}


def test_ingest_reviews_keeps_text_and_nulls(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 2, 9, 0)
    # Review bodies are made up for the test.
    rows = [("R1", "B1", "C1", None, 5, "  Great\twalk 🐕  ", "positive", t),
            ("R1", "B1", "C1", None, 5, "  Great\twalk 🐕  ", "positive", t),
            ("R2", "B9", "C1", "W1", None, None, None, t), ("R3", "B1", "C1", "W1", 6, "", "positive", t),
            ("R4", "B1", "C1", "W1", 4, "", "Positive", t)]
    valid, rejects = curate_reviews(spark.createDataFrame(rows, schemas.REVIEWS))
    got = {r["review_id"]: r for r in valid.collect()}
    assert sorted(got) == ["R1", "R2"] and got["R1"]["body"] == "  Great\twalk 🐕  "
    assert {r["review_id"]: r["reject_reason"] for r in rejects.collect()} == {"R3": "rating", "R4": "sentiment_label"}


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        bookings_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_slot_counts_stream_matches_batch_and_survives_restart(spark):
    base = _scratch()
    src = os.path.join(base, "incoming")
    os.makedirs(src)
    first = [booking("B1", "2024-03-01 08:00"), booking("B2", "2024-03-01 08:15"), booking("B3", "2024-03-02 09:00")]
    # A copy of B1 and a booking much older than anything seen so far arrive later.
    second = [booking("B1", "2024-03-01 08:00"), booking("B4", "2023-01-05 07:00"),
              booking("B5", "2024-03-01 08:30", status="cancelled")]
    third = [booking("B6", "2024-03-02 09:45"), booking("B4", "2023-01-05 07:00")]
    _write_batches(spark, os.path.join(src, "a"), [first])
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")

    def run():
        stream = sb.export_stream(spark, src + "/*/*", glob="*.parquet", files_per_batch=1)
        sb.slot_counts_stream(spark, stream, out, ck)
        return sorted(tuple(r) for r in sb.current_result(spark, out).collect())

    run()
    _write_batches(spark, os.path.join(src, "b"), [second])
    run()
    _write_batches(spark, os.path.join(src, "c"), [third])
    got = run()
    expect = sorted(tuple(r) for r in hourly_slot_counts(
        bookings_df(spark, first + second + third).dropDuplicates(["booking_id"])).collect())
    assert got == expect
    assert sum(r[2] for r in got) == 5
    # The de-duplication state lives in RocksDB; the checkpoint records the provider for restarts.
    offsets = os.path.join(ck, "offsets")
    with open(os.path.join(offsets, sorted(f for f in os.listdir(offsets) if f.isdigit())[0])) as fh:
        assert sb.ROCKSDB_STATE_PROVIDER in fh.read()


def test_summary_stream_equals_batch(spark):
    base = _scratch()
    src = os.path.join(base, "incoming")
    rows = [booking(f"B{i}", f"2024-0{1 + i % 7}-0{1 + i % 5} {6 + i % 14:02d}:00", surge=f"1.{i:02d}00",
                    status="completed" if i % 4 else "no_show") for i in range(20)]
    _write_batches(spark, src, [rows[:10], rows[8:20]])
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    stream = sb.export_stream(spark, src + "/*", glob="*.parquet", files_per_batch=1)
    sb.booking_summary_stream(spark, stream, out, ck)
    got = sb.current_result(spark, out).first().asDict()
    expect = booking_summary(bookings_df(spark, rows)).first().asDict()
    assert got == expect


def test_sinks_never_replace_foreign_paths(spark):
    import pytest
    base = _scratch()
    foreign = os.path.join(base, "notes")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("not a Spark output")
    b = bookings_df(spark, [booking("B1", "2024-03-01 12:00")])
    with pytest.raises(FileExistsError):
        write_csv(b, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    ours = os.path.join(base, "ours")
    assert write_csv(b, ours) and write_csv(b, ours)
