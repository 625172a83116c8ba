"""The live-walk table stays readable from few folders however many batches arrive.  All pings are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tailwag import schemas
from tailwag.streaming import walks
from tailwag.streaming.bookings import export_stream


def test_versions_are_merged(spark, monkeypatch):
    monkeypatch.setattr(walks, "FAN", 3)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start, rows = dt.datetime(2024, 12, 1, 8), []

    def run(files):
        for i in files:
            new = [(f"G{i}", f"B{i % 4}", "W01", 40.0 + i, 1.0, 2.0, None, start + dt.timedelta(minutes=2 * i), i), (f"H{i}", f"C{i}", None, None, None, None, None, start, 0)]
            rows.extend(new)
            spark.createDataFrame(new, schemas.GPS_TRACES).coalesce(1).write.parquet(f"{base}/pings/{i}")
        stream = export_stream(spark, f"{base}/pings/*", files_per_batch=1, table="gps_traces")
        walks.walk_progress_stream(spark, stream, f"{base}/table", f"{base}/progress")
        return sorted(map(tuple, walks.current_walks(spark, f"{base}/table").collect()))

    def expected():
        return sorted(map(tuple, walks.walk_progress(spark.createDataFrame(rows, schemas.GPS_TRACES)).collect()))

    assert run(range(5)) == expected()
    assert run(range(5, 11)) == expected()  # a restart goes on merging
    assert len(walks._read_now(spark, f"{base}/table")) <= 5
    assert len(os.listdir(f"{base}/table")) < 16  # 11 batches and 4 merges, less what was removed
