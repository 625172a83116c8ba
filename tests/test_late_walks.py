"""Late-walk alerts over several runs of the stream.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tailwag import schemas
from tailwag.streaming.bookings import export_stream
from tailwag.streaming.late_walks import late_walk_alerts_stream, reported
from tests.rows import booking, bookings_df


def ping(gps_id, booking_id, when):
    return (gps_id, booking_id, "W01", None, None, None, None, dt.datetime.fromisoformat(when), 0)


def test_each_late_walk_is_reported_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folders = {name: os.path.join(base, name) for name in ("bookings", "gps_traces", "alerts", "progress")}

    def run(number, bookings, pings):
        bookings_df(spark, bookings).coalesce(1).write.parquet(f"{folders['bookings']}/{number}")
        spark.createDataFrame(pings, schemas.GPS_TRACES).coalesce(1).write.parquet(f"{folders['gps_traces']}/{number}")
        late_walk_alerts_stream(
            spark, export_stream(spark, folders["bookings"] + "/*"), export_stream(spark, folders["gps_traces"] + "/*", table="gps_traces"),
            folders["alerts"], folders["progress"])
        found = reported(spark, folders["alerts"]).collect()
        return sorted((r["booking_id"], str(r["due_at"])[11:16]) for r in found)

    first = run(1, [
        booking("ON_TIME", "2024-12-01 08:00"), booking("AT_START", "2024-12-01 08:00"), booking("AT_LIMIT", "2024-12-01 08:00"),
        booking("TOO_LATE", "2024-12-01 08:00"), booking("TOO_EARLY", "2024-12-01 08:00"), booking("SILENT", "2024-12-01 08:00", walker=None),
        booking("SILENT", "2024-12-01 08:00", walker=None), booking("NO_WALK", "2024-12-01 08:00", service="drop_in"),
        booking("CANCELLED", "2024-12-01 08:00", status="cancelled"), booking("OLD", "2024-11-26 08:00"),
        booking("WAITING", "2024-12-01 12:00")],
        [ping("G1", "ON_TIME", "2024-12-01 08:04"), ping("G1", "ON_TIME", "2024-12-01 08:04"), ping("G2", "AT_START", "2024-12-01 08:00"),
         ping("G3", "AT_LIMIT", "2024-12-01 08:10"), ping("G4", "TOO_LATE", "2024-12-01 08:10:00.000001"),
         ping("G5", "TOO_EARLY", "2024-12-01 07:59"), ping("G6", "UNKNOWN", "2024-12-01 12:00")])
    late = [("SILENT", "08:10"), ("TOO_EARLY", "08:10"), ("TOO_LATE", "08:10")]
    assert first == late
    # The waiting walk's ping and a copy of the walk arrive after a restart; another walk stays silent.
    second = run(2, [booking("WAITING", "2024-12-01 12:00"), booking("LAST", "2024-12-01 13:00"), booking("NEXT_DAY", "2024-12-02 09:00")],
                 [ping("G7", "WAITING", "2024-12-01 12:05"), ping("G8", "NEXT_DAY", "2024-12-02 09:00")])
    assert second == sorted([*late, ("LAST", "13:10")])
    assert run(3, [booking("DAY_3", "2024-12-03 09:00")], [ping("G9", "DAY_3", "2024-12-03 09:00")]) == second
