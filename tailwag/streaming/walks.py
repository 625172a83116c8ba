"""Each walk's latest position and ping count, kept current while location pings arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.streaming.bookings import complete_versions, remove_folder, run_stream


def walk_progress(pings: DataFrame) -> DataFrame:
    """Per booking: distinct ping numbers, time of the last ping, and the latest valid position.

    Every aggregate gives the same result however often a row is seen and in
    whatever order, so copies need no state of their own: the state is one
    small row per booking.
    """
    located = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    age = F.lit("2100-01-01").cast("timestamp_ntz") - F.col("recorded_at")  # smallest for the latest ping
    latest = F.min(F.when(located, F.struct(age.isNull().alias("undated"), age.alias("age"), "gps_id", "lat", "lng")))
    return pings.groupBy("booking_id").agg(
        F.size(F.collect_set("ping_index")).cast("long").alias("pings"), F.max("recorded_at").alias("last_ping_at"),
        latest.alias("latest")).select("booking_id", "pings", "last_ping_at", "latest.lat", "latest.lng")


#: So many versions are merged into one, and so many merged ones again.
FAN = 16


def _read_now(spark: SparkSession, result_path: str) -> list[tuple[int, int, str]]:
    """The complete versions that no merged one holds already, as (first epoch, last epoch, folder)."""
    found = []
    for path in complete_versions(spark, result_path):
        last, level = path.rsplit("/", 1)[1].split("-")[:2]
        width = FAN ** int(level) if len(level) < 8 else 1  # versions without a level have eight digits of their id there
        found.append((int(last) - width + 1, int(last), path))
    return [v for v in found if not any(w[1] - w[0] > v[1] - v[0] and w[0] <= v[0] and v[1] <= w[1] for w in found)]


def _latest(rows: DataFrame) -> DataFrame:
    values = [c for c in rows.columns if c not in ("booking_id", "epoch")]
    return rows.groupBy("booking_id").agg(F.max_by(F.struct(*values), "epoch").alias("now"), F.max("epoch").alias("epoch")).select(
        "booking_id", "now.*", "epoch")


def walk_progress_stream(spark: SparkSession, stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Write, after every batch, the walks that it changed as a new version under ``result_path``.

    Every ``FAN`` versions are merged into one, and every ``FAN`` merged ones
    again, so a read opens few folders however long the stream has run, and
    a row is rewritten only once a level.  What was merged stays for readers
    until the next merge; then the folders of this run are removed.
    """
    made, merged = set(), []

    def write(rows: DataFrame, epoch: int, level: int) -> None:
        path = f"{result_path}/{epoch:010d}-{level}-{uuid.uuid4()}"
        rows.write.parquet(path)
        made.add(path.rsplit("/", 1)[1])

    def on_batch(changed: DataFrame, epoch: int) -> None:
        session = changed.sparkSession
        write(changed.withColumn("epoch", F.lit(epoch).cast("long")), epoch, 0)
        level = 0
        while (epoch + 1) % FAN ** (level + 1) == 0:
            level += 1
        if level:
            parts = [path for first, _, path in _read_now(session, result_path) if first > epoch - FAN ** level]
            write(_latest(session.read.parquet(*parts)), epoch, level)
            for path in merged:
                remove_folder(session, path)
            merged[:] = [p for p in parts if p.rsplit("/", 1)[1] in made]

    return run_stream(walk_progress(stream), "update", on_batch, checkpoint, available_now)


def current_walks(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest row of each walk over all complete versions."""
    return _latest(spark.read.parquet(*(path for _, _, path in _read_now(spark, result_path)))).drop("epoch")
