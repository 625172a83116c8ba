"""Streaming booking aggregates.

Booking export files arrive in a folder.  Each stream removes repeated
booking_ids across all batches with a stateful ``dropDuplicates`` on the key
(no watermark: a copy or a late booking is recognised however late it
arrives), aggregates into small keyed state (per slot, or per month), and
after every micro-batch writes the current keyed result as a new version of
the result table.  Readers take the latest complete version, so there is
always one, even if a write breaks off.  Progress and state live in the query's checkpoint folder, so a
restart neither loses nor double-counts rows.  The de-duplication state
holds every booking_id seen, so unless the session names a state store
provider the streams use RocksDB, which keeps state on local disk and
snapshots it to the checkpoint instead of holding it on the heap.  A
restarted query keeps the provider its checkpoint was created with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag import schemas
from tailwag.operators.reports import booking_month_partials, summary_from_partials


def export_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                  files_per_batch: int | None = None, table: str = "bookings") -> DataFrame:
    """An exported table read as a stream of arriving Parquet files, with the declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider."""
    chosen = spark.sparkContext.getConf().contains(STATE_PROVIDER_SETTING)
    if not chosen and spark.conf.get(STATE_PROVIDER_SETTING) == HEAP_STATE_PROVIDER:
        spark.conf.set(STATE_PROVIDER_SETTING, ROCKSDB_STATE_PROVIDER)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a version that this run has written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _new_version(df: DataFrame, result_path: str, epoch: int, made: list[str]) -> None:
    """Write a version of the result; of those this run has written, the last two stay for readers."""
    made.append(f"{result_path}/{epoch:010d}-{uuid.uuid4()}")
    df.write.parquet(made[-1])
    if len(made) > 2:
        remove_folder(df.sparkSession, made.pop(0))


def complete_versions(spark: SparkSession, result_path: str) -> list[str]:
    """The folders of a result table's versions that were written to the end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(result_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in fs.listStatus(root) if fs.exists(hadoop.Path(s.getPath(), "_SUCCESS"))]


def current_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest complete version of a stream's result table."""
    return spark.read.parquet(max(complete_versions(spark, result_path)))


def run_stream(query_df: DataFrame, mode: str, on_batch, checkpoint: str, available_now: bool):
    keep_state_on_disk(query_df.sparkSession)
    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def slot_counts_stream(spark: SparkSession, stream: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True):
    """Keep completed-booking counts per (date, hour) in the versions under ``result_path``."""
    done = stream.where(F.col("status") == "completed").dropDuplicates(["booking_id"])
    t = F.col("scheduled_at")
    counts = done.groupBy(F.to_date(t).alias("date"), F.hour(t).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("booking_count"))

    made: list[str] = []

    def on_batch(batch: DataFrame, epoch: int) -> None:
        # Complete mode: the batch is the whole keyed result (one row per slot).
        _new_version(batch, result_path, epoch, made)

    return run_stream(counts, "complete", on_batch, checkpoint, available_now)


def booking_summary_stream(spark: SparkSession, stream: DataFrame, result_path: str, checkpoint: str,
                           available_now: bool = True):
    """Keep the dashboard's key-figure row in the versions under ``result_path``.

    The state is the per-month additive partials; every batch folds them
    into the one summary row.
    """
    partials = booking_month_partials(stream.dropDuplicates(["booking_id"]))

    made: list[str] = []

    def on_batch(batch: DataFrame, epoch: int) -> None:
        _new_version(summary_from_partials(batch), result_path, epoch, made)

    return run_stream(partials, "complete", on_batch, checkpoint, available_now)
