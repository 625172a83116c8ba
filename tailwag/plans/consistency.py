"""The data quality run: ten rules over the raw tables, with every offending row written for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.operators.consistency import check_tables
from tailwag.plans import artifacts, inputs
from tailwag.sources.sinks import write_parquet

CHECKED_TABLES = ("bookings", "reviews", "gps_traces", "owners", "walkers", "pets", "services")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and violations per rule; the offending rows' keys go to the ``violations`` table of the job folder."""
    checked, rows = check_tables({name: inputs.raw(spark, tables_dir, name) for name in CHECKED_TABLES})
    out = artifacts.path(spark, tables_dir, "violations")
    write_parquet(rows, out)
    found = spark.read.parquet(out).groupBy("rule").agg(F.count("*").alias("violations"))
    return checked.join(found, "rule", "left").select("rule", "checked", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
