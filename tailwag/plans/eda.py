"""The descriptive analysis run and the model feature export.

The run computes every descriptive report, writes each one as a table below
the data set's job folder, exports the model-ready feature file, and returns
an index of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.plans import artifacts, inputs, profiles, reports, slots
from tailwag.sources.sinks import write_csv, write_parquet
from tailwag.sources.tables import read_csv

FEATURE_EXPORT_COLUMNS = ("booking_id", "hour_of_day", "day_of_week", "month", "is_peak_hour", "is_weekend",
                          "zip", "service_type", "surge_multiplier", "final_price", "base_price")


def ml_features(bookings: DataFrame) -> DataFrame:
    from tailwag.operators.bookings import completed_bookings
    return completed_bookings(bookings).select(*FEATURE_EXPORT_COLUMNS)


def export_ml_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the completed bookings' model-ready features as a header CSV file set.

    Returns the exported rows; nothing is written when there are none.
    """
    feats = ml_features(inputs.completed(spark, tables_dir))
    out = artifacts.path(spark, tables_dir, "exports", "ml_features")
    if write_csv(feats, out, ml_features(inputs.raw(spark, tables_dir, "bookings"))):
        return read_csv(spark, out, feats.schema)
    return feats


EDA_REPORTS = {
    "table_overview": reports.table_overview,
    "status_counts": reports.status_counts,
    "service_counts": reports.service_counts,
    "price_surge_describe": reports.price_surge_describe,
    "demand_by_hour": reports.demand_by_hour,
    "peak_vs_offpeak": reports.peak_vs_offpeak,
    "demand_heatmap": reports.demand_heatmap,
    "demand_by_dow": reports.demand_by_dow,
    "weekday_weekend_avg": reports.weekday_weekend_avg,
    "monthly_revenue": reports.monthly_revenue,
    "revenue_totals": reports.revenue_totals,
    "surge_histogram": reports.surge_histogram,
    "surge_by_hour": reports.surge_by_hour,
    "surge_spread": reports.surge_spread,
    "service_mix": reports.service_mix,
    "rating_distribution": reports.rating_distribution,
    "sentiment_distribution": reports.sentiment_distribution,
    "review_kpis": reports.review_kpis,
    "walker_performance": profiles.walker_performance,
    "correlation_matrix": reports.correlation_matrix,
    "dense_demand_slots": slots.dense_demand_slots,
}


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the tables once, run every descriptive report and the feature export over them.

    The curated folder is distinct by key, so the reports skip the
    de-duplication shuffle; returns an index of (report, rows, path).
    """
    from tailwag.plans import ingest
    ingest.ingest_bookings(spark, tables_dir)
    ingest.ingest_reviews(spark, tables_dir)
    ingest.ingest_profiles(spark, tables_dir)
    curated = ingest.curated_dir(spark, tables_dir)
    rows = []
    for name, job in EDA_REPORTS.items():
        out = artifacts.path(spark, tables_dir, "eda", name)
        write_parquet(job(spark, curated), out)
        rows.append((name, spark.read.parquet(out).count(), out))
    exported = export_ml_features(spark, curated)
    rows.append(("ml_features", exported.count(), artifacts.path(spark, curated, "exports", "ml_features")))
    return spark.createDataFrame(rows, "report string, rows bigint, path string").orderBy(F.col("report"))
