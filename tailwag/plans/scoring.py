"""Batch scoring with the saved models: request tables, forecast grids, price schedules.

Requests are validated first; only valid rows reach the model and invalid
rows come back with their reason and null predictions.  The priors are at
most 24 x 7 rows and are broadcast; the request rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.calendar import is_in, is_peak
from tailwag.functions.labels import clock_label, day_label
from tailwag.functions.pricing import (clip_surge, demand_level, price_explanation, price_from_surge,
                                       pricing_tier, rounded_demand, surge_as_decimal)
from tailwag.operators.enrich import with_service_catalog
from tailwag.operators.features import demand_features, pricing_features
from tailwag.operators.requests import validate_demand_requests, validate_price_requests
from tailwag.operators.slots import with_zip_hour_demand
from tailwag.plans import inputs
from tailwag.plans.demand import demand_model, saved_demand_prior
from tailwag.plans.pricing import pricing_model, saved_surge_prior


def _demand_scores(spark, tables_dir, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (floored, 2 places) to rows with hour, weekday, month and year."""
    model = demand_model(spark, tables_dir)
    feats = demand_features(rows, saved_demand_prior(spark, tables_dir), config.DEFAULT_DEMAND_PRIOR)
    out = model.transform(feats)
    return out.withColumn("predicted", rounded_demand(F.col("raw_prediction"))).drop("features", "raw_prediction")


def score_demand_requests(spark, tables_dir) -> DataFrame:
    """Validate and score the demand request table with the saved model and prior."""
    req = validate_demand_requests(inputs.table(spark, tables_dir, "demand_requests"))
    keep = ["request_id", "valid", "reject_reason", "hour_of_day", "day_of_week", "month", "year"]
    scored = _demand_scores(spark, tables_dir, req.where("valid").select(*keep)).select(*keep, "predicted")
    every = scored.unionByName(req.where("not valid").select(*keep), allowMissingColumns=True)
    return every.select(
        *keep, is_peak(F.col("hour_of_day")).alias("is_peak_hour"),
        F.col("predicted").alias("predicted_bookings"), demand_level(F.col("predicted")).alias("demand_level"))


def _check_months(months):
    for m in months:
        if not 1 <= int(m) <= 12:
            raise ValueError(f"month {m} is outside 1-12")


def forecast_heatmap(spark, tables_dir, periods=((4, 2025),)) -> DataFrame:
    """Predicted demand for every weekday x operating hour of each (month, year)."""
    _check_months([m for m, _ in periods])
    grid = (spark.createDataFrame([(int(m), int(y)) for m, y in periods], "month int, year int")
            .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .withColumn("hour_of_day", F.explode(F.sequence(F.lit(config.FIRST_HOUR), F.lit(config.LAST_HOUR)))))
    scored = _demand_scores(spark, tables_dir, grid)
    return scored.select("month", "year", "day_of_week", "hour_of_day",
                         day_label(F.col("day_of_week")).alias("day_label"), "predicted",
                         is_peak(F.col("hour_of_day")).alias("is_peak"))


def forecast_by_hour_of(heatmap: DataFrame) -> DataFrame:
    hours = heatmap.sparkSession.range(config.FIRST_HOUR, config.LAST_HOUR + 1).select(
        F.col("id").cast("int").alias("hour_of_day"))
    avg = heatmap.groupBy("hour_of_day").agg(F.avg("predicted").alias("avg_predicted"))
    return hours.join(avg, "hour_of_day", "left").select(
        "hour_of_day", F.coalesce("avg_predicted", F.lit(0.0)).alias("avg_predicted"))


def forecast_by_hour(spark, tables_dir, month: int = 4, year: int = 2025) -> DataFrame:
    """Mean predicted demand per operating hour across the weekdays of a month, by default April 2025."""
    return forecast_by_hour_of(forecast_heatmap(spark, tables_dir, ((month, year),)))


def heatmap_intensity_of(heatmap: DataFrame) -> DataFrame:
    periods = heatmap.select("month", "year").distinct()
    grid = (periods.withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .withColumn("hour_of_day", F.explode(F.sequence(F.lit(config.FIRST_HOUR), F.lit(config.LAST_HOUR)))))
    cells = grid.join(heatmap.select("month", "year", "day_of_week", "hour_of_day", "predicted"),
                      ["month", "year", "day_of_week", "hour_of_day"], "left")
    cells = cells.withColumn("predicted", F.coalesce("predicted", F.lit(0.0)))
    # One window partition per period: 105 cells each.
    top = F.max("predicted").over(Window.partitionBy("month", "year"))
    ratio = F.try_divide(F.col("predicted"), F.when(top > 0, top))
    band = F.when(ratio > 0.75, 4).when(ratio > 0.5, 3).when(ratio > 0.25, 2).otherwise(1)
    return cells.select("month", "year", "day_of_week", "hour_of_day", "predicted",
                        ratio.alias("ratio"), band.alias("band"))


def heatmap_intensity(spark, tables_dir) -> DataFrame:
    """Heatmap cells banded by their share of the period's largest prediction."""
    return heatmap_intensity_of(forecast_heatmap(spark, tables_dir))


def _surge_scores(spark, tables_dir, rows: DataFrame) -> DataFrame:
    """Add the clipped 4-place ``surge`` to rows carrying the pricing inputs."""
    model = pricing_model(spark, tables_dir)
    h = F.col("hour_of_day")
    flagged = rows.withColumns({
        "is_peak_hour": is_in(h, config.PEAK_HOURS),
        "is_weekend": is_in(F.col("day_of_week"), config.WEEKEND_DAYS),
    })
    feats = pricing_features(flagged.withColumnRenamed("base_price", "base_price_exact")
                             .withColumn("base_price", F.col("base_price_exact")),
                             saved_surge_prior(spark, tables_dir), config.DEFAULT_SURGE_PRIOR)
    out = model.transform(feats)
    return out.withColumn("surge", clip_surge(F.col("raw_prediction"))).drop("features", "raw_prediction")


def score_price_requests(spark, tables_dir) -> DataFrame:
    """Validate and price the request table with the saved surge model and prior."""
    services = inputs.services(spark, tables_dir)
    req = validate_price_requests(inputs.table(spark, tables_dir, "price_requests"))
    priced = with_service_catalog(req, services)
    keep = ["request_id", "valid", "reject_reason", "service_type", "zip_hour_demand", "hour_of_day"]
    ok = F.col("valid") & F.col("base_price").isNotNull()
    scored = _surge_scores(spark, tables_dir, priced.where(ok)).select(*keep, "base_price_exact", "surge")
    every = scored.unionByName(priced.where(~ok).select(*keep), allowMissingColumns=True)
    surge, peak = F.col("surge"), is_peak(F.col("hour_of_day"))
    return every.select(
        "request_id", "valid", "reject_reason", "service_type", "zip_hour_demand",
        peak.alias("is_peak_hour"),
        F.col("base_price_exact").cast("double").alias("base_price"),
        surge.alias("surge_multiplier"),
        price_from_surge(F.col("base_price_exact"), surge_as_decimal(surge)).alias("final_price"),
        pricing_tier(surge).alias("pricing_tier"),
        price_explanation(surge, peak).alias("price_explanation"),
    )


def reprice_bookings(spark, tables_dir) -> DataFrame:
    """Every completed booking at the saved model's surge on its own base price, beside what was charged."""
    columns = ["booking_id", "service_type", "scheduled_at", "zip", "hour_of_day", "day_of_week", "month", "base_price", "final_price"]
    rows = with_zip_hour_demand(inputs.completed(spark, tables_dir).select(*columns))
    surge = F.col("surge")
    price = price_from_surge(F.col("base_price_exact"), surge_as_decimal(surge))
    return _surge_scores(spark, tables_dir, rows).select(
        "booking_id", "service_type", "base_price", surge.alias("model_surge"), price.alias("model_price"),
        pricing_tier(surge).alias("pricing_tier"), F.col("final_price").cast("double").alias("charged_price"),
        (price.cast("decimal(12,2)") - F.col("final_price")).cast("double").alias("price_change"))


def price_schedule(spark, tables_dir, months=(4,)) -> DataFrame:
    """Model surge and price for every weekday, operating hour and service of each month."""
    _check_months(months)
    services = inputs.services(spark, tables_dir).select("service_type", "base_price")
    grid = (services
            .withColumn("month", F.explode(F.array(*[F.lit(int(m)) for m in months])))
            .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .withColumn("hour_of_day", F.explode(F.sequence(F.lit(config.FIRST_HOUR), F.lit(config.LAST_HOUR))))
            .withColumn("zip_hour_demand", F.lit(1)))
    scored = _surge_scores(spark, tables_dir, grid)
    return scored.select("month", "day_of_week", "hour_of_day", "service_type", "surge",
                         price_from_surge(F.col("base_price_exact"), surge_as_decimal(F.col("surge"))).alias("final_price"))


def tier_mix_of(schedule: DataFrame) -> DataFrame:
    spark = schedule.sparkSession
    s = F.col("surge")
    agg = schedule.groupBy("service_type").agg(
        F.count_if(s >= config.TIER_HIGH).alias("high"),
        F.count_if((s >= config.TIER_MEDIUM) & (s < config.TIER_HIGH)).alias("medium"),
        F.count_if(s < config.TIER_MEDIUM).alias("standard"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("final_price").cast("decimal(12,2)")).alias("_avg"),
    )
    all_services = spark.createDataFrame([(v,) for v in config.SERVICE_TYPES], "service_type string")
    j = all_services.join(agg, "service_type", "left")
    total = F.greatest(F.coalesce("_n", F.lit(0)), F.lit(1)).cast("decimal(20,0)")
    share = lambda c: F.round(F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,0)") * 100 / total, 0).cast("int")
    return j.select(
        "service_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("high", "medium", "standard")],
        share("high").alias("high_pct"), share("medium").alias("medium_pct"),
        (F.round(F.col("_avg"), 2).cast("double") + F.lit(0.0)).alias("avg_price"),
    )


def tier_mix_by_service(spark, tables_dir, month: int = 4) -> DataFrame:
    """Schedule slots per pricing tier for each service, by default in the April schedule."""
    return tier_mix_of(price_schedule(spark, tables_dir, (month,)))


def price_curve_of(schedule: DataFrame, month: int = 4, day_of_week: int = 0,
                   service_type: str = config.DEFAULT_SERVICE) -> DataFrame:
    s = schedule.where((F.col("month") == month) & (F.col("day_of_week") == day_of_week)
                       & (F.col("service_type") == F.lit(service_type)))
    band = (F.when(is_peak(F.col("hour_of_day")), "peak")
            .when(F.col("surge") >= config.TIER_MEDIUM, "medium").otherwise("standard"))
    return s.select("hour_of_day", clock_label(F.col("hour_of_day")).alias("hour_label"), "surge",
                    "final_price", band.alias("band"))


def price_curve(spark, tables_dir, month: int = 4, day_of_week: int = 0,
                service_type: str = config.DEFAULT_SERVICE) -> DataFrame:
    """The hourly surge and price curve of a service and weekday, by default 30-minute walks on an April Monday."""
    return price_curve_of(price_schedule(spark, tables_dir, (month,)), month, day_of_week, service_type)
