"""Error bars on what the models gain over their baselines and on the revenue lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.models import demand as dm
from tailwag.models import pricing as pm
from tailwag.models.metrics import label_summary
from tailwag.operators.resampling import interval, resampled_sums
from tailwag.plans import demand, pricing


def _gains(scored: DataFrame, unit: Column, values: list[Column], measures: dict[str, Column], resamples: int, seed: int) -> dict:
    """For each measure of the summed values: number of units, estimate, and the ends of its interval."""
    whole = scored.agg(F.count_distinct(unit).alias("units"), F.array(*(F.sum(v.cast("double")) for v in values)).alias("sums"))
    estimate = whole.select("units", *(m.alias(n) for n, m in measures.items())).first()
    ends = interval(resampled_sums(scored, unit, values, resamples, seed), measures)
    return {name: (estimate["units"], estimate[name], *ends[name]) for name in measures}


def error_gains(scored: DataFrame, unit: Column, label: Column, predicted: Column, baseline: Column, resamples: int = 1000, seed: int = 7) -> dict:
    """By how many percent the predictions' MAE and RMSE lie below those of the baseline."""
    errors = [label.cast("double") - p for p in (predicted, baseline)]
    sums = F.col("sums")
    return _gains(scored, unit, [*map(F.abs, errors), *(e * e for e in errors)], {
        "mae_improvement_pct": (1 - F.try_divide(sums[0], sums[1])) * 100,
        "rmse_improvement_pct": (1 - F.sqrt(F.try_divide(sums[2], sums[3]))) * 100}, resamples, seed)


def model_gain_intervals(spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 7) -> DataFrame:
    """What both models gain on their test rows, each with the range that holds 95 percent of the resamples.

    Demand is resampled by date, since the hours of a date go up and down
    together, and prices by booking.  The models and baselines stay as they
    are fitted.
    """
    d, p = demand.demand_data(spark, tables_dir), pricing.pricing_data(spark, tables_dir)
    slots = dm.predict_demand(demand.demand_model(spark, tables_dir, current=True), d.test)
    priced = pm.predict_surge(pricing.pricing_model(spark, tables_dir, current=True), p.test).select(
        "booking_id", pm.LABEL, "raw_prediction", F.col("base_price").cast("double").alias("flat")).checkpoint()
    mean_demand = F.lit(label_summary(d.train, dm.LABEL)["mean"]).cast("double")
    found = {
        "demand": error_gains(slots, F.col("date"), F.col(dm.LABEL), F.col("predicted"), mean_demand, resamples, seed),
        "pricing": error_gains(priced, F.col("booking_id"), F.col(pm.LABEL), F.col("raw_prediction"), F.lit(p.train_mean).cast("double"), resamples, seed)
        | _gains(priced, F.col("booking_id"), [F.col("flat") * F.col("raw_prediction"), F.col("flat")],
                 {"model_lift_pct": (F.try_divide(F.col("sums")[0], F.col("sums")[1]) - 1) * 100}, resamples, seed),
    }
    rows = [(model, measure, *values) for model, measures in found.items() for measure, values in measures.items()]
    return spark.createDataFrame(rows, "model string, measure string, units bigint, estimate double, low double, high double")
