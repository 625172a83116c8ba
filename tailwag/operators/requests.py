"""Validation of scoring requests and the rule-based surge grid.

A request row is never dropped: an invalid one is kept with the name of
the first field that fails, in the endpoint's field order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.numeric import to_double
from tailwag.functions.pricing import demand_weight, price_from_surge, rule_surge


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, ok in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    return reason


def _calendar_checks() -> list[tuple[str, Column]]:
    return [
        ("hour_of_day", F.col("hour_of_day").between(0, 23)),
        ("day_of_week", F.col("day_of_week").between(0, 6)),
        ("month", F.col("month").between(1, 12)),
    ]


def validate_demand_requests(requests: DataFrame) -> DataFrame:
    """valid, reject_reason, and year defaulted to 2025."""
    reason = _first_failure(_calendar_checks())
    return requests.select(
        "request_id", "hour_of_day", "day_of_week", "month",
        F.coalesce("year", F.lit(config.DEFAULT_REQUEST_YEAR)).alias("year"),
        reason.isNull().alias("valid"), reason.alias("reject_reason"),
    )


def validate_price_requests(requests: DataFrame) -> DataFrame:
    """Fill the default service and zip-hour demand, then check every field."""
    filled = requests.select(
        "request_id", "hour_of_day", "day_of_week", "month",
        F.coalesce("service_type", F.lit(config.DEFAULT_SERVICE)).alias("service_type"),
        F.coalesce("zip_hour_demand", F.lit(config.DEFAULT_ZIP_HOUR_DEMAND)).alias("zip_hour_demand"),
    )
    lo, hi = config.ZIP_HOUR_DEMAND_RANGE
    reason = _first_failure(_calendar_checks() + [
        ("service_type", F.col("service_type").isin(list(config.SERVICE_TYPES))),
        ("zip_hour_demand", F.col("zip_hour_demand").between(lo, hi)),
    ])
    return filled.select("*", reason.isNull().alias("valid"), reason.alias("reject_reason"))


def rule_surge_grid(services: DataFrame, zip_demand: float = 1.0) -> DataFrame:
    """Rule weight, surge and price for every hour, weekday, month and service."""
    grid = (services.select("service_type", "base_price")
            .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    w = demand_weight(F.col("hour_of_day"), F.col("day_of_week"), F.col("month"))
    surge = rule_surge(w, F.lit(str(zip_demand)))
    return grid.select(
        "hour_of_day", "day_of_week", "month", "service_type",
        to_double(w).alias("weight"), to_double(surge).alias("rule_surge"),
        price_from_surge(F.col("base_price"), surge).alias("final_price"),
    )
