"""Price distributions from daily sketches, which can be merged for any range of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.operators.bookings import completed_bookings

#: Size of a KLL sketch; its quantiles are off by about 0.3% of the rows in rank.
SKETCH_SIZE = 1600
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def daily_price_sketches(bookings: DataFrame) -> DataFrame:
    """(service_type, date, measure, sketch) of completed bookings' prices and surge."""
    sketch = lambda c: F.struct(F.lit(c).alias("measure"), F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias("sketch"))
    return (
        completed_bookings(bookings).groupBy("service_type", F.to_date("scheduled_at").alias("date"))
        .agg(F.array(sketch("final_price"), sketch("surge_multiplier")).alias("sketches"))
        .select("service_type", "date", F.inline("sketches"))
    )


def _read(sketch: Column) -> list[Column]:
    return [F.kll_sketch_get_n_double(sketch).alias("n"), *(F.kll_sketch_get_quantile_double(sketch, F.lit(p)).alias(q) for q, p in QUANTILES.items())]


def price_quantiles(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Count and quantiles per service and measure over the dates from ``first`` to ``last``."""
    merged = sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("service_type", "measure").agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("service_type", "measure", *_read(F.col("sketch")))


def rolling_price_quantiles(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Count and quantiles per service and measure over the ``days`` dates that end with each date.

    Every sketch is sent to the spans that it counts in; their number is
    bounded by the time span, not by the bookings.
    """
    latest = F.lit(sketches.agg(F.max("date")).first()[0])
    spans = sketches.select("service_type", "measure", "sketch",
                            F.explode(F.sequence("date", F.least(latest, F.date_add("date", days - 1)))).alias("date"))
    merged = spans.groupBy("service_type", "date", "measure").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("service_type", "date", "measure", *_read(F.col("sketch")))
