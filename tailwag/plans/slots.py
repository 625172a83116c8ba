"""Slot, prior and supply-pressure jobs."""

from __future__ import annotations

from tailwag import schemas
from tailwag.operators import features
from tailwag.operators import slots as sl
from tailwag.plans import artifacts, inputs
from tailwag.plans.sql import DISTINCT
from tailwag.sources.sinks import load_prior, save_prior


def hourly_slot_counts(spark, tables_dir):
    """Completed bookings per observed date and hour."""
    return sl.hourly_slot_counts(inputs.completed(spark, tables_dir))


HOURLY_SLOT_COUNTS_SQL = f"""WITH {DISTINCT}
SELECT CAST(scheduled_at AS DATE) AS date, CAST(hour(scheduled_at) AS INTEGER) AS hour_of_day,
       COUNT(*) AS booking_count FROM c GROUP BY 1, 2"""


def dense_demand_slots(spark, tables_dir):
    """Completed bookings per date and operating hour on a gap-free grid."""
    return sl.dense_demand_slots(inputs.completed(spark, tables_dir))


DENSE_SLOTS_CTE = f"""{DISTINCT},
bounds AS (SELECT MIN(CAST(scheduled_at AS DATE)) AS lo, MAX(CAST(scheduled_at AS DATE)) AS hi FROM c),
grid AS (SELECT CAST(d AS DATE) AS date, CAST(h AS INTEGER) AS hour_of_day
         FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(d), range(6, 21) u(h)),
counts AS (SELECT CAST(scheduled_at AS DATE) AS date, CAST(hour(scheduled_at) AS INTEGER) AS hour_of_day,
                  COUNT(*) AS n FROM c GROUP BY 1, 2),
slots AS (SELECT g.date, g.hour_of_day, CAST(COALESCE(n, 0) AS BIGINT) AS booking_count
          FROM grid g LEFT JOIN counts k USING (date, hour_of_day))"""

DENSE_DEMAND_SLOTS_SQL = f"WITH {DENSE_SLOTS_CTE} SELECT date, hour_of_day, booking_count FROM slots"


def recent_demand_features(spark, tables_dir):
    """Each dense slot beside the bookings of the weeks before it: demand features that never look ahead."""
    return features.recent_demand_features(sl.dense_demand_slots(inputs.completed(spark, tables_dir)))


RECENT_DEMAND_FEATURES_SQL = f"""WITH {DENSE_SLOTS_CTE},
daily AS (SELECT date, AVG(SUM(booking_count)) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS daily_avg FROM slots GROUP BY date)
SELECT date, hour_of_day, booking_count,
       AVG(booking_count) OVER (PARTITION BY hour_of_day, isodow(date) ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS same_weekday_avg,
       AVG(booking_count) OVER (PARTITION BY hour_of_day ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS same_hour_avg, daily_avg
FROM slots JOIN daily USING (date)"""


def demand_prior(spark, tables_dir):
    """Mean slot count per operating hour and weekday over the dense grid, saved and reloaded."""
    out = artifacts.path(spark, tables_dir, "priors", "demand")
    save_prior(sl.demand_prior(sl.dense_demand_slots(inputs.completed(spark, tables_dir))), out)
    return load_prior(spark, out, schemas.DEMAND_PRIOR)


DEMAND_PRIOR_SQL = f"""WITH {DENSE_SLOTS_CTE}
SELECT hour_of_day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, AVG(booking_count) AS hist_avg_bookings
FROM slots GROUP BY 1, 2"""


def surge_prior(spark, tables_dir):
    """Mean completed surge per stored hour and weekday, saved and reloaded."""
    out = artifacts.path(spark, tables_dir, "priors", "surge")
    save_prior(sl.surge_prior(inputs.completed(spark, tables_dir)), out)
    return load_prior(spark, out, schemas.SURGE_PRIOR)


SURGE_PRIOR_SQL = f"""WITH {DISTINCT}
SELECT hour_of_day, day_of_week, AVG(CAST(surge_multiplier AS DOUBLE)) AS hist_avg_surge FROM c GROUP BY 1, 2"""


def zip_hour_demand(spark, tables_dir):
    """Completed bookings sharing each completed booking's date, hour and zip."""
    return sl.zip_hour_demand(inputs.completed(spark, tables_dir))


ZIP_HOUR_DEMAND_SQL = f"""WITH {DISTINCT}
SELECT booking_id, zip, hour_of_day,
       CASE WHEN zip IS NULL THEN 1
            ELSE COUNT(*) OVER (PARTITION BY CAST(scheduled_at AS DATE), hour_of_day, zip) END AS zip_hour_demand
FROM c"""
