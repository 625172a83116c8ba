"""Jobs on visits over time: location traces, walkers' schedules and client cohorts, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.operators import bookings, dispatch, schedules, traces
from tailwag.plans import inputs
from tailwag.plans.reports import TRACKABLE_WALKS_SQL
from tailwag.plans.sql import DISTINCT
from tailwag.streaming.late_walks import late_walk_alerts_stream, reported


def walk_trace_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trackable walk against its expected two-minute location pings."""
    return traces.walk_trace_audit(bookings.trackable_walks(inputs.completed(spark, tables_dir)), inputs.raw(spark, tables_dir, "gps_traces"))


WALK_TRACE_AUDIT_SQL = f"""WITH w AS ({TRACKABLE_WALKS_SQL}),
p AS (SELECT DISTINCT booking_id, expected_pings, ping_index FROM w JOIN gps_traces USING (booking_id)
      WHERE ping_index BETWEEN 0 AND expected_pings - 1
      UNION ALL SELECT booking_id, expected_pings, expected_pings FROM w),
g AS (SELECT booking_id, ping_index - 1 - COALESCE(LAG(ping_index) OVER (PARTITION BY booking_id ORDER BY ping_index), -1) AS gap
      FROM p),
a AS (SELECT booking_id, CAST(COUNT(*) - 1 AS INTEGER) AS pings, MAX(gap) AS longest_gap FROM g GROUP BY 1)
SELECT booking_id, w.walker_id, w.scheduled_at, expected_pings, pings, expected_pings - pings AS missing_pings, longest_gap,
       pings / NULLIF(expected_pings, 0) * 100 AS coverage_pct,
       CASE WHEN pings = 0 THEN 'none' WHEN pings = expected_pings THEN 'complete' ELSE 'partial' END AS trace_status
FROM w JOIN a USING (booking_id)"""


def walk_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, time on the move and mean speed of every traced visit, for the client's walk report."""
    return traces.walk_route_summary(inputs.raw(spark, tables_dir, "gps_traces"))


WALK_ROUTE_SUMMARY_SQL = """WITH p AS (
  SELECT * FROM gps_traces WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  QUALIFY ROW_NUMBER() OVER (PARTITION BY booking_id, ping_index ORDER BY gps_id) = 1),
s AS (SELECT *, LAG(lat) OVER o AS lat0, LAG(lng) OVER o AS lng0 FROM p WINDOW o AS (PARTITION BY booking_id ORDER BY ping_index))
SELECT booking_id, COUNT(*) AS points,
       COALESCE(SUM(2 * 6371 * ASIN(SQRT(POW(SIN(RADIANS(lat - lat0) / 2), 2)
           + COS(RADIANS(lat0)) * COS(RADIANS(lat)) * POW(SIN(RADIANS(lng - lng0) / 2), 2)))), 0) AS distance_km,
       (EPOCH_US(ARG_MAX(recorded_at, ping_index)) - EPOCH_US(ARG_MIN(recorded_at, ping_index))) / 6e7 AS minutes,
       AVG(speed_mph) FILTER (speed_mph >= 0 AND NOT ISNAN(speed_mph)) AS avg_speed_mph
FROM s GROUP BY booking_id"""


def walker_schedule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose time overlaps others of the same walker."""
    return schedules.walker_schedule_conflicts(inputs.bookings(spark, tables_dir))


WALKER_SCHEDULE_CONFLICTS_SQL = f"""WITH {DISTINCT},
t AS (SELECT booking_id, walker_id, scheduled_at, scheduled_at + TO_MINUTES(duration_min) AS ends_at FROM b
      WHERE status <> 'cancelled' AND walker_id IS NOT NULL)
SELECT x.booking_id, x.walker_id, x.scheduled_at, x.ends_at, COUNT(*) AS conflicts
FROM t x JOIN t y ON x.walker_id = y.walker_id AND x.booking_id <> y.booking_id
     AND x.scheduled_at < y.ends_at AND y.scheduled_at < x.ends_at GROUP BY ALL"""


def client_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients of each starting month still book in the months after it, and what they spend."""
    return schedules.client_cohort_retention(inputs.completed(spark, tables_dir))


CLIENT_COHORT_RETENTION_SQL = f"""WITH {DISTINCT},
m AS (SELECT client_id, DATE_TRUNC('month', scheduled_at) AS mo, SUM(final_price) AS spent FROM c GROUP BY ALL),
f AS (SELECT client_id, MIN(mo) AS cohort FROM m GROUP BY ALL),
s AS (SELECT cohort, COUNT(*) AS clients FROM f GROUP BY ALL),
g AS (SELECT cohort, clients, UNNEST(RANGE(0, DATE_DIFF('month', cohort, (SELECT MAX(mo) FROM m)) + 1)) AS since FROM s),
a AS (SELECT cohort, DATE_DIFF('month', cohort, mo) AS since, COUNT(*) AS active, SUM(spent) AS spent
      FROM m JOIN f USING (client_id) GROUP BY ALL)
SELECT STRFTIME(cohort, '%Y-%m') AS cohort_month, CAST(since AS INTEGER) AS months_since, clients AS cohort_clients,
       COALESCE(active, 0) AS active_clients, COALESCE(active, 0) / clients * 100 AS retention_pct,
       COALESCE(CAST(spent AS DOUBLE), 0) AS revenue
FROM g LEFT JOIN a USING (cohort, since)"""


def unassigned_booking_candidates(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The nearest free walkers for every booking that has no walker, for dispatch to choose from."""
    return dispatch.nearest_free_walkers(inputs.bookings(spark, tables_dir), inputs.walkers(spark, tables_dir), k)


def dispatch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nearby free walker for every booking that has none, all at once, so that the plan itself double-books nobody."""
    return dispatch.plan_walkers(inputs.bookings(spark, tables_dir), inputs.walkers(spark, tables_dir))


UNASSIGNED_BOOKING_CANDIDATES_SQL = f"""WITH {DISTINCT},
t AS (SELECT *, scheduled_at + TO_MINUTES(duration_min) AS ends_at FROM b WHERE status <> 'cancelled'),
p AS (SELECT t.booking_id, t.scheduled_at, t.ends_at, w.user_id,
             ROUND(2 * 6371 * ASIN(SQRT(LEAST(1, POW(SIN(RADIANS(w.lat - t.lat) / 2), 2)
                 + COS(RADIANS(t.lat)) * COS(RADIANS(w.lat)) * POW(SIN(RADIANS(w.lng - t.lng) / 2), 2)))), 3) AS distance_km
      FROM t, walkers w WHERE t.walker_id IS NULL AND t.lat IS NOT NULL AND t.lng IS NOT NULL AND w.lat IS NOT NULL AND w.lng IS NOT NULL),
f AS (SELECT * FROM p ANTI JOIN t ON t.walker_id = p.user_id AND t.scheduled_at < p.ends_at AND p.scheduled_at < t.ends_at)
SELECT booking_id, CAST(ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY distance_km, user_id) AS INTEGER) AS position, user_id, distance_km
FROM f QUALIFY position <= 3"""


def late_walk_alerts(spark: SparkSession, bookings: DataFrame, pings: DataFrame, folder: str, **rule) -> DataFrame:
    """Follow both streams to the end of what has arrived, and return every alert reported below ``folder`` so far."""
    late_walk_alerts_stream(spark, bookings, pings, f"{folder}/alerts", f"{folder}/progress", **rule)
    return reported(spark, f"{folder}/alerts")


def late_walks(spark: SparkSession, tables_dir: str, wait_min: int = 10, since: str = "2024-11-27") -> DataFrame:
    """All late walks of the exported tables at once: what the alerts come to when everything has arrived."""
    walks = bookings.trackable_walks(inputs.completed(spark, tables_dir)).where(F.col("scheduled_at") >= F.lit(since).cast("timestamp_ntz")).select(
        "booking_id", "walker_id", "scheduled_at", (F.col("scheduled_at") + F.expr(f"interval {int(wait_min)} minutes")).alias("due_at"))
    pings = inputs.raw(spark, tables_dir, "gps_traces").select(F.col("booking_id").alias("pinged"), "recorded_at")
    return walks.join(pings, (F.col("booking_id") == F.col("pinged")) & F.col("recorded_at").between(F.col("scheduled_at"), F.col("due_at")), "left_anti")


LATE_WALKS_SQL = f"""SELECT booking_id, walker_id, scheduled_at, scheduled_at + INTERVAL 10 MINUTE AS due_at
FROM ({TRACKABLE_WALKS_SQL}) w
WHERE scheduled_at >= TIMESTAMP '2024-11-27' AND NOT EXISTS (
    SELECT 1 FROM gps_traces g WHERE g.booking_id = w.booking_id
    AND g.recorded_at BETWEEN w.scheduled_at AND w.scheduled_at + INTERVAL 10 MINUTE)"""
