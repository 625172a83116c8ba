"""Walker, owner, review and enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwag.operators import enrich as en
from tailwag.operators import requests as rq
from tailwag.operators import walkers as wk
from tailwag.plans import inputs
from tailwag.plans.sql import DISTINCT

# The marketplace's own agency walker: the default profile to look up.
DEFAULT_WALKER_ID = "W0000000001"


def list_walkers(spark, tables_dir) -> DataFrame:
    """Every walker's public profile as stored."""
    return wk.list_walkers(inputs.walkers(spark, tables_dir))


LIST_WALKERS_SQL = "SELECT user_id, name, email, zip, rating, total_walks FROM walkers"


def get_walker(spark, tables_dir, walker_id: str | None = DEFAULT_WALKER_ID) -> DataFrame:
    """One walker's public profile by exact id."""
    return wk.get_walker(inputs.walkers(spark, tables_dir), walker_id)


GET_WALKER_SQL = (f"SELECT user_id, name, email, zip, rating, total_walks FROM walkers "
                  f"WHERE user_id = '{DEFAULT_WALKER_ID}'")


def walker_performance(spark, tables_dir) -> DataFrame:
    """Completed walks and revenue per known walker, fewest walks first."""
    return wk.walker_performance(inputs.completed(spark, tables_dir), inputs.walkers(spark, tables_dir))


WALKER_PERFORMANCE_SQL = f"""WITH {DISTINCT},
a AS (SELECT walker_id, COUNT(*) AS walks, SUM(final_price) AS rev FROM c WHERE walker_id IS NOT NULL GROUP BY 1)
SELECT a.walker_id, w.name, w.rating, a.walks, CAST(ROUND(a.rev, 2) AS DOUBLE) AS revenue,
       w.rating < 4.5 AS low_rating,
       CAST(ROW_NUMBER() OVER (ORDER BY a.walks, a.walker_id) AS INTEGER) AS rank_by_walks
FROM a JOIN walkers w ON w.user_id = a.walker_id"""


def walker_total_walks(spark, tables_dir) -> DataFrame:
    """Completed bookings recounted per walker, zero for idle walkers."""
    return wk.walker_total_walks(inputs.completed(spark, tables_dir), inputs.walkers(spark, tables_dir))


WALKER_TOTAL_WALKS_SQL = f"""WITH {DISTINCT},
a AS (SELECT walker_id, COUNT(*) AS n FROM c GROUP BY 1)
SELECT w.user_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS total_walks
FROM walkers w LEFT JOIN a ON a.walker_id = w.user_id"""


def walker_leaderboard(spark, tables_dir) -> DataFrame:
    """Walkers ranked by their stored walk counter."""
    return wk.walker_leaderboard(inputs.walkers(spark, tables_dir))


WALKER_LEADERBOARD_SQL = """WITH m AS (SELECT MAX(total_walks) AS lead FROM walkers),
p AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_walks DESC NULLS LAST, user_id) AS INTEGER) AS position
      FROM walkers)
SELECT user_id, split_part(trim(name, ' '), ' ', 1) AS first_name, total_walks, rating, position,
       position <= 3 AS top_three,
       CASE WHEN lead > 0 THEN CAST(total_walks AS DOUBLE) / lead * 100.0 END AS pct_of_leader,
       COALESCE(rating >= 4.8, FALSE) AS high_rating
FROM p CROSS JOIN m"""


def walker_review_scorecard(spark, tables_dir) -> DataFrame:
    """Per walker: completed walks and revenue beside review count and mean review rating."""
    return wk.walker_review_scorecard(inputs.walkers(spark, tables_dir), inputs.completed(spark, tables_dir),
                                      inputs.reviews(spark, tables_dir))


WALKER_REVIEW_SCORECARD_SQL = f"""WITH {DISTINCT},
a AS (SELECT walker_id, COUNT(*) AS walks, SUM(final_price) AS rev FROM c GROUP BY 1),
v AS (SELECT walker_id, COUNT(*) AS reviews, AVG(rating) AS avg_rating FROM r GROUP BY 1)
SELECT w.user_id, CAST(COALESCE(a.walks, 0) AS BIGINT) AS walks,
       COALESCE(CAST(ROUND(a.rev, 2) AS DOUBLE), 0.0) AS revenue,
       CAST(COALESCE(v.reviews, 0) AS BIGINT) AS reviews, v.avg_rating AS avg_review_rating,
       w.rating AS profile_rating
FROM walkers w LEFT JOIN a ON a.walker_id = w.user_id LEFT JOIN v ON v.walker_id = w.user_id"""


def assign_walkers(spark, tables_dir) -> DataFrame:
    """A deterministic walker per booking from the client's area, else from all walkers."""
    return wk.assign_walkers(inputs.bookings(spark, tables_dir), inputs.walkers(spark, tables_dir))


def owner_pet_coverage(spark, tables_dir) -> DataFrame:
    """Pets per owner, flagging owners without pets and below the two-pet cap."""
    return en.owner_pet_coverage(inputs.owners(spark, tables_dir), inputs.pets(spark, tables_dir))


OWNER_PET_COVERAGE_SQL = """WITH a AS (SELECT owner_id, COUNT(*) AS n FROM pets GROUP BY 1)
SELECT o.user_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS pet_count, COALESCE(a.n, 0) = 0 AS no_pets,
       COALESCE(a.n, 0) < 2 AS under_cap
FROM owners o LEFT JOIN a ON a.owner_id = o.user_id"""


def reviews_with_party_names(spark, tables_dir) -> DataFrame:
    """Each review with the walker's first name and the pet's name, or placeholders."""
    return en.reviews_with_party_names(inputs.reviews(spark, tables_dir), inputs.bookings(spark, tables_dir),
                                       inputs.walkers(spark, tables_dir), inputs.pets(spark, tables_dir))


def review_sentiment_labels(spark, tables_dir) -> DataFrame:
    """Sentiment derived from stars beside the stored label."""
    return en.review_sentiment_labels(inputs.reviews(spark, tables_dir))


REVIEW_SENTIMENT_LABELS_SQL = f"""WITH {DISTINCT},
d AS (SELECT *, CASE WHEN rating IN (4, 5) THEN 'positive' WHEN rating = 3 THEN 'neutral'
                     WHEN rating IN (1, 2) THEN 'negative' END AS derived_label FROM r)
SELECT review_id, rating, sentiment_label, derived_label, sentiment_label = derived_label AS agrees FROM d"""


def booking_display_labels(spark, tables_dir) -> DataFrame:
    """Weekday name, service label, clock label and month key per booking."""
    return en.booking_display_labels(inputs.bookings(spark, tables_dir), inputs.services(spark, tables_dir))


BOOKING_DISPLAY_LABELS_SQL = f"""WITH {DISTINCT}
SELECT b.booking_id,
       CASE b.day_of_week WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday'
            WHEN 3 THEN 'Thursday' WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' WHEN 6 THEN 'Sunday' END AS day_label,
       s.label AS service_label, CAST(b.hour_of_day AS VARCHAR) || ':00' AS clock_label,
       strftime(b.scheduled_at, '%Y-%m') AS year_month
FROM b LEFT JOIN services s ON s.service_type = b.service_type"""


def booking_time_features(spark, tables_dir) -> DataFrame:
    """Calendar parts, flags and cyclic encodings derived from each booking's time."""
    return en.booking_time_features(inputs.bookings(spark, tables_dir))


BOOKING_TIME_FEATURES_SQL = f"""WITH {DISTINCT},
t AS (SELECT booking_id, CAST(scheduled_at AS DATE) AS date, CAST(hour(scheduled_at) AS INTEGER) AS h,
             CAST(isodow(scheduled_at) - 1 AS INTEGER) AS d, CAST(month(scheduled_at) AS INTEGER) AS m,
             CAST(year(scheduled_at) AS INTEGER) AS y FROM b)
SELECT booking_id, date, h AS hour_of_day, d AS day_of_week, m AS month, y AS year,
       CAST(d IN (5, 6) AS INTEGER) AS is_weekend, CAST(h IN (7, 8, 9, 17, 18, 19) AS INTEGER) AS is_peak_hour,
       CAST(h IN (7, 8, 9) AS INTEGER) AS is_morning, CAST(h IN (17, 18, 19) AS INTEGER) AS is_evening,
       sin(2 * pi() * h / 24) AS hour_sin, cos(2 * pi() * h / 24) AS hour_cos,
       sin(2 * pi() * d / 7) AS dow_sin, cos(2 * pi() * d / 7) AS dow_cos,
       sin(2 * pi() * m / 12) AS month_sin, cos(2 * pi() * m / 12) AS month_cos
FROM t"""


def list_bookings(spark, tables_dir, status: str | None = None, limit: int = 50) -> DataFrame:
    """The newest bookings, optionally of one status, up to ``limit`` (1-500)."""
    return en.list_bookings(inputs.raw(spark, tables_dir, "bookings"), status, limit)


LIST_BOOKINGS_SQL = f"""WITH {DISTINCT},
p AS (SELECT * FROM b ORDER BY scheduled_at DESC, booking_id LIMIT 50)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY scheduled_at DESC, booking_id) AS INTEGER) AS position,
       CAST(COUNT(*) OVER () AS INTEGER) AS returned, p.* FROM p"""


def price_requests_with_catalog(spark, tables_dir) -> DataFrame:
    """Each price request's base price and duration from the service catalog."""
    return en.price_requests_with_catalog(inputs.table(spark, tables_dir, "price_requests"),
                                          inputs.services(spark, tables_dir))


PRICE_REQUESTS_WITH_CATALOG_SQL = """WITH q AS (SELECT request_id, COALESCE(service_type, 'walk_30') AS service_type
                                                FROM price_requests)
SELECT q.request_id, q.service_type, s.base_price, s.duration_min
FROM q LEFT JOIN services s ON s.service_type = q.service_type"""


def validate_demand_requests(spark, tables_dir) -> DataFrame:
    """Demand requests checked against the forecast's field rules, default year filled."""
    return rq.validate_demand_requests(inputs.table(spark, tables_dir, "demand_requests"))


_CAL_REASON = """CASE WHEN hour_of_day IS NULL OR hour_of_day NOT BETWEEN 0 AND 23 THEN 'hour_of_day'
     WHEN day_of_week IS NULL OR day_of_week NOT BETWEEN 0 AND 6 THEN 'day_of_week'
     WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month'"""

VALIDATE_DEMAND_REQUESTS_SQL = f"""WITH v AS (SELECT *, {_CAL_REASON} END AS reason FROM demand_requests)
SELECT request_id, hour_of_day, day_of_week, month, COALESCE(year, 2025) AS year,
       reason IS NULL AS valid, reason AS reject_reason FROM v"""


def validate_price_requests(spark, tables_dir) -> DataFrame:
    """Price requests checked against the pricing rules, default service and demand filled."""
    return rq.validate_price_requests(inputs.table(spark, tables_dir, "price_requests"))


VALIDATE_PRICE_REQUESTS_SQL = f"""WITH f AS (SELECT request_id, hour_of_day, day_of_week, month,
                  COALESCE(service_type, 'walk_30') AS service_type,
                  COALESCE(zip_hour_demand, 1) AS zip_hour_demand FROM price_requests),
v AS (SELECT *, {_CAL_REASON}
     WHEN service_type NOT IN ('walk_30', 'walk_60', 'drop_in', 'overnight') THEN 'service_type'
     WHEN zip_hour_demand NOT BETWEEN 1 AND 20 THEN 'zip_hour_demand' END AS reason FROM f)
SELECT request_id, hour_of_day, day_of_week, month, service_type, zip_hour_demand,
       reason IS NULL AS valid, reason AS reject_reason FROM v"""


def rule_surge_grid(spark, tables_dir, zip_demand: float = 1.0) -> DataFrame:
    """Rule-based weight, surge and price for every hour, weekday, month and service."""
    return rq.rule_surge_grid(inputs.services(spark, tables_dir), zip_demand)


RULE_SURGE_GRID_SQL = """WITH g AS (
  SELECT CAST(h AS INTEGER) AS hour_of_day, CAST(d AS INTEGER) AS day_of_week, CAST(m AS INTEGER) AS month,
         s.service_type, s.base_price
  FROM range(0, 24) t1(h), range(0, 7) t2(d), range(1, 13) t3(m), services s),
w AS (SELECT *,
  (CASE WHEN hour_of_day IN (7, 8, 9) THEN 1.8 WHEN hour_of_day IN (17, 18, 19) THEN 1.5
        WHEN hour_of_day IN (11, 12, 13) THEN 0.9 WHEN hour_of_day BETWEEN 6 AND 20 THEN 0.7 ELSE 0.05 END)::DECIMAL(6,3)
  * (CASE WHEN day_of_week IN (5, 6) THEN 0.8 ELSE 1.2 END)::DECIMAL(6,3)
  * (CASE WHEN month IN (3, 4, 5, 9, 10) THEN 1.3 WHEN month IN (6, 7, 8) THEN 1.0 ELSE 0.75 END)::DECIMAL(6,3) AS wt
  FROM g),
s AS (SELECT *, ROUND(0.85 + 0.5 * LEAST(GREATEST(wt * 1.0 / 2, 0), 1), 4)::DECIMAL(6,4) AS surge FROM w)
SELECT hour_of_day, day_of_week, month, service_type, CAST(wt AS DOUBLE) AS weight,
       CAST(surge AS DOUBLE) AS rule_surge, CAST(ROUND(base_price * surge, 2) AS DOUBLE) AS final_price
FROM s"""
