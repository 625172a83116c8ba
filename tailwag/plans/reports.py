"""Descriptive report jobs over the exported tables.

Each job reads the tables it needs (declared schema, one row per key) and
returns the report.  The ``*_SQL`` constants state the same reports in
DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.operators import bookings as bk
from tailwag.operators import quantiles
from tailwag.operators import reports as rp
from tailwag.operators import stats as st
from tailwag.operators.slots import dense_demand_slots
from tailwag.plans import artifacts, inputs
from tailwag.plans.slots import DENSE_SLOTS_CTE
from tailwag.plans.sql import DISTINCT, money_mean, pct, ratio, surge_mean
from tailwag.sources.sinks import write_parquet

BOOKING_COLUMNS = ("booking_id, client_id, walker_id, pet_id, service_type, scheduled_at, duration_min, "
                   "zip, lat, lng, base_price, surge_multiplier, final_price, status, hour_of_day, "
                   "day_of_week, month, is_peak_hour, is_weekend")


def completed_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed bookings, one row per booking, all columns as stored."""
    return bk.completed_bookings(inputs.completed(spark, tables_dir))


COMPLETED_BOOKINGS_SQL = f"WITH {DISTINCT} SELECT {BOOKING_COLUMNS} FROM c"


def trackable_walks(spark, tables_dir):
    """Completed 30- and 60-minute walks with their expected two-minute location pings."""
    return bk.trackable_walks(inputs.completed(spark, tables_dir))


TRACKABLE_WALKS_SQL = f"""WITH {DISTINCT}
SELECT booking_id, walker_id, service_type, scheduled_at, duration_min,
       CAST(duration_min // 2 AS INTEGER) AS expected_pings
FROM c WHERE service_type IN ('walk_30', 'walk_60')"""


def booking_summary(spark, tables_dir):
    """The dashboard's key-figure row."""
    return rp.booking_summary(inputs.bookings(spark, tables_dir))


_DONE = "status = 'completed'"

BOOKING_SUMMARY_SQL = f"""WITH {DISTINCT},
m AS (SELECT strftime(scheduled_at, '%Y-%m') AS ym, CAST(ROUND(SUM(final_price), 2) AS DOUBLE) AS rev
      FROM c GROUP BY 1 ORDER BY 1 DESC LIMIT 6)
SELECT COUNT(*) AS total_bookings, COUNT(*) FILTER (WHERE {_DONE}) AS completed_bookings,
       {pct(f"COUNT(*) FILTER (WHERE {_DONE})", 'COUNT(*)')} AS completion_rate_pct,
       CAST(ROUND(SUM(CASE WHEN {_DONE} THEN final_price END), 2) AS DOUBLE) AS total_revenue,
       {surge_mean('surge_multiplier', 4, _DONE)} AS avg_surge,
       {pct(f"COUNT(*) FILTER (WHERE {_DONE} AND is_peak_hour = 1)", f"COUNT(*) FILTER (WHERE {_DONE})")} AS peak_hour_pct,
       {money_mean('final_price', 2, _DONE + ' AND is_peak_hour = 1')} AS peak_avg_price,
       {money_mean('final_price', 2, _DONE + ' AND is_peak_hour = 0')} AS offpeak_avg_price,
       {ratio(f"SUM(CASE WHEN {_DONE} THEN surge_multiplier * 10000 END) - 10000 * COUNT(*) FILTER (WHERE {_DONE})",
              f"100 * COUNT(*) FILTER (WHERE {_DONE})", 1)} AS revenue_lift_vs_flat_pct,
       (SELECT MAP(list(ym ORDER BY ym), list(rev ORDER BY ym)) FROM m) AS monthly_revenue
FROM b"""


def table_overview(spark, tables_dir):
    """Row counts of the five main tables with completed count and completion rate."""
    return rp.table_overview(*inputs.five_tables(spark, tables_dir))


TABLE_OVERVIEW_SQL = f"""WITH {DISTINCT},
bs AS (SELECT COUNT(*) AS bookings, COUNT(*) FILTER (WHERE status = 'completed') AS completed FROM b)
SELECT bookings, completed, {pct('completed', 'bookings')} AS completion_pct,
       (SELECT COUNT(*) FROM r) AS reviews, (SELECT COUNT(*) FROM owners) AS owners,
       (SELECT COUNT(*) FROM walkers) AS walkers, (SELECT COUNT(*) FROM pets) AS pets
FROM bs"""


def dataset_summary(spark, tables_dir):
    """One summary row of the data set: sizes, date range, completion, revenue, surge, peak share."""
    return rp.dataset_summary(*inputs.five_tables(spark, tables_dir))


DATASET_SUMMARY_SQL = f"""WITH {DISTINCT}
SELECT (SELECT COUNT(*) FROM owners) AS owners, (SELECT COUNT(*) FROM walkers) AS walkers,
       (SELECT COUNT(*) FROM pets) AS pets, COUNT(*) AS bookings, (SELECT COUNT(*) FROM r) AS reviews,
       MIN(CAST(scheduled_at AS DATE)) AS first_date, MAX(CAST(scheduled_at AS DATE)) AS last_date,
       COUNT(*) FILTER (WHERE status = 'completed') AS completed_bookings,
       {pct("COUNT(*) FILTER (WHERE status = 'completed')", 'COUNT(*)')} AS completed_pct,
       CAST(ROUND(SUM(CASE WHEN status = 'completed' THEN final_price END), 2) AS DOUBLE) AS total_revenue,
       COUNT(*) FILTER (WHERE is_peak_hour = 1) AS peak_bookings,
       {pct('COUNT(*) FILTER (WHERE is_peak_hour = 1)', 'COUNT(*)')} AS peak_pct,
       {surge_mean('surge_multiplier', 3)} AS avg_surge
FROM b"""


def status_counts(spark, tables_dir):
    """Bookings per status over all bookings, largest first."""
    return rp.status_counts(inputs.bookings(spark, tables_dir))


STATUS_COUNTS_SQL = f"""WITH {DISTINCT}
SELECT status, COUNT(*) AS bookings,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, status ASC NULLS LAST) AS INTEGER) AS position
FROM b GROUP BY status"""


def service_counts(spark, tables_dir):
    """Bookings per service over all bookings, whatever their status."""
    return rp.service_counts(inputs.bookings(spark, tables_dir))


SERVICE_COUNTS_SQL = f"""WITH {DISTINCT}
SELECT service_type, COUNT(*) AS bookings,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, service_type ASC NULLS LAST) AS INTEGER) AS position
FROM b GROUP BY service_type"""


def price_surge_describe(spark, tables_dir):
    """Describe completed final price and surge, and the dense hourly slot counts."""
    c = inputs.completed(spark, tables_dir)
    return st.describe(c, {"final_price": 2, "surge_multiplier": 4}).unionByName(
        st.describe(dense_demand_slots(c), {"booking_count": 2}))


def _describe_sql(measure: str, source: str, col: str, places: int) -> str:
    def r(x: str) -> str:
        return f"CAST(ROUND(CAST({x} AS DECIMAL(38,12)), {places}) AS DOUBLE)"
    s = 10 ** 4
    mean = ratio(f"SUM({col} * {s})", f"COUNT({col}) * {s}", places)
    def q(p: str) -> str:
        # Exact decimal interpolation between order statistics at (n - 1) p
        # (QUANTILE_CONT interpolates in binary floating point).
        pos = f"((n - 1) * {p})"
        return (f"(SELECT SUM(CASE WHEN i = FLOOR({pos}) THEN v * (1 - ({pos} - FLOOR({pos}))) "
                f"WHEN i = FLOOR({pos}) + 1 THEN v * ({pos} - FLOOR({pos})) END) "
                f"FROM (SELECT CAST({col} AS DECIMAL(18,4)) AS v, ROW_NUMBER() OVER (ORDER BY {col}) - 1 AS i, "
                f"COUNT(*) OVER () AS n FROM {source} WHERE {col} IS NOT NULL))")
    return (f"SELECT '{measure}' AS measure, COUNT({col}) AS count, {mean} AS mean, "
            f"{r(f'STDDEV_SAMP(CAST({col} AS DOUBLE))')} AS std, {r(f'MIN({col})')} AS min, "
            f"{r(q('0.25'))} AS q25, {r(q('0.50'))} AS median, "
            f"{r(q('0.75'))} AS q75, {r(f'MAX({col})')} AS max FROM {source}")


PRICE_SURGE_DESCRIBE_SQL = (f"WITH {DENSE_SLOTS_CTE}\n"
                            + _describe_sql("final_price", "c", "final_price", 2) + "\nUNION ALL\n"
                            + _describe_sql("surge_multiplier", "c", "surge_multiplier", 4) + "\nUNION ALL\n"
                            + _describe_sql("booking_count", "slots", "booking_count", 2))


def demand_by_hour(spark, tables_dir):
    """Completed bookings per stored hour of day, marking peak hours."""
    return rp.demand_by_hour(inputs.completed(spark, tables_dir))


DEMAND_BY_HOUR_SQL = f"""WITH {DISTINCT}
SELECT hour_of_day, COUNT(*) AS bookings, COALESCE(hour_of_day IN (7, 8, 9, 17, 18, 19), FALSE) AS is_peak
FROM c GROUP BY hour_of_day"""


def peak_vs_offpeak(spark, tables_dir):
    """Peak share of completed bookings and mean price on and off peak."""
    return rp.peak_vs_offpeak(inputs.completed(spark, tables_dir))


PEAK_VS_OFFPEAK_SQL = f"""WITH {DISTINCT}
SELECT {pct('COUNT(*) FILTER (WHERE is_peak_hour = 1)', 'COUNT(*)')} AS peak_pct,
       {money_mean('final_price', 2, 'is_peak_hour = 1')} AS peak_avg_price,
       {money_mean('final_price', 2, 'is_peak_hour = 0')} AS offpeak_avg_price
FROM c"""


def demand_heatmap(spark, tables_dir):
    """Completed bookings by weekday and operating hour, zero-filled over hours 6-20."""
    return rp.demand_heatmap(inputs.completed(spark, tables_dir))


DEMAND_HEATMAP_SQL = f"""WITH {DISTINCT},
days AS (SELECT DISTINCT day_of_week FROM c),
hours AS (SELECT CAST(h AS INTEGER) AS hour_of_day FROM range(6, 21) t(h)),
counts AS (SELECT day_of_week, hour_of_day, COUNT(*) AS n FROM c WHERE hour_of_day BETWEEN 6 AND 20
           GROUP BY day_of_week, hour_of_day)
SELECT d.day_of_week, h.hour_of_day, CAST(COALESCE(n, 0) AS BIGINT) AS bookings
FROM days d CROSS JOIN hours h LEFT JOIN counts k
  ON k.day_of_week IS NOT DISTINCT FROM d.day_of_week AND k.hour_of_day = h.hour_of_day"""


def demand_by_dow(spark, tables_dir):
    """Completed bookings on each weekday, zero-filled."""
    return rp.demand_by_dow(inputs.completed(spark, tables_dir))


DEMAND_BY_DOW_SQL = f"""WITH {DISTINCT},
days AS (SELECT CAST(d AS INTEGER) AS day_of_week FROM range(0, 7) t(d)),
counts AS (SELECT day_of_week, COUNT(*) AS n FROM c GROUP BY day_of_week)
SELECT d.day_of_week, CAST(COALESCE(n, 0) AS BIGINT) AS bookings, d.day_of_week IN (5, 6) AS is_weekend
FROM days d LEFT JOIN counts k ON k.day_of_week = d.day_of_week"""


def weekday_weekend_avg(spark, tables_dir):
    """Mean of the five weekday totals and of the two weekend totals."""
    return rp.weekday_weekend_avg(rp.demand_by_dow(inputs.completed(spark, tables_dir)))


WEEKDAY_WEEKEND_AVG_SQL = f"""WITH {DISTINCT},
days AS (SELECT CAST(d AS INTEGER) AS day_of_week FROM range(0, 7) t(d)),
counts AS (SELECT day_of_week, COUNT(*) AS n FROM c GROUP BY day_of_week),
dow AS (SELECT d.day_of_week, COALESCE(n, 0) AS bookings FROM days d LEFT JOIN counts k USING (day_of_week))
SELECT AVG(CASE WHEN day_of_week < 5 THEN bookings END) AS avg_weekday_total,
       AVG(CASE WHEN day_of_week >= 5 THEN bookings END) AS avg_weekend_total
FROM dow"""


def monthly_revenue(spark, tables_dir):
    """Revenue and completed bookings per calendar month."""
    return rp.monthly_revenue(inputs.completed(spark, tables_dir))


MONTHLY_REVENUE_SQL = f"""WITH {DISTINCT}
SELECT strftime(scheduled_at, '%Y-%m') AS year_month, CAST(ROUND(SUM(final_price), 2) AS DOUBLE) AS revenue,
       COUNT(*) AS bookings
FROM c GROUP BY 1"""


def monthly_service_revenue(spark, tables_dir):
    """Revenue and completed bookings per calendar month and service."""
    return rp.monthly_service_revenue(inputs.completed(spark, tables_dir))


MONTHLY_SERVICE_REVENUE_SQL = f"""WITH {DISTINCT}
SELECT strftime(scheduled_at, '%Y-%m') AS year_month, service_type,
       CAST(ROUND(SUM(final_price), 2) AS DOUBLE) AS revenue, COUNT(*) AS bookings
FROM c GROUP BY 1, 2"""


def revenue_cube(spark, tables_dir):
    """Bookings and revenue by month, service and area, with every subtotal, for drilling down."""
    return rp.revenue_cube(inputs.completed(spark, tables_dir))


REVENUE_CUBE_SQL = f"""WITH {DISTINCT}, m AS (SELECT strftime(scheduled_at, '%Y-%m') AS year_month, service_type, zip, final_price FROM c)
SELECT year_month, service_type, zip, GROUPING(year_month) = 1 AS all_months, GROUPING(service_type) = 1 AS all_services,
       GROUPING(zip) = 1 AS all_zips, COUNT(*) AS bookings, CAST(SUM(final_price) AS DOUBLE) AS revenue
FROM m GROUP BY CUBE (year_month, service_type, zip) HAVING COUNT(*) > 0"""


def rolling_price_quantiles(spark, tables_dir, days: int = 28):
    """Prices and surge over rolling spans of days, from one stored sketch per service, date and measure."""
    out = artifacts.path(spark, tables_dir, "price_sketches")
    write_parquet(quantiles.daily_price_sketches(inputs.completed(spark, tables_dir)), out)
    return quantiles.rolling_price_quantiles(spark.read.parquet(out), days)


def revenue_totals(spark, tables_dir):
    """Total completed revenue and the mean monthly revenue over observed months."""
    return rp.revenue_totals(rp.monthly_revenue_exact(inputs.completed(spark, tables_dir)))


REVENUE_TOTALS_SQL = f"""WITH {DISTINCT},
m AS (SELECT strftime(scheduled_at, '%Y-%m') AS ym, SUM(final_price) AS rev FROM c GROUP BY 1)
SELECT CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS total_revenue,
       {ratio('SUM(rev * 100)', 'COUNT(rev) * 100', 2)} AS avg_monthly_revenue,
       COUNT(*) AS months
FROM m"""


def recent_monthly_revenue(spark, tables_dir, n: int = 6):
    """Revenue of the n latest observed months, oldest first."""
    return rp.recent_monthly_revenue(rp.monthly_revenue(inputs.completed(spark, tables_dir)), n)


RECENT_MONTHLY_REVENUE_SQL = f"""WITH {DISTINCT},
m AS (SELECT strftime(scheduled_at, '%Y-%m') AS year_month, CAST(ROUND(SUM(final_price), 2) AS DOUBLE) AS revenue
      FROM c GROUP BY 1 ORDER BY 1 DESC LIMIT 6)
SELECT year_month, revenue, CAST(ROW_NUMBER() OVER (ORDER BY year_month) AS INTEGER) AS position FROM m"""


def surge_histogram(spark, tables_dir):
    """Thirty equal-width surge bins from min to max, empty bins kept."""
    return st.surge_histogram(inputs.completed(spark, tables_dir))


SURGE_HISTOGRAM_SQL = f"""WITH {DISTINCT},
u AS (SELECT CAST(surge_multiplier * 10000 AS BIGINT) AS u FROM c),
mm AS (SELECT CASE WHEN MIN(u) = MAX(u) THEN MIN(u) - 5000 ELSE MIN(u) END AS lo,
              CASE WHEN MIN(u) = MAX(u) THEN MAX(u) + 5000 ELSE MAX(u) END AS hi FROM u),
binned AS (SELECT LEAST((u - lo) * 30 // (hi - lo), 29) AS bin FROM u, mm),
grid AS (SELECT CAST(k AS INTEGER) AS bin, lo, hi FROM range(0, 30) t(k), mm WHERE lo IS NOT NULL)
SELECT g.bin, CAST(g.lo * 30 + g.bin * (g.hi - g.lo) AS DOUBLE) / 300000.0 AS lower,
       CAST(g.lo * 30 + (g.bin + 1) * (g.hi - g.lo) AS DOUBLE) / 300000.0 AS upper,
       CAST((SELECT COUNT(*) FROM binned x WHERE x.bin = g.bin) AS BIGINT) AS bookings
FROM grid g"""


def surge_by_hour(spark, tables_dir):
    """Mean surge of completed bookings per stored hour of day."""
    return rp.surge_by(inputs.completed(spark, tables_dir), "hour_of_day")


SURGE_BY_HOUR_SQL = f"""WITH {DISTINCT}
SELECT hour_of_day, AVG(CAST(surge_multiplier AS DOUBLE)) AS avg_surge FROM c GROUP BY hour_of_day"""


def surge_by_dow(spark, tables_dir):
    """Mean surge of completed bookings per stored weekday."""
    return rp.surge_by(inputs.completed(spark, tables_dir), "day_of_week")


SURGE_BY_DOW_SQL = f"""WITH {DISTINCT}
SELECT day_of_week, AVG(CAST(surge_multiplier AS DOUBLE)) AS avg_surge FROM c GROUP BY day_of_week"""


def surge_spread(spark, tables_dir):
    """Mean, min, max and sample standard deviation of completed surge."""
    return rp.surge_spread(inputs.completed(spark, tables_dir))


SURGE_SPREAD_SQL = f"""WITH {DISTINCT}
SELECT AVG(CAST(surge_multiplier AS DOUBLE)) AS mean_surge, CAST(MIN(surge_multiplier) AS DOUBLE) AS min_surge,
       CAST(MAX(surge_multiplier) AS DOUBLE) AS max_surge, STDDEV_SAMP(CAST(surge_multiplier AS DOUBLE)) AS std_surge
FROM c"""


def service_mix(spark, tables_dir):
    """Completed bookings per service with label, share and revenue, largest first."""
    return rp.service_mix(inputs.completed(spark, tables_dir), inputs.services(spark, tables_dir))


SERVICE_MIX_SQL = f"""WITH {DISTINCT},
a AS (SELECT service_type, COUNT(*) AS bookings, SUM(final_price) AS rev FROM c GROUP BY service_type),
t AS (SELECT SUM(bookings) AS total FROM a)
SELECT a.service_type, s.label, a.bookings, {pct('a.bookings', 't.total')} AS share_pct,
       CAST(ROUND(a.rev, 2) AS DOUBLE) AS revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY a.bookings DESC, a.service_type) AS INTEGER) AS position
FROM a CROSS JOIN t LEFT JOIN services s ON s.service_type = a.service_type"""


def rating_distribution(spark, tables_dir):
    """Reviews per star rating."""
    return rp.rating_distribution(inputs.reviews(spark, tables_dir))


RATING_DISTRIBUTION_SQL = f"""WITH {DISTINCT}
SELECT rating, COUNT(*) AS reviews FROM r WHERE rating IS NOT NULL GROUP BY rating"""


def sentiment_distribution(spark, tables_dir):
    """Reviews and share per stored sentiment label."""
    return rp.sentiment_distribution(inputs.reviews(spark, tables_dir))


SENTIMENT_DISTRIBUTION_SQL = f"""WITH {DISTINCT},
a AS (SELECT sentiment_label, COUNT(*) AS reviews FROM r WHERE sentiment_label IS NOT NULL GROUP BY 1),
t AS (SELECT SUM(reviews) AS total FROM a)
SELECT sentiment_label, upper(substr(sentiment_label, 1, 1)) || lower(substr(sentiment_label, 2)) AS display_label,
       reviews, {pct('reviews', 'total')} AS share_pct
FROM a CROSS JOIN t"""


def review_kpis(spark, tables_dir):
    """Mean star rating and positive and negative shares of reviews."""
    return rp.review_kpis(inputs.reviews(spark, tables_dir))


REVIEW_KPIS_SQL = f"""WITH {DISTINCT}
SELECT COUNT(*) AS reviews, {ratio('SUM(rating)', 'COUNT(rating)', 2)} AS avg_rating,
       {pct("COUNT(*) FILTER (WHERE sentiment_label = 'positive')", 'COUNT(*)')} AS positive_pct,
       {pct("COUNT(*) FILTER (WHERE sentiment_label = 'negative')", 'COUNT(*)')} AS negative_pct
FROM r"""


def correlation_matrix(spark, tables_dir):
    """Pearson correlations among seven measures of completed bookings, long form."""
    return st.correlation_matrix(inputs.completed(spark, tables_dir))


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN STDDEV_SAMP(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
    return (f"CASE WHEN STDDEV_SAMP(CAST({a} AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST({b} AS DOUBLE)) > 0 "
            f"THEN CORR(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END")


CORRELATION_MATRIX_SQL = f"WITH {DISTINCT}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr_sql(a, b)} AS corr FROM c"
    for a in st.CORRELATION_MEASURES for b in st.CORRELATION_MEASURES)


def surge_correlations(spark, tables_dir):
    """Correlation of six booking attributes with surge, strongest first."""
    return st.surge_correlations(inputs.completed(spark, tables_dir))


SURGE_CORRELATIONS_SQL = f"WITH {DISTINCT}, x AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {_corr_sql(f, 'surge_multiplier')} AS corr FROM c"
    for f in st.SURGE_CORRELATION_FEATURES) + """)
SELECT feature, corr, CAST(ROW_NUMBER() OVER (ORDER BY ROUND(ABS(corr), 12) DESC NULLS LAST, feature) AS INTEGER) AS position
FROM x"""


def approx_price_quantiles(spark, tables_dir):
    """Approximate quartiles and 90th percentile of completed price and surge per service."""
    return st.approx_quantiles(inputs.completed(spark, tables_dir))


def cancellation_rates(spark, tables_dir):
    """Cancelled and no-show shares of bookings per service."""
    return rp.cancellation_rates(inputs.bookings(spark, tables_dir))


CANCELLATION_RATES_SQL = f"""WITH {DISTINCT}
SELECT service_type, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE status = 'no_show') AS no_show,
       {pct("COUNT(*) FILTER (WHERE status = 'cancelled')", 'COUNT(*)')} AS cancelled_pct,
       {pct("COUNT(*) FILTER (WHERE status = 'no_show')", 'COUNT(*)')} AS no_show_pct
FROM b GROUP BY service_type"""


def zip_demand_share(spark, tables_dir):
    """Completed bookings, share, revenue and mean surge per zip area."""
    return rp.zip_demand_share(inputs.completed(spark, tables_dir))


ZIP_DEMAND_SHARE_SQL = f"""WITH {DISTINCT},
a AS (SELECT zip, COUNT(*) AS bookings, SUM(final_price) AS rev, SUM(surge_multiplier * 10000) AS su
      FROM c GROUP BY zip),
t AS (SELECT SUM(bookings) AS total FROM a)
SELECT zip, bookings, {pct('bookings', 'total')} AS share_pct, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue,
       {ratio('su', 'bookings * 10000', 4)} AS avg_surge
FROM a CROSS JOIN t"""


def client_activity(spark, tables_dir):
    """Bookings, completed bookings, revenue and first and last booking per client."""
    return rp.client_activity(inputs.bookings(spark, tables_dir))


CLIENT_ACTIVITY_SQL = f"""WITH {DISTINCT}
SELECT client_id, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE status = 'completed') AS completed,
       COALESCE(CAST(ROUND(SUM(CASE WHEN status = 'completed' THEN final_price END), 2) AS DOUBLE), 0.0) AS revenue,
       MIN(scheduled_at) AS first_booking, MAX(scheduled_at) AS last_booking
FROM b GROUP BY client_id"""


def review_posting_delay(spark, tables_dir):
    """Hours from visit to review per service, with the share posted more than 72 hours later."""
    return rp.review_posting_delay(inputs.reviews(spark, tables_dir), inputs.bookings(spark, tables_dir))


REVIEW_POSTING_DELAY_SQL = f"""WITH {DISTINCT},
j AS (SELECT b.service_type, (epoch_us(r.posted_at) - epoch_us(b.scheduled_at)) / 3.6e9 AS h
      FROM r JOIN b ON b.booking_id = r.booking_id)
SELECT service_type, COUNT(*) AS reviews, AVG(h) AS avg_delay_hours, COUNT(*) FILTER (WHERE h > 72) AS late,
       {pct('COUNT(*) FILTER (WHERE h > 72)', 'COUNT(*)')} AS late_pct
FROM j GROUP BY service_type"""


def walker_utilisation(spark, tables_dir):
    """Booked daytime minutes per walker and day against an eight-hour day."""
    booked = (F.col("status") != "cancelled") & F.col("walker_id").isNotNull()
    return rp.walker_utilisation(inputs.table(spark, tables_dir, "bookings", booked))


WALKER_UTILISATION_SQL = f"""WITH {DISTINCT},
a AS (SELECT walker_id, CAST(scheduled_at AS DATE) AS date,
             COUNT(*) FILTER (WHERE service_type IS DISTINCT FROM 'overnight') AS visits,
             COALESCE(SUM(duration_min) FILTER (WHERE service_type IS DISTINCT FROM 'overnight'), 0) AS booked_minutes,
             COUNT(*) FILTER (WHERE service_type = 'overnight') AS overnight_stays
      FROM b WHERE status <> 'cancelled' AND walker_id IS NOT NULL GROUP BY walker_id, CAST(scheduled_at AS DATE))
SELECT walker_id, date, visits, CAST(booked_minutes AS BIGINT) AS booked_minutes, overnight_stays,
       {pct('booked_minutes', '480')} AS utilisation_pct, booked_minutes > 480 AS over_assigned
FROM a"""


def repeat_booking_rate(spark, tables_dir):
    """Share of clients who book again within 30 days of their first completed booking, per its service.

    Identical copies of a booking change neither a client's first completed
    booking nor whether another booking follows it, so the table is read as
    stored, without the de-duplication shuffle.
    """
    return rp.repeat_booking_rate(inputs.raw(spark, tables_dir, "bookings"))


REPEAT_BOOKING_RATE_SQL = f"""WITH {DISTINCT},
f AS (SELECT client_id, scheduled_at AS t0, booking_id AS first_id, service_type AS first_service
      FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY scheduled_at, booking_id) AS rn
            FROM c WHERE client_id IS NOT NULL AND scheduled_at IS NOT NULL) WHERE rn = 1),
p AS (SELECT f.client_id, f.first_service,
             COUNT(*) FILTER (WHERE b.booking_id <> f.first_id AND b.scheduled_at >= f.t0
                              AND b.scheduled_at <= f.t0 + INTERVAL 30 DAY) > 0 AS again
      FROM f JOIN b ON b.client_id = f.client_id GROUP BY f.client_id, f.first_service)
SELECT first_service, COUNT(*) AS clients, COUNT(*) FILTER (WHERE again) AS repeat_clients,
       {pct('COUNT(*) FILTER (WHERE again)', 'COUNT(*)')} AS repeat_pct
FROM p GROUP BY first_service"""


def pet_energy_mix(spark, tables_dir):
    """Completed bookings, share, mean surge and price per pet energy level and service."""
    return rp.pet_energy_mix(inputs.completed(spark, tables_dir), inputs.pets(spark, tables_dir))


PET_ENERGY_MIX_SQL = f"""WITH {DISTINCT}, p AS (SELECT DISTINCT pet_id, energy FROM pets),
a AS (SELECT p.energy, c.service_type, COUNT(*) AS bookings,
             SUM(c.surge_multiplier * 10000) AS su, COUNT(c.surge_multiplier) AS ns,
             SUM(c.final_price * 100) AS pr, COUNT(c.final_price) AS np
      FROM c LEFT JOIN p ON c.pet_id = p.pet_id GROUP BY p.energy, c.service_type),
t AS (SELECT *, SUM(bookings) OVER (PARTITION BY energy) AS level_total FROM a)
SELECT energy, service_type, bookings, {pct('bookings', 'level_total')} AS share_pct,
       {ratio('su', 'ns * 10000', 4)} AS avg_surge, {ratio('pr', 'np * 100', 2)} AS avg_price
FROM t"""


def surge_tier_revenue(spark, tables_dir):
    """Completed bookings, revenue and revenue share per surge tier and service."""
    return rp.surge_tier_revenue(inputs.completed(spark, tables_dir))


SURGE_TIER_REVENUE_SQL = f"""WITH {DISTINCT},
a AS (SELECT CASE WHEN surge_multiplier >= 1.25 THEN 'high' WHEN surge_multiplier >= 1.10 THEN 'medium'
                  WHEN surge_multiplier IS NOT NULL THEN 'standard' END AS tier,
             service_type, COUNT(*) AS bookings, SUM(final_price) AS rev,
             SUM(surge_multiplier * 10000) AS su, COUNT(surge_multiplier) AS ns
      FROM c GROUP BY ALL),
t AS (SELECT *, SUM(rev) OVER () AS total FROM a)
SELECT tier, service_type, bookings, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue,
       {pct('rev * 100', 'total * 100')} AS revenue_share_pct, {ratio('su', 'ns * 10000', 4)} AS avg_surge
FROM t"""


def zip_supply_gap(spark, tables_dir):
    """Completed bookings per zip and hour against the walkers living in that zip."""
    return rp.zip_supply_gap(inputs.completed(spark, tables_dir), inputs.walkers(spark, tables_dir))


ZIP_SUPPLY_GAP_SQL = f"""WITH {DISTINCT},
d AS (SELECT zip, hour_of_day, COUNT(*) AS bookings FROM c WHERE zip IS NOT NULL GROUP BY zip, hour_of_day),
s AS (SELECT zip, COUNT(*) AS walkers FROM walkers WHERE zip IS NOT NULL GROUP BY zip)
SELECT d.zip, d.hour_of_day, d.bookings, CAST(COALESCE(s.walkers, 0) AS BIGINT) AS walkers,
       {ratio('d.bookings * 100', 'COALESCE(s.walkers, 0) * 100', 2)} AS bookings_per_walker
FROM d LEFT JOIN s ON d.zip = s.zip"""
