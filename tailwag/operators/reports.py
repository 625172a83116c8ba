"""Descriptive reports over bookings and reviews.

Inputs are distinct rows (one per key).  Every report is one scan with a
partial (map-side) aggregate; rankings and shares are computed on the
aggregated rows, whose number is bounded by the grouping domain (statuses,
services, hours, weekdays, months), never by the data size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.calendar import is_peak, year_month
from tailwag.functions.labels import capitalised
from tailwag.functions.pricing import pricing_tier
from tailwag.functions.numeric import INT_DECIMAL, MEAN_COUNT_DECIMAL, exact_mean, half_up, pct, to_double
from tailwag.operators.bookings import completed_bookings


def _over_all() -> Window:
    """A window over an aggregated result; its rows are bounded by the grouping domain."""
    return Window.partitionBy()


def _position(*order: Column) -> Column:
    return F.row_number().over(Window.orderBy(*order))


def _count_by(df: DataFrame, key: str, name: str = "bookings") -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counted.withColumn("position", _position(F.col(name).desc(), F.col(key).asc_nulls_last()))


def status_counts(bookings: DataFrame) -> DataFrame:
    return _count_by(bookings, "status").select("status", "bookings", "position")


def service_counts(bookings: DataFrame) -> DataFrame:
    return _count_by(bookings, "service_type").select("service_type", "bookings", "position")


def one_row(*rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row (no cross join)."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return unioned.agg(*[F.max(c).alias(c) for c in unioned.columns])


def table_overview(bookings, reviews, owners, walkers, pets) -> DataFrame:
    b = bookings.agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "completed").alias("completed"),
    )
    others = [
        t.agg(F.count(F.lit(1)).alias(n))
        for t, n in ((reviews, "reviews"), (owners, "owners"), (walkers, "walkers"), (pets, "pets"))
    ]
    row = one_row(b, *others)
    return row.select(
        "bookings", "completed",
        pct(F.col("completed"), F.col("bookings")).alias("completion_pct"),
        "reviews", "owners", "walkers", "pets",
    )


def demand_by_hour(bookings: DataFrame) -> DataFrame:
    c = completed_bookings(bookings)
    return (c.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("bookings"))
            .withColumn("is_peak", is_peak(F.col("hour_of_day"))))


def peak_vs_offpeak(bookings: DataFrame) -> DataFrame:
    c = completed_bookings(bookings)
    peak = F.col("is_peak_hour") == 1
    off = F.col("is_peak_hour") == 0
    return c.agg(
        pct(F.count_if(peak), F.count(F.lit(1))).alias("peak_pct"),
        half_up(exact_mean(F.when(peak, F.col("final_price"))), 2).alias("peak_avg_price"),
        half_up(exact_mean(F.when(off, F.col("final_price"))), 2).alias("offpeak_avg_price"),
    )


def demand_heatmap(bookings: DataFrame) -> DataFrame:
    """Weekday x operating-hour counts, zero-filled over hours 6-20 for observed weekdays."""
    c = completed_bookings(bookings)
    hours = list(range(config.FIRST_HOUR, config.LAST_HOUR + 1))
    in_hours = F.col("hour_of_day").between(config.FIRST_HOUR, config.LAST_HOUR)
    # A fixed pivot: one conditional count per operating hour, in one aggregate.
    wide = c.groupBy("day_of_week").agg(
        *[F.count_if(in_hours & (F.col("hour_of_day") == h)).alias(f"h{h}") for h in hours]
    )
    stack = ", ".join(f"{h}, h{h}" for h in hours)
    return wide.select(
        "day_of_week",
        F.expr(f"stack({len(hours)}, {stack}) as (hour_of_day, bookings)"),
    ).select("day_of_week", F.col("hour_of_day").cast("int"), F.col("bookings").cast("bigint"))


def demand_by_dow(bookings: DataFrame) -> DataFrame:
    c = completed_bookings(bookings)
    counts = c.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("bookings"))
    spark = bookings.sparkSession
    days = spark.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    return (days.join(F.broadcast(counts), "day_of_week", "left")
            .select("day_of_week", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                    F.col("day_of_week").isin(list(config.WEEKEND_DAYS)).alias("is_weekend")))


def weekday_weekend_avg(by_dow: DataFrame) -> DataFrame:
    """Mean of the five whole-history weekday totals and of the two weekend totals."""
    return by_dow.agg(
        F.avg(F.when(~F.col("is_weekend"), F.col("bookings").cast("double"))).alias("avg_weekday_total"),
        F.avg(F.when(F.col("is_weekend"), F.col("bookings").cast("double"))).alias("avg_weekend_total"),
    )


def monthly_revenue_exact(bookings: DataFrame) -> DataFrame:
    """Completed revenue (exact decimal) and bookings per yyyy-MM."""
    c = completed_bookings(bookings)
    return c.groupBy(year_month(F.col("scheduled_at")).alias("year_month")).agg(
        F.sum("final_price").alias("revenue_exact"), F.count(F.lit(1)).alias("bookings"))


def monthly_revenue(bookings: DataFrame) -> DataFrame:
    m = monthly_revenue_exact(bookings)
    return m.select("year_month", half_up(F.col("revenue_exact"), 2).alias("revenue"), "bookings")


def monthly_service_revenue(bookings: DataFrame) -> DataFrame:
    c = completed_bookings(bookings)
    return c.groupBy(year_month(F.col("scheduled_at")).alias("year_month"), "service_type").agg(
        half_up(F.sum("final_price"), 2).alias("revenue"), F.count(F.lit(1)).alias("bookings"))


def revenue_cube(bookings: DataFrame) -> DataFrame:
    """Completed bookings and revenue by month, service and zip, with every subtotal.

    The flags all_months, all_services and all_zips tell a subtotal from
    bookings without a zip.  Partial sums of each combination are made
    before the shuffle, which so holds few rows for each.
    """
    parts = {"year_month": "all_months", "service_type": "all_services", "zip": "all_zips"}
    rows = completed_bookings(bookings).select(year_month(F.col("scheduled_at")).alias("year_month"), "service_type", "zip", "final_price")
    return rows.cube(*parts).agg(
        *((F.grouping(column) == 1).alias(flag) for column, flag in parts.items()),
        F.count("*").alias("bookings"), half_up(F.sum("final_price"), 2).alias("revenue")).where("bookings > 0")


def revenue_totals(monthly_exact: DataFrame) -> DataFrame:
    """Totals over the monthly rows (revenue kept exact until the final rounding)."""
    return monthly_exact.agg(
        half_up(F.sum("revenue_exact"), 2).alias("total_revenue"),
        half_up(exact_mean(F.col("revenue_exact")), 2).alias("avg_monthly_revenue"),
        F.count(F.lit(1)).alias("months"),
    )


def recent_monthly_revenue(monthly: DataFrame, n: int = 6) -> DataFrame:
    """The n latest observed months, oldest first."""
    if n < 1:
        raise ValueError("n must be at least 1")
    latest = monthly.orderBy(F.col("year_month").desc()).limit(n)
    return latest.select(
        "year_month", "revenue",
        F.row_number().over(Window.orderBy("year_month")).alias("position"),
    )


def surge_by(bookings: DataFrame, key: str) -> DataFrame:
    c = completed_bookings(bookings)
    return c.groupBy(key).agg(to_double(exact_mean(F.col("surge_multiplier"))).alias("avg_surge"))


def surge_spread(bookings: DataFrame) -> DataFrame:
    c = completed_bookings(bookings)
    s = F.col("surge_multiplier")
    return c.agg(
        to_double(exact_mean(s)).alias("mean_surge"),
        to_double(F.min(s)).alias("min_surge"),
        to_double(F.max(s)).alias("max_surge"),
        F.stddev_samp(s.cast("double")).alias("std_surge"),
    )


def service_mix(bookings: DataFrame, services: DataFrame) -> DataFrame:
    c = completed_bookings(bookings)
    agg = c.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("final_price").alias("revenue_exact"))
    total = F.sum("bookings").over(_over_all())
    labels = services.select("service_type", "label")
    return (
        agg.join(F.broadcast(labels), "service_type", "left")
        .select(
            "service_type", "label", "bookings",
            pct(F.col("bookings"), total).alias("share_pct"),
            half_up(F.col("revenue_exact"), 2).alias("revenue"),
        )
        .withColumn("position", _position(F.col("bookings").desc(), F.col("service_type")))
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("rating").isNotNull())
            .groupBy("rating").agg(F.count(F.lit(1)).alias("reviews")))


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    agg = (reviews.where(F.col("sentiment_label").isNotNull())
           .groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("reviews")))
    return agg.select(
        "sentiment_label",
        capitalised(F.col("sentiment_label")).alias("display_label"),
        "reviews",
        pct(F.col("reviews"), F.sum("reviews").over(_over_all())).alias("share_pct"),
    )


def review_kpis(reviews: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return reviews.agg(
        n.alias("reviews"),
        half_up(exact_mean(F.col("rating").cast(INT_DECIMAL)), 2).alias("avg_rating"),
        pct(F.count_if(F.col("sentiment_label") == "positive"), F.when(n > 0, n)).alias("positive_pct"),
        pct(F.count_if(F.col("sentiment_label") == "negative"), F.when(n > 0, n)).alias("negative_pct"),
    )


def booking_month_partials(bookings: DataFrame) -> DataFrame:
    """Per-month additive partials of the key figures; the summary folds these rows.

    The rows are bounded by the number of months, so the summary's last step
    is small whatever the data size.  The streaming summary keeps exactly
    these partials as its state.
    """
    done = F.col("status") == "completed"
    peak = done & (F.col("is_peak_hour") == 1)
    off = done & (F.col("is_peak_hour") == 0)
    return bookings.groupBy(year_month(F.col("scheduled_at")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(done).alias("n_done"),
        F.sum(F.when(done, F.col("final_price"))).alias("rev_done"),
        F.sum(F.when(done, F.col("surge_multiplier"))).alias("surge_done"),
        F.count_if(peak).alias("n_peak"),
        F.sum(F.when(peak, F.col("final_price"))).alias("rev_peak"),
        F.count_if(off).alias("n_off"),
        F.sum(F.when(off, F.col("final_price"))).alias("rev_off"),
    )


def summary_from_partials(partials: DataFrame, recent_months: int = 6) -> DataFrame:
    """Fold monthly partials into the dashboard's key-figure row."""
    n_all = F.sum("n_all")
    n_done = F.sum("n_done")
    # Narrow sums keep at least 16 decimal places in the exact means.
    dec = "decimal(15,0)"
    money = "decimal(24,2)"
    mean_surge = F.try_divide(F.sum("surge_done").cast("decimal(20,4)"), n_done.cast(dec))
    month_entry = F.when(F.col("n_done") > 0, F.struct(
        F.col("year_month").alias("key"), half_up(F.col("rev_done"), 2).alias("value")))
    months = F.array_sort(F.collect_list(month_entry))
    recent = F.filter(months, lambda e, i: i >= F.size(months) - F.lit(recent_months))
    return partials.agg(
        F.coalesce(n_all, F.lit(0)).cast("bigint").alias("total_bookings"),
        F.coalesce(n_done, F.lit(0)).cast("bigint").alias("completed_bookings"),
        pct(n_done, n_all).alias("completion_rate_pct"),
        half_up(F.sum("rev_done"), 2).alias("total_revenue"),
        half_up(mean_surge, 4).alias("avg_surge"),
        pct(F.sum("n_peak"), n_done).alias("peak_hour_pct"),
        half_up(F.try_divide(F.sum("rev_peak").cast(money), F.sum("n_peak").cast(dec)), 2).alias("peak_avg_price"),
        half_up(F.try_divide(F.sum("rev_off").cast(money), F.sum("n_off").cast(dec)), 2).alias("offpeak_avg_price"),
        half_up((mean_surge - F.lit(1)) * F.lit(100), 1).alias("revenue_lift_vs_flat_pct"),
        # No completed month is an empty group: null, like the other figures.
        F.when(F.size(months) > 0, F.map_from_entries(recent)).cast("map<string,double>").alias("monthly_revenue"),
    )


def booking_summary(bookings: DataFrame) -> DataFrame:
    return summary_from_partials(booking_month_partials(bookings))


def dataset_summary(bookings, reviews, owners, walkers, pets) -> DataFrame:
    done = F.col("status") == "completed"
    d = F.to_date("scheduled_at")
    b = bookings.agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count_if(done).alias("completed_bookings"),
        F.sum(F.when(done, F.col("final_price"))).alias("revenue_exact"),
        F.count_if(F.col("is_peak_hour") == 1).alias("peak_bookings"),
        exact_mean(F.col("surge_multiplier")).alias("surge_exact"),
    )
    others = [t.agg(F.count(F.lit(1)).alias(n)) for t, n in
              ((owners, "owners"), (walkers, "walkers"), (pets, "pets"), (reviews, "reviews"))]
    row = one_row(b, *others)
    return row.select(
        "owners", "walkers", "pets", "bookings", "reviews", "first_date", "last_date",
        "completed_bookings",
        pct(F.col("completed_bookings"), F.col("bookings")).alias("completed_pct"),
        half_up(F.col("revenue_exact"), 2).alias("total_revenue"),
        "peak_bookings",
        pct(F.col("peak_bookings"), F.col("bookings")).alias("peak_pct"),
        half_up(F.col("surge_exact"), 3).alias("avg_surge"),
    )


def cancellation_rates(bookings: DataFrame) -> DataFrame:
    """Per service: bookings, cancelled and no-show counts and shares (1 place)."""
    st = F.col("status")
    agg = bookings.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(st == "cancelled").alias("cancelled"),
        F.count_if(st == "no_show").alias("no_show"),
    )
    return agg.select(
        "service_type", "bookings", "cancelled", "no_show",
        pct(F.col("cancelled"), F.col("bookings")).alias("cancelled_pct"),
        pct(F.col("no_show"), F.col("bookings")).alias("no_show_pct"),
    )


def zip_demand_share(bookings: DataFrame) -> DataFrame:
    """Per zip area (null zip as its own row): completed bookings, share, revenue and mean surge."""
    c = completed_bookings(bookings)
    agg = c.groupBy("zip").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("final_price").alias("revenue_exact"),
        exact_mean(F.col("surge_multiplier")).alias("surge_exact"),
    )
    return agg.select(
        "zip", "bookings",
        pct(F.col("bookings"), F.sum("bookings").over(_over_all())).alias("share_pct"),
        half_up(F.col("revenue_exact"), 2).alias("revenue"),
        half_up(F.col("surge_exact"), 4).alias("avg_surge"),
    )


def client_activity(bookings: DataFrame) -> DataFrame:
    """Per client: bookings, completed bookings, completed revenue, first and last booking time.

    Client activity is heavy-tailed; the partial aggregate combines a busy
    client's rows on each executor before the shuffle.
    """
    done = F.col("status") == "completed"
    return bookings.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(done).alias("completed"),
        F.coalesce(half_up(F.sum(F.when(done, F.col("final_price"))), 2), F.lit(0.0)).alias("revenue"),
        F.min("scheduled_at").alias("first_booking"),
        F.max("scheduled_at").alias("last_booking"),
    )


LATE_REVIEW_HOURS = 72


def review_posting_delay(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per service: reviews of known bookings, mean hours from visit to review, share posted late.

    Late means more than 72 hours after the visit.  Reviews whose booking is
    unknown are left out.
    """
    b = bookings.select(F.col("booking_id").alias("_bid"), "service_type", "scheduled_at")
    j = reviews.select("review_id", "booking_id", "posted_at").join(b, F.col("booking_id") == F.col("_bid"), "inner")
    delay = F.col("posted_at") - F.col("scheduled_at")  # both without zone: no clock change between them counts
    part = lambda unit: F.extract(F.lit(unit), delay).cast("double")
    hours = part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600
    late = delay > F.make_dt_interval(hours=F.lit(LATE_REVIEW_HOURS))
    agg = j.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(hours).alias("avg_delay_hours"), F.count_if(late).alias("late"))
    return agg.select("service_type", "reviews", "avg_delay_hours", "late",
                      pct(F.col("late"), F.col("reviews")).alias("late_pct"))


WORKDAY_MINUTES = 8 * 60
NIGHT_SERVICES = ("overnight",)


def walker_utilisation(bookings: DataFrame) -> DataFrame:
    """Per walker and day: booked daytime minutes against an eight-hour day.

    Booked means not cancelled (completed and no-show bookings both held the
    walker's time).  Walks and drop-ins count towards the day; overnight stays
    run through the night and are counted apart.  Bookings without a walker
    are left out.  A busy walker's rows are combined per day before the
    shuffle, so an agency walker with a large share of bookings stays cheap.
    """
    night = F.col("service_type").isin(*NIGHT_SERVICES)
    day = ~night | F.col("service_type").isNull()
    booked = bookings.where((F.col("status") != "cancelled") & F.col("walker_id").isNotNull())
    agg = booked.groupBy("walker_id", F.to_date("scheduled_at").alias("date")).agg(
        F.count_if(day).alias("visits"),
        F.coalesce(F.sum(F.when(day, F.col("duration_min").cast("long"))), F.lit(0).cast("long")).alias("booked_minutes"),
        F.count_if(night).alias("overnight_stays"),
    )
    return agg.select(
        "walker_id", "date", "visits", "booked_minutes", "overnight_stays",
        pct(F.col("booked_minutes"), F.lit(WORKDAY_MINUTES)).alias("utilisation_pct"),
        (F.col("booked_minutes") > WORKDAY_MINUTES).alias("over_assigned"),
    )


REPEAT_WINDOW_DAYS = 30


def repeat_booking_rate(bookings: DataFrame) -> DataFrame:
    """Per service of each client's first completed booking: clients and the share who book again.

    A client books again when any other booking of theirs (whatever its
    status) is scheduled at or after the first completed one and at most 30
    days later.  The first completed booking is the earliest (ties by
    booking_id).  Clients without a completed booking are not counted.

    Before the join, bookings are reduced to one row per client and time with
    the smallest and largest booking_id, which is enough to tell whether
    another booking stands there; a busy client thus brings no more rows than
    there are times.
    """
    firsts = (completed_bookings(bookings)
              .where(F.col("client_id").isNotNull() & F.col("scheduled_at").isNotNull())
              .groupBy("client_id")
              .agg(F.min(F.struct("scheduled_at", "booking_id", "service_type")).alias("_f"))
              .select(F.col("client_id").alias("_cid"), F.col("_f.scheduled_at").alias("_t0"),
                      F.col("_f.booking_id").alias("_first"), F.col("_f.service_type").alias("first_service")))
    t, t0 = F.col("scheduled_at"), F.col("_t0")
    other = (F.col("_low") != F.col("_first")) | (F.col("_high") != F.col("_first"))
    again = (other & (t >= t0)
             & (t <= t0 + F.make_dt_interval(F.lit(REPEAT_WINDOW_DAYS))))
    per_client = (bookings.groupBy("client_id", "scheduled_at")
                  .agg(F.min("booking_id").alias("_low"), F.max("booking_id").alias("_high"))
                  .join(firsts, F.col("client_id") == F.col("_cid"))
                  .groupBy("_cid", "first_service")
                  .agg((F.count_if(again) > 0).alias("_again")))
    agg = per_client.groupBy("first_service").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col("_again")).alias("repeat_clients"))
    return agg.select("first_service", "clients", "repeat_clients",
                      pct(F.col("repeat_clients"), F.col("clients")).alias("repeat_pct"))


def pet_energy_mix(bookings: DataFrame, pets: DataFrame) -> DataFrame:
    """Per pet energy level and service: completed bookings, share of the level, mean surge and price.

    Bookings without a pet, or whose pet is not in the pets table, fall in
    the null level, as do pets without a recorded energy.  Bookings are
    summed per pet and service before the join, so the join carries at most
    one row per pet and service however many times a pet was booked.
    """
    c = completed_bookings(bookings)
    per_pet = c.groupBy("pet_id", "service_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("surge_multiplier").alias("su"), F.count("surge_multiplier").alias("ns"),
        F.sum("final_price").alias("pr"), F.count("final_price").alias("np"),
    )
    p = pets.select(F.col("pet_id").alias("_pid"), "energy")
    joined = per_pet.join(p, F.col("pet_id") == F.col("_pid"), "left")
    agg = joined.groupBy("energy", "service_type").agg(
        F.sum("n").alias("bookings"), F.sum("su").alias("su"), F.sum("ns").alias("ns"),
        F.sum("pr").alias("pr"), F.sum("np").alias("np"),
    )
    level = Window.partitionBy("energy")
    return agg.select(
        "energy", "service_type", "bookings",
        pct(F.col("bookings"), F.sum("bookings").over(level)).alias("share_pct"),
        half_up(F.try_divide(F.col("su"), F.col("ns").cast(MEAN_COUNT_DECIMAL)), 4).alias("avg_surge"),
        half_up(F.try_divide(F.col("pr"), F.col("np").cast(MEAN_COUNT_DECIMAL)), 2).alias("avg_price"),
    )


def surge_tier_revenue(bookings: DataFrame) -> DataFrame:
    """Per pricing tier of the charged surge and service: completed bookings, revenue and its share.

    Tiers are the published bands (high from 1.25, medium from 1.10, else
    standard).  The share is of all completed revenue, computed in whole
    cents; avg_surge is the exact mean, 4 places.
    """
    c = completed_bookings(bookings)
    agg = c.groupBy(pricing_tier(F.col("surge_multiplier")).alias("tier"), "service_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("final_price").alias("revenue_exact"),
        exact_mean(F.col("surge_multiplier")).alias("surge_exact"),
    )
    cents = F.col("revenue_exact") * F.lit(100)
    return agg.select(
        "tier", "service_type", "bookings",
        half_up(F.col("revenue_exact"), 2).alias("revenue"),
        pct(cents, F.sum(cents).over(_over_all())).alias("revenue_share_pct"),
        half_up(F.col("surge_exact"), 4).alias("avg_surge"),
    )


def zip_supply_gap(bookings: DataFrame, walkers: DataFrame) -> DataFrame:
    """Per zip and stored hour: completed bookings against the walkers whose home zip it is.

    Bookings without a zip are left out; a zip with bookings but no resident
    walker has 0 walkers and a null ratio.  Both sides are aggregated before
    the join, so it carries one row per (zip, hour) and one per zip.
    """
    demand = (completed_bookings(bookings).where(F.col("zip").isNotNull())
              .groupBy("zip", "hour_of_day").agg(F.count(F.lit(1)).alias("bookings")))
    supply = (walkers.where(F.col("zip").isNotNull()).groupBy(F.col("zip").alias("_zip"))
              .agg(F.count(F.lit(1)).alias("walkers")))
    joined = demand.join(supply, F.col("zip") == F.col("_zip"), "left")
    w = F.coalesce(F.col("walkers"), F.lit(0)).cast("bigint")
    return joined.select(
        "zip", "hour_of_day", "bookings", w.alias("walkers"),
        half_up(F.try_divide(F.col("bookings").cast(INT_DECIMAL), w.cast(MEAN_COUNT_DECIMAL)), 2)
        .alias("bookings_per_walker"),
    )
