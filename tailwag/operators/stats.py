"""Statistical summaries: describe, correlations, surge histogram, quantiles.

Exact quantiles use Spark's ``percentile``, whose state is a map of
distinct value -> count, so memory follows the number of distinct prices
or surges (a few thousand at most), not the number of rows.  The
approximate variant uses ``percentile_approx`` sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType

from tailwag.functions.numeric import INT_DECIMAL, exact_mean, half_up
from tailwag.operators.bookings import completed_bookings

_QUARTILES = [0.25, 0.5, 0.75]


def describe(df: DataFrame, places: dict[str, int]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max, half-up to the column's ``places``.

    One row per column, all from one pass over the rows.
    """
    return df.agg(F.array(*(_description(df, c, p) for c, p in places.items())).alias("_rows")).select(F.inline("_rows"))


def _description(df: DataFrame, column: str, places: int) -> Column:
    c = F.col(column)
    q = F.percentile(c, _QUARTILES)
    exact = c if isinstance(df.schema[column].dataType, DecimalType) else c.cast(INT_DECIMAL)
    return F.struct(
        F.lit(column).alias("measure"),
        F.count(c).alias("count"),
        half_up(exact_mean(exact), places).alias("mean"),
        half_up(F.stddev_samp(c.cast("double")).cast("decimal(38,12)"), places).alias("std"),
        half_up(F.min(exact), places).alias("min"),
        *[half_up(q[i].cast("decimal(38,12)"), places).alias(n) for i, n in enumerate(("q25", "median", "q75"))],
        half_up(F.max(exact), places).alias("max"),
    )


CORRELATION_MEASURES = ("hour_of_day", "day_of_week", "month", "is_peak_hour", "is_weekend",
                        "surge_multiplier", "final_price")
SURGE_CORRELATION_FEATURES = ("hour_of_day", "day_of_week", "month", "is_peak_hour", "is_weekend",
                              "base_price")


def _long_corr(df: DataFrame, pairs: list[tuple[str, str]], a_name: str, b_name: str | None) -> DataFrame:
    """Pearson correlation of every pair from one aggregate, unpivoted into rows.

    Each measure's standard deviation and each unordered pair's covariance
    is computed once, so k measures cost k + k(k-1)/2 aggregates.
    """
    both = {}
    for a, b in pairs:
        if a != b:
            both.setdefault(tuple(sorted((a, b))), None)
    names = sorted({c for p in pairs for c in p})
    aggs = [F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}") for c in names]
    aggs += [F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cv_{a}__{b}") for a, b in both]
    wide = df.agg(*aggs)

    def corr(a: str, b: str) -> Column:
        if a == b:
            return F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
        x, y = sorted((a, b))
        den = F.col(f"sd_{x}") * F.col(f"sd_{y}")
        ratio = F.try_divide(F.col(f"cv_{x}__{y}"), F.when(den > 0, den))
        return F.when(ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))  # rounding can pass 1

    cols = [corr(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]
    wide = wide.select(*cols)
    if b_name is None:
        stack = ", ".join(f"'{a}', c{i}" for i, (a, _) in enumerate(pairs))
        return wide.select(F.expr(f"stack({len(pairs)}, {stack}) as ({a_name}, corr)"))
    stack = ", ".join(f"'{a}', '{b}', c{i}" for i, (a, b) in enumerate(pairs))
    return wide.select(F.expr(f"stack({len(pairs)}, {stack}) as ({a_name}, {b_name}, corr)"))


def correlation_matrix(bookings: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlations of all ordered measure pairs, long form; null for constants."""
    c = completed_bookings(bookings)
    pairs = [(a, b) for a in measures for b in measures]
    return _long_corr(c, pairs, "feature_a", "feature_b")


RANK_PLACES = 12


def surge_correlations(bookings: DataFrame, features=SURGE_CORRELATION_FEATURES) -> DataFrame:
    """Correlation of each feature with surge, ranked by magnitude, ties by feature name.

    Magnitudes are compared at 12 decimal places, so correlations that are
    equal but for floating-point rounding count as ties.
    """
    c = completed_bookings(bookings)
    out = _long_corr(c.withColumnRenamed("surge_multiplier", "_surge"),
                     [(f, "_surge") for f in features], "feature", None)
    strength = F.round(F.abs("corr"), RANK_PLACES)
    return out.withColumn("position", F.row_number().over(
        Window.orderBy(strength.desc_nulls_last(), F.col("feature"))))


def surge_histogram(bookings: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max surge, last bin closed, empty bins kept.

    Surges are counted per distinct value first (at most the decimal(6,4)
    domain), so the bin arithmetic runs on that small table.  Edges are
    compared in exact integer units of 0.0001.
    """
    c = completed_bookings(bookings)
    units = (F.col("surge_multiplier") * F.lit(10000)).cast("bigint")
    per_value = c.groupBy(units.alias("u")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    lo0, hi0 = F.min("u").over(whole), F.max("u").over(whole)
    same = lo0 == hi0
    lo = F.when(same, lo0 - 5000).otherwise(lo0)
    hi = F.when(same, hi0 + 5000).otherwise(hi0)
    with_bins = per_value.select(
        "n", lo.alias("lo"), hi.alias("hi"),
        F.least(F.floor((F.col("u") - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast("int").alias("bin"),
    )
    per_bin = with_bins.groupBy("bin").agg(F.sum("n").alias("bookings"))
    bounds = with_bins.agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    # Every bin number from the one-row bounds frame, so empty bins are kept.
    grid = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi"))
    width_num = F.col("hi") - F.col("lo")

    def edge(k: Column) -> Column:
        return (F.col("lo") * bins + k * width_num).cast("double") / F.lit(bins * 10000.0)

    return (
        grid.join(per_bin, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin")).alias("lower"),
            edge(F.col("bin") + 1).alias("upper"),
            F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        )
    )


def approx_quantiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per service, approximate quartiles and 90th percentile of price and surge.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    about 1 / accuracy, so a hot service is combined map-side like any sum.
    """
    c = completed_bookings(bookings)
    ps = [0.25, 0.5, 0.75, 0.9]
    both = [F.struct(F.lit(measure).alias("measure"), F.count(measure).alias("n"),
                     F.percentile_approx(F.col(measure).cast("double"), ps, accuracy).alias("_q"))
            for measure in ("final_price", "surge_multiplier")]
    rows = c.groupBy("service_type").agg(F.array(*both).alias("_rows")).select("service_type", F.inline("_rows"))
    return rows.select("service_type", "measure", "n",
                       *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q90"))])


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values and, for text, the length of all values in characters.

    Each column is read and counted by value on its own, so a task holds the
    values of one column only, and a frequent value is counted where it lies.
    """
    def profile(name: str, kind: str) -> DataFrame:
        n, value = F.col("n"), F.col("value")
        chars = F.coalesce(F.sum(F.char_length(value) * n), F.lit(0)) if kind == "string" else F.lit(None)
        return df.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n")).agg(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.coalesce(F.sum(n), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("nulls"), F.count(value).alias("distinct_values"),
            chars.cast("long").alias("text_chars"))

    return reduce(DataFrame.union, (profile(name, kind) for name, kind in df.dtypes))
