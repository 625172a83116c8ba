"""Pricing and demand rules, labels and request validation on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tailwag.functions.labels import capitalised, clock_label, day_label, first_name_ws
from tailwag.functions.pricing import (clip_surge, demand_level, demand_weight, price_explanation,
                                       price_from_surge, pricing_tier, rounded_demand, rule_surge)
from tailwag.operators.requests import rule_surge_grid, validate_demand_requests, validate_price_requests
from tests.rows import services_df


def test_rule_surge_examples(spark):
    df = spark.createDataFrame([(8, 0, 4, "16.00"), (14, 5, 1, "16.00")],
                               "h int, d int, m int, base string")
    w = demand_weight(F.col("h"), F.col("d"), F.col("m"))
    s = rule_surge(w, F.lit("1.0"))
    out = df.select(w.cast("double").alias("w"), s.cast("double").alias("s"),
                    price_from_surge(F.col("base").cast("decimal(12,2)"), s).alias("p")).collect()
    assert (out[0]["w"], out[0]["s"]) == (2.808, 1.35)
    assert (out[1]["w"], out[1]["s"], out[1]["p"]) == (0.42, 0.955, 15.28)


def test_rule_grid_covers_every_combination(spark):
    grid = rule_surge_grid(services_df(spark))
    assert grid.count() == 24 * 7 * 12 * 4
    r = grid.where("hour_of_day = 8 AND day_of_week = 0 AND month = 4 AND service_type = 'walk_30'").first()
    assert (r["weight"], r["rule_surge"], r["final_price"]) == (2.808, 1.35, 21.6)


def test_demand_level_bands_the_rounded_value(spark):
    df = spark.createDataFrame([(-0.3,), (1.494,), (1.496,), (2.5,)], "raw double")
    r = rounded_demand(F.col("raw"))
    out = [(x[0], x[1]) for x in df.select(r, demand_level(r)).collect()]
    assert out == [(0.0, "low"), (1.49, "low"), (1.5, "medium"), (2.5, "high")]


def test_pricing_tier_on_clipped_surge(spark):
    df = spark.createDataFrame([(0.5,), (1.0999,), (1.10,), (1.25,), (2.0,)], "raw double")
    s = clip_surge(F.col("raw"))
    out = [(x[0], x[1]) for x in df.select(s, pricing_tier(s)).collect()]
    assert out == [(0.85, "standard"), (1.0999, "standard"), (1.1, "medium"), (1.25, "high"), (1.35, "high")]


def test_explanation_truncates_the_double(spark):
    df = spark.createDataFrame([(1.15, True), (1.2, True), (1.3, False)], "s double, peak boolean")
    out = [r[0] for r in df.select(price_explanation(F.col("s"), F.col("peak"))).collect()]
    assert out == ["Standard pricing", "Peak hour — 19% surge", "Standard pricing"]


def test_labels(spark):
    df = spark.createDataFrame([(0, 8, "positive", "  Ana  María "), (6, 17, "NEUTRAL", " \tLi Wei"),
                                (7, 0, "x", "   ")], "d int, h int, s string, n string")
    out = df.select(day_label(F.col("d")), clock_label(F.col("h")), capitalised(F.col("s")),
                    first_name_ws(F.col("n"))).collect()
    assert [tuple(r) for r in out] == [("Monday", "8:00", "Positive", "Ana"), ("Sunday", "17:00", "Neutral", "Li"),
                                       (None, "0:00", "X", None)]


def test_demand_request_validation_order(spark):
    df = spark.createDataFrame(
        [(1, 8, 0, 4, None), (2, 24, 9, 13, 2024), (3, None, 0, 1, 2024), (4, 0, 7, 1, 2024), (5, 0, 0, 0, 2024)],
        "request_id bigint, hour_of_day int, day_of_week int, month int, year int")
    out = {r["request_id"]: (r["valid"], r["reject_reason"], r["year"])
           for r in validate_demand_requests(df).collect()}
    assert out == {1: (True, None, 2025), 2: (False, "hour_of_day", 2024), 3: (False, "hour_of_day", 2024),
                   4: (False, "day_of_week", 2024), 5: (False, "month", 2024)}


def test_price_request_defaults_and_exact_service(spark):
    df = spark.createDataFrame(
        [(1, 8, 0, 4, None, None), (2, 8, 0, 4, "Walk_30", 1), (3, 8, 0, 4, " walk_30", 1),
         (4, 8, 0, 4, "walk_60", 21), (5, 8, 0, 4, "", 1), (6, 8, 0, 4, "overnight", 20)],
        "request_id bigint, hour_of_day int, day_of_week int, month int, service_type string, zip_hour_demand int")
    out = {r["request_id"]: (r["valid"], r["reject_reason"], r["service_type"], r["zip_hour_demand"])
           for r in validate_price_requests(df).collect()}
    assert out[1] == (True, None, "walk_30", 1)
    assert out[2][:2] == (False, "service_type") and out[3][:2] == (False, "service_type")
    assert out[4][:2] == (False, "zip_hour_demand") and out[5][:2] == (False, "service_type")
    assert out[6] == (True, None, "overnight", 20)
