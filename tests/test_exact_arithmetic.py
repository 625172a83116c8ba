"""Exact half-up arithmetic against Python's Decimal on many random rows at once."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tailwag.functions.numeric import exact_mean, half_up, pct
from tailwag.functions.pricing import demand_weight, price_from_surge, rule_surge
from tailwag.operators.splits import fold_of


def test_pct_and_mean_are_half_up_on_exact_values(spark):
    rng = random.Random(3)
    rows = [(g, Decimal(rng.randint(1000, 9999)) / 100) for g in range(40) for _ in range(rng.randint(1, 9))]
    df = spark.createDataFrame(rows, "g int, price decimal(12,2)")
    out = {r["g"]: (r["m"], r["p"]) for r in df.groupBy("g").agg(
        half_up(exact_mean(F.col("price")), 2).alias("m"),
        pct(F.count_if(F.col("price") > 50), F.count(F.lit(1))).alias("p")).collect()}
    for g in out:
        vals = [p for k, p in rows if k == g]
        mean = (sum(vals) / len(vals)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        share = (Decimal(sum(1 for v in vals if v > 50) * 100) / len(vals)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert out[g] == (float(mean), float(share))


def test_rule_surge_grid_against_decimal(spark):
    hour_f = {**{h: "0.05" for h in range(24)}, **{h: "0.7" for h in range(6, 21)},
              **{h: "0.9" for h in (11, 12, 13)}, **{h: "1.5" for h in (17, 18, 19)}, **{h: "1.8" for h in (7, 8, 9)}}
    rows = [(h, d, m, z) for h in range(24) for d in range(7) for m in range(1, 13) for z in ("0.8", "1.0", "1.2")]
    df = spark.createDataFrame(rows, "h int, d int, m int, z string")
    s = rule_surge(demand_weight(F.col("h"), F.col("d"), F.col("m")), F.col("z"))
    got = df.select("h", "d", "m", "z", s.alias("s"),
                    price_from_surge(F.lit("16.00").cast("decimal(12,2)"), s).alias("p")).collect()
    for r in got:
        w = (Decimal(hour_f[r["h"]]) * Decimal("0.8" if r["d"] >= 5 else "1.2")
             * Decimal("1.3" if r["m"] in (3, 4, 5, 9, 10) else "1.0" if r["m"] in (6, 7, 8) else "0.75"))
        pressure = min(Decimal(1), max(Decimal(0), w * Decimal(r["z"]) / 2))
        surge = (Decimal("0.85") + Decimal("0.5") * pressure).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert r["s"] == surge
        assert r["p"] == float((Decimal("16.00") * surge).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_folds_against_brute_force(spark):
    for n in (6, 7, 20, 101, 1000):
        t = n // 6
        expect = {}
        for i in range(5):
            for r in range(n - (5 - i) * t, n - (4 - i) * t):
                expect[r] = i
        got = {r["id"]: r["f"] for r in spark.range(n).select("id", fold_of(F.col("id"), n).alias("f")).collect()}
        assert got == {r: expect.get(r) for r in range(n)}
