"""Pricing and demand rules as column expressions.

The rule-based demand weight and surge are computed in exact decimals so
that published examples (Monday 8:00 in April: weight 2.808, surge 1.35)
come out exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.numeric import half_up

_FACTOR = "decimal(6,3)"


def _dec(v: float) -> Column:
    return F.lit(str(v)).cast(_FACTOR)


def hour_factor(hour: Column) -> Column:
    return (
        F.when(hour.isin(list(config.MORNING_HOURS)), _dec(config.HOUR_FACTOR_MORNING))
        .when(hour.isin(list(config.EVENING_HOURS)), _dec(config.HOUR_FACTOR_EVENING))
        .when(hour.isin(list(config.MIDDAY_HOURS)), _dec(config.HOUR_FACTOR_MIDDAY))
        .when(hour.between(config.FIRST_HOUR, config.LAST_HOUR), _dec(config.HOUR_FACTOR_OTHER_OPEN))
        .otherwise(_dec(config.HOUR_FACTOR_CLOSED))
    )


def day_factor(dow: Column) -> Column:
    return F.when(dow.isin(list(config.WEEKEND_DAYS)), _dec(config.DAY_FACTOR_WEEKEND)).otherwise(
        _dec(config.DAY_FACTOR_WEEKDAY))


def season_factor(month: Column) -> Column:
    return (
        F.when(month.isin(list(config.HIGH_SEASON_MONTHS)), _dec(config.SEASON_FACTOR_HIGH))
        .when(month.isin(list(config.SUMMER_MONTHS)), _dec(config.SEASON_FACTOR_SUMMER))
        .otherwise(_dec(config.SEASON_FACTOR_LOW))
    )


def demand_weight(hour: Column, dow: Column, month: Column) -> Column:
    """Exact decimal hour x day x season factor."""
    return hour_factor(hour) * day_factor(dow) * season_factor(month)


def rule_surge(weight: Column, zip_demand: Column) -> Column:
    """``0.85 + 0.5 * clip(weight * zip_demand / 2, 0, 1)`` half-up to 4 places, as decimal(6,4)."""
    pressure = weight * zip_demand.cast("decimal(10,4)") / F.lit(config.RULE_SURGE_DIVISOR).cast("decimal(3,1)")
    clipped = F.least(F.greatest(pressure, F.lit(0).cast("decimal(1,0)")), F.lit(1).cast("decimal(1,0)"))
    raw = _dec(config.RULE_SURGE_BASE) + _dec(config.RULE_SURGE_SPAN) * clipped
    return F.round(raw, 4).cast("decimal(6,4)")


def price_from_surge(base_price: Column, surge: Column) -> Column:
    """Base price times the already-rounded surge, half-up to cents, as double."""
    return half_up(base_price.cast("decimal(12,2)") * surge.cast("decimal(6,4)"), 2)


def clip_surge(raw: Column) -> Column:
    """Clip a raw model surge to the allowed bounds and round it to 4 places (double)."""
    clipped = F.least(F.greatest(raw.cast("double"), F.lit(config.SURGE_MIN)), F.lit(config.SURGE_MAX))
    return F.round(clipped, 4) + F.lit(0.0)


def surge_as_decimal(surge: Column) -> Column:
    """A 4-place double surge as the exact decimal it denotes."""
    return F.round(surge.cast("decimal(20,10)"), 4).cast("decimal(6,4)")


def pricing_tier(surge: Column) -> Column:
    return (F.when(surge >= F.lit(config.TIER_HIGH), "high")
            .when(surge >= F.lit(config.TIER_MEDIUM), "medium")
            .when(surge.isNotNull(), "standard"))


def floor_demand(raw: Column) -> Column:
    """Floor a raw demand prediction at 0 (double)."""
    return F.greatest(raw.cast("double"), F.lit(0.0))


def rounded_demand(raw: Column) -> Column:
    """Floor at 0 then round to 2 places: the published prediction."""
    return F.round(floor_demand(raw), 2) + F.lit(0.0)


def demand_level(rounded: Column) -> Column:
    """Band an already-rounded prediction: high >= 2.5, medium >= 1.5, else low."""
    return (F.when(rounded >= F.lit(config.LEVEL_HIGH), "high")
            .when(rounded >= F.lit(config.LEVEL_MEDIUM), "medium")
            .when(rounded.isNotNull(), "low"))


def price_explanation(surge: Column, peak: Column) -> Column:
    """'Peak hour — N% surge' (N truncated from the double) or 'Standard pricing'."""
    pct = ((surge.cast("double") - F.lit(1.0)) * F.lit(100.0)).cast("int")
    text = F.concat(F.lit("Peak hour — "), pct.cast("string"), F.lit("% surge"))
    return (F.when(surge.isNull(), F.lit(None).cast("string"))
            .when(peak & (surge > F.lit(config.EXPLAIN_SURGE_ABOVE)), text)
            .otherwise(F.lit("Standard pricing")))
