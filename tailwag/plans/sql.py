"""Helpers that spell exact half-up rounding in DuckDB SQL.

DuckDB divides decimals in double precision, so the reference SQL of the
reports rounds exact ratios with integer arithmetic instead:
``round_half_up(n / d, p) = (2 n 10^p + d) div (2 d) / 10^p`` for n >= 0.
"""

from __future__ import annotations

# Distinct bookings and reviews (rows sharing a key are identical copies).
DISTINCT = """b AS (SELECT DISTINCT * FROM bookings),
c AS (SELECT * FROM b WHERE status = 'completed'),
r AS (SELECT DISTINCT * FROM reviews)"""


def ratio(num: str, den: str, places: int) -> str:
    """Half-up (ties away from zero) rounded ``num / den`` of exact integers, as DOUBLE; NULL if den is 0."""
    s = 10 ** places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
            f"WHEN {n} >= 0 THEN CAST((2 * {n} * {s} + {d}) // (2 * {d}) AS DOUBLE) / {s} "
            f"ELSE -CAST((2 * (-{n}) * {s} + {d}) // (2 * {d}) AS DOUBLE) / {s} END)")


def pct(num: str, den: str, places: int = 1) -> str:
    return ratio(f"({num}) * 100", den, places)


def money_mean(col: str, places: int = 2, where: str = "TRUE") -> str:
    """Half-up mean of a 2-place decimal column over rows matching ``where``."""
    return ratio(f"SUM(CASE WHEN {where} THEN {col} * 100 END)",
                 f"COUNT(CASE WHEN {where} THEN {col} END) * 100", places)


def surge_mean(col: str, places: int, where: str = "TRUE") -> str:
    """Half-up mean of a 4-place decimal column."""
    return ratio(f"SUM(CASE WHEN {where} THEN {col} * 10000 END)",
                 f"COUNT(CASE WHEN {where} THEN {col} END) * 10000", places)
