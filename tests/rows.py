"""Small hand-built tables for tests.  All people, ids and texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tailwag import schemas

PRICES = {"walk_30": ("16.00", 30), "walk_60": ("24.00", 60), "drop_in": ("14.00", 20), "overnight": ("55.00", 720)}


def booking(booking_id: str, when: str, status: str = "completed", service: str = "walk_30",
            zip_code: str | None = "01234", walker: str | None = "W01", surge: str = "1.0000",
            pet: str | None = "P01", client: str = "C01") -> tuple:
    ts = dt.datetime.fromisoformat(when)
    base, minutes = PRICES.get(service, ("16.00", 30))
    s = Decimal(surge)
    price = (Decimal(base) * s).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    h, d = ts.hour, ts.weekday()
    lat = None if zip_code is None else 40.0
    return (booking_id, client, walker, pet, service, ts, minutes, zip_code, lat, lat, Decimal(base), s, price,
            status, h, d, ts.month, int(h in (7, 8, 9, 17, 18, 19)), int(d >= 5))


def bookings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BOOKINGS)


def walkers_df(spark, rows):
    """rows: (user_id, name, zip, rating, total_walks)."""
    full = [(u, n, f"{u.lower()}@example.test", "walker", z, None, None, dt.datetime(2022, 1, 1), r, t)
            for u, n, z, r, t in rows]
    return spark.createDataFrame(full, schemas.WALKERS)


def services_df(spark):
    rows = [(k, Decimal(p), m, k.replace("_", " ")) for k, (p, m) in PRICES.items()]
    return spark.createDataFrame(rows, schemas.SERVICES)
