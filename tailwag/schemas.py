"""Declared schemas of every table the marketplace exports and the jobs write.

Tables are always read with these schemas, never inferred, so that postal
codes stay text with their leading zero and times stay zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
SURGE = T.DecimalType(6, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOOKINGS = _struct(
    ("booking_id", _S), ("client_id", _S), ("walker_id", _S), ("pet_id", _S),
    ("service_type", _S), ("scheduled_at", _TS), ("duration_min", _I), ("zip", _S),
    ("lat", _D), ("lng", _D), ("base_price", MONEY), ("surge_multiplier", SURGE),
    ("final_price", MONEY), ("status", _S), ("hour_of_day", _I), ("day_of_week", _I),
    ("month", _I), ("is_peak_hour", _I), ("is_weekend", _I),
)

REVIEWS = _struct(
    ("review_id", _S), ("booking_id", _S), ("client_id", _S), ("walker_id", _S),
    ("rating", _I), ("body", _S), ("sentiment_label", _S), ("posted_at", _TS),
)

GPS_TRACES = _struct(
    ("gps_id", _S), ("booking_id", _S), ("walker_id", _S), ("lat", _D), ("lng", _D),
    ("speed_mph", _D), ("heading_deg", _D), ("recorded_at", _TS), ("ping_index", _I),
)

OWNERS = _struct(
    ("user_id", _S), ("name", _S), ("email", _S), ("role", _S), ("zip", _S),
    ("lat", _D), ("lng", _D), ("joined_at", _TS),
)

WALKERS = _struct(
    ("user_id", _S), ("name", _S), ("email", _S), ("role", _S), ("zip", _S),
    ("lat", _D), ("lng", _D), ("joined_at", _TS), ("rating", _D), ("total_walks", _I),
)

PETS = _struct(
    ("pet_id", _S), ("owner_id", _S), ("name", _S), ("breed", _S), ("weight_lb", _I),
    ("energy", _S), ("age_years", _D),
)

SERVICES = _struct(
    ("service_type", _S), ("base_price", MONEY), ("duration_min", _I), ("label", _S),
)

DEMAND_REQUESTS = _struct(
    ("request_id", _L), ("hour_of_day", _I), ("day_of_week", _I), ("month", _I), ("year", _I),
)

PRICE_REQUESTS = _struct(
    ("request_id", _L), ("hour_of_day", _I), ("day_of_week", _I), ("month", _I),
    ("service_type", _S), ("zip_hour_demand", _I),
)

DEMAND_PRIOR = _struct(("hour_of_day", _I), ("day_of_week", _I), ("hist_avg_bookings", _D))
SURGE_PRIOR = _struct(("hour_of_day", _I), ("day_of_week", _I), ("hist_avg_surge", _D))

TABLES = {
    "bookings": BOOKINGS,
    "reviews": REVIEWS,
    "gps_traces": GPS_TRACES,
    "owners": OWNERS,
    "walkers": WALKERS,
    "pets": PETS,
    "services": SERVICES,
    "demand_requests": DEMAND_REQUESTS,
    "price_requests": PRICE_REQUESTS,
}

# The key of each table; repeated rows of a key are identical copies.
KEYS = {
    "bookings": "booking_id",
    "reviews": "review_id",
    "gps_traces": "gps_id",
    "owners": "user_id",
    "walkers": "user_id",
    "pets": "pet_id",
    "services": "service_type",
    "demand_requests": "request_id",
    "price_requests": "request_id",
}
