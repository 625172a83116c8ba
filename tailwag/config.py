"""Domain constants of the marketplace.

Values that the reports, features and scoring rules share.  They are the
marketplace's business rules, so they are written out in full here.
"""

from __future__ import annotations

# Weekday numbering: Monday = 0 ... Sunday = 6; days 5 and 6 are the weekend.
WEEKEND_DAYS = (5, 6)
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Peak hours: the morning and evening rush.
MORNING_HOURS = (7, 8, 9)
EVENING_HOURS = (17, 18, 19)
PEAK_HOURS = MORNING_HOURS + EVENING_HOURS

# Operating hours, inclusive: 15 bookable hourly slots per day.
FIRST_HOUR = 6
LAST_HOUR = 20
SLOTS_PER_DAY = LAST_HOUR - FIRST_HOUR + 1

# The four services of the catalog.  Prices, durations and labels live in
# the services table, never in code.
SERVICE_TYPES = ("walk_30", "walk_60", "drop_in", "overnight")
DEFAULT_SERVICE = "walk_30"

BOOKING_STATUSES = ("completed", "cancelled", "no_show")
SENTIMENTS = ("positive", "neutral", "negative")

# Surge multiplier bounds and pricing tiers (lower bounds of each tier).
SURGE_MIN = 0.85
SURGE_MAX = 1.35
TIER_HIGH = 1.25
TIER_MEDIUM = 1.10
EXPLAIN_SURGE_ABOVE = 1.15

# Demand levels (lower bounds, on the rounded prediction).
LEVEL_HIGH = 2.5
LEVEL_MEDIUM = 1.5

# Scoring defaults for slots the priors do not cover, and request defaults.
DEFAULT_DEMAND_PRIOR = 0.85
DEFAULT_SURGE_PRIOR = 1.18
DEFAULT_REQUEST_YEAR = 2025
DEFAULT_ZIP_HOUR_DEMAND = 1
ZIP_HOUR_DEMAND_RANGE = (1, 20)

# Rule-based demand weight factors used by the rule surge.
# Hour factor: 1.8 for 7-9, 1.5 for 17-19, 0.9 for 11-13, 0.7 for other
# operating hours 6-20, 0.05 outside operating hours.
HOUR_FACTOR_MORNING = 1.8
HOUR_FACTOR_EVENING = 1.5
HOUR_FACTOR_MIDDAY = 0.9
MIDDAY_HOURS = (11, 12, 13)
HOUR_FACTOR_OTHER_OPEN = 0.7
HOUR_FACTOR_CLOSED = 0.05
# Day factor: 1.2 Monday-Friday, 0.8 at the weekend.
DAY_FACTOR_WEEKDAY = 1.2
DAY_FACTOR_WEEKEND = 0.8
# Season factor: 1.3 in spring and early autumn, 1.0 in summer, else 0.75.
HIGH_SEASON_MONTHS = (3, 4, 5, 9, 10)
SUMMER_MONTHS = (6, 7, 8)
SEASON_FACTOR_HIGH = 1.3
SEASON_FACTOR_SUMMER = 1.0
SEASON_FACTOR_LOW = 0.75
# The rule surge: 0.85 + 0.5 * clip(weight * zip_demand / 2, 0, 1).
RULE_SURGE_BASE = 0.85
RULE_SURGE_SPAN = 0.5
RULE_SURGE_DIVISOR = 2.0

# Model feature order.  The demand label is booking_count, the pricing label
# surge_multiplier.  drop_in is the dropped one-hot level of service_type.
DEMAND_FEATURES = (
    "hour_of_day", "day_of_week", "month", "year",
    "is_weekend", "is_peak_hour", "is_morning", "is_evening",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "hist_avg_bookings",
)
PRICING_FEATURES = (
    "hour_of_day", "day_of_week", "month", "is_peak_hour", "is_weekend",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "zip_hour_demand", "hist_avg_surge", "base_price",
    "svc_overnight", "svc_walk_30", "svc_walk_60",
)
SERVICE_DUMMY_LEVELS = ("overnight", "walk_30", "walk_60")
DROPPED_SERVICE_LEVEL = "drop_in"

# Model settings: squared-loss boosting for demand, ridge for surge.
DEMAND_TREES = 300
DEMAND_CV_TREES = 200
DEMAND_DEPTH = 4
DEMAND_LEARNING_RATE = 0.05
DEMAND_SUBSAMPLE = 0.8
DEMAND_MIN_LEAF = 5
DEMAND_CV_MIN_LEAF = 1
MODEL_SEED = 42
RIDGE_ALPHA = 1.0
TRAIN_FRACTION = 0.8
CV_FOLDS = 5
