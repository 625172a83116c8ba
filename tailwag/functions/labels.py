"""Display labels and derived review sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailwag import config

# White space for names: Unicode separators (no-break and ideographic spaces
# included) as well as tabs and line breaks.
_WS = "[\\s\\p{Z}]"


def day_label(dow: Column) -> Column:
    """Monday ... Sunday for 0 ... 6; null otherwise."""
    names = F.array(*[F.lit(n) for n in config.DAY_NAMES])
    return F.when(dow.between(0, 6), F.try_element_at(names, (dow + F.lit(1)).cast("int")))


def clock_label(hour: Column) -> Column:
    """'8:00', '17:00': the hour without a leading zero."""
    return F.concat(hour.cast("string"), F.lit(":00"))


def capitalised(c: Column) -> Column:
    """First letter upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def first_name_spaces(name: Column) -> Column:
    """Name trimmed of surrounding spaces, up to its first space."""
    return F.substring_index(F.trim(name), " ", 1)


def first_name_ws(name: Column) -> Column:
    """Name trimmed of surrounding white space, up to its first white space; null if blank."""
    stripped = F.regexp_replace(name, f"^{_WS}+|{_WS}+$", "")
    first = F.regexp_extract(stripped, f"^[^\\s\\p{{Z}}]+", 0)
    return F.when(F.length(first) > 0, first)


def sentiment_from_rating(rating: Column) -> Column:
    """positive for 4-5 stars, neutral for 3, negative for 1-2, null otherwise."""
    return (F.when(rating.isin(4, 5), "positive")
            .when(rating == 3, "neutral")
            .when(rating.isin(1, 2), "negative"))


def initial(name: Column) -> Column:
    """First character of a name (the leaderboard's avatar letter)."""
    return F.substring(name, 1, 1)


def month_suffix(ym: Column) -> Column:
    """'MM' of a 'yyyy-MM' month key (the revenue chart's axis label)."""
    return F.substring(ym, 6, 2)
