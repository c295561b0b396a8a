"""Column expressions for weeks and for sets of dates encoded as bitmasks.

Dates are bucketed into 64-day periods, with one bit per day in each period's mask. Grouping by period and
applying `bit_or` gives exact date sets from a fixed-width hash aggregate. This shuffles one row per user
and period, whereas a distinct count would shuffle one row per user and day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    floor,
    lit,
    pmod,
    trunc,
    unix_date,
    weekday,
)

WEEK_DAYS = 7
PERIOD_DAYS = 64


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return trunc(date, "week")


def is_weekend(date: Column | str) -> Column:
    return weekday(date) >= 5


def period_index(date: Column | str) -> Column:
    return floor(unix_date(date) / PERIOD_DAYS).cast("int")


def day_mask(date: Column | str) -> Column:
    """Aggregate dates from a single period into a bitmask. Return null if all dates are null."""
    return bit_or(
        call_function(
            "shiftleft", lit(1).cast("long"), pmod(unix_date(date), PERIOD_DAYS)
        )
    )


def day_count(mask: Column | str) -> Column:
    """Aggregate bitmasks from distinct periods into a total day count."""
    return coalesce(F.sum(bit_count(mask)), lit(0))
