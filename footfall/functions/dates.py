"""Extract UTC calendar fields from epoch-millisecond columns.

Fields are computed directly from the integer without casting to a timestamp, so results do not
depend on the session time zone. Null inputs produce null outputs.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schema import TIME

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def saturating_subtract_ms(left: Column, right: Column | int) -> Column:
    """Return ``left - right``, clamped to the bigint range on overflow."""
    limit = F.when(left > right, 2**63 - 1).when(left < right, -(2**63))
    return F.coalesce(F.try_subtract(left, F.lit(right)), limit)


def time_bucket(width_ms: int, ms: str = TIME) -> Column:
    """Return the time's bucket index for buckets of ``width_ms``; negative before 1970."""
    return F.floor(F.col(ms) / width_ms)


def utc_date(ms: str = TIME) -> Column:
    """Return the UTC date, or null if the time is outside the supported date range."""
    return _epoch_day_to_date(time_bucket(DAY_MS, ms))


def week_start(ms: str = TIME) -> Column:
    """Return the Monday of the week."""
    epoch_day = time_bucket(DAY_MS, ms)
    # Epoch day 0 was a Thursday, three days after a Monday.
    return _epoch_day_to_date(epoch_day - F.pmod(epoch_day + 3, F.lit(7)))


def month_start(ms: str = TIME) -> Column:
    """Return the first day of the month."""
    return F.trunc(utc_date(ms), "month")


def calendar_year(ms: str = TIME) -> Column:
    """Return the calendar year, e.g. 2024 for 2024-12-30."""
    return F.year(utc_date(ms)).cast("long")


def iso_year(ms: str = TIME) -> Column:
    """Return the ISO year (the year of the week's Thursday), e.g. 2025 for 2024-12-30."""
    return F.year(F.date_add(week_start(ms), 3)).cast("long")


def iso_week(ms: str = TIME) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return F.weekofyear(utc_date(ms)).cast("long")


def report_week(ms: str = TIME) -> dict[str, Column]:
    """Return the ``year`` and ``week`` columns used to label sessions and weekly reports.

    The ISO week is paired with the *calendar* year, so 2024-01-01 and 2024-12-30 are both
    (2024, 1), and the labels do not always sort chronologically.
    """
    return {"year": calendar_year(ms), "week": iso_week(ms)}


def _epoch_day_to_date(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day.try_cast("int"))
