"""Metric expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def conversion_rate(decimals: int | None = 2) -> Column:
    """Return ``(total - dropped) / total`` as a percentage, or null when ``total`` is 0.

    The rate is scaled, rounded to an integer and scaled back. ``round(rate, 2)`` would use the
    double's decimal representation and round 99.525 (19 dropped out of 4,000) down to 99.52.
    """
    rate = F.try_divide(F.col("total") - F.col("dropped"), F.col("total")) * 100
    if decimals is not None:
        rate = F.round(rate * 10**decimals) / 10**decimals
    return rate.alias("conversion_rate")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
