"""Small column helpers.

Decimal casts in Spark round half away from zero, which is the rounding every report
of the package uses, so ``as_decimal`` is the one rounding primitive for decimals.
Means of decimals are taken as ``sum / count``: Spark's ``avg`` on a decimal stops at
four extra digits, and a second rounding of that value can differ from the exact
mean; ``sum / count`` keeps enough digits for the final rounding to be exact.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_decimal(col: Column, precision: int, scale: int) -> Column:
    return col.cast(f"decimal({precision},{scale})")


def exact_mean(col: Column) -> Column:
    """Mean of a decimal column without intermediate rounding (null when no values)."""
    return F.try_divide(F.sum(col), F.count(col))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC (the session time zone is pinned to UTC)."""
    return F.to_date(ts)


def timestamp_value(value) -> Column:
    """A timestamp literal from a Column, a datetime, a date or an ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        return F.lit(value)
    if isinstance(value, date):
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def date_value(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (date, datetime)):
        return F.lit(value).cast("date")
    return F.lit(str(value)).cast("date")
