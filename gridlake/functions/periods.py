"""Join times with the periods that hold them, and split periods at day or hour limits.

Both sides of such a join are dealt into slices of time, so a key that holds a large part
of all rows is spread over as many groups as it has slices, and each row meets only the
periods of its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY, HOUR = 86_400, 3_600
_SLICE = "__slice"


def _number(micros: Column, seconds: int) -> Column:
    size = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, size)) / size).cast("bigint")


def slice_of(at: Column, seconds: int) -> Column:
    """The number of the slice of ``seconds`` that a time lies in, counted from 1970 in UTC."""
    return _number(F.unix_micros(at), seconds)


def in_force(rows: DataFrame, periods: DataFrame, keys: list[str], at: str, start: str, end: str, seconds: int = DAY) -> DataFrame:
    """Each row beside every period of its keys that holds its time ``at``.

    A period begins with ``start`` and stops before ``end``; a null end is still open. Rows
    without a period, with a null key or a null time drop out. The two sides share no
    column names but ``keys``. Periods are laid over the slices in which their key has
    rows, so open ends and distant dates cost nothing.
    """
    rows = rows.withColumn(_SLICE, slice_of(F.col(at), seconds))
    occupied = rows.select(*keys, _SLICE).distinct()
    reaches = F.col(end).isNull() | (F.col(_SLICE) <= slice_of(F.col(end), seconds))
    laid = occupied.join(periods, keys).where((F.col(_SLICE) >= slice_of(F.col(start), seconds)) & reaches)
    holds = (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return rows.join(laid, [*keys, _SLICE]).where(holds).drop(_SLICE)


def split(periods: DataFrame, start: str, end: str, seconds: int, into: str) -> DataFrame:
    """Periods cut at the limits of the slices they cross, with the slice's number in ``into``.

    ``start`` and ``end`` become those of the part. Empty periods and those with a null
    limit drop out.
    """
    micros = seconds * 1_000_000
    last = _number(F.unix_micros(end) - 1, seconds)
    parts = periods.where(F.col(start) < F.col(end)).withColumn(into, F.explode(F.sequence(slice_of(F.col(start), seconds), last)))
    return parts.withColumns({
        start: F.greatest(F.col(start), F.timestamp_micros(F.col(into) * micros)),
        end: F.least(F.col(end), F.timestamp_micros((F.col(into) + 1) * micros)),
    })
