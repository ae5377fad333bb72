"""Dashboard filters: region, period and risk band, as Column predicates.

A filter set is three strings; 'All' means no restriction. Periods:

* 'July heat wave' -- the month of the date is 7, in any year;
* 'Latest 30 days' -- the date is at most 29 days before the greatest date of the
  *unfiltered* table. The greatest date is a window maximum over the whole input
  (column ``__newest``, added when missing) rather than a scalar subquery, so the
  input -- a gold table, bounded by days x regions -- is computed once instead of
  once more for the subquery.

Predicates are plain Columns combined with AND, so Catalyst pushes the region
equality into the scan when the input is a stored table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "All"
JULY_HEAT_WAVE = "July heat wave"
LATEST_30_DAYS = "Latest 30 days"
PERIODS = (ALL, JULY_HEAT_WAVE, LATEST_30_DAYS)


@dataclass(frozen=True)
class Filters:
    region: str = ALL
    period: str = ALL
    risk: str = ALL

    @classmethod
    def from_json(cls, text: str | None) -> "Filters":
        """A filter set saved as JSON text; unreadable text means no filters."""
        try:
            obj = json.loads(text) if text else {}
        except ValueError:
            obj = {}
        if not isinstance(obj, dict):
            obj = {}
        values = [ALL if obj.get(k) is None else str(obj.get(k)) for k in ("region", "period", "risk")]
        return cls(*values)


NO_FILTERS = Filters()


NEWEST = "__newest"


def with_newest(df: DataFrame, date_col: str) -> DataFrame:
    """``df`` plus ``__newest``, the greatest ``date_col`` of all its rows (kept when present)."""
    if NEWEST in df.columns:
        return df
    return df.withColumn(NEWEST, F.max(date_col).over(Window.partitionBy()))


def period_condition(date_col: str, period: str) -> Column:
    """Row predicate of a period; 'Latest 30 days' reads the ``__newest`` column."""
    if period in (None, ALL):
        return F.lit(True)
    if period == JULY_HEAT_WAVE:
        return F.month(F.col(date_col)) == 7
    if period == LATEST_30_DAYS:
        return F.col(date_col) >= F.date_sub(F.col(NEWEST), 29)
    raise ValueError(f"unknown period {period!r}")


def apply_filters(
    df: DataFrame,
    filters: Filters | None,
    date_col: str | None = None,
    use_region: bool = True,
    use_period: bool = True,
    use_risk: bool = False,
) -> DataFrame:
    """Keep the rows that pass the filter set; filters a query does not accept are ignored."""
    f = filters or NO_FILTERS
    conds = []
    if use_region and f.region not in (None, ALL):
        conds.append(F.col("service_region") == F.lit(f.region))
    if use_period and date_col is not None:
        if f.period == LATEST_30_DAYS:
            added = NEWEST not in df.columns
            df = with_newest(df, date_col)
            kept = df.where(reduce(lambda a, b: a & b, conds + [period_condition(date_col, f.period)]))
            return kept.drop(NEWEST) if added else kept
        conds.append(period_condition(date_col, f.period))
    if use_risk and f.risk not in (None, ALL):
        conds.append(F.col("risk_band") == F.lit(f.risk))
    if not conds:
        return df
    return df.where(reduce(lambda a, b: a & b, conds))
