"""Text helpers for the DuckDB statements the tests use as independent references.

DuckDB divides decimals in floating point, so exact half-away-from-zero rounding of
a ratio is written with integer arithmetic: ``round(num / den)`` for an integer
numerator and a positive integer denominator.
"""

from __future__ import annotations


def round_ratio(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero (integers, den > 0)."""
    return (
        f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
        f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)"
    )


def scaled(int_expr: str, scale: int, precision: int) -> str:
    """An integer count of 10^-scale units as DECIMAL(precision, scale)."""
    if scale == 0:
        return f"CAST({int_expr} AS DECIMAL({precision},0))"
    unit = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({int_expr} AS DECIMAL(37,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) AS DECIMAL({precision},{scale}))"


def exact_mean(col: str, col_scale: int, out_scale: int, precision: int) -> str:
    """Mean of a decimal column with ``col_scale`` digits, rounded to ``out_scale``."""
    num = f"SUM(CAST({col} * {10 ** col_scale} AS HUGEINT)) * {10 ** out_scale}"
    den = f"(COUNT({col}) * {10 ** col_scale})"
    return f"(CASE WHEN COUNT({col}) > 0 THEN {scaled(round_ratio(num, den), out_scale, precision)} END)"


def round_decimal(expr: str, expr_scale: int, out_scale: int, precision: int) -> str:
    """A decimal with ``expr_scale`` digits rounded to ``out_scale`` digits."""
    if out_scale >= expr_scale:
        return f"CAST({expr} AS DECIMAL({precision},{out_scale}))"
    num = f"CAST(({expr}) * {10 ** expr_scale} AS HUGEINT)"
    den = str(10 ** (expr_scale - out_scale))
    return scaled(round_ratio(num, den), out_scale, precision)


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def with_views(body: str, **views: str) -> str:
    """Prefix ``body`` with named subqueries (``WITH name AS (...)``), in the given order."""
    if not views:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    return f"WITH {parts}\n{body}"
