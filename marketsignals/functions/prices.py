"""Column expressions for price calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide, when


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"IF(abs({column}) < double('inf'), {column}, NULL)")


def open_close_diff() -> Column:
    """Return a bar's open minus its close, which is positive on a down day."""
    return expr("open_price - close_price")


def high_low_range() -> Column:
    """Return a bar's trading range (high minus low)."""
    return expr("high_price - low_price")


def squared_range() -> Column:
    """Return the squared trading range, a proxy for daily variance."""
    return high_low_range() ** 2


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Return ``end_price / start_price - 1``, or null unless both prices are positive."""
    return when(
        (start_price > 0) & (end_price > 0), try_divide(end_price, start_price) - 1
    )
