"""Percent changes, lags and moving averages of ordered series. Window frames count rows, not calendar days.

The exponential moving average (EMA) is a recurrence, ``y[t] = (1 - alpha) y[t-1] + alpha x[t]``, so it has
no direct window function. Unrolled, it is a cumulative sum with geometric weights, which a window can compute.
Those weights would underflow over a long series, so the sum restarts in every block of rows and adds the
carryover from earlier blocks. Blocks also allow a very long series to be processed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from marketsignals.operators.skew import with_row_number

# Weights within a block stay above 1e-100; a weight below 1e-324 is zero in double precision.
_BLOCK_DIGITS = 100
_UNDERFLOW_DIGITS = 324


@dataclass(frozen=True)
class WindowSizes:
    """Lag offsets, SMA window sizes and EMA spans, in rows."""

    lags: tuple[int, ...] = (1, 5)
    windows: tuple[int, ...] = (10, 20)
    spans: tuple[int, ...] = (10, 20)

    def __post_init__(self) -> None:
        if not self.spans or min(self.spans) < 2:
            raise ValueError("give at least one span, and none below 2")

    @property
    def look_back(self) -> int:
        """The number of preceding rows needed for the percent change, lags and SMAs."""
        return max((1, *self.lags, *(size - 1 for size in self.windows)))

    @property
    def block_rows(self) -> int:
        """The largest block size at which the weights of the shortest span keep full precision."""
        return int(_BLOCK_DIGITS / -math.log10(_decay(min(self.spans))))


DEFAULT_WINDOW_SIZES = WindowSizes()


def _decay(span: int) -> float:
    return 1 - 2 / (span + 1)


def pct_change(column: str, window: WindowSpec) -> Column:
    """Return the fractional change from the previous row. Null on the first row and after a zero."""
    return try_divide(column, lag(column).over(window)) - 1


def sma(column: str, size: int, window: WindowSpec) -> Column:
    """Return the simple moving average of a non-null column; null until ``row_no`` reaches ``size``."""
    return when(
        col("row_no") >= size, avg(column).over(window.rowsBetween(1 - size, 0))
    )


def _window_features(
    column: str, horizons: WindowSizes, window: WindowSpec
) -> dict[str, Column]:
    lags = {
        f"lag_{offset}": lag(column, offset).over(window) for offset in horizons.lags
    }
    return lags | {
        f"sma_{size}": sma(column, size, window) for size in horizons.windows
    }


def _decay_to_block_end(span: int, block_rows: int) -> Column:
    return expr(f"pow({_decay(span)!r}D, pmod(-row_no, {block_rows}))")


def _ema_contribution_at_block_end(column: str, span: int, block_rows: int) -> Column:
    """Return a row's contribution to the EMA at the end of its block. A series' first value starts with weight 1."""
    weight = when(col("row_no") == 1, 1.0).otherwise(1 - _decay(span))
    return weight * col(column) * _decay_to_block_end(span, block_rows)


def ema(
    column: str,
    span: int,
    window: WindowSpec,
    block_rows: int,
    carryover: Column | float = 0.0,
) -> Column:
    """Return the EMA within one block, with ``alpha = 2 / (span + 1)``, initialized to the series' first value.

    ``carryover`` is the EMA at the end of the previous block.
    """
    running_sum = F.sum(_ema_contribution_at_block_end(column, span, block_rows)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (running_sum + carryover * _decay(span) ** block_rows) / _decay_to_block_end(
        span, block_rows
    )


def _compute_ema_carryover(
    df: DataFrame, column: str, keys: Sequence[str], horizons: WindowSizes
) -> DataFrame:
    """For each block, compute every EMA at the end of the previous block.

    A block's sum is propagated to later blocks until its weight underflows to zero.
    """
    block_rows = horizons.block_rows
    max_gap = math.ceil(
        _UNDERFLOW_DIGITS / (block_rows * -math.log10(_decay(max(horizons.spans))))
    )
    block_sums = df.groupBy(*keys, "block").agg(
        *(
            F.sum(_ema_contribution_at_block_end(column, span, block_rows)).alias(
                f"sum_{span}"
            )
            for span in horizons.spans
        )
    )
    propagated = block_sums.withColumn("gap", explode(sequence(lit(0), lit(max_gap))))
    return propagated.groupBy(
        *keys, (col("block") + col("gap") + 1).alias("block")
    ).agg(
        *(
            F.sum(col(f"sum_{span}") * F.pow(_decay(span) ** block_rows, "gap")).alias(
                f"carried_{span}"
            )
            for span in horizons.spans
        )
    )


def _compute_block_features(
    numbered: DataFrame, column: str, keys: Sequence[str], horizons: WindowSizes
) -> DataFrame:
    """Compute lags and moving averages of numbered rows, with one window partition per block.

    The last rows of each block are replicated into the following blocks as lookback for lags and SMAs.
    """
    block_rows = horizons.block_rows
    block_id = expr(f"(row_no - 1) DIV {block_rows}")
    window = Window.partitionBy(*keys, "block").orderBy("row_no")
    target_blocks = sequence(
        block_id, expr(f"(row_no - 1 + {horizons.look_back}) DIV {block_rows}")
    )
    windowed = (
        numbered.withColumn("block", explode(target_blocks))
        .withColumns(_window_features(column, horizons, window))
        .filter(col("block") == block_id)
    )
    carryover = _compute_ema_carryover(
        numbered.withColumn("block", block_id), column, keys, horizons
    )
    ema_columns = {
        f"ema_{span}": ema(
            column, span, window, block_rows, coalesce(f"carried_{span}", lit(0.0))
        )
        for span in horizons.spans
    }
    joined = windowed.join(carryover, [*keys, "block"], "left")
    return joined.withColumns(ema_columns).drop(
        "block", *(f"carried_{span}" for span in horizons.spans)
    )


def with_rolling_features(
    df: DataFrame,
    column: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    horizons: WindowSizes = DEFAULT_WINDOW_SIZES,
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``row_no``, ``lag_<n>``, ``sma_<n>`` and ``ema_<n>`` of a non-null column to each series.

    ``max_rows`` is an upper bound on series length, such as the number of days in a period. If it fits in one
    block, all features share one shuffle and one sort. Otherwise each series is processed in parallel blocks.
    """
    if max_rows is None or max_rows > horizons.block_rows:
        return _compute_block_features(
            with_row_number(df, keys, order), column, keys, horizons
        )
    window = Window.partitionBy(*keys).orderBy(*order)
    ema_columns = {
        f"ema_{span}": ema(column, span, window, horizons.block_rows)
        for span in horizons.spans
    }
    numbered = df.withColumn("row_no", row_number().over(window).cast("bigint"))
    return numbered.withColumns(
        _window_features(column, horizons, window) | ema_columns
    )
