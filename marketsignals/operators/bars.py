"""Daily price bars: cleaning, features, validation and later revisions.

A symbol has one bar per day after deduplication, so per-symbol window partitions are bounded by
the number of dates regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from marketsignals.functions.prices import (
    finite_or_null,
    high_low_range,
    open_close_diff,
    squared_range,
)
from marketsignals.operators.rows import is_complete
from marketsignals.operators.series import with_rolling_features, pct_change
from marketsignals.operators.skew import repartition_small_input
from marketsignals.settings import STUDY_PERIOD, Period

BAR_KEYS = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

BASE_FEATURES = (
    "open_close_diff",
    "high_low_range",
    "volume_change_pct",
    "squared_high_low_range",
)
LAG_FEATURES = ("close_lag_1", "close_lag_5")
SMA_FEATURES = ("sma_10", "sma_20")
EMA_FEATURES = ("ema_10", "ema_20")
PRICE_FEATURES = (*BASE_FEATURES, *LAG_FEATURES, *SMA_FEATURES, *EMA_FEATURES)
PRICE_FEATURE_COLUMNS = (*BAR_KEYS, "close_price", *PRICE_FEATURES)

# Conditions that make a bar invalid. A comparison with null does not count as a violation.
_INVALID_BAR_CONDITIONS = {
    "price_not_positive": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high_price < low_price",
    "outside_range": "greatest(open_price, close_price) > high_price OR least(open_price, close_price) < low_price",
}


def trading_day_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})


def select_bars(
    bars: DataFrame, period: Period | None = None, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Clean and deduplicate bars, optionally filtering by period and symbols. Both filters push down to the scan."""
    if period is not None:
        bars = bars.filter(period.contains("trade_date"))
    if symbols is not None:
        bars = bars.filter(col("symbol").isin(list(symbols)))
    return with_finite_prices(bars).dropDuplicates(list(BAR_KEYS))


def select_bars_with_close(
    bars: DataFrame, period: Period | None = STUDY_PERIOD
) -> DataFrame:
    """Apply ``select_bars`` to the bars with a finite close price, which define the trading days."""
    return select_bars(bars.filter(finite_or_null("close_price").isNotNull()), period)


def with_price_features(bars: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Add the ten ``PRICE_FEATURES`` to the period's ``select_bars_with_close`` rows, partitioning them by symbol."""
    base_features = repartition_small_input(bars, "symbol").withColumns(
        {
            "open_close_diff": open_close_diff(),
            "high_low_range": high_low_range(),
            "volume_change_pct": pct_change("volume", trading_day_window()),
            "squared_high_low_range": squared_range(),
        }
    )
    features = with_rolling_features(
        base_features,
        "close_price",
        keys=["symbol"],
        order=["trade_date"],
        max_rows=period.days,
    )
    return features.withColumnsRenamed(
        {name.removeprefix("close_"): name for name in LAG_FEATURES}
    ).drop("row_no")


def compute_price_features(bars: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Compute ``PRICE_FEATURES`` for the trading days in the period. Earlier bars do not affect the result."""
    return with_price_features(select_bars_with_close(bars, period), period)


def _is_invalid_bar() -> Column:
    return expr(
        " OR ".join(f"({condition})" for condition in _INVALID_BAR_CONDITIONS.values())
    )


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return the incomplete and invalid bars, deduplicated, with the failed checks listed in ``reasons``."""
    checks = {"incomplete": ~is_complete(OHLCV_COLUMNS)} | {
        name: expr(condition) for name, condition in _INVALID_BAR_CONDITIONS.items()
    }
    reasons = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return (
        select_bars(bars)
        .filter(checks["incomplete"] | _is_invalid_bar())
        .withColumn("reasons", reasons)
    )


def audit_bars(bars: DataFrame) -> DataFrame:
    """Report each symbol's date range and counts of duplicates, gaps, and incomplete, invalid and zero-volume bars.

    The trading calendar is the set of dates on which any symbol has a bar. Gaps are derived from the
    positions of a symbol's first and last date in it, which avoids a cross join of symbols and dates.
    """
    distinct_bars = (
        with_finite_prices(bars)
        .groupBy(*BAR_KEYS, *OHLCV_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    symbol_stats = distinct_bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count("*").alias("bars"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_if(~is_complete(OHLCV_COLUMNS)).alias("incomplete_bars"),
        count_if(_is_invalid_bar()).alias("impossible_bars"),
        count_if(col("volume") == 0).alias("zero_volume_bars"),
    )
    # One row per date: small enough for one task and for a broadcast at any table size.
    calendar = (
        bars.select("trade_date")
        .distinct()
        .withColumn("day", row_number().over(Window.orderBy("trade_date")))
    )
    for bound in ("first", "last"):
        symbol_stats = symbol_stats.join(
            broadcast(calendar.toDF(f"{bound}_date", f"{bound}_day")), f"{bound}_date"
        )
    return symbol_stats.selectExpr(
        "symbol",
        "first_date",
        "last_date",
        "bars",
        "repeated_rows",
        "last_day - first_day + 1 - bars AS missing_days",
        "incomplete_bars",
        "impossible_bars",
        "zero_volume_bars",
    )


def is_valid_revision() -> Column:
    """Check that a revision has a finite, positive close, which it needs in order to replace a bar."""
    return coalesce(finite_or_null("close_price") > 0, lit(False))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each bar's latest valid revision, with the count and close range of all valid ones. Supports streaming."""
    return (
        with_finite_prices(revisions.filter(is_valid_revision()))
        .groupBy(*BAR_KEYS)
        .agg(
            F.max(struct("fetched_at", "revision_id", *OHLCV_COLUMNS)).alias("latest"),
            count("*").alias("revisions"),
            F.min("close_price").alias("lowest_close"),
            F.max("close_price").alias("highest_close"),
        )
        .select(*BAR_KEYS, "latest.*", "revisions", "lowest_close", "highest_close")
    )


def compute_bar_upserts(stored_bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the ``get_latest_revisions`` newer than what is stored, with ``outcome`` ``updated`` or ``inserted``.

    A stored bar records its source revision, so batches may be applied in any order. The stored bars are
    first semi-joined to the revised keys, which for a small batch is a scan without a shuffle.
    """
    version = struct("fetched_at", "revision_id")
    affected_bars = stored_bars.join(
        revisions.select(*BAR_KEYS).distinct(), list(BAR_KEYS), "left_semi"
    )
    existing = affected_bars.select(
        *BAR_KEYS, version.alias("held_version"), col("outcome").alias("held_outcome")
    )
    outcome = when(col("held_outcome").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        get_latest_revisions(revisions)
        .join(existing, list(BAR_KEYS), "left")
        .filter(
            col("held_version.revision_id").isNull() | (version > col("held_version"))
        )
        .select(
            *BAR_KEYS,
            *OHLCV_COLUMNS,
            "revision_id",
            "fetched_at",
            outcome.alias("outcome"),
        )
    )


def get_first_changed_dates(changed_bars: DataFrame) -> DataFrame:
    """Return ``stale_from`` per symbol: the first date whose features are affected by the changed bars."""
    return changed_bars.groupBy("symbol").agg(F.min("trade_date").alias("stale_from"))


def recompute_stale_features(
    bars: DataFrame, stale_symbols: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Recompute the features of ``stale_symbols`` from ``stale_from`` onwards. Expects clean, deduplicated bars.

    Other symbols are scanned but not recomputed.
    """
    period_bars = bars.filter(period.contains("trade_date")).dropna(
        subset=["close_price"]
    )
    return with_price_features(
        period_bars.join(stale_symbols, "symbol"), period
    ).filter("trade_date >= stale_from")
