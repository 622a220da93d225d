"""Cross-sectional operators: market-adjusted returns and a portfolio backtest driven by forecasts.

Each trading day has a row for every symbol, so days are only ever reduced with map-side aggregation. The number of
daily aggregates is bounded by the calendar, so they are joined back with a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    product,
    regr_slope,
    row_number,
    signum,
    try_divide,
    when,
)

from marketsignals.functions.prices import simple_return
from marketsignals.functions.stats import VARIATION_TOLERANCE
from marketsignals.operators.bars import BAR_KEYS, trading_day_window
from marketsignals.operators.rows import explode_variants
from marketsignals.sources.scratch import materialize

ESTIMATION_DAYS = 60
COST_RATE = 0.001

_PORTFOLIO_KEYS = ["model", "target_date"]


def compute_market_adjusted_returns(
    bars: DataFrame, days: int = ESTIMATION_DAYS
) -> DataFrame:
    """Compute daily abnormal returns by regressing on the other symbols' mean return over the preceding ``days``."""
    day_return = simple_return(
        lag("close_price").over(trading_day_window()), col("close_price")
    )
    returns = materialize(
        bars.select(*BAR_KEYS, day_return.alias("day_return")).dropna(), "returns"
    )
    market_totals = returns.groupBy("trade_date").agg(
        F.sum("day_return").alias("total"), count("*").alias("symbols")
    )
    market_return = expr("try_divide(total - day_return, symbols - 1) AS market_return")
    joined = returns.join(
        broadcast(market_totals.filter("symbols > 1")), "trade_date"
    ).select(*returns.columns, market_return)

    estimation_window = trading_day_window().rowsBetween(-days, -1)
    market_range = F.max("market_return").over(estimation_window) - F.min(
        "market_return"
    ).over(estimation_window)
    beta = when(
        market_range >= VARIATION_TOLERANCE,
        regr_slope("day_return", "market_return").over(estimation_window),
    ).otherwise(0.0)
    alpha = avg("day_return").over(estimation_window) - beta * avg(
        "market_return"
    ).over(estimation_window)
    fitted = joined.withColumns(
        {
            "alpha": alpha,
            "beta": beta,
            "day_no": row_number().over(trading_day_window()),
        }
    )
    abnormal_return = expr("day_return - alpha - beta * market_return")
    return (
        fitted.filter(col("day_no") > days)
        .drop("day_no")
        .withColumn("abnormal_return", abnormal_return)
    )


def compute_portfolio_weights(
    forecasts: DataFrame, cost_rate: float = COST_RATE
) -> DataFrame:
    """Assign equal long/short ``weight`` per model and day where the absolute expected return exceeds the cost."""
    expected_return, actual_return = (
        try_divide(close_col, "last_close") - 1
        for close_col in ("predicted_close", "actual_close")
    )
    side = (
        when(F.abs(expected_return) > cost_rate, signum(expected_return))
        .otherwise(0.0)
        .alias("side")
    )
    tradable = forecasts.filter("last_close > 0 AND actual_close > 0")
    sides = materialize(
        tradable.select(
            *_PORTFOLIO_KEYS, "symbol", side, actual_return.alias("day_return")
        ),
        "sides",
    )
    position_counts = sides.groupBy(*_PORTFOLIO_KEYS).agg(
        count_if(col("side") != 0).alias("positions")
    )
    weight = expr("side / greatest(positions, 1) AS weight")
    return sides.join(broadcast(position_counts), _PORTFOLIO_KEYS).select(
        *_PORTFOLIO_KEYS, "symbol", weight, "day_return"
    )


def backtest_portfolio(weights: DataFrame, cost_rate: float = COST_RATE) -> DataFrame:
    """Compute position counts, gross and net returns, equity and drawdown per model and day.

    ``weights`` is the output of ``compute_portfolio_weights``.
    """
    model_window = Window.partitionBy("model").orderBy("target_date")
    daily_totals = weights.groupBy(*_PORTFOLIO_KEYS).agg(
        count_if(col("weight") > 0).alias("longs"),
        count_if(col("weight") < 0).alias("shorts"),
        expr("sum(weight * day_return) AS gross_return"),
    )
    calendar = daily_totals.select(
        *_PORTFOLIO_KEYS, lead("target_date").over(model_window).alias("next_date")
    )
    entry_trade = {"target_date": col("target_date"), "trade": col("weight")}
    exit_trade = {"target_date": col("next_date"), "trade": -col("weight")}
    trades = weights.join(broadcast(calendar), _PORTFOLIO_KEYS).select(
        "model", "symbol", explode_variants([entry_trade, exit_trade])
    )
    net_trades = trades.groupBy(*_PORTFOLIO_KEYS, "symbol").agg(
        F.abs(F.sum("trade")).alias("traded")
    )
    peak_equity = greatest(F.max("equity").over(model_window), lit(1.0))
    return (
        daily_totals.join(
            net_trades.groupBy(*_PORTFOLIO_KEYS).agg(F.sum("traded").alias("turnover")),
            _PORTFOLIO_KEYS,
        )
        .withColumn("net_return", col("gross_return") - cost_rate * col("turnover"))
        .withColumn("equity", product(1 + col("net_return")).over(model_window))
        .withColumn("drawdown", 1 - col("equity") / peak_equity)
    )
