import numpy as np
import pytest

from marketsignals.operators import markets
from marketsignals.operators.bars import select_bars_with_close
from tests.builders import make_daily_bars
from tests.support import parse_date, make_df, values

FORECASTS_SCHEMA = "model string, symbol string, target_date date, last_close double, predicted_close double, actual_close double"


def test_market_model_regresses_on_prior_returns_of_other_symbols(spark):
    closes = dict(
        zip("ABC", np.random.default_rng(1).uniform(90, 110, (3, 63)), strict=True)
    )
    rows = [
        bar
        for symbol, prices in closes.items()
        for bar in make_daily_bars("2023-03-01", prices, symbol=symbol)
    ]
    bars_df = select_bars_with_close(
        make_df(
            spark, "price_bars", [*rows, *make_daily_bars("2023-05-03", [100, 0, 100])]
        )
    )
    returns = {
        symbol: prices[1:] / prices[:-1] - 1 for symbol, prices in closes.items()
    }
    stock = returns["A"]
    market = (returns["B"] + returns["C"]) / 2
    expected = []
    for i in (60, 61):
        beta, alpha = np.polyfit(market[i - 60 : i], stock[i - 60 : i], 1)
        expected.append(
            (stock[i], market[i], alpha, beta, stock[i] - alpha - beta * market[i])
        )
    adjusted_df = markets.compute_market_adjusted_returns(bars_df).filter(
        "symbol = 'A'"
    )
    assert [row[2:] for row in values(adjusted_df, *adjusted_df.columns)] == list(
        map(pytest.approx, expected)
    )


def test_beta_is_zero_for_flat_market(spark):
    rows = [
        *make_daily_bars("2023-03-01", [1, 2, 8, 8]),
        *make_daily_bars("2023-03-01", [5] * 4, symbol="B"),
    ]
    adjusted_df = markets.compute_market_adjusted_returns(
        make_df(spark, "price_bars", rows), days=2
    ).filter("symbol = 'A'")
    assert values(adjusted_df, "alpha", "beta", "abnormal_return") == [(2, 0, -2)]


def test_backtest_charges_costs_for_opening_reversing_and_closing_positions(spark):
    forecasts = [
        ("A", "02", 101, 110),
        ("B", "02", 99, 120),
        ("C", "02", 100.05, 50),
        ("A", "04", 90, 80),
        ("B", "04", 200, 0),
        ("A", "05", 100, 100),
    ]
    rows = [
        ("m", symbol, parse_date(f"2024-01-{day}"), 100, *closes)
        for symbol, day, *closes in forecasts
    ]
    backtest_df = markets.backtest_portfolio(
        markets.compute_portfolio_weights(make_df(spark, FORECASTS_SCHEMA, rows))
    )
    expected = [
        (1, 1, -0.05, 1, -0.051, 0.949, 0.051),
        (0, 1, 0.2, 2, 0.198, 0.949 * 1.198, 0),
        (0, 0, 0, 1, -0.001, 0.949 * 1.198 * 0.999, 0.001),
    ]
    assert [row[2:] for row in values(backtest_df, *backtest_df.columns)] == list(
        map(pytest.approx, expected)
    )
