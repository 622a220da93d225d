"""DuckDB reference SQL for the training examples used by the ``pooled`` models."""

from __future__ import annotations

from marketsignals.plans.prices_sql import PRICE_FEATURES
from marketsignals.plans.sentiment_sql import BARS_WITH_SENTIMENT

NEXT_DAY_EXAMPLES = f"""
WITH days AS (
    SELECT *, lead(trade_date) OVER w AS next_date, lead(close_price) OVER w AS next_close
    FROM ({PRICE_FEATURES}) JOIN ({BARS_WITH_SENTIMENT}) USING (symbol, trade_date, close_price)
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, IF(year(next_date) = 2023, 'train', 'holdout') AS split,
       next_close / close_price - 1 AS next_return, close_price / close_lag_1 - 1 AS return_1,
       close_price / close_lag_5 - 1 AS return_5, close_price / ema_10 - 1 AS ema_gap_10,
       close_price / ema_20 - 1 AS ema_gap_20, high_low_range / close_price AS range_share,
       ln(1 + article_count) AS log_articles, polarity_avg, compound_avg
FROM days
WHERE high_low_range IS NOT NULL AND close_price > 0 AND close_lag_1 > 0 AND close_lag_5 > 0 AND ema_10 > 0
      AND ema_20 > 0 AND next_close > 0
"""
