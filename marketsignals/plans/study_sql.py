"""DuckDB reference SQL for the splits in ``study``. Model queries are omitted because SQL has no least-squares solver."""

from __future__ import annotations

from marketsignals.plans.prices_sql import PRICE_FEATURES

MODEL_ROW_SPLITS = f"""
WITH sets AS (
    SELECT symbol, trade_date, unnest(['base', 'sma', 'ema']) AS feature_set,
           open_close_diff + high_low_range + volume_change_pct
               + unnest([0, close_lag_5 + sma_20, close_lag_5 + ema_20]) AS null_if_incomplete
    FROM ({PRICE_FEATURES}))
SELECT symbol, feature_set, trade_date,
       CASE WHEN year(trade_date) = 2024 THEN 'holdout'
            WHEN row_number() OVER (w ORDER BY md5('42|' || symbol || '|' || trade_date), trade_date)
                 <= (count(*) OVER w + 4) // 5 THEN 'test'
            ELSE 'train' END AS split
FROM sets WHERE null_if_incomplete IS NOT NULL
WINDOW w AS (PARTITION BY symbol, feature_set, year(trade_date))
"""
