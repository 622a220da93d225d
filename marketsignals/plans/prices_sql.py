"""DuckDB reference SQL for the queries in ``prices``."""

from __future__ import annotations

from marketsignals.plans.sql_fragments import (
    correlation,
    finite_or_null,
    in_study_period,
)

_FINITE_PRICES = ", ".join(
    f"{finite_or_null(f'{name}_price')} AS {name}_price"
    for name in ("open", "high", "low", "close")
)

CLEAN_BARS = f"SELECT DISTINCT * REPLACE ({_FINITE_PRICES}) FROM price_bars"
ACCEPTED_REVISIONS = f"FROM (SELECT * REPLACE ({_FINITE_PRICES}) FROM bar_revisions) WHERE close_price > 0"
STUDY_BARS = f"SELECT * FROM ({CLEAN_BARS}) WHERE {in_study_period('trade_date')}"


def _moving_averages_sql(column: str) -> str:
    """Build 10- and 20-period SMA and EMA expressions over window ``w``. The EMAs use the full history."""
    sma_exprs = [
        f"CASE WHEN row_number() OVER w >= {n} THEN avg({column}) OVER (w ROWS {n - 1} PRECEDING) END AS sma_{n}"
        for n in (10, 20)
    ]
    history = f"list({column}) OVER (w ROWS UNBOUNDED PRECEDING)"
    ema_exprs = [
        f"list_reduce({history}, lambda y, x: y + 2 / {n + 1} * (x - y)) AS ema_{n}"
        for n in (10, 20)
    ]
    return ", ".join(sma_exprs + ema_exprs)


def _price_features_sql(bars_query: str) -> str:
    return f"""
    SELECT symbol, trade_date, close_price, open_price - close_price AS open_close_diff,
           high_price - low_price AS high_low_range, volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change_pct,
           (high_price - low_price) ^ 2 AS squared_high_low_range, lag(close_price) OVER w AS close_lag_1,
           lag(close_price, 5) OVER w AS close_lag_5, {_moving_averages_sql("close_price")}
    FROM ({bars_query}) WHERE close_price IS NOT NULL AND {in_study_period("trade_date")}
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    """


PRICE_FEATURES = _price_features_sql(CLEAN_BARS)

LONG_SERIES_FEATURES = f"""
SELECT event_type, row_no, event_id, value, value / nullif(lag(value) OVER w, 0) - 1 AS change_pct,
       lag(value) OVER w AS lag_1, lag(value, 5) OVER w AS lag_5, {_moving_averages_sql("value")}
FROM (SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, value) AS row_no
      FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value))
WINDOW w AS (PARTITION BY event_type ORDER BY row_no)
"""

BAR_AUDIT = f"""
WITH symbols AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars,
           count(*) FILTER (open_price + high_price + low_price + close_price + volume IS NULL) AS incomplete_bars,
           count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 OR volume < 0
                            OR high_price < low_price OR open_price > high_price OR open_price < low_price
                            OR close_price > high_price OR close_price < low_price) AS impossible_bars,
           count(*) FILTER (volume = 0) AS zero_volume_bars
    FROM ({CLEAN_BARS}) GROUP BY symbol)
SELECT symbol, first_date, last_date, bars,
       (SELECT count(*) FROM price_bars b WHERE b.symbol = s.symbol) - bars AS repeated_rows,
       (SELECT count(DISTINCT trade_date) FROM price_bars WHERE trade_date BETWEEN first_date AND last_date) - bars
           AS missing_days,
       incomplete_bars, impossible_bars, zero_volume_bars
FROM symbols s
"""

REVISED_BARS = f"""
WITH versions AS (FROM ({CLEAN_BARS}) UNION ALL BY NAME FROM ({ACCEPTED_REVISIONS}))
SELECT * EXCLUDE (fetched_at),
       CASE WHEN revision_id IS NULL THEN 'kept'
            WHEN bool_or(revision_id IS NULL) OVER bar THEN 'updated' ELSE 'inserted' END AS outcome
FROM versions
WINDOW bar AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (bar ORDER BY fetched_at DESC NULLS LAST, revision_id DESC) = 1
"""

REFRESHED_FEATURES = f"""
SELECT *
FROM ({_price_features_sql(REVISED_BARS)})
LEFT JOIN (SELECT symbol, min(trade_date) AS stale_from FROM ({ACCEPTED_REVISIONS})
           WHERE {in_study_period("trade_date")} GROUP BY symbol) USING (symbol)
"""

NAIVE_FORECAST_METRICS = f"""
SELECT symbol, CASE WHEN year(trade_date) = 2023 THEN 'fit' ELSE 'holdout' END AS period, count(*) AS scored_rows,
       avg(abs(close_price - close_lag_1)) AS mae, avg((close_price - close_lag_1) ^ 2) AS mse, sqrt(mse) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL WHEN min(close_price) = max(close_price) THEN (mse < 1e-12)::DOUBLE
            ELSE 1 - mse / var_pop(close_price) END AS r2
FROM ({PRICE_FEATURES}) WHERE close_lag_1 IS NOT NULL GROUP BY symbol, period
"""

FEATURE_CORRELATIONS = f"""
WITH complete AS (FROM ({PRICE_FEATURES}) WHERE year(trade_date) = 2023 AND COLUMNS(*) IS NOT NULL),
cells AS (UNPIVOT complete ON COLUMNS(* EXCLUDE (symbol, trade_date)) INTO NAME feature VALUE value)
SELECT symbol, a.feature AS feature_a, b.feature AS feature_b, count(*) AS rows_used,
       {correlation("a.value", "b.value")} AS correlation
FROM cells a JOIN cells b USING (symbol, trade_date) WHERE a.feature < b.feature GROUP BY ALL HAVING count(*) >= 2
"""
