"""DuckDB reference SQL for the queries in ``sentiment``."""

from __future__ import annotations

from marketsignals.plans.prices_sql import PRICE_FEATURES
from marketsignals.plans.sql_fragments import (
    WHITESPACE_PATTERN,
    correlation,
    simple_return,
)
from marketsignals.plans.text_sql import DATED_ARTICLES, PREPARED_NEWS

ARTICLE_POLARITY = rf"""
WITH texts AS (
    SELECT *, regexp_extract_all(lower(text_for_nlp), '[\pL\pN'']+|!') AS tokens FROM ({PREPARED_NEWS})),
scores AS (
    SELECT article_id,
           greatest(-1, least(1, polarity
               * IF(lag(is_modifier) OVER w, coalesce(lag(intensity) OVER w, 1), 1)
               * IF(lag(is_negation) OVER w OR (lag(is_modifier) OVER w AND lag(is_negation, 2) OVER w), -0.5, 1)
               * IF(lead(token) OVER w = '!', 1.25, 1))) AS score
    FROM (SELECT article_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts)
    LEFT JOIN polarity_lexicon USING (token)
    WINDOW w AS (PARTITION BY article_id ORDER BY place)
    QUALIFY polarity IS NOT NULL AND NOT is_modifier AND NOT is_negation)
SELECT article_id, symbol, news_date, count(score) AS hits, coalesce(avg(score), 0) AS polarity
FROM texts LEFT JOIN scores USING (article_id) GROUP BY ALL
"""

ARTICLE_COMPOUND = rf"""
WITH texts AS (
    SELECT *, regexp_split_to_array(text_for_nlp, '{WHITESPACE_PATTERN}+') AS pieces,
           regexp_matches(text_for_nlp, '\p{{Ll}}') AS has_small_letters,
           len(regexp_extract_all(text_for_nlp, '!')) AS exclamations,
           len(regexp_extract_all(text_for_nlp, '\?')) AS questions
    FROM ({PREPARED_NEWS})),
tokens AS (
    SELECT article_id, has_small_letters, generate_subscripts(pieces, 1) AS place,
           regexp_replace(unnest(pieces), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS written
    FROM texts),
scores AS (
    SELECT article_id,
           (abs(valence)
               + IF(has_small_letters AND regexp_matches(written, '\p{{Lu}}')
                    AND NOT regexp_matches(written, '\p{{Ll}}'), 0.733, 0)
               + coalesce(lag(booster, 1) OVER w, 0) + 0.95 * coalesce(lag(booster, 2) OVER w, 0)
               + 0.9 * coalesce(lag(booster, 3) OVER w, 0))
           * sign(valence)
           * pow(-0.74, count(*) FILTER (is_negation) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
           * coalesce(1 + 0.5 * sign(place - min(place) FILTER (lower(written) = 'but')
                                             OVER (PARTITION BY article_id)), 1) AS score
    FROM tokens LEFT JOIN valence_lexicon ON token = lower(written)
    WHERE length(written) >= 2
    WINDOW w AS (PARTITION BY article_id ORDER BY place)
    QUALIFY valence <> 0),
sums AS (
    SELECT article_id, symbol, news_date, count(score) AS hits, sum(score) AS total,
           total + sign(total) * any_value(0.292 * least(exclamations, 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END) AS moved
    FROM texts LEFT JOIN scores USING (article_id) GROUP BY article_id, symbol, news_date)
SELECT article_id, symbol, news_date, hits,
       IF(abs(total) >= 1e-9, round(moved / sqrt(moved * moved + 15), 4), 0) AS compound
FROM sums
"""

_SCORED_ARTICLES = f"FROM ({ARTICLE_POLARITY}) JOIN ({ARTICLE_COMPOUND}) USING (article_id, symbol, news_date)"

DAILY_SENTIMENT = f"""
SELECT *, lag(article_count, 1, 0) OVER w AS article_count_lag_1, lag(polarity_avg, 1, 0) OVER w AS polarity_avg_lag_1,
       lag(compound_avg, 1, 0) OVER w AS compound_avg_lag_1
FROM (SELECT symbol, news_date, count(*) AS article_count,
             avg(polarity) AS polarity_avg, max(polarity) AS polarity_max, min(polarity) AS polarity_min,
             avg(compound) AS compound_avg, max(compound) AS compound_max, min(compound) AS compound_min
      FROM ({_SCORED_ARTICLES}) GROUP BY ALL)
WINDOW w AS (PARTITION BY symbol ORDER BY news_date)
"""

BARS_WITH_SENTIMENT = f"""
SELECT p.symbol, trade_date, close_price, coalesce(COLUMNS('^(article|polarity|compound)_'), 0)
FROM ({PRICE_FEATURES}) p LEFT JOIN ({DAILY_SENTIMENT}) s ON s.symbol = p.symbol AND news_date = trade_date
"""

BARS_WITH_MARKET_NEWS = f"""
WITH market AS (
    SELECT *, lag(market_articles) OVER w AS market_articles_lag_1, lag(market_avg) OVER w AS market_avg_lag_1
    FROM (SELECT news_date, count(*) AS market_articles, avg(compound) AS market_avg, max(compound) AS market_max,
                 min(compound) AS market_min
          FROM ({ARTICLE_COMPOUND}) GROUP BY news_date)
    WINDOW w AS (ORDER BY news_date))
SELECT symbol, trade_date, close_price, coalesce(COLUMNS('^market_'), 0)
FROM ({PRICE_FEATURES}) LEFT JOIN market ON news_date = trade_date
"""

ROLLED_FORWARD_NEWS = f"""
WITH bars AS (SELECT symbol, trade_date FROM ({PRICE_FEATURES})),
assigned AS (
    SELECT n.*, trade_date
    FROM ({ARTICLE_COMPOUND}) n ASOF JOIN bars b ON n.symbol = b.symbol AND news_date <= trade_date
    WHERE news_date >= DATE '2023-01-01')
SELECT symbol, trade_date, count(article_id) AS article_count,
       count(*) FILTER (news_date < trade_date) AS rolled_articles, coalesce(avg(compound), 0) AS compound_avg,
       coalesce(max(compound), 0) AS compound_max, coalesce(min(compound), 0) AS compound_min
FROM bars LEFT JOIN assigned USING (symbol, trade_date) GROUP BY ALL
"""

SESSION_SENTIMENT = f"""
WITH bars AS (
    SELECT DISTINCT symbol, trade_date, trade_date + TIME '16:00' AS closed_at
    FROM price_bars WHERE isfinite(close_price)),
news AS (
    SELECT *, published_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS local_time
    FROM ({ARTICLE_COMPOUND}) JOIN ({PREPARED_NEWS}) USING (article_id, symbol, news_date)),
assigned AS (
    SELECT n.*, trade_date FROM news n ASOF JOIN bars b ON n.symbol = b.symbol AND local_time < closed_at)
SELECT symbol, trade_date, count(article_id) AS article_count, coalesce(avg(compound), 0) AS compound_avg,
       coalesce(max(compound), 0) AS compound_max, coalesce(min(compound), 0) AS compound_min
FROM bars LEFT JOIN assigned USING (symbol, trade_date)
WHERE trade_date >= DATE '2023-01-01' AND trade_date < DATE '2024-02-01' GROUP BY ALL
"""

SENTIMENT_LEAD_LAG = f"""
WITH days AS (
    SELECT *, row_number() OVER w AS day_no, {simple_return("lag(close_price) OVER w", "close_price")} AS day_return
    FROM ({BARS_WITH_SENTIMENT}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
scores AS (
    SELECT symbol, day_no, unnest(['polarity', 'compound']) AS scorer, unnest([polarity_avg, compound_avg]) AS score
    FROM days WHERE article_count > 0)
SELECT s.symbol, scorer, (d.day_no - s.day_no)::INTEGER AS shift, count(*) AS pairs,
       {correlation("score", "day_return")} AS correlation
FROM scores s JOIN days d ON d.symbol = s.symbol AND abs(d.day_no - s.day_no) <= 5
WHERE day_return IS NOT NULL GROUP BY ALL
"""

NEWS_BURSTS = f"""
SELECT symbol, trade_date, article_count,
       avg(article_count) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual_count, compound_avg,
       {simple_return("lag(close_price) OVER w", "close_price")} AS day_return,
       {simple_return("close_price", "lead(close_price, 1) OVER w")} AS return_after_1,
       {simple_return("close_price", "lead(close_price, 5) OVER w")} AS return_after_5
FROM ({BARS_WITH_SENTIMENT})
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER w > 20 AND article_count >= 3 AND article_count >= 3 * usual_count
"""

SCORER_AGREEMENT = f"""
WITH signed AS (
    SELECT *, IF(abs(polarity) < 1e-9, 0, sign(polarity)) AS polarity_sign,
           IF(abs(compound) < 1e-9, 0, sign(compound)) AS compound_sign
    FROM ({_SCORED_ARTICLES}) JOIN (SELECT article_id, source FROM ({DATED_ARTICLES})) USING (article_id))
SELECT source, date_trunc('month', news_date)::DATE AS month_start, count(*) AS articles,
       count(*) FILTER (polarity_sign = compound_sign) AS same_sign,
       count(*) FILTER (polarity_sign * compound_sign < 0) AS opposite_sign,
       avg(polarity) AS polarity_avg, avg(compound) AS compound_avg,
       {correlation("polarity", "compound")} AS correlation
FROM signed GROUP BY ALL
"""

TOPIC_SENTIMENT = f"""
WITH articles AS (
    SELECT *, date_trunc('month', news_date)::DATE AS month_start,
           count(*) OVER (PARTITION BY symbol, month_start) AS month_articles
    FROM ({PREPARED_NEWS}) JOIN ({ARTICLE_COMPOUND}) USING (article_id, symbol, news_date)),
tagged AS (
    SELECT DISTINCT article_id, symbol, topic, month_start, month_articles, compound
    FROM articles JOIN topic_keywords USING (symbol)
    WHERE keyword <> '' AND contains(lower(text_for_nlp), lower(keyword)))
SELECT symbol, topic, month_start, count(*) AS articles, count(*) / any_value(month_articles) AS share,
       avg(compound) AS compound_avg
FROM tagged GROUP BY ALL
"""
